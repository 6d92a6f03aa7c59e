"""Audit of how far each source's words diverge from its language and from the other sources.

Every task folds its whole documents into stripes: for each language and term, the number of documents
and the counts by source. Stripes leave a task when they fill up and are merged by term. The merged
stripes are kept as a table, from which totals, pairs of sources and outstanding terms are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardline.llm.common import read_table, written
from wardline.llm.words import LOWER, mix, slices, spans

NOT_A_TERM = (np.arange(256) < 65) | ((np.arange(256) > 90) & (np.arange(256) < 97)) | ((np.arange(256) > 122) & (np.arange(256) < 128))
LEAST_DOCUMENTS = 3
MOST_TERMS = 200
SCALE_STEPS = 3  # shares are counted in steps of 1 / 1000 ** 3
HELD_ENTRIES = 600_000  # counts a task holds before its stripes leave it
MOST_GROUPS = 200_000  # (language, source) pairs; their totals are sent to the tasks
STRIPE = "lang int, term string, documents long, sources array<int>, counts array<long>"
STRIPE_SCHEMA = pa.schema([("lang", pa.int32()), ("term", pa.string()), ("documents", pa.int64()), ("sources", pa.list_(pa.int32())), ("counts", pa.list_(pa.int64()))])


def _sums(key: np.ndarray, amount: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys and the sum of each one's amounts."""
    order = np.argsort(key, kind="stable")
    key, amount = key[order], amount[order]
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
    return key[first], np.add.reduceat(amount, first) if len(first) else amount


class Stripes:
    """Counts by (language, term) held as arrays: `key` names the term, entries count it in one source."""

    def __init__(self, key: np.ndarray, lang: np.ndarray, term: pa.Array, documents: np.ndarray, of: np.ndarray, source: np.ndarray, count: np.ndarray):
        self.key, self.lang, self.term, self.documents = key, lang, term, documents
        self.of, self.source, self.count = of, source, count  # of: place of the entry's term

    @staticmethod
    def merged(parts: list[Stripes]) -> Stripes:
        """One stripe for each key."""
        starts = np.cumsum([0, *(len(p.key) for p in parts)])
        keys, first, place = np.unique(np.concatenate([p.key for p in parts]), return_index=True, return_inverse=True)
        of = place[np.concatenate([p.of + s for p, s in zip(parts, starts, strict=False)])]
        entry, count = _sums((of.astype(np.int64) << 32) | np.concatenate([p.source for p in parts]), np.concatenate([p.count for p in parts]))
        documents = np.zeros(len(keys), dtype=np.int64)
        np.add.at(documents, place, np.concatenate([p.documents for p in parts]))
        term = pa.concat_arrays([p.term for p in parts]).take(pa.array(first))
        return Stripes(keys, np.concatenate([p.lang for p in parts])[first], term, documents, entry >> 32, entry & 0xFFFFFFFF, count)

    def rows(self) -> pa.RecordBatch:
        """The stripes as rows."""
        offsets = pa.array(np.searchsorted(self.of, np.arange(len(self.key) + 1)).astype(np.int32))
        lists = [pa.ListArray.from_arrays(offsets, pa.array(x, t)) for x, t in ((self.source, pa.int32()), (self.count, pa.int64()))]
        columns = [pa.array(self.lang, pa.int32()), self.term.cast(pa.string()), pa.array(self.documents), *lists]
        return pa.RecordBatch.from_arrays(columns, schema=STRIPE_SCHEMA)


def _entries(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The row of every list entry, and the entries."""
    length = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(column)), length), column.flatten().to_numpy()


def _of_sorted(rows: pa.RecordBatch) -> Stripes:
    """The stripes of rows sorted by language and term, one for each term."""
    lang = rows.column("lang").to_numpy()
    term = rows.column("term").cast(pa.binary())
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (lang[1:] != lang[:-1]) | pc.not_equal(term[1:], term[:-1]).to_numpy(zero_copy_only=False)
    of, source = _entries(rows.column("sources"))
    return Stripes.merged([Stripes(np.cumsum(new), lang, term, rows.column("documents").to_numpy(), of, source, _entries(rows.column("counts"))[1])])


def _folded(batch: pa.RecordBatch, lang_of: np.ndarray, source_of: np.ndarray) -> Iterator[Stripes]:
    """The stripes of each slice of the batch's texts."""
    for texts in slices(batch.column("text")):
        found = spans(texts, NOT_A_TERM, LOWER)
        if not len(found.key):
            continue
        rows = texts.first + found.text
        key = mix(found.key + lang_of[rows].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        keys, first, place = np.unique(key, return_index=True, return_inverse=True)
        held = LOWER[texts.data].tobytes()
        term = pa.array([held[s:e] for s, e in zip(found.start[first].tolist(), found.end[first].tolist(), strict=True)], pa.binary())
        entry, count = _sums((place.astype(np.int64) << 32) | source_of[rows], np.ones(len(rows), np.int64))
        seen = np.unique((place.astype(np.int64) << 32) | found.text)
        yield Stripes(keys, lang_of[rows[first]], term, np.bincount(seen >> 32, minlength=len(keys)), entry >> 32, entry & 0xFFFFFFFF, count)


def _codes(column: pa.Array, code: dict[str, int]) -> np.ndarray:
    names = pc.dictionary_encode(pc.fill_null(column, ""))
    known = np.array([code[x] for x in names.dictionary.to_pylist()], dtype=np.int64)
    return known[names.indices.to_numpy(zero_copy_only=False)] if len(known) else known


@dataclass(frozen=True)
class Groups:
    """The (language, source) groups of a corpus: names by code, and the source codes of each language in order."""

    langs: list[str]
    sources: list[str]
    of_lang: list[np.ndarray]


def find_groups(documents: DataFrame, most: int = MOST_GROUPS) -> Groups:
    """Every group with a document; null names are ''. More than `most` groups raise an error."""
    named = documents.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
    found = sorted(tuple(r) for r in named.limit(most + 1).collect())
    if len(found) > most:
        raise ValueError(f"more than {most} pairs of a language and a source; are these columns clean?")
    langs, sources = sorted({a for a, _ in found}), sorted({b for _, b in found})
    code, of_lang = {b: i for i, b in enumerate(sources)}, {a: [] for a in langs}
    for a, b in found:
        of_lang[a].append(code[b])
    return Groups(langs, sources, [np.array(of_lang[a]) for a in langs])


def term_stripes(documents: DataFrame, groups: Groups, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """lang, term, documents, sources and counts of every term in at least `least` documents of a language, as a written table."""
    lang_code, source_code = ({name: i for i, name in enumerate(names)} for names in (groups.langs, groups.sources))

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, fresh = [], 0
        for batch in batches:
            for stripes in _folded(batch, _codes(batch.column("lang"), lang_code), _codes(batch.column("source"), source_code)):
                held.append(stripes)
                fresh += len(stripes.of)
                if fresh > HELD_ENTRIES:
                    held = [Stripes.merged(held)]
                    fresh = 0
                    if len(held[0].of) > HELD_ENTRIES:
                        yield held.pop().rows()
        if held:
            yield Stripes.merged(held).rows()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None  # the last term's stripe, which the next batch may go on with
        for batch in batches:
            joined = pa.Table.from_batches([*([rest] if rest else []), batch.cast(STRIPE_SCHEMA)]).combine_chunks().to_batches()
            if joined:
                whole = _of_sorted(joined[0]).rows()
                done, rest = whole.slice(0, len(whole) - 1), whole.slice(len(whole) - 1)
                yield done.filter(pc.greater_equal(done.column("documents"), least))
        if rest:
            yield rest.filter(pc.greater_equal(rest.column("documents"), least))

    stripes = documents.select("lang", "source", "text").mapInArrow(fold, STRIPE)
    return written(stripes.repartition("lang", "term").sortWithinPartitions("lang", "term").mapInArrow(merge, STRIPE), "term-stripes")


def shares(count: np.ndarray, size: np.ndarray) -> np.ndarray:
    """1 + the whole part of 10**9 * (count + 1) / size, exact for sizes below 9 * 10**15."""
    share, rest = np.divmod(count + 1, size)
    for _ in range(SCALE_STEPS):
        digits, rest = np.divmod(rest * 1000, size)
        share = share * 1000 + digits
    return share + 1


@dataclass(frozen=True)
class Totals:
    """By language: the number of kept terms, and the words of kept terms in each of its sources."""

    terms: list[int]
    words: list[np.ndarray]


def count_totals(stripes: DataFrame, groups: Groups) -> Totals:
    """Totals of the kept terms; at most one number for each group reaches the driver."""
    terms = {r.lang: r.n for r in stripes.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    each = stripes.select("lang", F.explode(F.arrays_zip("sources", "counts")).alias("e")).groupBy("lang", "e.sources").agg(F.sum("e.counts").alias("n"))
    words = {(r.lang, r.sources): r.n for r in each.collect()}
    return Totals([terms.get(i, 0) for i in range(len(groups.langs))], [np.array([words.get((i, s), 0) for s in of]) for i, of in enumerate(groups.of_lang)])


def source_pairs(stripes: DataFrame, groups: Groups, totals: Totals) -> DataFrame:
    """lang, source, item (another source of the language) and value: the divergence summed over all kept terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").to_numpy()
            for lang in np.unique(langs).tolist():
                rows = batch.filter(pa.array(langs == lang))
                own, size = groups.of_lang[lang], totals.words[lang] + totals.terms[lang]
                total = sums.setdefault(lang, np.zeros((len(own), len(own)), dtype=np.int64))
                step = max(1, 500_000 // len(own))
                for start in range(0, len(rows), step):
                    part = rows.slice(start, step)
                    of, source = _entries(part.column("sources"))
                    count = np.zeros((len(part), len(own)), dtype=np.int64)
                    count[of, np.searchsorted(own, source)] = _entries(part.column("counts"))[1]
                    share = np.ascontiguousarray(shares(count, size).T)
                    for s in range(len(own)):
                        total[s] += ((share[s] - share) ** 2 // share).sum(axis=1)
        for lang, total in sums.items():
            own = groups.of_lang[lang]
            for s in range(len(own)):
                columns = [[lang] * len(own), [own[s]] * len(own), own, total[s]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.int32(), pa.int64()), strict=True)], names=["lang", "source", "other", "value"])

    spark = stripes.sparkSession
    summed = stripes.mapInArrow(run, "lang int, source int, other int, value long")
    # a language without kept terms still has its pairs, with a value of 0
    pairs = ((i, s) for i, of in enumerate(groups.of_lang) for s in of.tolist())
    every = spark.createDataFrame(pairs, "lang int, source int")
    none = every.join(every.withColumnRenamed("source", "other"), "lang").withColumn("value", F.lit(0).cast("long"))
    found = summed.union(none).where("source <> other").groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))
    return found.select(_named("lang", groups.langs), _named("source", groups.sources), _named("other", groups.sources).alias("item"), "value")


def _named(code: str, names: list[str]) -> Column:
    return F.element_at(F.lit(names), F.col(code) + 1).alias(code)


def outstanding_terms(stripes: DataFrame, groups: Groups, totals: Totals) -> DataFrame:
    """lang, source, item (a term more frequent in the source than in its language) and value: its divergence."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").to_numpy()
            for lang in np.unique(langs).tolist():
                rows = batch.filter(pa.array(langs == lang))
                of, source = _entries(rows.column("sources"))
                count, terms, words = _entries(rows.column("counts"))[1], totals.terms[lang], totals.words[lang]
                whole = np.zeros(len(rows), dtype=np.int64)
                np.add.at(whole, of, count)
                p = shares(count, words[np.searchsorted(groups.of_lang[lang], source)] + terms)
                q = shares(whole, words.sum() + terms)[of]
                more = np.flatnonzero(p > q)
                value = (p - q)[more] ** 2 // q[more]
                columns = [pa.array(np.full(len(more), lang), pa.int32()), pa.array(source[more], pa.int32()), rows.column("term").take(pa.array(of[more])), pa.array(value)]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "item", "value"])

    found = stripes.mapInArrow(run, "lang int, source int, item string, value long")
    return found.select(_named("lang", groups.langs), _named("source", groups.sources), "item", "value")


def source_divergence(documents: DataFrame, least: int = LEAST_DOCUMENTS, most_terms: int = MOST_TERMS) -> DataFrame:
    """Ranked divergences of every (lang, source) group: part 'pair' from each other source, part 'term' by term.

    Terms are runs of ASCII letters (lower-cased) and non-ASCII characters found in at least `least`
    documents of the language. With shares p in the group and q in the other source or the language,
    in billionths and smoothed by one count for each term, a term's divergence is (p - q)**2 / q rounded
    down. Null texts, languages and sources count as ''. Groups without terms have pairs only, and a
    language's only source has none. Repeated rows count as often as they stand there. Equal values
    are ranked by item. Other columns are ignored.
    """
    groups = find_groups(documents)
    stripes = term_stripes(documents, groups, least)
    totals = count_totals(stripes, groups)
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = source_pairs(stripes, groups, totals).withColumn("rank", F.row_number().over(order))
    terms = outstanding_terms(stripes, groups, totals).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most_terms)
    parts = [frame.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank") for part, frame in (("pair", pairs), ("term", terms))]
    return parts[0].union(parts[1])


def document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Divergences of the sources of all documents."""
    return source_divergence(read_table(spark, folder, "documents"))
