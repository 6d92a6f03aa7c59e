"""Passages that repeat across documents, exactly or with small edits, by collinear chaining.

Seeds are five-word runs, thinned to the least hash in every window of eight, so equal passages have
equal seeds. Every seed shared by documents ties each of them to the first document that has it;
that keeps the matches linear in the text even when thousands share a passage. The matches of two
documents are chained in order, with a cost for gaps; a Fenwick tree finds the best predecessor. The
aligned anchors of a chain tell how much of the passage is equal.

Runs of a passage may also occur singly in earlier documents, which scatters its matches. So stretches
full of shared seeds that no chain covers are matched a second time: their rarest seeds name the
partner, the first document with such a stretch around the same seed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.common import read_table, written
from wardline.llm.words import LOWER, Texts, mix, shingles, slices, spans

SEED = 5
WINDOW = 8
GAP_COST = 0.1
NEIGHBOURS = 5  # of so many seeds in a row, the rarest looks for a partner
CELL = 64  # words; a partner is tried on the cell of its seed and those beside it
FOUND = "doc_id long, first_word int, n_words int, other_id long, other_first_word int, other_n_words int, equal double"


def seeds(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, word position, hash and `again` of the seeds: in every WINDOW neighbouring runs, the one with the least hash.

    A seed that a text repeats gets another hash each time, so repetitive texts match turn by turn. Each
    repeat is also given once more with the hash of the first turn and `again` set, for texts that
    hold the passage less often.
    """
    words = spans(texts, fold=LOWER)
    at, key = shingles(words, SEED)
    text, n = words.text[at], len(at)
    if not n:
        return text, at, key.view(np.int64), np.zeros(0, bool)
    first = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]]))
    size = np.diff(np.append(first, n))
    left = np.repeat(first + size, size) - np.arange(n)  # runs from here to the text's end
    best, where = key.copy(), np.arange(n)
    for step in range(1, WINDOW):
        i = np.flatnonzero(left > step)
        less = key[i + step] < best[i]
        best[i[less]], where[i[less]] = key[i[less] + step], i[less] + step
    whole = (left >= WINDOW) | (np.arange(n) == np.repeat(first, size))  # a short text has one window
    chosen = np.unique(where[whole])
    text, at, key = text[chosen], at[chosen], key[chosen]
    order = np.lexsort((key, text))
    fresh = np.concatenate([[True], (key[order][1:] != key[order][:-1]) | (text[order][1:] != text[order][:-1])])
    turn = np.arange(len(order)) - np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))
    repeat = order[turn > 0]
    key = np.concatenate([key, mix(key[repeat])])
    key[order] = mix(key[order] + turn.astype(np.uint64))
    at -= np.searchsorted(words.text, text)
    again = np.arange(len(key)) >= len(at)
    return np.concatenate([text, text[repeat]]), np.concatenate([at, at[repeat]]), key.view(np.int64), again


def chain(x: np.ndarray, y: np.ndarray) -> list[list[int]]:
    """The best chain of each start, and those that follow it: indexes of matches that rise in both documents.

    x must be sorted. Behind a gap that costs more than what follows gains, a chain of its own begins.

    A chain scores SEED a match, at most the words it moves on, less GAP_COST for every word passed
    in either document. Linear costs split into a part of each end, so the best predecessor of a
    match is a prefix maximum over y, which a Fenwick tree keeps.
    """
    n = len(x)
    xs, ys = x.tolist(), y.tolist()
    rank = (np.searchsorted(np.unique(y), y) + 1).tolist()
    size = max(rank, default=0)
    tree: list[tuple[float, int]] = [(-1e18, -1)] * (size + 1)
    score, before, root = [0.0] * n, [-1] * n, list(range(n))
    i = 0
    while i < n:
        end = i
        while end < n and xs[end] == xs[i]:
            end += 1
        for k in range(i, end):
            at, most = rank[k] - 1, (-1e18, -1)
            while at:
                if tree[at] > most:
                    most = tree[at]
                at &= at - 1
            score[k] = SEED
            gained = most[0] - GAP_COST * (xs[k] + ys[k]) + SEED
            if most[1] >= 0 and gained > SEED:
                score[k], before[k], root[k] = gained, most[1], root[most[1]]
        for k in range(i, end):  # only now, so that equal x don't follow each other
            at, entry = rank[k], (score[k] + GAP_COST * (xs[k] + ys[k]), k)
            while at <= size:
                if entry > tree[at]:
                    tree[at] = entry
                at += at & -at
        i = end
    ends, top = [], dict.fromkeys(root, 0.0)
    for k in range(n - 1, -1, -1):  # an end is a match that no later one of its start outdoes
        if score[k] >= top[root[k]]:
            top[root[k]] = score[k]
            ends.append(k)
    found: list[list[int]] = []
    passed: dict[int, int] = {}
    for k in reversed(ends):
        start, path = passed.get(root[k], -1), []
        passed[root[k]] = xs[k]
        while k >= 0 and xs[k] > start:
            path.append(k)
            k = before[k]
        if len(path) > 1 or (path and start < 0):
            found.append(path[::-1])
    return found


def aligned(x: np.ndarray, y: np.ndarray) -> tuple[int, int, float]:
    """Words that the anchors span in both documents, and the share of them that is equal.

    Between anchors at equal distance, at most a window apart, the texts are equal: any other word
    there would have brought another seed. Elsewhere only the seeds' own words count.
    """
    dx, dy = np.diff(x), np.diff(y)
    same = np.where((dx == dy) & (dx <= WINDOW), dx, np.minimum(SEED, np.minimum(dx, dy))).sum() + SEED
    long, wide = int(x[-1] - x[0]) + SEED, int(y[-1] - y[0]) + SEED
    return long, wide, float(same / max(long, wide))


def close_parts(x: np.ndarray, y: np.ndarray, min_equal: float) -> list[tuple[np.ndarray, np.ndarray]]:
    """The chain if enough of it is equal, else its parts between wide gaps, else its stretches without an edit."""
    if aligned(x, y)[2] >= min_equal:
        return [(x, y)]
    dx, dy = np.diff(x), np.diff(y)
    wide = GAP_COST * (dx + dy) > SEED
    cuts = np.flatnonzero(wide if wide.any() else (dx != dy) | (dx > WINDOW)) + 1
    parts = [(a, b) for a, b in zip(np.split(x, cuts), np.split(y, cuts), strict=True) if len(a) > 1]
    return [p for part in parts for p in close_parts(*part, min_equal)] if wide.any() else parts


def adjoining(found: list[tuple], least: int) -> Iterator[tuple]:
    """The chains of one document that reach `least` words, alone or with those they adjoin.

    A passage's seeds may first occur in several documents, which splits it into chains to each.
    """
    group: list[tuple] = []
    end = 0
    for row in [*sorted(found, key=lambda r: r[1]), None]:
        if row is None or (group and row[1] > end + WINDOW):
            if group and end - group[0][1] >= least:
                yield from group
            group = []
        if row is not None:
            end = max(end, row[1] + row[2]) if group else row[1] + row[2]
            group.append(row)


def scattered(at: np.ndarray, own: np.ndarray, found: list[tuple], least: int) -> np.ndarray:
    """Indexes of the seeds in stretches of `least` words that shared seeds fill but no found passage covers.

    at must be sorted. `own` marks seeds that no earlier document has; a stretch of these alone has no
    earlier partner, and later documents have found it.
    """
    step = np.zeros(len(at) + 1, np.int64)
    np.add.at(step, np.searchsorted(at, [r[1] for r in found]), 1)
    np.add.at(step, np.searchsorted(at, [r[1] + r[2] for r in found]), -1)
    free = np.flatnonzero(np.cumsum(step)[:-1] == 0)
    if not len(free):
        return free
    begin = np.flatnonzero(np.concatenate([[True], np.diff(at[free]) > 2 * WINDOW]))
    end = np.append(begin[1:], len(free))
    long = at[free[end - 1]] - at[free[begin]] + SEED >= least
    return free[np.repeat(long & (np.add.reduceat(~own[free], begin) > 0), end - begin)]


def rarest(seed: np.ndarray, holders: np.ndarray) -> np.ndarray:
    """Marks the seed with the fewest holders among every NEIGHBOURS in a row; equal texts mark equal seeds."""
    rank = np.empty(len(seed), np.int64)
    rank[np.lexsort((seed, holders))] = np.arange(len(seed))
    rows = np.lib.stride_tricks.sliding_window_view(rank, min(NEIGHBOURS, len(rank)))
    marked = np.zeros(len(seed), bool)
    marked[np.arange(len(rows)) + rows.argmin(axis=1)] = True
    return marked


def chained(matches: DataFrame, least: int, min_equal: float) -> DataFrame:
    """Passages from matches (doc_id, other_id, again, at, other_at, seed, holders), and the seeds they leave.

    Matches of a document with itself stand for seeds that no earlier document has. Passages have the
    columns of FOUND and no seed. The other rows are seeds of scattered stretches: doc_id, first_word,
    seed, and whether the seed looks for a partner.
    """
    near = matches.repartition("doc_id").sortWithinPartitions("doc_id", "other_id", "again", "at", "other_at")
    types = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.float64(), pa.int64(), pa.bool_()]
    names = [*(part.split()[0] for part in FOUND.split(", ")), "seed", "looks"]
    schema = pa.schema(list(zip(names, types, strict=True)))

    def passages(doc: int, other: np.ndarray, again: np.ndarray, x: np.ndarray, y: np.ndarray) -> list[tuple]:
        group = []
        begin = np.flatnonzero(np.concatenate([[True], (other[1:] != other[:-1]) | (again[1:] != again[:-1])]))
        for s, e in zip(begin, np.append(begin[1:], len(x)), strict=True):
            if other[s] != doc and x[e - 1] - x[s] >= SEED:
                for path in chain(x[s:e], y[s:e]):
                    for part in close_parts(x[s:e][path], y[s:e][path], min_equal):
                        long, wide, equal = aligned(*part)
                        group.append((doc, int(part[0][0]), long, int(other[s]), int(part[1][0]), wide, equal))
        return list(adjoining(group, least))

    def give(table: pa.Table) -> Iterator[pa.RecordBatch]:
        doc, other, again, x, y, seed, holders = (table[c].to_numpy() for c in ("doc_id", "other_id", "again", "at", "other_at", "seed", "holders"))
        place = (np.cumsum(np.concatenate([[0], doc[1:] != doc[:-1]])) << 32) | x
        new = ~again | ~np.isin(place, place[~again & (doc != other)])  # repeats count only where their own turn has no match
        doc, other, again, x, y, seed, holders = (c[new] for c in (doc, other, again, x, y, seed, holders))
        begin = np.flatnonzero(np.concatenate([[True], doc[1:] != doc[:-1]]))
        found, left = [], []
        for s, e in zip(begin, np.append(begin[1:], len(doc)), strict=True):
            if x[s:e].max() - x[s:e].min() + SEED < least or (other[s:e] == doc[s]).all():
                continue
            rows = passages(int(doc[s]), other[s:e], again[s:e], x[s:e], y[s:e])
            found += rows
            once = s + np.flatnonzero(~again[s:e])
            once = once[np.argsort(x[once], kind="stable")]
            left.append(once[scattered(x[once], other[once] == doc[s], rows, least)])
        yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=False)) for row in found], schema=schema)
        left = [i for i in left if len(i)]
        if left:
            at, looks = np.concatenate(left), np.concatenate([rarest(seed[i], holders[i]) for i in left])
            none = [pa.nulls(len(at), t) for t in types[2:7]]
            yield pa.RecordBatch.from_arrays([pa.array(doc[at]), pa.array(x[at]), *none, pa.array(seed[at]), pa.array(looks)], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None  # the last document may go on in the next batch
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]) if held is not None else table
            doc = table["doc_id"].to_numpy()
            whole = int(np.searchsorted(doc, doc[-1])) if len(doc) else 0
            held = table.slice(whole)
            if whole:
                yield from give(table.slice(0, whole))
        if held is not None and len(held):
            yield from give(held)

    return near.mapInArrow(run, FOUND + ", seed long, looks boolean")


def rematched(left: DataFrame) -> DataFrame:
    """Matches of scattered stretches with the first document that has such a stretch around the same rarest seed."""
    looking = left.where("looks").select("seed", "doc_id", F.floor(F.col("at") / CELL).alias("cell"))
    first = looking.groupBy("seed").agg(F.min("doc_id").alias("other_id"), F.max("doc_id").alias("last")).where("other_id < last").drop("last")
    tried = looking.join(first, "seed").where("doc_id <> other_id").select("doc_id", "other_id", F.explode(F.sequence(F.col("cell") - 1, F.col("cell") + 1)).alias("cell")).distinct()
    others = left.select(F.col("doc_id").alias("other_id"), "seed", F.col("at").alias("other_at"))
    mine = left.select("doc_id", "seed", "at", F.floor(F.col("at") / CELL).alias("cell")).join(tried, ["doc_id", "cell"])
    return mine.join(others, ["other_id", "seed"]).select("doc_id", "other_id", F.lit(False).alias("again"), "at", "other_at", "seed", F.lit(2).cast("long").alias("holders"))


def repeated_passages(documents: DataFrame, min_words: int = 50, min_equal: float = 0.6) -> DataFrame:
    """One row for each passage that a document shares with an earlier one (of smaller doc_id).

    Columns: doc_id, first_word, n_words, other_id, other_first_word, other_n_words, equal (0 to 1).
    Positions are those of the seeds, so a passage may reach up to seven words further on each side,
    and one of min_words is found whatever its ends. Rows without doc_id or words take no part; other
    columns are ignored. Rows of equal doc_id count as one document.
    """
    rows = documents.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    least = max(SEED, min_words - 2 * (WINDOW - 1))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text")):
                text, at, key, again = seeds(texts)
                yield pa.RecordBatch.from_arrays([pa.array(key), batch.column("doc_id").take(pa.array(text + texts.first)), pa.array(at.astype(np.int32)), pa.array(again)], names=["seed", "doc_id", "at", "again"])

    cuts = rows.mapInArrow(cut, "seed long, doc_id long, at int, again boolean")
    shared = cuts.groupBy("seed").agg(F.min("doc_id").alias("other_id"), F.max("doc_id").alias("last"), F.count("*").alias("holders")).where("other_id < last").drop("last")
    hits = written(cuts.join(written(shared, "passage-seeds"), "seed"), "passage-hits")
    anchors = written(hits.where("doc_id = other_id").groupBy("seed").agg(F.min("at").alias("other_at")), "passage-anchors")
    found = written(chained(hits.join(anchors, "seed"), least, min_equal), "passage-chains")
    left = found.where("seed is not null").select("doc_id", F.col("first_word").alias("at"), "seed", "looks")
    columns = [part.split()[0] for part in FOUND.split(", ")]
    more = chained(rematched(left), least, min_equal).where("seed is null")
    return found.where("seed is null").select(columns).unionByName(more.select(columns))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that documents repeat from earlier ones."""
    return repeated_passages(read_table(spark, folder, "documents"))
