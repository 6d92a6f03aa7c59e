"""Near-duplicate texts by exact Jaccard similarity of their word shingles, through a token-group matrix.

1. Texts with equal shingle sets are one node, however many copies there are.
2. Nodes that could be similar are partitioned into groups. Two sets above the threshold differ in at
   most K shingles, so when shingles are dealt by hash into more than K parts, some part is equal in
   both. Among the sets that share a part, those are tied whose sketches allow enough similarity;
   components of these ties are the groups' pool. A sketch holds the parity of the number of shingles
   in each of its cells, so two sketches differ in no more cells than their sets differ in shingles.
3. In a pool, sets are put into small groups. The matrix holds the union of each group's shingles. The
   overlap of a set with that union bounds its overlap with any member, so only groups that reach
   the threshold are opened and compared member by member.
4. Components of the links found give the classes of near duplicates.

A pool of thousands of near copies is cut into blocks, and pairs of blocks are compared in tasks of
their own; tasks return spanning links, never all pairs. Nothing is sampled or capped. Sets are
compared by 52-bit hashes of shingles.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.common import pruned_joins, read_table, written
from wardline.llm.graph import components, roots
from wardline.llm.words import LOW_BITS, LOWER, Texts, keyed, mix, ragged, shingles, slices, spans

SPARE = 2  # parts beyond the least number, so that a few empty parts do no harm
BLOCK_TEXTS = 512  # each text is copied once for every block of its pool
BLOCK_SHINGLES = 1_000_000
MOST_BLOCKS = 32
GROUP = 16
SHARERS = 4096  # sets with a common part that are compared by sketch; where there are more, all are tied
SKETCH_WORDS = 64  # longest sketch; beyond some 7,000 shingles it tells less and ties more


def shingle_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, sorted within each text, and the offsets of each text's set."""
    words = spans(texts, fold=LOWER)
    at, key = shingles(words, size, short=True)
    both = np.sort(keyed(words.text[at], key))
    both = both[np.concatenate([[True], both[1:] != both[:-1]])] if len(both) else both
    return both & LOW_BITS, np.searchsorted(both >> np.uint64(52), np.arange(len(texts) + 1))


def set_keys(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One 64-bit key for each set, whatever the order of its members."""
    total = np.concatenate([[np.uint64(0)], np.cumsum(mix(tokens + np.uint64(7)), dtype=np.uint64)])
    return mix(total[offsets[1:]] - total[offsets[:-1]] + np.diff(offsets).astype(np.uint64)).view(np.int64)


def size_levels(limit: int = 1 << 40) -> np.ndarray:
    """Least set size of each level; sizes grow by a quarter from level to level."""
    levels = [1]
    while levels[-1] < limit:
        levels.append(max(levels[-1] + 1, levels[-1] * 5 // 4))
    return np.array(levels)


LEVELS = size_levels()


def part_keys(tokens: np.ndarray, offsets: np.ndarray, least: Fraction) -> tuple[np.ndarray, np.ndarray]:
    """Set index and key of every part of every set, for each size level in which a similar set may lie.

    A level's sets have at most r shingles, so similar ones differ in at most 2r(1-t)/(1+t). There
    are that many parts, one more, and SPARE. A set gives keys for its empty parts only if a similar set
    may differ from it in all the others; then two similar sets always share a key. Keys for empty parts
    bring together sets that have nothing in common, so they must stay rare.
    """
    count = np.diff(offsets)
    own = np.searchsorted(LEVELS, count, side="right") - 1
    which, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for up in itertools.count():
        level = own + up
        if up and not (count * least.denominator >= least.numerator * LEVELS[level])[count > 0].any():
            break  # no similar set is that large
        differ = 2 * (LEVELS[level + 1] - 1) * (least.denominator - least.numerator) // (least.denominator + least.numerator)
        # sets without any allowed difference are equal, and equal sets are one node already
        use = (count > 0) & (differ > 0)
        if up:
            use &= count * least.denominator >= least.numerator * LEVELS[level]
        parts = np.where(use, differ + 1 + SPARE, 0)
        text = np.repeat(np.arange(len(count)), np.where(use, count, 0))
        chosen = tokens[np.repeat(use, count)]
        if not len(chosen):
            continue
        part = ((chosen >> np.uint64(20)) * parts[text].astype(np.uint64)) >> np.uint64(32)
        first = np.flatnonzero(np.concatenate([[True], (part[1:] != part[:-1]) | (text[1:] != text[:-1])]))
        label = lambda text, part: mix(level[text].astype(np.uint64) << np.uint64(40) | part.astype(np.uint64))
        which.append(text[first])
        keys.append(mix(np.add.reduceat(mix(chosen), first) ^ label(text[first], part[first])))
        filled = np.bincount(text[first], minlength=len(count))
        # no set that is similar to one of these counts has more shingles than `largest`, or differs in more than `apart`
        largest = np.minimum(count * least.denominator // least.numerator, LEVELS[level + 1] - 1)
        apart = (count + largest) * (least.denominator - least.numerator) // (least.denominator + least.numerator)
        for i in np.flatnonzero(use & (apart >= filled)):
            empty = np.setdiff1d(np.arange(parts[i]), part[first][text[first] == i].astype(np.int64))
            which.append(np.full(len(empty), i))
            keys.append(mix(label(np.full(len(empty), i), empty)))
    return np.concatenate(which), np.concatenate(keys).view(np.int64)


def sketches(tokens: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Parity sketch of every set, of a power of two of 64-bit words that grows with the set."""
    count = np.diff(offsets)
    words = np.minimum(1 << np.ceil(np.log2(np.maximum(count / 100, 1))).astype(np.int64), SKETCH_WORDS)
    begin = np.concatenate([[0], np.cumsum(words * 64)])
    cell = (mix(tokens + np.uint64(11)) & np.repeat(words * 64 - 1, count).astype(np.uint64)).astype(np.int64)
    odd = np.bincount(np.repeat(begin[:-1], count) + cell, minlength=begin[-1]) & 1
    packed = np.packbits(odd.astype(np.uint8), bitorder="little")
    return pa.Array.from_buffers(pa.binary(), len(count), [None, pa.py_buffer((begin // 8).astype(np.int32)), pa.py_buffer(packed)])


class Sketched:
    """Sets with their sizes and sketches, to tell which pairs may be similar."""

    def __init__(self, count: np.ndarray, sketch: pa.Array, least: Fraction):
        self.count, self.least = count, least
        ends = np.frombuffer(sketch.buffers()[1], dtype=np.int32)[sketch.offset : sketch.offset + len(sketch) + 1] // 8
        self.words = np.frombuffer(sketch.buffers()[2], dtype=np.uint64, count=ends[-1])
        self.start, self.width = ends[:-1], np.diff(ends)
        self.folded: dict[int, np.ndarray] = {}

    def fold(self, width: int) -> np.ndarray:
        """The sketches of at least `width` words, shortened to it; rows of shorter ones stay empty."""
        if width not in self.folded:
            out = np.zeros((len(self.count), width), dtype=np.uint64)
            for own in np.unique(self.width[self.width >= width]):
                rows = np.flatnonzero(self.width == own)
                long = self.words[self.start[rows][:, None] + np.arange(own)]
                out[rows] = np.bitwise_xor.reduce(long.reshape(len(rows), own // width, width), axis=1)
            self.folded[width] = out
        return self.folded[width]

    def close(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Whether sizes and sketches of the pairs (i, j) allow the least similarity."""
        num, den = self.least.numerator, self.least.denominator
        a, b = self.count[i], self.count[j]
        good = den * np.minimum(a, b) >= num * np.maximum(a, b)
        width = np.minimum(self.width[i], self.width[j])
        for w in np.unique(width[good]):
            at = np.flatnonzero(good & (width == w))
            folded = self.fold(int(w))
            apart = np.bitwise_count(folded[i[at]] ^ folded[j[at]]).sum(axis=1, dtype=np.int64)
            good[at] = (den + num) * apart <= (den - num) * (a[at] + b[at])
        return good


def sharer_ties(begin: np.ndarray, size: np.ndarray, sets: Sketched) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that tie together, within each run of rows, all sets connected by pairs that may be similar."""
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    small = size <= 32
    row = ragged(begin[small], size[small])
    before = row - np.repeat(begin[small], size[small])
    i, j = np.repeat(row, before), ragged(row - before, before)
    good = sets.close(i, j)
    left.append(i[good])
    right.append(j[good])
    for first, n in zip(begin[~small], size[~small], strict=True):
        # walk each component; near copies leave the rest at the first step
        rest, todo = np.arange(first + 1, first + n), [first]
        while len(rest):
            if todo:
                at = todo.pop()
            else:
                at, rest = rest[0], rest[1:]
            good = sets.close(np.full(len(rest), at), rest)
            left.append(np.full(int(good.sum()), at))
            right.append(rest[good])
            todo.extend(rest[good])
            rest = rest[~good]
    return np.concatenate(left), np.concatenate(right)


def linked(a: np.ndarray, at: np.ndarray, b: np.ndarray, bt: np.ndarray, least: Fraction) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (i, j) of similar sets, i from the first sets and j from the second.

    a and b hold the sets' members one set after another, at and bt the offsets. The second sets are
    grouped by size and least members; a set meets the members of a group only if its overlap with
    the group's union is large enough.
    """
    na, nb = np.diff(at), np.diff(bt)
    vocabulary = np.unique(b)
    place = np.minimum(np.searchsorted(vocabulary, a), len(vocabulary) - 1)
    known = vocabulary[place] == a
    hits, owner = place[known], np.repeat(np.arange(len(na)), na)[known]
    inner = np.searchsorted(vocabulary, b)
    order = np.lexsort((b[bt[:-1]], nb))
    found: list[tuple[np.ndarray, np.ndarray]] = []
    num, den = least.numerator, least.denominator
    for begin in range(0, len(order), GROUP):
        members = order[begin : begin + GROUP]
        sizes = nb[members]
        rows = [inner[bt[j] : bt[j + 1]] for j in members]
        union = np.zeros(len(vocabulary), dtype=bool)
        union[np.concatenate(rows)] = True
        bound = np.bincount(owner[union[hits]], minlength=len(na))
        opened = (den * bound >= num * np.maximum(na, sizes.min())) & (den * sizes.max() >= num * na)
        if not opened.any():
            continue
        mine = opened[owner]
        theirs, who = hits[mine], owner[mine]
        for j, row in zip(members, rows, strict=True):
            has = np.zeros(len(vocabulary), dtype=bool)
            has[row] = True
            common = np.bincount(who[has[theirs]], minlength=len(na))
            close = np.flatnonzero((common > 0) & (den * common >= num * (na + nb[j] - common)))
            found.append((close, np.full(len(close), j)))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([x for x, _ in found]), np.concatenate([y for _, y in found])


def _pool_links(size: int, least: Fraction):
    """The task that compares two blocks of a pool (or one with itself) and returns spanning links."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        node, block = table["node"].to_numpy(), table["block"].to_numpy()
        parts = [shingle_sets(texts, size) for texts in slices(table["text"])]
        tokens = np.concatenate([t for t, _ in parts])
        count = np.concatenate([np.diff(o) for _, o in parts])
        offsets = np.concatenate([[0], np.cumsum(count)])
        good = set_keys(tokens, offsets) == table["set"].to_numpy()  # a repeated id may bring another text

        def chosen(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            take = np.zeros(len(node), dtype=bool)
            take[rows] = True
            return tokens[np.repeat(take, count)], np.concatenate([[0], np.cumsum(count[rows])])

        low, high = block.min(), block.max()  # a group has at least one row
        first, second = np.flatnonzero(good & (block == low)), np.flatnonzero(good & (block == high))
        if not len(first) or not len(second):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        i, j = linked(*chosen(first), *chosen(second), least)
        root = roots(len(node), first[i], second[j])
        tied = np.flatnonzero(root != np.arange(len(node)))
        return pa.table({"a": node[tied], "b": node[root[tied]]})

    return run


def near_duplicates(
    documents: DataFrame, size: int = 5, least: Fraction = Fraction(8, 10), sharers: int = SHARERS, block_texts: int = BLOCK_TEXTS
) -> DataFrame:
    """doc_id, n_shingles and component_id (the least id reachable by links) for every row.

    Two texts link when the Jaccard similarity of their sets of `size`-word shingles is at least
    `least`. A text of fewer words is one shingle; one without words (or null) has none and links with
    nothing. A row without doc_id takes no part and has no component. Other columns are ignored.
    `sharers` and `block_texts` only divide the work; the result is the same for all of their values.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text")):
                tokens, offsets = shingle_sets(texts, size)
                count = np.diff(offsets)
                keys = pa.array(set_keys(tokens, offsets), mask=count == 0)
                columns = [batch.column("doc_id").slice(texts.first, len(texts)), pa.array(count), keys, sketches(tokens, offsets)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "set", "sketch"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = np.zeros(0, np.int64)  # copies of a text add nothing
            for texts in slices(batch.column("text")):
                tokens, offsets = shingle_sets(texts, size)
                names = set_keys(tokens, offsets)
                _, first = np.unique(names, return_index=True)
                first = first[~np.isin(names[first], seen)]
                seen = np.append(seen, names[first])
                new = np.zeros(len(names), dtype=bool)
                new[first] = True
                which, keys = part_keys(tokens[np.repeat(new, np.diff(offsets))], np.concatenate([[0], np.cumsum(np.where(new, np.diff(offsets), 0))]), least)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(names[which])], names=["part", "set"])

    def share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows sorted by part and set: the sets of each shared part under one key, or tied to the least of very many."""
        held, many = np.zeros((2, 0), np.int64), False  # the part still open, or only its least set if there are many

        def closed(part: np.ndarray, name: np.ndarray, first_many: bool) -> pa.RecordBatch:
            fresh = np.concatenate([[True], part[1:] != part[:-1]]) if len(part) else np.zeros(0, bool)
            begin = np.flatnonzero(fresh)
            size = np.diff(np.append(begin, len(part)))
            tie = size > sharers
            tie[:1] |= first_many
            key = mix(np.add.reduceat(mix(name), begin)).view(np.int64) if len(begin) else begin
            key = np.repeat(np.where(tie, name[begin], key), size)
            tie = np.repeat(tie, size)
            use = np.repeat(size > 1, size) & ~(tie & fresh)
            return pa.RecordBatch.from_arrays([pa.array(tie[use]), pa.array(key[use]), pa.array(name[use])], names=["tied", "a", "b"])

        for batch in batches:
            part, name = both = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            if not len(part):
                continue
            part, name = both = both[:, np.concatenate([[True], (part[1:] != part[:-1]) | (name[1:] != name[:-1])])]
            last = int(np.searchsorted(part, part[-1]))
            if len(part) - last > sharers or (many and last == 0):
                yield closed(part, name, many)
                if last:
                    many = False
                held, many = both[:, last : last + 1], many or len(part) - last > sharers
            else:
                yield closed(part[:last], name[:last], many)
                held, many = both[:, last:], False
        yield closed(*held, many)

    def tie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows sorted by key: ties between the sets of each key that may be similar."""

        def closed(table: pa.Table) -> pa.RecordBatch:
            key, name = table["a"].to_numpy(), table["b"].to_numpy()
            begin = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
            i = j = begin[:0]
            if len(key):
                known = Sketched(table["n"].to_numpy(), table["sketch"].combine_chunks(), least)
                i, j = sharer_ties(begin, np.diff(np.append(begin, len(key))), known)
            pairs = np.unique(np.stack([name[i], name[j]]), axis=1)
            return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])

        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if held is None else pa.concat_tables([held, table]).combine_chunks()
            key = table["a"].to_numpy()
            last = int(np.searchsorted(key, key[-1])) if len(key) else 0
            yield closed(table.slice(0, last).combine_chunks())
            held = table.slice(last)
        if held is not None:
            yield closed(held.combine_chunks())

    sets = written(rows.mapInArrow(measure, "doc_id long, n_shingles long, set long, sketch binary"), "jaccard-sets")
    named = sets.where("doc_id is not null and set is not null")
    nodes = written(named.groupBy("set").agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch")), "jaccard-nodes")
    parts = rows.where("doc_id is not null").mapInArrow(cut, "part long, set long")
    shared = written(parts.repartition("part").sortWithinPartitions("part", "set").mapInArrow(share, "tied boolean, a long, b long"), "jaccard-shared")
    sharers = shared.where("not tied").select("a", "b").distinct().join(nodes.select(F.col("set").alias("b"), "n", "sketch"), "b")
    ties = sharers.repartition("a").sortWithinPartitions("a").select("a", "b", "n", "sketch").mapInArrow(tie, "a long, b long")
    ties = ties.union(shared.where("tied").select("a", "b"))
    pools = written(components(ties).select(F.col("node").alias("set"), F.col("component").alias("pool")).join(nodes.drop("sketch"), "set"), "jaccard-pools")

    blocks = F.greatest(F.least(F.ceil(F.count("*") / block_texts), F.lit(MOST_BLOCKS)), F.ceil(F.sum("n") / BLOCK_SHINGLES)).cast("int")
    sized = written(pools.groupBy("pool").agg(blocks.alias("blocks")), "jaccard-blocks")
    dealt = pools.join(sized, "pool").withColumn("block", F.pmod(F.xxhash64("set"), "blocks").cast("int"))
    dealt = written(dealt.select(F.col("node").alias("doc_id"), "set", "pool", "block", "blocks"), "jaccard-dealt")
    pairs = rows.join(dealt.where("blocks > 0"), "doc_id").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = pairs.select("pool", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", F.col("doc_id").alias("node"), "set", "text")
    links = pairs.groupBy("pool", "i", "j").applyInArrow(_pool_links(size, least), "a long, b long")

    with pruned_joins(documents.sparkSession):  # most texts are in no pool and needn't be shuffled
        links = written(links, "jaccard-links")
    classes = components(links).select("node", "component")
    known = written(nodes.join(classes, "node", "left").select("set", F.coalesce("component", "node").alias("component_id")), "jaccard-classes")
    return sets.join(known, "set", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents whose three-word shingles agree to nine tenths."""
    return near_duplicates(read_table(spark, folder, "documents"), size=3, least=Fraction(9, 10))


def keep_one_of_each(documents: DataFrame, size: int = 5, least: Fraction = Fraction(8, 10)) -> DataFrame:
    """The documents without those that are near duplicates of one with a smaller id."""
    found = near_duplicates(documents, size, least)
    dropped = written(found.where("doc_id <> component_id").select(F.col("doc_id").alias("doc_id")), "jaccard-dropped")
    return documents.join(dropped, "doc_id", "left_anti").select(*documents.columns)
