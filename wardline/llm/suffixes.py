"""Exact removal of repeated passages with suffix arrays built by difference covers.

Two equal strings of `length` bytes have the same seed: the least hash among their short grams. A first
scan finds the seeds that more than one text has. A second one cuts out the text around those seeds and
brings equal seeds together, so equal strings always meet. There strings whose hash stands alone are set
aside, and the suffixes of the remaining text are sorted by a difference cover: sampled positions are named
by triples of words, the names are sorted by triples again, and the remaining positions are merged in
through their sampled followers. Neighbours in that order with equal prefixes are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.common import read_table
from wardline.llm.words import Texts, hashes, mix, ragged, slices

LENGTH = 50
GRAM = 16  # bytes of a seed: two words
SLICE = 256_000
FILTER_BITS = 28  # the filter of shared seeds takes 2**28 bits at every corpus size
HELD_SEEDS = 2_000_000
HELD_BYTES = 24_000_000  # of pieces in a task before they leave it
SORTED_BYTES = 1_000_000  # of pieces whose suffixes are sorted at a time
WORD, TRIPLE = 8, 24
FARTHEST = TRIPLE * 2 + WORD * 2  # bytes past a string's start at which a name may be asked for
STEP = np.uint64(0x9E3779B97F4A7C15)


def words_at(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on (zeros after the end) as a number that sorts like them."""
    word = np.concatenate([data, np.zeros(WORD - 1, np.uint8)]).astype(np.uint64)
    for size in (1, 2, 4):
        word = (word[:-size] << np.uint64(8 * size)) | word[size:]
    return word


def seed_runs(texts: Texts, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings of `length` bytes with one seed: text, first start, number of strings, seed."""
    none = np.zeros(0, dtype=np.int64)
    if len(texts.data) < length:
        return none, none, none, none.astype(np.uint64)
    word, grams = words_at(texts.data), length - GRAM + 1
    least = mix(word[:-WORD] * STEP + mix(word[WORD:]))
    seen = 1
    while seen < grams:
        step = min(seen, grams - seen)
        least = np.minimum(least[:-step], least[step:])
        seen += step
    least = least[: len(texts.data) - length + 1]
    count = np.maximum(np.diff(texts.offsets) - length + 1, 0)
    at = ragged(texts.offsets[:-1], count)
    text = np.repeat(np.arange(len(texts)), count)
    seed = least[at]
    if not len(seed):
        return none, none, none, seed
    new = np.ones(len(at), dtype=bool)
    new[1:] = (seed[1:] != seed[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    inside = np.arange(len(at)) - np.repeat(first, np.diff(np.append(first, len(at))))
    first = np.flatnonzero(inside % grams == 0)  # periodic texts: no run is longer than a seed's reach
    return text[first], at[first], np.diff(np.append(first, len(at))), mix(seed[first] + STEP)


def _at_most_twice(seeds: np.ndarray) -> np.ndarray:
    """The sorted seeds without third and further copies."""
    seeds = np.sort(seeds)
    keep = np.ones(len(seeds), dtype=bool)
    keep[2:] = seeds[2:] != seeds[:-2]
    return seeds[keep]


def _parts(texts: DataFrame) -> int:
    """Bits of a seed that say where it is worked on: a few parts for every shuffle partition."""
    partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(16, max(6, (4 * partitions).bit_length()))


def _ends(seeds: np.ndarray, bits: int) -> list[int]:
    """The bounds of the parts in sorted seeds."""
    return [0, *np.searchsorted(seeds >> np.uint64(64 - bits), np.arange(1, (1 << bits) + 1).astype(np.uint64)).tolist()]


def _by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[bytes]]]:
    """All packets of each part, from rows (part, packet) sorted by part."""
    now, held = None, []
    for batch in batches:
        for part, packet in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if part != now and held:
                yield now, held
                held = []
            now = part
            held.append(packet)
    if held:
        yield now, held


def shared_seeds(texts: DataFrame, length: int = LENGTH) -> np.ndarray:
    """A filter of fixed size that holds the seeds which more than one text has, and a few others.

    It only keeps text back that has no repeat. A corpus with more shared seeds than it can tell apart
    sends more text on, at most about four times its own size.
    """
    bits = _parts(texts)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(held: np.ndarray) -> pa.RecordBatch:
            bounds = _ends(held, bits)
            return pa.RecordBatch.from_arrays([pa.array(range(1 << bits), pa.int64()), pa.array([held[a:b].tobytes() for a, b in zip(bounds, bounds[1:], strict=False)], pa.binary())], names=["part", "seeds"])

        held, fresh = [], 0
        for batch in batches:
            for piece in slices(batch.column("text"), SLICE):
                text, _, _, seed = seed_runs(piece, length)
                order = np.lexsort((text, seed))
                text, seed = text[order], seed[order]
                once = np.ones(len(seed), dtype=bool)
                once[1:] = (seed[1:] != seed[:-1]) | (text[1:] != text[:-1])
                held.append(seed[once])
                fresh += len(held[-1])
                if fresh > HELD_SEEDS:
                    yield rows(_at_most_twice(np.concatenate(held)))
                    held, fresh = [], 0
        if held:
            yield rows(_at_most_twice(np.concatenate(held)))

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, packets in _by_part(batches):
            seeds = np.sort(np.frombuffer(b"".join(packets), dtype=np.uint64))
            found = np.zeros(1 << (FILTER_BITS - bits), dtype=bool)
            found[(seeds[1:][seeds[1:] == seeds[:-1]] >> np.uint64(64 - FILTER_BITS)).astype(np.int64) & (len(found) - 1)] = True
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int64()), pa.array([np.packbits(found).tobytes()], pa.binary())], names=["part", "bits"])

    found = texts.select("text").mapInArrow(find, "part long, seeds binary").where(F.octet_length("seeds") > 0)
    marked = found.repartition("part").sortWithinPartitions("part").mapInArrow(mark, "part long, bits binary")
    out = np.zeros(1 << (FILTER_BITS - 3), dtype=np.uint8)
    size = len(out) >> bits
    for row in marked.toLocalIterator():
        out[row.part * size : (row.part + 1) * size] = np.frombuffer(row.bits, np.uint8)
    return out


def _ranks(key: np.ndarray) -> np.ndarray:
    """The place of each item among the distinct ones, from 1."""
    order = np.argsort(key)
    in_order = key[order]
    new = np.zeros(len(order), dtype=bool)
    new[1:] = in_order[1:] != in_order[:-1]
    out = np.empty(len(order), dtype=np.uint64)
    out[order] = np.cumsum(new) + 1
    return out


def _joined(ranks: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """One number for each row of ranks that sorts like the row; a single sort of it replaces one for each column."""
    for other in others:
        bits = int(other.max(initial=0)).bit_length()
        if int(ranks.max(initial=0)).bit_length() + bits > 64:
            ranks = _ranks(ranks)
        ranks = (ranks << np.uint64(bits)) | other
    return ranks


def _below(own: tuple[np.ndarray, ...], others: tuple[np.ndarray, ...]) -> np.ndarray:
    """For each own row of ranks the number of other rows below it."""
    n = len(own[0])
    rows = _joined(*(np.concatenate(pair) for pair in zip(own, others, strict=True)))
    return np.searchsorted(np.sort(rows[n:]), rows[:n])


def suffix_order(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The places in `starts` ordered by the text from there on, compared over at least 72 bytes.

    Positions count in words of eight bytes; those whose word number isn't a multiple of three are the
    sample. From any two positions, at most two words on, both are sampled.
    """
    word = _ranks(words_at(np.concatenate([data, np.zeros(FARTHEST + TRIPLE, np.uint8)])))
    kind = (np.arange(len(data) + FARTHEST) // WORD) % 3
    sample = np.flatnonzero(kind)
    name = np.zeros(len(kind) + 2 * TRIPLE, dtype=np.uint64)
    name[sample] = _ranks(_joined(word[sample], word[sample + WORD], word[sample + 2 * WORD]))
    wanted = np.zeros(len(kind), dtype=bool)
    for ahead in (0, WORD, 2 * WORD):
        wanted[starts + ahead] = True
    sample = np.flatnonzero(wanted & (kind > 0))
    rank = np.zeros(len(kind), dtype=np.uint64)
    rank[sample] = _ranks(_joined(name[sample], name[sample + TRIPLE], name[sample + 2 * TRIPLE]))
    rest, one, two = (starts[kind[starts] == k] for k in range(3))
    sampled = np.concatenate([one, two])
    sampled = sampled[np.argsort(rank[sampled])]
    rest = rest[np.argsort(_joined(word[rest], rank[rest + WORD]))]
    below = _below((word[rest], rank[rest + WORD]), (word[one], rank[one + WORD]))
    below += _below((word[rest], word[rest + WORD], rank[rest + 2 * WORD]), (word[two], word[two + WORD], rank[two + 2 * WORD]))
    return np.insert(sampled, below, rest)


def found_twice(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which starts have a string of `length` bytes that others have too; equal hashes may bring in a few more."""
    name = hashes(data, starts, starts + length)
    twice = np.sort(name)
    twice = twice[1:][twice[1:] == twice[:-1]]
    return np.flatnonzero(twice[np.minimum(np.searchsorted(twice, name), len(twice) - 1)] == name) if len(twice) else np.zeros(0, np.int64)


def first_owners(data: np.ndarray, starts: np.ndarray, owner: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """For each start the least owner of an equal string of `length` bytes; owner has one for each start.

    Most strings stand alone, so only the text under the others is put in order.
    """
    out, again = owner.astype(np.int64), found_twice(data, starts, length)
    if not len(again):
        return out
    steps = np.bincount(starts[again], minlength=len(data) + 1) - np.bincount(starts[again] + length, minlength=len(data) + 1)
    under = np.cumsum(steps)[:-1] > 0
    data, starts, owner = data[under], (np.cumsum(under) - 1)[starts[again]], owner[again]
    place = np.zeros(len(data), dtype=np.int64)
    place[starts] = np.arange(len(starts))
    order = suffix_order(data, starts)
    word = words_at(data)
    new = np.arange(len(order)) == 0
    for ahead in [*range(0, length - WORD, WORD), length - WORD]:
        here = word[order + ahead]
        new[1:] |= here[1:] != here[:-1]
    at, first = place[order], np.flatnonzero(new)
    out[again[at]] = np.repeat(np.minimum.reduceat(owner[at], first), np.diff(np.append(first, len(order))))
    return out


PLACES = ("doc_id", "version", "start")
SPAN = "doc_id long, version int, first long, last long"


def _packets(slices_held: list[tuple], bits: int) -> pa.RecordBatch:
    """The held pieces, equal ones once with all their places, sorted by seed and packed by part."""
    seed, name, places = (np.concatenate(x) for x in list(zip(*slices_held, strict=True))[:3])
    order = np.lexsort((name, seed))
    seed, name, places = seed[order], name[order], places[order]
    new = np.arange(len(seed)) == 0
    new[1:] = (seed[1:] != seed[:-1]) | (name[1:] != name[:-1])
    first = np.flatnonzero(new)
    piece = pa.concat_arrays([x[3] for x in slices_held]).take(pa.array(order[first]))
    ends = pa.array(np.append(first, len(seed)).astype(np.int32))
    lists = [pa.ListArray.from_arrays(ends, pa.array(places[c])) for c in PLACES]
    rows = pa.RecordBatch.from_arrays([pa.array(seed[first]), piece, *lists], names=["seed", "piece", *PLACES])
    bounds, packets = _ends(seed[first], bits), []
    for part in np.flatnonzero(np.diff(bounds)).tolist():
        out = pa.BufferOutputStream()
        with pa.ipc.new_stream(out, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            writer.write_batch(rows.slice(bounds[part], bounds[part + 1] - bounds[part]))
        packets.append((part, out.getvalue().to_pybytes()))
    parts, packets = zip(*packets, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(parts, pa.int64()), pa.array(packets, pa.binary())], names=["part", "pieces"])


def shared_pieces(texts: DataFrame, known: np.ndarray, length: int = LENGTH) -> DataFrame:
    """The text around the seeds in the filter `known`, and where each piece stands, packed by parts of the seeds.

    Equal pieces of a task travel once, so a passage that many documents share stays small.
    """
    held, bits = texts.sparkSession.sparkContext.broadcast(known), _parts(texts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, found, size = held.value, [], 0
        for batch in batches:
            docs, versions = (batch.column(c).to_numpy() for c in ("doc_id", "version"))
            for part in slices(batch.column("text"), SLICE):
                text, start, count, seed = seed_runs(part, length)
                at = seed >> np.uint64(64 - FILTER_BITS)
                shared = (wanted[(at >> np.uint64(3)).astype(np.int64)] >> (np.uint64(7) - (at & np.uint64(7))).astype(np.uint8)) & 1 > 0
                text, start, count, seed = text[shared], start[shared], count[shared] + length - 1, seed[shared]
                if not len(seed):
                    continue
                places = np.empty(len(seed), dtype=[("doc_id", np.int64), ("version", np.int32), ("start", np.int64)])
                places["doc_id"], places["version"] = docs[part.first + text], versions[part.first + text]
                places["start"] = start - part.offsets[text]
                ends = np.concatenate([[0], np.cumsum(count)]).astype(np.int32)
                piece = pa.Array.from_buffers(pa.binary(), len(seed), [None, pa.py_buffer(ends), pa.py_buffer(part.data[ragged(start, count)])])
                found.append((seed, hashes(part.data, start, start + count), places, piece))
                size += int(ends[-1])
                if size > HELD_BYTES:
                    yield _packets(found, bits)
                    found, size = [], 0
        if found:
            yield _packets(found, bits)

    return texts.mapInArrow(run, "part long, pieces binary")


def _repeats(rows: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """The spans of the rows' pieces that documents with smaller ids hold too; all rows of each seed are here."""
    of = np.repeat(np.arange(len(rows)), pc.list_value_length(rows.column("doc_id")).to_numpy())
    doc, version, start = (rows.column(c).flatten().to_numpy() for c in PLACES)
    texts = pc.dictionary_encode(rows.column("piece"))
    of = texts.indices.to_numpy()[of]
    bounds = np.frombuffer(texts.dictionary.buffers()[1], np.int32)[texts.dictionary.offset :][: len(texts.dictionary) + 1].astype(np.int64)
    data = np.frombuffer(texts.dictionary.buffers()[2], np.uint8)[: bounds[-1]]
    least = np.full(len(texts.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(least, of, doc)
    count = np.diff(bounds) - length + 1
    first = first_owners(data, ragged(bounds[:-1], count), np.repeat(least, count), length)
    before = np.cumsum(count) - count
    seen = np.flatnonzero(np.minimum.reduceat(first, before)[of] < doc)  # places with a repeat
    of, doc, version, start = of[seen], doc[seen], version[seen], start[seen]
    place = np.repeat(np.arange(len(of)), count[of])
    ahead = ragged(np.zeros(len(of), np.int64), count[of])
    again = np.flatnonzero(first[before[of][place] + ahead] < doc[place])
    place, ahead = place[again], ahead[again]
    new = np.ones(len(again), dtype=bool)
    new[1:] = (place[1:] != place[:-1]) | (ahead[1:] != ahead[:-1] + 1)
    begin = np.flatnonzero(new)
    end = np.append(begin[1:], len(again)) - 1
    columns = [doc[place[begin]], version[place[begin]], start[place[begin]] + ahead[begin], start[place[begin]] + ahead[end] + length] if len(again) else [[]] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64()), strict=True)], names=["doc_id", "version", "first", "last"])


def repeated_spans(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """doc_id, version, first and last (exclusive) of byte ranges that documents with smaller ids hold too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, packets in _by_part(batches):
            table = pa.concat_tables([pa.ipc.open_stream(x).read_all() for x in packets])
            order = np.argsort(table.column("seed").to_numpy(), kind="stable")
            seed = table.column("seed").to_numpy()[order]
            size = np.cumsum(pc.binary_length(table.column("piece")).to_numpy()[order])
            first = 0
            while first < len(order):  # whole seeds, as many as fit the work arrays
                last = int(np.searchsorted(size, size[first] + SORTED_BYTES))
                last = int(np.searchsorted(seed, seed[min(last, len(seed) - 1)])) if last < len(seed) else last
                last = last if last > first else int(np.searchsorted(seed, seed[first], side="right"))
                yield _repeats(table.take(pa.array(order[first:last])).combine_chunks().to_batches()[0], length)
                first = last

    return pieces.repartition("part").sortWithinPartitions("part").mapInArrow(run, SPAN)


def remove_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """doc_id, kept (the text's bytes that remain), n_bytes, n_removed and n_spans (maximal removed runs) of every row.

    A byte goes if a string of `length` bytes around it also starts in a document with a smaller id, judged
    on the texts as they came. Null texts count as empty, shorter texts stay whole. Rows of one id don't
    remove text from each other; a row without an id stays whole and removes nothing. Other columns are
    not carried. `length` may be 16 to 72 bytes.
    """
    if not GRAM <= length <= 3 * TRIPLE:
        raise ValueError("length must be from 16 to 72 bytes")
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("version", F.hash("text"))
    known = texts.where("doc_id is not null")
    spans = repeated_spans(shared_pieces(known.select("doc_id", "version", "text"), shared_seeds(known, length), length), length)
    by_text = spans.groupBy("doc_id", "version").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist(), strict=True):
                text, kept, end, removed, runs = text.as_buffer().to_pybytes(), [], 0, 0, 0
                for span in spans or ():
                    if span["first"] > end or not runs:
                        kept.append(text[end : span["first"]])
                        runs, start = runs + 1, span["first"]
                    else:
                        start = end
                    removed += max(0, span["last"] - start)
                    end = max(end, span["last"])
                out.append((b"".join([*kept, text[end:]]), len(text), removed, runs))
            kept, *numbers = zip(*out, strict=True) if out else ((),) * 4
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in numbers)], names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return texts.join(by_text.hint("shuffle_hash"), ["doc_id", "version"], "left").select("doc_id", "text", "spans").mapInArrow(cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without the 50-byte strings that earlier documents hold."""
    found = remove_repeats(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
