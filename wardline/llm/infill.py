"""Fill-in-the-middle transformation: texts are rearranged so that a model learns to write a missing middle.

A text's prefix, middle and suffix leave the tasks as pieces keyed by row and place in the output. One
shuffle brings a row's pieces together; sorted within their partition they stream into the output's
digest, so no task holds more of a text than one piece. A second sort within the same partitions puts
them back into the text's own order, read off the marks in the output.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.common import read_table
from wardline.llm.words import Texts, code_points, slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SECTION = {PREFIX.encode(): 1, MIDDLE.encode(): 2, SUFFIX.encode(): 3}  # order of the sections in a text
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
PIECE_UNITS = 8192  # units (words or single characters) in a piece
BATCH_BYTES = 4_000_000
LETTERS = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])

HEAD = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string"
PIECES = f"row long, place long, body binary, {HEAD}"


@dataclass(frozen=True)
class Split:
    """How texts are cut: `seed` draws the cuts, `infilled` % of the texts are rearranged, `suffix_first` % of those as spm."""

    seed: int = 1
    infilled: int = 90
    suffix_first: int = 20

    def draw(self, doc_id: int | None) -> tuple[int, int, int, int]:
        """Four numbers that depend on the seed and the id alone (a null id counts as an empty one)."""
        digest = hashlib.sha256(f"{self.seed}:{'' if doc_id is None else doc_id}".encode()).digest()
        return tuple(int.from_bytes(digest[i : i + 4], "big") for i in (0, 4, 8, 12))


def units(texts: Texts) -> np.ndarray:
    """Where the units begin: runs of ASCII letters, and every other character by itself."""
    letter = LETTERS[texts.data]
    begins = code_points(texts.data)
    inner = np.zeros(len(texts.data), dtype=bool)
    inner[1:] = letter[1:] & letter[:-1]
    inner[texts.offsets[:-1][np.diff(texts.offsets) > 0]] = False
    return np.flatnonzero(begins & ~inner)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _batches(rows: Iterable[tuple], schema: pa.Schema, body: int | None = None) -> Iterator[pa.RecordBatch]:
    """The rows in batches of bounded size; `body` is the place of the bytes that count."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 200 + len((row[body] if body is not None else None) or b"")
        if size > BATCH_BYTES:
            yield _batch(held, schema)
            held, size = [], 0
    if held:
        yield _batch(held, schema)


def _arrow(ddl: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in ddl.split(", "))])


def pieces(documents: DataFrame, split: Split = Split()) -> DataFrame:
    """The rearranged texts as pieces: row, place and body; place 0 describes the row in the other columns.

    Bodies in order of place, joined, are the output. A null text counts as empty. Empty texts, texts that
    hold a mark and the share left out by `split` stay plain: as they were. Every input row has its own
    `row`, so repeated rows and ids are kept apart. Other columns are not carried.
    """
    schema = _arrow(PIECES)

    def rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        ids, keys = batch.column("doc_id").to_pylist(), batch.column("row").to_pylist()
        column = batch.column("text")
        marked = np.zeros(len(batch), dtype=bool)
        for mark in (PREFIX, SUFFIX, MIDDLE):
            marked |= pc.fill_null(pc.match_substring(column, mark), False).to_numpy(zero_copy_only=False)
        for texts in slices(column):
            held, at = texts.data.tobytes(), units(texts)
            chars = np.concatenate([[0], np.cumsum(code_points(texts.data))])
            bounds = np.searchsorted(at, texts.offsets)
            for i in range(len(texts)):
                first, last, row = int(bounds[i]), int(bounds[i + 1]), keys[texts.first + i]
                doc_id, n = ids[texts.first + i], last - first
                h1, h2, h3, h4 = split.draw(doc_id)
                cuts = [0, *sorted((h1 % (n + 1), h2 % (n + 1))), n]
                form = "plain" if not n or marked[texts.first + i] or h3 % 100 >= split.infilled else "spm" if h4 % 100 < split.suffix_first else "psm"

                def byte(unit: int, first: int = first, n: int = n, end: int = int(texts.offsets[i + 1])) -> int:
                    return int(at[first + unit]) if unit < n else end

                size = [int(chars[byte(b)] - chars[byte(a)]) for a, b in zip(cuts, cuts[1:], strict=False)]
                yield (row, 0, None, doc_id, n, form, *((None, None) if form == "plain" else size[:2]), None)
                section = dict(zip((PREFIX, MIDDLE, SUFFIX), zip(cuts, cuts[1:], strict=False), strict=True))
                place = 0
                for mark in FORMS.get(form, ("",)):
                    start, end = section.get(mark, (0, n))
                    if mark:
                        place += 1
                        yield (row, place, mark.encode(), *[None] * 6)
                    for unit in range(start, end, PIECE_UNITS):
                        place += 1
                        yield (row, place, held[byte(unit) : byte(min(unit + PIECE_UNITS, end))], *[None] * 6)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches((r for batch in batches for r in rows(batch)), schema, 2)

    return documents.select("doc_id", "text", F.monotonically_increasing_id().alias("row")).mapInArrow(run, PIECES)


def _streamed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def outputs(found: DataFrame) -> DataFrame:
    """doc_id, form and output (the whole rearranged text) of every row of `pieces`."""
    whole = found.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("form").alias("form"),
        F.sort_array(F.collect_list(F.when(F.col("place") > 0, F.struct("place", F.col("body").cast("string").alias("body"))))).alias("parts"),
    )
    return whole.select("doc_id", "form", F.array_join("parts.body", "").alias("output"))


def restored_order(found: DataFrame) -> DataFrame:
    """The pieces with their places in the original texts, and each output's digest in its describing row.

    Only what the output holds decides: a mark says which section the pieces after it belong to.
    """
    schema = _arrow(PIECES)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        head, digest, section = None, None, 0
        for row in _streamed(batches):
            key, place, body = row[:3]
            if not place:
                if head:
                    yield (*head[:-1], digest.hexdigest())
                head, digest, section = row, hashlib.sha256(), 0
                continue
            digest.update(body)
            if head[5] != "plain" and body in SECTION:
                section = SECTION[body]
            else:
                yield (key, (section << 48) + place, body, *[None] * 6)
        if head:
            yield (*head[:-1], digest.hexdigest())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(rows(batches), schema, 2)

    return found.repartition("row").sortWithinPartitions("row", "place").mapInArrow(run, PIECES)


def digests(found: DataFrame) -> DataFrame:
    """Per row of `pieces`: its description, the output's SHA-256 and that of the text restored from the output."""
    schema = _arrow(f"{HEAD}, restored_sha256 string")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        head, digest = None, None
        for row in _streamed(batches):
            if row[1]:
                digest.update(row[2])
                continue
            if head:
                yield (*head, digest.hexdigest())
            head, digest = row[3:], hashlib.sha256()
        if head:
            yield (*head, digest.hexdigest())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(rows(batches), schema)

    return restored_order(found).sortWithinPartitions("row", "place").mapInArrow(run, f"{HEAD}, restored_sha256 string")


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Form, section lengths and digests of every rearranged document, and of the text rebuilt from it."""
    return digests(pieces(read_table(spark, folder, "documents")))
