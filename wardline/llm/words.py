"""Vectorised splitting and hashing of words, lines and shingles over Arrow text columns.

Texts are handled as UTF-8 bytes in slices of bounded size, so a task's memory follows the
slice (or its single longest text), not the batch. Words are runs of bytes other than space,
tab, line feed, vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000
SLICE_TEXTS = 4096  # a text's index fits the upper 12 bits of a key
LOW_BITS = np.uint64((1 << 52) - 1)
WORD_BREAKS = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LINE_BREAKS = np.arange(256) == 10
SAME = np.arange(256, dtype=np.uint8)
LOWER = np.where((SAME >= 65) & (SAME <= 90), SAME + 32, SAME).astype(np.uint8)
BASE = 0x9E3779B97F4A7C15 | 1


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers whose output bits all depend on every input bit."""
    x = np.asarray(x, dtype=np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_KEYS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
_powers: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i < n; only tables for slices of the usual size are kept."""
    if n <= SLICE_BYTES + 1 and _powers:
        return _powers["up"], _powers["down"]
    made = {}
    for name, base in (("up", BASE), ("down", pow(BASE, -1, 1 << 64))):
        steps = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        made[name] = np.multiply.accumulate(steps)
    if n <= SLICE_BYTES + 1:
        _powers.update(made)
    return made["up"], made["down"]


@dataclass
class Texts:
    """Consecutive texts as one byte array; text i is data[offsets[i]:offsets[i + 1]]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def sums(self, per_byte: np.ndarray) -> np.ndarray:
        """Sum of a per-byte number over each text."""
        total = np.concatenate([[0], np.cumsum(per_byte, dtype=np.int64)])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


@dataclass
class Spans:
    """Runs of bytes between breaks: the text each lies in, its byte range and (optionally) its hash."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray


def slices(column: pa.Array | pa.ChunkedArray, max_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """The column's texts (null: empty) in slices of at most max_bytes or one text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    ends = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    held = column.buffers()[2]
    data = np.frombuffer(held, dtype=np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(ends, ends[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), first + SLICE_TEXTS, len(column))
        yield Texts(first, data[ends[first] : ends[last]], ends[first : last + 1] - ends[first])
        first = last


def hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold: np.ndarray = SAME) -> np.ndarray:
    """64-bit hash of each byte range after the byte mapping fold."""
    n = len(data)
    up, down = _power_tables(n + 1)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(BYTE_KEYS[fold][data] * up[:n], out=total[1:])
    return mix((total[end] - total[start]) * down[start])


def ragged(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The positions start[0], start[0] + 1, ... of every range, one range after another."""
    before = np.cumsum(length) - length
    return np.repeat(start - before, length) + np.arange(int(length.sum()))


def spans(texts: Texts, breaks: np.ndarray = WORD_BREAKS, fold: np.ndarray = SAME, hashed: bool = True) -> Spans:
    """The runs of non-break bytes of every text, hashed after the byte mapping fold."""
    data, n = texts.data, len(texts.data)
    if not n:
        none = np.zeros(0, np.int64)
        return Spans(none, none, none, np.zeros(0, np.uint64))
    inside = ~breaks[data]
    edge = np.zeros(n + 1, dtype=bool)
    edge[texts.offsets] = True
    start, end = inside.copy(), inside.copy()
    start[1:] &= ~inside[:-1] | edge[1:n]
    end[:-1] &= ~inside[1:] | edge[1:n]
    start, end = np.flatnonzero(start), np.flatnonzero(end) + 1
    text = np.searchsorted(texts.offsets, start, side="right") - 1
    key = np.zeros(0, np.uint64)
    if hashed:
        key = hashes(data, start, end, fold)
    return Spans(text, start, end, key)


def shingles(words: Spans, size: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Position of the first word and hash of every run of `size` words within one text.

    With short, a text of fewer words gives its whole word sequence as one shingle.
    """
    n = len(words.key)
    at = np.arange(max(0, n - size + 1))
    at = at[words.text[at] == words.text[at + size - 1]] if len(at) else at
    total = np.zeros(len(at), dtype=np.uint64)
    for i in range(size):
        total = total * np.uint64(BASE) + words.key[at + i]
    key = mix(total + np.uint64(size))
    if short and n:
        first = np.flatnonzero(np.concatenate([[True], words.text[1:] != words.text[:-1]]))
        count = np.diff(np.append(first, n))
        first, count = first[count < size], count[count < size]
        total = np.zeros(len(first), dtype=np.uint64)
        for i in range(size - 1):
            here = i < count
            total[here] = total[here] * np.uint64(BASE) + words.key[first[here] + i]
        at = np.concatenate([at, first])
        key = np.concatenate([key, mix(total + count.astype(np.uint64))])
    return at, key


def keyed(text: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Text index and 52 bits of the hash in one sortable integer."""
    return (text.astype(np.uint64) << np.uint64(52)) | (key & LOW_BITS)


def repeated(text: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item: does its text hold an equal one; does an equal one stand before it."""
    both = keyed(text, key)
    order = np.argsort(both, kind="stable")
    same = both[order][1:] == both[order][:-1]
    any_equal, earlier = np.zeros(len(both), dtype=bool), np.zeros(len(both), dtype=bool)
    earlier[order[1:][same]] = True
    any_equal[order[1:][same]] = True
    any_equal[order[:-1][same]] = True
    return any_equal, earlier


def code_points(data: np.ndarray) -> np.ndarray:
    """1 for each byte that begins a character."""
    return (data & 0xC0) != 0x80
