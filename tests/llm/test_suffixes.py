"""Removal of repeated strings on small made-up texts, compared with a search for every string."""

from __future__ import annotations

import random

import numpy as np
import pytest

from wardline.llm import suffixes

SCHEMA = "doc_id long, text string, version string, spans string"


def plain(rows: list[tuple], length: int) -> list[tuple]:
    first: dict[bytes, int] = {}
    texts = [(i, (text or "").encode()) for i, text, *_ in rows]
    for doc_id, text in texts:
        for at in range(len(text) - length + 1) if doc_id is not None else ():
            first[text[at : at + length]] = min(doc_id, first.get(text[at : at + length], doc_id))
    out = []
    for doc_id, text in texts:
        gone = np.zeros(len(text) + 1, dtype=bool)
        for at in range(len(text) - length + 1) if doc_id is not None else ():
            if first[text[at : at + length]] < doc_id:
                gone[at : at + length] = True
        runs = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        out.append((doc_id, bytes(b for b, g in zip(text, gone, strict=False) if not g), len(text), int(gone.sum()), runs))
    return out


def key(row: tuple) -> tuple:
    return (row[0] is None, row[0] or 0, row[1])


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up texts: passages and near copies in any order of ids, periodic texts, accents, repeated rows and odd ones."""
    rng = random.Random(5)

    def text(n: int) -> str:
        return " ".join(rng.choice(("an", "the", "ünï", "code", "日本", "of")) for _ in range(n))

    shared, out = [text(n) for n in (9, 12, 15, 40)], []
    for i in range(60):
        out.append((i * 7 % 61, text(rng.randint(0, 60)) + rng.choice(["", *shared]) + text(rng.randint(0, 20)) + rng.choice(["", *shared])))
    for i in range(61, 90):
        copy = list(out[i % 11][1])
        for _ in range(i % 3):
            copy[rng.randrange(len(copy))] = "#"
        out.append((i, "".join(copy)))
    out += [(200, "ab" * 400), (201, "b" + "ab" * 90), (202, "a" * 49), (203, "a" * 49), (204, "a" * 50), (205, "a" * 300), (206, "a" * 50)]
    out += [(300, None), (301, ""), (None, shared[3]), (None, None), out[40], out[40], (out[41][0], "another text of this id, " + shared[3])]
    return [(*r, "clash", "clash") for r in out]


@pytest.mark.parametrize("length,sorted_bytes", [(50, 1_000_000), (50, 3), (24, 2_000), (33, 50)])
def test_removal_equals_a_search_for_every_string(spark, monkeypatch, rows, length, sorted_bytes):
    monkeypatch.setattr(suffixes, "SORTED_BYTES", sorted_bytes)
    monkeypatch.setattr(suffixes, "HELD_BYTES", 20 * sorted_bytes)
    found = suffixes.remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(3), length).collect()
    found = sorted(((r.doc_id, bytes(r.kept), *r[2:]) for r in found), key=key)
    assert found == sorted(plain(rows, length), key=key)


def test_removal_of_nothing(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    assert suffixes.remove_repeats(docs.limit(0)).count() == 0
    assert [r.n_removed for r in suffixes.remove_repeats(docs.where("doc_id = 301")).collect()] == [0]


def test_suffixes_are_in_order():
    rng = np.random.default_rng(1)
    data = rng.integers(97, 99, 4000).astype(np.uint8)
    data[1000:1400], data[2000:2100] = data[100:500], 0
    starts = np.flatnonzero(rng.integers(0, 3, len(data) - 71))
    found = [data[i : i + 72].tobytes() for i in suffixes.suffix_order(data, starts)]
    assert len(found) == len(starts) and found == sorted(found)


def test_only_repeated_strings_are_put_in_order(monkeypatch):
    """Made-up random bytes with one passage of 80 given twice: 31 strings of 50, twice each."""
    data = np.random.default_rng(2).integers(97, 123, 20_000).astype(np.uint8)
    data[15_000:15_080] = data[3_000:3_080]
    sorted_starts, order = [], suffixes.suffix_order
    monkeypatch.setattr(suffixes, "suffix_order", lambda data, starts: sorted_starts.append(len(starts)) or order(data, starts))
    starts = np.arange(len(data) - 49)
    found = suffixes.first_owners(data, starts, starts // 10_000)
    assert np.flatnonzero(found != starts // 10_000).tolist() == list(range(15_000, 15_031))
    assert sorted_starts == [62]
