"""Fill-in-the-middle on small made-up rows, compared with a plain implementation."""

from __future__ import annotations

import hashlib
import re

from wardline.llm import infill

# Made-up texts: marks inside, no letters, accents, a long one of several pieces.
TEXTS = {
    1: "one two three, four", 2: "", 3: None, 4: "a <P> inside", 5: "ünï çode 日本 text\r\n", 6: "x", 7: "   ", 8: "word, " * 20_000,
    **{i: f"Text number {i} has some more words; and {'x' * i}." for i in range(9, 80)},
}


def plain(doc_id: int, text: str | None) -> tuple:
    text = text or ""
    tokens = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    h = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[i : i + 8], 16) for i in range(0, 32, 8))
    a, b = sorted((h1 % (len(tokens) + 1), h2 % (len(tokens) + 1)))
    p, m, s = ("".join(t) for t in (tokens[:a], tokens[a:b], tokens[b:]))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= 90:
        return doc_id, len(tokens), "plain", None, None, text
    if h4 % 100 < 20:
        return doc_id, len(tokens), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return doc_id, len(tokens), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_infill_equals_a_plain_implementation(spark):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in TEXTS.items()], "doc_id long, text string, form string").repartition(3)
    found = {r.doc_id: r for r in infill.digests(infill.pieces(docs)).collect()}
    whole = {r.doc_id: r for r in infill.outputs(infill.pieces(docs)).collect()}
    assert len(found) == len(whole) == len(TEXTS)
    for doc_id, text in TEXTS.items():
        *head, output = plain(doc_id, text)
        assert tuple(found[doc_id]) == (*head, sha(output), sha(text or "")), doc_id
        assert (whole[doc_id].form, whole[doc_id].output) == (head[2], output)
    assert {r.form for r in found.values()} == {"plain", "psm", "spm"}


def test_infill_keeps_repeated_rows_null_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(7, "same text")] * 3 + [(None, "no id"), (None, None)], "doc_id long, text string")
    found = infill.digests(infill.pieces(docs)).collect()
    assert len(found) == 5 and len({tuple(r) for r in found}) == 3
    assert sorted(r.restored_sha256 for r in found) == sorted([sha("same text")] * 3 + [sha("no id"), sha("")])
    assert infill.digests(infill.pieces(docs.limit(0))).count() == 0
