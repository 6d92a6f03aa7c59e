"""The sources' divergences on small made-up rows, compared with a plain count."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from wardline.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, value string"


def plain(rows: list[tuple], most: int) -> set[tuple]:
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, _ in rows:
        lang, source = lang or "", source or ""
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang, source].update(terms)
        documents[lang].update(set(terms))
    out = set()
    for (lang, source), own in counts.items():
        kept = [t for t, n in documents[lang].items() if n >= 3]
        every = sum((c for (a, _), c in counts.items() if a == lang), Counter())

        def share(count: Counter, term: str, kept: list[str] = kept) -> int:
            return 1 + 10**9 * (count[term] + 1) // (sum(count[t] for t in kept) + len(kept))

        def value(term: str, other: Counter, own: Counter = own, share=share) -> int:
            p, q = share(own, term), share(other, term)
            return (p - q) ** 2 // q

        pairs = [(sum(value(t, c) for t in kept), s) for (a, s), c in counts.items() if a == lang and s != source]
        terms = [(value(t, every), t) for t in kept if own[t] and share(own, t) > share(every, t)]
        for part, found in (("pair", pairs), ("term", sorted(terms, key=lambda x: (-x[0], x[1].encode()))[:most])):
            for rank, (v, item) in enumerate(sorted(found, key=lambda x: (-x[0], x[1].encode())), 1):
                out.add((lang, source, part, item, v, rank))
    return out


@pytest.mark.parametrize("held", [600_000, 50])
def test_divergence_equals_a_plain_count(spark, monkeypatch, held):
    rng = random.Random(3)
    words = [f"{a}{b}" for a in ("the", "Über", "an", "日本", "x") for b in ("", "s", "ing", "ed", "é")]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(0, 60))) + ",9", ("en", "de")[i % 2], f"s{i * i % 5}", "clash") for i in range(90)]
    rows += [(900, None, None, None, None), (901, "a lone text", None, "z", None), (902, "123 +", "en", "empty", None), (903, None, "xx", "one", None)]
    rows += [rows[3]] * 4
    monkeypatch.setattr(divergence, "HELD_ENTRIES", held)  # stripes leave the tasks early
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = divergence.source_divergence(docs, most_terms=7).collect()
    assert {tuple(r) for r in found} == plain(rows, 7)
    assert len(found) == len({tuple(r) for r in found})


def test_divergence_of_nothing_and_of_too_many_groups(spark):
    docs = spark.createDataFrame([(1, "text", "en", "a", None), (2, "text", "en", "b", None)], SCHEMA)
    assert divergence.source_divergence(docs.limit(0)).count() == 0
    with pytest.raises(ValueError, match="more than 1 pairs"):
        divergence.find_groups(docs, most=1)


def test_shares_are_exact_for_large_counts():
    import numpy as np

    for count, size in ((5 * 10**12, 8 * 10**15), (0, 1), (10**15, 10**15 + 7), (12, 13)):
        assert divergence.shares(np.array([count]), np.array([size]))[0] == 1 + 10**9 * (count + 1) // size
