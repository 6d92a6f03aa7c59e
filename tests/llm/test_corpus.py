"""Corpus operators on small made-up rows: brute-force comparisons, round trips and odd inputs."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wardline.llm import jaccard, language, mixing, pages, passages, pieces, quality, scoring, secrets, vectors
from wardline.llm.common import written

DOCS = "doc_id long, text string, lang string, source string"
WORDS = {
    "en": "the of and to in is that for with was this from have are not which their when there would".split(),
    "de": "der die und das nicht ist mit auf ein eine für wird auch werden nach über zwischen können müssen während".split(),
}
ODD = [(901, None, None, None), (902, "", "en", ""), (903, "123 +++", None, "a"), (None, "a text without an id", "en", "a")]


def prose(rng: random.Random, lang: str, n: int) -> str:
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(["", "", "", "s", "er", "ung"]) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Invented texts in two languages with exact and near copies, plus odd rows."""
    rng, out = random.Random(4), []
    for i in range(40):
        lang = ("en", "de")[i % 2]
        out.append((i, prose(rng, lang, rng.randint(2, 160)), lang, f"s{i % 3}"))
    for i in range(40, 70):
        words = out[i % 7][1].split(" ")
        for _ in range(i % 4):
            words[rng.randrange(len(words))] = "edited"
        out.append((i, " ".join(words), out[i % 7][2], "s0"))
    return out + ODD


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(*r, "clash") for r in rows], DOCS + ", score string").repartition(3)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("size,least,work", [
    (3, Fraction(9, 10), {}),
    (5, Fraction(8, 10), {}),
    (5, Fraction(8, 10), {"block_texts": 3}),  # pools of several blocks
    (5, Fraction(8, 10), {"sharers": 2}),  # parts with more sets than are compared by sketch
    (2, Fraction(1, 2), {}),
])
def test_jaccard_classes_equal_brute_force(spark, docs, rows, size, least, work):
    sets = {}
    for doc_id, text, *_ in rows:
        w = words_of(text)
        if doc_id is not None:
            sets[doc_id] = {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and len(sets[a] & sets[b]) >= least * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root):
            break
    batch = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(batch, 7)  # parts and keys go over the ends of batches
    try:
        found = {r.doc_id: r for r in jaccard.near_duplicates(docs, size, least, **work).collect()}
    finally:
        spark.conf.unset(batch)
    assert len(found) == len(rows) and found[None].component_id is None
    assert {i: found[i].component_id for i in sets} == root
    assert {i: found[i].n_shingles for i in sets} == {i: len(s) for i, s in sets.items()}


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 16))
    x = centres[rng.integers(0, 40, 400)] + 0.12 * rng.normal(size=(400, 16))
    x[5] = x[6]
    data = [(i, [float(v) for v in x[i]], i % 2) for i in range(400)]
    data[5], data[6] = (5, data[6][1], 0), (6, data[6][1], 0)
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, data[0][1], None), (904, [1.0, None] * 8, 1), (905, [1.0] * 4, 1)]
    got = {r.vec_id: r for r in vectors.near_vectors(spark.createDataFrame(data + odd, "vec_id long, embedding array<double>, label int")).collect()}
    assert len(got) == 406 and all(got[i].n_links == 0 and got[i].kept for i, *_ in odd)
    unit = np.array([d[1] for d in data])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    label = np.array([d[2] for d in data])
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    links = np.array([got[i].n_links for i in range(400)])
    assert (links <= near.sum(1)).all() and links.sum() >= 0.95 * near.sum() and got[5].n_links >= 1
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert vectors.near_vectors(empty).count() == 0


def test_vectors_given_twice_count_once(spark):
    rows = [(1, [1.0, 0.0, 0.1], 0), (2, [1.0, 0.0, 0.1], 0), (3, [1.0, 0.01, 0.1], 0), (4, [0.0, 1.0, 0.0], 0)]
    found = vectors.near_vectors(spark.createDataFrame(rows + rows[:1] * 2 + rows[2:3], "vec_id long, embedding array<double>, label int")).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in found) == [(1, 2, 1)] * 3 + [(2, 2, 1)] + [(3, 2, 1)] * 2 + [(4, 0, 4)]


@pytest.mark.parametrize("least", [Fraction(1, 4), Fraction(1, 2), Fraction(4, 5)])
def test_similar_texts_of_very_different_length_link(spark, least):
    rng = random.Random(4)
    made, expected = [], {}
    for pair in range(60):
        short = rng.randrange(5, 150)
        long = rng.randrange(short, 5 * short)
        begin = rng.randrange(long - short + 1)
        words = [f"w{pair}x{i}" for i in range(long)]
        made += [(2 * pair, " ".join(words)), (2 * pair + 1, " ".join(words[begin : begin + short]))]
        expected |= {2 * pair: 2 * pair, 2 * pair + 1: 2 * pair + (Fraction(short - 1, long - 1) < least)}
    found = jaccard.near_duplicates(spark.createDataFrame(made, "doc_id long, text string"), size=2, least=least).collect()
    assert {r.doc_id: r.component_id for r in found} == expected


def test_sets_without_common_shingles_share_no_keys():
    """Random sets whose sizes leave many parts empty: keys for those would tie half of a large corpus together."""
    rng = np.random.default_rng(3)
    count = rng.integers(150, 400, 500)
    offsets = np.concatenate([[0], np.cumsum(count)])
    tokens = np.concatenate([np.sort(rng.integers(0, 1 << 52, n).astype(np.uint64)) for n in count])
    which, keys = jaccard.part_keys(tokens, offsets, Fraction(8, 10))
    _, sets = np.unique(np.unique(np.stack([keys, which]), axis=1)[0], return_counts=True)
    assert (sets > 1).sum() < 20


def test_passages_found_between_documents(spark):
    rng = random.Random(9)
    fresh = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    shared = fresh(60)
    edited = " ".join("changed" if i in (20, 41) else w for i, w in enumerate(shared.split(" ")))
    made = [(1, fresh(80) + " " + shared + " " + fresh(30)), (2, fresh(10) + " " + shared), (3, edited + " " + fresh(90)), (4, fresh(200)), (5, None), (6, ""), (7, fresh(3))]
    found = passages.repeated_passages(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.other_id) for r in found} == {(2, 1), (3, 1)}
    assert all(abs((r.first_word - r.other_first_word) - {2: 10 - 80, 3: -80}[r.doc_id]) == 0 for r in found)


@pytest.mark.parametrize("first,gap,second", [(200, 400, 60), (1000, 2000, 300), (60, 400, 200)])
def test_passages_found_on_both_sides_of_a_gap(spark, first, gap, second):
    rng = random.Random(5)
    fresh = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    header, footer = fresh(first), fresh(second)
    made = [(i, f"{header} {fresh(gap)} {footer}") for i in (1, 2)]
    found = sorted((r.first_word, r.n_words) for r in passages.repeated_passages(spark.createDataFrame(made, "doc_id long, text string")).collect())
    assert len(found) == 2
    for (at, n), begin, size in zip(found, (0, first + gap), (first, second)):
        assert begin <= at <= begin + 7 and begin + size - 7 <= at + n <= begin + size


def test_passage_found_whose_runs_occur_singly_before(spark):
    rng = np.random.default_rng(3)
    words = lambda n: [f"w{i}" for i in rng.integers(0, 10**6, n)]
    passage = words(60)
    made = [(i, " ".join(words(40) + passage[i : i + 5] + words(40))) for i in range(56)]
    made += [(100, " ".join(words(30) + passage + words(90))), (101, " ".join(words(80) + passage + words(20)))]
    (found,) = passages.repeated_passages(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert (found.doc_id, found.other_id) == (101, 100) and found.n_words >= 46 and found.equal == 1
    assert 80 <= found.first_word <= 87 and found.first_word - found.other_first_word == 50


def test_every_copy_of_a_passage_found(spark):
    rng = random.Random(6)
    fresh = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    shared, twice = fresh(60), fresh(70)
    made = [(1, f"{twice} {shared} {twice}"), (2, f"{shared} {fresh(100)} {shared} {fresh(40)} {shared}"), (3, f"{twice} {fresh(150)} {twice}")]
    found = passages.repeated_passages(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.first_word // 10 * 10) for r in found) == [(2, 0), (2, 160), (2, 260), (3, 0), (3, 220)]
    assert all(r.n_words >= 46 for r in found)


def test_quality_counts_and_verdict(spark, docs):
    text = "Alpha beta gamma delta.\nAlpha beta gamma delta.\n\n# x | y"
    stats = quality.text_stats(next(quality.slices(quality.pa.array([text, "", None]))))
    assert [s.tolist() for s in stats] == [[12, 0, 0], [44, 0, 0], [2, 0, 0], [1, 0, 0], [8, 0, 0]]
    found = {r.doc_id: r for r in quality.judge(docs, quality.learn_profiles(docs), min_words=5).collect()}
    assert found[901].base_failed and not found[901].kept
    assert sum(r.kept for r in found.values()) > 50
    assert quality.judge(docs, quality.learn_profiles(docs.limit(0))).count() == docs.count()


def test_language_spans_and_held_out_accuracy(spark, docs):
    model = language.learn(docs.where("doc_id % 3 <> 1"))
    rng = random.Random(8)
    mixed = [(1, prose(rng, "en", 30) + " " + prose(rng, "de", 50), None, None)]
    row = language.identify(spark.createDataFrame(mixed, DOCS), model).first()
    assert row.lang_pred == "de" and [s.lang for s in row.lang_spans] == ["en", "de"] and abs(row.lang_spans[0].n_words - 30) <= 2
    held = language.identify(docs.where("doc_id % 3 = 1 and doc_id < 900 and length(text) > 60"), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in held]) > 0.95
    odd = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert [odd[i].lang_pred for i in (901, 902, 903)] == ["und"] * 3 and odd[901].score == 0
    assert {r.lang_pred for r in language.identify(docs, language.learn(docs.limit(0))).collect()} == {"und"}


def test_unlabelled_documents_stay(docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = language.keep_identified(unlabelled, language.learn(unlabelled)).collect()
    assert {r.doc_id for r in kept} == {r.doc_id for r in docs.collect()} - {901, 902, 903}


def test_preparation_handles_nulls_in_every_column(spark, docs):
    bare = docs.select("doc_id", "text", F.lit(None).cast("string").alias("lang"), F.lit(None).cast("string").alias("source"))
    for name, stage in corpus_pipeline.STAGES[:4]:
        bare = written(stage(spark, bare, ""), f"test-{name.replace(' ', '-')}")
    kept = [r.doc_id for r in bare.collect()]
    assert None in kept and {r.doc_id for r in docs.where("doc_id between 7 and 39").collect()} <= set(kept)


def test_path_search_equals_brute_force():
    rng = np.random.default_rng(2)
    scores = rng.normal(size=(9, 2)).astype(np.float32) * 3
    path = language.best_path(scores, np.array([6, 0, 3]), 2.0)
    value = lambda p, s: sum(s[i, k] for i, k in enumerate(p)) - 2.0 * sum(a != b for a, b in zip(p, p[1:]))
    for part in (slice(0, 6), slice(6, 9)):
        s, n = scores[part], len(scores[part])
        best = max(value([(c >> i) & 1 for i in range(n)], s) for c in range(1 << n))
        assert math.isclose(value(path[part].tolist(), s), best, rel_tol=1e-5)


def test_secret_found_and_masked(spark):
    # Made-up credentials and numbers.
    make = lambda i: f'some text token = "{random.Random(i).getrandbits(160):040x}" and order 4{i:015d} more'
    made = spark.createDataFrame([(i, make(i)) for i in range(30)] + [(90, None), (91, ""), (92, "nothing to see")], "doc_id long, text string")
    forest = secrets.train_forest(secrets.self_labelled(made))
    assert sorted(r.doc_id for r in secrets.scan(made, forest).collect()) == list(range(30))
    masked = {r.doc_id: r.text for r in secrets.redact(made, forest).collect()}
    assert masked[3] == re.sub("[0-9a-f]{40}", secrets.MASK, make(3)) and masked[90] is None and masked[92] == "nothing to see"
    assert secrets.scan(made, secrets.train_forest(secrets.self_labelled(made.limit(0)))).count() == 0


def test_short_and_wordy_passwords_found(spark):
    # Made-up credentials, and settings that hold none.
    taken = ['password = "correct-horse-battery-staple"', "passwd: hunt3r!", '"pwd": "p@ss,w0rd!x"', "api_key=kQzWvLmXpTrYbNsDf", "DB_PASSWORD='it\"s#9me'"]
    free = ["password: required", "token = os.environ[TOKEN]", "password=${DB_PASSWORD}", "author: Johnson-Smith"]
    known = [f"token = {random.Random(i).getrandbits(160):040x} and order 4{i:015d} more" for i in range(30)]
    for extra in ([], [f"{x} again" for x in taken + free] * 4):
        made = spark.createDataFrame(list(enumerate(known + extra)), "doc_id long, text string")
        forest = secrets.train_forest(secrets.self_labelled(made))
        told = spark.createDataFrame([(i, f"set {x} here") for i, x in enumerate(taken + free)], "doc_id long, text string")
        masked = [r.text for r in secrets.redact(told, forest).orderBy("doc_id").collect()]
        assert all(secrets.MASK in x for x in masked[: len(taken)]), masked
        if extra:
            assert masked[len(taken) :] == [f"set {x} here" for x in free]
            assert masked[0] == f'set password = "{secrets.MASK}" here' and masked[2] == f'set "pwd": "{secrets.MASK}" here'


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a model file")
def test_pieces_equal_the_library_and_come_back(spark, docs):
    from sentencepiece import SentencePieceProcessor

    extra = [(800, "  two  spaces \n\n\tx\r\nédité 日本 𝔘 " + "a" * 300, None, None), (801, "ab▁c", None, None)]
    frame = docs.drop("score").union(spark.createDataFrame(extra, DOCS))
    vocabulary = pieces.load_vocabulary(pieces.default_model())
    library = SentencePieceProcessor(model_file=pieces.default_model())
    coded = pieces.encode(frame.withColumn("copy", frame.text), vocabulary)
    for r in coded.collect():
        assert r.token_ids == (None if r.copy is None else library.encode(r.copy))
        assert r.round_trip == (r.doc_id != 801)
    back = pieces.decode(coded.where("doc_id <> 801"), vocabulary)
    assert back.where("not (text <=> copy)").count() == 0


def test_scores_equal_plain_counts(docs, rows):
    counts, base = Counter(), {}
    for _, text, *_ in rows:
        counts.update([*words_of(text), "\n"])
    total, kinds = sum(counts.values()), len(counts)
    for doc_id, text, *_ in rows:
        base[doc_id] = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in [*words_of(text), "\n"])
    found = scoring.score_texts(docs, docs).collect()
    assert all(math.isclose(r.base_score, base[r.doc_id], rel_tol=1e-9) and r.n_known == r.n_tokens and r.train_tokens == total for r in found)
    assert sum(r.score for r in found) > sum(r.base_score for r in found)
    chances = scoring.train(np.random.default_rng(0).integers(0, 9, (20, 20)), steps=20)
    assert np.allclose((10.0**chances).sum(axis=1), 1, atol=1e-4)


def test_an_end_token_that_tasks_do_not_hold_counts_once(spark, monkeypatch):
    monkeypatch.setattr(scoring, "LOOKED_UP", 0)
    texts = spark.createDataFrame([(i, "" if i else "one two") for i in range(60)], "doc_id long, text string")
    assert all(r.score <= 0 for r in scoring.score_texts(texts, texts).collect())


def test_mixing_meets_its_limit_and_loses_nothing(docs, rows):
    used = mixing.mix_sources(docs, max_passes=1.5, block_tokens=500)
    turns = Counter(r.doc_id for r in used.collect())
    assert set(turns) == {r[0] for r in rows} and max(turns.values()) <= 2
    shares = np.array([0.7, 0.2, 0.1, 0.0])
    assert math.isclose(mixing.passes(shares, mixing.tempered(shares, mixing.fit_exponent(shares, max_passes=3.0))).max(), 3.0, rel_tol=1e-6)
    flat = mixing.tempered(shares, mixing.fit_exponent(shares, target_entropy=1.4))
    assert math.isclose(mixing.entropy(flat), 1.4, rel_tol=1e-6)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_page_text_by_markup_and_by_difference(spark):
    # Made-up pages; the second pair has no marked article, so only differencing tells text from template.
    marked = "<html><head><title>t</title></head><body><nav>menu</nav><div class='ad'>buy</div><article><h1>A &amp; B</h1><p>one\n  <b>tw</b>o<br>three</p><div class=comments>me too</div></article><footer>f</footer></body>"
    plain = "<body><p>Site name</p><p>own text {}</p><p>All rights reserved</p></body>"
    made = [(1, "http://a.org/x/1", marked), (2, "http://b.org/n/1", plain.format(1)), (3, "http://b.org/n/2", plain.format(2)), (4, None, None), (5, "http://b.org/z", "")]
    found = {r.page_id: r.text for r in pages.extract(spark.createDataFrame(made, "page_id long, url string, html string").coalesce(1)).collect()}
    assert found[1] == "A & B one two three" and found[4] == "" and found[5] == ""
    assert {"own text 1" in found[2], "own text 2" in found[3]} == {True}
    a, b = pages.Page("h", "1", ["x", "p", "y"], [1, 1, 1], set()), pages.Page("h", "2", ["x", "q", "y"], [1, 1, 1], set())
    pages.difference(a, b)
    assert pages.main_text(a) == "p" and pages.main_text(b) == "q"


@pytest.mark.parametrize("source", [
    "<form id=f><nav>menu</nav><main>one two three</main></form>",
    "<p>Skip</p><form id=f><nav>menu</nav><div>one two three</div></form>",
    "<div class='site no-sidebar'><p>one two three</p></div>",
    "<div class='layout has-header'><article>one two three</article></div>",
    "<p>Skip</p><div class='content-sidebar'><article>one two three</article></div>",
    "<article>one two three</article><div class=sidebar><article>teaser</article></div>",
    "<p>one two three</p><div class=comments><article>a long comment about the text</article></div>",
    "<article>one two three<form>Your name</form></article><form>Search</form>",
    "<article><p class=ad>buy now<p>one two three</article>",
    "<article><ul><li class='share'>send<li>one<ul><li>two</ul><li>three</ul></article>",
    "<article><table><tr><td class=ad>buy<td>one<tr class=promo><td>buy<tr><td>two</table><dl><dt class=ad-slot>buy<dd>three</dl></article>",
    "<article><p class='navy'>one<p class='social-policy'>two<p>three</article>",
    "<article><div class='article-header'><h1>one</h1></div>two three</article>",
    "<div class='comments-closed'><article>one two three</article></div>",
    "<div class='site-header'>Site</div><p>one two three</p><div id=comment-list>me too</div><div class='col footer_2'>f</div>",
])
def test_layout_containers_keep_the_text(source):
    assert pages.main_text(pages.Page("h", "1", *pages.text_lines(source), set())) == "one two three"


def test_common_lines_are_longest():
    rng = random.Random(3)
    for _ in range(200):
        a, b = ([rng.choice("abcde") for _ in range(rng.randrange(9))] for _ in "ab")
        i, j = pages.common_lines(a, b)
        assert [a[x] for x in i] == [b[x] for x in j] and i == sorted(set(i)) and j == sorted(set(j))
        runs = {()}
        for x in a:
            runs |= {(*r, x) for r in runs}
        within = lambda r: all(x in rest for rest in [iter(b)] for x in r)
        assert len(i) == max(len(r) for r in runs if within(r))


def test_sites_without_marked_articles_are_told_apart_by_difference():
    # Made-up sites whose markup says nothing about the parts of a page.
    rng = random.Random(12)
    for site in range(5):
        before, after = ([f"<div>{prose(rng, 'en', rng.randint(1, 12))} {site}</div>" for _ in range(rng.randint(1, 6))] for _ in range(2))
        texts = [[prose(rng, "de", rng.randint(5, 60)) for _ in range(rng.randint(1, 9))] for _ in range(8)]
        sources = ["".join([*before, *(f"<p>{p}" for p in text), *after]) for text in texts]
        parsed = [pages.Page("h", str(i), *pages.text_lines(source), set()) for i, source in enumerate(sources)]
        assert [pages.main_text(p) for p in pages.compared(iter(parsed))] == [" ".join(text) for text in texts]


def test_pages_crawled_twice_keep_their_text(spark):
    # Made-up pages without a marked article; some were crawled twice or under two query strings.
    page = "<body><p>Site name</p><p>{}</p><p>All rights reserved</p></body>"
    long = lambda n: " ".join([f"own text of page {n}, which is long enough to tell it from a changed counter"] * 4)
    made = [(1, "http://a.org/1", page.format("alone")), (2, "http://a.org/1", page.format("alone"))]
    made += [(i, f"http://b.org/{i // 2}?from={i}", page.format(long(i // 2) + f"</p><p>{i} views")) for i in range(10, 16)]
    found = {r.page_id: r.text for r in pages.extract(spark.createDataFrame(made, "page_id long, url string, html string").coalesce(1)).collect()}
    assert len(found) == 8 and "alone" in found[1] and found[1] == found[2]
    assert all(long(i // 2) in found[i] for i in range(10, 16))
    parsed = [pages.Page("b.org", str(i), *pages.text_lines(source), set(), [(i, "")]) for i, _, source in made[2:]]
    assert [pages.main_text(p) for p in pages.compared(iter(parsed))] == [f"{long(i // 2)} {i} views" for i in range(10, 16)]
