"""Quality rules: how far a text's make-up lies from that of its language.

Every text gets two histograms: the classes of its characters, and its use of the words that are
common in a language. Both are compared with references summed over the corpus, by
Jensen-Shannon distance (base 2, 0 to 1). A text far from every language is junk: symbol noise,
tables of identifiers, word lists, shuffled characters. Short texts have unreliable histograms;
they are judged by the length rule alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.common import counted, read_table
from wardline.llm.words import LINE_BREAKS, LOWER, Texts, code_points, repeated, shingles, slices, spans

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
WORD_BINS = 1 << 14  # words are counted by hash, so a reference has a fixed size
STATS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _classes() -> np.ndarray:
    """Byte to character class: lower, upper, digit, space, sentence mark, symbol, other mark, beyond ASCII; 8: none."""
    kind = np.full(256, 6, dtype=np.int64)
    for values, k in ((range(97, 123), 0), (range(65, 91), 1), (range(48, 58), 2), ((*range(9, 14), 32), 3), (b".,;:!?'\"-", 4), (b"#*$%&|<>", 5), (range(192, 256), 7), (range(128, 192), 8)):
        kind[list(values)] = k
    return kind


CLASSES = _classes()
N_CLASSES = 8


@dataclass(frozen=True)
class Profiles:
    """Per language: shares of character classes, and shares of its common words (the last share: all other words)."""

    languages: list[str]
    classes: np.ndarray
    common: list[np.ndarray]
    shares: list[np.ndarray]


def js_distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (the root of the divergence, base 2) of each row of p to q."""
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        left = np.where(p > 0, p * np.log2(p / m), 0).sum(axis=-1)
        right = np.where(q > 0, q * np.log2(q / m), 0).sum(axis=-1)
    return np.sqrt(np.clip((left + right) / 2, 0, 1))


def class_counts(texts: Texts) -> np.ndarray:
    """Characters of each class in every text."""
    text = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))
    cells = np.bincount(text * 9 + CLASSES[texts.data], minlength=9 * len(texts))
    return cells.reshape(-1, 9)[:, :N_CLASSES]


def learn_profiles(documents: DataFrame, common_words: int = 256) -> Profiles:
    """Sum the histograms of all texts by their `lang`; texts without a lang are left out.

    The languages are the distinct values of `lang`, a short list by its nature.
    """
    known = documents.where("lang is not null and text is not null")
    languages = sorted(r[0] for r in known.select("lang").distinct().collect())
    width = N_CLASSES + WORD_BINS
    place = {lang: i * width for i, lang in enumerate(languages)}

    def count(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        base = np.array([place[x] for x in batch.column("lang").to_pylist()], dtype=np.int64)
        at, amount = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for texts in slices(batch.column("text")):
            here = base[texts.first : texts.first + len(texts)]
            at.append((here[:, None] + np.arange(N_CLASSES)).ravel())
            amount.append(class_counts(texts).ravel())
            words = spans(texts, fold=LOWER)
            cell, n = np.unique(here[words.text] + N_CLASSES + (words.key % WORD_BINS).astype(np.int64), return_counts=True)
            at.append(cell)
            amount.append(n)
        return np.concatenate(at), np.concatenate(amount)

    total = counted(known.select("lang", "text"), count, max(1, width * len(languages)))
    total = total[: width * len(languages)].reshape(-1, width).astype(float)
    classes = total[:, :N_CLASSES] / np.maximum(1, total[:, :N_CLASSES].sum(axis=1, keepdims=True))
    common, shares = [], []
    for row in total[:, N_CLASSES:]:
        top = np.sort(np.argsort(-row, kind="stable")[:common_words])
        common.append(top)
        shares.append(np.append(row[top], row.sum() - row[top].sum()) / max(1, row.sum()))
    return Profiles(languages, classes, common, shares)


def distances(texts: Texts, profiles: Profiles) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text: the index of the nearest language, and the distances of its characters and of its words."""
    n = len(texts)
    kinds = class_counts(texts).astype(float)
    kinds /= np.maximum(1, kinds.sum(axis=1, keepdims=True))
    words = spans(texts, fold=LOWER)
    bins = (words.key % WORD_BINS).astype(np.int64)
    by_class, by_word = np.ones((n, len(profiles.languages))), np.ones((n, len(profiles.languages)))
    for k in range(len(profiles.languages)):
        rank = np.full(WORD_BINS, len(profiles.common[k]), dtype=np.int64)
        rank[profiles.common[k]] = np.arange(len(profiles.common[k]))
        width = len(profiles.common[k]) + 1
        used = np.bincount(words.text * width + rank[bins], minlength=n * width).reshape(n, width).astype(float)
        used /= np.maximum(1, used.sum(axis=1, keepdims=True))
        by_class[:, k] = js_distance(kinds, profiles.classes[k])
        by_word[:, k] = js_distance(used, profiles.shares[k])
    near = np.argmin(by_class + by_word, axis=1) if profiles.languages else np.zeros(n, np.int64)
    row = np.arange(n)
    return (near, by_class[row, near], by_word[row, near]) if profiles.languages else (near, np.zeros(n), np.zeros(n))


def text_stats(texts: Texts) -> list[np.ndarray]:
    """Words, characters in words, symbols, repeated lines and words in repeated three-word windows of every text."""
    n = len(texts)
    words = spans(texts)
    inside = np.zeros(len(texts.data) + 1, dtype=np.int8)
    np.add.at(inside, words.start, 1)
    np.add.at(inside, words.end, -1)
    in_words = np.cumsum(inside[:-1], dtype=np.int8).astype(bool) & code_points(texts.data)
    lines = spans(texts, breaks=LINE_BREAKS)
    with_word = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
    _, earlier = repeated(lines.text[with_word], lines.key[with_word])
    at, key = shingles(words, 3)
    twice, _ = repeated(words.text[at], key)
    covered = np.zeros(len(words.text), dtype=bool)
    for i in range(3):
        covered[at[twice] + i] = True
    count = lambda of: np.bincount(of, minlength=n)
    return [count(words.text), texts.sums(in_words), texts.sums(SYMBOLS[texts.data]), count(lines.text[with_word][earlier]), count(words.text[covered])]


def judge(
    documents: DataFrame, profiles: Profiles, max_class_distance: float = 0.28, max_word_distance: float = 0.57, min_words: int = 50
) -> DataFrame:
    """doc_id, the text's counts, base_failed, kept, nearest language and distances; one row for each row.

    base_failed: fewer than min_words words, or over half of the words stand in three-word windows
    that the text repeats. A text that passes is kept if both distances to its nearest language are
    within their limits. A null text counts as empty. Without any reference language only the base
    rules decide. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text")):
                stats = text_stats(texts)
                near, kind, word = distances(texts, profiles)
                failed = (stats[0] < min_words) | (100 * stats[4] > 50 * stats[0])
                kept = ~failed & (kind <= max_class_distance) & (word <= max_word_distance)
                names = [profiles.languages[i] if profiles.languages else None for i in near]
                columns = [batch.column("doc_id").slice(texts.first, len(texts)), *(pa.array(s, pa.int64()) for s in stats), pa.array(failed), pa.array(kept), pa.array(names, pa.string()), pa.array(kind), pa.array(word)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "nearest_lang", "class_distance", "word_distance"])

    schema = f"doc_id long, {STATS}, base_failed boolean, kept boolean, nearest_lang string, class_distance double, word_distance double"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document against the language references of the whole corpus."""
    documents = read_table(spark, folder, "documents")
    return judge(documents, learn_profiles(documents))
