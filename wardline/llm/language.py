"""Language identification of mixed-language texts, word by word.

Each word is scored against every language by its letter trigrams and by the word itself. The
script of its first letter leaves only the languages that are written in that script. A Viterbi
search over the words of a text, with a penalty for changing the language, then labels spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.common import counted, read_table, split_of
from wardline.llm.words import LOWER, WORD_BREAKS, Spans, Texts, mix, slices, spans

UNKNOWN = "und"
TRIGRAM_BINS = 1 << 15
WORD_BINS = 1 << 14
SLICE = 1_000_000  # bytes of text searched at a time; bounds the work arrays
LEARN_SLICE = 250_000  # bytes of text counted at a time; a byte takes some 80 bytes of work arrays
# First code points of the script ranges told apart; a range ends where the next begins.
SCRIPTS = {
    0x0000: "Latin", 0x0370: "Greek", 0x0400: "Cyrillic", 0x0530: "Armenian", 0x0590: "Hebrew", 0x0600: "Arabic",
    0x0900: "Devanagari", 0x0980: "Bengali", 0x0A00: "Gurmukhi", 0x0A80: "Gujarati", 0x0B80: "Tamil", 0x0C00: "Telugu",
    0x0E00: "Thai", 0x10A0: "Georgian", 0x1100: "Hangul", 0x1200: "Ethiopic", 0x1E00: "Latin", 0x1F00: "Greek",
    0x2000: "Other", 0x3040: "Kana", 0x3100: "Other", 0x3400: "Han", 0xA000: "Other", 0xAC00: "Hangul", 0xD7B0: "Other",
    0xF900: "Han", 0xFB00: "Other", 0x20000: "Han", 0x32400: "Other",
}
SCRIPT_STARTS = np.array(list(SCRIPTS))
SCRIPT_NAMES = sorted(set(SCRIPTS.values()))
SCRIPT_IDS = np.array([SCRIPT_NAMES.index(s) for s in SCRIPTS.values()])
ASCII_LETTERS = np.array([chr(i).isalpha() and i < 128 for i in range(256)])
_letters: list[np.ndarray] = []


def letter_table() -> np.ndarray:
    """Whether a code point is a letter, for all code points that letters use."""
    if not _letters:
        _letters.append(np.array([chr(i).isalpha() for i in range(0x32400)]))
    return _letters[0]


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities by language and bin, and which languages use which script."""

    languages: list[str]
    trigrams: np.ndarray
    words: np.ndarray
    scripts: np.ndarray


def letters(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Byte position and script of every letter."""
    data = texts.data
    ascii_at = np.flatnonzero(ASCII_LETTERS[data])
    lead = np.flatnonzero(data >= 0xC2)
    if not len(lead):
        return ascii_at, np.full(len(ascii_at), SCRIPT_NAMES.index("Latin"))
    padded = np.concatenate([data, np.zeros(3, np.uint8)]).astype(np.int64)
    a, b, c, d = (padded[lead + i] for i in range(4))
    two, three = ((a & 31) << 6) | (b & 63), ((a & 15) << 12) | ((b & 63) << 6) | (c & 63)
    four = ((a & 7) << 18) | ((b & 63) << 12) | ((c & 63) << 6) | (d & 63)
    code = np.where(a < 0xE0, two, np.where(a < 0xF0, three, four))
    table = letter_table()
    known = (code < len(table)) & table[np.minimum(code, len(table) - 1)]
    lead, code = lead[known], code[known]
    script = SCRIPT_IDS[np.searchsorted(SCRIPT_STARTS, code, side="right") - 1]
    at = np.concatenate([ascii_at, lead])
    order = np.argsort(at, kind="stable")
    return at[order], np.concatenate([np.full(len(ascii_at), SCRIPT_NAMES.index("Latin")), script])[order]


def word_scripts(words: Spans, at: np.ndarray, script: np.ndarray) -> np.ndarray:
    """Script of each word's first letter; -1 for a word without letters."""
    if not len(at):
        return np.full(len(words.start), -1)
    first = np.searchsorted(at, words.start)
    inside = first < len(at)
    first = np.minimum(first, len(at) - 1)
    return np.where(inside & (at[first] < words.end), script[first], -1)


def trigrams(texts: Texts) -> np.ndarray:
    """Bin of the lower-cased three-byte window around every byte; text ends count as spaces."""
    folded = np.where(WORD_BREAKS[texts.data], 32, LOWER[texts.data]).astype(np.uint64)
    before, after = np.roll(folded, 1), np.roll(folded, -1)
    starts = texts.offsets[:-1][np.diff(texts.offsets) > 0]
    before[starts] = 32
    after[texts.offsets[1:][np.diff(texts.offsets) > 0] - 1] = 32
    window = (before << np.uint64(16)) | (folded << np.uint64(8)) | after
    return ((window * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 15)).astype(np.int32)


def learn(labelled: DataFrame) -> LanguageModel:
    """Count trigrams, words and scripts of all rows with a text and a lang, by lang.

    The distinct values of lang are few by nature; the counters have a fixed size for each.
    """
    known = labelled.where("lang is not null and text is not null")
    languages = sorted(r[0] for r in known.select("lang").distinct().collect())
    width = TRIGRAM_BINS + WORD_BINS + len(SCRIPT_NAMES)
    place = {lang: i * width for i, lang in enumerate(languages)}
    size = max(1, width * len(languages))

    def count(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        base = np.array([place[x] for x in batch.column("lang").to_pylist()], dtype=np.int64)
        total = np.zeros(size, np.int64)
        for texts in slices(batch.column("text"), LEARN_SLICE):
            here = base[texts.first : texts.first + len(texts)]
            words = spans(texts, fold=LOWER)
            at, script = letters(texts)
            text = np.searchsorted(texts.offsets, at, side="right") - 1
            by_byte = np.repeat(here, np.diff(texts.offsets))
            inside = ~WORD_BREAKS[texts.data]
            for cells in (
                by_byte[inside] + trigrams(texts)[inside],
                here[words.text] + TRIGRAM_BINS + (words.key % WORD_BINS).astype(np.int64),
                here[text] + TRIGRAM_BINS + WORD_BINS + script,
            ):
                total += np.bincount(cells, minlength=size)
        found = np.flatnonzero(total)
        return found, total[found]

    total = counted(known.select("lang", "text"), count, size)
    total = total[: width * len(languages)].reshape(-1, width).astype(float)
    share = lambda part: (np.log(part + 0.5) - np.log(part.sum(axis=1, keepdims=True) + 0.5 * part.shape[1])).astype(np.float32)
    by_script = total[:, TRIGRAM_BINS + WORD_BINS :]
    used = by_script >= 0.02 * np.maximum(1, by_script.sum(axis=1, keepdims=True))
    return LanguageModel(languages, share(total[:, :TRIGRAM_BINS]), share(total[:, TRIGRAM_BINS : TRIGRAM_BINS + WORD_BINS]), used)


def word_scores(texts: Texts, words: Spans, script: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Log-likelihood of each word by language, relative to the best; 0 for words without letters."""
    grams, bins = trigrams(texts), (words.key % WORD_BINS).astype(np.int64)
    scores = np.empty((len(words.start), len(model.languages)), dtype=np.float32)
    for k in range(len(model.languages)):
        total = np.concatenate([[0], np.cumsum(model.trigrams[k][grams], dtype=np.float64)])
        scores[:, k] = total[words.end] - total[words.start] + model.words[k][bins]
    allowed = model.scripts[:, np.maximum(script, 0)].T
    allowed |= ~allowed.any(axis=1, keepdims=True)
    scores[~allowed] = -1e6
    scores -= scores.max(axis=1, keepdims=True)
    scores = np.maximum(scores, -25)  # one odd word can't force a switch for the rest of the text
    scores[script < 0] = 0
    return scores


def best_path(scores: np.ndarray, counts: np.ndarray, penalty: float) -> np.ndarray:
    """Most likely language of every word when each change of language costs `penalty`.

    The words of all texts lie one after another; the search steps through all texts at once,
    longest first, so that the texts still running are a prefix.
    """
    path = np.zeros(len(scores), dtype=np.int16)
    order = np.argsort(-counts, kind="stable")
    order = order[counts[order] > 0]
    if not len(order):
        return path
    start = (np.cumsum(counts) - counts)[order]
    length = counts[order]
    running = np.searchsorted(-length, -np.arange(length[0]), side="left")  # texts longer than t
    value = scores[start].copy()
    came = np.zeros(len(scores), dtype=np.int16)
    switched = np.zeros(scores.shape, dtype=bool)
    for t in range(1, length[0]):
        n = running[t]
        at, now = start[:n] + t, value[:n]
        best = now.argmax(axis=1)
        least = now[np.arange(n), best] - np.float32(penalty)
        came[at] = best
        switched[at] = now < least[:, None]
        np.maximum(now, least[:, None], out=now)
        now += scores[at]
    state = value.argmax(axis=1)
    path[start + length - 1] = state
    for t in range(length[0] - 1, 0, -1):
        n = running[t]
        at, now = start[:n] + t, state[:n]
        now = np.where(switched[at, now], came[at], now)
        state[:n] = now
        path[at - 1] = now
    return path


def _runs(path: np.ndarray, words: Spans, n_texts: int, names: pa.Array) -> pa.ListArray:
    """Spans of one language: language, first word, number of words."""
    if not len(path):
        return pa.array([[]] * n_texts, pa.list_(pa.struct([("lang", pa.string()), ("first_word", pa.int32()), ("n_words", pa.int32())])))
    first = np.flatnonzero(np.concatenate([[True], (path[1:] != path[:-1]) | (words.text[1:] != words.text[:-1])]))
    text = words.text[first]
    before = np.searchsorted(words.text, text)  # words of earlier texts
    items = pa.StructArray.from_arrays(
        [names.take(pa.array(path[first])), pa.array((first - before).astype(np.int32)), pa.array(np.diff(np.append(first, len(path))).astype(np.int32))],
        names=["lang", "first_word", "n_words"],
    )
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(n_texts + 1)).astype(np.int32)), items)


def identify(documents: DataFrame, model: LanguageModel, penalty: float = 12.0) -> DataFrame:
    """All columns of the documents plus lang_pred, score and lang_spans.

    lang_pred is the language of most words, score the share of the words with letters that lie in
    its spans. A text that is null or has no letter gives `und`, 0 and its spans are empty; so does
    every text if the model knows no language. Existing columns of these names are replaced.
    """
    kept = [c for c in documents.columns if c not in ("lang_pred", "score", "lang_spans")]
    frame = documents.select(*kept)
    names = pa.array(model.languages or [UNKNOWN], pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text"), SLICE):
                n, width = len(texts), max(1, len(model.languages))
                words = spans(texts, fold=LOWER)
                script = word_scripts(words, *letters(texts))
                if not model.languages:
                    script[:] = -1
                lettered = np.bincount(words.text[script >= 0], minlength=n) > 0
                live = lettered[words.text]
                words = Spans(words.text[live], words.start[live], words.end[live], words.key[live])
                script = script[live]
                counts = np.bincount(words.text, minlength=n)
                path = best_path(word_scores(texts, words, script, model), counts, penalty) if model.languages else np.zeros(0, np.int16)
                has = script >= 0
                votes = np.bincount(words.text[has] * width + path[has], minlength=n * width).reshape(n, width)
                best = votes.argmax(axis=1)
                score = votes[np.arange(n), best] / np.maximum(1, votes.sum(axis=1))
                found = pa.array(np.where(lettered, np.array(names.to_pylist(), dtype=object)[best], UNKNOWN), pa.string())
                rows = batch.slice(texts.first, n)
                yield pa.RecordBatch.from_arrays([*rows.columns, found, pa.array(score), _runs(path, words, n, names)], names=[*kept, "lang_pred", "score", "lang_spans"])

    from pyspark.sql.types import StructType

    extra = "lang_pred string, score double, lang_spans array<struct<lang: string, first_word: int, n_words: int>>"
    schema = StructType(frame.schema.fields + StructType.fromDDL(extra).fields)
    return frame.mapInArrow(run, schema)


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the two thirds whose id falls outside the held-out split."""
    documents = read_table(spark, folder, "documents").withColumn("held_out", split_of(F.col("doc_id"), 3) == 1)
    model = learn(documents.where("not held_out"))
    return identify(documents.select("doc_id", "held_out", "text"), model).drop("text")


def keep_identified(documents: DataFrame, model: LanguageModel, least_score: float = 0.34) -> DataFrame:
    """The documents whose text has a main language: no null, letterless or evenly scattered texts.

    If the model knows no language, because no document is labelled, only null and letterless texts go.
    """
    if not model.languages:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    told = identify(documents, model)
    return told.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least_score)).select(*documents.columns)
