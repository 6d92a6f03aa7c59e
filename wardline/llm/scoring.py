"""Language-model scoring with a log-bilinear model trained by noise-contrastive estimation.

Every token maps to a symbol: the most frequent words have their own, all others share one with the
words of equal ending. The model gives the probability of a token's symbol after the symbol before
it; the token's share of its symbol's smoothed counts completes it, so the probabilities of all
tokens, one unseen token of each ending included, sum to one.

Training reads the whole training part once for word counts and once for the counts of neighbouring
symbols. These are all that the objective needs, and their table has a fixed size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.common import counted, read_table, split_of, written
from wardline.llm.words import LOWER, Texts, mix, slices, spans

OWN = 512  # symbols of single words; the first is the end of a text
ENDINGS = 512
SYMBOLS = OWN + ENDINGS
END = -1  # key of the end token
LOOKED_UP = 200_000  # at most so many words whose counts every task holds; the others' counts are joined
SMOOTH = 0.1


@dataclass(frozen=True)
class Counts:
    """Word counts of the training part: the whole table, the most frequent words sorted by key, and totals."""

    table: DataFrame
    keys: np.ndarray
    amounts: np.ndarray
    own: np.ndarray
    tokens: int
    distinct: int
    ending_tokens: np.ndarray
    ending_words: np.ndarray


def tokenised(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, key and ending of every token: the lower-cased words of each text and its end."""
    words = spans(texts, fold=LOWER)
    data = np.concatenate([np.zeros(3, np.uint8), LOWER[texts.data]]).astype(np.uint64)
    last, length = words.end + 2, words.end - words.start
    tail = data[last] | np.where(length > 1, data[last - 1], 0) << np.uint64(8) | np.where(length > 2, data[last - 2], 0) << np.uint64(16)
    ending = (mix(tail) % np.uint64(ENDINGS)).astype(np.int64)
    n = len(texts)
    at = np.searchsorted(words.text, np.arange(n), side="right")
    text = np.insert(words.text, at, np.arange(n))
    return text, np.insert(words.key.view(np.int64), at, END), np.insert(ending, at, 0)


def count_words(training: DataFrame) -> Counts:
    """Count every token of the training part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text")):
                _, key, ending = tokenised(texts)
                word, first, n = np.unique(key, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(ending[first].astype(np.int16)), pa.array(n)], names=["word", "ending", "n"])

    found = training.select("text").mapInArrow(run, "word long, ending short, n long")
    table = written(found.groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n")), "word-counts")
    sums = table.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toPandas()
    tokens, words = np.zeros(ENDINGS, np.int64), np.zeros(ENDINGS, np.int64)
    tokens[sums["ending"]], words[sums["ending"]] = sums["n"], sums["words"]
    total, distinct = int(tokens.sum()), int(words.sum())
    # Take whole bins of similar counts, the highest first, while they hold few enough words.
    level = F.floor(F.log2("n") * 8).cast("int")
    levels = sorted(table.groupBy(level.alias("level")).agg(F.count("*").alias("words")).collect(), reverse=True)
    least = next((r.level + 1 for r, sum_ in zip(levels, np.cumsum([r.words for r in levels]), strict=True) if sum_ > LOOKED_UP), 0)
    top = table.where(level >= least).toPandas()
    key, amount, ending = (top[c].to_numpy(dtype=np.int64) for c in ("word", "n", "ending"))
    often = key[np.lexsort((key, -amount))]
    own = np.concatenate([[END], often[often != END][: OWN - 1]])
    single = np.isin(key, own)
    np.subtract.at(tokens, ending[single], amount[single])
    np.subtract.at(words, ending[single], 1)
    order = np.argsort(key)
    return Counts(table, key[order], amount[order], own, total, distinct, tokens, np.maximum(words, 0))


def symbols(key: np.ndarray, ending: np.ndarray, own: np.ndarray) -> np.ndarray:
    """The symbol of every token."""
    order = np.argsort(own)
    place = np.minimum(np.searchsorted(own[order], key), len(own) - 1)
    return np.where(own[order][place] == key, order[place], OWN + ending)


def _before(text: np.ndarray, symbol: np.ndarray) -> np.ndarray:
    """The symbol before each token; a text begins after an end."""
    before = np.roll(symbol, 1)
    before[np.concatenate([[True], text[1:] != text[:-1]])[: len(text)]] = 0
    return before


def train(pairs: np.ndarray, size: int = 32, noise: int = 20, steps: int = 250, seed: int = 7) -> np.ndarray:
    """log10 probability of each symbol (column) after each symbol (row), from the counts of neighbours.

    The score of w after c is r_c . q_w + b_w. It is trained to tell each observed neighbour from
    `noise` draws of the symbols' overall distribution. The expected gradient over all pairs and
    draws is a product of matrices, so no draw is made. One more product normalises the result.
    """
    pairs = pairs.astype(np.float32) + np.float32(1e-3)
    share = pairs.sum(axis=0) / pairs.sum()
    seen = pairs.sum(axis=1, keepdims=True)
    rng = np.random.default_rng(seed)
    values = [rng.normal(0, 0.1, (len(pairs), size)).astype(np.float32), rng.normal(0, 0.1, (len(pairs), size)).astype(np.float32), np.log(share)]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    weight = (1 / np.sqrt(seen * seen.mean())).astype(np.float32)  # rare contexts learn too
    for step in range(1, steps + 1):
        r, q, b = values
        told = 1 / (1 + np.exp(-np.clip(r @ q.T + b - np.log(noise * share), -30, 30)))
        pull = (pairs * (1 - told) - noise * seen * share * told) * weight
        rate = 0.05 * min(1.0, 2 * (1 - step / (steps + 1)))
        for v, m, s, g in zip(values, first, second, (pull @ q, pull.T @ r, pull.sum(axis=0)), strict=True):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            v += rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    r, q, b = values
    score = r @ q.T + b
    score -= score.max(axis=1, keepdims=True)
    return ((score - np.log(np.exp(score).sum(axis=1, keepdims=True))) / np.log(10)).astype(np.float32)


def score_texts(documents: DataFrame, training: DataFrame) -> DataFrame:
    """The documents' columns but text, plus n_tokens, n_known, train_tokens, base_score and score.

    base_score is the log10 probability of the text by smoothed word counts, score that by the model.
    A null text counts as empty: it is one end token. Without training rows every token is unseen.
    Existing columns of the new names are replaced.
    """
    new = ["n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kept = [c for c in documents.columns if c not in ("text", *new)]
    counts = count_words(training)
    keys, amounts, own, total = counts.keys, counts.amounts, counts.own, counts.tokens

    def neighbours(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        cells = np.zeros(SYMBOLS * SYMBOLS, dtype=np.int64)
        for texts in slices(batch.column("text")):
            text, key, ending = tokenised(texts)
            symbol = symbols(key, ending, own)
            cells += np.bincount(_before(text, symbol) * SYMBOLS + symbol, minlength=len(cells))
        found = np.flatnonzero(cells)
        return found, cells[found]

    model = train(counted(training.select("text"), neighbours, SYMBOLS * SYMBOLS).reshape(SYMBOLS, SYMBOLS))
    within = np.concatenate([np.zeros(OWN), np.log10(counts.ending_tokens + SMOOTH * (counts.ending_words + 1))])
    floor = np.log10(total + SMOOTH * (counts.distinct + 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text")):
                n = len(texts)
                text, key, ending = tokenised(texts)
                symbol = symbols(key, ending, own)
                place = np.minimum(np.searchsorted(keys, key), max(0, len(keys) - 1))
                found = keys[place] == key if len(keys) else np.zeros(len(key), dtype=bool)
                part = np.where(found, np.log10((amounts[place] if len(keys) else 0) + SMOOTH), 0.0)
                base = np.bincount(text, weights=part - floor, minlength=n)
                chance = model[_before(text, symbol), symbol] - within[symbol] + np.where(symbol < OWN, 0, part)
                rare = pa.ListArray.from_arrays(pa.array(np.searchsorted(text[~found], np.arange(n + 1)).astype(np.int32)), pa.array(key[~found]))
                columns = [np.bincount(text, minlength=n), np.bincount(text[found], minlength=n), np.full(n, total), base, np.bincount(text, weights=chance, minlength=n)]
                rows = batch.slice(texts.first, n)
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], *map(pa.array, columns), rare], names=[*rows.schema.names[:-1], *new, "rare"])

    from pyspark.sql.types import StructType

    frame = documents.select(F.monotonically_increasing_id().alias("row"), *kept, "text")
    extra = StructType.fromDDL("n_tokens long, n_known long, train_tokens long, base_score double, score double, rare array<long>").fields
    scored = written(frame.mapInArrow(run, StructType(frame.schema.fields[:-1] + extra)), "scored-texts")
    amount = F.coalesce("n", F.lit(0))
    rest = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(counts.table.select("word", "n"), "word", "left")
        .groupBy("row")
        .agg(
            F.sum(F.log10(amount + SMOOTH)).alias("more"), F.sum((amount > 0).cast("long")).alias("known"),
            F.sum(F.when(F.col("word") != END, F.log10(amount + SMOOTH))).alias("within"),  # the end has a symbol of its own
        )
    )
    more = F.coalesce("more", F.lit(0.0))
    return scored.drop("rare").join(rest, "row", "left").select(
        *kept, "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"), "train_tokens", (F.col("base_score") + more).alias("base_score"), (F.col("score") + F.coalesce("within", F.lit(0.0))).alias("score")
    )


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a model of the nine tenths outside the held-out split."""
    documents = read_table(spark, folder, "documents").select("doc_id", (split_of(F.col("doc_id"), 10) == 0).alias("held_out"), "text")
    return score_texts(documents, documents.where("not held_out"))
