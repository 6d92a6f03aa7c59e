"""Mixing sources to target weights by temperature.

Each source's share of all tokens is raised to an exponent and normalised. The exponent is bisected
until the weights meet an entropy, or until the most repeated source is passed no more often than
a limit. Every source is passed at least once, so no document is lost; small sources are passed
again, each time in another order, the last time as far as their budget goes. The passes are dealt
over blocks, so that every block has the target weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.common import read_table, written
from wardline.llm.words import slices, spans

BINS = 1024
MAX_SOURCES = 100_000


def entropy(weights: np.ndarray) -> float:
    """Shannon entropy in bits."""
    some = weights[weights > 0]
    return float(-(some * np.log2(some)).sum())


def tempered(shares: np.ndarray, exponent: float) -> np.ndarray:
    """Shares to the power of the exponent, normalised; a source without tokens keeps weight 0."""
    raised = np.where(shares > 0, np.power(np.maximum(shares, 1e-300), exponent), 0.0)
    return raised / max(raised.sum(), 1e-300)


def passes(shares: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """How often each source is passed when the least repeated one is passed once."""
    some = shares > 0
    ratio = np.where(some, weights / np.maximum(shares, 1e-300), np.inf)
    return np.where(some, ratio / ratio.min(initial=np.inf), 1.0) if some.any() else np.ones(len(shares))


def fit_exponent(shares: np.ndarray, max_passes: float | None = None, target_entropy: float | None = None) -> float:
    """The exponent from 0 (equal weights) to 1 (natural shares) that meets the target, by bisection.

    max_passes: the flattest weights that pass no source more often. target_entropy: the weights of
    that entropy in bits; beyond what 0 or 1 gives, the nearer of the two.
    """
    if (max_passes is None) == (target_entropy is None):
        raise ValueError("give either max_passes or target_entropy")

    def too_flat(a: float) -> bool:
        weights = tempered(shares, a)
        return passes(shares, weights).max(initial=1.0) > max_passes if max_passes is not None else entropy(weights) > target_entropy

    if not too_flat(0.0):
        return 0.0
    low, high = 0.0, 1.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if too_flat(middle) else (low, middle)
    return high


def token_counts(documents: DataFrame) -> DataFrame:
    """source and number of words of every row, with the row's place (0 to 1) in its source's order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column("text")):
                count = np.bincount(spans(texts, hashed=False).text, minlength=len(texts))
                rows = batch.slice(texts.first, len(texts))
                yield pa.RecordBatch.from_arrays([rows.column("source"), rows.column("place"), pa.array(count)], names=["source", "place", "tokens"])

    return documents.select(_source(), place(0).alias("place"), "text").mapInArrow(run, "source string, place double, tokens long")


def _source() -> Column:
    return F.coalesce(F.col("source"), F.lit("")).alias("source")


def place(turn: int | Column) -> Column:
    """Where a document stands in pass `turn` of its source: a repeatable draw from 0 to 1 by its id."""
    turn = F.lit(turn) if isinstance(turn, int) else turn
    return F.pmod(F.xxhash64(F.col("doc_id"), turn), F.lit(1 << 52)) / float(1 << 52)


def _cuts(counts: DataFrame, wanted: dict[str, float]) -> dict[str, float]:
    """Per source the place up to which its documents hold the wanted number of tokens.

    Two rounds of 1,024 bins find the place to a millionth of the source; each round returns one
    row per source.
    """
    spark, cut, left = counts.sparkSession, dict.fromkeys(wanted, 0.0), dict(wanted)
    for width in (1 / BINS, 1 / BINS**2):
        edges = spark.createDataFrame([(s, cut[s], left[s]) for s in wanted], "source string, low double, want double")
        bins = (
            counts.join(F.broadcast(edges), "source")
            .where((F.col("place") >= F.col("low")) & (F.col("place") < F.col("low") + width * BINS))
            .groupBy("source", F.floor((F.col("place") - F.col("low")) / width).alias("bin"))
            .agg(F.sum("tokens").alias("tokens"), F.first("want").alias("want"))
            .groupBy("source")
            .agg(F.sort_array(F.collect_list(F.struct("bin", "tokens"))).alias("bins"))
        )
        for source, found in bins.toLocalIterator():
            for at, tokens in found:
                if tokens > left[source]:
                    cut[source] += at * width
                    break
                left[source] -= tokens
            else:
                cut[source] += BINS * width
    return cut


def mix_sources(
    documents: DataFrame, max_passes: float | None = 2.0, target_entropy: float | None = None, block_tokens: int = 1_000_000
) -> DataFrame:
    """The documents' columns plus pass, block and rank; one row for each time a document is used.

    Sorting by block and rank gives the training order. Rows without a source (null or empty) form
    one source; a document without words costs nothing and is passed like the others of its source.
    Existing columns named pass, block or rank are replaced. At most 100,000 sources are accepted,
    which bounds what the driver holds; more raise an error.
    """
    kept = documents.select(*(c for c in documents.columns if c not in ("pass", "block", "rank")))
    counts = written(token_counts(kept), "mix-tokens")
    totals = counts.groupBy("source").agg(F.sum("tokens").alias("tokens")).orderBy("source").limit(MAX_SOURCES + 1).collect()
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; group them before mixing")
    tokens = np.array([r.tokens for r in totals], dtype=float)
    shares = tokens / max(1.0, tokens.sum())
    rate = passes(shares, tempered(shares, fit_exponent(shares, max_passes, target_entropy)))
    part = {r.source: float((x - math.floor(x)) * n) for r, x, n in zip(totals, rate, tokens, strict=True)}
    cut = _cuts(counts, part) if totals else {}
    blocks = max(1, math.ceil(float((rate * tokens).sum()) / block_tokens))
    plan = [(r.source, float(x), int(x), cut[r.source]) for r, x in zip(totals, rate, strict=True)]
    plan = documents.sparkSession.createDataFrame(plan, "mix_source string, mix_rate double, mix_full int, mix_cut double")
    turns = F.sequence(F.lit(0), F.col("mix_full") - 1 + (place(0) < F.col("mix_cut")).cast("int"))
    used = kept.join(F.broadcast(plan), F.coalesce(F.col("source"), F.lit("")) == F.col("mix_source")).withColumn("pass", F.explode(turns))
    drawn = place(F.col("pass") + 1)
    at = (F.col("pass") + F.when(F.col("pass") < F.col("mix_full"), drawn).otherwise(drawn * (F.col("mix_rate") - F.col("mix_full")))) / F.col("mix_rate")
    return used.select(
        *kept.columns, "pass", F.least(F.lit(blocks - 1), F.floor(at * blocks)).cast("int").alias("block"), F.xxhash64("doc_id", "pass", F.lit("rank")).alias("rank")
    )


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The order in which training passes every document, with no source passed more than twice."""
    return mix_sources(read_table(spark, folder, "documents")).select("doc_id", "source", "pass", "block", "rank")
