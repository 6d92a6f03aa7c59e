"""Near-duplicate embeddings through an inverted multi-index.

Each vector is cut in half and each half has its own codebook, so k centroids a half give a grid of
k * k cells. A vector is kept in its nearest cell and visits the cells around it in the order of
their distance; how many it must visit for the wanted recall is measured on vectors moved apart by
known angles. Every pair that meets in a visited cell is verified in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from wardline.llm.common import read_table, written
from wardline.llm.graph import components, roots

SAMPLE = 20_000
PER_CELL = 64
BLOCK = 1024


@dataclass(frozen=True)
class MultiIndex:
    """Codebooks of both halves, and the number of cells to visit."""

    first: np.ndarray
    second: np.ndarray
    visits: int

    def distances(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances of each vector's halves to the centroids of their codebooks."""
        half = self.first.shape[1]
        return tuple(((part**2).sum(1)[:, None] - 2 * part @ book.T + (book**2).sum(1)) for part, book in ((x[:, :half], self.first), (x[:, half:], self.second)))

    def nearest(self, x: np.ndarray) -> np.ndarray:
        """The cells to visit for each vector, nearest first.

        The cell of the a-th and the b-th nearest centroid has a * b cells at least as near, so only
        products up to the number of visits can be among the nearest.
        """
        k = len(self.second)
        a, b = np.meshgrid(np.arange(len(self.first)), np.arange(k), indexing="ij")
        near = (a + 1) * (b + 1) <= self.visits
        a, b = a[near], b[near]
        left, right = self.distances(x)
        i, j = np.argsort(left, axis=1, kind="stable"), np.argsort(right, axis=1, kind="stable")
        cells = i[:, a] * k + j[:, b]
        total = np.take_along_axis(left, i, 1)[:, a] + np.take_along_axis(right, j, 1)[:, b]
        order = np.argsort(total, axis=1, kind="stable")[:, : self.visits]
        return np.take_along_axis(cells, order, 1)

    def ranks(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """How many cells each x visits before the cell of its y."""
        (xl, xr), (yl, yr) = self.distances(x), self.distances(y)
        row = np.arange(len(x))
        limit = xl[row, yl.argmin(1)] + xr[row, yr.argmin(1)]
        xr = np.sort(xr, axis=1)
        return np.array([np.searchsorted(r, d - left, side="left").sum() for left, r, d in zip(xl, xr, limit, strict=True)])


def _codebook(x: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    """k-means centroids, started from distinct sample rows; an empty cluster keeps its centroid."""
    book = x[rng.choice(len(x), min(k, len(x)), replace=False)].copy()
    for _ in range(rounds):
        own = ((book**2).sum(1) - 2 * x @ book.T).argmin(1)
        size = np.bincount(own, minlength=len(book))
        for d in range(x.shape[1]):
            book[size > 0, d] = np.bincount(own, weights=x[:, d], minlength=len(book))[size > 0] / size[size > 0]
    return book


def fit_index(sample: np.ndarray, centroids: int, least: float, target_recall: float, seed: int = 3) -> MultiIndex:
    """Codebooks from a sample of unit vectors, and the visits that reach the target recall.

    Recall is measured on sampled vectors and copies of them at cosines from `least` to 1; a pair
    counts as found when either one visits the other's cell.
    """
    rng = np.random.default_rng(seed)
    half = sample.shape[1] // 2
    index = MultiIndex(_codebook(sample[:, :half], centroids, rng), _codebook(sample[:, half:], centroids, rng), 1)
    x = sample[rng.choice(len(sample), min(2000, len(sample)), replace=False)]
    away = rng.normal(size=x.shape)
    away -= (away * x).sum(1, keepdims=True) * x
    away /= np.maximum(np.linalg.norm(away, axis=1, keepdims=True), 1e-12)
    cosine = rng.uniform(least, 1, (len(x), 1))
    y = cosine * x + np.sqrt(1 - cosine**2) * away
    rank = np.minimum(index.ranks(x, y), index.ranks(y, x))
    return MultiIndex(index.first, index.second, int(np.quantile(rank, target_recall, method="higher")) + 1)


def _compare(least: float):
    """The task that compares the visitors of a cell with the vectors kept there."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        node, copies, home, cell = (table[c].to_numpy() for c in ("node", "copies", "home", "cell"))
        x = table["unit"].chunk(0).flatten().to_numpy().reshape(len(node), -1) if len(node) else np.zeros((0, 1))
        visits = table["visits"].chunk(0).flatten().to_numpy().reshape(len(node), -1) if len(node) else np.zeros((0, 1))
        keeps = table["keeps"].to_numpy(zero_copy_only=False)
        kept, visiting = np.flatnonzero(keeps), np.flatnonzero(~keeps)
        links, pairs = np.zeros(len(node), dtype=np.int64), [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for begin in range(0, len(visiting), 256):
            rows = visiting[begin : begin + 256]
            i, j = np.nonzero(x[rows] @ x[kept].T >= least)
            i, j = rows[i], kept[j]
            i, j = i[node[i] != node[j]], j[node[i] != node[j]]
            np.add.at(links, i, copies[j])
            # when the kept vector doesn't visit the visitor's cell, this is the only meeting of the two
            other = np.flatnonzero(home[i] != cell[i])
            alone = other[~(visits[j[other]] == home[i[other]][:, None]).any(axis=1)]
            np.add.at(links, j[alone], copies[i[alone]])
            pairs.append((i, j))
        root = roots(len(node), np.concatenate([p[0] for p in pairs]), np.concatenate([p[1] for p in pairs]))
        tied = np.flatnonzero((links > 0) | (root != np.arange(len(node))))
        return pa.table({"node": node[tied], "links": links[tied], "root": node[root[tied]]})

    return run


def near_vectors(vectors: DataFrame, least: float = 0.93, target_recall: float = 0.98) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of (vec_id, embedding, label).

    Vectors link when their labels are equal and their cosine is at least `least`. A null label or
    embedding, a null or non-finite component and a zero vector link with nothing; so do vectors of
    different lengths. Exact copies are indexed once and count as links of each other. A row given twice
    counts once and gets two equal rows. The codebooks are fitted to a sample of SAMPLE vectors; all
    vectors are indexed. Other columns are ignored.
    """
    raw = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").cast("array<double>").alias("embedding"))
    sound = F.col("label").isNotNull() & (F.size("embedding") > 0) & F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists("embedding", lambda v: v != 0)
    key = F.when(F.coalesce(sound, F.lit(False)) & F.col("vec_id").isNotNull(), F.struct("label", F.size("embedding").alias("width"), F.xxhash64("embedding").alias("h"), F.xxhash64(F.lit(1), "embedding").alias("g")))
    keyed = raw.select("vec_id", key.alias("key"), "embedding")
    copies = written(keyed.where("key is not null").groupBy("key").agg(F.min("vec_id").alias("node"), F.count_distinct("vec_id").alias("copies")), "vector-copies")
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, v: s + v * v))
    unit = F.transform("embedding", lambda v: v / F.col("length"))
    nodes = keyed.join(copies.withColumn("vec_id", F.col("node")), ["vec_id", "key"]).dropDuplicates(["vec_id", "key"]).withColumn("length", length)
    nodes = written(nodes.select("node", "copies", "key.label", "key.width", unit.alias("unit")), "vector-nodes")

    widths = nodes.groupBy("width").agg(F.count("*").alias("n"), F.count_distinct("label").alias("labels")).orderBy(F.desc("n"), "width").limit(1).collect()
    if not widths:
        return raw.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    width, count, labels = widths[0]
    sample = nodes.where(F.col("width") == width).select("node", "unit").orderBy(F.xxhash64("node"), "node").limit(SAMPLE).toPandas()
    centroids = int(np.clip(round((count / labels / PER_CELL) ** 0.5), 1, 1024))
    index = fit_index(np.stack(sample["unit"].to_numpy()), centroids, least, target_recall) if width > 1 else None

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            visits = np.full((len(batch), index.visits if index else 1), -1, dtype=np.int64)
            usual = np.flatnonzero(batch.column("width").to_numpy() == width)
            if index and len(usual):
                units = batch.column("unit").take(pa.array(usual)).flatten().to_numpy().reshape(len(usual), width)
                for begin in range(0, len(usual), 1024):
                    visits[usual[begin : begin + 1024]] = index.nearest(units[begin : begin + 1024])
            flat = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1, dtype=np.int32) * visits.shape[1]), pa.array(visits.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, flat], names=[*batch.schema.names, "visits"])

    # A vector of another length visits only the cell -1 of its length.
    placed = written(nodes.mapInArrow(place, StructType([*nodes.schema.fields, StructField("visits", ArrayType(LongType()))])), "vector-places")
    where = ["label", "width", "cell"]
    visited = placed.select("node", "label", "width", F.explode(F.array_distinct("visits")).alias("cell"), F.element_at("visits", 1).alias("home"))
    crowds = visited.groupBy(*where).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("crowd"), F.ceil(F.sum((F.col("cell") == F.col("home")).cast("int")) / BLOCK).cast("int").alias("shelves"))
    crowds = written(crowds.where("shelves > 0"), "vector-cells")
    meetings = placed.select("*", F.explode(F.array_distinct("visits")).alias("cell"), F.element_at("visits", 1).alias("home")).join(crowds, where)
    spread = lambda n: F.pmod(F.xxhash64("node"), n).cast("int")
    seat = lambda keeps, shelf, group: F.struct(F.lit(keeps).alias("keeps"), shelf.alias("shelf"), group.alias("crowd_no"))
    visitor = F.transform(F.sequence(F.lit(0), F.col("shelves") - 1), lambda s: seat(False, s, spread("crowd")))
    keeper = F.when(F.col("cell") == F.col("home"), F.transform(F.sequence(F.lit(0), F.col("crowd") - 1), lambda c: seat(True, spread("shelves"), c))).otherwise(F.array().cast("array<struct<keeps:boolean,shelf:int,crowd_no:int>>"))
    seats = meetings.withColumn("seat", F.explode(F.concat(visitor, keeper))).select("node", "copies", *where, "home", "visits", "unit", "seat.*")
    found = written(seats.groupBy(*where, "shelf", "crowd_no").applyInArrow(_compare(least), "node long, links long, root long"), "vector-links")

    classes = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    totals = found.groupBy("node").agg(F.sum("links").alias("links"))
    known = copies.join(totals, "node", "left").join(classes, "node", "left")
    known = written(known.select("key", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component_id")), "vector-classes")
    out = keyed.select("vec_id", "key").join(known, "key", "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all embeddings."""
    return near_vectors(read_table(spark, folder, "embeddings"))
