"""Connected components of a distributed edge list."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.llm.common import written

MAX_ROUNDS = 100


def _least(edges: DataFrame) -> DataFrame:
    """For each `a` the least of itself and its neighbours `b`; partial sums keep hubs from piling up in a task."""
    return written(edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")), "components-least")


def _large_star(edges: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the least node around it."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return written(both.where("b > a").join(_least(both), "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b").distinct(), "components-large")


def _small_star(edges: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the least of them."""
    near = edges.join(_least(edges), "a")
    ties = F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("m").alias("b")), F.struct(F.col("a"), F.col("m").alias("b"))))
    return written(near.select(ties.alias("t")).select("t.a", "t.b").where("a > b").distinct(), "components-small")


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(edges: DataFrame) -> DataFrame:
    """node and component (the least node reachable) for every node that has an edge (a, b) to another.

    Large-star and small-star steps alternate until every component is a star around its least
    node. Each step is a few joins and aggregations over tables in the shared folder; nothing but
    row counts reaches the driver.
    """
    edges = written(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    before = _state(edges)
    for _ in range(MAX_ROUNDS if before[0] else 0):
        edges = _small_star(_large_star(edges))
        now = _state(edges)
        if now == before:
            break
        before = now
    else:
        if before[0]:
            raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")
    hubs = edges.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(hubs)


def roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For n local items joined by the pairs (left, right): the least item of each one's component."""
    root = np.arange(n)
    while len(left):
        a, b = root[left], root[right]
        apart = a != b
        if not apart.any():
            break
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while True:
            up = root[root]
            if np.array_equal(up, root):
                break
            root = up
    return root
