"""Helpers shared by the corpus operators: written intermediate tables, learned counts, key columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.session import fresh_work_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table `name` of a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def written(frame: DataFrame, purpose: str) -> DataFrame:
    """The frame as a Parquet table in the shared checkpoint folder.

    The table cuts the lineage, survives lost executors and gives later joins a scan whose
    shuffles adaptive execution can split where a key is skewed.
    """
    path = fresh_work_dir(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


PRUNED_JOINS = {
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "64g",
}


@contextmanager
def pruned_joins(spark: SparkSession) -> Iterator[None]:
    """Within this block, joins drop rows by a Bloom filter of the smaller table's keys before they are shuffled.

    Spark does so by itself only for very large scans. The filter has a fixed greatest size; when a
    table has too many keys for it, fewer rows are dropped early and the join drops the rest.
    """
    before = {key: spark.conf.get(key, None) for key in PRUNED_JOINS}
    try:
        for key, value in PRUNED_JOINS.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def split_of(doc_id: Column, parts: int) -> Column:
    """crc32 of the id's decimal text modulo `parts`: a stable split that ignores content."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts


def counted(
    frame: DataFrame, count: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]], size: int
) -> np.ndarray:
    """Sums of a fixed number of counters over all rows.

    `count` turns a batch into counter indexes below `size` and amounts. Each task adds up its
    own rows before anything is shuffled, so a task sends at most `size` rows and the driver
    receives at most `size`.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            index, amount = count(batch)
            total += np.bincount(index, weights=amount, minlength=size).astype(np.int64)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["at", "n"])

    sums = frame.mapInArrow(partial, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(size, dtype=np.int64)
    out[sums["at"].to_numpy(dtype=np.int64)] = sums["n"].to_numpy(dtype=np.int64)
    return out
