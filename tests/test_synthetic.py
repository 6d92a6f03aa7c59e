"""The synthetic generator: repeatable, within its value domains, and clean enough to load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import HEADER
from wardline.operators import cleaning as ops
from wardline.operators import synthetic


def generated(spark, n, partitions, seed=7):
    keys = spark.range(n).select(F.lit(1).cast("bigint").alias("upload_id"), (F.col("id") + 1).cast("int").alias("row_no"))
    return synthetic.generate_admissions(keys.repartition(partitions), ["upload_id", "row_no"], seed)


def test_same_seed_same_rows_whatever_the_partitioning(spark):
    a = generated(spark, 500, 1)
    b = generated(spark, 500, 7)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    c = generated(spark, 500, 3, seed=8)
    assert a.exceptAll(c).count() > 0


def test_values_within_domains(spark):
    rows = generated(spark, 2000, 4).collect()
    for r in rows:
        assert r["doctor"].startswith("Dr. ")
        assert 18 <= int(r["age"]) <= 90 and 100 <= int(r["room_number"]) <= 599
        assert 1000.0 <= float(r["billing_amount"]) <= 50000.0
        admitted = dt.datetime.strptime(r["date_of_admission"], "%d-%m-%y").date()
        discharged = dt.datetime.strptime(r["discharge_date"], "%d-%m-%y").date()
        assert dt.date(2019, 1, 1) <= admitted <= dt.date(2025, 10, 31)
        assert 1 <= (discharged - admitted).days <= 15
        assert 25.0 <= float(r["hospital_latitude"]) <= 48.0
    positions = {}
    for r in rows:
        positions.setdefault(r["hospital"], set()).add((r["hospital_latitude"], r["hospital_longitude"]))
    assert all(len(p) == 1 for p in positions.values()) and len(positions) <= 32


def test_random_dates_cover_both_ends(spark):
    frame = spark.range(3000).select(
        synthetic.random_date(F.lit(dt.date(2024, 1, 1)), F.lit(dt.date(2024, 1, 3)), 1, "d", F.col("id")).alias("d")
    )
    assert {r["d"] for r in frame.distinct().collect()} == {dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 3)}


def test_catalog_is_every_name_with_every_suffix(spark):
    catalog = synthetic.hospital_catalog(spark, 3).collect()
    assert len(catalog) == 32 and len({r["hospital"] for r in catalog}) == 32


def test_generated_rows_clean_without_rejects(spark):
    rows = generated(spark, 300, 4)
    batches = spark.createDataFrame([(1, HEADER)], "upload_id bigint, header_line string")
    plan = ops.UploadCleaning(rows, ops.header_layout(batches))
    assert plan.rejects().count() == 0
    audit = plan.audit().first()
    assert audit["rejected_rows"] == 0 and audit["raw_rows"] == 300
