"""All-or-nothing loads onto the Parquet warehouse: replays, failures, updates and invariants."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import make_upload
from wardline.operators import cleaning as ops
from wardline.schema import (
    ADMISSIONS_SCHEMA, DOCTORS_SCHEMA, INSURERS_SCHEMA, PATIENTS_SCHEMA,
)


def empty_warehouse(spark):
    """A warehouse holding only the Unknown members."""
    return {
        "patients": spark.createDataFrame([(-1, "UNKNOWN", "Unknown", "Unknown", "Unknown")], PATIENTS_SCHEMA),
        "doctors": spark.createDataFrame([(-1, "Unknown")], DOCTORS_SCHEMA),
        "hospitals": spark.sql("select -1L as hospital_id, 'Unknown' as hospital_name, 0bd as hospital_latitude, 0bd as hospital_longitude")
        .select(F.col("hospital_id"), "hospital_name", F.col("hospital_latitude").cast("decimal(12,6)"), F.col("hospital_longitude").cast("decimal(12,6)")),
        "insurers": spark.createDataFrame([(-1, "Unknown")], INSURERS_SCHEMA),
        "admissions": spark.createDataFrame([], ADMISSIONS_SCHEMA),
    }


def staged_of(spark, rows, upload_id=1):
    rows_df, batches = make_upload(spark, {upload_id: rows})
    return ops.UploadCleaning(rows_df, ops.header_layout(batches)).staged()


def test_backfill_resumes_where_it_stopped(spark, sf0001):
    from wardline.plans.load import backfill, facts_with_attributes, load_all_uploads

    root = tempfile.mkdtemp(prefix="backfill-") + "/run"
    first = backfill(spark, sf0001, root).store
    audit_rows = first.audit_log().count()
    again = backfill(spark, sf0001, root).store
    assert again.audit_log().count() == audit_rows
    resumed = facts_with_attributes(again)
    fresh = load_all_uploads(spark, sf0001)
    assert resumed.exceptAll(fresh).count() == 0 and fresh.exceptAll(resumed).count() == 0
