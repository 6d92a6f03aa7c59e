"""Physical plans stay in the JVM, prune columns at the scan and avoid fact-sized single-partition windows."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest

from wardline.operators.warehouse import unseen_admissions
from wardline.plans import cleaning, quality, reports, warehouse


def plan_text(frame) -> str:
    buffer = io.StringIO()
    with redirect_stdout(buffer):
        frame.explain(mode="formatted")
    return buffer.getvalue()


QUERIES = [
    cleaning.batch_audit, cleaning.reject_report, cleaning.consolidate_ages, cleaning.admission_keys,
    reports.revenue_by_month, reports.daily_census, reports.patient_flow, reports.length_of_stay_summary,
    quality.duplicate_uploads, quality.check_foreign_keys, warehouse.upsert_patients,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_no_python_in_the_plan(spark, sf0001, query):
    text = plan_text(query(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_fact_scans_read_only_needed_columns(spark, sf0001):
    text = plan_text(reports.revenue_by_month(spark, sf0001))
    scans = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert scans and all("patient_id" not in s and "medication" not in s for s in scans)


def test_windows_over_facts_are_partitioned(spark, sf0001):
    text = plan_text(reports.daily_census(spark, sf0001))
    windows = [line for line in text.splitlines() if line.strip().startswith("Arguments:") and "specifiedwindowframe" in line.lower()]
    assert windows and all("hospital_id" in w for w in windows)


def test_cleaning_aggregates_are_hash_based(spark, sf0001):
    text = plan_text(cleaning.consolidate_ages(spark, sf0001))
    assert "HashAggregate" in text and "SortAggregate" not in text


def test_facts_stay_in_place_when_an_upload_is_checked(spark, tmp_path):
    spark.range(200_000).selectExpr("sha2(string(id), 256) AS source_admission_id").write.parquet(f"{tmp_path}/facts")
    spark.range(199_990, 200_010).selectExpr(
        "sha2(string(id), 256) AS source_admission_id", "date'2024-01-05' AS date_of_admission"
    ).coalesce(1).write.parquet(f"{tmp_path}/staged")
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "100k")  # the upload fits, the facts don't
    try:
        unseen = unseen_admissions(spark.read.parquet(f"{tmp_path}/staged"), spark.read.parquet(f"{tmp_path}/facts"))
        assert "BroadcastHashJoin LeftSemi BuildRight" in plan_text(unseen)
        assert unseen.count() == 10
    finally:
        spark.conf.set(setting, before)


@pytest.mark.parametrize("query", [reports.daily_census, reports.revenue_by_month, reports.revenue_by_discharge_quarter], ids=lambda q: q.__name__)
def test_reports_over_time_scan_the_facts_once(spark, sf0001, query):
    frame = query(spark, sf0001)
    frame.collect()  # exchanges are reused only while the plan runs
    final = plan_text(frame).split("== Initial Plan ==")[0]
    tree = final.split("\n\n")[0]
    assert tree.count("Scan parquet") == 1, tree
