"""Reports over the warehouse tables: laws that must hold and brute-force checks of the estimates."""

from __future__ import annotations

import datetime as dt
import io

from pyspark.sql import functions as F
from wardline.plans import reports


def test_census_sums_to_total_stay(spark, sf0001):
    census = reports.daily_census(spark, sf0001)
    facts = spark.read.parquet(f"{sf0001}/wh_admissions.parquet")
    total_stay = facts.agg(F.sum("length_of_stay")).first()[0]
    assert census.agg(F.sum("occupied")).first()[0] == total_stay
    assert census.where(F.col("occupied") < 0).count() == 0
    hospitals = facts.select("hospital_id").distinct().count()
    days = census.select("day").distinct().count()
    assert census.count() == hospitals * days


def test_census_matches_brute_force(spark, sf0001):
    facts = spark.read.parquet(f"{sf0001}/wh_admissions.parquet").collect()
    census = {(r["hospital_id"], r["day"]): r["occupied"] for r in reports.daily_census(spark, sf0001).collect()}
    expected: dict = {}
    for f in facts:
        for k in range(f["length_of_stay"]):
            key = (f["hospital_id"], f["admission_date"] + dt.timedelta(days=k))
            expected[key] = expected.get(key, 0) + 1
    assert {k: v for k, v in census.items() if v} == expected


def test_flow_nets_to_zero(spark, sf0001):
    flow = reports.patient_flow(spark, sf0001)
    assert flow.groupBy("hospital_id").agg(F.sum("net").alias("n")).where("n != 0").count() == 0


def test_peak_census_is_the_maximum(spark, sf0001):
    census = reports.daily_census(spark, sf0001)
    peak = {r["hospital_id"]: r for r in reports.peak_census_by_hospital(spark, sf0001).collect()}
    for r in census.groupBy("hospital_id").agg(F.max("occupied").alias("m"), F.avg("occupied").alias("a")).collect():
        assert peak[r["hospital_id"]]["peak_occupied"] == r["m"]
        assert abs(peak[r["hospital_id"]]["mean_occupied"] - r["a"]) < 1e-9


def test_months_are_gap_free_and_add_up(spark, sf0001):
    months = reports.revenue_by_month(spark, sf0001).orderBy("month_start").collect()
    for a, b in zip(months, months[1:]):
        assert (b["month_start"].year * 12 + b["month_start"].month) - (a["month_start"].year * 12 + a["month_start"].month) == 1
        assert b["previous_billing"] == a["billing"]
    facts = spark.read.parquet(f"{sf0001}/wh_admissions.parquet")
    assert sum(m["admissions"] for m in months) == facts.count()
    by_hospital = reports.revenue_by_hospital_month(spark, sf0001).groupBy("month_start").agg(F.sum("billing").alias("b"))
    monthly = {m["month_start"]: m["billing"] for m in months}
    for r in by_hospital.collect():
        assert r["b"] == monthly[r["month_start"]]


def test_approximate_percentiles_within_bound(spark, sf0001):
    facts = spark.read.parquet(f"{sf0001}/wh_admissions.parquet")
    stays: dict = {}
    for r in facts.select("hospital_id", "length_of_stay").collect():
        stays.setdefault(r["hospital_id"], []).append(r["length_of_stay"])
    for r in reports.approx_stay_percentiles(spark, sf0001).collect():
        values = sorted(stays[r["hospital_id"]])
        n = len(values)
        for q, got in ((0.5, r["median_stay"]), (0.9, r["p90_stay"])):
            exact_rank = next(i for i, v in enumerate(values) if (i + 1) >= q * n)
            ranks = [i for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(i - exact_rank) for i in ranks) <= max(1, 0.01 * n)


def test_approximate_distinct_patients_within_two_percent(spark, sf0001):
    facts = spark.read.parquet(f"{sf0001}/wh_admissions.parquet")
    exact = {
        (r["hospital_id"], r["year"]): r["n"]
        for r in facts.groupBy("hospital_id", F.year("admission_date").alias("year"))
        .agg(F.count_distinct(F.when(F.col("patient_id") != -1, F.col("patient_id"))).alias("n")).collect()
    }
    for r in reports.approx_distinct_patients(spark, sf0001).collect():
        assert abs(r["distinct_patients"] - exact[(r["hospital_id"], r["year"])]) <= 0.02 * exact[(r["hospital_id"], r["year"])]


def test_star_keeps_every_fact_and_calendar_spans_all_dates(spark, sf0001):
    facts = spark.read.parquet(f"{sf0001}/wh_admissions.parquet")
    assert reports.admissions_star(spark, sf0001).count() == facts.count()
    calendar = reports.calendar_dimension(spark, sf0001)
    lo = facts.agg(F.least(F.min("admission_date"), F.min("discharge_date"))).first()[0]
    hi = facts.agg(F.greatest(F.max("admission_date"), F.max("discharge_date"))).first()[0]
    assert calendar.count() == (hi - lo).days + 1
    monday = calendar.where(F.col("day") == F.lit(dt.date(2024, 1, 1))).first()
    if monday:
        assert monday["iso_weekday"] == 1 and monday["quarter"] == 1
