"""Stays next to each other on small made-up admissions, with negative and very long stays and frequent patients."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F

from wardline.operators import stays
from wardline.plans import reports
from wardline.schema import ADMISSIONS_SCHEMA

DAY = datetime.date(2024, 1, 1)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    return [
        (i, rng.choice((1, 1, 1, 2, 3, -1)), rng.choice((1, 2, -1)), DAY + datetime.timedelta(rng.randrange(500)), rng.choice((0, 1, 2, 9, 40, 130, -5)), rng.choice(("flu", None)))
        for i in range(1, 160)
    ]


@pytest.fixture(scope="module")
def facts(spark, rows):
    names = [c.split()[0] for c in ADMISSIONS_SCHEMA.replace("(12,2)", "").split(", ")]
    given = [dict(zip(("admission_id", "patient_id", "hospital_id", "admission_date", "length_of_stay", "medical_condition"), r, strict=True)) for r in rows]
    return spark.createDataFrame([tuple(g.get(n) for n in names) for g in given], ADMISSIONS_SCHEMA)


def end(row):
    return row[3] + datetime.timedelta(row[4])


@pytest.mark.parametrize("range_days", [30, 1, 1000])
def test_overlaps_equal_a_comparison_of_all_pairs(facts, rows, range_days):
    expected = {
        (a[0], b[0], max(a[3], b[3]), (min(end(a), end(b)) - max(a[3], b[3])).days)
        for a in rows for b in rows if a[0] < b[0] and a[1] == b[1] != -1 and max(a[3], b[3]) < min(end(a), end(b)) and min(a[4], b[4]) > 0
    }
    found = [tuple(r)[1:] for r in stays.overlapping_stays(facts, range_days).collect()]
    assert len(found) == len(set(found)) and set(found) == expected


def test_readmissions_equal_a_comparison_of_all_pairs(facts, rows):
    expected = {}
    for a in rows:
        if a[1] != -1:
            n = expected.setdefault((a[2], a[5]), [0, 0])
            n[0] += 1
            n[1] += any(b[0] != a[0] and b[1] == a[1] and 1 <= (b[3] - end(a)).days <= 30 for b in rows)
    found = {(r.hospital_id, r.medical_condition): [r.stays, r.readmitted] for r in stays.readmission_rates(facts).collect()}
    assert found == expected


def test_episodes_share_no_day_and_keep_every_fact(facts, rows):
    found = sorted((r.patient_id, r.first_day, r.last_day, r.facts, r.episode_days, r.total_stay) for r in stays.care_episodes(facts).collect())
    assert sum(r[3] for r in found) == sum(r[1] != -1 for r in rows)
    assert all(r[4] <= r[5] for r in found)
    assert all(a[0] != b[0] or a[2] < b[1] for a, b in zip(found, found[1:], strict=False))


def test_forecast_beats_the_last_known_census_and_knows_nothing_later(spark, sf0001, data_root):
    folder = f"{data_root}/sf0.01"
    found = reports.census_forecast(spark, folder).collect()
    cutoff = min(r.day for r in found) - datetime.timedelta(1)
    facts = spark.read.parquet(f"{folder}/wh_admissions.parquet")
    last = {r.hospital_id: r.n for r in facts.where(f"admission_date <= '{cutoff}' and date_add(admission_date, length_of_stay) > '{cutoff}'").groupBy("hospital_id").count().withColumnRenamed("count", "n").collect()}
    error = sum((r.expected_beds - r.occupied_beds) ** 2 for r in found)
    assert error <= sum((last.get(r.hospital_id, 0) - r.occupied_beds) ** 2 for r in found) + len({r.hospital_id for r in found})
    assert all(r.expected_beds >= 0 for r in found)
    known = facts.where(f"admission_date <= '{cutoff}'").withColumn(
        "length_of_stay", F.expr(f"if(date_add(admission_date, length_of_stay) > '{cutoff}', length_of_stay + 99, length_of_stay)")
    )
    again = {(r.hospital_id, r.day): r.expected_beds for r in stays.census_forecast(known, cutoff).collect()}
    assert again == pytest.approx({(r.hospital_id, r.day): r.expected_beds for r in found})
