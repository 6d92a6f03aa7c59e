"""Faulty rows: held back with their reasons, or failing their upload; second loads; exact widths."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import make_upload, row
from wardline.operators import cleaning as ops
from wardline.plans.cleaning import held_back_rows, quarantined_rows
from wardline.plans.load import backfill, facts_with_attributes, load_all_uploads, load_upload, reload_idempotence_report
from wardline.schema import ADMISSION_COLUMNS

# Made-up admissions with deliberate faults.
SHARED_KEY = [row(gender="male"), row(gender="Male")]
WIDE = row(room_number="7", hospital_latitude="1234567.5", billing_amount="9" * 41, medication="x" * 101)


def plan_of(spark, rows, **policy):
    rows_df, batches = make_upload(spark, {1: rows})
    return ops.UploadCleaning(rows_df, ops.header_layout(batches), **policy)


def test_only_the_cleaned_values_decide_duplicates(spark):
    plan = plan_of(spark, [row(billing_amount="0.10000000000000000001"), row(billing_amount="0.1"), row(billing_amount="0.1", age="41")])
    assert sorted((r.row_no, r.copies) for r in plan.groups.collect()) == [(1, 2), (3, 1)]
    kept = plan.kept.collect()
    assert [(r.row_no, r.age, r.billing_text) for r in kept] == [(1, 40, "0.10000000000000000001")]


def test_faulty_rows_are_held_back_with_all_reasons_and_raw_cells(spark):
    wide_twice = [{**WIDE, "gender": g} for g in (" Female", "female")]
    plan = plan_of(spark, [*SHARED_KEY, SHARED_KEY[0], *wide_twice, row(room_number="9")], on_conflict="quarantine")
    held = {r.row_no: r for r in held_back_rows(plan).collect()}
    assert {n: r.reasons for n, r in held.items()} == {
        1: ["key_collision"], 2: ["key_collision"],
        4: ["billing_amount", "hospital_latitude", "key_collision", "medication"],
        5: ["billing_amount", "hospital_latitude", "key_collision", "medication"],
    }
    assert held[4].gender == " Female" and held[4].hospital_latitude == "1234567.5"
    assert [r.room_number for r in plan.staged().collect()] == ["9"]
    audit = plan.audit().first()
    assert (audit.raw_rows, audit.kept_rows, audit.staged_rows) == (6, 5, 1)


@pytest.fixture(scope="module")
def held_back_load(spark, sf0001):
    return backfill(spark, sf0001, quarantine=True).store


def test_quarantine_loads_all_that_the_strict_backfill_does(spark, sf0001, held_back_load):
    added = facts_with_attributes(held_back_load).select("source_admission_id", "upload_id")
    strict = load_all_uploads(spark, sf0001).select("source_admission_id", "upload_id")
    assert added.count() > strict.count() > 0
    assert strict.join(added, "source_admission_id", "left_anti").count() == 0
    held = quarantined_rows(spark, sf0001)
    assert held.columns == ["upload_id", "row_no", "source_admission_id", "reasons", *ADMISSION_COLUMNS]
    collided = held.where(F.array_contains("reasons", "key_collision"))
    assert collided.groupBy("upload_id", "source_admission_id").count().where("count < 2").count() == 0
    assert held.where("size(reasons) = 0").count() == 0 < held.where("array_contains(reasons, 'too_long')").count()


def test_second_loads_change_nothing_and_a_broken_one_shows(spark, sf0001, held_back_load):
    report = reload_idempotence_report(spark, sf0001).collect()
    assert sum(r.first_facts for r in report) == facts_with_attributes(held_back_load).count()
    assert not any(r.second_facts or r.second_members or r.second_updates for r in report)
    assert all(r.loaded == (r.first_facts > 0) for r in report)

    def forgetful(store, staged, upload_id, since=None, **options):
        """A load that knows no earlier fact and spells patients anew each time."""
        spelled = staged.withColumns({"name": F.concat("name", F.lit(f" {store.next_load_id()}")), "already_loaded": F.lit(False)})
        return load_upload(store, spelled, upload_id, since=10**9, **options)

    broken = reload_idempotence_report(spark, sf0001, forgetful)
    assert all(r.second_facts > 0 and r.second_members > 0 for r in broken.where("loaded").collect())
