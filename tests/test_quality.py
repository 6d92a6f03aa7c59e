"""Data-quality checks find planted violations and stay quiet on clean data."""

from __future__ import annotations

from conftest import make_upload, row
from wardline.operators import cleaning as ops
from wardline.operators import quality
from wardline.operators import warehouse as wh
from wardline.schema import ADMISSION_COLUMNS, ADMISSIONS_SCHEMA, DOCTORS_SCHEMA, HOSPITALS_SCHEMA, INSURERS_SCHEMA, PATIENTS_SCHEMA
from wardline.plans import quality as jobs


def tables(spark, patients=(), doctors=(), hospitals=(), insurers=(), facts=()):
    return {
        "wh_patients": spark.createDataFrame(list(patients), PATIENTS_SCHEMA),
        "wh_doctors": spark.createDataFrame(list(doctors), DOCTORS_SCHEMA),
        "wh_hospitals": spark.createDataFrame(list(hospitals), HOSPITALS_SCHEMA),
        "wh_insurers": spark.createDataFrame(list(insurers), INSURERS_SCHEMA),
        "wh_admissions": spark.createDataFrame(list(facts), ADMISSIONS_SCHEMA),
    }


def fact(admission_id, key, patient=-1, doctor=-1, hospital=-1, insurer=-1):
    import datetime as dt
    return (admission_id, key, patient, doctor, hospital, insurer, dt.date(2024, 1, 1), None, 40, None, None, None, "1", None, None, 0)


def test_unique_keys(spark):
    t = tables(spark, doctors=[(1, "Bo Kim"), (2, "BO KIM  "), (2, "Al")], facts=[fact(1, "k"), fact(2, "k")])
    found = {(r["table_name"], r["column_name"], r["value"]): r["copies"] for r in quality.check_unique(t).collect()}
    assert found == {
        ("wh_doctors", "doctor_id", "2"): 2,
        ("wh_doctors", "doctor_name", "bo kim"): 2,
        ("wh_admissions", "source_admission_id", "k"): 2,
    }


def test_not_null_and_foreign_keys(spark):
    t = tables(spark, patients=[(-1, "UNKNOWN", "Unknown", "Unknown", "Unknown")], doctors=[(-1, "Unknown")],
               hospitals=[], insurers=[(-1, "Unknown"), (None, "x")], facts=[fact(1, "a", doctor=5), fact(2, "b")])
    nulls = {(r["table_name"], r["column_name"]): r["null_rows"] for r in quality.check_not_null(t).collect()}
    assert nulls[("wh_insurers", "insurance_id")] == 1 and nulls[("wh_admissions", "admission_id")] == 0
    assert len(nulls) == 14
    dangling = {(r["column_name"], r["key_value"]): r["fact_rows"] for r in quality.check_foreign_keys(t["wh_admissions"], t).collect()}
    assert dangling == {("doctor_id", 5): 1, ("hospital_id", -1): 2}


def staged(spark, uploads):
    rows, batches = make_upload(spark, uploads)
    plan = ops.UploadCleaning(rows, ops.header_layout(batches))
    return plan.staged()


def test_widths_and_conflicts(spark):
    s = staged(spark, {1: [row(medication="m" * 101, billing_amount="12345678901.25"), row(room_number="7", hospital="New One", hospital_latitude="1")],
                       2: [row(room_number="8", hospital="New One", hospital_latitude="2")]})
    widths = {(r["column_name"], r["width"]) for r in quality.check_widths(s).collect()}
    assert widths == {("medication", 101), ("billing_amount", 11)}
    hospitals = spark.createDataFrame([(-1, "Unknown", None, None)], HOSPITALS_SCHEMA)
    assert wh.coordinate_conflicts(s, hospitals).count() == 0
    s2 = staged(spark, {1: [row(), row(room_number="7", hospital_latitude="41")]})
    found = wh.coordinate_conflicts(s2, hospitals).collect()
    assert [(r["hospital_name"], r["pairs"]) for r in found] == [("City Hospital", 2)]


def test_moved_hospitals_and_case_variants(spark):
    from decimal import Decimal
    s = staged(spark, {1: [row(hospital="CITY HOSPITAL"), row(room_number="2", hospital_latitude="41"), row(room_number="3", insurance_provider="aetna")]})
    hospitals = spark.createDataFrame([(-1, "Unknown", Decimal("0"), Decimal("0")), (7, "City Hospital", Decimal("40.5"), Decimal("-100.25"))], HOSPITALS_SCHEMA)
    moved = [(r["hospital_id"], str(r["hospital_latitude"]), r["rows"]) for r in quality.moved_hospitals(s, hospitals).collect()]
    assert moved == [(7, "41.000000", 1)]
    doctors = spark.createDataFrame([(1, "Bo Kim")], DOCTORS_SCHEMA)
    insurers = spark.createDataFrame([(1, "Aetna")], INSURERS_SCHEMA)
    variants = {(r["dimension"], r["stored_name"], r["variant"], r["rows"]) for r in quality.case_variant_members(s, doctors, hospitals, insurers).collect()}
    assert variants == {("hospital", "City Hospital", "CITY HOSPITAL", 1), ("insurer", "Aetna", "aetna", 1)}


def test_duplicate_uploads_compare_multisets(spark):
    a = [row(), row(room_number="2"), row(room_number="2")]
    rows, _ = make_upload(spark, {1: a, 2: list(reversed(a)), 3: a[:2], 4: [row(room_number=None), row(room_number="2"), row(room_number="2")],
                                  5: [row(room_number="")] + a[1:]})
    found = {(r["upload_id"], r["same_as"], r["rows"]) for r in quality.duplicate_uploads(rows, list(ADMISSION_COLUMNS)).collect()}
    assert found == {(2, 1, 3)}


def test_patient_key_collisions(spark):
    s = staged(spark, {1: [row(name="Ann_Female", gender="A+", blood_type="x", room_number="1"), row(name="Ann", gender="Female_A+", blood_type="x", room_number="2")]})
    patients = spark.createDataFrame([(1, "Ann_Female_A+_x", "ANN", "female_a+", "X")], PATIENTS_SCHEMA)
    found = {(r["patient_key"], r["triples"]) for r in quality.patient_key_collisions(s, patients).collect()}
    assert found == {("ann_female_a+_x", 2)}


def test_checks_run_on_the_test_tables(spark, sf0001):
    assert jobs.check_foreign_keys(spark, sf0001).count() == 0
    assert jobs.check_unique_keys(spark, sf0001).count() == 0
    assert jobs.check_not_null(spark, sf0001).where("null_rows > 0").count() == 0


def test_repeated_texts_are_found_by_their_hashes(spark):
    texts = spark.createDataFrame([("a",), ("b",), ("a",), ("a ",), ("",), ("",)], "value string")
    found = quality.repeated_texts(texts)
    assert sorted(map(tuple, found.collect())) == [("", 2), ("a", 2)]
