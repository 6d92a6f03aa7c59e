"""Upload cleaning: duplicates, rejects, age consolidation, keys, collisions and header checks."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import HEADER, make_upload, row
from wardline.operators import cleaning as ops
from wardline.plans.cleaning import upload_checks


def plan_for(spark, uploads, headers=None):
    rows, batches = make_upload(spark, uploads, headers)
    return ops.UploadCleaning(rows, ops.header_layout(batches)), rows, batches


def audit_of(plan):
    return {r["upload_id"]: r.asDict() for r in plan.audit().collect()}


def test_base_row_is_staged_with_its_key(spark):
    plan, _, _ = plan_for(spark, {1: [row()]})
    staged = plan.staged().first()
    assert staged["source_admission_id"] == "ef2a7098e6b153776bbb8109721d9c77fb77d662817403c246b0448509709d07"
    assert staged["name"] == "Ann Lee" and staged["doctor"] == "Bo Kim"
    assert str(staged["billing_amount"]) == "1200.50"


def test_duplicates_after_cleaning_collapse(spark):
    plan, _, _ = plan_for(spark, {1: [row(), row(name="Ann Lee", billing_amount="-1200.5"), row(name=" ANN LEE\t")]})
    groups = plan.groups.collect()
    assert len(groups) == 1 and groups[0]["copies"] == 3 and groups[0]["row_no"] == 1


def test_case_of_other_columns_is_not_a_duplicate(spark):
    plan, _, _ = plan_for(spark, {1: [row(), row(medical_condition="asthma")]})
    assert plan.groups.count() == 2


def test_aging_patient_keeps_youngest_age(spark):
    plan, _, _ = plan_for(spark, {1: [row(age="43"), row(age="40"), row(age="unknown")]})
    kept = plan.kept.collect()
    assert len(kept) == 1 and kept[0]["age"] == 40 and kept[0]["merged"] == 3 and kept[0]["row_no"] == 1


def test_other_room_gives_two_facts(spark):
    plan, _, _ = plan_for(spark, {1: [row(), row(room_number="102")]})
    assert plan.staged().select("source_admission_id").distinct().count() == 2


def test_key_collision_fails_the_upload(spark):
    plan, _, _ = plan_for(spark, {1: [row(), row(medication="Ibuprofen")], 2: [row()]})
    assert [r["upload_id"] for r in plan.collisions.collect()] == [1]
    assert [r["upload_id"] for r in plan.staged().collect()] == [2]
    audit = audit_of(plan)
    assert audit[1]["staged_rows"] == 0 and not audit[1]["passed"] and audit[2]["passed"]


def test_null_tokens_and_bad_values_reject_rows(spark):
    plan, _, _ = plan_for(spark, {1: [row(), row(medication="None", room_number="7"), row(date_of_admission="31-02-24", room_number="8"),
                                      row(discharge_date=None, room_number="9"), row(age="forty", room_number="10")]})
    rejects = {r["row_no"]: r["null_columns"] for r in plan.rejects().collect()}
    assert rejects == {2: ["medication"], 3: ["date_of_admission"], 4: ["discharge_date"]}
    assert plan.staged().count() == 2


def test_rejects_list_every_copy_and_the_audit_adds_up(spark):
    plan, _, _ = plan_for(spark, {1: [row(medication="NA"), row(medication="NA"), row(), row(age="41"), row(room_number="5")]})
    assert sorted(r["row_no"] for r in plan.rejects().collect()) == [1, 2]
    a = audit_of(plan)[1]
    assert a["raw_rows"] == 5
    assert a["raw_rows"] == a["duplicate_rows"] + a["rejected_rows"] + a["consolidated_rows"] + a["kept_rows"]
    assert (a["duplicate_rows"], a["rejected_rows"], a["consolidated_rows"], a["kept_rows"]) == (1, 1, 1, 2)


def test_missing_optional_column_loads_as_null(spark):
    header = HEADER.replace(",Insurance Provider", "")
    plan, _, _ = plan_for(spark, {1: [row(insurance_provider=None)]}, {1: header})
    staged = plan.staged().first()
    assert staged["insurance_provider"] is None


def test_header_faults(spark):
    headers = {
        1: HEADER + ",Ward",
        2: HEADER.replace("Room Number,", ""),
        3: HEADER.replace("Blood Type", " Blood Type "),
        4: HEADER,
    }
    rows, batches = make_upload(spark, {1: [row()], 2: [row(room_number=None)], 3: [row()], 4: [row()]}, headers)
    checks = {r["upload_id"]: r for r in upload_checks(rows, ops.header_layout(batches)).collect()}
    assert checks[1]["unknown_columns"] == ["ward"] and not checks[1]["ok"]
    assert checks[2]["missing_required"] == ["room_number"] and not checks[2]["ok"]
    assert checks[3]["unknown_columns"] == ["_blood_type_"]
    assert checks[4]["ok"] and checks[4]["has_clean_row"]
    plan = ops.UploadCleaning(rows, ops.header_layout(batches))
    assert [r["upload_id"] for r in plan.staged().collect()] == [4]


def test_uploads_are_independent(spark):
    plan, _, _ = plan_for(spark, {1: [row(age="50")], 2: [row(age="40")]})
    ages = {r["upload_id"]: r["age"] for r in plan.kept.collect()}
    assert ages == {1: 50, 2: 40}


def test_result_does_not_depend_on_partitioning(spark):
    uploads = {u: [row(room_number=str(100 + i), age=str(30 + i % 3)) for i in range(40)] for u in (1, 2, 3)}
    rows, batches = make_upload(spark, uploads)
    layout = ops.header_layout(batches)
    one = ops.UploadCleaning(rows.coalesce(1), layout).staged()
    many = ops.UploadCleaning(rows.repartition(7), layout).staged()
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0
    assert one.where(F.col("billing_amount").isNull()).count() == 0


def test_keep_policy_stages_rows_with_missing_values(spark):
    rows, batches = make_upload(spark, {1: [row(), row(discharge_date=None, room_number="2")]})
    plan = ops.UploadCleaning(rows, ops.header_layout(batches), null_policy="keep")
    staged = {r["room_number"]: r for r in plan.staged().collect()}
    assert set(staged) == {"101", "2"} and staged["2"]["discharge_date"] is None
    assert plan.rejects().count() == 0


def test_quarantine_policy_holds_back_only_colliding_rows(spark):
    rows, batches = make_upload(spark, {1: [row(), row(medication="Ibuprofen"), row(room_number="3")]})
    plan = ops.UploadCleaning(rows, ops.header_layout(batches), on_conflict="quarantine")
    assert [r["room_number"] for r in plan.staged().collect()] == ["3"]
    assert sorted(r["row_no"] for r in plan.held_back().collect()) == [1, 2]
    assert plan.audit().first()["staged_rows"] == 1


def test_cleaning_job_writes_quarantine_and_staging(spark):
    import tempfile

    from wardline.plans.cleaning import clean_uploads

    rows, batches = make_upload(spark, {1: [row(), row(medication="NA", room_number="2")], 2: [row(), row(medication="X")]})
    out = tempfile.mkdtemp(prefix="clean-job-") + "/run"
    staged = clean_uploads(rows, ops.header_layout(batches), out)
    assert [r["upload_id"] for r in staged.collect()] == [1]
    quarantine = spark.read.parquet(f"{out}/quarantine").collect()
    assert [(r["upload_id"], r["row_no"], r["null_columns"]) for r in quarantine] == [(1, 2, ["medication"])]
