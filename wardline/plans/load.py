"""Loading staged uploads into the warehouse, one all-or-nothing load per upload.

A load validates the staged rows (at least one row, no new hospital with two positions, no
value too wide for its column), then computes every change from the visible warehouse:
new doctors, hospitals and insurers, the patient upsert and the unseen facts with their keys
resolved against the updated dimensions. The changes are written as invisible deltas and the
audit row is appended last, which publishes them. Reloading an upload inserts nothing,
because rows whose business key is a fact already are left out.

The backfills exist in two forms. The strict one fails an upload for any faulty row. The other one
holds faulty rows back, with their reasons, and loads the rest of their upload.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from wardline.operators import backlog
from wardline.operators import cleaning as clean_ops
from wardline.operators import warehouse as ops
from wardline.operators.members import DIMENSIONS, name_kept_members
from wardline.plans.cleaning import all_upload_rows, csv_records, held_back_rows
from wardline.plans.store import REPORTED_NAMES, TABLE_SCHEMAS, WarehouseStore, staging_columns
from wardline.schema import STAGING_SCHEMA, UNKNOWN_ID, UNKNOWN_NAME, UNKNOWN_PATIENT_KEY
from wardline.session import fresh_work_dir
from wardline.sources.tables import Inputs


@dataclass
class LoadResult:
    load_id: int
    upload_id: int
    succeeded: bool
    reason: str
    staged_rows: int = 0
    inserted_facts: int = 0
    already_loaded: int = 0
    undated: int = 0
    rows_before: dict[str, int] = field(default_factory=dict)
    inserted: dict[str, int] = field(default_factory=dict)
    updated: dict[str, int] = field(default_factory=dict)


def _count(frame: DataFrame) -> int:
    return int(frame.count())


def _staging_stats(staging: DataFrame) -> dict[str, int]:
    """Staged rows, undated rows, rows whose key is already a fact and rows with a value too wide, in one job."""
    return staging.agg(
        F.count(F.lit(1)).alias("staged"),
        F.count_if(F.col("date_of_admission").isNull()).alias("undated"),
        F.count_if("already_loaded").alias("already"),
        F.count_if(F.size("too_wide") > 0).alias("too_wide"),
    ).first().asDict()


def _problem(staging: DataFrame, stats: dict[str, int], hospitals: DataFrame, coordinate_policy: str) -> str:
    """Why the upload cannot load, or ''.

    With coordinate_policy 'resolve' a new hospital reported at several positions takes the
    least (latitude, longitude) pair instead of failing the load.
    """
    if not stats["staged"]:
        return "no staged rows"
    if stats["too_wide"]:
        return "value too wide for its column"
    if coordinate_policy == "error" and not ops.coordinate_conflicts(staging, hospitals).isEmpty():
        return "new hospital with several positions"
    return ""


def record_failure(store: WarehouseStore, load_id: int, upload_id: int, reason: str, staged_rows: int,
                   rows_before: dict[str, int] | None = None) -> LoadResult:
    """Record a failed load attempt; it publishes nothing."""
    store.record({"load_id": load_id, "upload_id": upload_id, "succeeded": False, "reason": reason,
                  "staged_rows": staged_rows, "inserted_facts": 0, "already_loaded": 0, "undated": 0})
    return LoadResult(load_id, upload_id, False, reason, staged_rows=staged_rows, rows_before=rows_before or {})


def load_upload(store: WarehouseStore, staged: DataFrame, upload_id: int, count_before: bool = False,
                coordinate_policy: str = "error", since: int | None = None) -> LoadResult:
    """Load one upload's staged rows as a single unit.

    The fact keys are read once, to mark the rows that are facts already. With `since`, `staged` is marked
    against the facts up to that load, and only those of later loads are compared.
    """
    store.new_attempt()
    load_id = store.next_load_id()
    if not count_before and staged.isEmpty():
        store.write_staging(staged)
        return record_failure(store, load_id, upload_id, "no staged rows", 0)
    current = store.snapshot()
    facts = current.admissions if since is None else store.deltas("admissions").where(F.col("load_id") > since)
    if store.aliases is not None:
        staged = name_kept_members(staged, store.aliases, {name: current.table(name) for name in DIMENSIONS})
    staging = store.write_staging(ops.mark_loaded(staged, facts))
    rows_before = {name: _count(current.table(name)) for name in TABLE_SCHEMAS} if count_before else {}
    stats = _staging_stats(staging)
    reason = _problem(staging, stats, current.hospitals, coordinate_policy)
    if reason:
        return record_failure(store, load_id, upload_id, reason, stats["staged"], rows_before)

    # Compute every change against the visible warehouse; the writes stay invisible until recorded.
    # The dimensions don't depend on each other, so their small jobs run at the same time.
    changes = {
        "doctors": ops.new_doctors(staging, current.doctors),
        "hospitals": ops.new_hospitals(staging, current.hospitals),
        "insurers": ops.new_insurers(staging, current.insurers),
        "patients": ops.upsert_patients(staging, current.patients).where(F.col("status") != "unchanged"),
    }
    with ThreadPoolExecutor(len(changes)) as pool:
        written = pool.map(lambda name: store.write_delta(name, load_id, changes[name], ("status",) if name == "patients" else ()), changes)
        doctors, hospitals, insurers, patients = written

    patients_after = current.patients.join(patients.select("patient_id"), "patient_id", "left_anti").unionByName(
        patients.drop("status")
    )
    resolved = ops.resolve_keys(
        staging.where(F.col("date_of_admission").isNotNull() & ~F.col("already_loaded")),
        patients_after,
        current.doctors.unionByName(doctors),
        current.hospitals.unionByName(hospitals),
        current.insurers.unionByName(insurers),
    )
    last_id = store.last_admission_id()
    facts = store.write_delta("admissions", load_id, ops.fact_rows(resolved, F.lit(last_id)))

    labelled = [frame.select(F.lit(name).alias("t")) for name, frame in (
        ("doctors", doctors), ("hospitals", hospitals), ("insurers", insurers), ("admissions", facts),
    )]
    labelled.append(patients.select(F.concat(F.lit("patients:"), F.col("status")).alias("t")))
    counted = {r["t"]: int(r["n"]) for r in reduce(DataFrame.unionByName, labelled).groupBy("t").agg(F.count(F.lit(1)).alias("n")).collect()}
    inserted = {name: counted.get(name, 0) for name in ("doctors", "hospitals", "insurers", "admissions")}
    inserted["patients"] = counted.get("patients:new", 0)
    updated = {"patients": counted.get("patients:updated", 0)}

    store.record({
        "load_id": load_id, "upload_id": upload_id, "succeeded": True, "reason": "",
        "staged_rows": stats["staged"], "inserted_facts": inserted["admissions"], "already_loaded": stats["already"],
        "undated": stats["undated"], "inserted_patients": inserted["patients"], "updated_patients": updated["patients"],
        "inserted_doctors": inserted["doctors"], "inserted_hospitals": inserted["hospitals"],
        "inserted_insurers": inserted["insurers"], "last_admission_id": last_id + inserted["admissions"],
    })
    return LoadResult(
        load_id, upload_id, True, "", staged_rows=stats["staged"], inserted_facts=inserted["admissions"],
        already_loaded=stats["already"], undated=stats["undated"], rows_before=rows_before, inserted=inserted,
        updated=updated,
    )


def base_tables(inputs: Inputs) -> dict[str, DataFrame]:
    return {name: inputs.table(REPORTED_NAMES[name]) for name in TABLE_SCHEMAS}


def cleaned_uploads(inputs: Inputs, out_dir: str, include_raw_files: bool = True, upload_id: int | None = None,
                    quarantine: bool = False, facts: DataFrame | None = None) -> DataFrame:
    """Clean every upload (or just `upload_id`) in one distributed pass and write the staging rows.

    Raw CSV files are parsed and cleaned with the parsed uploads; a file with a record that is
    too long stages nothing. With `quarantine`, only faulty rows and such records are held back;
    they are written beside the staging rows. With `facts`, rows that are facts already are marked.
    The table is sorted by upload_id within each file, so reading one upload back skips the other
    row groups. Uploads are cleaned independently, so cleaning one upload alone gives the same
    rows as cleaning all of them.
    """
    batches = inputs.upload_batches
    parsed = csv_records(inputs) if include_raw_files else None
    rows = inputs.upload_rows if parsed is None else all_upload_rows(inputs, parsed)
    if upload_id is not None:
        rows = rows.where(F.col("upload_id") == upload_id)
        batches = batches.where(F.col("upload_id") == upload_id)
    layout = clean_ops.header_layout(batches)
    plan = clean_ops.UploadCleaning(rows, layout, on_conflict="quarantine" if quarantine else "error")
    if quarantine:
        extra = ("row_no", "reasons")
        clean_ops.typed_staging(plan.judged_rows(), *extra).write.mode("errorifexists").parquet(f"{out_dir}-judged")
        judged = inputs.spark.read.schema(f"{STAGING_SCHEMA}, row_no int, reasons array<string>").parquet(f"{out_dir}-judged")
        held = judged.where(F.size("reasons") > 0).select("upload_id", "source_admission_id", *extra)
        held_back_rows(plan, parsed, held).write.mode("errorifexists").parquet(f"{out_dir}-held-back")
        staged = judged.where(F.size("reasons") == 0)
    else:
        staged = plan.staged()
    if not quarantine and parsed is not None:
        staged = staged.join(parsed.where("too_long").select("upload_id").distinct(), "upload_id", "left_anti")
    if facts is not None:
        staged = ops.mark_loaded(staged, facts)
    staged.select(*staging_columns()).sortWithinPartitions("upload_id").write.mode("errorifexists").parquet(out_dir)
    return inputs.spark.read.schema(STAGING_SCHEMA).parquet(out_dir)


def new_store(spark: SparkSession, inputs: Inputs, purpose: str) -> tuple[WarehouseStore, str]:
    work = fresh_work_dir(spark, purpose)
    return WarehouseStore.create(spark, f"{work}/warehouse", base_tables(inputs)), work


def first_upload_id(inputs: Inputs) -> int:
    """The earliest upload that has parsed rows: the next one a fresh warehouse would load."""
    return int(inputs.upload_rows.agg(F.min("upload_id")).first()[0])


def run_etl_upload_on(spark: SparkSession, folder: str, upload_id: int) -> DataFrame:
    """Clean, stage and load one upload onto the folder's warehouse; one result row."""
    inputs = Inputs(spark, folder)
    store, work = new_store(spark, inputs, "run-etl-upload")
    staged = cleaned_uploads(inputs, f"{work}/cleaned", include_raw_files=False, upload_id=upload_id)
    result = load_upload(store, staged, upload_id)
    return store.audit_log().where(F.col("load_id") == result.load_id).select(
        F.col("upload_id").cast("bigint"), "succeeded", "staged_rows", "inserted_facts", "already_loaded", "undated",
    )


def run_etl_upload(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job for the earliest upload: clean, stage and load it as one unit."""
    return run_etl_upload_on(spark, folder, first_upload_id(Inputs(spark, folder)))


def load_warehouse_on(spark: SparkSession, folder: str, upload_id: int) -> DataFrame:
    """Load one upload and report, per warehouse table, rows before, inserted, updated and after."""
    inputs = Inputs(spark, folder)
    store, work = new_store(spark, inputs, "load-warehouse")
    staged = cleaned_uploads(inputs, f"{work}/cleaned", include_raw_files=False, upload_id=upload_id)
    result = load_upload(store, staged, upload_id, count_before=True)
    rows = []
    for name in TABLE_SCHEMAS:
        before = result.rows_before[name]
        inserted = result.inserted.get(name, 0) if result.succeeded else 0
        updated = result.updated.get(name, 0) if result.succeeded else 0
        rows.append((REPORTED_NAMES[name], before, inserted, updated, before + inserted, result.succeeded))
    return spark.createDataFrame(
        rows, "table_name string, rows_before bigint, inserted bigint, updated bigint, rows_after bigint, succeeded boolean"
    )


def load_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Load the earliest upload as one transaction and report what each table gained."""
    return load_warehouse_on(spark, folder, first_upload_id(Inputs(spark, folder)))


@dataclass
class Backfill:
    """A finished backfill: the warehouse, and the rows of all uploads that were left to load."""

    store: WarehouseStore
    staged: DataFrame


@dataclass
class PlannedLoads:
    """What each of a row of loads changes, as files under `root` with a folder for each table and load."""

    root: str
    failed: dict[int, str]
    counts: DataFrame


def plan_loads(store: WarehouseStore, staged: DataFrame, root: str, coordinate_policy: str) -> PlannedLoads:
    """Work out what the loads of `staged` (with their load_id) change, each on the warehouse the earlier ones leave.

    The work is done for all loads together, so it takes as many jobs for thousands of uploads as for one.
    """
    current, spark = store.snapshot(), store.spark
    failed = {r[0]: "value too wide for its column" for r in staged.where(F.size("too_wide") > 0).select("load_id").distinct().toLocalIterator()}
    kept = staged.join(spark.createDataFrame(list(failed.items()), "load_id bigint, reason string"), "load_id", "left_anti") if failed else staged
    if coordinate_policy == "error":
        failed |= dict.fromkeys(backlog.disputed_loads(kept, current.hospitals), "new hospital with several positions")
        kept = staged.join(spark.createDataFrame(list(failed.items()), "load_id bigint, reason string"), "load_id", "left_anti") if failed else staged

    def written(name: str, frame: DataFrame) -> DataFrame:
        # Rebalancing keeps a load's rows in few files, and still deals a large load to several tasks.
        rows = frame.select(*(c for c in frame.columns if c != "load_id"), *store.origin(F.col("load_id")), F.col("load_id").alias("load"))
        rows.hint("rebalance", "load").write.mode("errorifexists").partitionBy("load").parquet(f"{root}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{root}/{name}").select(*frame.columns)

    staging = backlog.mark_repeats(kept)
    staging.write.mode("errorifexists").parquet(f"{root}/staging")
    marked = spark.read.schema(staging.schema).parquet(f"{root}/staging")
    changes = {
        "doctors": lambda: backlog.new_members(marked, current.doctors, "doctor", "doctor_id", "doctor_name"),
        "hospitals": lambda: backlog.new_members(
            marked, current.hospitals, "hospital", "hospital_id", "hospital_name", "hospital_latitude", "hospital_longitude"
        ),
        "insurers": lambda: backlog.new_members(marked, current.insurers, "insurance_provider", "insurance_id", "insurance_provider"),
        "patients": lambda: backlog.patient_changes(marked, current.patients),
    }
    with ThreadPoolExecutor(len(changes)) as pool:
        added = dict(zip(changes, pool.map(lambda name: written(name, changes[name]()), changes), strict=True))
    members = {**added, "patients": added["patients"].where("status = 'new'")}
    facts = written("admissions", backlog.new_facts(
        marked, {name: current.table(name) for name in added}, members, F.lit(store.last_admission_id())
    ))
    kinds = [frame.select("load_id", F.lit(name).alias("kind")) for name, frame in {**members, "facts": facts}.items()]
    kinds.append(added["patients"].where("status = 'updated'").select("load_id", F.lit("updated").alias("kind")))
    kinds.append(marked.where("already_loaded").select("load_id", F.lit("already").alias("kind")))
    kinds.append(marked.where("date_of_admission is null").select("load_id", F.lit("undated").alias("kind")))
    names = (*members, "facts", "updated", "already", "undated")
    counts = reduce(DataFrame.unionByName, kinds).groupBy("load_id").agg(*(F.count_if(F.col("kind") == name).alias(name) for name in names))
    return PlannedLoads(root, failed, counts)


def apply_load(store: WarehouseStore, plan: PlannedLoads, load: Row, pool: ThreadPoolExecutor) -> None:
    """Put the changes of one planned load into the warehouse's tables, then write its audit row, which publishes them."""
    rows = {"admissions": load.facts, "patients": load.patients + load.updated, **{name: load[name] for name in ("doctors", "hospitals", "insurers")}}
    list(pool.map(
        lambda name: store.add_files(name, load.load_id, f"{plan.root}/{name}/load={load.load_id}"), [name for name, n in rows.items() if n],
    ))
    store.record({
        "load_id": load.load_id, "upload_id": load.upload_id, "succeeded": True, "reason": "", "staged_rows": load.n,
        "inserted_facts": load.facts, "already_loaded": load.already, "undated": load.undated, "inserted_patients": load.patients,
        "updated_patients": load.updated, "inserted_doctors": load.doctors, "inserted_hospitals": load.hospitals,
        "inserted_insurers": load.insurers, "last_admission_id": store.last_admission_id() + load.facts,
    })


def backfill(spark: SparkSession, folder: str, root: str | None = None, quarantine: bool = False, times: int = 1,
             load: Callable[..., LoadResult] | None = None) -> Backfill:
    """Load every upload in upload_id order, each onto the warehouse the earlier ones left.

    Cleaning runs once for all uploads, and so does working out what each load changes. The loads then run
    one after another, and each puts only what it adds itself into the tables. With `quarantine`, faulty rows are held
    back instead of failing their upload. With `root` naming the folder of an earlier, interrupted backfill,
    its store is reused and uploads already recorded are skipped, so a restarted job continues where it
    stopped. A load cut short before its audit row is simply attempted again. Each upload is loaded `times`
    times in a row. With `load`, that function loads each upload from its staged rows instead.
    """
    inputs = Inputs(spark, folder)
    root = root or fresh_work_dir(spark, "backfill")
    store = WarehouseStore.open(spark, f"{root}/warehouse", base_tables(inputs))
    since = store.next_load_id() - 1
    policy = "resolve" if quarantine else "error"
    # Cleaning is deterministic, so a restarted backfill cleans again into a folder of its own
    # rather than trusting a write that may have been cut short.
    staged_all = cleaned_uploads(inputs, f"{root}/cleaned-{store.attempt}", quarantine=quarantine, facts=store.table("admissions"))
    # One aggregate gives every upload's staged row count; an upload that stages nothing fails
    # without a staging pass of its own.
    staged_counts = staged_all.groupBy("upload_id").agg(F.count(F.lit(1)).alias("n"))
    done = store.audit_log().where(F.col("upload_id").isNotNull()).select("upload_id")
    uploads = inputs.upload_batches.select(F.col("upload_id").cast("bigint")).join(done, "upload_id", "left_anti")
    turns = uploads.withColumn("_turn", F.explode(F.sequence(F.lit(1), F.lit(times)))).select(
        "upload_id", (F.lit(since) + F.row_number().over(Window.orderBy("upload_id"))).cast("bigint").alias("load_id")
    )
    turns.coalesce(1).write.mode("errorifexists").parquet(f"{root}/turns-{store.attempt}")
    turns = spark.read.schema("upload_id bigint, load_id bigint").parquet(f"{root}/turns-{store.attempt}")
    loads = turns.join(staged_counts, "upload_id", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    if load is None:
        plan = plan_loads(store, staged_all.join(turns, "upload_id"), f"{root}/planned-{store.attempt}", policy)
        loads = loads.join(plan.counts, "load_id", "left")
    pending: list[dict] = []
    with ThreadPoolExecutor(len(TABLE_SCHEMAS)) as pool:
        for turn in loads.orderBy("load_id").toLocalIterator():
            reason = "" if turn.n else "no staged rows"
            if load is None:
                reason = reason or plan.failed.get(turn.load_id, "")
            if reason:
                # Failed attempts change no table, so consecutive ones are recorded in one write,
                # still one audit row per upload and in upload_id order.
                pending.append({"load_id": turn.load_id, "attempt": store.attempt, "upload_id": turn.upload_id, "succeeded": False,
                                "reason": reason, "staged_rows": turn.n, "inserted_facts": 0, "already_loaded": 0, "undated": 0})
                continue
            if pending:
                store.record_many(pending)
                pending = []
            if load is None:
                apply_load(store, plan, turn, pool)
            else:
                load(store, staged_all.where(F.col("upload_id") == turn.upload_id), turn.upload_id, coordinate_policy=policy, since=since)
    if pending:
        store.record_many(pending)
    return Backfill(store, staged_all)


def facts_with_attributes(store: WarehouseStore) -> DataFrame:
    """Facts added by recorded loads with the upload that added them and natural attributes."""
    current = store.snapshot()
    loads = store.audit_log().where(F.col("succeeded")).select("load_id", "upload_id")
    added = store.deltas("admissions").join(loads, "load_id")
    named = (
        added.join(current.patients.select("patient_id", "patient_source_id"), "patient_id", "left")
        .join(current.doctors.select("doctor_id", "doctor_name"), "doctor_id", "left")
        .join(current.hospitals.select("hospital_id", "hospital_name"), "hospital_id", "left")
        .join(current.insurers.select("insurance_id", "insurance_provider"), "insurance_id", "left")
    )
    unknown = lambda id_col, name_col, label: F.when(F.col(id_col) == UNKNOWN_ID, F.lit(label)).otherwise(F.col(name_col))
    return named.select(
        "source_admission_id",
        F.col("upload_id").cast("bigint"),
        unknown("patient_id", "patient_source_id", UNKNOWN_PATIENT_KEY).alias("patient_source_id"),
        unknown("doctor_id", "doctor_name", UNKNOWN_NAME).alias("doctor_name"),
        unknown("hospital_id", "hospital_name", UNKNOWN_NAME).alias("hospital_name"),
        unknown("insurance_id", "insurance_provider", UNKNOWN_NAME).alias("insurance_provider"),
        "admission_date", "discharge_date", "age_at_admission", "billing_amount", "medical_condition",
        "room_number", "length_of_stay",
    )


def load_all_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill every upload in arrival order; the facts it adds with their attributes."""
    return facts_with_attributes(backfill(spark, folder).store)


def audit_by_upload(store: WarehouseStore) -> DataFrame:
    """One row per recorded upload load: outcome and fact counts."""
    return store.audit_log().where(F.col("upload_id").isNotNull()).select(
        F.col("upload_id").cast("bigint"),
        "succeeded",
        F.coalesce("staged_rows", F.lit(0)).cast("bigint").alias("staged_rows"),
        F.coalesce("inserted_facts", F.lit(0)).cast("bigint").alias("inserted_facts"),
        F.coalesce("already_loaded", F.lit(0)).cast("bigint").alias("already_loaded"),
        F.coalesce("undated", F.lit(0)).cast("bigint").alias("undated"),
    )


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per upload of the backfill: whether it loaded, and the facts it added or found loaded."""
    return audit_by_upload(backfill(spark, folder).store)


def load_all_uploads_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill every upload, holding faulty rows back; the facts it adds with their attributes."""
    return facts_with_attributes(backfill(spark, folder, quarantine=True).store)


def second_load_changes(store: WarehouseStore, uploads: DataFrame) -> DataFrame:
    """What the second load of each upload changed, measured on the stored tables.

    Every stored row carries the load that wrote it. A patient row of a second load is an update if it
    differs from the patient's version before it, and a new member if there was none.
    """
    loads = store.audit_log().where("succeeded and upload_id is not null").groupBy("upload_id").agg(
        F.min("load_id").alias("first_load"), F.max("load_id").alias("second_load")
    )
    deltas = {name: store.deltas(name) for name in TABLE_SCHEMAS}
    facts = deltas["admissions"].groupBy("load_id").agg(F.count(F.lit(1)).alias("facts"))
    members = reduce(DataFrame.unionByName, (deltas[name].select("load_id") for name in ("doctors", "hospitals", "insurers")))
    values = ("patient_name", "gender", "blood_type")
    versions = store.base["patients"].join(deltas["patients"].select("patient_id"), "patient_id", "left_semi").withColumn("load_id", F.lit(0))
    versions = versions.unionByName(deltas["patients"]).select("patient_id", "load_id", F.struct(*values).alias("now"))
    before = F.lag("now").over(Window.partitionBy("patient_id").orderBy("load_id"))
    patients = versions.withColumn("before", before).where("load_id > 0")
    members = members.unionByName(patients.where("before is null").select("load_id")).groupBy("load_id").agg(F.count(F.lit(1)).alias("members"))
    updates = patients.where("before is not null and now <> before").groupBy("load_id").agg(F.count(F.lit(1)).alias("updates"))
    found = uploads.select("upload_id").join(loads, "upload_id", "left")
    for frame, column, load in ((facts, "facts", "first"), (facts, "facts", "second"), (members, "members", "second"), (updates, "updates", "second")):
        counted = frame.select(F.col("load_id").alias(f"{load}_load"), F.col(column).alias(f"{load}_{column}"))
        found = found.join(counted, f"{load}_load", "left")
    counts = ("first_facts", "second_facts", "second_members", "second_updates")
    return found.select(
        F.col("upload_id").cast("bigint"), F.col("first_load").isNotNull().alias("loaded"), *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts)
    )


def reload_idempotence_report(spark: SparkSession, folder: str, load: Callable[..., LoadResult] | None = None) -> DataFrame:
    """Load every upload twice in a row; what each second load changed, which must be nothing."""
    store = backfill(spark, folder, quarantine=True, times=2, load=load).store
    return second_load_changes(store, Inputs(spark, folder).upload_batches)
