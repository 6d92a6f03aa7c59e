"""Star-schema load operators: new dimension members, the patient upsert and new facts.

Dimension members match by name case-insensitively with trailing spaces ignored (lower case,
then right-trim). New members get ids after the largest existing id, ranked by the SHA-256
of their match key, so an id depends only on the data and never on partitioning.

Ranking avoids one global window: rows are bucketed by the first hex digits of the hash (at
most 4,096 buckets, a proven bound), bucket sizes are summed into start offsets on that tiny
table, and row numbers are taken within each bucket. The result equals a global row_number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions.keys import patient_source_id, sha256_hex
from wardline.functions.text import match_key, non_blank
from wardline.schema import UNKNOWN_ID

_BUCKET_CHARS = 3  # 16^3 = 4,096 buckets at most


def next_id_base(dim: DataFrame, id_col: str) -> Column:
    """Largest existing id, at least 0, as a scalar subquery (no collect, no cross join)."""
    return dim.select(F.greatest(F.max(F.col(id_col)), F.lit(0)).cast("bigint")).scalar()


def rank_by_hash(frame: DataFrame, hash_col: str, rank_col: str = "rank") -> DataFrame:
    """Add a 1-based rank of each row by the hex text in `hash_col` (distinct per row)."""
    bucket = F.substring(F.col(hash_col), 1, _BUCKET_CHARS)
    bucketed = frame.withColumn("_bucket", bucket)
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("_bucket").orderBy(F.col(hash_col))
    return (
        bucketed.join(F.broadcast(starts), "_bucket")
        .withColumn(rank_col, (F.col("_start") + F.row_number().over(within)).cast("bigint"))
        .drop("_bucket", "_start")
    )


def assign_ids(new_rows: DataFrame, hash_col: str, base: Column, id_col: str) -> DataFrame:
    """Give new rows ids base + rank by hash."""
    ranked = rank_by_hash(new_rows, hash_col, "_rank")
    return ranked.withColumn(id_col, (base + F.col("_rank")).cast("bigint")).drop("_rank")


def dimension_keys(dim: DataFrame, id_col: str, name_col: str, wanted: DataFrame | None = None) -> DataFrame:
    """One row per match key of a dimension: the key, its smallest id and that member's name.

    With `wanted` (a match_key column), only those keys are kept before grouping: a load then
    works on the members its upload names, not on the whole dimension.
    """
    keyed = dim.where(F.col(name_col).isNotNull()).select(
        match_key(F.col(name_col)).alias("match_key"), F.col(id_col), F.col(name_col)
    )
    if wanted is not None:
        keyed = keyed.join(wanted.select("match_key").where(F.col("match_key").isNotNull()).distinct(), "match_key", "left_semi")
    return keyed.groupBy("match_key").agg(
        F.min(id_col).alias(id_col), F.min_by(F.col(name_col), F.col(id_col)).alias(name_col)
    )


def named_candidates(staged: DataFrame, value_col: str, *extra: str) -> DataFrame:
    """Non-blank names in staged rows, with their match keys."""
    value = F.col(value_col)
    return staged.where(non_blank(value)).select(
        match_key(value).alias("match_key"), value.alias("spelling"), *extra
    )


def new_named_members(staged: DataFrame, dim: DataFrame, value_col: str, id_col: str, name_col: str) -> DataFrame:
    """Unseen, non-blank names: the least spelling per match key and a new id."""
    known = dimension_keys(dim, id_col, name_col).select("match_key")
    fresh = named_candidates(staged, value_col).join(known, "match_key", "left_anti")
    members = fresh.groupBy("match_key").agg(F.min("spelling").alias(name_col))
    hashed = members.withColumn("_hash", sha256_hex(F.col("match_key")))
    with_ids = assign_ids(hashed, "_hash", next_id_base(dim, id_col), id_col)
    return with_ids.select(id_col, name_col, "match_key")


def new_doctors(staged: DataFrame, doctors: DataFrame) -> DataFrame:
    """Doctors named in staged rows that the doctor dimension lacks."""
    return new_named_members(staged, doctors, "doctor", "doctor_id", "doctor_name")


def new_insurers(staged: DataFrame, insurers: DataFrame) -> DataFrame:
    """Insurance providers in staged rows that the insurer dimension lacks."""
    return new_named_members(staged, insurers, "insurance_provider", "insurance_id", "insurance_provider")


def new_hospitals(staged: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Unseen hospitals with their position; `conflict` when rows report several positions.

    Positions are first reduced to distinct (key, latitude, longitude) triples, so a hospital
    with millions of rows is one small group. With several pairs (NULL counting as a value)
    the least pair, by latitude then longitude with NULL first, is kept.
    """
    known = dimension_keys(hospitals, "hospital_id", "hospital_name").select("match_key")
    fresh = named_candidates(staged, "hospital", "hospital_latitude", "hospital_longitude").join(
        known, "match_key", "left_anti"
    )
    pairs = fresh.groupBy("match_key", "hospital_latitude", "hospital_longitude").agg(
        F.min("spelling").alias("spelling")
    )
    members = pairs.groupBy("match_key").agg(
        F.min("spelling").alias("hospital_name"),
        F.count(F.lit(1)).alias("pairs"),
        F.min(F.struct("hospital_latitude", "hospital_longitude")).alias("position"),
    )
    hashed = members.withColumn("_hash", sha256_hex(F.col("match_key")))
    with_ids = assign_ids(hashed, "_hash", next_id_base(hospitals, "hospital_id"), "hospital_id")
    return with_ids.select(
        "hospital_id",
        "hospital_name",
        F.col("position.hospital_latitude").alias("hospital_latitude"),
        F.col("position.hospital_longitude").alias("hospital_longitude"),
        (F.col("pairs") > 1).alias("conflict"),
        "match_key",
    )


def coordinate_conflicts(staged: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Per upload, new hospitals reported with more than one (latitude, longitude) pair."""
    known = dimension_keys(hospitals, "hospital_id", "hospital_name").select("match_key")
    fresh = named_candidates(staged, "hospital", "upload_id", "hospital_latitude", "hospital_longitude").join(
        known, "match_key", "left_anti"
    )
    pairs = fresh.groupBy("upload_id", "match_key", "hospital_latitude", "hospital_longitude").agg(
        F.min("spelling").alias("spelling")
    )
    return (
        pairs.groupBy("upload_id", "match_key")
        .agg(F.min("spelling").alias("hospital_name"), F.count(F.lit(1)).alias("pairs"))
        .where(F.col("pairs") > 1)
    )


def _latest_first(date_col: Column) -> Column:
    """Sort key putting the latest date first and NULL dates last."""
    return F.coalesce(-F.datediff(date_col, F.lit("1970-01-01").cast("date")), F.lit(2**31 - 1))


def patient_candidates(staged: DataFrame, *by: str) -> DataFrame:
    """Staged rows that can name a patient: name, gender and blood type all non-NULL."""
    complete = staged.where(
        F.col("name").isNotNull() & F.col("gender").isNotNull() & F.col("blood_type").isNotNull()
    )
    key = patient_source_id(F.col("name"), F.col("gender"), F.col("blood_type"))
    return complete.select(
        *by, key.alias("source_key"), match_key(key).alias("match_key"),
        "name", "gender", "blood_type", "date_of_admission",
    )


def latest_patient_records(staged: DataFrame, *by: str) -> DataFrame:
    """Per patient (and grouping columns): the spelling of the latest admission.

    Written as one aggregation of a struct minimum rather than a ranked window, so a patient
    with a huge number of admissions is reduced map-side instead of in one task.
    """
    cands = patient_candidates(staged, *by)
    ordered = F.struct(
        _latest_first(F.col("date_of_admission")).alias("order"),
        F.col("source_key"), F.col("name"), F.col("gender"), F.col("blood_type"), F.col("date_of_admission"),
    )
    winners = cands.groupBy(*by, "match_key").agg(F.min(ordered).alias("w"))
    return winners.select(
        *by,
        "match_key",
        F.col("w.source_key").alias("patient_source_id"),
        F.col("w.name").alias("patient_name"),
        F.col("w.gender").alias("gender"),
        F.col("w.blood_type").alias("blood_type"),
        F.col("w.date_of_admission").alias("date_of_admission"),
    )


def known_patients(patients: DataFrame, wanted: DataFrame) -> DataFrame:
    """Stored patients whose match key is in `wanted`, the smallest id of each key with its stored values."""
    known = patients.where(F.col("patient_source_id").isNotNull()).withColumn(
        "match_key", match_key(F.col("patient_source_id"))
    ).join(wanted.select("match_key"), "match_key", "left_semi").select(
        "match_key",
        "patient_id", F.col("patient_source_id").alias("known_source_id"),
        F.col("patient_name").alias("old_name"), F.col("gender").alias("old_gender"),
        F.col("blood_type").alias("old_blood_type"),
    )
    return known.groupBy("match_key").agg(F.min_by(F.struct(*[c for c in known.columns if c != "match_key"]), "patient_id").alias("k")).select("match_key", "k.*")


def upsert_patients(staged: DataFrame, patients: DataFrame) -> DataFrame:
    """Type-1 merge source: every candidate patient with its id and status.

    A known patient keeps patient_id and patient_source_id and takes the latest spelling
    ('updated' if any of the three attributes changes, else 'unchanged'); a new patient gets
    the next id by the hash of its lower-cased key ('new').
    """
    winners = latest_patient_records(staged)
    known = known_patients(patients, winners)
    merged = winners.join(known, "match_key", "left")
    changed = ~(
        F.col("patient_name").eqNullSafe(F.col("old_name"))
        & F.col("gender").eqNullSafe(F.col("old_gender"))
        & F.col("blood_type").eqNullSafe(F.col("old_blood_type"))
    )
    matched = merged.where(F.col("patient_id").isNotNull()).select(
        "patient_id",
        F.col("known_source_id").alias("patient_source_id"),
        "patient_name", "gender", "blood_type",
        F.when(changed, F.lit("updated")).otherwise(F.lit("unchanged")).alias("status"),
        "match_key",
    )
    fresh = merged.where(F.col("patient_id").isNull()).withColumn("_hash", sha256_hex(F.col("match_key")))
    fresh = assign_ids(fresh.drop("patient_id"), "_hash", next_id_base(patients, "patient_id"), "patient_id")
    inserted = fresh.select(
        "patient_id", "patient_source_id", "patient_name", "gender", "blood_type",
        F.lit("new").alias("status"), "match_key",
    )
    return matched.unionByName(inserted)


def length_of_stay(admitted: Column, discharged: Column) -> Column:
    """Days from admission to discharge; 0 when discharge is missing or earlier."""
    return F.greatest(F.datediff(F.coalesce(discharged, admitted), admitted), F.lit(0)).cast("int")


def resolve_keys(staged: DataFrame, patients: DataFrame, doctors: DataFrame, hospitals: DataFrame, insurers: DataFrame,
                 added: dict[str, DataFrame] | None = None) -> DataFrame:
    """Staged rows with patient_id, doctor_id, hospital_id and insurance_id; -1 where unmatched.

    `added` holds, by table, members that loads add (match_key, id, load_id). Rows of that load and later ones find them.

    Each lookup is a left join on the match key. The small catalogs are broadcast by the
    optimizer when their size allows; the patient dimension grows with the facts and is
    joined by shuffle, with AQE splitting a very frequent patient.
    """
    patient_key = patient_source_id(F.col("name"), F.col("gender"), F.col("blood_type"))
    frame = staged.withColumns({
        "_pk": F.when(patient_key != "", match_key(patient_key)),
        "_dk": F.when(non_blank(F.col("doctor")), match_key(F.col("doctor"))),
        "_hk": F.when(non_blank(F.col("hospital")), match_key(F.col("hospital"))),
        "_ik": F.when(non_blank(F.col("insurance_provider")), match_key(F.col("insurance_provider"))),
    })
    def wanted(key_col: str) -> DataFrame:
        return frame.select(F.col(key_col).alias("match_key"))

    lookups = [
        ("_pk", dimension_keys(patients, "patient_id", "patient_source_id", wanted("_pk")), "patient_id", "patients"),
        ("_dk", dimension_keys(doctors, "doctor_id", "doctor_name", wanted("_dk")), "doctor_id", "doctors"),
        ("_hk", dimension_keys(hospitals, "hospital_id", "hospital_name", wanted("_hk")), "hospital_id", "hospitals"),
        ("_ik", dimension_keys(insurers, "insurance_id", "insurance_provider", wanted("_ik")), "insurance_id", "insurers"),
    ]
    for key_col, keys, id_col, table in lookups:
        found = keys.select(F.col("match_key").alias(key_col), F.col(id_col).alias(f"_{id_col}"))
        if added is None:
            frame = frame.join(found, key_col, "left")
        else:
            later = added[table].select(F.col("match_key").alias(key_col), F.col(id_col).alias(f"_{id_col}"), F.col("load_id").alias("_since"))
            frame = frame.join(found.withColumn("_since", F.lit(None).cast("bigint")).unionByName(later), key_col, "left")
            frame = frame.withColumn(f"_{id_col}", F.when(F.col("_since").isNull() | (F.col("_since") <= F.col("load_id")), F.col(f"_{id_col}"))).drop("_since")
        frame = frame.withColumn(id_col, F.coalesce(F.col(f"_{id_col}"), F.lit(UNKNOWN_ID)).cast("bigint")).drop(f"_{id_col}")
    return frame.drop("_pk", "_dk", "_hk", "_ik")


def known_keys(staged: DataFrame, facts: DataFrame) -> DataFrame:
    """Business keys of staged rows that are facts already.

    The upload stands on the right, so Spark can broadcast it and leave the facts where they are.
    """
    keys = staged.select("source_admission_id")
    return facts.select("source_admission_id").join(keys, "source_admission_id", "left_semi").distinct()


def mark_loaded(staged: DataFrame, facts: DataFrame) -> DataFrame:
    """The staged rows, with already_loaded also true where the business key is a fact."""
    known = known_keys(staged, facts).withColumn("_known", F.lit(True))
    marked = staged.join(known, "source_admission_id", "left")
    return marked.withColumn("already_loaded", F.col("already_loaded") | F.col("_known").isNotNull()).drop("_known")


def unseen_admissions(staged: DataFrame, facts: DataFrame) -> DataFrame:
    """Staged rows with an admission date whose business key the fact table lacks (exact text)."""
    dated = staged.where(F.col("date_of_admission").isNotNull())
    return dated.join(known_keys(dated, facts), "source_admission_id", "left_anti")


def fact_columns() -> list[str | Column]:
    """The fact table's columns, from resolved staged rows with their admission_id."""
    return [
        "admission_id",
        "source_admission_id",
        "patient_id",
        "doctor_id",
        "hospital_id",
        "insurance_id",
        F.col("date_of_admission").alias("admission_date"),
        "discharge_date",
        F.col("age").alias("age_at_admission"),
        "admission_type",
        "medication",
        "test_results",
        "room_number",
        "billing_amount",
        "medical_condition",
        length_of_stay(F.col("date_of_admission"), F.col("discharge_date")).alias("length_of_stay"),
    ]


def fact_rows(new_staged: DataFrame, fact_base: Column) -> DataFrame:
    """Resolved, unseen staged rows as fact rows with ids ranked by their business key."""
    return assign_ids(new_staged, "source_admission_id", fact_base, "admission_id").select(*fact_columns())
