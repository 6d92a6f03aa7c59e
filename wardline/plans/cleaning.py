"""Cleaning jobs over a data folder holding upload_rows, upload_batches and raw_csv_files.

Each function takes the session and the folder and returns a DataFrame; the ones that must
persist results (staging and quarantine) write them under the shared checkpoint folder and
return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions import text
from wardline.operators import cleaning as ops
from wardline.schema import ADMISSION_COLUMNS, STAGING_COLUMNS, STAGING_SCHEMA
from wardline.session import fresh_work_dir
from wardline.sources.csv_text import parse_csv_bodies
from wardline.sources.tables import Inputs


def upload_cleaning(inputs: Inputs) -> ops.UploadCleaning:
    """The cleaning plan over the parsed uploads (upload_rows)."""
    return ops.UploadCleaning(inputs.upload_rows, ops.header_layout(inputs.upload_batches))


ROW_COLUMNS = ("upload_id", "row_no", *ADMISSION_COLUMNS)


def csv_records(inputs: Inputs) -> DataFrame:
    """The records of the raw CSV files, too long ones included."""
    return parse_csv_bodies(inputs.raw_csv_files)


def all_upload_rows(inputs: Inputs, parsed: DataFrame) -> DataFrame:
    """Rows of every upload: upload_rows plus the records of raw CSV files that aren't too long."""
    return inputs.upload_rows.select(*ROW_COLUMNS).unionByName(parsed.where(~F.col("too_long")).select(*ROW_COLUMNS))


def held_back_rows(plan: ops.UploadCleaning, parsed: DataFrame | None = None, held: DataFrame | None = None) -> DataFrame:
    """Rows that a quarantine load holds back, with their reasons and their cells as received.

    `parsed` adds the CSV records with more fields than their header, for uploads whose header is fine.
    `held` gives the plan's faulty rows when they are computed already.
    """
    columns = ("upload_id", "row_no", "source_admission_id", "reasons", *ADMISSION_COLUMNS)
    held = plan.rows.join(plan.held_back() if held is None else held, ["upload_id", "row_no"]).select(*columns).dropDuplicates(["upload_id", "row_no"])
    if parsed is not None:
        long = parsed.where("too_long").join(plan.layout.where("columns_ok").select("upload_id"), "upload_id", "left_semi")
        held = held.unionByName(long.withColumns({
            "source_admission_id": F.lit(None).cast("string"), "reasons": F.array(F.lit("too_long")),
        }).select(*columns))
    return held.withColumns({"upload_id": F.col("upload_id").cast("bigint"), "row_no": F.col("row_no").cast("int")})


def quarantined_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every upload row that a quarantine backfill holds back, to be corrected and sent again."""
    inputs = Inputs(spark, folder)
    parsed = csv_records(inputs)
    layout = ops.header_layout(inputs.upload_batches)
    return held_back_rows(ops.UploadCleaning(all_upload_rows(inputs, parsed), layout, on_conflict="quarantine"), parsed)


def normalize_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Each upload's header split at commas into raw names and the names the loader binds."""
    batches = Inputs(spark, folder).upload_batches
    known = F.array(*[F.lit(c) for c in ADMISSION_COLUMNS])
    exploded = batches.select("upload_id", F.posexplode(F.split("header_line", ",", -1)).alias("pos", "raw_name"))
    return exploded.select(
        F.col("upload_id").cast("bigint").alias("upload_id"),
        (F.col("pos") + 1).cast("int").alias("position"),
        "raw_name",
        text.normalize_header_name(F.col("raw_name")).alias("column_name"),
    ).withColumn("known", F.array_contains(known, F.col("column_name")))


def read_admission_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Raw CSV file bodies parsed into admission cells bound by header name."""
    return parse_csv_bodies(Inputs(spark, folder).raw_csv_files)


def nullify_missing_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Upload cells with missing-value tokens turned into NULL."""
    return ops.nullify_missing_tokens(Inputs(spark, folder).upload_rows)


def strip_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Upload cells after token nulling, with surrounding white space removed."""
    return ops.strip_strings(ops.nullify_missing_tokens(Inputs(spark, folder).upload_rows))


def _stripped(spark: SparkSession, folder: str) -> DataFrame:
    return ops.stripped_cells(Inputs(spark, folder).upload_rows)


def clean_person_names(spark: SparkSession, folder: str) -> DataFrame:
    """Patient and doctor names without a leading title, in title case."""
    return ops.clean_person_names(_stripped(spark, folder))


def parse_billing_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Billing value and canonical billing text of every upload row."""
    return ops.parse_billing_amounts(_stripped(spark, folder))


def parse_ages(spark: SparkSession, folder: str) -> DataFrame:
    """Integer age of every upload row."""
    return ops.parse_ages(_stripped(spark, folder))


def parse_admission_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Admission and discharge dates of every upload row."""
    return ops.parse_admission_dates(_stripped(spark, folder))


def drop_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """One row per set of identical cleaned rows within an upload, with its copy count."""
    groups = upload_cleaning(Inputs(spark, folder)).groups
    return groups.select(
        F.col("upload_id").cast("bigint").alias("upload_id"),
        F.col("row_no").cast("int").alias("row_no"),
        F.col("copies").cast("bigint").alias("copies"),
    )


def reject_report(spark: SparkSession, folder: str) -> DataFrame:
    """Upload rows rejected for a missing or unreadable carried column, with those columns."""
    return upload_cleaning(Inputs(spark, folder)).rejects().select(
        F.col("upload_id").cast("bigint").alias("upload_id"),
        F.col("row_no").cast("int").alias("row_no"),
        "null_columns",
    )


def consolidate_ages(spark: SparkSession, folder: str) -> DataFrame:
    """Surviving rows merged when they differ only in age, keeping the youngest age."""
    kept = upload_cleaning(Inputs(spark, folder)).kept
    return kept.select(
        F.col("upload_id").cast("bigint").alias("upload_id"),
        F.col("row_no").cast("int").alias("row_no"),
        F.col("age").cast("int").alias("age"),
        F.col("merged").cast("bigint").alias("merged"),
    )


def admission_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Key text and SHA-256 business key of every upload row."""
    cleaned = upload_cleaning(Inputs(spark, folder)).cleaned
    return ops.with_admission_key(cleaned).select(
        F.col("upload_id").cast("bigint").alias("upload_id"),
        F.col("row_no").cast("int").alias("row_no"),
        "key_text",
        "source_admission_id",
    )


def key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Business keys shared by several kept rows of one upload; such uploads fail."""
    return upload_cleaning(Inputs(spark, folder)).collisions.select(
        F.col("upload_id").cast("bigint").alias("upload_id"),
        "source_admission_id",
        F.col("rows").cast("bigint").alias("rows"),
    )


def batch_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per upload: rows dropped as duplicates, rejected, consolidated and staged."""
    return upload_cleaning(Inputs(spark, folder)).audit()


def upload_checks(rows: DataFrame, layout: DataFrame, too_long: DataFrame | None = None) -> DataFrame:
    """Per upload in the layout: header faults, whether a clean row survives, and too-long records."""
    plan = ops.UploadCleaning(rows, layout)
    clean = plan.merged_any_header.groupBy("upload_id").agg(F.lit(True).alias("has_clean_row"))
    checked = layout.join(clean, "upload_id", "left")
    if too_long is not None:
        checked = checked.join(too_long, "upload_id", "left")
    else:
        checked = checked.withColumn("too_long", F.lit(None).cast("boolean"))
    has_clean = F.coalesce(F.col("has_clean_row"), F.lit(False))
    long_rows = F.coalesce(F.col("too_long"), F.lit(False))
    return checked.select(
        F.col("upload_id").cast("bigint").alias("upload_id"),
        "missing_required",
        "unknown_columns",
        has_clean.alias("has_clean_row"),
        long_rows.alias("too_long"),
        (F.col("columns_ok") & has_clean & ~long_rows).alias("ok"),
    )


def check_upload_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Per upload: missing required columns, unknown columns, a clean row, and too-long records."""
    inputs = Inputs(spark, folder)
    parsed = csv_records(inputs)
    too_long = parsed.groupBy("upload_id").agg(F.max("too_long").alias("too_long"))
    return upload_checks(all_upload_rows(inputs, parsed), ops.header_layout(inputs.upload_batches), too_long)


def clean_uploads(rows: DataFrame, layout: DataFrame, out_dir: str) -> DataFrame:
    """Write each upload's typed staging rows and its quarantined rejects; return the staging.

    Uploads with a bad header or colliding keys stage nothing. Files are sorted by upload_id
    within each task, so a reader of one upload skips most row groups by their statistics.
    """
    # Each write re-runs the scan and the cell parsing: that work is fully parallel, and keeping
    # the cleaned rows instead would hold a copy of the whole input on executor storage.
    plan = ops.UploadCleaning(rows, layout)
    plan.rejects().sortWithinPartitions("upload_id", "row_no").write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    plan.staged().sortWithinPartitions("upload_id").write.mode("errorifexists").parquet(f"{out_dir}/staging")
    return rows.sparkSession.read.schema(STAGING_SCHEMA).parquet(f"{out_dir}/staging")


def clean_admissions(spark: SparkSession, folder: str) -> DataFrame:
    """Whole cleaning job over every upload: staging rows ready for the warehouse load."""
    inputs = Inputs(spark, folder)
    out_dir = fresh_work_dir(spark, "clean-admissions")
    staged = clean_uploads(inputs.upload_rows, ops.header_layout(inputs.upload_batches), out_dir)
    return staged.select(*STAGING_COLUMNS)


def staged_admissions(spark: SparkSession, folder: str) -> DataFrame:
    """Staging rows of every upload, with what the load needs to know, as a table written once.

    This is the input of the dimension, fact and check queries that look at staged uploads.
    Those plans use the staged rows several times, so they are written under the shared
    checkpoint folder and read back: the cleaning runs once and the lineage is cut.
    """
    inputs = Inputs(spark, folder)
    out_dir = fresh_work_dir(spark, "staged")
    upload_cleaning(inputs).staged().write.mode("errorifexists").parquet(out_dir)
    return spark.read.schema(STAGING_SCHEMA).parquet(out_dir)
