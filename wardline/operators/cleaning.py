"""Cleaning of raw admission uploads into typed, deduplicated, keyed staging rows.

Every upload is its own batch: duplicates, rejects, age consolidation and key collisions are
judged within one upload_id. All uploads are cleaned together in one set of Spark stages,
so the work is spread over the cluster no matter how the rows fall into uploads:

1. cell cleaning is a narrow projection (one fused stage with the scan);
2. exact duplicates collapse in an aggregation on upload_id plus the 17 cleaned values,
   with map-side partial aggregation, so a file of millions of identical lines costs one
   row per map task in the shuffle;
3. rows with a missing carried column are set aside (rejects);
4. rows that differ only in age merge in a second aggregation that keeps the youngest age;
5. the SHA-256 business key is computed once per kept row, and uploads with colliding keys
   or a bad header are removed by anti-joins against small per-upload tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions import parsing, text
from wardline.functions.keys import admission_key_text, sha256_hex
from wardline.operators import quality
from wardline.schema import ADMISSION_COLUMNS, NON_AGE_COLUMNS, REQUIRED_COLUMNS

# Cleaned value columns that decide exact duplicates: billing compares as its parsed value.
DEDUP_COLUMNS: tuple[str, ...] = tuple("billing_value" if c == "billing_amount" else c for c in ADMISSION_COLUMNS)
# The same without age: rows equal in these merge during age consolidation.
CONSOLIDATION_COLUMNS: tuple[str, ...] = tuple(c for c in DEDUP_COLUMNS if c != "age")
CELL_COLUMNS = list(ADMISSION_COLUMNS)


def _cells(rows: DataFrame, transform) -> DataFrame:
    return rows.select(
        "upload_id", "row_no", *[transform(F.col(c)).alias(c) for c in CELL_COLUMNS]
    )


def nullify_missing_tokens(rows: DataFrame) -> DataFrame:
    """Every cell whose whole raw text is a missing-value token becomes NULL."""
    return _cells(rows, text.nullify_tokens)


def strip_strings(rows: DataFrame) -> DataFrame:
    """Every cell loses leading and trailing Unicode white space; blank cells become ''."""
    return _cells(rows, text.strip_text)


def stripped_cells(rows: DataFrame) -> DataFrame:
    """Missing-value tokens nulled, then white space stripped, in every cell."""
    return _cells(rows, lambda c: text.strip_text(text.nullify_tokens(c)))


def clean_person_names(stripped: DataFrame) -> DataFrame:
    """Patient and doctor names with one leading Mr./Dr. removed and title case applied."""
    return stripped.select(
        "upload_id", "row_no",
        text.person_name(F.col("name")).alias("name"),
        text.person_name(F.col("doctor")).alias("doctor"),
    )


def parse_billing_amounts(stripped: DataFrame) -> DataFrame:
    """Billing as a non-negative double and as canonical key text."""
    return stripped.select(
        "upload_id", "row_no",
        parsing.billing_value(F.col("billing_amount")).alias("billing_value"),
        parsing.billing_text(F.col("billing_amount")).alias("billing_text"),
    )


def parse_ages(stripped: DataFrame) -> DataFrame:
    """Age as an integer truncated toward zero, NULL when unreadable."""
    return stripped.select("upload_id", "row_no", parsing.parse_age(F.col("age")).alias("age"))


def parse_admission_dates(stripped: DataFrame) -> DataFrame:
    """Admission and discharge dates parsed from D-M-YY text."""
    return stripped.select(
        "upload_id", "row_no",
        parsing.parse_dmy_date(F.col("date_of_admission")).alias("date_of_admission"),
        parsing.parse_dmy_date(F.col("discharge_date")).alias("discharge_date"),
    )


def cleaned_values(stripped: DataFrame) -> DataFrame:
    """The 17 cleaned values that decide duplicates, plus billing_text for the key.

    Names and doctors are title-cased, billing is its parsed value, age an integer and both
    dates parsed; every other cell is its stripped text with case kept.
    """
    derived = {
        "name": text.person_name(F.col("name")),
        "doctor": text.person_name(F.col("doctor")),
        "age": parsing.parse_age(F.col("age")),
        "billing_value": parsing.billing_value(F.col("billing_amount")),
        "date_of_admission": parsing.parse_dmy_date(F.col("date_of_admission")),
        "discharge_date": parsing.parse_dmy_date(F.col("discharge_date")),
    }
    return stripped.select(
        "upload_id", "row_no",
        *[derived.get(c, F.col(c)).alias(c) for c in DEDUP_COLUMNS],
        parsing.billing_text(F.col("billing_amount")).alias("billing_text"),
    )


def clean_rows(rows: DataFrame) -> DataFrame:
    """Raw upload rows to cleaned values, in one narrow projection."""
    return cleaned_values(stripped_cells(rows))


def header_layout(batches: DataFrame) -> DataFrame:
    """Per upload: the normalised header, which admission columns it carries, and its faults.

    Header names split at every comma; spaces become '_' and the name is lower-cased with no
    trimming. missing_required is alphabetical; unknown_columns keeps header order.
    """
    header = F.regexp_replace(F.coalesce("header_line", F.lit("")), "^\ufeff", "")
    names = F.transform(F.split(header, ",", -1), text.normalize_header_name)
    known = F.array(*[F.lit(c) for c in ADMISSION_COLUMNS])
    laid = batches.select("upload_id", names.alias("header_names"))
    return laid.select(
        "upload_id",
        "header_names",
        F.array_compact(F.array(*[
            F.when(~F.array_contains("header_names", c), F.lit(c)) for c in sorted(REQUIRED_COLUMNS)
        ])).alias("missing_required"),
        F.filter("header_names", lambda n: ~F.array_contains(known, n)).alias("unknown_columns"),
        *[F.array_contains("header_names", c).alias(f"has_{c}") for c in NON_AGE_COLUMNS],
    ).withColumn(
        "columns_ok", (F.size("missing_required") == 0) & (F.size("unknown_columns") == 0)
    )


def null_columns(value_of=None) -> Column:
    """Alphabetical names of carried non-age columns whose cleaned value is NULL."""
    value_of = value_of or (lambda c: F.col("billing_value") if c == "billing_amount" else F.col(c))
    return F.array_compact(F.array(*[
        F.when(F.col(f"has_{c}") & value_of(c).isNull(), F.lit(c)) for c in sorted(NON_AGE_COLUMNS)
    ]))


def with_layout(frame: DataFrame, layout: DataFrame) -> DataFrame:
    """Attach each upload's header facts. The layout has one row per upload and is small
    next to the rows; AQE broadcasts it when its measured size allows and otherwise keeps a
    sort-merge join, splitting the partition of a very large upload."""
    flags = layout.select("upload_id", "columns_ok", *[f"has_{c}" for c in NON_AGE_COLUMNS])
    return frame.join(flags, "upload_id", "inner")


def duplicate_groups(cleaned: DataFrame) -> DataFrame:
    """One row per set of exact copies within an upload: the smallest row_no and the copy count."""
    return cleaned.groupBy("upload_id", *DEDUP_COLUMNS).agg(
        F.min("row_no").alias("row_no"),
        F.count(F.lit(1)).alias("copies"),
    )


def judge_groups(groups: DataFrame, layout: DataFrame) -> DataFrame:
    """Duplicate groups with their upload's header flags and their rejected columns."""
    return with_layout(groups, layout).withColumn("null_columns", null_columns())


def consolidate(survivors: DataFrame) -> DataFrame:
    """Merge surviving groups of one upload that differ only in age; keep the youngest age."""
    return survivors.groupBy("upload_id", "columns_ok", *CONSOLIDATION_COLUMNS).agg(
        F.min("row_no").alias("row_no"),
        F.min("age").alias("age"),
        F.count(F.lit(1)).alias("merged"),
    )


def with_billing_text(grouped: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Grouped rows with the canonical billing text of the upload row that stands for them.

    Up to 15 digits the value gives the text back. Longer amounts are rare; their texts are looked up by
    row, so the aggregations carry no text and stay hash-based.
    """
    long_amount = F.length("billing_text") > 16  # 15 digits and the point
    exact = cleaned.where(long_amount).select("upload_id", "row_no", F.col("billing_text").alias("_exact")).distinct()
    short = parsing.plain_text(F.col("billing_value").try_cast("decimal(38,18)").cast("string"))
    return grouped.join(exact, ["upload_id", "row_no"], "left").withColumn("billing_text", F.coalesce("_exact", short)).drop("_exact")


def with_admission_key(frame: DataFrame) -> DataFrame:
    """Add key_text and its hex SHA-256, source_admission_id."""
    keyed = frame.withColumn("key_text", admission_key_text())
    return keyed.withColumn("source_admission_id", sha256_hex(F.col("key_text")))


def key_collisions(kept: DataFrame) -> DataFrame:
    """Business keys held by two or more kept rows of one upload."""
    return (
        kept.groupBy("upload_id", "source_admission_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
    )


def typed_staging(kept: DataFrame, *extra: str) -> DataFrame:
    """Kept rows in staging types: billing to cents, coordinates to DECIMAL(12,6).

    too_wide lists the values that don't fit their warehouse columns, judged before the casts;
    already_loaded is for the load to fill in.
    """
    return kept.select(
        F.col("upload_id").cast("bigint").alias("upload_id"),
        "source_admission_id",
        "name",
        F.col("age").cast("int").alias("age"),
        "gender",
        "blood_type",
        "medical_condition",
        "date_of_admission",
        "doctor",
        "hospital",
        "insurance_provider",
        parsing.billing_cents(F.col("billing_text")).alias("billing_amount"),
        "room_number",
        "admission_type",
        "discharge_date",
        "medication",
        "test_results",
        parsing.parse_coordinate(F.col("hospital_latitude")).alias("hospital_latitude"),
        parsing.parse_coordinate(F.col("hospital_longitude")).alias("hospital_longitude"),
        "too_wide" if "too_wide" in kept.columns else quality.too_wide_values().alias("too_wide"),
        F.lit(False).alias("already_loaded"),
        *extra,
    )


class UploadCleaning:
    """The cleaning plan for a set of uploads, with every intermediate result exposed.

    `rows` holds upload_id, row_no and the 17 raw cells; `layout` comes from header_layout;
    `cleaned`, when given, is clean_rows(rows) already computed. Nothing is computed until a
    result is used.
    """

    def __init__(self, rows: DataFrame, layout: DataFrame, cleaned: DataFrame | None = None,
                 null_policy: str = "drop", on_conflict: str = "error"):
        if null_policy not in ("drop", "keep") or on_conflict not in ("error", "quarantine"):
            raise ValueError("null_policy is 'drop' or 'keep'; on_conflict is 'error' or 'quarantine'")
        self.rows = rows
        self.layout = layout
        self.null_policy = null_policy
        self.on_conflict = on_conflict
        self.cleaned = cleaned if cleaned is not None else clean_rows(rows)
        self.groups = duplicate_groups(self.cleaned)
        self.judged = judge_groups(self.groups, layout)
        # With null_policy 'keep', rows with missing values stay and the load's own NULL rules apply.
        survivors = self.judged if null_policy == "keep" else self.judged.where(F.size("null_columns") == 0)
        # Consolidation judged as if every header were fine; `kept` applies the header check.
        self.merged_any_header = with_admission_key(with_billing_text(consolidate(survivors), self.cleaned))
        self.kept = self.merged_any_header.where(F.col("columns_ok"))
        self.collisions = key_collisions(self.kept)

    def rejects(self) -> DataFrame:
        """Every upload row (copies included) with a missing carried column, for uploads with a good header."""
        if self.null_policy == "keep":
            return self.cleaned.select("upload_id", "row_no", F.array().cast("array<string>").alias("null_columns")).limit(0)
        judged = with_layout(self.cleaned, self.layout).where(F.col("columns_ok"))
        return judged.select(
            "upload_id", "row_no", null_columns().alias("null_columns")
        ).where(F.size("null_columns") > 0)

    def staged(self) -> DataFrame:
        """Typed staging rows of uploads with a good header and no colliding keys.

        With on_conflict 'quarantine' only faulty rows are held back (see held_back) and the rest of
        their upload is staged.
        """
        if self.on_conflict == "quarantine":
            return typed_staging(self.judged_rows().where(F.size("reasons") == 0))
        failed = self.collisions.select("upload_id").distinct()
        return typed_staging(self.kept.join(failed, "upload_id", "left_anti"))

    def judged_rows(self) -> DataFrame:
        """Kept rows with the reasons to hold them back, alphabetically: key_collision and the columns too wide."""
        same_key = F.count(F.lit(1)).over(Window.partitionBy("upload_id", "source_admission_id"))
        shared = F.array_compact(F.array(F.when(same_key > 1, F.lit("key_collision"))))
        # Widths are judged before the rows are dealt by key, so that staging them doesn't judge them again.
        judged = self.kept.withColumn("too_wide", quality.too_wide_values()).withColumn("_shared", shared)
        wide = F.transform("too_wide", lambda v: v["column_name"])
        return judged.withColumn("reasons", F.array_sort(F.concat(wide, "_shared"))).drop("_shared")

    def held_back(self) -> DataFrame:
        """The faulty kept rows: upload_id, row_no, source_admission_id and reasons."""
        return self.judged_rows().where(F.size("reasons") > 0).select("upload_id", "row_no", "source_admission_id", "reasons")

    def audit(self) -> DataFrame:
        """Per upload: raw, duplicate, rejected, consolidated, kept and staged row counts."""
        raw = self.rows.groupBy("upload_id").agg(F.count(F.lit(1)).alias("raw_rows"))
        groups = self.judged.groupBy("upload_id").agg(
            F.count(F.lit(1)).alias("groups"),
            F.count_if(F.size("null_columns") > 0).alias("rejected_groups"),
            F.max("columns_ok").alias("columns_ok"),
        )
        kept = self.kept.groupBy("upload_id").agg(F.count(F.lit(1)).alias("kept"))
        faulty = self.held_back() if self.on_conflict == "quarantine" else self.kept.join(self.collisions, ["upload_id", "source_admission_id"], "left_semi")
        collided = faulty.groupBy("upload_id").agg(F.count(F.lit(1)).alias("collided_rows"))
        joined = raw.join(groups, "upload_id", "left").join(kept, "upload_id", "left").join(collided, "upload_id", "left")
        ok = F.coalesce(F.col("columns_ok"), F.lit(False))
        groups_n = F.coalesce(F.col("groups"), F.lit(0))
        rejected = F.when(ok, F.col("rejected_groups")).otherwise(F.lit(0))
        kept_n = F.when(ok, F.coalesce(F.col("kept"), F.lit(0))).otherwise(F.lit(0))
        if self.on_conflict == "quarantine":
            staged = kept_n - F.when(ok, F.coalesce(F.col("collided_rows"), F.lit(0))).otherwise(F.lit(0))
        else:
            staged = F.when(F.col("collided_rows").isNull(), kept_n).otherwise(F.lit(0))
        return joined.select(
            F.col("upload_id").cast("bigint").alias("upload_id"),
            F.col("raw_rows").cast("bigint").alias("raw_rows"),
            (F.col("raw_rows") - groups_n).cast("bigint").alias("duplicate_rows"),
            rejected.cast("bigint").alias("rejected_rows"),
            F.when(ok, groups_n - F.col("rejected_groups") - kept_n).otherwise(F.lit(0)).cast("bigint").alias("consolidated_rows"),
            kept_n.cast("bigint").alias("kept_rows"),
            staged.cast("bigint").alias("staged_rows"),
            (staged > 0).alias("passed"),
        )
