"""Data-quality checks. Each returns the violations it finds; an empty result means the rule holds.

Parquet tables cannot declare keys, so primary, unique, not-null and foreign-key rules are
queries. Every check aggregates before it compares, so frequent values are counted map-side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wardline.functions import parsing
from wardline.functions.text import match_key, non_blank
from wardline.schema import NUMBER_WIDTHS, TEXT_WIDTHS, UNKNOWN_ID

# (table, column, compared case-insensitively) for every primary and unique key.
UNIQUE_KEYS = (
    ("wh_patients", "patient_id", False),
    ("wh_patients", "patient_source_id", True),
    ("wh_doctors", "doctor_id", False),
    ("wh_doctors", "doctor_name", True),
    ("wh_hospitals", "hospital_id", False),
    ("wh_hospitals", "hospital_name", True),
    ("wh_insurers", "insurance_id", False),
    ("wh_insurers", "insurance_provider", True),
    ("wh_admissions", "admission_id", False),
    ("wh_admissions", "source_admission_id", False),
)

REQUIRED_WAREHOUSE_COLUMNS = {
    "wh_patients": ("patient_id", "patient_source_id", "gender", "blood_type"),
    "wh_doctors": ("doctor_id",),
    "wh_hospitals": ("hospital_id",),
    "wh_insurers": ("insurance_id",),
    "wh_admissions": (
        "admission_id", "source_admission_id", "patient_id", "doctor_id", "hospital_id",
        "insurance_id", "admission_date",
    ),
}

FOREIGN_KEYS = (
    ("patient_id", "wh_patients"),
    ("doctor_id", "wh_doctors"),
    ("hospital_id", "wh_hospitals"),
    ("insurance_id", "wh_insurers"),
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def repeated_texts(texts: DataFrame) -> DataFrame:
    """Texts in the column `value` that occur more than once, with their copies.

    Their 64-bit hashes are counted first. Most keys are unique, so a task holds a short number for each
    instead of the text, and only texts whose hash occurs again are counted themselves.
    """
    hashed = texts.select("value", F.xxhash64("value").alias("_hash"))
    again = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_hash")
    return hashed.join(again, "_hash", "left_semi").groupBy("value").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")


def check_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Values occurring more than once in a key column: table_name, column_name, value, copies."""
    found = []
    for table, column, by_name in UNIQUE_KEYS:
        value = match_key(F.col(column)) if by_name else F.col(column)
        values = tables[table].where(F.col(column).isNotNull()).select(value.alias("value"))
        if isinstance(values.schema["value"].dataType, StringType):
            dupes = repeated_texts(values)
        else:
            dupes = values.groupBy("value").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")
        found.append(dupes.select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.col("value").cast("string").alias("value"), "copies"
        ))
    return _union(found)


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL count of every required column, one aggregation per table."""
    found = []
    for table, columns in REQUIRED_WAREHOUSE_COLUMNS.items():
        counted = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        rows = counted.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("null_rows")) for c in columns
        ])).alias("r"))
        found.append(rows.select(F.lit(table).alias("table_name"), "r.column_name", "r.null_rows"))
    return _union(found)


def check_foreign_keys(facts: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Fact key values that no dimension row holds as its id (NULL keys included)."""
    found = []
    for column, table in FOREIGN_KEYS:
        counted = facts.groupBy(F.col(column).alias("key_value")).agg(F.count(F.lit(1)).alias("fact_rows"))
        ids = tables[table].select(F.col(column).alias("key_value")).where(F.col("key_value").isNotNull()).distinct()
        dangling = counted.join(ids, "key_value", "left_anti")
        found.append(dangling.select(F.lit(column).alias("column_name"), F.col("key_value").cast("bigint"), F.col("fact_rows").cast("bigint")))
    return _union(found)


def too_wide_values() -> Column:
    """column_name and width of every cleaned value that its warehouse column can't hold.

    Text counts in code points. Numbers are judged on their text, rounded to the column's decimals, and
    count in integer digits; text that is no number breaks no number limit.
    """
    numbers = {"billing_amount": F.col("billing_text")}
    found = [(c, F.length(c), most) for c, most in TEXT_WIDTHS.items()] + [
        (c, parsing.integer_digits(numbers.get(c, parsing.plain_text(F.col(c))), decimals), most)
        for c, (decimals, most) in NUMBER_WIDTHS.items()
    ]
    return F.array_compact(F.array(*[
        F.when(width > most, F.struct(F.lit(c).alias("column_name"), width.cast("int").alias("width"))) for c, width, most in found
    ]))


def check_widths(staged: DataFrame) -> DataFrame:
    """Staged values too wide for their warehouse columns, as the cleaning noted them before any cast."""
    return staged.select("upload_id", "source_admission_id", F.inline("too_wide"))


def patient_key_collisions(staged: DataFrame, patients: DataFrame) -> DataFrame:
    """Lower-cased patient keys shared by two or more distinct (name, gender, blood type) triples."""
    def triples(frame: DataFrame, name: str) -> DataFrame:
        parts = [match_key(F.col(c)) for c in (name, "gender", "blood_type")]
        complete = frame.where(F.col(name).isNotNull() & F.col("gender").isNotNull() & F.col("blood_type").isNotNull())
        return complete.select(parts[0].alias("n"), parts[1].alias("g"), parts[2].alias("b"))

    all_triples = triples(staged, "name").unionByName(triples(patients, "patient_name")).distinct()
    return (
        all_triples.groupBy(F.concat_ws("_", "n", "g", "b").alias("patient_key"))
        .agg(F.count(F.lit(1)).alias("triples"))
        .where(F.col("triples") > 1)
    )


def moved_hospitals(staged: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Known hospitals reported at another (latitude, longitude) than the stored one."""
    stored = hospitals.where(F.col("hospital_id") != UNKNOWN_ID).select(
        match_key(F.col("hospital_name")).alias("match_key"), "hospital_id",
        F.col("hospital_latitude").alias("stored_lat"), F.col("hospital_longitude").alias("stored_lon"),
    )
    stored = stored.groupBy("match_key").agg(F.min_by(F.struct("hospital_id", "stored_lat", "stored_lon"), "hospital_id").alias("s")).select("match_key", "s.*")
    reported = staged.where(
        non_blank(F.col("hospital")) & F.col("hospital_latitude").isNotNull() & F.col("hospital_longitude").isNotNull()
    ).groupBy(match_key(F.col("hospital")).alias("match_key"), "hospital_latitude", "hospital_longitude").agg(
        F.count(F.lit(1)).alias("rows")
    )
    moved = reported.join(stored, "match_key").where(
        ~(F.col("hospital_latitude").eqNullSafe(F.col("stored_lat")) & F.col("hospital_longitude").eqNullSafe(F.col("stored_lon")))
    )
    return moved.groupBy("hospital_id", "hospital_latitude", "hospital_longitude").agg(
        F.sum("rows").cast("bigint").alias("rows")
    )


def case_variant_members(staged: DataFrame, doctors: DataFrame, hospitals: DataFrame, insurers: DataFrame) -> DataFrame:
    """Staged spellings equal to a stored member only up to letter case or trailing spaces."""
    found = []
    for dimension, value_col, dim, id_col, name_col in (
        ("doctor", "doctor", doctors, "doctor_id", "doctor_name"),
        ("hospital", "hospital", hospitals, "hospital_id", "hospital_name"),
        ("insurer", "insurance_provider", insurers, "insurance_id", "insurance_provider"),
    ):
        spellings = staged.where(F.col(value_col).isNotNull()).groupBy(F.col(value_col).alias("variant")).agg(
            F.count(F.lit(1)).alias("rows")
        )
        stored = dim.where(F.col(name_col).isNotNull()).select(
            match_key(F.col(name_col)).alias("match_key"), F.col(name_col).alias("stored_name")
        ).distinct()
        exact = dim.select(F.col(name_col).alias("variant")).where(F.col("variant").isNotNull()).distinct()
        variants = (
            spellings.withColumn("match_key", match_key(F.col("variant")))
            .join(stored, "match_key")
            .join(exact, "variant", "left_anti")
        )
        found.append(variants.select(
            F.lit(dimension).alias("dimension"), "stored_name", "variant", F.col("rows").cast("bigint").alias("rows")
        ))
    return _union(found)


def content_fingerprint(rows: DataFrame, cells: list[str]) -> DataFrame:
    """Per upload, an order-free fingerprint of the multiset of its rows, and its row count.

    Each row is hashed twice (xxHash64 and Murmur3, with NULL flags so NULL differs from '')
    and the hashes are summed exactly as decimals: equal multisets give equal sums.
    """
    hashed_cells: list[Column] = []
    for c in cells:
        hashed_cells.extend([F.coalesce(F.col(c), F.lit("")), F.col(c).isNull()])
    return rows.groupBy("upload_id").agg(
        F.sum(F.xxhash64(*hashed_cells).cast("decimal(38,0)")).alias("h1"),
        F.sum(F.hash(*hashed_cells).cast("decimal(38,0)")).alias("h2"),
        F.count(F.lit(1)).alias("rows"),
    )


def duplicate_uploads(rows: DataFrame, cells: list[str]) -> DataFrame:
    """Uploads whose content equals that of an earlier upload: upload_id, same_as, rows.

    Uploads with equal fingerprints are candidates. Only their rows are read again: each distinct row
    must occur equally often in both uploads. Of several equal uploads, each points to the first.
    """
    prints = content_fingerprint(rows, cells)
    first = prints.groupBy("h1", "h2", "rows").agg(F.min("upload_id").alias("same_as"))
    pairs = prints.join(first, ["h1", "h2", "rows"]).where(F.col("upload_id") > F.col("same_as")).select("upload_id", "same_as", "rows")
    sides = pairs.select("upload_id", "same_as", F.explode(F.array(
        F.struct(F.col("upload_id").alias("side"), F.lit(1).alias("sign")), F.struct(F.col("same_as").alias("side"), F.lit(-1).alias("sign")),
    )).alias("s")).select("upload_id", "same_as", "s.*")
    content = rows.select(F.col("upload_id").alias("side"), *cells).join(sides, "side")
    differing = content.groupBy("upload_id", "same_as", *cells).agg(F.sum("sign").alias("surplus")).where("surplus <> 0")
    same = pairs.join(differing.select("upload_id").distinct(), "upload_id", "left_anti")
    return same.select(*(F.col(c).cast("bigint").alias(c) for c in ("upload_id", "same_as", "rows")))
