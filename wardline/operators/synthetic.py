"""Seeded synthetic admission rows in the raw upload format, generated as a Spark job.

Every field is drawn from a hash of (row key, seed, field name), not from `rand()`, so the
same seed gives the same rows however the data is partitioned, and any number of rows can be
generated in parallel with no shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Value domains of generated rows.
FIRST_NAMES = ["John", "Jane", "Robert", "Emily", "Michael", "Sarah", "David", "Laura", "James", "Linda", "William", "Mary", "Richard", "Patricia"]
LAST_NAMES = ["Smith", "Johnson", "Williams", "Brown", "Jones", "Garcia", "Miller", "Davis", "Rodriguez", "Martinez", "Hernandez", "Lopez"]
HOSPITAL_NAMES = ["City", "General", "Mercy", "St. Jude", "Community", "Memorial", "Sunrise", "Hope"]
HOSPITAL_SUFFIXES = ["Hospital", "Clinic", "Medical Center", "Group"]
BLOOD_TYPES = ["A+", "A-", "B+", "B-", "AB+", "AB-", "O+", "O-"]
MEDICAL_CONDITIONS = ["Diabetes", "Cancer", "Obesity", "Arthritis", "Hypertension", "Asthma", "Pneumonia"]
INSURANCE_PROVIDERS = ["Medicare", "Aetna", "Blue Cross", "Cigna", "UnitedHealthcare"]
ADMISSION_TYPES = ["Urgent", "Emergency", "Elective"]
MEDICATIONS = ["Paracetamol", "Ibuprofen", "Aspirin", "Penicillin", "Lipitor", "Amoxicillin"]
TEST_RESULTS = ["Normal", "Abnormal", "Inconclusive"]
GENDERS = ["Male", "Female"]

# Ranges: admission dates, stay length in days, age, billing, room, hospital position.
FIRST_ADMISSION = dt.date(2019, 1, 1)
LAST_ADMISSION = dt.date(2025, 10, 31)
STAY_DAYS = (1, 15)
AGES = (18, 90)
BILLING = (1000.0, 50000.0)
ROOMS = (100, 599)
LATITUDE = (25.0, 48.0)
LONGITUDE = (-124.0, -70.0)

_SCALE = 2**52


def _hash(seed: int, field: str, *keys: Column) -> Column:
    return F.xxhash64(F.lit(seed), F.lit(field), *keys)


def uniform(seed: int, field: str, *keys: Column) -> Column:
    """A double uniform in [0, 1) drawn from the hash of the keys, seed and field name."""
    return F.pmod(_hash(seed, field, *keys), F.lit(_SCALE)).cast("double") / float(_SCALE)


def random_int(low: int, high: int, seed: int, field: str, *keys: Column) -> Column:
    """An integer uniform in [low, high], both ends included."""
    return (F.lit(low) + F.pmod(_hash(seed, field, *keys), F.lit(high - low + 1))).cast("int")


def random_choice(values: list[str], seed: int, field: str, *keys: Column) -> Column:
    """One of the values, uniformly."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), random_int(1, len(values), seed, field, *keys))


def random_date(start: Column, end: Column, seed: int, field: str, *keys: Column) -> Column:
    """A date uniform between start and end, both ends included."""
    span = F.datediff(end, start) + 1
    return F.date_add(start, F.pmod(_hash(seed, field, *keys), span.cast("bigint")).cast("int"))


def hospital_catalog(spark: SparkSession, seed: int = 42) -> DataFrame:
    """Every base name with every suffix, each at one fixed position drawn from the seed."""
    names = [f"{base} {suffix}" for base in HOSPITAL_NAMES for suffix in HOSPITAL_SUFFIXES]
    catalog = spark.createDataFrame([(n,) for n in names], "hospital string")
    key = F.col("hospital")
    return catalog.select(
        "hospital",
        F.round(F.lit(LATITUDE[0]) + uniform(seed, "latitude", key) * (LATITUDE[1] - LATITUDE[0]), 6).alias("latitude"),
        F.round(F.lit(LONGITUDE[0]) + uniform(seed, "longitude", key) * (LONGITUDE[1] - LONGITUDE[0]), 6).alias("longitude"),
    )


def generate_admissions(keys: DataFrame, key_cols: list[str], seed: int = 42) -> DataFrame:
    """One raw admission row (17 text cells, upload format) per row of `keys`.

    Dates are written DD-MM-YY, doctors carry a 'Dr. ' title, billing has two decimals and
    each row takes the fixed position of its hospital. The 32-row catalog is broadcast (its
    size is fixed by the value lists).
    """
    spark = keys.sparkSession
    k = [F.col(c) for c in key_cols]
    admitted = random_date(F.lit(FIRST_ADMISSION), F.lit(LAST_ADMISSION), seed, "admitted", *k)
    stay = random_int(STAY_DAYS[0], STAY_DAYS[1], seed, "stay", *k)
    names = [f"{base} {suffix}" for base in HOSPITAL_NAMES for suffix in HOSPITAL_SUFFIXES]
    drawn = keys.select(
        *key_cols,
        F.concat_ws(" ", random_choice(FIRST_NAMES, seed, "first", *k), random_choice(LAST_NAMES, seed, "last", *k)).alias("name"),
        random_int(AGES[0], AGES[1], seed, "age", *k).cast("string").alias("age"),
        random_choice(GENDERS, seed, "gender", *k).alias("gender"),
        random_choice(BLOOD_TYPES, seed, "blood", *k).alias("blood_type"),
        random_choice(MEDICAL_CONDITIONS, seed, "condition", *k).alias("medical_condition"),
        F.date_format(admitted, "dd-MM-yy").alias("date_of_admission"),
        F.concat(F.lit("Dr. "), F.concat_ws(" ", random_choice(FIRST_NAMES, seed, "doctor_first", *k),
                                            random_choice(LAST_NAMES, seed, "doctor_last", *k))).alias("doctor"),
        random_choice(names, seed, "hospital", *k).alias("hospital"),
        random_choice(INSURANCE_PROVIDERS, seed, "insurer", *k).alias("insurance_provider"),
        F.format_number(F.lit(BILLING[0]) + uniform(seed, "billing", *k) * (BILLING[1] - BILLING[0]), 2).alias("billing_fmt"),
        random_int(ROOMS[0], ROOMS[1], seed, "room", *k).cast("string").alias("room_number"),
        random_choice(ADMISSION_TYPES, seed, "type", *k).alias("admission_type"),
        F.date_format(F.date_add(admitted, stay), "dd-MM-yy").alias("discharge_date"),
        random_choice(MEDICATIONS, seed, "medication", *k).alias("medication"),
        random_choice(TEST_RESULTS, seed, "test", *k).alias("test_results"),
    )
    catalog = hospital_catalog(spark, seed)
    joined = drawn.join(F.broadcast(catalog), "hospital")
    return joined.select(
        *key_cols, "name", "age", "gender", "blood_type", "medical_condition", "date_of_admission", "doctor",
        "hospital", "insurance_provider",
        F.replace(F.col("billing_fmt"), F.lit(","), F.lit("")).alias("billing_amount"),
        "room_number", "admission_type", "discharge_date", "medication", "test_results",
        F.format_string("%.6f", "latitude").alias("hospital_latitude"),
        F.format_string("%.6f", "longitude").alias("hospital_longitude"),
    )
