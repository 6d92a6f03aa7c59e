"""Data-quality jobs over the warehouse tables and the staged uploads of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators import quality as ops
from wardline.operators import warehouse as wh
from wardline.plans.cleaning import staged_admissions
from wardline.schema import ADMISSION_COLUMNS
from wardline.sources.tables import Inputs


def _warehouse(inputs: Inputs) -> dict[str, DataFrame]:
    return {name: inputs.table(name) for name in ("wh_patients", "wh_doctors", "wh_hospitals", "wh_insurers", "wh_admissions")}


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Primary and unique key violations in the warehouse tables."""
    return ops.check_unique(_warehouse(Inputs(spark, folder)))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """NULL counts of every required warehouse column."""
    return ops.check_not_null(_warehouse(Inputs(spark, folder)))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Fact foreign keys that resolve to no dimension member."""
    tables = _warehouse(Inputs(spark, folder))
    return ops.check_foreign_keys(tables["wh_admissions"], tables)


def check_widths(spark: SparkSession, folder: str) -> DataFrame:
    """Staged values too wide for their warehouse columns."""
    return ops.check_widths(staged_admissions(spark, folder))


def hospital_coordinate_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """New hospitals reported with more than one position within one upload."""
    staged = staged_admissions(spark, folder)
    found = wh.coordinate_conflicts(staged, Inputs(spark, folder).hospitals)
    return found.select(F.col("upload_id").cast("bigint"), "hospital_name", F.col("pairs").cast("bigint"))


def patient_key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Patient keys that distinct (name, gender, blood type) triples would share."""
    return ops.patient_key_collisions(staged_admissions(spark, folder), Inputs(spark, folder).patients)


def moved_hospitals(spark: SparkSession, folder: str) -> DataFrame:
    """Known hospitals reported at another position than the stored one."""
    return ops.moved_hospitals(staged_admissions(spark, folder), Inputs(spark, folder).hospitals)


def case_variant_members(spark: SparkSession, folder: str) -> DataFrame:
    """Staged spellings that differ from a stored member only in case or trailing spaces."""
    inputs = Inputs(spark, folder)
    return ops.case_variant_members(staged_admissions(spark, folder), inputs.doctors, inputs.hospitals, inputs.insurers)


def duplicate_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Uploads whose rows repeat an earlier upload exactly."""
    return ops.duplicate_uploads(Inputs(spark, folder).upload_rows, list(ADMISSION_COLUMNS))
