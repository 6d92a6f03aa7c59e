"""Jobs that compare the staged uploads of a data folder with its warehouse tables.

The staged rows of every upload are taken together, as one load, against the warehouse as
given: which members and patients would be added or changed, how each row resolves, and
which admissions are not yet facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.text import match_key, non_blank
from wardline.operators import warehouse as ops
from wardline.plans.cleaning import staged_admissions
from wardline.schema import UNKNOWN_NAME
from wardline.sources.tables import Inputs


def new_doctors(spark: SparkSession, folder: str) -> DataFrame:
    """Doctors in the staged uploads that the doctor dimension lacks, with new ids."""
    found = ops.new_doctors(staged_admissions(spark, folder), Inputs(spark, folder).doctors)
    return found.select("doctor_id", "doctor_name")


def new_hospitals(spark: SparkSession, folder: str) -> DataFrame:
    """Hospitals in the staged uploads that the hospital dimension lacks, with position and conflict flag."""
    found = ops.new_hospitals(staged_admissions(spark, folder), Inputs(spark, folder).hospitals)
    return found.drop("match_key")


def new_insurers(spark: SparkSession, folder: str) -> DataFrame:
    """Insurers in the staged uploads that the insurer dimension lacks, with new ids."""
    found = ops.new_insurers(staged_admissions(spark, folder), Inputs(spark, folder).insurers)
    return found.select("insurance_id", "insurance_provider")


def upsert_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Type-1 merge of the staged patients into the patient dimension."""
    merged = ops.upsert_patients(staged_admissions(spark, folder), Inputs(spark, folder).patients)
    return merged.drop("match_key")


def latest_patient_records(spark: SparkSession, folder: str) -> DataFrame:
    """Per upload and patient, the spelling of the latest admission."""
    latest = ops.latest_patient_records(staged_admissions(spark, folder), "upload_id")
    return latest.drop("match_key")


def _dated(spark: SparkSession, folder: str) -> DataFrame:
    return staged_admissions(spark, folder).where(F.col("date_of_admission").isNotNull())


def resolve_dimension_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Patient, doctor, hospital and insurer ids of each dated staged row (-1 when unmatched)."""
    inputs = Inputs(spark, folder)
    resolved = ops.resolve_keys(_dated(spark, folder), inputs.patients, inputs.doctors, inputs.hospitals, inputs.insurers)
    return resolved.select("upload_id", "source_admission_id", "patient_id", "doctor_id", "hospital_id", "insurance_id")


def unseen_admissions(spark: SparkSession, folder: str) -> DataFrame:
    """Dated staged rows whose business key is not yet a fact."""
    unseen = ops.unseen_admissions(staged_admissions(spark, folder), Inputs(spark, folder).admissions)
    return unseen.select("upload_id", "source_admission_id", "date_of_admission")


def length_of_stay(spark: SparkSession, folder: str) -> DataFrame:
    """Length of stay of each dated staged row, dates unchanged."""
    return _dated(spark, folder).select(
        "upload_id", "source_admission_id", "date_of_admission", "discharge_date",
        ops.length_of_stay(F.col("date_of_admission"), F.col("discharge_date")).alias("length_of_stay"),
    )


def hospital_revenue_from_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Admissions, revenue and total stay per hospital straight from the dirty uploads.

    Each business key counts once, from its earliest upload; hospitals resolve against the
    stored members and the new ones, and blank or unknown names go to 'Unknown'.
    """
    inputs = Inputs(spark, folder)
    staged = staged_admissions(spark, folder)
    dated = staged.where(F.col("date_of_admission").isNotNull())
    first = dated.groupBy("source_admission_id").agg(
        F.min_by(F.struct("hospital", "billing_amount", "date_of_admission", "discharge_date"), "upload_id").alias("r")
    ).select("r.*")
    stored = ops.dimension_keys(inputs.hospitals, "hospital_id", "hospital_name").select("match_key", "hospital_name")
    added = ops.new_hospitals(staged, inputs.hospitals).select("match_key", "hospital_name")
    names = stored.unionByName(added)
    keyed = first.withColumn("match_key", F.when(non_blank(F.col("hospital")), match_key(F.col("hospital"))))
    resolved = keyed.join(names, "match_key", "left").withColumn(
        "hospital_name", F.coalesce(F.col("hospital_name"), F.lit(UNKNOWN_NAME))
    )
    return resolved.groupBy("hospital_name").agg(
        F.count(F.lit(1)).alias("admissions"),
        F.sum("billing_amount").cast("decimal(22,2)").alias("billing"),
        F.sum(ops.length_of_stay(F.col("date_of_admission"), F.col("discharge_date"))).cast("bigint").alias("total_stay"),
    )
