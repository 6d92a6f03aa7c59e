"""Reading the input tables: raw uploads and the warehouse, one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan table `name` (for example `upload_rows` or `wh_admissions`) stored under `folder`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Inputs:
    """Lazy accessors for the tables of one data folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def upload_rows(self) -> DataFrame:
        return self.table("upload_rows")

    @property
    def upload_batches(self) -> DataFrame:
        return self.table("upload_batches")

    @property
    def raw_csv_files(self) -> DataFrame:
        return self.table("raw_csv_files")

    @property
    def patients(self) -> DataFrame:
        return self.table("wh_patients")

    @property
    def doctors(self) -> DataFrame:
        return self.table("wh_doctors")

    @property
    def hospitals(self) -> DataFrame:
        return self.table("wh_hospitals")

    @property
    def insurers(self) -> DataFrame:
        return self.table("wh_insurers")

    @property
    def admissions(self) -> DataFrame:
        return self.table("wh_admissions")
