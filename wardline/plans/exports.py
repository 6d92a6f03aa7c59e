"""Jobs that write files: CSV exports of the uploads and generated synthetic batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardline.operators import synthetic
from wardline.session import fresh_work_dir
from wardline.sources.files import write_upload_csvs
from wardline.sources.tables import Inputs


def write_csv_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Export every parsed upload as one headed CSV file, as the intake folder receives them."""
    inputs = Inputs(spark, folder)
    out_dir = fresh_work_dir(spark, "csv-batches")
    return write_upload_csvs(inputs.upload_rows, inputs.upload_batches, out_dir)


def generate_admission_batches(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """One seeded synthetic raw admission per parsed upload row, batched like the uploads.

    The generated batches mirror the shape of the real intake (same uploads, same row
    counts), so the generator's cost grows with the data it stands in for.
    """
    keys = Inputs(spark, folder).upload_rows.select("upload_id", "row_no")
    return synthetic.generate_admissions(keys, ["upload_id", "row_no"], seed)
