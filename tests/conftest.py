"""Shared fixtures: one local Spark session, the test data folder and small upload builders."""

from __future__ import annotations

import os
import tempfile

import pytest

from wardline.schema import ADMISSION_COLUMNS
from wardline.session import build_session

HEADER = (
    "Name,Age,Gender,Blood Type,Medical Condition,Date of Admission,Doctor,Hospital,Insurance Provider,"
    "Billing Amount,Room Number,Admission Type,Discharge Date,Medication,Test Results,Hospital Latitude,"
    "Hospital Longitude"
)

# A made-up admission used as the base of the hand-written cases.
BASE_ROW = {
    "name": "mr. aNN lee", "age": "40", "gender": "Female", "blood_type": "A+", "medical_condition": "Asthma",
    "date_of_admission": "05-01-24", "doctor": "Dr. Bo Kim", "hospital": "City Hospital",
    "insurance_provider": "Aetna", "billing_amount": "$1,200.50", "room_number": "101",
    "admission_type": "Urgent", "discharge_date": "09-01-24", "medication": "Aspirin", "test_results": "Normal",
    "hospital_latitude": "40.5", "hospital_longitude": "-100.25",
}
ROWS_SCHEMA = "upload_id bigint, row_no int, " + ", ".join(f"{c} string" for c in ADMISSION_COLUMNS)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        conf={
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            "spark.local.dir": tempfile.mkdtemp(prefix="wardline-tests-"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wardline-checkpoints-"))
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return f"{data_root}/sf0.001"


def row(**changes) -> dict:
    """The base admission with some cells changed."""
    return {**BASE_ROW, **changes}


def make_upload(spark, rows_by_upload: dict[int, list[dict]], headers: dict[int, str] | None = None):
    """upload_rows and upload_batches DataFrames for hand-written uploads."""
    records = []
    for upload_id, rows in rows_by_upload.items():
        for i, cells in enumerate(rows, start=1):
            records.append((upload_id, i, *[cells.get(c) for c in ADMISSION_COLUMNS]))
    rows_df = spark.createDataFrame(records, ROWS_SCHEMA)
    header_rows = [(u, (headers or {}).get(u, HEADER)) for u in rows_by_upload]
    batches = spark.createDataFrame(header_rows, "upload_id bigint, header_line string")
    return rows_df, batches
