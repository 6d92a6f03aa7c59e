"""Column lists, value domains, width limits and table schemas shared by every job.

The admission CSV carries 17 columns. Upload files name them in title case with spaces
("Blood Type"); the loader binds them by the normalised name (lower case, spaces replaced
by underscores).
"""

from __future__ import annotations

# The 17 admission columns, in the order a well-formed upload lists them.
ADMISSION_COLUMNS: tuple[str, ...] = (
    "name",
    "age",
    "gender",
    "blood_type",
    "medical_condition",
    "date_of_admission",
    "doctor",
    "hospital",
    "insurance_provider",
    "billing_amount",
    "room_number",
    "admission_type",
    "discharge_date",
    "medication",
    "test_results",
    "hospital_latitude",
    "hospital_longitude",
)

# Columns an upload must carry: the seven business-key fields, age and discharge date.
REQUIRED_COLUMNS: tuple[str, ...] = (
    "age",
    "billing_amount",
    "date_of_admission",
    "discharge_date",
    "doctor",
    "hospital",
    "medical_condition",
    "name",
    "room_number",
)

# Every column except age: a NULL in one of these (when the upload carries it) rejects the row.
NON_AGE_COLUMNS: tuple[str, ...] = tuple(c for c in ADMISSION_COLUMNS if c != "age")

# The business key joins these cleaned fields with '|', in this order.
KEY_FIELDS: tuple[str, ...] = (
    "name",
    "date_of_admission",
    "doctor",
    "hospital",
    "medical_condition",
    "billing_text",
    "room_number",
)

# Cells equal to one of these tokens are missing values (the pandas CSV reader's default list).
MISSING_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Warehouse column widths in characters (text) that a staged value must fit.
TEXT_WIDTHS: dict[str, int] = {
    "name": 255,
    "doctor": 255,
    "hospital": 255,
    "insurance_provider": 255,
    "source_admission_id": 64,
    "room_number": 50,
    "gender": 20,
    "blood_type": 10,
    "medical_condition": 100,
    "admission_type": 100,
    "medication": 100,
    "test_results": 100,
}

# Numeric limits: billing is DECIMAL(12,2) (below 10^10), coordinates DECIMAL(12,6) (below 10^6).
NUMBER_WIDTHS: dict[str, tuple[int, int]] = {  # decimals and integer digits
    "billing_amount": (2, 10),
    "hospital_latitude": (6, 6),
    "hospital_longitude": (6, 6),
}

UNKNOWN_ID = -1
UNKNOWN_NAME = "Unknown"
UNKNOWN_PATIENT_KEY = "UNKNOWN"

# Typed staging rows produced by the cleaning job (one upload per upload_id).
STAGING_SCHEMA = (
    "upload_id bigint, source_admission_id string, name string, age int, gender string, "
    "blood_type string, medical_condition string, date_of_admission date, doctor string, "
    "hospital string, insurance_provider string, billing_amount decimal(12,2), "
    "room_number string, admission_type string, discharge_date date, medication string, "
    "test_results string, hospital_latitude decimal(12,6), hospital_longitude decimal(12,6), "
    "too_wide array<struct<column_name: string, width: int>>, already_loaded boolean"
)
# The staging columns a reader of staged admissions sees (the last two are for the load).
STAGING_COLUMNS: tuple[str, ...] = ("upload_id", "source_admission_id", *ADMISSION_COLUMNS)

PATIENTS_SCHEMA = (
    "patient_id bigint, patient_source_id string, patient_name string, gender string, "
    "blood_type string"
)
DOCTORS_SCHEMA = "doctor_id bigint, doctor_name string"
HOSPITALS_SCHEMA = (
    "hospital_id bigint, hospital_name string, hospital_latitude decimal(12,6), "
    "hospital_longitude decimal(12,6)"
)
INSURERS_SCHEMA = "insurance_id bigint, insurance_provider string"
ADMISSIONS_SCHEMA = (
    "admission_id bigint, source_admission_id string, patient_id bigint, doctor_id bigint, "
    "hospital_id bigint, insurance_id bigint, admission_date date, discharge_date date, "
    "age_at_admission int, admission_type string, medication string, test_results string, "
    "room_number string, billing_amount decimal(12,2), medical_condition string, "
    "length_of_stay int"
)

# Warehouse tables by their file names, with the surrogate id and matched name of each dimension.
DIMENSIONS: dict[str, dict[str, str]] = {
    "patients": {"table": "wh_patients", "id": "patient_id", "name": "patient_source_id"},
    "doctors": {"table": "wh_doctors", "id": "doctor_id", "name": "doctor_name"},
    "hospitals": {"table": "wh_hospitals", "id": "hospital_id", "name": "hospital_name"},
    "insurers": {"table": "wh_insurers", "id": "insurance_id", "name": "insurance_provider"},
}
