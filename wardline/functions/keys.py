"""Business keys: the admission hash and the patient source id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardline.schema import KEY_FIELDS


def admission_key_text(frame_cols: dict[str, Column] | None = None) -> Column:
    """The seven cleaned key fields joined with '|'; a NULL field contributes '' and keeps its separator.

    Dates are written YYYY-MM-DD and billing uses its canonical text.
    """
    cols = frame_cols or {}
    parts = [F.coalesce(cols.get(name, F.col(name)).cast("string"), F.lit("")) for name in KEY_FIELDS]
    return F.concat_ws("|", *parts)


def sha256_hex(text: Column) -> Column:
    """Lower-case hex SHA-256 of the text's UTF-8 bytes."""
    return F.sha2(text, 256)


def patient_source_id(name: Column, gender: Column, blood_type: Column) -> Column:
    """Name, gender and blood type joined with '_', skipping NULL parts with their separator."""
    return F.concat_ws("_", name, gender, blood_type)
