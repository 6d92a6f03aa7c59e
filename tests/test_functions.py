"""Column functions against hand-written cases and against plain-Python versions of the same rules."""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wardline.functions import keys, parsing, text


def evaluate(spark, values, fn, kind="string"):
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, x {kind}")
    out = frame.select("i", fn(F.col("x")).alias("y")).collect()
    return [r["y"] for r in sorted(out, key=lambda r: r["i"])]


def test_missing_tokens_are_exact(spark):
    values = ["NA", " NA", "na", "None", "", "null", "#N/A N/A", "-nan", "0", None, "n/a"]
    assert evaluate(spark, values, text.nullify_tokens) == [None, " NA", "na", None, None, None, None, None, "0", None, None]


def test_strip_keeps_blank_as_empty(spark):
    values = ["\t ann \n", "   ", " x　", "a  b", None]
    assert evaluate(spark, values, text.strip_text) == ["ann", "", "x", "a  b", None]


def test_titles_and_title_case(spark):
    values = ["dR.ann", "Mrs. ann", "Dr ann", "Mr. Dr. ann", "Dr.", "o'bRIEN", "mary-jane", "j.r. ewing 3rd", "zoë", "MR.   bo", None]
    expected = ["Ann", "Mrs. Ann", "Dr Ann", "Dr. Ann", "", "O'Brien", "Mary-Jane", "J.R. Ewing 3Rd", "Zoë", "Bo", None]
    assert evaluate(spark, values, text.person_name) == expected


def test_money(spark):
    values = ["-$1,200.50", "(5)", "tbd", "1000", "0.05", "6903.124", ".5", "007.50", "1e3", "inf", "", None]
    assert evaluate(spark, values, parsing.billing_value) == [1200.5, None, None, 1000.0, 0.05, 6903.124, 0.5, 7.5, None, None, None, None]
    assert evaluate(spark, values, parsing.billing_text) == ["1200.5", None, None, "1000.0", "0.05", "6903.124", "0.5", "7.5", None, None, None, None]
    cents = evaluate(spark, ["1.005", "-2.675", "12345678901.5", "9999999999.994"], parsing.billing_cents)
    assert cents == [Decimal("1.01"), Decimal("2.68"), None, Decimal("9999999999.99")]


def test_age(spark):
    values = ["45.0", "45.9", "-3", "forty", "unknown", "1e2", "", "130", None]
    assert evaluate(spark, values, parsing.parse_age) == [45, 45, -3, None, None, None, None, 130, None]


def test_dates_and_century(spark):
    values = ["31-12-68", "01-01-69", "1-2-24", "05-01-24", "31-02-24", "31-04-25", "29-02-25", "31-01-2024", "2024-01-31", "", None]
    expected = [dt.date(2068, 12, 31), dt.date(1969, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 1, 5), None, None, None, None, None, None, None]
    assert evaluate(spark, values, parsing.parse_dmy_date) == expected


def test_admission_key_example(spark):
    frame = spark.createDataFrame(
        [("Ann Lee", dt.date(2024, 1, 5), "Bo Kim", "City Hospital", "Asthma", "1200.5", "101")],
        "name string, date_of_admission date, doctor string, hospital string, medical_condition string, billing_text string, room_number string",
    )
    out = frame.select(keys.admission_key_text().alias("t")).withColumn("h", keys.sha256_hex(F.col("t"))).first()
    assert out["t"] == "Ann Lee|2024-01-05|Bo Kim|City Hospital|Asthma|1200.5|101"
    assert out["h"] == "ef2a7098e6b153776bbb8109721d9c77fb77d662817403c246b0448509709d07"


def test_null_key_field_keeps_separator(spark):
    frame = spark.createDataFrame(
        [(None, None, "Bo", "", "Asthma", None, "101")],
        "name string, date_of_admission date, doctor string, hospital string, medical_condition string, billing_text string, room_number string",
    )
    assert frame.select(keys.admission_key_text().alias("t")).first()["t"] == "||Bo||Asthma||101"


# Plain-Python statements of the same rules, used as differential references.
def py_title(value: str) -> str:
    value = re.sub(r"^(?:mr|dr)\.\s*", "", value, flags=re.IGNORECASE)
    return re.sub(r"[^\W\d_]+", lambda m: m[0][0].upper() + m[0][1:].lower(), value)


def py_date(value: str):
    m = re.fullmatch(r"(\d{1,2})-(\d{1,2})-(\d{2})", value)
    if not m:
        return None
    yy = int(m[3])
    try:
        return dt.date(yy + (1900 if yy >= 69 else 2000), int(m[2]), int(m[1]))
    except ValueError:
        return None


def py_billing_text(value: str):
    digits = value.replace("$", "").replace(",", "")
    if not re.fullmatch(r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)", digits):
        return None
    number = abs(Decimal(digits))
    whole, _, frac = format(number, "f").partition(".")
    frac = frac.rstrip("0") or "0"
    return f"{int(whole)}.{frac}"


NAME_ALPHABET = "aAbBeEëËøØłŁíÍćĆzZ '-.3_\t"


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=NAME_ALPHABET + "mMrRdD", max_size=12), min_size=1, max_size=60))
def test_title_case_matches_python(spark, values):
    assert evaluate(spark, values, text.person_name) == [py_title(v) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=" \t\n  　ab", max_size=8), min_size=1, max_size=60))
def test_strip_matches_python(spark, values):
    assert evaluate(spark, values, text.strip_text) == [v.strip(text.UNICODE_WHITE_SPACE) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.from_regex(r"\A[0-9]{1,3}-[0-9]{1,3}-[0-9]{1,4}\Z"), min_size=1, max_size=60))
def test_dates_match_python(spark, values):
    assert evaluate(spark, values, parsing.parse_dmy_date) == [py_date(v) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.from_regex(r"\A[-+$]{0,2}[0-9,]{0,9}(\.[0-9]{0,4})?\Z"), min_size=1, max_size=60))
def test_billing_text_matches_python(spark, values):
    assert evaluate(spark, values, parsing.billing_text) == [py_billing_text(v) for v in values]


@settings(max_examples=3, deadline=None)
@given(st.lists(st.text(max_size=30), min_size=1, max_size=40))
def test_sha256_matches_hashlib(spark, values):
    assert evaluate(spark, values, keys.sha256_hex) == [hashlib.sha256(v.encode("utf-8")).hexdigest() for v in values]


def test_numbers_end_with_their_last_digit_and_wide_ones_are_counted_exactly(spark):
    numbers = ["12\n$", "-0099.995", "0.994", "0.995", "9" * 41, "99.99", "199.999", "word"]
    frame = spark.createDataFrame([(n,) for n in numbers], "number string").select(
        parsing.billing_value(F.col("number")).alias("v"), parsing.integer_digits(parsing.plain_text(F.col("number")), 2).alias("n")
    )
    rows = frame.collect()
    assert [r.n for r in rows] == [None, 3, 0, 1, 41, 2, 3, None] and rows[0].v is None and rows[1].v == 99.995
