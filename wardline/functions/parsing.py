"""Parsing of money, ages, dates and coordinates from stripped text, as column expressions.

Every parser validates its input with a regular expression before casting, so a bad value
becomes NULL instead of failing the job under ANSI mode, and the result never depends on
the other rows of the batch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, or a point and digits.
PLAIN_NUMBER = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)\z"
# Day-month-two-digit-year with 1 or 2 digits of day and month.
DAY_MONTH_YEAR = r"^(\d{1,2})-(\d{1,2})-(\d{2})\z"


def _plain(text: Column) -> Column:
    return text.rlike(PLAIN_NUMBER)


def billing_digits(text: Column) -> Column:
    """Billing text with every '$' and ',' deleted."""
    return F.regexp_replace(text, r"[$,]", "")


def billing_value(text: Column) -> Column:
    """Absolute value of the billing amount as a double; NULL when the text is not a number."""
    digits = billing_digits(text)
    return F.when(_plain(digits), F.abs(digits.try_cast("double")))


def plain_text(number: Column) -> Column:
    """Canonical text of a plain decimal number's absolute value; NULL for other text.

    No sign, exponent, leading zeros or trailing zeros, but at least one fractional digit. It is
    derived from the text itself, so numbers of any size keep every digit.
    """
    whole = F.regexp_extract(number, r"^[+-]?0*(\d*)", 1)
    fraction = F.regexp_extract(number, r"\.(\d*?)0*$", 1)
    return F.when(
        _plain(number),
        F.concat(
            F.when(whole == "", F.lit("0")).otherwise(whole),
            F.lit("."),
            F.when(fraction == "", F.lit("0")).otherwise(fraction),
        ),
    )


def billing_text(text: Column) -> Column:
    """Canonical text of the exact billing amount used in the business key: '$1,200.50' gives '1200.5'."""
    return plain_text(billing_digits(text))


def billing_cents(text: Column) -> Column:
    """Billing rounded half away from zero to cents as DECIMAL(12,2); NULL if it does not fit."""
    exact = billing_text(text).try_cast("decimal(38,18)")
    return F.round(exact, 2).try_cast("decimal(12,2)")


def parse_age(text: Column) -> Column:
    """Age as an integer, truncated toward zero; NULL for anything but a plain decimal number."""
    sign = F.regexp_extract(text, r"^([+-]?)", 1)
    whole = F.regexp_extract(text, r"^[+-]?(\d*)", 1)
    truncated = F.concat(sign, F.when(whole == "", F.lit("0")).otherwise(whole))
    return F.when(_plain(text), truncated.try_cast("int"))


def parse_dmy_date(text: Column) -> Column:
    """Date written D-M-YY; years 69-99 are 19xx and 00-68 are 20xx; impossible dates are NULL."""
    parts = F.split(text, "-", 3)
    day = F.try_element_at(parts, F.lit(1))
    month = F.try_element_at(parts, F.lit(2))
    yy = F.try_element_at(parts, F.lit(3)).try_cast("int")
    year = yy + F.when(yy >= 69, F.lit(1900)).otherwise(F.lit(2000))
    iso = F.concat_ws("-", year.cast("string"), F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.when(text.rlike(DAY_MONTH_YEAR), iso.try_cast("date"))


def parse_coordinate(text: Column) -> Column:
    """Latitude or longitude read as a plain decimal into DECIMAL(12,6); NULL otherwise."""
    return F.when(_plain(text), text.try_cast("decimal(12,6)"))


def integer_digits(plain: Column, decimals: int) -> Column:
    """Digits before the point of a number in canonical text, once rounded to so many decimals; 0 below 1."""
    whole, fraction = F.substring_index(plain, ".", 1), F.substring_index(plain, ".", -1)
    carried = fraction.rlike(f"^9{{{decimals}}}[5-9]") & whole.rlike("^(0|9+)$")
    return F.length(F.when(whole != "0", whole).otherwise("")) + carried.cast("int")
