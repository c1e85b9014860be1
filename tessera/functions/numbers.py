"""Strict parsing of numbers written as text.

Spark's casts trim spaces and accept forms that the data's producers never
meant as valid (`' 12'`), so a regular expression decides validity first and the
cast only converts.
"""

from __future__ import annotations

from pyspark.sql import functions as F

INT_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def is_int_text(text):
    """True when ``text`` is an optional sign followed by ASCII digits."""
    return F.coalesce(text.rlike(INT_TEXT), F.lit(False))


def int32_or_null(text):
    """The signed 32-bit value of well-formed integer text, else NULL."""
    return F.when(is_int_text(text), text.try_cast("int"))


def is_decimal_text(text):
    """True for an optional sign, digits, and an optional '.' with digits."""
    return F.coalesce(text.rlike(DECIMAL_TEXT), F.lit(False))
