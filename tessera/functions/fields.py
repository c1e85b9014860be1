"""Splitting delimited text the way the original batch programs did.

Those programs used Java's ``String.split``, which drops trailing empty fields
(and returns no field at all for a line made only of separators) but keeps
leading and inner empty fields. Spark's ``split`` keeps trailing empty fields,
so the trailing run of separators is removed first.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_trimmed(text, separator: str, runs: bool = False) -> Column:
    """Split ``text`` on a regular expression for one separator, or on maximal
    ``runs`` of it, dropping trailing empty pieces.

    An empty string gives one empty piece; a non-empty string made only of
    separators gives an empty array; NULL gives NULL.
    """
    text = _col(text)
    # Looked for only where a run starts, and never retried inside: linear in long runs.
    stripped = F.regexp_replace(text, f"(?<!{separator})(?:{separator})++\\z", "")
    pattern = f"(?:{separator})++" if runs else separator
    return (F.when(text.isNull(), F.lit(None).cast("array<string>"))
            .when((F.length(text) > 0) & (F.length(stripped) == 0), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, pattern, -1)))


def split_fields(text, sep: str = ",") -> Column:
    """Split on every occurrence of the literal separator ``sep``, no quoting."""
    text = _col(text)
    # Few lines end with a separator; the others need no search for a run of them.
    return (F.when(F.endswith(text, F.lit(sep)), split_trimmed(text, re.escape(sep)))
            .otherwise(F.split(text, re.escape(sep), -1)))


def field(fields, index: int) -> Column:
    """The 0-based field ``index``; NULL when the array is too short."""
    return F.get(_col(fields), F.lit(index))


def last_field(fields) -> Column:
    """The last field; NULL for an empty array."""
    return F.try_element_at(_col(fields), F.lit(-1))
