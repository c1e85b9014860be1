"""Comma-separated daily station readings.

A line is valid when, after splitting on every comma and dropping trailing
empty fields, it has at least 11 fields and field 10 is an optional sign plus
ASCII digits whose value fits a signed 32-bit integer. The day is field 1
exactly as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.barrier import with_parsed
from tessera.functions.fields import field, split_fields
from tessera.functions.numbers import is_int_text
from tessera.sources.tables import spread

DAY_POS = 1
TEMP_POS = 10
MIN_FIELDS = TEMP_POS + 1


def with_outcome(lines: DataFrame) -> DataFrame:
    """Add day, temp and outcome ('short', 'not_integer', 'overflow' or 'valid')."""
    f = F.col("_f")
    raw = field(f, TEMP_POS)
    temp = F.when(is_int_text(raw), raw.try_cast("int"))
    outcome = (F.when(F.size(f) < MIN_FIELDS, F.lit("short"))
               .when(~is_int_text(raw), F.lit("not_integer"))
               .when(temp.isNull(), F.lit("overflow"))
               .otherwise(F.lit("valid")))
    keep = [c for c in lines.columns]
    return with_parsed(spread(lines), keep, {"day": field(f, DAY_POS), "temp": temp, "outcome": outcome},
                       shared={"_f": split_fields(F.col("value"))})


def filter_valid_int(lines: DataFrame) -> DataFrame:
    """Raw lines whose temperature field exists and is a valid 32-bit integer."""
    return with_outcome(lines).where(F.col("outcome") == "valid").select("value")


def project_day_temp(lines: DataFrame) -> DataFrame:
    """(day, temp) of every valid line; repeats kept."""
    return with_outcome(lines).where(F.col("outcome") == "valid").select("day", "temp")
