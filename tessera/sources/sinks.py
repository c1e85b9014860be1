"""Text outputs.

Writes refuse an existing output folder (mode ``errorifexists``) so a job
never mixes its part files with another run's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tuple_text(key: Column, value: Column) -> Column:
    """'(key,value)' text; NULL parts print as 'null'."""
    return F.concat(F.lit("("), F.coalesce(key.cast("string"), F.lit("null")), F.lit(","),
                    F.coalesce(value.cast("string"), F.lit("null")), F.lit(")"))


def delimited_text(*cols: Column, sep: str = ",") -> Column:
    """Fields joined by ``sep`` with no quoting; NULL prints as 'null' and keeps
    its position (``concat_ws`` would drop it and shift later fields)."""
    return F.concat_ws(sep, *[F.coalesce(c.cast("string"), F.lit("null")) for c in cols])


def write_text_lines(lines: DataFrame, path: str) -> None:
    """Write a one-column DataFrame of text lines to a new folder."""
    lines.write.mode("errorifexists").text(path)


def write_tuple_text(df: DataFrame, key: str, value: str, path: str) -> None:
    """Write one '(key,value)' line per row to a new folder."""
    write_text_lines(df.select(tuple_text(F.col(key), F.col(value)).alias("value")), path)
