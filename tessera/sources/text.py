"""Plain text inputs: one row per line.

``read_lines`` reads a file, folder or glob on any Hadoop file system with
Spark's text source; each line becomes one row in column ``value`` (empty
lines included, line terminators removed).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.sources.tables import read_parquet


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One row per line of the text files at ``path``, or at several (column ``value``)."""
    return spark.read.text(path)


def stored_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Lines (column ``value``) from a Parquet table or, with ``fmt='text'``, from plain text files."""
    if fmt not in ("parquet", "text"):
        raise ValueError(f"unknown line format: {fmt}")
    return read_lines(spark, path) if fmt == "text" else read_parquet(spark, path)
