"""Removing repeated deliveries of raw log lines.

Rows carrying identical line text are deliveries of one record; the first
delivery (smallest seq) is kept with all its columns. ``min`` of a struct that
leads with seq is algebraic, so each task reduces its own repeats before the
shuffle by line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_delivery(log: DataFrame, key: str = "line", order: str = "seq") -> DataFrame:
    """One row per distinct ``key``: the row with the smallest ``order``."""
    others = [c for c in log.columns if c not in (key, order)]
    best = F.min(F.struct(F.col(order), *[F.col(c) for c in others])).alias("_first")
    return (log.groupBy(key).agg(best)
            .select(*[F.col(f"_first.{c}").alias(c) if c != key else F.col(key) for c in log.columns]))
