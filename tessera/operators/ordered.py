"""Carrying values along one global order, with the work spread over the cluster.

A window without partitions would sort everything in one task. Here rows are cut
into stretches of the order, each is handled on its own, and what a stretch needs
from those before or after it comes from a summary of one row per stretch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import stage


def in_stretches(rows: DataFrame, order: Sequence[str], stretches: int | None = None) -> DataFrame:
    """``rows`` with _stretch, whose numbers follow the order; rows that are equal
    in the order columns share one. The rows are stored, so the numbers stay."""
    given = [stretches] if stretches else []
    return stage(rows.repartitionByRange(*given, *order).withColumn("_stretch", F.spark_partition_id()), "stretches")


def _with_summary(placed: DataFrame, summary: DataFrame) -> DataFrame:
    # One row per stretch, of which there are as many as tasks.
    return placed.join(F.broadcast(summary), "_stretch")


def carry_last(rows: DataFrame, order: Sequence[str], value: str, name: str, stretches: int | None = None) -> DataFrame:
    """``rows`` with ``name``: the last ``value`` that is not NULL at or before each
    row, and NULL before the first one. Equal rows may come in either order."""
    placed = in_stretches(rows, order, stretches)
    filled = F.when(F.col(value).isNotNull(), F.struct(*order))
    ends = placed.groupBy("_stretch").agg(F.max_by(value, filled).alias("_end"))
    before = Window.orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.select("_stretch", F.last("_end", ignorenulls=True).over(before).alias("_before"))
    within = Window.partitionBy("_stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (_with_summary(placed, ends).withColumn(name, F.coalesce(F.last(value, ignorenulls=True).over(within), "_before"))
            .drop("_stretch", "_before"))


def overlapping(ranges: DataFrame, start: str, end: str, stretches: int | None = None) -> DataFrame:
    """(start, end, overlaps) for each distinct inclusive range: whether it shares a
    value with another row. A range does where one before it reaches its start,
    or the next one starts within it."""
    placed = in_stretches(ranges.select(start, end), [start, end], stretches)
    summary = placed.groupBy("_stretch").agg(F.max(end).alias("_high"), F.min(start).alias("_low"))
    order = Window.orderBy("_stretch")
    summary = summary.select("_stretch", F.max("_high").over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("_reached"),
                             F.lead("_low").over(order).alias("_following"))
    within = Window.partitionBy("_stretch").orderBy(start, end)
    reached = F.greatest(F.max(end).over(within.rowsBetween(Window.unboundedPreceding, -1)), "_reached")
    following = F.coalesce(F.lead(start).over(within), "_following")
    flagged = _with_summary(placed, summary).select(start, end, ((reached >= F.col(start)) | (following <= F.col(end))).alias("overlaps"))
    return flagged.groupBy(start, end).agg(F.coalesce(F.max("overlaps"), F.lit(False)).alias("overlaps"))
