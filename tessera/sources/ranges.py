"""IP range tables, validated so that every address has at most one answer.

IPv4 ranges are inclusive ``[start_ip, end_ip]`` unsigned 32-bit numbers.
Overlaps are found without a global sort: each range is listed once per /16
block it touches, and within a block the ranges are ordered by start, so a
range overlaps another exactly when it starts at or before the largest end seen
before it, or the next range starts at or before its own end. Disjoint ranges
add at most 65,535 rows in total when listed per block.

IPv6 ranges are 32 lower-case hex digits. They cluster under a few prefixes, so
they are compared along their global order instead, stretch by stretch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.ip import MAX_IPV4
from tessera.operators.ordered import overlapping

IPV4_BLOCK_BITS = 16
HEX32 = r"^[0-9a-f]{32}\z"


def _overlap_flags(keys: DataFrame, start: str, end: str, block: str) -> DataFrame:
    """One row per distinct (start, end) with ``overlaps`` true when it shares
    an address with another row listed in the same block."""
    w = Window.partitionBy(block).orderBy(start, end)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    flagged = keys.select(
        start, end,
        ((F.max(end).over(before) >= F.col(start)) | (F.lead(start).over(w) <= F.col(end)))
        .alias("overlaps"))
    return flagged.groupBy(start, end).agg(F.coalesce(F.max("overlaps"), F.lit(False)).alias("overlaps"))


def _classify_ipv4(ranges: DataFrame) -> DataFrame:
    start, end = F.col("start_ip"), F.col("end_ip")
    in_bounds = (start.isNotNull() & end.isNotNull() & (start >= 0) & (start <= end)
                 & (end <= MAX_IPV4))
    # A row that leaves the bounds is invalid itself, but still claims the addresses inside them.
    bounded = (ranges.where(start <= end)
               .select(F.greatest(start, F.lit(0)).alias("start_ip"), F.least(end, F.lit(MAX_IPV4)).alias("end_ip"))
               .where("start_ip <= end_ip"))
    per_block = bounded.withColumn(
        "_block", F.explode(F.sequence(F.shiftright(start, IPV4_BLOCK_BITS),
                                       F.shiftright(end, IPV4_BLOCK_BITS))))
    flags = _overlap_flags(per_block, "start_ip", "end_ip", "_block")
    return (ranges.join(flags, ["start_ip", "end_ip"], "left")
            .withColumn("reason", F.when(~F.coalesce(in_bounds, F.lit(False)), F.lit("bounds"))
                        .when(F.col("overlaps"), F.lit("overlap")))
            .drop("overlaps"))


def ip_ranges_scan(ranges: DataFrame) -> DataFrame:
    """Valid IPv4 ranges: in bounds and sharing no address with another row."""
    cols = ranges.columns
    return _classify_ipv4(ranges).where(F.col("reason").isNull()).select(*cols)


def ip_ranges_rejected(ranges: DataFrame) -> DataFrame:
    """IPv4 ranges set aside, with reason 'bounds' or 'overlap'."""
    cols = ranges.columns
    return _classify_ipv4(ranges).where(F.col("reason").isNotNull()).select(*cols, "reason")


def _classify_ipv6(ranges: DataFrame) -> DataFrame:
    start, end = F.col("start_hex"), F.col("end_hex")
    well_formed = F.coalesce(start.rlike(HEX32) & end.rlike(HEX32) & (start <= end), F.lit(False))
    flags = overlapping(ranges.where(well_formed), "start_hex", "end_hex")
    return (ranges.join(flags, ["start_hex", "end_hex"], "left")
            .withColumn("reason", F.when(~well_formed, F.lit("malformed"))
                        .when(F.col("overlaps"), F.lit("overlap")))
            .drop("overlaps"))


def ip6_ranges_scan(ranges: DataFrame) -> DataFrame:
    """Valid IPv6 ranges: well-formed bounds, disjoint from every other row."""
    cols = ranges.columns
    return _classify_ipv6(ranges).where(F.col("reason").isNull()).select(*cols)


def ip6_ranges_rejected(ranges: DataFrame) -> DataFrame:
    """IPv6 ranges set aside, with reason 'malformed' or 'overlap'."""
    cols = ranges.columns
    return _classify_ipv6(ranges).where(F.col("reason").isNotNull()).select(*cols, "reason")
