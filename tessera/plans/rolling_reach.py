"""Regional reach over any span of days, from stored daily summaries.

The log is read once, to store per ad, region and event day the counts and two
mergeable sketches of its devices. Every later report, whatever its span, merges
summaries and reads no log line; a device seen on several days counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.regions import with_regions
from tessera.operators.reports import has_device, is_impression
from tessera.plans.regional import placed_events
from tessera.session import fresh_path, join_path
from tessera.sources.ranges import ip_ranges_scan
from tessera.sources.tables import read_log, read_parquet
from tessera.sources.tiles import region_tiles_rejected, region_tiles_scan

#: Sketches have 2^14 registers at most, which keeps estimates within about 1 %.
LG_REGISTERS = 14


def daily_summaries(contributions: DataFrame) -> DataFrame:
    """ad_id, region, day, impressions, clicks, and sketches of viewers and
    clickers. Events whose time starts with no calendar date are left out. A
    row counts ``n_tiles`` times where there is such a column."""
    text = F.substring("event_time", 1, 10)
    dated = contributions.withColumn("day", F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date"))).where("day IS NOT NULL")
    shown = is_impression(F.col("log_type"))
    times = F.col("n_tiles") if "n_tiles" in contributions.columns else F.lit(1)

    def devices(which: Column) -> Column:
        return F.hll_sketch_agg(F.when(which & has_device(F.col("device_id")), F.col("device_id")), LG_REGISTERS)

    return dated.groupBy("ad_id", "region", "day").agg(
        F.sum(F.when(shown, times).otherwise(0)).cast("bigint").alias("impressions"),
        F.sum(F.when(shown, 0).otherwise(times)).cast("bigint").alias("clicks"),
        devices(shown).alias("viewers"), devices(~shown).alias("clickers"))


def rolling_reach(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Per ad, region and day with a summary: counts and estimated devices over
    that day and the ``days`` - 1 calendar days before it."""
    span = Window.partitionBy("ad_id", "region").orderBy(F.unix_date("day")).rangeBetween(1 - days, Window.currentRow)

    def estimate(sketch: str) -> Column:
        return F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(sketch).over(span)), F.lit(0)).cast("bigint")

    return summaries.select("ad_id", "region", F.col("day").cast("string").alias("day"),
                            F.sum("impressions").over(span).alias("impressions"), estimate("viewers").alias("viewers_est"),
                            F.sum("clicks").over(span).alias("clicks"), estimate("clickers").alias("clickers_est"))


def store_daily_summaries(spark: SparkSession, log_path: str, ranges_path: str, tiles_path: str, summaries_path: str,
                          rejected_tiles_path: str, log_format: str = "parquet") -> None:
    """Read the log once and write its summaries, and malformed tiles aside."""
    tiles, ranges = read_parquet(spark, tiles_path), read_parquet(spark, ranges_path)
    region_tiles_rejected(tiles).write.mode("errorifexists").parquet(rejected_tiles_path)
    events = placed_events(read_log(spark, log_path, log_format), ip_ranges_scan(ranges), range_rows=ranges.count())
    # An ad's events of one day meet before they are matched, so only events move, not their regions.
    together = events.repartition("ad_id", F.substring("event_time", 1, 10))
    daily_summaries(with_regions(together, region_tiles_scan(tiles))).write.mode("errorifexists").parquet(summaries_path)


def run_rolling_reach(spark: SparkSession, log_path: str, ranges_path: str, tiles_path: str, summaries_path: str,
                      rejected_tiles_path: str, days: int = 7) -> DataFrame:
    """Store the summaries of a log and report from them over ``days`` days."""
    store_daily_summaries(spark, log_path, ranges_path, tiles_path, summaries_path, rejected_tiles_path)
    return rolling_reach(read_parquet(spark, summaries_path), days)


def ad_region_rolling_reach_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reach per ad, region and day over the last seven days."""
    return run_rolling_reach(spark, *[join_path(base_dir, f"{t}.parquet") for t in ("ad_log", "ip_ranges", "region_tiles")],
                             fresh_path(spark, "daily_summaries"), fresh_path(spark, "rejected_tiles"))
