"""Impression, click and reach reports over ad-log events.

An event is an impression when its log type is exactly '1' and a click
otherwise (NULL included). Viewers and clickers are distinct non-empty device
ids among impressions and clicks.

Distinct counts use two aggregation levels instead of ``countDistinct``: first
per (keys, device) counting impressions and clicks, then per keys summing the
counts and counting devices with at least one of each. Both levels are
algebraic, so Spark combines partial results before every shuffle, and a hot
ad or device collapses to one row per task before it moves; ``countDistinct``
on two columns would instead expand every row twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.regions import region_sets, with_region_set
from tessera.operators.sizing import broadcast_if_small
from tessera.session import stage

IMPRESSION = "1"


def is_impression(log_type: Column) -> Column:
    """True when the log type is exactly '1'; NULL counts as a click."""
    return F.coalesce(log_type == IMPRESSION, F.lit(False))


def has_device(device: Column) -> Column:
    """True for a non-NULL, non-empty device id."""
    return device.isNotNull() & (device != "")


def activity_counts(events: DataFrame, keys: Sequence[str], log_type: str = "log_type",
                    device: str = "device_id") -> DataFrame:
    """impressions, viewers, clicks and clickers per ``keys``."""
    return _per_group(_per_device(events, keys, log_type, device), keys, device)


def _per_device(events: DataFrame, keys: Sequence[str], log_type: str = "log_type", device: str = "device_id") -> DataFrame:
    imp = is_impression(F.col(log_type))
    return events.groupBy(*keys, device).agg(F.count_if(imp).alias("_imp"), F.count_if(~imp).alias("_clk"))


def _per_group(per_device: DataFrame, keys: Sequence[str], device: str = "device_id") -> DataFrame:
    dev = has_device(F.col(device))
    return (per_device.groupBy(*keys)
            .agg(F.sum("_imp").alias("impressions"),
                 F.count_if((F.col("_imp") > 0) & dev).alias("viewers"),
                 F.sum("_clk").alias("clicks"),
                 F.count_if((F.col("_clk") > 0) & dev).alias("clickers")))


def region_activity_counts(events: DataFrame, tiles: DataFrame, by: str = "region") -> DataFrame:
    """As :func:`activity_counts` per ad and region (or another column ``by`` of
    the tile rows) over every pair of an event and a tile row that contains it.

    No such pair is formed: each event gets the set of regions of its innermost tile.
    """
    sets = stage(region_sets(tiles, by), "region_sets")
    return set_activity_counts(with_region_set(_per_device(events, ["ad_id", "quadkey"]), sets), sets, by)


def set_activity_counts(placed: DataFrame, sets: DataFrame, by: str = "region") -> DataFrame:
    """The counts of :func:`region_activity_counts` from rows (ad_id, device_id,
    region_set, _imp, _clk), where ``sets`` lists the regions of each set.

    A device that an ad met in one set of regions only, or that has no id, is
    counted per set, before the regions are listed. Only devices met in several
    sets are compared region by region.
    """
    sets = sets.select("region_set", "regions").dropDuplicates(["region_set"])
    sets = broadcast_if_small(sets, sets.agg(F.sum(F.size("regions"))).first()[0] or 0)
    dev = has_device(F.col("device_id"))
    met = (placed.withColumn("_apart", F.when(~dev, F.col("region_set"))).groupBy("ad_id", "device_id", "_apart")
           .agg(F.collect_list(F.struct("region_set", "_imp", "_clk")).alias("_met")))

    def listed(rows: DataFrame) -> DataFrame:
        return rows.join(sets, "region_set").select(*rows.columns, F.inline("regions"))

    # Rows of one device in one set may still come in several parts.
    one = F.size(F.array_distinct("_met.region_set")) == 1
    shown, clicked = (F.aggregate(f"_met.{c}", F.lit(0).cast("bigint"), lambda x, y: x + y) for c in ("_imp", "_clk"))
    single = (met.where(one).select("ad_id", "device_id", F.col("_met")[0]["region_set"].alias("region_set"),
                                    shown.alias("_imp"), clicked.alias("_clk")))
    totals = listed(_per_group(single, ["ad_id", "region_set"])).select(
        "ad_id", by, *[(F.col(c) * F.col("n_tiles")).alias(c) for c in ("impressions", "clicks")], "viewers", "clickers")
    several = listed(met.where(~one).select("ad_id", "device_id", "_apart", F.inline("_met")))
    compared = (several.groupBy("ad_id", by, "device_id", "_apart")
                .agg(F.sum(F.col("_imp") * F.col("n_tiles")).alias("_imp"), F.sum(F.col("_clk") * F.col("n_tiles")).alias("_clk")))
    return (totals.unionByName(_per_group(compared, ["ad_id", by])).groupBy("ad_id", by)
            .agg(*[F.sum(c).alias(c) for c in ("impressions", "viewers", "clicks", "clickers")]))


def activity_counts_approx(events: DataFrame, keys: Sequence[str], log_type: str = "log_type",
                           device: str = "device_id", lg_k: int = 14) -> DataFrame:
    """As :func:`activity_counts`, with HyperLogLog estimates of viewers and
    clickers: one aggregation level and one mergeable sketch per group.

    The sketches are Apache DataSketches HLL (``hll_sketch_agg``): a single
    binary buffer that stays an exact sparse list while a group is small and
    grows to at most 2^lg_k registers (relative error about 1.04/2^(lg_k/2),
    0.8% at the default), so many small groups cost little memory.
    """
    imp = is_impression(F.col(log_type))
    dev = has_device(F.col(device))

    def estimate(cond: Column) -> Column:
        sketch = F.hll_sketch_agg(F.when(cond & dev, F.col(device)), lg_k)
        return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("bigint")

    return (events.groupBy(*keys)
            .agg(F.count_if(imp).alias("impressions"), estimate(imp).alias("viewers_est"),
                 F.count_if(~imp).alias("clicks"), estimate(~imp).alias("clickers_est")))


def top_k_per_group(df: DataFrame, group: str, order: Sequence[Column], k: int,
                    rank: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group, without gaps.

    ``row_number() <= k`` is planned with a group limit before the shuffle, so
    each task keeps at most k rows per group.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def top_regions_per_ad(report: DataFrame, k: int = 3) -> DataFrame:
    """For each ad, the k regions with the most impressions (then clicks, then name)."""
    ranked = top_k_per_group(report, "ad_id",
                             [F.col("impressions").desc(), F.col("clicks").desc(), F.col("region").asc()], k)
    return ranked.select("ad_id", "rank", "region", "impressions", "clicks")


def tile_event_counts(enriched_events: DataFrame, level: int = 10) -> DataFrame:
    """events, impressions and distinct devices per tile ``level`` digits long."""
    tiled = enriched_events.withColumn("tile", F.substring("quadkey", 1, level))
    per_device = (tiled.groupBy("tile", "device_id")
                  .agg(F.count("*").alias("_n"), F.count_if(is_impression(F.col("log_type"))).alias("_imp")))
    return (per_device.groupBy("tile")
            .agg(F.sum("_n").alias("events"), F.sum("_imp").alias("impressions"),
                 F.count_if(has_device(F.col("device_id"))).alias("devices")))


EVENT_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def event_timestamp(text: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' read as a UTC instant, whatever the session time
    zone (the offset is part of the parsed text); NULL when not such a time."""
    return F.when(F.coalesce(text.rlike(EVENT_TIME_TEXT), F.lit(False)),
                  F.try_to_timestamp(F.concat(text, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX")))


def late_arrival_report(scanned_log: DataFrame, late_after_s: int = 3600) -> DataFrame:
    """Per event day: rows, rows delayed more than ``late_after_s`` seconds,
    and the largest delay, from a :func:`delimited_scan` table."""
    ts = event_timestamp(F.col("event_time"))
    delay = F.floor((F.unix_micros(F.col("received_at")) - F.unix_micros(ts)) / 1_000_000).cast("bigint")
    timed = (scanned_log.withColumn("_ts", ts).where(F.col("_ts").isNotNull())
             .withColumn("_delay", delay).withColumn("day", F.substring("event_time", 1, 10)))
    return (timed.groupBy("day")
            .agg(F.count("*").alias("rows"),
                 F.count_if(F.col("_delay") > late_after_s).alias("late_rows"),
                 F.max("_delay").alias("max_delay_s")))
