"""Following devices through the ad log: which impression led to a click, and
how an ad's reach grows from day to day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.dedup import first_delivery
from tessera.operators.reports import has_device, is_impression
from tessera.plans.adlog_sql import LOG_FIELDS_CTE
from tessera.session import stage
from tessera.sources.ad_log import events
from tessera.sources.tables import read_table, spread

HOUR_CHARS = len("YYYY-MM-DD HH")


def attribute_clicks(events: DataFrame) -> DataFrame:
    """Each click of ``events`` (seq, ad_id, device_id, event_time, log_type)
    with the latest impression of its ad on its device that is not after it;
    among equal times that with the largest seq, NULL where there is none.

    Times are searched hour by hour, and the latest impression of earlier hours
    is carried over from one row per hour, so that a device with very many
    events is not sorted in one task. ``events`` is read twice.
    """
    keys = ["ad_id", "device_id", "_hour"]
    timed = events.withColumn("_hour", F.substring("event_time", 1, HOUR_CHARS))
    shown = F.when(is_impression(F.col("log_type")), F.struct("event_time", "seq"))
    earlier = Window.partitionBy("ad_id", "device_id").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = (timed.groupBy(*keys).agg(F.max(shown).alias("_last"), F.count_if(shown.isNull()).alias("_clicks"))
               .withColumn("_carried", F.max("_last").over(earlier))
               .where((F.col("_clicks") > 0) & F.col("_carried").isNotNull()).select(*keys, "_carried"))
    # The default frame of an ordered window takes in rows of the same time.
    within = timed.withColumn("_within", F.max(shown).over(Window.partitionBy(*keys).orderBy("event_time")))
    found = F.coalesce("_within", "_carried")
    return (within.where(~is_impression(F.col("log_type"))).join(carried, keys, "left")
            .select("seq", "ad_id", "device_id", F.col("event_time").alias("click_time"),
                    found["seq"].alias("impression_seq"), found["event_time"].alias("impression_time")))


def click_attribution_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every click of a known device with the impression it followed, repeated
    deliveries left out."""
    log = first_delivery(read_table(spark, base_dir, "ad_log"))
    known = events(log).where(has_device(F.col("device_id")))
    return attribute_clicks(stage(known.select("seq", "ad_id", "device_id", "event_time", "log_type"), "device_events"))


CLICK_ATTRIBUTION_SQL = f"""WITH {LOG_FIELDS_CTE},
deliveries AS (
  SELECT *, row_number() OVER (PARTITION BY line ORDER BY seq) AS delivery FROM log_events),
known AS (SELECT * FROM deliveries WHERE delivery = 1 AND device_id <> ''),
impressions AS (SELECT * FROM known WHERE log_type = '1')
SELECT c.seq, c.ad_id, c.device_id, c.event_time AS click_time, i.seq AS impression_seq, i.event_time AS impression_time
FROM known c LEFT JOIN impressions i
  ON i.ad_id = c.ad_id AND i.device_id = c.device_id AND i.event_time <= c.event_time
WHERE c.log_type IS DISTINCT FROM '1'
QUALIFY row_number() OVER (PARTITION BY c.seq ORDER BY i.event_time DESC NULLS LAST, i.seq DESC) = 1"""


def reach_curve(events: DataFrame) -> DataFrame:
    """(ad_id, day, viewers, new_viewers, reach) from impressions (ad_id, day,
    device_id): the day's distinct devices, those seen on no earlier day, and
    the distinct devices so far."""
    days = events.select("ad_id", "device_id", "day").distinct()
    first = F.row_number().over(Window.partitionBy("ad_id", "device_id").orderBy("day")) == 1
    so_far = Window.partitionBy("ad_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (days.withColumn("_first", first).groupBy("ad_id", "day")
            .agg(F.count("*").alias("viewers"), F.count_if("_first").alias("new_viewers"))
            .withColumn("reach", F.sum("new_viewers").over(so_far)))


def ad_reach_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many devices each ad reached per event day, for the first time, and in total."""
    seen = events(spread(read_table(spark, base_dir, "ad_log")), keep=()).where(
        is_impression(F.col("log_type")) & has_device(F.col("device_id")))
    return reach_curve(seen.withColumn("day", F.substring("event_time", 1, 10)))


AD_REACH_CURVE_SQL = f"""WITH {LOG_FIELDS_CTE},
seen AS (SELECT DISTINCT ad_id, device_id, substr(event_time, 1, 10) AS day
         FROM log_events WHERE log_type = '1' AND device_id <> ''),
ad_days AS (SELECT ad_id, day, count(*) AS viewers FROM seen GROUP BY ad_id, day),
ad_reach AS (
  SELECT d.ad_id, d.day, d.viewers,
         (SELECT count(DISTINCT s.device_id) FROM seen s WHERE s.ad_id = d.ad_id AND s.day <= d.day) AS reach,
         (SELECT count(DISTINCT s.device_id) FROM seen s WHERE s.ad_id = d.ad_id AND s.day < d.day) AS before
  FROM ad_days d)
SELECT ad_id, day, viewers, reach - before AS new_viewers, reach FROM ad_reach"""
