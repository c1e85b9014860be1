"""Distance travelled by each device between consecutive located events.

A device with a very large share of the events must not land in one task, so
events are range-partitioned on (device, time, seq): Spark samples the keys and
splits a hot device across several partitions. Within each partition the
consecutive legs are summed per device chunk, and a second, small step adds
the legs that cross from one chunk to the next (ordered by partition number,
which follows the range order).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.geo import haversine_km


def device_travel_distance(events: DataFrame, device: str = "device_id", time: str = "event_time",
                           seq: str = "seq", lat: str = "latitude", lon: str = "longitude",
                           partitions: int | None = None) -> DataFrame:
    """n_events and distance_km per device; rows sharing a seq count once."""
    ev = events.select(device, time, seq, lat, lon)
    spread = (ev.repartitionByRange(partitions, device, time, seq) if partitions
              else ev.repartitionByRange(device, time, seq))
    chunked = spread.withColumn("_part", F.spark_partition_id())
    w = Window.partitionBy(device, "_part").orderBy(time, seq)
    stepped = (chunked
               .withColumn("_prev_seq", F.lag(seq).over(w))
               .where(F.col("_prev_seq").isNull() | (F.col("_prev_seq") != F.col(seq))))
    w2 = Window.partitionBy(device, "_part").orderBy(time, seq)
    legs = stepped.withColumn(
        "_leg", haversine_km(F.lag(lat).over(w2), F.lag(lon).over(w2), F.col(lat), F.col(lon)))
    order_key = F.struct(F.col(time), F.col(seq))
    chunks = (legs.groupBy(device, "_part")
              .agg(F.count("*").alias("_n"),
                   F.coalesce(F.sum("_leg"), F.lit(0.0)).alias("_inner"),
                   F.min_by(F.struct(F.col(lat).alias("lat"), F.col(lon).alias("lon")), order_key).alias("_first"),
                   F.max_by(F.struct(F.col(lat).alias("lat"), F.col(lon).alias("lon")), order_key).alias("_last")))
    wc = Window.partitionBy(device).orderBy("_part")
    joined = chunks.withColumn(
        "_cross", haversine_km(F.lag("_last.lat").over(wc), F.lag("_last.lon").over(wc),
                               F.col("_first.lat"), F.col("_first.lon")))
    return (joined.groupBy(device)
            .agg(F.sum("_n").alias("n_events"),
                 (F.sum("_inner") + F.coalesce(F.sum("_cross"), F.lit(0.0))).alias("distance_km")))
