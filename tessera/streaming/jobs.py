"""Streaming versions of the enrichment, report, count and dedup jobs.

Every job takes a streaming DataFrame (see :func:`read_stream`), writes to an
output folder and keeps its progress and state in a checkpoint folder, so a
stopped query restarted with the same folders resumes without losing or
repeating rows. ``trigger_once=True`` processes everything available and stops
(Spark's ``availableNow`` trigger); otherwise the query runs until stopped.

Aggregations that must stay exact whatever arrives late run as stateful
streaming aggregations. Their running result is read from the checkpoint's
state store (:func:`tessera.streaming.batches.read_state`), so nothing else is
written and reading costs the same after any number of batches.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType, TimestampType

from tessera.functions.text import space_tokens
from tessera.operators.regions import innermost_tile, region_sets
from tessera.operators.reports import IMPRESSION, event_timestamp, has_device, is_impression, set_activity_counts
from tessera.plans.adlog_sql import LOG_FIELDS_CTE
from tessera.plans.enrichment import ENRICHED_SCHEMA, observed_enrichment
from tessera.plans.locate import LOCATED, locate, with_tiles
from tessera.session import fresh_path, join_path, stage, work_dir
from tessera.sources.ad_log import events
from tessera.sources.ranges import ip_ranges_scan
from tessera.sources.tiles import ALL_REGIONS, filter_regions, region_tiles_scan
from tessera.sources.weather import project_day_temp
from tessera.streaming.batches import commit_batch, new_attempt, path_exists, read_committed, read_state, write_batch


def read_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_batch: int | None = None) -> DataFrame:
    """A file stream of Parquet files at ``path`` (a file, folder or glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(path)


def _start(writer, checkpoint: str, trigger_once: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _finish(query: StreamingQuery, trigger_once: bool) -> StreamingQuery:
    if trigger_once:
        query.awaitTermination()
    return query


def _keep_state(counts: DataFrame, output_dir: str, trigger_once: bool) -> StreamingQuery:
    """Run an aggregation for its state alone."""
    writer = counts.writeStream.outputMode("update").format("noop")
    return _finish(_start(writer, join_path(output_dir, "_checkpoint"), trigger_once), trigger_once)


def _state(spark: SparkSession, output_dir: str, keys: StructType, values: StructType) -> DataFrame:
    return read_state(spark, join_path(output_dir, "_checkpoint"), keys, values)


def _fields(kind: type, *names: str) -> StructType:
    return StructType([StructField(n, kind()) for n in names])


# Enrichment -----------------------------------------------------------------

def stream_enrichment(spark: SparkSession, log_stream: DataFrame, valid_ranges: DataFrame, output_dir: str,
                      trigger_once: bool = True) -> StreamingQuery:
    """Append each located record, enriched, to ``output_dir`` exactly once;
    each batch's located and unlocated counts are kept with its commit marker."""
    run_id = uuid.uuid4().hex

    def process(batch: DataFrame, batch_id: int) -> None:
        attempt = new_attempt()
        obs = Observation(f"stream_enrich_{batch_id}_{attempt}")
        write_batch(observed_enrichment(batch, valid_ranges, obs), output_dir, batch_id, attempt)
        counts = obs.get
        commit_batch(spark, output_dir, batch_id, attempt, run_id,
                     json.dumps({"located": counts.get("located", 0), "unlocated": counts.get("unlocated", 0)}))

    query = _start(log_stream.writeStream.foreachBatch(process), join_path(output_dir, "_checkpoint"), trigger_once)
    return _finish(query, trigger_once)


def enriched_stream_output(spark: SparkSession, output_dir: str) -> DataFrame:
    """Enriched rows of every committed stream batch."""
    return read_committed(spark, output_dir, ENRICHED_SCHEMA).select(*[f.name for f in ENRICHED_SCHEMA.fields])


# Regional report -----------------------------------------------------------

REGION_SETS = "quadkey string, regions array<struct<region: string, n_tiles: bigint>>, region_set binary"


def stream_region_report(spark: SparkSession, log_stream: DataFrame, valid_ranges: DataFrame, tiles: DataFrame,
                         output_dir: str, regions: Sequence[str] | str = ALL_REGIONS,
                         trigger_once: bool = True) -> StreamingQuery:
    """Keep impression and click counts per ad, device and set of regions up to date.

    Distinct viewers and clickers stay exact however late a row arrives. An event
    adds to one row of the state, however many regions and tiles contain it: the
    sets are stored next to the state, and :func:`region_report_view` derives the
    report from both. Devices are kept as digests of 32 bytes.
    """
    template = filter_regions(region_tiles_scan(tiles), regions)
    sets_path = join_path(output_dir, "region_sets", f"run={uuid.uuid4().hex}")
    region_sets(template).write.mode("errorifexists").parquet(sets_path)
    sets = spark.read.schema(REGION_SETS).parquet(sets_path)
    # Each range gets its set of regions once, before any event arrives.
    inner = innermost_tile(with_tiles(valid_ranges), ["start_ip", "end_ip"], template)
    placed = stage(inner.join(sets.select("quadkey", "region_set"), "quadkey").drop("quadkey"), "placed_ranges")
    located = locate(log_stream, placed, payload=("region_set",), keep=("seq",)).where(F.col(LOCATED))
    imp = is_impression(F.col("log_type"))
    device = F.when(has_device(F.col("device_id")), F.unhex(F.sha2("device_id", 256)))
    per_device = (located.groupBy("ad_id", "region_set", device.alias("device"))
                  .agg(F.count_if(imp).alias("imp"), F.count_if(~imp).alias("clk")))
    return _keep_state(per_device, output_dir, trigger_once)


def region_report_view(spark: SparkSession, output_dir: str) -> DataFrame:
    """The current regional report derived from the counts per device."""
    keys = _fields(StringType, "ad_id").add("region_set", BinaryType()).add("device", BinaryType())
    counts = _state(spark, output_dir, keys, _fields(LongType, "_imp", "_clk")).withColumn("device_id", F.base64("device"))
    # Every start of the stream stores its sets; equal ones have the same digest.
    path = join_path(output_dir, "region_sets")
    sets = spark.read.schema(REGION_SETS).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], REGION_SETS)
    return set_activity_counts(counts, sets).select("ad_id", "region", "impressions", "viewers", "clicks", "clickers")


# Hourly counts ---------------------------------------------------------------

def stream_hourly_counts(spark: SparkSession, log_stream: DataFrame, output_dir: str,
                         trigger_once: bool = True) -> StreamingQuery:
    """Impressions and clicks per (ad, event hour), updated when late rows arrive."""
    ev = events(log_stream, keep=()).where(F.col("n_fields") >= 5)
    imp = F.col("log_type") == IMPRESSION
    counts = (ev.withColumn("hour", F.substring("event_time", 1, 13))
              .groupBy("ad_id", "hour")
              .agg(F.count_if(F.coalesce(imp, F.lit(False))).alias("impressions"),
                   F.count_if(~F.coalesce(imp, F.lit(False))).alias("clicks")))
    return _keep_state(counts, output_dir, trigger_once)


def hourly_counts_view(spark: SparkSession, output_dir: str) -> DataFrame:
    """Current impressions and clicks per ad and event hour."""
    return _state(spark, output_dir, _fields(StringType, "ad_id", "hour"), _fields(LongType, "impressions", "clicks"))


def stream_windowed_counts(spark: SparkSession, log_stream: DataFrame, output_dir: str,
                           lateness: str = "2 hours", window: str = "1 hour",
                           trigger_once: bool = True) -> StreamingQuery:
    """Hourly impressions and clicks per ad by event time, finalised once the
    watermark (latest event time seen minus ``lateness``) passes the hour's
    end; rows older than the watermark are dropped. Finalised hours are
    appended to a Parquet folder through Spark's exactly-once file sink."""
    ev = (events(log_stream, keep=()).where(F.col("n_fields") >= 5)
          .withColumn("event_ts", event_timestamp(F.col("event_time")))
          .where(F.col("event_ts").isNotNull()))
    imp = F.coalesce(F.col("log_type") == IMPRESSION, F.lit(False))
    counts = (ev.withWatermark("event_ts", lateness)
              .groupBy(F.window("event_ts", window), "ad_id")
              .agg(F.count_if(imp).alias("impressions"), F.count_if(~imp).alias("clicks"))
              .select("ad_id", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      "impressions", "clicks"))
    writer = counts.writeStream.outputMode("append").format("parquet").option("path", join_path(output_dir, "data"))
    query = _start(writer, join_path(output_dir, "_checkpoint"), trigger_once)
    return _finish(query, trigger_once)


def windowed_counts_view(spark: SparkSession, output_dir: str) -> DataFrame:
    """Finalised hourly windows per ad."""
    schema = "ad_id string, window_start timestamp, window_end timestamp, impressions bigint, clicks bigint"
    return spark.read.schema(schema).parquet(join_path(output_dir, "data"))


# Dedup -----------------------------------------------------------------------

DEDUP_SCHEMA = StructType([StructField("seq", LongType()), StructField("received_at", TimestampType()),
                           StructField("source_file", StringType()), StructField("line", StringType())])


def stream_dedup(spark: SparkSession, log_stream: DataFrame, output_dir: str,
                 trigger_once: bool = True) -> StreamingQuery:
    """Pass each distinct line once, at its first delivery, however late a repeat comes.

    A streaming aggregation keyed by the line keeps, in the checkpoint's state
    store, the smallest-seq delivery and the first and last micro-batch
    timestamps that brought the line (``current_timestamp`` is the batch's
    timestamp, recorded in the offset log and reused on replay). A line passes
    in the batch where both timestamps are equal, that is, the batch that
    first saw it, with its smallest-seq row; repeats in later batches update
    the last timestamp and pass nothing. Passed rows are committed per batch.
    """
    run_id = uuid.uuid4().hex
    seen = (log_stream.withColumn("_at", F.current_timestamp())
            .groupBy("line")
            .agg(F.min(F.struct("seq", "received_at", "source_file")).alias("_first"),
                 F.min("_at").alias("_seen_first"), F.max("_at").alias("_seen_last")))

    def process(batch: DataFrame, batch_id: int) -> None:
        passed = (batch.where(F.col("_seen_first") == F.col("_seen_last"))
                  .select("_first.seq", "_first.received_at", "_first.source_file", "line"))
        attempt = new_attempt()
        write_batch(passed, output_dir, batch_id, attempt)
        commit_batch(spark, output_dir, batch_id, attempt, run_id)

    writer = seen.writeStream.outputMode("update").foreachBatch(process)
    query = _start(writer, join_path(output_dir, "_checkpoint"), trigger_once)
    return _finish(query, trigger_once)


def dedup_view(spark: SparkSession, output_dir: str) -> DataFrame:
    """Rows passed by the streaming dedup."""
    return read_committed(spark, output_dir, DEDUP_SCHEMA).select(*[f.name for f in DEDUP_SCHEMA.fields])


# Word count and daily means --------------------------------------------------

def stream_word_count(spark: SparkSession, lines_stream: DataFrame, output_dir: str,
                      trigger_once: bool = True) -> StreamingQuery:
    """Keep running counts of single-space tokens as the stream's state."""
    counts = (lines_stream.select(F.explode(space_tokens(F.col("value"))).alias("word"))
              .groupBy("word").agg(F.count("*").alias("count")))
    return _keep_state(counts, output_dir, trigger_once)


def word_count_view(spark: SparkSession, output_dir: str) -> DataFrame:
    """Current count per word."""
    return _state(spark, output_dir, _fields(StringType, "word"), _fields(LongType, "count"))


def stream_daily_means(spark: SparkSession, lines_stream: DataFrame, output_dir: str,
                       trigger_once: bool = True) -> StreamingQuery:
    """Keep per-day temperature sums and counts as the stream's state."""
    partials = (project_day_temp(lines_stream).groupBy("day")
                .agg(F.sum(F.col("temp").cast("bigint")).alias("temp_sum"), F.count("temp").alias("n")))
    return _keep_state(partials, output_dir, trigger_once)


def daily_means_view(spark: SparkSession, output_dir: str) -> DataFrame:
    partials = _state(spark, output_dir, _fields(StringType, "day"), _fields(LongType, "temp_sum", "n"))
    return partials.select("day", F.expr("CAST(temp_sum div n AS INT)").alias("mean_temp"))


# Runs over the tables of one folder -------------------------------------------

def _table_stream(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The stored table as a file stream. A glob that matches the table's file
    (or folder) is used because a file stream lists a folder or pattern. When
    the stored table is read by fewer tasks than the cluster has cores (one
    row group), each micro-batch is spread round-robin first, as batch jobs do."""
    static = spark.read.parquet(join_path(base_dir, f"{name}.parquet"))
    stream = read_stream(spark, join_path(base_dir, f"{name}.parque[t]"), static.schema)
    cores = spark.sparkContext.defaultParallelism
    if static.rdd.getNumPartitions() < cores:
        stream = stream.repartition(cores)
    return stream


def _valid_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """The validated range table, materialised once for every micro-batch."""
    work_dir(spark)
    return ip_ranges_scan(spark.read.parquet(join_path(base_dir, "ip_ranges.parquet"))).checkpoint()


def stream_enrich_ad_log(spark: SparkSession, base_dir: str) -> DataFrame:
    out = fresh_path(spark, "stream_enrich")
    stream_enrichment(spark, _table_stream(spark, base_dir, "ad_log"), _valid_ranges(spark, base_dir), out)
    return enriched_stream_output(spark, out)


def stream_ad_region_report(spark: SparkSession, base_dir: str) -> DataFrame:
    out = fresh_path(spark, "stream_region_report")
    tiles = spark.read.parquet(join_path(base_dir, "region_tiles.parquet"))
    stream_region_report(spark, _table_stream(spark, base_dir, "ad_log"), _valid_ranges(spark, base_dir), tiles, out)
    return region_report_view(spark, out)


def stream_ad_hourly_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    out = fresh_path(spark, "stream_hourly")
    stream_hourly_counts(spark, _table_stream(spark, base_dir, "ad_log"), out)
    return hourly_counts_view(spark, out)


def stream_ad_windowed_counts_watermark(spark: SparkSession, base_dir: str) -> DataFrame:
    out = fresh_path(spark, "stream_windowed")
    stream_windowed_counts(spark, _table_stream(spark, base_dir, "ad_log"), out)
    return windowed_counts_view(spark, out)


def stream_ad_log_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    out = fresh_path(spark, "stream_dedup")
    stream_dedup(spark, _table_stream(spark, base_dir, "ad_log"), out)
    return dedup_view(spark, out)


def stream_word_count_query(spark: SparkSession, base_dir: str) -> DataFrame:
    out = fresh_path(spark, "stream_word_count")
    stream_word_count(spark, _table_stream(spark, base_dir, "book_lines"), out)
    return word_count_view(spark, out)


def stream_daily_mean_temperature(spark: SparkSession, base_dir: str) -> DataFrame:
    out = fresh_path(spark, "stream_daily_means")
    stream_daily_means(spark, _table_stream(spark, base_dir, "weather_lines"), out)
    return daily_means_view(spark, out)


def _hourly_counts_sql() -> str:
    return f"""WITH {LOG_FIELDS_CTE}
SELECT ad_id, substr(event_time, 1, 13) AS hour,
       count(*) FILTER (WHERE log_type IS NOT DISTINCT FROM '1')::BIGINT AS impressions,
       count(*) FILTER (WHERE log_type IS DISTINCT FROM '1')::BIGINT AS clicks
FROM log_events WHERE n_fields >= 5 GROUP BY 1, 2"""


HOURLY_COUNTS_SQL = _hourly_counts_sql()
