"""The enrichment job and its table outputs.

``run_enrichment`` reads the raw log and the range table, appends country
name, city, latitude, longitude and the level-15 quadkey to every located
record, writes the records as text lines, and counts located and unlocated
records with an ``Observation`` attached before the filter - so the counts come
from the same pass as the write, with no second scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (FloatType, LongType, StringType, StructField, StructType)

from tessera.plans.adlog_sql import ENRICHED_SQL
from tessera.plans.locate import ENRICHED_COLUMNS, ENRICH_PAYLOAD, LOCATED, locate, quarantine, with_tiles
from tessera.session import fresh_path, join_path
from tessera.sources.ranges import ip_ranges_rejected, ip_ranges_scan
from tessera.sources.sinks import delimited_text, write_text_lines
from tessera.sources.tables import read_log, read_parquet, read_table

ENRICHED_SCHEMA = StructType([
    StructField("seq", LongType()), StructField("line", StringType()),
    StructField("country_name", StringType()), StructField("city", StringType()),
    StructField("latitude", FloatType()), StructField("longitude", FloatType()),
    StructField("quadkey", StringType()),
])
DAY_PARTITIONED_SCHEMA = StructType(ENRICHED_SCHEMA.fields + [StructField("event_day", StringType())])


@dataclass
class EnrichmentRun:
    text_path: str
    table_path: str | None
    located: int
    unlocated: int


def observed_enrichment(log: DataFrame, valid_ranges: DataFrame, observation: Observation,
                        level: int = 15, extra: tuple[str, ...] = (), range_rows: int | None = None) -> DataFrame:
    """Enriched rows; ``observation`` receives located and unlocated counts
    when the rows are first computed."""
    located = locate(log, with_tiles(valid_ranges, level), payload=(*ENRICH_PAYLOAD, "quadkey"), keep=("seq", "line"),
                     range_rows=range_rows)
    located = located.observe(observation, F.count_if(F.col(LOCATED)).alias("located"),
                              F.count_if(~F.col(LOCATED)).alias("unlocated"))
    return located.where(F.col(LOCATED)).select(*ENRICHED_COLUMNS, *extra)


def enriched_text(enriched: DataFrame) -> DataFrame:
    """The original line followed by the five appended fields, comma-joined."""
    return enriched.select(delimited_text(F.col("line"), F.col("country_name"), F.col("city"),
                                          F.col("latitude"), F.col("longitude"), F.col("quadkey"))
                           .alias("value"))


def run_enrichment(spark: SparkSession, log_path: str, ranges_path: str, text_path: str,
                   table_path: str | None = None, level: int = 15, log_format: str = "parquet") -> EnrichmentRun:
    """Enrich the log at ``log_path`` and write it as text to the new folder ``text_path``.

    When ``table_path`` is given, the enriched rows are first written there as
    Parquet (with seq), and the text is rendered from that table, so the range
    join still runs only once. ``log_format='text'`` reads raw delivered log files.
    """
    obs = Observation("enrichment")
    log = read_log(spark, log_path, log_format)
    raw_ranges = read_parquet(spark, ranges_path)
    rows = observed_enrichment(log, ip_ranges_scan(raw_ranges), obs, level, range_rows=raw_ranges.count())
    if table_path:
        rows.write.mode("errorifexists").parquet(table_path)
        counts = obs.get
        write_text_lines(enriched_text(read_parquet(spark, table_path)), text_path)
    else:
        write_text_lines(enriched_text(rows), text_path)
        counts = obs.get
    return EnrichmentRun(text_path, table_path, counts["located"], counts["unlocated"])


def enrich_ad_log_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the enrichment job into a new work folder and return the stored enriched rows."""
    out = fresh_path(spark, "enrich_ad_log")
    run = run_enrichment(spark, join_path(base_dir, "ad_log.parquet"), join_path(base_dir, "ip_ranges.parquet"),
                         join_path(out, "text"), join_path(out, "table"))
    return spark.read.schema(ENRICHED_SCHEMA).parquet(run.table_path)


def write_validated_ranges(spark: SparkSession, ranges_path: str, valid_path: str, rejected_path: str) -> DataFrame:
    """Write the validated IPv4 range table and the rejected rows with reasons."""
    ranges = read_parquet(spark, ranges_path)
    ip_ranges_scan(ranges).write.mode("errorifexists").parquet(valid_path)
    ip_ranges_rejected(ranges).write.mode("errorifexists").parquet(rejected_path)
    return read_parquet(spark, valid_path)


def write_quarantine(spark: SparkSession, log_path: str, ranges_path: str, quarantine_path: str) -> DataFrame:
    """Write every unlocatable record (seq, reason, line) to its own table."""
    valid = ip_ranges_scan(read_parquet(spark, ranges_path))
    quarantine(read_parquet(spark, log_path), valid).write.mode("errorifexists").parquet(quarantine_path)
    return read_parquet(spark, quarantine_path)


def write_enriched_by_day(enriched_with_day: DataFrame, table_path: str) -> None:
    """Write enriched rows partitioned by event_day, replacing only the days written.

    Dynamic partition overwrite deletes and rewrites exactly the event_day
    folders present in the data, so re-running a day never duplicates rows and
    leaves other days untouched. The rebalance hint shuffles rows by day so
    each day is written by few tasks (few files), while adaptive execution
    splits a heavy day into several advisory-sized tasks instead of one.
    """
    (enriched_with_day.hint("rebalance", "event_day")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("event_day").parquet(table_path))


def read_enriched_by_day(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the day-partitioned table with event_day kept as text; an empty day,
    which partition folders cannot name, is restored."""
    rows = spark.read.schema(DAY_PARTITIONED_SCHEMA).parquet(table_path)
    return rows.withColumn("event_day", F.coalesce("event_day", F.lit(""))).select(
        *[f.name for f in DAY_PARTITIONED_SCHEMA.fields])


def enriched_with_day(log: DataFrame, valid_ranges: DataFrame, observation: Observation | None = None,
                      range_rows: int | None = None) -> DataFrame:
    """Enriched rows with their event day (first 10 characters of the event time)."""
    obs = observation or Observation("enrichment_by_day")
    rows = observed_enrichment(log, valid_ranges, obs, range_rows=range_rows)
    return rows.withColumn("event_day", F.substring(F.split(F.col("line"), ",", 2)[0], 1, 10))


def enriched_log_table_write(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the enriched log partitioned by event day and read it back."""
    table = fresh_path(spark, "enriched_by_day")
    log = read_table(spark, base_dir, "ad_log")
    valid = ip_ranges_scan(read_table(spark, base_dir, "ip_ranges"))
    write_enriched_by_day(enriched_with_day(log, valid), table)
    return read_enriched_by_day(spark, table)


ENRICHED_BY_DAY_SQL = f"SELECT *, substr(split_part(line, ',', 1), 1, 10) AS event_day FROM ({ENRICHED_SQL})"
