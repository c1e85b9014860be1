"""The regional report over IPv4 and IPv6 traffic together.

Each record is located by whichever protocol its address is written in. The
located records of both are written once, with the tile of their position, and
the report reads that table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.functions.geo import quadkey
from tessera.functions.ip import ipv6_to_hex, is_ipv6_candidate
from tessera.operators.iplookup import locate_ipv6
from tessera.operators.reports import region_activity_counts
from tessera.plans.adlog_sql import IPV6_CTE, counts_sql, quadkey_sql
from tessera.plans.locate import ENRICH_PAYLOAD, LOCATED, locate
from tessera.plans.regional import REPORT_COLUMNS
from tessera.session import fresh_path, join_path
from tessera.sources.ranges import ip6_ranges_scan, ip_ranges_scan
from tessera.sources.tables import read_log, read_parquet
from tessera.sources.tiles import ALL_REGIONS, filter_regions, region_tiles_rejected, region_tiles_scan


def locate_both(log: DataFrame, ranges: DataFrame, ip6_city_ranges: DataFrame) -> DataFrame:
    """Every log row with the place of its IPv4 or IPv6 address and ``protocol``
    (4 or 6, NULL when not located). Both range tables must be validated."""
    v4 = locate(log, ranges, payload=ENRICH_PAYLOAD, keep=("seq", "line"))
    v6_ranges = ip6_city_ranges.select("start_hex", "end_hex", F.lit(True).alias("_six"),
                                       *[F.col(c).alias(f"_six_{c}") for c in ENRICH_PAYLOAD])
    address = F.when(is_ipv6_candidate(F.col("ip")), ipv6_to_hex(F.col("ip")))
    both = locate_ipv6(v4.withColumn("ip_hex", address), v6_ranges, ["_six", *[f"_six_{c}" for c in ENRICH_PAYLOAD]])
    return both.select("seq", "line", "ad_id", "log_type", "device_id",
                       F.when(F.col(LOCATED), 4).when(F.col("_six"), 6).alias("protocol"),
                       *[F.coalesce(c, f"_six_{c}").alias(c) for c in ENRICH_PAYLOAD])


def run_dual_stack_report(spark: SparkSession, log_path: str, ranges_path: str, ip6_city_ranges_path: str,
                          tiles_path: str, enriched_path: str, rejected_tiles_path: str,
                          regions: Sequence[str] | str = ALL_REGIONS, log_format: str = "parquet",
                          ) -> tuple[DataFrame, dict[str, int]]:
    """The report per (ad, region), and how many records were located by IPv4
    ('ipv4'), by IPv6 ('ipv6') and not at all ('unlocated').

    Writes the located records of both protocols to ``enriched_path`` and
    malformed region tiles to ``rejected_tiles_path``.
    """
    tiles = read_parquet(spark, tiles_path)
    region_tiles_rejected(tiles).write.mode("errorifexists").parquet(rejected_tiles_path)
    counts = Observation("dual_stack")
    protocol = F.col("protocol")
    located = locate_both(read_log(spark, log_path, log_format), ip_ranges_scan(read_parquet(spark, ranges_path)),
                          ip6_ranges_scan(read_parquet(spark, ip6_city_ranges_path)))
    (located.observe(counts, F.count_if(protocol == 4).alias("ipv4"), F.count_if(protocol == 6).alias("ipv6"),
                     F.count_if(protocol.isNull()).alias("unlocated"))
     .where(protocol.isNotNull()).withColumn("quadkey", quadkey(F.col("latitude"), F.col("longitude"), 15))
     .write.mode("errorifexists").parquet(enriched_path))
    events = read_parquet(spark, enriched_path).select("ad_id", "log_type", "device_id", "quadkey")
    template = filter_regions(region_tiles_scan(tiles), regions)
    return region_activity_counts(events, template).select(*REPORT_COLUMNS), counts.get


def dual_stack_region_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Impressions, viewers, clicks and clickers per ad and region over all
    traffic that either protocol locates."""
    inputs = [join_path(base_dir, f"{t}.parquet") for t in ("ad_log", "ip_ranges", "ip6_city_ranges", "region_tiles")]
    return run_dual_stack_report(spark, *inputs, fresh_path(spark, "dual_stack_enriched"),
                                 fresh_path(spark, "rejected_tiles"))[0]


DUAL_STACK_REGION_REPORT_SQL = f"""WITH {IPV6_CTE},
both_stacks AS (
  SELECT ad_id, log_type, device_id, latitude, longitude FROM located_all WHERE matched
  UNION ALL
  SELECT e.ad_id, e.log_type, e.device_id, r.latitude, r.longitude
  FROM (SELECT DISTINCT seq, ip_hex FROM v6_hex) v
  JOIN ip6_city_ranges r ON v.ip_hex BETWEEN r.start_hex AND r.end_hex JOIN log_events e ON e.seq = v.seq),
tiled AS (SELECT *, {quadkey_sql('latitude', 'longitude')} AS quadkey FROM both_stacks),
matched_tiles AS (
  SELECT e.ad_id, e.log_type, e.device_id, t.region FROM tiled e
  JOIN region_tiles t ON regexp_full_match(t.quadkey, '[0-3]+') AND starts_with(e.quadkey, t.quadkey))
""" + counts_sql("matched_tiles", "ad_id, region")
