"""Ad-log enrichment and lookup jobs over the tables in one folder.

Each ``(spark, base_dir)`` function reads the tables it needs from
``<base_dir>/<name>.parquet`` and returns its result as a DataFrame. The
``*_SQL`` constants state the same results in DuckDB SQL over views named after
the tables; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.barrier import with_parsed
from tessera.functions.ip import ipv6_to_hex, is_ipv6_candidate
from tessera.operators.iplookup import locate_ipv6
from tessera.operators.tiles import add_distance, assign_tiles
# ENRICHED_SQL (the enriched log) is shared with the enrichment jobs and offered here beside
# the lookup queries that use the same located rows.
from tessera.plans.adlog_sql import ENRICHED_SQL, IPV6_CTE, LOG_FIELDS_CTE, quadkey_sql
from tessera.plans.enrichment import write_quarantine, write_validated_ranges
from tessera.plans.locate import locate, location_counts
from tessera.session import fresh_path, join_path
from tessera.sources.ad_log import delimited_scan
from tessera.sources.ranges import ip6_ranges_rejected, ip6_ranges_scan, ip_ranges_scan
from tessera.sources.tables import read_table, spread


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ad_log")


def valid_ip_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored IPv4 range table after validation (in bounds, no overlaps)."""
    return ip_ranges_scan(read_table(spark, base_dir, "ip_ranges"))


def range_rows(spark: SparkSession, base_dir: str) -> int:
    """Rows of the stored range table: an upper bound on the validated rows."""
    return read_table(spark, base_dir, "ip_ranges").count()


def _locate(spark: SparkSession, base_dir: str, payload, keep=("seq",)) -> DataFrame:
    return locate(_log(spark, base_dir), valid_ip_ranges(spark, base_dir), payload=payload, keep=keep,
                  range_rows=range_rows(spark, base_dir))


def delimited_scan_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed fields of every log line by position, short lines giving NULLs."""
    return delimited_scan(spread(_log(spark, base_dir)))


DELIMITED_SCAN_SQL = f"""WITH {LOG_FIELDS_CTE}
SELECT seq, received_at, n_fields::INT AS n_fields, event_time, request_id, log_type, ad_id, ip, device_id
FROM log_events"""


def ip_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every log row with the city-level attributes of the range holding its IPv4 address."""
    cols = ("country_code", "country_name", "region", "city", "postal_code", "latitude", "longitude",
            "metro_code", "area_code")
    return (_locate(spark, base_dir, payload=cols)
            .select("seq", "ip", "ip_num", *cols))


IP_CITY_SQL = f"""WITH {LOG_FIELDS_CTE}
SELECT seq, ip, ip_num, country_code, country_name, region, city, postal_code, latitude, longitude,
       metro_code, area_code
FROM located_all"""


def ip_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every log row with its country code and name, '--' and 'N/A' when not located."""
    located = _locate(spark, base_dir, payload=("country_code", "country_name"))
    return located.select("seq", F.coalesce("country_code", F.lit("--")).alias("country_code"),
                          F.coalesce("country_name", F.lit("N/A")).alias("country_name"))


IP_COUNTRY_SQL = f"""WITH {LOG_FIELDS_CTE}
SELECT seq, coalesce(country_code, '--') AS country_code, coalesce(country_name, 'N/A') AS country_name
FROM located_all"""

REGION_COUNTRIES = ("XA", "XB")


def ip_region(spark: SparkSession, base_dir: str, region_countries=REGION_COUNTRIES) -> DataFrame:
    """Every log row with country and, for the configured countries, state or province; '' otherwise."""
    located = _locate(spark, base_dir, payload=("country_code", "country_name", "region"))
    region = F.when(F.col("country_code").isin(list(region_countries)), F.col("region"))
    return located.select("seq", F.coalesce("country_code", F.lit("")).alias("country_code"),
                          F.coalesce("country_name", F.lit("")).alias("country_name"),
                          F.coalesce(region, F.lit("")).alias("region"))


IP_REGION_SQL = f"""WITH {LOG_FIELDS_CTE}
SELECT seq, coalesce(country_code, '') AS country_code, coalesce(country_name, '') AS country_name,
       coalesce(CASE WHEN country_code IN ('XA', 'XB') THEN region END, '') AS region
FROM located_all"""


def ip_org(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every log row with the network operator of its range (NULL when unknown or not located)."""
    return (_locate(spark, base_dir, payload=("org",))
            .select("seq", "org"))


IP_ORG_SQL = f"""WITH {LOG_FIELDS_CTE}
SELECT seq, org FROM located_all"""


def ip_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every log row with its range's connection class, 0 when not located."""
    return (_locate(spark, base_dir, payload=("class_id",))
            .select("seq", F.coalesce("class_id", F.lit(0)).alias("class_id")))


IP_CLASS_SQL = f"""WITH {LOG_FIELDS_CTE}
SELECT seq, coalesce(class_id, 0)::INT AS class_id FROM located_all"""


def ip_prefix_len(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every log row with the prefix length of its matched network, NULL when not located."""
    return (_locate(spark, base_dir, payload=("prefix_len",))
            .select("seq", "prefix_len"))


IP_PREFIX_LEN_SQL = f"""WITH {LOG_FIELDS_CTE}
SELECT seq, prefix_len FROM located_all"""


def ip_quadkey(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every log row with the level-15 quadkey of its located position, NULL when not located."""
    located = _locate(spark, base_dir, payload=("latitude", "longitude"))
    return assign_tiles(located, 15).select("seq", "quadkey")


IP_QUADKEY_SQL = f"""WITH {LOG_FIELDS_CTE}
SELECT seq, {quadkey_sql('latitude', 'longitude')} AS quadkey FROM located_all"""


def enrichment_counters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Located and unlocated row counts of the log."""
    return location_counts(_log(spark, base_dir), valid_ip_ranges(spark, base_dir), range_rows(spark, base_dir))


ENRICHMENT_COUNTERS_SQL = f"""WITH {LOG_FIELDS_CTE}
SELECT count(*) FILTER (WHERE matched)::BIGINT AS located, count(*) FILTER (WHERE NOT matched)::BIGINT AS unlocated
FROM located_all"""


def ad_log_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the unlocatable records to their own table and return it."""
    return write_quarantine(spark, join_path(base_dir, "ad_log.parquet"), join_path(base_dir, "ip_ranges.parquet"),
                            fresh_path(spark, "ad_log_quarantine"))


AD_LOG_QUARANTINE_SQL = f"""WITH {LOG_FIELDS_CTE}
SELECT seq,
       CASE WHEN n_fields < 14 THEN 'short'
            WHEN ip LIKE '%:%' AND NOT regexp_matches(ip, '^(?i:::ffff:)') THEN 'ipv6'
            WHEN ip_num IS NULL THEN 'invalid_address'
            ELSE 'no_range' END AS reason,
       line
FROM located_all WHERE NOT matched"""


def ip_ranges_scan_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the validated range table and the rejected rows, return the former."""
    out = fresh_path(spark, "ip_ranges_scan")
    return write_validated_ranges(spark, join_path(base_dir, "ip_ranges.parquet"), join_path(out, "valid"),
                                  join_path(out, "rejected"))


IP_RANGES_SCAN_SQL = """
SELECT r.* FROM ip_ranges r
WHERE r.start_ip >= 0 AND r.start_ip <= r.end_ip AND r.end_ip <= 4294967295
  AND NOT EXISTS (SELECT 1 FROM ip_ranges o
                  WHERE o.start_ip >= 0 AND o.start_ip <= o.end_ip AND o.end_ip <= 4294967295
                    AND (o.start_ip, o.end_ip) IS DISTINCT FROM (r.start_ip, r.end_ip)
                    AND o.start_ip <= r.end_ip AND r.start_ip <= o.end_ip)"""


def ip6_ranges_scan_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the rejected IPv6 ranges with reasons, return the valid ones."""
    ranges = read_table(spark, base_dir, "ip6_ranges")
    ip6_ranges_rejected(ranges).write.mode("errorifexists").parquet(fresh_path(spark, "ip6_ranges_rejected"))
    return ip6_ranges_scan(ranges)


IP6_RANGES_SCAN_SQL = """
SELECT r.* FROM ip6_ranges r
WHERE regexp_full_match(r.start_hex, '[0-9a-f]{32}') AND regexp_full_match(r.end_hex, '[0-9a-f]{32}')
  AND r.start_hex <= r.end_hex
  AND NOT EXISTS (SELECT 1 FROM ip6_ranges o
                  WHERE regexp_full_match(o.start_hex, '[0-9a-f]{32}') AND regexp_full_match(o.end_hex, '[0-9a-f]{32}')
                    AND o.start_hex <= o.end_hex
                    AND (o.start_hex, o.end_hex) IS DISTINCT FROM (r.start_hex, r.end_hex)
                    AND o.start_hex <= r.end_hex AND r.start_hex <= o.end_hex)"""


def _ipv6_rows(log: DataFrame) -> DataFrame:
    """seq and ip_hex of every log row whose address is written as IPv6."""
    scanned = delimited_scan(spread(log))
    return with_parsed(scanned.where(is_ipv6_candidate(F.col("ip"))), ["seq"], {"ip_hex": ipv6_to_hex(F.col("ip"))})


def ip6_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every IPv6-written log row with its 32-digit address and country ('--'/'N/A' on a miss)."""
    located = locate_ipv6(_ipv6_rows(_log(spark, base_dir)), ip6_ranges_scan(read_table(spark, base_dir, "ip6_ranges")))
    return located.select("seq", "ip_hex", F.coalesce("country_code", F.lit("--")).alias("country_code"),
                          F.coalesce("country_name", F.lit("N/A")).alias("country_name"))


IP6_COUNTRY_SQL = f"""WITH {IPV6_CTE}
SELECT v.seq, v.ip_hex, coalesce(r.country_code, '--') AS country_code, coalesce(r.country_name, 'N/A') AS country_name
FROM v6_hex v LEFT JOIN ip6_ranges r ON v.ip_hex BETWEEN r.start_hex AND r.end_hex"""


IP6_CITY_COLUMNS = ("country_code", "country_name", "region", "city", "postal_code", "latitude", "longitude",
                    "metro_code", "area_code")


def ip6_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every IPv6-written log row with the city-level attributes of its range,
    NULL on a miss. Unusable ranges are written aside with their reason."""
    ranges = read_table(spark, base_dir, "ip6_city_ranges")
    ip6_ranges_rejected(ranges).write.mode("errorifexists").parquet(fresh_path(spark, "ip6_city_ranges_rejected"))
    return (locate_ipv6(_ipv6_rows(_log(spark, base_dir)), ip6_ranges_scan(ranges), IP6_CITY_COLUMNS)
            .select("seq", "ip_hex", *IP6_CITY_COLUMNS))


IP6_CITY_SQL = f"""WITH {IPV6_CTE}
SELECT v.seq, v.ip_hex, {', '.join('r.' + c for c in IP6_CITY_COLUMNS)}
FROM v6_hex v LEFT JOIN ip6_city_ranges r ON v.ip_hex BETWEEN r.start_hex AND r.end_hex"""


def assign_tiles_query(spark: SparkSession, base_dir: str, level: int = 15) -> DataFrame:
    """Pixel, tile and quadkey of every stored range's position."""
    ranges = read_table(spark, base_dir, "ip_ranges")
    return assign_tiles(ranges, level).select("start_ip", "pixel_x", "pixel_y", "tile_x", "tile_y", "quadkey")


def _tile_sql(level: int = 15) -> str:
    size = 256 * 2 ** level
    x = "((least(greatest(longitude::DOUBLE, -180.0), 180.0) + 180.0) / 360.0)"
    s = "sin(least(greatest(latitude::DOUBLE, -85.05112878), 85.05112878) * pi() / 180.0)"
    y = f"(0.5 - ln((1.0 + {s}) / (1.0 - {s})) / (4.0 * pi()))"
    ok = "latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)"
    px = f"CASE WHEN {ok} THEN floor(least(greatest({x} * {size}.0 + 0.5, 0.0), {size - 1}.0))::BIGINT END"
    py = f"CASE WHEN {ok} THEN floor(least(greatest({y} * {size}.0 + 0.5, 0.0), {size - 1}.0))::BIGINT END"
    return f"""
SELECT start_ip, {px} AS pixel_x, {py} AS pixel_y, ({px}) // 256 AS tile_x, ({py}) // 256 AS tile_y,
       {quadkey_sql('latitude', 'longitude', level)} AS quadkey
FROM ip_ranges"""


ASSIGN_TILES_SQL = _tile_sql(15)


def geo_distance_query(spark: SparkSession, base_dir: str, lat0: float = 0.0, lon0: float = 0.0) -> DataFrame:
    """Great-circle distance from every stored range's position to a point."""
    ranges = read_table(spark, base_dir, "ip_ranges")
    return add_distance(ranges, lat0, lon0).select("start_ip", "distance_km")


GEO_DISTANCE_SQL = """
SELECT start_ip,
       2 * 6378.2 * atan2(sqrt(h), sqrt(1 - h)) AS distance_km
FROM (SELECT start_ip,
             least(greatest(pow(sin((radians(0.0) - radians(latitude::DOUBLE)) / 2), 2)
                 + cos(radians(latitude::DOUBLE)) * cos(radians(0.0))
                   * pow(sin((radians(0.0) - radians(longitude::DOUBLE)) / 2), 2), 0.0), 1.0) AS h
      FROM ip_ranges)"""
