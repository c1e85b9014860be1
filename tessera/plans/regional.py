"""Regional, country, daily and tile reports over the ad log.

The regional report is one lazy plan: split the raw line, locate the address
in the validated range table, tile the position at level 15, match every
region tile whose quadkey is a prefix of the event's, and count impressions,
viewers, clicks and clickers per (ad, region).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tessera.functions.geo import quadkey
from tessera.operators.dedup import first_delivery
from tessera.operators.regions import region_prefix_join
from tessera.operators.reports import (activity_counts, activity_counts_approx, has_device, is_impression,
                                       late_arrival_report, region_activity_counts, tile_event_counts, top_regions_per_ad)
from tessera.operators.tiles import minimal_cover
from tessera.operators.travel import device_travel_distance
from tessera.plans.adlog_sql import LOCATED_CTE, LOG_FIELDS_CTE, counts_sql
from tessera.plans.enrichment import (enriched_with_day, read_enriched_by_day, run_enrichment,
                                      write_enriched_by_day)
from tessera.plans.locate import LOCATED, enriched, locate, located_events, with_tiles
from tessera.session import fresh_path, join_path
from tessera.sources.ad_log import delimited_scan, events, project_enriched_events
from tessera.sources.ranges import ip_ranges_scan
from tessera.sources.tables import read_log, read_parquet, read_table, spread
from tessera.sources.text import read_lines
from tessera.sources.tiles import ALL_REGIONS, filter_regions, region_tiles_rejected, region_tiles_scan

REPORT_COLUMNS = ("ad_id", "region", "impressions", "viewers", "clicks", "clickers")


def _template(tiles: DataFrame, regions: Sequence[str] | str, once_per_region: bool = False) -> DataFrame:
    template = filter_regions(region_tiles_scan(tiles), regions)
    return minimal_cover(template) if once_per_region else template


def placed_events(log: DataFrame, valid_ranges: DataFrame, observation: Observation | None = None,
                  range_rows: int | None = None) -> DataFrame:
    """event_time, log_type, ad_id, device_id and quadkey of every located event."""
    # Each range gets its tile once, not every event.
    located = locate(log, with_tiles(valid_ranges), payload=("quadkey",), keep=("seq",), range_rows=range_rows)
    if observation is not None:
        located = located.observe(observation, F.count_if(F.col(LOCATED)).alias("located"),
                                  F.count_if(~F.col(LOCATED)).alias("unlocated"))
    return located.where(F.col(LOCATED)).select("event_time", "log_type", "ad_id", "device_id", "quadkey")


def region_contributions(log: DataFrame, valid_ranges: DataFrame, tiles: DataFrame, regions: Sequence[str] | str = ALL_REGIONS,
                         once_per_region: bool = False, observation: Observation | None = None,
                         range_rows: int | None = None, by: str = "region") -> DataFrame:
    """event_time, log_type, ad_id, device_id and ``by`` of every (event, tile
    row) pair whose tile contains the event; see :func:`region_report`."""
    events = placed_events(log, valid_ranges, observation, range_rows)
    return (region_prefix_join(events, _template(tiles, regions, once_per_region), attribute=by)
            .select("event_time", "log_type", "ad_id", "device_id", by))


def region_report(log: DataFrame, valid_ranges: DataFrame, tiles: DataFrame,
                  regions: Sequence[str] | str = ALL_REGIONS, once_per_region: bool = False,
                  observation: Observation | None = None, range_rows: int | None = None,
                  by: str = "region") -> DataFrame:
    """Impressions, viewers, clicks and clickers per (ad, region), or per ad and
    another column ``by`` of the tile rows.

    Every (event, tile row) pair whose tile contains the event contributes, so
    nested and repeated tiles count an event several times. With
    ``once_per_region`` the template is first reduced to its minimal cover, in
    which at most one tile per region contains any event.
    """
    events = placed_events(log, valid_ranges, observation, range_rows)
    return (region_activity_counts(events, _template(tiles, regions, once_per_region), by)
            .select("ad_id", by, *REPORT_COLUMNS[2:]))


def run_region_report(spark: SparkSession, log_path: str, ranges_path: str, tiles_path: str,
                      regions: Sequence[str] | str = ALL_REGIONS, rejected_tiles_path: str | None = None,
                      enriched_path: str | None = None, log_format: str = "parquet") -> tuple[DataFrame, Observation]:
    """Regional report from stored inputs.

    Malformed tiles are written to ``rejected_tiles_path`` when given; the
    enriched records are written to ``enriched_path`` for reuse when given.
    Returns the report (lazy) and an observation that holds the located and
    unlocated counts once the report has been computed.
    """
    log = read_log(spark, log_path, log_format)
    tiles = read_parquet(spark, tiles_path)
    ranges = read_parquet(spark, ranges_path)
    valid = ip_ranges_scan(ranges)
    if rejected_tiles_path:
        region_tiles_rejected(tiles).write.mode("errorifexists").parquet(rejected_tiles_path)
    if enriched_path:
        enriched(log, valid).write.mode("errorifexists").parquet(enriched_path)
    obs = Observation("region_report")
    return region_report(log, valid, tiles, regions, observation=obs, range_rows=ranges.count()), obs


def _inputs(spark: SparkSession, base_dir: str):
    return (read_table(spark, base_dir, "ad_log"),
            ip_ranges_scan(read_table(spark, base_dir, "ip_ranges")),
            read_table(spark, base_dir, "region_tiles"))


def _range_rows(spark: SparkSession, base_dir: str) -> int:
    return read_table(spark, base_dir, "ip_ranges").count()


def ad_region_report_job(spark: SparkSession, base_dir: str, regions=ALL_REGIONS) -> DataFrame:
    """Impressions, viewers, clicks and clickers per ad and region over every
    located row. Malformed tiles are written aside, and located and unlocated
    rows are counted in the same pass."""
    report, _ = run_region_report(spark, *[join_path(base_dir, f"{t}.parquet") for t in ("ad_log", "ip_ranges", "region_tiles")],
                                  regions, rejected_tiles_path=fresh_path(spark, "rejected_tiles"))
    return report


AD_REGION_REPORT_SQL = f"WITH {LOCATED_CTE}" + counts_sql("contributions", "ad_id, region")


def ad_region_report_once(spark: SparkSession, base_dir: str, regions=ALL_REGIONS) -> DataFrame:
    """The regional report with each event counted at most once per region."""
    log, valid, tiles = _inputs(spark, base_dir)
    return region_report(log, valid, tiles, regions, once_per_region=True, range_rows=_range_rows(spark, base_dir))


AD_REGION_REPORT_ONCE_SQL = (f"WITH {LOCATED_CTE}, once AS (SELECT DISTINCT e.rn, e.ad_id, e.log_type, "
                             "e.device_id, t.region FROM "
                             "(SELECT *, row_number() OVER () AS rn FROM located) e "
                             "JOIN valid_tiles t ON starts_with(e.quadkey, t.quadkey))"
                             + counts_sql("once", "ad_id, region"))


def region_report_by_tier(spark: SparkSession, base_dir: str) -> DataFrame:
    """The regional report per tier of region (province, city, district); a
    device seen in several regions of a tier counts once."""
    log, valid, tiles = _inputs(spark, base_dir)
    return region_report(log, valid, tiles, range_rows=_range_rows(spark, base_dir), by="tier")


REGION_REPORT_BY_TIER_SQL = f"""WITH {LOCATED_CTE}, by_tier AS (
  SELECT e.ad_id, e.log_type, e.device_id, t.tier FROM located e JOIN valid_tiles t ON starts_with(e.quadkey, t.quadkey))
""" + counts_sql("by_tier", "ad_id, tier")


def ad_log_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the deduplicated log as a table and return it."""
    out = fresh_path(spark, "ad_log_dedup")
    first_delivery(read_table(spark, base_dir, "ad_log")).write.mode("errorifexists").parquet(out)
    return read_parquet(spark, out)


AD_LOG_DEDUP_SQL = """
SELECT seq, received_at, source_file, line FROM (
  SELECT *, row_number() OVER (PARTITION BY line ORDER BY seq) AS rn FROM ad_log) WHERE rn = 1"""


def ad_region_report_dedup(spark: SparkSession, base_dir: str, regions=ALL_REGIONS) -> DataFrame:
    """The regional report over first deliveries only."""
    log, valid, tiles = _inputs(spark, base_dir)
    return region_report(first_delivery(log), valid, tiles, regions, range_rows=_range_rows(spark, base_dir))


AD_REGION_REPORT_DEDUP_SQL = (
    "WITH " + LOCATED_CTE.replace("FROM ad_log)", "FROM (" + AD_LOG_DEDUP_SQL + "))", 1)
    + counts_sql("contributions", "ad_id, region"))


def ad_country_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Impressions, viewers, clicks and clickers per ad and located country."""
    log, valid, _ = _inputs(spark, base_dir)
    located = locate(log, valid, payload=("country_name",), range_rows=_range_rows(spark, base_dir)).where(
        F.col(LOCATED))
    return activity_counts(located, ["ad_id", "country_name"]).select(
        "ad_id", "country_name", "impressions", "viewers", "clicks", "clickers")


AD_COUNTRY_REPORT_SQL = (f"WITH {LOG_FIELDS_CTE}, located AS (SELECT * FROM located_all WHERE matched)"
                         + counts_sql("located", "ad_id, country_name"))


def ad_daily_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Impressions, viewers, clicks and clickers per ad and event day, located or not."""
    ev = (events(spread(read_table(spark, base_dir, "ad_log")), keep=())
          .where(F.col("n_fields") >= 5)
          .withColumn("day", F.substring("event_time", 1, 10)))
    return activity_counts(ev, ["ad_id", "day"]).select(
        "ad_id", "day", "impressions", "viewers", "clicks", "clickers")


AD_DAILY_REPORT_SQL = (f"WITH {LOG_FIELDS_CTE}, daily AS (SELECT *, substr(event_time, 1, 10) AS day "
                       "FROM log_events WHERE n_fields >= 5)" + counts_sql("daily", "ad_id, day"))


def top_regions_per_ad_query(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """For each ad, the k regions with the most impressions."""
    return top_regions_per_ad(ad_region_report_job(spark, base_dir), k)


TOP_REGIONS_PER_AD_SQL = f"""
SELECT ad_id, rank::INT AS rank, region, impressions, clicks FROM (
  SELECT *, row_number() OVER (PARTITION BY ad_id ORDER BY impressions DESC, clicks DESC, region ASC) AS rank
  FROM ({AD_REGION_REPORT_SQL})) WHERE rank <= 3"""


def tile_event_counts_query(spark: SparkSession, base_dir: str, level: int = 10) -> DataFrame:
    """Events, impressions and distinct devices per coarser map tile."""
    log, valid, _ = _inputs(spark, base_dir)
    return tile_event_counts(located_events(log, valid, keep=("seq",), range_rows=_range_rows(spark, base_dir)),
                             level)


TILE_EVENT_COUNTS_SQL = f"""WITH {LOCATED_CTE}
SELECT substr(quadkey, 1, 10) AS tile, count(*)::BIGINT AS events,
       count(*) FILTER (WHERE log_type IS NOT DISTINCT FROM '1')::BIGINT AS impressions,
       count(DISTINCT device_id) FILTER (WHERE device_id <> '')::BIGINT AS devices
FROM located GROUP BY 1"""


def region_tiles_scan_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write malformed tiles aside with their reason, return the valid tiles."""
    tiles = read_table(spark, base_dir, "region_tiles")
    region_tiles_rejected(tiles).write.mode("errorifexists").parquet(fresh_path(spark, "region_tiles_rejected"))
    return region_tiles_scan(tiles).select("region", "tier", "quadkey")


REGION_TILES_SCAN_SQL = """
SELECT region, tier, quadkey FROM region_tiles
WHERE regexp_full_match(quadkey, '[0-3]+') AND region IS NOT NULL"""

DEFAULT_REGION_LIST = ("Harbor North", "Saltmoor")


def filter_regions_query(spark: SparkSession, base_dir: str, regions=DEFAULT_REGION_LIST) -> DataFrame:
    """Valid tiles of the listed regions."""
    tiles = region_tiles_scan(read_table(spark, base_dir, "region_tiles")).select("region", "tier", "quadkey")
    return filter_regions(tiles, regions)


FILTER_REGIONS_SQL = REGION_TILES_SCAN_SQL + " AND region IN ('Harbor North', 'Saltmoor')"


def region_prefix_join_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every located event paired with every tile row containing it."""
    log, valid, tiles = _inputs(spark, base_dir)
    located = located_events(log, valid, keep=("seq",), range_rows=_range_rows(spark, base_dir)).select(
        "seq", F.col("quadkey").alias("event_quadkey"))
    return region_prefix_join(located, region_tiles_scan(tiles), quadkey="event_quadkey").select(
        "seq", "event_quadkey", "region", "tile_quadkey")


REGION_PREFIX_JOIN_SQL = f"""WITH {LOCATED_CTE}
SELECT e.seq, e.quadkey AS event_quadkey, t.region, t.quadkey AS tile_quadkey
FROM located e JOIN valid_tiles t ON starts_with(e.quadkey, t.quadkey)"""


def region_tile_minimal_cover(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each region's template reduced to its minimal tile cover."""
    tiles = region_tiles_scan(read_table(spark, base_dir, "region_tiles"))
    return minimal_cover(tiles).select("region", "quadkey", "level", "area15")


REGION_TILE_MINIMAL_COVER_SQL = """
WITH t AS (SELECT DISTINCT region, quadkey FROM region_tiles
           WHERE regexp_full_match(quadkey, '[0-3]+') AND region IS NOT NULL)
SELECT region, quadkey, length(quadkey)::INT AS level,
       CASE WHEN length(quadkey) <= 15 THEN (4::BIGINT ** (15 - length(quadkey)))::BIGINT ELSE 0 END AS area15
FROM t WHERE NOT EXISTS (SELECT 1 FROM t p WHERE p.region = t.region AND length(p.quadkey) < length(t.quadkey)
                         AND starts_with(t.quadkey, p.quadkey))"""


def device_travel_distance_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per device, located events and distance travelled between consecutive ones."""
    log, valid, _ = _inputs(spark, base_dir)
    located = located_events(log, valid, keep=("seq",), range_rows=_range_rows(spark, base_dir)).where(
        has_device(F.col("device_id")))
    return device_travel_distance(located).select("device_id", "n_events", "distance_km")


DEVICE_TRAVEL_DISTANCE_SQL = f"""WITH {LOG_FIELDS_CTE},
pts AS (SELECT DISTINCT seq, device_id, event_time, latitude::DOUBLE AS lat, longitude::DOUBLE AS lon
        FROM located_all WHERE matched AND device_id <> ''),
legs AS (SELECT device_id, lat, lon,
                lag(lat) OVER w AS plat, lag(lon) OVER w AS plon
         FROM pts WINDOW w AS (PARTITION BY device_id ORDER BY event_time, seq)),
d AS (SELECT device_id,
             CASE WHEN plat IS NULL THEN NULL ELSE
               least(greatest(pow(sin((radians(lat) - radians(plat)) / 2), 2)
                 + cos(radians(plat)) * cos(radians(lat)) * pow(sin((radians(lon) - radians(plon)) / 2), 2), 0.0), 1.0)
             END AS h
      FROM legs)
SELECT device_id, count(*)::BIGINT AS n_events,
       coalesce(sum(2 * 6378.2 * atan2(sqrt(h), sqrt(1 - h))), 0.0) AS distance_km
FROM d GROUP BY device_id"""


def ad_region_reach_approx(spark: SparkSession, base_dir: str, regions=ALL_REGIONS) -> DataFrame:
    """The regional report with sketch estimates of viewers and clickers."""
    log, valid, tiles = _inputs(spark, base_dir)
    template = filter_regions(region_tiles_scan(tiles), regions)
    tiled = (locate(log, valid, payload=("latitude", "longitude"), range_rows=_range_rows(spark, base_dir))
             .where(F.col(LOCATED))
             .withColumn("quadkey", quadkey(F.col("latitude"), F.col("longitude"), 15)))
    contributions = region_prefix_join(tiled, template)
    return activity_counts_approx(contributions, ["ad_id", "region"]).select(
        "ad_id", "region", "impressions", "viewers_est", "clicks", "clickers_est")


def late_arrival_report_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per event day: rows, late rows and the largest delay."""
    return late_arrival_report(delimited_scan(spread(read_table(spark, base_dir, "ad_log")))).select(
        "day", "rows", "late_rows", "max_delay_s")


LATE_ARRIVAL_REPORT_SQL = f"""WITH {LOG_FIELDS_CTE},
t AS (SELECT substr(event_time, 1, 10) AS day,
             floor((epoch_us(received_at) - epoch_us(strptime(event_time, '%Y-%m-%d %H:%M:%S')::TIMESTAMP)) / 1000000)::BIGINT AS delay
      FROM log_events
      WHERE regexp_full_match(event_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
        AND try_strptime(event_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
SELECT day, count(*)::BIGINT AS rows, count(*) FILTER (WHERE delay > 3600)::BIGINT AS late_rows,
       max(delay)::BIGINT AS max_delay_s
FROM t GROUP BY day"""


def region_report_from_enriched(enriched: DataFrame, tiles: DataFrame,
                                regions: Sequence[str] | str = ALL_REGIONS) -> DataFrame:
    """The regional report from stored enriched records (line plus quadkey),
    without locating the addresses again."""
    template = filter_regions(region_tiles_scan(tiles), regions)
    ev = events(enriched, keep=("quadkey",)).select("log_type", "ad_id", "device_id", "quadkey")
    return region_activity_counts(ev, template).select(*REPORT_COLUMNS)


def ad_region_report_from_table(spark: SparkSession, base_dir: str, regions=ALL_REGIONS) -> DataFrame:
    """Store the enriched log partitioned by event day, then report from the stored table."""
    log, valid, tiles = _inputs(spark, base_dir)
    table = fresh_path(spark, "enriched_by_day")
    write_enriched_by_day(enriched_with_day(log, valid, range_rows=_range_rows(spark, base_dir)), table)
    return region_report_from_enriched(read_enriched_by_day(spark, table), tiles, regions)


def ad_hourly_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Impressions and clicks per ad and event hour over every row with at
    least five fields; the batch result that the streaming hourly counts
    converge to."""
    ev = (events(spread(read_table(spark, base_dir, "ad_log")), keep=())
          .where(F.col("n_fields") >= 5)
          .withColumn("hour", F.substring("event_time", 1, 13)))
    imp = is_impression(F.col("log_type"))
    return ev.groupBy("ad_id", "hour").agg(F.count_if(imp).alias("impressions"), F.count_if(~imp).alias("clicks"))


AD_HOURLY_REPORT_SQL = f"""WITH {LOG_FIELDS_CTE}
SELECT ad_id, substr(event_time, 1, 13) AS hour,
       count(*) FILTER (WHERE log_type IS NOT DISTINCT FROM '1')::BIGINT AS impressions,
       count(*) FILTER (WHERE log_type IS DISTINCT FROM '1')::BIGINT AS clicks
FROM log_events WHERE n_fields >= 5 GROUP BY 1, 2"""


def region_report_from_text(enriched_lines: DataFrame, tiles: DataFrame,
                            regions: Sequence[str] | str = ALL_REGIONS) -> DataFrame:
    """The regional report from enriched text lines written by the enrichment job."""
    template = filter_regions(region_tiles_scan(tiles), regions)
    ev = project_enriched_events(spread(enriched_lines))
    return region_activity_counts(ev, template).select(*REPORT_COLUMNS)


def ad_region_report_from_text(spark: SparkSession, base_dir: str, regions=ALL_REGIONS) -> DataFrame:
    """Run the enrichment job to text, read the text back as lines, and report from it."""
    out = fresh_path(spark, "enriched_text")
    run_enrichment(spark, join_path(base_dir, "ad_log.parquet"), join_path(base_dir, "ip_ranges.parquet"), out)
    return region_report_from_text(read_lines(spark, out), read_table(spark, base_dir, "region_tiles"), regions)
