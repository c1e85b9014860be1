"""Expected-result SQL (DuckDB dialect) for the ad-log jobs, over views named after
the input tables. It is written the plain way - BETWEEN range joins,
``starts_with`` prefix matches, ``count(DISTINCT ...) FILTER`` and per-bit
quadkey digits - so that it checks the Spark plans independently.
"""

# Fields of every ad-log row: comma split with trailing empty fields dropped.
LOG_FIELDS_CTE = r"""
log_fields AS (
  SELECT seq, received_at, source_file, line,
         CASE WHEN regexp_full_match(line, ',+') THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f
  FROM ad_log),
log_events AS (
  SELECT seq, received_at, source_file, line, len(f) AS n_fields, f[1] AS event_time,
         f[2] AS request_id, f[4] AS log_type, f[5] AS ad_id, f[14] AS ip, f[16] AS device_id
  FROM log_fields),
log_addr AS (
  SELECT *,
         CASE WHEN regexp_full_match(ip, '(?i:::ffff:)?[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
              THEN string_split(regexp_replace(ip, '^(?i:::ffff:)', ''), '.') END AS o
  FROM log_events),
log_ip AS (
  SELECT * EXCLUDE (o),
         CASE WHEN o[1]::BIGINT <= 255 AND o[2]::BIGINT <= 255 AND o[3]::BIGINT <= 255 AND o[4]::BIGINT <= 255
              THEN o[1]::BIGINT * 16777216 + o[2]::BIGINT * 65536 + o[3]::BIGINT * 256 + o[4]::BIGINT END AS ip_num
  FROM log_addr),
located_all AS (
  SELECT l.*, r.start_ip IS NOT NULL AS matched, r.prefix_len, r.country_code, r.country_name, r.region,
         r.city, r.postal_code, r.latitude, r.longitude, r.metro_code, r.area_code, r.org, r.class_id
  FROM log_ip l LEFT JOIN ip_ranges r ON l.ip_num BETWEEN r.start_ip AND r.end_ip)
"""

# Rows whose address is written as IPv6, with its 32 hex digits.
IPV6_CTE = f"""{LOG_FIELDS_CTE},
v6 AS (
  SELECT seq, ip, lower(ip) AS t FROM log_events
  WHERE ip LIKE '%:%' AND NOT regexp_matches(ip, '^(?i:::ffff:)')),
v6_parts AS (
  SELECT seq, t,
         CASE WHEN regexp_full_match(t, '([0-9a-f]{{1,4}}:){{7}}[0-9a-f]{{1,4}}') THEN string_split(t, ':')
              WHEN regexp_full_match(t, '(([0-9a-f]{{1,4}}:)*[0-9a-f]{{1,4}})?::(([0-9a-f]{{1,4}}:)*[0-9a-f]{{1,4}})?')
              THEN (SELECT CASE WHEN len(l) + len(r) <= 7
                                THEN l || list_transform(range(8 - len(l) - len(r)), lambda z: '0') || r END
                    FROM (SELECT CASE WHEN split_part(t, '::', 1) = '' THEN []::VARCHAR[]
                                      ELSE string_split(split_part(t, '::', 1), ':') END AS l,
                                 CASE WHEN split_part(t, '::', 2) = '' THEN []::VARCHAR[]
                                      ELSE string_split(split_part(t, '::', 2), ':') END AS r))
         END AS g
  FROM v6),
v6_hex AS (
  SELECT seq, CASE WHEN g IS NOT NULL THEN array_to_string(list_transform(g, lambda x: lpad(x, 4, '0')), '') END AS ip_hex
  FROM v6_parts)"""


def quadkey_sql(lat: str, lon: str, level: int = 15) -> str:
    """Quadkey of a point, one digit per bit from the highest."""
    size = 256 * 2 ** level
    x = f"((least(greatest({lon}::DOUBLE, -180.0), 180.0) + 180.0) / 360.0)"
    s = f"sin(least(greatest({lat}::DOUBLE, -85.05112878), 85.05112878) * pi() / 180.0)"
    y = f"(0.5 - ln((1.0 + {s}) / (1.0 - {s})) / (4.0 * pi()))"
    px = f"floor(least(greatest({x} * {size}.0 + 0.5, 0.0), {size - 1}.0))::BIGINT"
    py = f"floor(least(greatest({y} * {size}.0 + 0.5, 0.0), {size - 1}.0))::BIGINT"
    tx = f"({px} // 256)"
    ty = f"({py} // 256)"
    digits = f"[(({tx} >> ({level - 1} - i)) & 1) + 2 * (({ty} >> ({level - 1} - i)) & 1) for i in range(0, {level})]"
    return (f"CASE WHEN {lat} IS NULL OR {lon} IS NULL OR isnan({lat}::DOUBLE) OR isnan({lon}::DOUBLE) "
            f"THEN NULL ELSE array_to_string({digits}, '') END")


LOCATED_CTE = LOG_FIELDS_CTE + f""",
located AS (
  SELECT *, {quadkey_sql('latitude', 'longitude')} AS quadkey FROM located_all WHERE matched),
valid_tiles AS (
  SELECT region, tier, quadkey FROM region_tiles WHERE regexp_full_match(quadkey, '[0-3]+') AND region IS NOT NULL),
contributions AS (
  SELECT e.seq, e.ad_id, e.log_type, e.device_id, t.region, t.quadkey AS tile_quadkey
  FROM located e JOIN valid_tiles t ON starts_with(e.quadkey, t.quadkey))
"""


def counts_sql(source: str, keys: str) -> str:
    """Impressions, viewers, clicks and clickers per keys over a relation."""
    return f"""
SELECT {keys},
       count(*) FILTER (WHERE log_type IS NOT DISTINCT FROM '1')::BIGINT AS impressions,
       count(DISTINCT device_id) FILTER (WHERE log_type IS NOT DISTINCT FROM '1' AND device_id <> '')::BIGINT AS viewers,
       count(*) FILTER (WHERE log_type IS DISTINCT FROM '1')::BIGINT AS clicks,
       count(DISTINCT device_id) FILTER (WHERE log_type IS DISTINCT FROM '1' AND device_id <> '')::BIGINT AS clickers
FROM {source} GROUP BY {keys}"""

# The enriched log: located rows with the five appended columns.
ENRICHED_SQL = f"""WITH {LOG_FIELDS_CTE}
SELECT seq, line, country_name, city, latitude, longitude, {quadkey_sql('latitude', 'longitude')} AS quadkey
FROM located_all WHERE matched"""
