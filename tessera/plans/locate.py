"""Locating raw ad-log rows by IPv4 address and tiling them.

This is the shared front half of the enrichment job and of every regional,
country and tile report: split the raw line, parse field 13 as IPv4, left-join
the validated range table on the address's /16 block. All addresses of a range
share its position, so tiles are computed once per range, before the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.geo import quadkey
from tessera.functions.ip import is_ipv4_text, is_ipv6_candidate
from tessera.operators.iplookup import IPV4_PAYLOAD, locate_ipv4
from tessera.sources.ad_log import IP, events
from tessera.sources.tables import spread

LOCATED = "_matched"
ENRICH_PAYLOAD = ("country_name", "city", "latitude", "longitude")
ENRICHED_COLUMNS = ("seq", "line", "country_name", "city", "latitude", "longitude", "quadkey")


def locate(log: DataFrame, valid_ranges: DataFrame, payload: Sequence[str] = IPV4_PAYLOAD,
           keep: Sequence[str] = ("seq",), range_rows: int | None = None) -> DataFrame:
    """Every log row with its parsed fields, ``ip_num``, the matched range's
    ``payload`` (NULL on a miss) and the boolean ``_matched``.

    ``range_rows`` bounds the rows of ``valid_ranges`` (the raw table's row
    count does); without it the validated table is counted.
    """
    ev = events(spread(log), keep=tuple(keep), ip_number=True)
    return locate_ipv4(ev, valid_ranges, payload, matched=LOCATED, range_rows=range_rows)


def with_tiles(ranges: DataFrame, level: int = 15) -> DataFrame:
    """``ranges`` with the quadkey of each one's position."""
    return ranges.withColumn("quadkey", quadkey(F.col("latitude"), F.col("longitude"), level))


def located_events(log: DataFrame, valid_ranges: DataFrame, level: int = 15,
                   keep: Sequence[str] = ("seq",), payload: Sequence[str] = ENRICH_PAYLOAD,
                   range_rows: int | None = None) -> DataFrame:
    """Rows that matched a range, with the level-``level`` quadkey of its position."""
    return locate(log, with_tiles(valid_ranges, level), (*payload, "quadkey"), keep, range_rows).where(F.col(LOCATED))


def enriched(log: DataFrame, valid_ranges: DataFrame, level: int = 15, range_rows: int | None = None) -> DataFrame:
    """The enriched log: seq, line and the five appended columns."""
    return located_events(log, valid_ranges, level, keep=("seq", "line"),
                          range_rows=range_rows).select(*ENRICHED_COLUMNS)


def unlocated_reason(n_fields, ip, matched):
    """Why a row was not located: 'short', 'ipv6', 'invalid_address' or 'no_range'."""
    return (F.when(n_fields < IP + 1, F.lit("short"))
            .when(is_ipv6_candidate(ip), F.lit("ipv6"))
            .when(~is_ipv4_text(ip) | F.col("ip_num").isNull(), F.lit("invalid_address"))
            .when(~matched, F.lit("no_range")))


def quarantine(log: DataFrame, valid_ranges: DataFrame, range_rows: int | None = None) -> DataFrame:
    """Every row that cannot be located: seq, reason and the raw line."""
    located = locate(log, valid_ranges, payload=(), keep=("seq", "line"), range_rows=range_rows)
    return (located.where(~F.col(LOCATED))
            .select("seq", unlocated_reason(F.col("n_fields"), F.col("ip"), F.col(LOCATED)).alias("reason"),
                    "line"))


def location_counts(log: DataFrame, valid_ranges: DataFrame, range_rows: int | None = None) -> DataFrame:
    """One row: located and unlocated row counts."""
    return (locate(log, valid_ranges, payload=(), range_rows=range_rows)
            .agg(F.count_if(F.col(LOCATED)).alias("located"),
                 F.count_if(~F.col(LOCATED)).alias("unlocated")))
