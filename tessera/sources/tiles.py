"""Region templates: named bags of map tiles of mixed levels.

A tile is valid when its quadkey is non-empty and holds only the digits 0-3.
Region names are kept exactly as written (no trimming or case folding) and
repeated rows stay repeated, because each repeat counts in the reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.fields import field, split_fields

QUADKEY_TEXT = r"^[0-3]+\z"
ALL_REGIONS = "ALL"


def _valid(quadkey):
    return F.coalesce(quadkey.rlike(QUADKEY_TEXT), F.lit(False))


def region_tiles_scan(tiles: DataFrame) -> DataFrame:
    """Rows of a (region, tier, quadkey) table whose quadkey is well formed."""
    return tiles.where(_valid(F.col("quadkey")))


def region_tiles_rejected(tiles: DataFrame) -> DataFrame:
    """Rows set aside by :func:`region_tiles_scan`, with a reason."""
    return tiles.where(~_valid(F.col("quadkey"))).withColumn("reason", F.lit("malformed_quadkey"))


def region_tiles_from_lines(lines: DataFrame, region_pos: int = 0, quadkey_pos: int = 2,
                            sep: str = ",") -> DataFrame:
    """Region templates stored as delimited text (region in one field, tile in
    another), next to the line itself."""
    f = split_fields(F.col("value"), sep)
    return lines.select("value", field(f, region_pos).alias("region"),
                        F.lit(None).cast("string").alias("tier"),
                        field(f, quadkey_pos).alias("quadkey"))


def filter_regions(tiles: DataFrame, regions: Sequence[str] | str = ALL_REGIONS) -> DataFrame:
    """Keep the tiles of the listed regions, compared exactly; 'ALL' keeps all."""
    if isinstance(regions, str):
        regions = [regions]
    regions = list(regions)
    if regions == [ALL_REGIONS]:
        return tiles
    return tiles.where(F.col("region").isin(regions))
