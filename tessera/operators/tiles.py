"""Map-tile operators over tables of points and region templates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.geo import haversine_km, tile_columns


def assign_tiles(points: DataFrame, level: int = 15, lat: str = "latitude",
                 lon: str = "longitude") -> DataFrame:
    """Add pixel_x, pixel_y, tile_x, tile_y and quadkey at ``level``."""
    return points.withColumns(tile_columns(F.col(lat), F.col(lon), level))


def add_distance(points: DataFrame, lat0: float = 0.0, lon0: float = 0.0,
                 lat: str = "latitude", lon: str = "longitude", name: str = "distance_km") -> DataFrame:
    """Add the great-circle distance in km from each point to (lat0, lon0)."""
    return points.withColumn(name, haversine_km(F.col(lat), F.col(lon), F.lit(lat0), F.lit(lon0)))


def minimal_cover(tiles: DataFrame) -> DataFrame:
    """Each region's tiles reduced to the smallest set covering the same area.

    Keeps every distinct (region, quadkey) once and drops a quadkey when another
    quadkey of the same region is a proper prefix of it. Matching an event
    against the cover gives the same regions as the full template, and at most
    one tile per region.
    """
    distinct = tiles.select("region", "quadkey").distinct()
    prefixes = (distinct
                .where(F.length("quadkey") > 1)
                .select("region", "quadkey",
                        F.explode(F.sequence(F.lit(1), F.length("quadkey") - 1)).alias("_n"))
                .select("region", "quadkey", F.expr("substring(quadkey, 1, _n)").alias("_prefix")))
    covered = (prefixes.join(distinct.withColumnRenamed("quadkey", "_prefix"), ["region", "_prefix"], "left_semi")
               .select("region", "quadkey").distinct())
    return (distinct.join(covered, ["region", "quadkey"], "left_anti")
            .withColumn("level", F.length("quadkey"))
            .withColumn("area15", F.expr("CASE WHEN level <= 15 "
                                         "THEN shiftleft(CAST(1 AS BIGINT), 2 * (15 - level)) "
                                         "ELSE CAST(0 AS BIGINT) END")))
