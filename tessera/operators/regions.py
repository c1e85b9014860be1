"""Matching tiled events to region templates by quadkey prefix.

A tile contains an event when the tile's quadkey is a prefix of the event's.
For each tile length L present in the template (and no longer than the event's
key) the event's first L digits are an equi-join key, so the match is a hash
join on exact strings, not a prefix scan. Every matching tile row gives its own
row: repeated and nested tiles count separately.

Where only the number of tile rows matters, :func:`with_regions` joins each
distinct tile once with that number, so a template that repeats or nests its
tiles adds no rows per event.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.sizing import DEFAULT_BROADCAST_ROWS, broadcast_if_small, fits_broadcast


def template_shape(tiles: DataFrame) -> tuple[int, list[int]]:
    """Row count and distinct quadkey lengths of a template, in one job.

    The lengths are at most one per tile level, so collecting them is bounded.
    """
    row = tiles.agg(F.count("*").alias("n"), F.collect_set(F.length("quadkey")).alias("lengths")).first()
    return row["n"], sorted(n for n in row["lengths"] if n)


def tile_lengths(tiles: DataFrame) -> list[int]:
    """Distinct quadkey lengths in a template (at most one per level)."""
    return template_shape(tiles)[1]


def region_prefix_join(events: DataFrame, tiles: DataFrame, quadkey: str = "quadkey",
                       broadcast_limit_rows: int = DEFAULT_BROADCAST_ROWS,
                       lengths: list[int] | None = None, attribute: str = "region") -> DataFrame:
    """One row per (event, tile row) with the tile's quadkey a prefix of the event's.

    Adds the tile row's ``attribute`` and ``tile_quadkey``; events matching nothing drop out.
    """
    if lengths is None:
        n_tiles, lengths = template_shape(tiles)
    else:
        n_tiles = tiles.count()
    if not lengths:
        return (events.withColumn(attribute, F.lit(None).cast(tiles.schema[attribute].dataType))
                .withColumn("tile_quadkey", F.lit(None).cast("string")).limit(0))
    side = tiles.select(F.col(attribute), F.col("quadkey").alias("tile_quadkey"))
    side = broadcast_if_small(side, n_tiles, broadcast_limit_rows)
    key = F.col(quadkey)
    prefixes = F.filter(
        F.array(*[F.when(F.length(key) >= n, F.substring(key, 1, n)) for n in lengths]),
        lambda p: p.isNotNull())
    probe = events.withColumn("_prefix", F.explode(prefixes))
    return probe.join(side, probe["_prefix"] == side["tile_quadkey"], "inner").drop("_prefix")


def with_regions(events: DataFrame, tiles: DataFrame, attribute: str = "region") -> DataFrame:
    """Events with the ``attribute`` of the tiles that contain them, and in
    ``n_tiles`` how many tile rows of that attribute one containing tile stands for.

    A region whose tiles are nested gives a row per nested tile; the sum of
    ``n_tiles`` over an event's rows is the number of rows of :func:`region_prefix_join`.
    """
    counted = (tiles.groupBy("quadkey", attribute).agg(F.count("*").alias("n_tiles"))
               .select("quadkey", F.struct(attribute, "n_tiles").alias("_tile")))
    return (region_prefix_join(events, counted, attribute="_tile").select(*events.columns, "_tile.*"))


def innermost_tile(places: DataFrame, keys: Sequence[str], tiles: DataFrame) -> DataFrame:
    """``keys`` and the longest tile, as ``quadkey``, that contains the quadkey of
    each of ``places``; those in no tile drop out. The same tiles contain both."""
    distinct = tiles.select("quadkey", F.lit(True).alias("_any")).distinct()
    # All matches start the same quadkey, so the greatest text is the longest.
    return region_prefix_join(places, distinct, attribute="_any").groupBy(*keys).agg(F.max("tile_quadkey").alias("quadkey"))


def region_sets(tiles: DataFrame, by: str = "region") -> DataFrame:
    """quadkey, regions and region_set of every distinct tile of a template: the
    regions (or other values ``by``) that contain the tile, each with its number
    of tile rows, and a digest of that list, which is the same wherever the list is."""
    around = (with_regions(tiles.select("quadkey").distinct(), tiles, by).groupBy("quadkey", by)
              .agg(F.sum("n_tiles").alias("n_tiles")))
    return (around.groupBy("quadkey").agg(F.sort_array(F.collect_list(F.struct(by, "n_tiles"))).alias("regions"))
            .withColumn("region_set", F.unhex(F.sha2(F.to_json("regions"), 256))))


def with_region_set(places: DataFrame, sets: DataFrame, broadcast_limit_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``places``, which are distinct rows, with the region_set of the longest tile of
    :func:`region_sets` that contains their quadkey; those in no tile drop out.

    Tiles that fit in memory are looked up once per length, which adds no rows.
    """
    n_tiles, lengths = template_shape(sets)
    tiles = sets.select("quadkey", "region_set")
    if not lengths or not fits_broadcast(tiles, n_tiles, broadcast_limit_rows):
        at = places.withColumnRenamed("quadkey", "_at")
        return innermost_tile(at.withColumn("quadkey", F.col("_at")), at.columns, sets).join(tiles, "quadkey").drop("_at")
    found = places
    for n in lengths:
        side = F.broadcast(tiles.where(F.length("quadkey") == n).select(F.col("quadkey").alias("_tile"), F.col("region_set").alias(f"_set{n}")))
        found = found.join(side, F.substring(found["quadkey"], 1, n) == F.col("_tile"), "left").drop("_tile")
    longest = F.coalesce(*[F.col(f"_set{n}") for n in reversed(lengths)])
    return found.select(*places.columns, longest.alias("region_set")).where("region_set IS NOT NULL")
