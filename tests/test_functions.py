"""Column functions on small rows built here, including odd ones."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tessera.functions.fields import split_fields
from tessera.functions.geo import haversine_km, tile_columns
from tessera.functions.ip import ipv4_to_number, ipv6_to_hex
from tessera.functions.text import space_tokens, word_tokens


def _one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("line,space,words", [
    ("", [""], [""]),
    ("  ", [], []),
    (" a", ["", "a"], ["", "a"]),
    ("a  b", ["a", "", "b"], ["a", "b"]),
    ("a b  ", ["a", "b"], ["a", "b"]),
    ("Hi, there!", ["Hi,", "there!"], ["hi", "there"]),
    ("...", ["..."], []),
    ("don't a_b", ["don't", "a_b"], ["don", "t", "a_b"]),
    ("café über", ["café", "über"], ["caf", "ber"]),
    ("tab\there", ["tab\there"], ["tab", "here"]),
])
def test_tokenisers(spark, line, space, words):
    assert _one(spark, line, space_tokens) == space
    assert _one(spark, line, word_tokens) == words


@pytest.mark.parametrize("line,fields", [
    ("a,b,,", ["a", "b"]), (",,", []), ("", [""]), (",a", ["", "a"]), ("a,,b", ["a", "", "b"]),
])
def test_split_fields_drops_trailing_empties(spark, line, fields):
    assert _one(spark, line, split_fields) == fields


@pytest.mark.parametrize("ip,num", [
    ("1.2.3.0", 16909056), ("1.2.3.255", 16909311), ("255.255.255.255", 4294967295),
    ("::FFFF:1.2.3.4", 16909060), ("::ffff:1.2.3.4", 16909060), ("001.002.003.004", 16909060),
    ("1.2.3", None), ("256.1.1.1", None), ("example.org", None), ("", None), (None, None),
    (" 1.2.3.4", None), ("1.2.3.4 ", None), ("1.2.3.4.5", None), ("1234.1.1.1", None), ("N/A", None),
])
def test_ipv4(spark, ip, num):
    assert _one(spark, ip, ipv4_to_number) == num


@pytest.mark.parametrize("ip,hexa", [
    ("2001:DB8::1", "20010db8000000000000000000000001"),
    ("::", "0" * 32),
    ("::1", "0" * 31 + "1"),
    ("1:2:3:4:5:6:7:8", "00010002000300040005000600070008"),
    ("1:2:3:4:5:6:7::", "00010002000300040005000600070000"),
    ("1::2::3", None), ("1:2:3:4:5:6:7:8:9", None), ("12345::1", None), ("g::1", None),
    ("1:2:3:4:5:6:7:8::", None), (":1:2", None),
])
def test_ipv6(spark, ip, hexa):
    assert _one(spark, ip, ipv6_to_hex) == hexa


@pytest.mark.parametrize("lat,lon,level,px,py,tx,ty,qk", [
    (0.0, 0.0, 15, 4194304, 4194304, 16384, 16384, "300000000000000"),
    (0.0, -0.00001, 15, 4194304, 4194304, 16384, 16384, "300000000000000"),
    (90.0, -180.0, 15, 0, 0, 0, 0, "000000000000000"),
    (-90.0, 180.0, 15, 8388607, 8388607, 32767, 32767, "333333333333333"),
    (25.0392, 121.525, 15, 7026042, 3591338, 27445, 14028, "132123122112301"),
    (39.9289, 116.3883, 15, 6906348, 3177914, 26977, 12413, "132100103322203"),
    (-50.0, -20.0, 3, 910, 1353, 3, 5, "213"),
])
def test_tiles(spark, lat, lon, level, px, py, tx, ty, qk):
    df = spark.createDataFrame([(lat, lon)], "lat double, lon double")
    r = df.select(*[c.alias(n) for n, c in tile_columns(F.col("lat"), F.col("lon"), level).items()]).first()
    assert (r.pixel_x, r.pixel_y, r.tile_x, r.tile_y, r.quadkey) == (px, py, tx, ty, qk)


def test_tiles_null_and_nan(spark):
    df = spark.createDataFrame([(None, 1.0), (float("nan"), 1.0), (1.0, None)], "lat double, lon double")
    for r in df.select(*[c.alias(n) for n, c in tile_columns(F.col("lat"), F.col("lon"), 15).items()]).collect():
        assert all(v is None for v in r)


def test_tiles_level_bounds():
    with pytest.raises(ValueError):
        tile_columns(F.col("a"), F.col("b"), 24)


@pytest.mark.parametrize("lat,lon,km", [(0, 0, 0.0), (0, 1, 111.3206), (0, 90, 10018.8531), (0, 180, 20037.7063)])
def test_distance(spark, lat, lon, km):
    df = spark.createDataFrame([(float(lat), float(lon))], "lat double, lon double")
    d = df.select(haversine_km(F.lit(0.0), F.lit(0.0), F.col("lat"), F.col("lon")).alias("d")).first()["d"]
    assert math.isclose(d, km, abs_tol=1e-4)


def _interleave(tx: int, ty: int, level: int) -> str:
    return "".join(str(((tx >> b) & 1) + 2 * ((ty >> b) & 1)) for b in range(level - 1, -1, -1))


def test_quadkey_matches_bit_interleaving_at_every_level(spark):
    import random

    from tessera.functions.geo import quadkey_of_tile
    rng = random.Random(11)
    rows = []
    for level in range(1, 24):
        top = 2 ** level - 1
        for tx, ty in [(0, 0), (top, top), (top, 0), (0, top)] + [(rng.randint(0, top), rng.randint(0, top))
                                                                  for _ in range(20)]:
            rows.append((level, tx, ty))
    df = spark.createDataFrame(rows, "level int, tx long, ty long")
    got = {}
    for level in range(1, 24):
        part = df.where(F.col("level") == level)
        for r in part.select("tx", "ty", quadkey_of_tile(F.col("tx"), F.col("ty"), level).alias("q")).collect():
            got[(level, r.tx, r.ty)] = r.q
    for level, tx, ty in rows:
        assert got[(level, tx, ty)] == _interleave(tx, ty, level)
