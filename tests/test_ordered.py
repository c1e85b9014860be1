"""Values carried along a global order, against one pass over sorted rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tessera.operators import ordered
from tessera.operators.iplookup import locate_ipv6
from tests.compare import normalised, spark_rows


def test_last_value_is_carried_across_stretches(spark):
    random.seed(1)
    rows = [(i, random.choice([None, None, None, i])) for i in range(500)]
    rows[:40] = [(i, None) for i in range(40)]
    want, last = [], None
    for at, value in rows:
        last = last if value is None else value
        want.append((at, value, last))
    random.shuffle(rows)
    given = spark.createDataFrame(rows, "at int, value int")
    assert normalised(spark_rows(ordered.carry_last(given, ["at"], "value", "last", 7))) == normalised(want)
    assert ordered.carry_last(given.limit(0), ["at"], "value", "last").count() == 0


def test_ranges_under_one_prefix_are_checked_by_several_tasks(spark):
    random.seed(2)
    # Made-up address ranges that all share their first digits; one spans many others.
    starts = [random.randrange(10**6) for _ in range(600)]
    ranges = [(s, s + random.choice([0, 5, 400])) for s in starts] + [(500_000, 600_000)] * 2
    hexed = lambda n: "20010db8" + f"{n:024x}"
    given = spark.createDataFrame([(hexed(a), hexed(b)) for a, b in ranges], "start string, end string")
    want = {(hexed(a), hexed(b)): sum(c <= b and a <= d for c, d in ranges) > 1 for a, b in ranges}
    assert {(r.start, r.end): r.overlaps for r in ordered.overlapping(given, "start", "end", 8).collect()} == want
    shares = [r["count"] for r in ordered.in_stretches(given, ["start", "end"], 8).groupBy("_stretch").count().collect()]
    assert len(shares) >= 6 and max(shares) < len(ranges) / 3


def test_ipv6_lookup_of_any_prefix_length(spark):
    random.seed(3)
    width = 1 << 128
    cuts = sorted(random.randrange(width) for _ in range(80))
    ranges = [(a, b - 1, f"c{i}") for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if i % 3]
    asked = [random.randrange(width) for _ in range(300)] + [a for a, _, _ in ranges[:20]] + [b for _, b, _ in ranges[:20]] + [cuts[0] - 1]
    asked += asked[:50]
    hexed = "{:032x}".format
    events = spark.createDataFrame([(i, hexed(x)) for i, x in enumerate(asked)] + [(-1, None), (-2, None)], "id int, ip_hex string")
    table = spark.createDataFrame([(hexed(a), hexed(b), c) for a, b, c in ranges], "start_hex string, end_hex string, country_code string")
    want = {i: next((c for a, b, c in ranges if a <= x <= b), None) for i, x in enumerate(asked)} | {-1: None, -2: None}
    for limit in (10**6, 0):
        found = locate_ipv6(events, table, ("country_code",), broadcast_limit_rows=limit, stretches=5)
        assert {r.id: r.country_code for r in found.collect()} == want and found.count() == len(want)
    assert locate_ipv6(events, table.limit(0), ("country_code",)).where(F.col("country_code").isNull()).count() == len(want)
