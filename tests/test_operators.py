"""Operators on small tables built here, with the odd cases each one must handle."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.operators.regions import region_prefix_join
from tessera.operators.reports import activity_counts
from tessera.operators.similarity import (co_rated_pairs, item_similarity, similar_items, similar_items_batch,
                                          similarity_clusters, top_similar_items)
from tessera.operators.temperature import daily_means, day_partials, merge_partials, with_mean
from tessera.operators.tiles import minimal_cover
from tessera.operators.travel import device_travel_distance
from tessera.sources.ranges import ip_ranges_rejected, ip_ranges_scan
from tessera.sources.ratings import ratings_scan
from tessera.sources.weather import with_outcome

RATINGS = [(1, 10, 3.0), (1, 20, 4.0), (2, 10, 4.0), (2, 20, 3.0), (3, 10, 5.0), (3, 30, 0.0), (4, 20, 2.0),
           (4, 40, 5.0), (5, 50, 1.0)]


def _ratings(spark, rows=RATINGS):
    return spark.createDataFrame(rows, "user_id int, item_id int, rating double")


def test_item_similarity_small_case(spark):
    got = {(r.item_a, r.item_b): (round(r.similarity, 6), r.n_pairs)
           for r in item_similarity(_ratings(spark)).collect()}
    assert got == {(10, 20): (0.96, 2), (10, 30): (0.0, 1), (20, 40): (1.0, 1)}


def test_repeated_ratings_multiply(spark):
    pairs = co_rated_pairs(_ratings(spark, [(1, 10, 1.0), (1, 10, 2.0), (1, 20, 3.0)]))
    assert pairs.count() == 2


def test_lookups(spark):
    sim = item_similarity(_ratings(spark))

    def pairs(df):
        return {(r.item_a, r.item_b) for r in df.collect()}

    assert pairs(similar_items(sim, 20, 0.9, 0)) == {(10, 20), (20, 40)}
    assert pairs(similar_items(sim, 20, 0.9, 1)) == {(10, 20)}
    assert pairs(similar_items(sim, 20, 1.0, 0)) == set()
    assert pairs(similar_items(sim, 50, 0.0, 0)) == set()
    req = spark.createDataFrame([(1, 20, 0.9, 0), (2, 20, 0.9, 1), (3, 50, 0.0, 0)],
                                "request_id long, item_id int, min_similarity double, min_pairs int")
    got = {(r.request_id, r.item_a, r.item_b) for r in similar_items_batch(sim, req).collect()}
    assert got == {(1, 10, 20), (1, 20, 40), (2, 10, 20)}


def test_top_similar_and_clusters(spark):
    sim = spark.createDataFrame([(1, 2, 0.99, 30), (2, 3, 0.97, 25), (4, 5, 0.96, 21), (6, 7, 0.5, 50),
                                 (1, 3, 0.99, 30)], "item_a int, item_b int, similarity double, n_pairs long")
    top = {(r.item_id, r.rank): r.similar_item_id for r in top_similar_items(sim, k=1, min_pairs=10).collect()}
    assert top[(1, 1)] == 2 and top[(3, 1)] == 1
    clusters = {r.item_id: (r.cluster_id, r.cluster_size) for r in similarity_clusters(spark, sim).collect()}
    assert clusters == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 2), 5: (4, 2)}


def test_ratings_scan_rejects(spark):
    # Made-up rating lines covering a header, short, spaced and exponent rows.
    lines = spark.createDataFrame([("user_id\titem_id\trating\tts",), ("1\t2\t4\t9",), ("1\t2\t4.5",),
                                   ("1 2 4",), ("1\t2",), ("1\tx\t3",), ("+3\t-4\t0.5\t\t",), ("1\t2\t1e2",),
                                   ("2147483648\t1\t1",)], "value string")
    got = [tuple(r) for r in ratings_scan(lines).collect()]
    assert got == [(1, 2, 4.0), (1, 2, 4.5), (3, -4, 0.5)]


def test_weather_outcomes_and_means(spark):
    def line(t):
        return f"S,d1,,,,,,,,,{t},x"
    rows = [(line(t),) for t in ["12", "+5", "-7", "007", " 12", "12 ", "12.5", "1e2", "", "M", "2147483648"]]
    rows.append(("short,row",))
    df = spark.createDataFrame(rows, "value string")
    outcomes = {r.value: r.outcome for r in with_outcome(df).collect()}
    assert [outcomes[line(t)] for t in ["12", "+5", "-7", "007"]] == ["valid"] * 4
    assert outcomes[line("2147483648")] == "overflow"
    assert outcomes["short,row"] == "short"
    assert outcomes[line("")] == "not_integer"
    trailing = spark.createDataFrame([("S,d1,,,,,,,,,",)], "value string")
    assert with_outcome(trailing).first().outcome == "short"
    assert outcomes[line(" 12")] == "not_integer"
    temps = spark.createDataFrame([("a", -3), ("a", -4), ("b", 10), ("b", 11)], "day string, temp int")
    assert {r.day: r.mean_temp for r in daily_means(temps).collect()} == {"a": -3, "b": 10}
    parts = spark.createDataFrame([("d", 30, 3), ("d", 10, 1)], "day string, temp_sum long, n long")
    assert with_mean(merge_partials(parts)).first().mean_temp == 10
    assert day_partials(temps).where("day = 'a'").first().temp_sum == -7


def test_range_validation(spark):
    ranges = spark.createDataFrame(
        [(0, 9), (10, 19), (15, 30), (40, 40), (50, 45), (-1, 3), (100, 4294967296), (2**31, 2**31 + 70000)],
        "start_ip long, end_ip long")
    valid = {(r.start_ip, r.end_ip) for r in ip_ranges_scan(ranges).collect()}
    assert valid == {(40, 40)}
    reasons = {(r.start_ip, r.reason) for r in ip_ranges_rejected(ranges).collect()}
    assert reasons == {(0, "overlap"), (10, "overlap"), (15, "overlap"), (2**31, "overlap"), (50, "bounds"),
                       (-1, "bounds"), (100, "bounds")}


def test_region_report_small_case(spark):
    tiles = spark.createDataFrame([("A", "1"), ("B", "13"), ("A", "132"), ("C", "02"), ("E", "")],
                                  "region string, quadkey string").where(F.length("quadkey") > 0)
    ev = spark.createDataFrame([("x", "1", "u1", "1320"), ("x", "1", "u1", "1000"), ("x", "2", "u2", "1300"),
                                ("x", "9", "u1", "0200"), ("x", "1", "u3", "3000"), ("x", "1", "u4", "0")],
                               "ad_id string, log_type string, device_id string, quadkey string")
    report = activity_counts(region_prefix_join(ev, tiles), ["ad_id", "region"])
    got = {r.region: (r.impressions, r.viewers, r.clicks, r.clickers) for r in report.collect()}
    assert got == {"A": (3, 1, 1, 1), "B": (1, 1, 1, 1), "C": (0, 0, 1, 1)}


def test_null_and_empty_devices_count_but_are_not_viewers(spark):
    ev = spark.createDataFrame([("x", "1", None), ("x", "1", ""), ("x", None, "d"), ("x", " 1", "d")],
                               "ad_id string, log_type string, device_id string")
    r = activity_counts(ev, ["ad_id"]).first()
    assert (r.impressions, r.viewers, r.clicks, r.clickers) == (2, 0, 2, 1)


def test_minimal_cover(spark):
    tiles = spark.createDataFrame([("A", "1"), ("A", "12"), ("A", "1"), ("B", "12"), ("B", "3"), ("B", "30")],
                                  "region string, quadkey string")
    got = {(r.region, r.quadkey, r.level, r.area15) for r in minimal_cover(tiles).collect()}
    assert got == {("A", "1", 1, 4 ** 14), ("B", "12", 2, 4 ** 13), ("B", "3", 1, 4 ** 14)}


def test_travel_distance_splits_hot_device(spark):
    rows = [("d", f"2026-06-01 00:00:{i:02d}", i, 0.0, float(i % 2)) for i in range(40)]
    rows += [("d", "2026-06-01 00:00:05", 5, 0.0, 1.0), ("e", "t", 1, 0.0, 0.0)]
    df = spark.createDataFrame(rows, "device_id string, event_time string, seq long, latitude double, longitude double")
    got = {r.device_id: (r.n_events, round(r.distance_km, 3)) for r in
           device_travel_distance(df, partitions=7).collect()}
    assert got == {"d": (40, round(39 * 111.3206, 3)), "e": (1, 0.0)}


def test_lookup_paths_agree_with_and_without_broadcast(spark, base_dir):
    from tessera.operators.iplookup import locate_ipv4
    from tessera.sources.ad_log import events
    from tessera.sources.tables import read_table
    log = read_table(spark, base_dir, "ad_log")
    ranges = ip_ranges_scan(read_table(spark, base_dir, "ip_ranges"))
    ev = events(log, keep=("seq",), ip_number=True)
    small = locate_ipv4(ev, ranges, ("city", "prefix_len"))
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = locate_ipv4(ev, ranges, ("city", "prefix_len"), broadcast_limit_rows=0)
        plan = shuffled._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" not in plan and "NestedLoop" not in plan
        cols = ["seq", "ip_num", "city", "prefix_len", "_matched"]
        assert sorted(map(tuple, shuffled.select(*cols).collect())) == sorted(map(tuple, small.select(*cols).collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_prefix_join_paths_agree(spark):
    tiles = spark.createDataFrame([("A", "1"), ("B", "13"), ("A", "132"), ("A", "132")], "region string, quadkey string")
    ev = spark.createDataFrame([(i, q) for i, q in enumerate(["1320", "1000", "1300", "0200", "3"])],
                               "seq int, quadkey string")
    a = sorted(map(tuple, region_prefix_join(ev, tiles).collect()))
    b = sorted(map(tuple, region_prefix_join(ev, tiles, broadcast_limit_rows=0).collect()))
    assert a == b and len(a) == 7


def test_event_times_are_utc_in_any_session_zone(spark):
    from tessera.operators.reports import late_arrival_report
    import datetime
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        arrived = datetime.datetime(2026, 6, 1, 2, 0, 5, tzinfo=datetime.timezone.utc)
        df = spark.createDataFrame([("2026-06-01 00:00:00", arrived), ("2026-02-30 00:00:00", arrived)],
                                   "event_time string, received_at timestamp")
        r = late_arrival_report(df).collect()
        assert [(x.day, x.rows, x.late_rows, x.max_delay_s) for x in r] == [("2026-06-01", 1, 1, 7205)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_ipv6_lookup_mixed_key_lengths(spark):
    from tessera.operators.iplookup import locate_ipv6
    from tessera.sources.ranges import ip6_ranges_rejected, ip6_ranges_scan

    def hx(s):
        return s.ljust(32, "0")

    ranges = spark.createDataFrame([
        (hx("20010db8"), hx("20010db8").replace("0" * 24, "f" * 24), 32, "A", "a"),
        (hx("2002"), hx("2002").replace("0" * 28, "f" * 28), 16, "B", "b"),
        (hx("30000000000000000000000000000010"), hx("300000000000000000000000000000ff"), 120, "C", "c"),
        (hx("2002abcd"), hx("2002abcd").replace("0" * 24, "f" * 24), 32, "D", "d"),
        (hx("40"), "4" + "f" * 31, 4, "E", "e"),
        ("XYZ", "XYZ", 0, "F", "f"),
    ], "start_hex string, end_hex string, prefix_len int, country_code string, country_name string")
    valid = ip6_ranges_scan(ranges)
    assert {r.country_code for r in valid.collect()} == {"A", "C", "E"}
    assert {(r.country_code, r.reason) for r in ip6_ranges_rejected(ranges).collect()} == {
        ("B", "overlap"), ("D", "overlap"), ("F", "malformed")}
    events = spark.createDataFrame([(1, hx("20010db8") [:31] + "1"), (2, "3" + "0" * 29 + "20"),
                                    (3, "3" + "0" * 29 + "05"), (4, "4" + "1" * 31), (5, None),
                                    (6, hx("2002abcd"))], "seq int, ip_hex string")
    got = {r.seq: r.country_code for r in locate_ipv6(events, valid).collect()}
    assert got == {1: "A", 2: "C", 3: None, 4: "E", 5: None, 6: None}


def test_region_tiles_from_delimited_lines(spark):
    from tessera.sources.tiles import filter_regions, region_tiles_from_lines, region_tiles_scan
    lines = spark.createDataFrame([("Harbor North,x,0231",), ("Harbor North ,x,12",), ("Saltmoor,x,3x1",),
                                   ("Saltmoor,x,",), ("Saltmoor,x,22,extra",)], "value string")
    tiles = region_tiles_scan(region_tiles_from_lines(lines))
    assert sorted((r.region, r.quadkey) for r in tiles.collect()) == [
        ("Harbor North", "0231"), ("Harbor North ", "12"), ("Saltmoor", "22")]
    kept = filter_regions(tiles, ["Harbor North", "Saltmoor"])
    assert sorted(r.quadkey for r in kept.collect()) == ["0231", "22"]
    assert filter_regions(tiles, "ALL").count() == 3


def test_first_delivery_keeps_smallest_seq(spark):
    from tessera.operators.dedup import first_delivery
    import datetime
    t1, t2 = datetime.datetime(2026, 6, 1, 0, 0), datetime.datetime(2026, 6, 2, 0, 0)
    log = spark.createDataFrame([(7, t1, "a", "L1"), (7, t1, "a", "L1"), (9, t2, "b", "L1"), (8, t2, "b", "L2")],
                                "seq long, received_at timestamp, source_file string, line string")
    got = sorted(tuple(r) for r in first_delivery(log).collect())
    assert got == [(7, t1, "a", "L1"), (8, t2, "b", "L2")]


def test_text_sinks_keep_null_positions(spark):
    from tessera.sources.sinks import delimited_text, tuple_text
    df = spark.createDataFrame([("a", None, 1.5), (None, "c", None)], "x string, y string, z double")
    got = [r[0] for r in df.select(delimited_text(F.col("x"), F.col("y"), F.col("z"))).collect()]
    assert got == ["a,null,1.5", "null,c,null"]
    assert df.select(tuple_text(F.col("x"), F.col("z"))).first()[0] == "(a,1.5)"
