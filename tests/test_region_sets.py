"""Regional counts form no pair of event and tile, however often regions repeat or nest their tiles."""

from __future__ import annotations

from tessera.operators.regions import region_prefix_join, region_sets, with_region_set
from tessera.operators.reports import activity_counts, region_activity_counts
from tessera.session import fresh_path, join_path, stage
from tessera.streaming import jobs
from tests.compare import normalised, spark_rows

TILES = [("A", "1"), ("A", "13"), ("A", "13"), ("B", "13"), ("B", "132"), ("C", "02"), ("A", "02")]
EVENTS = [("x", "1", "u1", "1320"), ("x", "1", "u1", "0200"), ("x", "2", "u2", "1300"), ("x", "2", "u2", "1321"), ("x", None, "", "1320"),
          ("x", "1", None, "0211"), ("x", "1", None, "1320"), ("y", "1", "u1", "3000"), ("y", "1", "u3", "1"), (None, "1", "u3", "132")]


def test_counts_equal_those_over_all_pairs(spark):
    tiles = spark.createDataFrame(TILES, "region string, quadkey string")
    events = spark.createDataFrame(EVENTS, "ad_id string, log_type string, device_id string, quadkey string")
    want = activity_counts(region_prefix_join(events, tiles), ["ad_id", "region"])
    assert normalised(spark_rows(region_activity_counts(events, tiles))) == normalised(spark_rows(want))
    assert region_sets(tiles).count() == 4


def test_stream_keeps_one_row_per_event_at_most(spark, base_dir):
    work = fresh_path(spark, "test_region_sets")
    log, ranges, tiles = (spark.read.parquet(join_path(base_dir, f"{t}.parquet")) for t in ("ad_log", "ip_ranges", "region_tiles"))
    log.limit(600).write.parquet(join_path(work, "landing", "1"))
    stream = jobs.read_stream(spark, join_path(work, "landing", "*"), log.schema)
    valid, out = jobs.ip_ranges_scan(ranges), join_path(work, "out")
    assert jobs.region_report_view(spark, out).count() == 0
    jobs.stream_region_report(spark, stream, valid, tiles, out)
    once = normalised(spark_rows(jobs.region_report_view(spark, out)))
    state = spark.read.format("statestore").load(join_path(out, "_checkpoint"))
    assert 0 < state.count() <= 600
    # A second start with the same tiles adds what is new, here the same rows again.
    spark.read.parquet(join_path(work, "landing", "1")).write.parquet(join_path(work, "landing", "2"))
    jobs.stream_region_report(spark, stream, valid, tiles, out)
    twice = normalised((a, r, i // 2, v, c // 2, k) for a, r, i, v, c, k in spark_rows(jobs.region_report_view(spark, out)))
    assert twice == once


def test_looking_tiles_up_adds_no_rows(spark):
    tiles = spark.createDataFrame([("a", "0"), ("b", "01"), ("b", "0123"), ("c", "3")], "region string, quadkey string")
    sets = stage(region_sets(tiles), "test_region_sets")
    keys = ["", "0", "01", "0122", "01230", "1", "30", None]
    places = spark.createDataFrame(list(enumerate(keys)), "id int, quadkey string")
    placed = with_region_set(places, sets)
    # Places in no tile drop out; the others take the longest one.
    want = {1: "0", 2: "01", 3: "01", 4: "0123", 6: "3"}
    digests = {r.quadkey: r.region_set for r in sets.collect()}
    assert {r.id: r.region_set for r in placed.collect()} == {k: digests[t] for k, t in want.items()}
    assert "Generate" not in placed._jdf.queryExecution().executedPlan().toString()
    shuffled = with_region_set(places, sets, broadcast_limit_rows=0)
    assert {r.id: r.region_set for r in shuffled.collect()} == {r.id: r.region_set for r in placed.collect()}
