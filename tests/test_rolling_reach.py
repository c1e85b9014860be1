"""Rolling reach from stored sketches against exact counts over the log."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, timedelta

from tessera.plans import regional, rolling_reach
from tessera.sources.ranges import ip_ranges_scan


def test_estimates_stay_near_exact_counts(spark, base_dir):
    log, ranges, tiles = (spark.read.parquet(f"{base_dir}/{t}.parquet") for t in ("ad_log", "ip_ranges", "region_tiles"))
    by_day = defaultdict(list)
    for r in regional.region_contributions(log, ip_ranges_scan(ranges), tiles).collect():
        try:
            day = date.fromisoformat(r.event_time[:10]) if len(r.event_time[:10]) == 10 else None
        except ValueError:
            day = None
        if day:
            by_day[r.ad_id, r.region, day].append((r.log_type == "1", r.device_id))
    got = {(r.ad_id, r.region, date.fromisoformat(r.day)): r for r in rolling_reach.ad_region_rolling_reach_job(spark, base_dir).collect()}
    assert got.keys() == by_day.keys() and got
    for (ad, region, day), r in got.items():
        span = [e for i in range(7) for e in by_day.get((ad, region, day - timedelta(i)), [])]
        for shown, count, estimate in ((True, r.impressions, r.viewers_est), (False, r.clicks, r.clickers_est)):
            own = [d for s, d in span if s == shown]
            exact = len({d for d in own if d})
            assert count == len(own) and abs(estimate - exact) <= (0.05 * exact if exact >= 40 else min(2, exact))


def test_reports_read_summaries_only(spark, tmp_path):
    rows = [("2026-06-01 10:00:00", "1", "a", "d1", "x"), ("2026-06-03", "1", "a", "d1", "x"), ("2026-06-03", "2", "a", None, "x"),
            ("2026-02-30", "1", "a", "d2", "x"), ("junk", "1", "a", "d3", "x"), (None, "1", "a", "d4", "x")]
    given = spark.createDataFrame(rows, "event_time string, log_type string, ad_id string, device_id string, region string")
    rolling_reach.daily_summaries(given).write.parquet(str(tmp_path / "days"))
    stored = spark.read.parquet(str(tmp_path / "days"))
    report = lambda days: sorted(tuple(r) for r in rolling_reach.rolling_reach(stored, days).collect())
    assert report(3) == [("a", "x", "2026-06-01", 1, 1, 0, 0), ("a", "x", "2026-06-03", 2, 1, 1, 0)]
    assert report(2) == [("a", "x", "2026-06-01", 1, 1, 0, 0), ("a", "x", "2026-06-03", 1, 1, 1, 0)]
    assert rolling_reach.rolling_reach(stored.limit(0)).count() == 0


def test_a_span_of_days_moves_each_summary_once(spark):
    days = spark.createDataFrame([("2026-06-01", "1", "a", "d1", "x")], "event_time string, log_type string, ad_id string, device_id string, region string")
    report = rolling_reach.rolling_reach(rolling_reach.daily_summaries(days))
    assert "explode" not in report._jdf.queryExecution().optimizedPlan().toString().lower()
