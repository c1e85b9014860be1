"""Streaming jobs across several arrivals and restarts, on small rows built here."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from tessera.session import fresh_path, join_path
from tessera.streaming import jobs

LOG_SCHEMA = "seq long, received_at timestamp, source_file string, line string"


def _line(ts: str, log_type: str, ad: str, device: str) -> str:
    # Made-up log line: 16 comma fields, IP field left empty.
    fields = [ts, "req", "app", log_type, ad] + ["x"] * 8 + ["", "agent", device]
    return ",".join(fields)


def test_word_count_resumes_after_restart(spark):
    work = fresh_path(spark, "test_stream_wc")
    landing, out = join_path(work, "landing"), join_path(work, "out")
    first = spark.createDataFrame([("a b",), ("a",), ("",)], "value string")
    second = spark.createDataFrame([("b  c",), ("a b",)], "value string")
    first.write.parquet(join_path(landing, "1"))
    jobs.stream_word_count(spark, jobs.read_stream(spark, join_path(landing, "*"), first.schema), out)
    second.write.parquet(join_path(landing, "2"))
    jobs.stream_word_count(spark, jobs.read_stream(spark, join_path(landing, "*"), first.schema), out)
    jobs.stream_word_count(spark, jobs.read_stream(spark, join_path(landing, "*"), first.schema), out)
    got = {r.word: r["count"] for r in jobs.word_count_view(spark, out).collect()}
    assert got == {"a": 3, "b": 3, "": 2, "c": 1}


def test_dedup_passes_each_line_once_across_arrivals(spark):
    work = fresh_path(spark, "test_stream_dedup")
    landing, out = join_path(work, "landing"), join_path(work, "out")
    t = datetime.datetime(2026, 6, 1, 0, 0, 0)
    a, b = _line("2026-06-01 00:00:01", "1", "ad_1", "d1"), _line("2026-06-01 00:00:02", "2", "ad_1", "d2")
    first = spark.createDataFrame([(5, t, "f1", a), (3, t, "f1", a), (4, t, "f1", b)], LOG_SCHEMA)
    second = spark.createDataFrame([(9, t, "f2", a), (10, t, "f2", b), (11, t, "f2", "new line")], LOG_SCHEMA)
    first.write.parquet(join_path(landing, "1"))
    jobs.stream_dedup(spark, jobs.read_stream(spark, join_path(landing, "*"), first.schema), out)
    second.write.parquet(join_path(landing, "2"))
    jobs.stream_dedup(spark, jobs.read_stream(spark, join_path(landing, "*"), first.schema), out)
    got = sorted((r.seq, r.line) for r in jobs.dedup_view(spark, out).collect())
    assert got == [(3, a), (4, b), (11, "new line")]


def test_watermark_drops_rows_later_than_the_allowance(spark):
    work = fresh_path(spark, "test_stream_wm")
    landing, out = join_path(work, "landing"), join_path(work, "out")
    t = datetime.datetime(2026, 6, 1, 0, 0, 0)
    first = spark.createDataFrame([(1, t, "f", _line("2026-06-01 10:10:00", "1", "ad_1", "d")),
                                   (2, t, "f", _line("2026-06-01 13:30:00", "1", "ad_1", "d"))], LOG_SCHEMA)
    second = spark.createDataFrame([(3, t, "f", _line("2026-06-01 10:20:00", "1", "ad_1", "d")),
                                    (4, t, "f", _line("2026-06-01 20:00:00", "2", "ad_1", "d"))], LOG_SCHEMA)
    first.write.parquet(join_path(landing, "1"))
    jobs.stream_windowed_counts(spark, jobs.read_stream(spark, join_path(landing, "*"), first.schema), out)
    second.write.parquet(join_path(landing, "2"))
    jobs.stream_windowed_counts(spark, jobs.read_stream(spark, join_path(landing, "*"), first.schema), out)
    rows = {r.window_start.strftime("%H"): (r.impressions, r.clicks)
            for r in jobs.windowed_counts_view(spark, out).collect()}
    # 10:20 arrives after the watermark passed 11:30 and is dropped; 10:00 is final.
    assert rows.get("10") == (1, 0)


def test_hourly_counts_update_emitted_hours(spark):
    work = fresh_path(spark, "test_stream_hourly")
    landing, out = join_path(work, "landing"), join_path(work, "out")
    t = datetime.datetime(2026, 6, 1, 0, 0, 0)
    first = spark.createDataFrame([(1, t, "f", _line("2026-06-01 10:10:00", "1", "ad_1", "d"))], LOG_SCHEMA)
    second = spark.createDataFrame([(2, t, "f", _line("2026-06-03 09:00:00", "1", "ad_1", "d")),
                                    (3, t, "f", _line("2026-06-01 10:50:00", "9", "ad_1", "d"))], LOG_SCHEMA)
    first.write.parquet(join_path(landing, "1"))
    jobs.stream_hourly_counts(spark, jobs.read_stream(spark, join_path(landing, "*"), first.schema), out)
    second.write.parquet(join_path(landing, "2"))
    jobs.stream_hourly_counts(spark, jobs.read_stream(spark, join_path(landing, "*"), first.schema), out)
    got = {r.hour: (r.impressions, r.clicks) for r in jobs.hourly_counts_view(spark, out).collect()}
    assert got == {"2026-06-01 10": (1, 1), "2026-06-03 09": (1, 0)}
    assert jobs.hourly_counts_view(spark, out).where(F.col("ad_id") != "ad_1").count() == 0
