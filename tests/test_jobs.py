"""Jobs that write outputs: text formats, partition replacement, restarts."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tessera.plans import enrichment, text, weather
from tessera.plans.incremental import enrich_new_files, enriched_output, run_counts
from tessera.plans.incremental_similarity import apply_batch, current_similarity
from tessera.operators.similarity import item_similarity
from tessera.session import fresh_path, join_path
from tessera.sources.ratings import ratings_scan
from tessera.sources.tables import MissingInputError, read_table
from tessera.sources.tiles import region_tiles_scan


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_word_count_text_and_refusal(spark, base_dir):
    out = fresh_path(spark, "test_wc")
    counts = text.run_word_count(spark, join_path(base_dir, "book_lines.parquet"), out)
    lines = spark.read.text(out)
    assert lines.count() == counts.count()
    assert lines.where(~F.col("value").rlike(r"^\(.*,[0-9]+\)$")).count() == 0
    with pytest.raises(Exception):
        text.run_word_count(spark, join_path(base_dir, "book_lines.parquet"), out)


def test_saved_means_text(spark, base_dir):
    out = fresh_path(spark, "test_means")
    run = weather.run_daily_means_saved(spark, join_path(base_dir, "weather_lines.parquet"), out)
    assert run.days == run.means.count() == spark.read.text(out).count()
    run.means.unpersist()


def test_enrichment_text_and_counts(spark, base_dir):
    out = fresh_path(spark, "test_enrich")
    run = enrichment.run_enrichment(spark, join_path(base_dir, "ad_log.parquet"),
                                    join_path(base_dir, "ip_ranges.parquet"), join_path(out, "text"))
    total = read_table(spark, base_dir, "ad_log").count()
    assert run.located + run.unlocated == total
    lines = spark.read.text(join_path(out, "text"))
    assert lines.count() == run.located
    assert lines.where(~F.col("value").rlike(r",[0-3]{15}$")).count() == 0


def test_day_partitions_are_replaced_not_duplicated(spark, base_dir):
    table = fresh_path(spark, "test_by_day")
    log = read_table(spark, base_dir, "ad_log")
    from tessera.sources.ranges import ip_ranges_scan
    valid = ip_ranges_scan(read_table(spark, base_dir, "ip_ranges"))
    rows = enrichment.enriched_with_day(log, valid)
    enrichment.write_enriched_by_day(rows, table)
    first = enrichment.read_enriched_by_day(spark, table)
    per_day = dict(first.groupBy("event_day").count().collect())
    day = sorted(per_day)[0]
    enrichment.write_enriched_by_day(rows.where(F.col("event_day") == day), table)
    again = enrichment.read_enriched_by_day(spark, table)
    assert dict(again.groupBy("event_day").count().collect()) == per_day


def test_missing_tiles_fail_clearly(spark, tmp_path):
    with pytest.raises(MissingInputError):
        region_tiles_scan(read_table(spark, str(tmp_path), "region_tiles"))


def test_incremental_enrichment_survives_a_stop(spark, base_dir):
    work = fresh_path(spark, "test_restart")
    landing, out = join_path(work, "landing"), join_path(work, "out")
    log = read_table(spark, base_dir, "ad_log")
    ranges = join_path(base_dir, "ip_ranges.parquet")
    files = sorted(r[0] for r in log.select("source_file").distinct().collect())
    halves = [files[: len(files) // 2], files[len(files) // 2:]]
    log.where(F.col("source_file").isin(halves[0])).write.parquet(join_path(landing, "a"))
    enrich_new_files(spark, join_path(landing, "*"), ranges, out)
    log.where(F.col("source_file").isin(halves[1])).write.parquet(join_path(landing, "b"))

    def stop(batch_id):
        raise RuntimeError("stop")

    with pytest.raises(Exception):
        enrich_new_files(spark, join_path(landing, "*"), ranges, out, after_batch=stop)
    enrich_new_files(spark, join_path(landing, "*"), ranges, out)
    enrich_new_files(spark, join_path(landing, "*"), ranges, out)
    expected = enrichment.enriched_with_day(log, enrichment.ip_ranges_scan(read_table(spark, base_dir, "ip_ranges")))
    assert _rows(enriched_output(spark, out)) == _rows(expected.drop("event_day"))
    counts = run_counts(spark, out).agg(F.sum("located"), F.sum("unlocated")).first()
    assert counts[0] + counts[1] == log.count()


def test_incremental_similarity_order_and_replay(spark, base_dir):
    state = fresh_path(spark, "test_incsim")
    lines = read_table(spark, base_dir, "rating_lines")
    parts = [lines.where(F.pmod(F.xxhash64("value"), F.lit(2)) == k) for k in (1, 0)]
    assert apply_batch(spark, state, "one", parts[0])
    assert not apply_batch(spark, state, "one", parts[0])
    assert apply_batch(spark, state, "two", parts[1])
    got = {(r.item_a, r.item_b): (round(r.similarity, 9), r.n_pairs) for r in current_similarity(spark, state).collect()}
    want = {(r.item_a, r.item_b): (round(r.similarity, 9), r.n_pairs)
            for r in item_similarity(ratings_scan(lines)).collect()}
    assert got == want


def test_command_line_jobs(spark, base_dir, capsys):
    from tessera import cli
    out = fresh_path(spark, "test_cli")
    log, ranges = join_path(base_dir, "ad_log.parquet"), join_path(base_dir, "ip_ranges.parquet")
    assert cli.main(["enrich", log, ranges, join_path(out, "text")]) == 0
    assert cli.main(["region-report", log, ranges, join_path(base_dir, "region_tiles.parquet"),
                     join_path(out, "report"), "--regions", "Harbor North,Saltmoor"]) == 0
    assert cli.main(["daily-means-saved", join_path(base_dir, "weather_lines.parquet"), join_path(out, "means")]) == 0
    lines = [json.loads(x) for x in capsys.readouterr().out.strip().splitlines()]
    total = read_table(spark, base_dir, "ad_log").count()
    assert lines[0]["located"] + lines[0]["unlocated"] == total
    assert lines[1]["located"] == lines[0]["located"]
    regions = {r.region for r in spark.read.parquet(join_path(out, "report")).collect()}
    assert regions <= {"Harbor North", "Saltmoor"}
    assert lines[2]["days"] == spark.read.text(join_path(out, "means")).count()


def test_raw_text_log_gives_the_same_enrichment(spark, base_dir):
    from tessera.sources.sinks import write_text_lines
    out = fresh_path(spark, "test_text_log")
    log = read_table(spark, base_dir, "ad_log")
    write_text_lines(log.select(F.col("line").alias("value")), join_path(out, "raw"))
    ranges = join_path(base_dir, "ip_ranges.parquet")
    a = enrichment.run_enrichment(spark, join_path(out, "raw"), ranges, join_path(out, "t1"), log_format="text")
    b = enrichment.run_enrichment(spark, join_path(base_dir, "ad_log.parquet"), ranges, join_path(out, "t2"))
    assert (a.located, a.unlocated) == (b.located, b.unlocated)
    assert sorted(r.value for r in spark.read.text(join_path(out, "t1")).collect()) == \
        sorted(r.value for r in spark.read.text(join_path(out, "t2")).collect())


def test_region_report_job_outputs(spark, base_dir):
    from tessera.plans import regional
    out = fresh_path(spark, "test_region_job")
    report, counts = regional.run_region_report(
        spark, join_path(base_dir, "ad_log.parquet"), join_path(base_dir, "ip_ranges.parquet"),
        join_path(base_dir, "region_tiles.parquet"), rejected_tiles_path=join_path(out, "rejected"),
        enriched_path=join_path(out, "enriched"))
    n_report = report.count()
    c = counts.get
    assert n_report > 0 and c["located"] + c["unlocated"] == read_table(spark, base_dir, "ad_log").count()
    assert spark.read.parquet(join_path(out, "enriched")).count() == c["located"]
    rejected = spark.read.parquet(join_path(out, "rejected"))
    tiles = read_table(spark, base_dir, "region_tiles")
    assert rejected.count() + region_tiles_scan(tiles).count() == tiles.count()
    assert rejected.where(F.col("reason").isNull()).count() == 0
