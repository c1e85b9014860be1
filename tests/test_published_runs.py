"""Incremental enrichment shows whole runs only; running counts come from the stream's state."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.plans.incremental import enrich_new_files, enriched_output, run_counts
from tessera.session import fresh_path, join_path
from tessera.streaming import jobs


def test_a_stopped_run_shows_nothing_until_its_work_is_done(spark, base_dir):
    work = fresh_path(spark, "test_published_runs")
    landing, out, ranges = join_path(work, "landing", "*"), join_path(work, "out"), join_path(base_dir, "ip_ranges.parquet")
    log = spark.read.parquet(join_path(base_dir, "ad_log.parquet")).dropDuplicates(["seq"]).limit(900)
    log.repartition(3).write.parquet(join_path(work, "landing", "1"))
    done = []

    def stop_in_second(batch_id: int) -> None:
        done.append(batch_id)
        if len(done) == 2:
            raise RuntimeError("stopped for the test")

    with pytest.raises(Exception, match="stopped for the test"):
        enrich_new_files(spark, landing, ranges, out, max_files_per_batch=1, after_batch=stop_in_second)
    assert len(done) == 2
    assert enriched_output(spark, out).count() == run_counts(spark, out).count() == 0
    enrich_new_files(spark, landing, ranges, out, max_files_per_batch=1)
    counts = run_counts(spark, out).agg(F.sum("located"), F.sum("unlocated")).first()
    rows = enriched_output(spark, out)
    assert sum(counts) == 900 and rows.count() == counts[0] == rows.select("seq").distinct().count() > 0


def test_running_counts_are_read_from_the_state(spark):
    work = fresh_path(spark, "test_stream_state")
    out = join_path(work, "out")
    lines = spark.createDataFrame([("a b",)], "value string")
    for i in range(4):
        lines.write.parquet(join_path(work, "landing", str(i)))
    stream = jobs.read_stream(spark, join_path(work, "landing", "*"), lines.schema, max_files_per_batch=1)
    assert jobs.word_count_view(spark, out).count() == 0
    jobs.stream_word_count(spark, stream, out)
    counts = jobs.word_count_view(spark, out)
    assert {tuple(r) for r in counts.collect()} == {("a", 4), ("b", 4)}
    # The state is read by its own partitions, however many batches made it.
    assert counts.rdd.getNumPartitions() <= int(spark.conf.get("spark.sql.shuffle.partitions"))
