"""Staged tables leave nothing behind but themselves."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from tessera.session import SHUFFLE_CLEANUP, stage


def shuffle_files(spark) -> set[str]:
    blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllBlocks()
    return {name for name in blocks.mkString(" ").split() if name.startswith("shuffle_")}


def test_shuffle_files_go_when_a_table_is_staged(spark):
    before, setting = shuffle_files(spark), spark.conf.get(SHUFFLE_CLEANUP)
    counts = spark.range(1000).groupBy((F.col("id") % 100).alias("k")).count()
    both = counts.join(counts.withColumnRenamed("count", "again"), "k")
    staged = stage(both, "staged")
    deadline = time.time() + 20
    while shuffle_files(spark) - before and time.time() < deadline:
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert spark.conf.get(SHUFFLE_CLEANUP) == setting
    assert staged.count() == both.count() == 100
