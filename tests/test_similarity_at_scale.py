"""Similarity joins that stay in bounds: heavy users, candidates, stored pairs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tessera.operators import similarity
from tessera.plans import pair_index
from tests.compare import normalised, spark_rows

SCHEMA = "user_id int, item_id int, rating double"


def ratings_of(spark, seed=1):
    """One user with a third of all ratings, repeated rows, and many light users."""
    random.seed(seed)
    heavy = [(0, random.randrange(150), random.randrange(11) / 2) for _ in range(400)]
    light = [(random.randrange(1, 90), random.randrange(60), random.randrange(11) / 2) for _ in range(800)]
    return spark.createDataFrame(heavy + light + heavy[:5], SCHEMA)


def test_heavy_users_are_joined_in_blocks(spark):
    ratings = ratings_of(spark)
    blocked = similarity.co_rated_pairs(ratings, block_rows=50)
    assert normalised(spark_rows(blocked)) == normalised(spark_rows(similarity.co_rated_pairs(ratings)))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        tasks = (similarity.co_rated_pairs(ratings, block_rows=50).where("user_id = 0")
                 .groupBy(F.spark_partition_id().alias("task")).count().collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    total = sum(r["count"] for r in tasks)
    assert len(tasks) >= 6 and max(r["count"] for r in tasks) < total / 2


def test_one_item_needs_no_other_pairs(spark):
    ratings = ratings_of(spark)
    want = similarity.co_rated_pairs(ratings).where("7 IN (item_a, item_b)")
    assert normalised(spark_rows(similarity.pairs_with_item(ratings, 7))) == normalised(spark_rows(want))


def test_few_candidates_hold_most_strong_pairs(spark):
    # Ten groups of three items that the same 60 users rate alike, and many items that meet by chance.
    random.seed(2)
    rows = [(100 * g + u, 3 * g + i, float(3 + u % 3)) for g in range(10) for u in range(60) for i in range(3)]
    rows += [(random.randrange(1000), random.randrange(1000, 3000), 4.0) for _ in range(12_000)]
    ratings = spark.createDataFrame(rows, SCHEMA)
    strong = similarity.item_similarity(ratings).where("similarity > 0.9 AND n_pairs > 20")
    want, got = normalised(spark_rows(strong)), normalised(spark_rows(similarity.strong_pairs_sampled(ratings)))
    assert got <= want and sum(got.values()) >= 0.9 * sum(want.values()) > 0
    co_rated = similarity.item_similarity(ratings).count()
    assert similarity.candidate_pairs(ratings, 20).count() < co_rated / 20


def test_lookup_reads_one_bucket(spark, tmp_path):
    scores = similarity.item_similarity(ratings_of(spark))
    path = str(tmp_path / "index")
    index = pair_index.store_pair_index(scores, "pairs_by_item", path, buckets=16)
    try:
        found = pair_index.look_up_item(index, 7, 0.5, 1)
        assert normalised(spark_rows(found)) == normalised(spark_rows(similarity.similar_items(scores, 7, 0.5, 1)))
        # The plan names the chosen buckets only where it keeps their partitioning.
        spark.conf.set("spark.sql.sources.bucketing.autoBucketedScan.enabled", "false")
        plan = pair_index.look_up_item(index, 7, 0.5, 1)._jdf.queryExecution().executedPlan().toString()
        assert "SelectedBucketsCount: 1 out of 16" in plan
        requests = spark.createDataFrame([(1, 7, 0.5, 1), (2, 7, 0.9, 0), (3, 9999, 0.0, 0), (4, 12, 0.0, 2)],
                                         "request_id long, item_id int, min_similarity double, min_pairs int")
        answers = pair_index.look_up_requests(index, requests)
        assert normalised(spark_rows(answers)) == normalised(spark_rows(similarity.similar_items_batch(scores, requests)))
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in index.schema)
        spark.sql("DROP TABLE pairs_by_item")
        again = pair_index.open_pair_index(spark, "pairs_by_item", path, schema, buckets=16)
        assert normalised(spark_rows(again.where("item_id < partner").drop("item_id", "partner"))) == \
            normalised(spark_rows(scores.select("similarity", "n_pairs")))
    finally:
        spark.conf.unset("spark.sql.sources.bucketing.autoBucketedScan.enabled")
        spark.sql("DROP TABLE IF EXISTS pairs_by_item")
