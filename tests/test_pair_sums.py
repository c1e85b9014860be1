"""Sums per item pair that are formed without moving the co-ratings."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql import functions as F

from tessera.operators import pair_sums, similarity
from tessera.session import stage
from tessera.sources import ratings
from tests.compare import normalised, spark_rows

SCHEMA = "user_id int, item_id int, rating double"


def made_up_ratings(spark, seed, users=30):
    """Repeated ratings, negative ids and one user with a tenth of all rows."""
    random.seed(seed)
    rows = [(random.randrange(users), random.randrange(-20, 40), random.randrange(-2, 11) / 2) for _ in range(600)]
    rows += [(-1, random.randrange(-20, 40), 3.5) for _ in range(60)]
    return spark.createDataFrame(rows + rows[:20] + [(None, 1, 2.0), (3, None, 2.0)], SCHEMA)


def test_sums_equal_those_of_all_co_ratings(spark, monkeypatch):
    rated = made_up_ratings(spark, 1)
    want = similarity.pair_partials(similarity.co_rated_pairs(rated))
    assert normalised(spark_rows(pair_sums.pair_sums(rated))) == normalised(spark_rows(want))
    monkeypatch.setattr(pair_sums, "LIST_RATINGS", 7)
    monkeypatch.setattr(pair_sums, "GROUP_PAIRS", 500)
    assert normalised(spark_rows(pair_sums.pair_sums(rated))) == normalised(spark_rows(want))


def test_a_long_list_is_paired_in_chunks(monkeypatch):
    def lists(values, kind):
        return pa.array([values], pa.list_(kind))

    listed, own = [9, 7, 5, 3], [7, 5, 3]
    kinds = pa.int32(), pa.float64(), pa.float64(), pa.int32()
    sides = [("own", own), ("list", listed)]
    columns = {f"{side}_{name}": lists(values, kind) for side, items in sides for name, values, kind in
               zip(pair_sums.FIELDS, (items, [float(i) for i in items], [0.0] * len(items), [1] * len(items)), kinds, strict=True)}
    batch = pa.RecordBatch.from_pydict({"reach": lists([1, 2, 3], pa.int32()), **columns})
    monkeypatch.setattr(pair_sums, "CHUNK_PAIRS", 2)
    rows = pa.Table.from_batches(pair_sums._sum_pairs(iter([batch, batch]))).to_pylist()
    assert [tuple(r.values()) for r in rows] == [(a, b, 2.0 * a * b, 2.0 * a * a, 2.0 * b * b, 2)
                                                 for a, b in [(3, 5), (3, 7), (3, 9), (5, 7), (5, 9), (7, 9)]]


def test_no_shuffle_by_pair(spark):
    plan = similarity.item_similarity(made_up_ratings(spark, 3))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(item_a" not in plan


def test_stored_parse_serves_all_readers(spark):
    lines = spark.createDataFrame([("1\t2\t3.5",), ("1\t2",), ("x\t2\t3",)], "value string")
    parsed = stage(ratings.parsed_ratings(lines), "test_parsed_ratings")
    assert [tuple(r) for r in ratings.ratings_scan(parsed).collect()] == [(1, 2, 3.5)]
    assert {r.value for r in ratings.ratings_rejected(parsed).collect()} == {"1\t2", "x\t2\t3"}
    assert tuple(ratings.ratings_line_counts(parsed).first()) == (1, 2)
    assert "split" not in ratings.ratings_scan(parsed)._jdf.queryExecution().optimizedPlan().toString()


def test_partners_of_a_popular_item_are_spread(spark, monkeypatch):
    monkeypatch.setattr(pair_sums, "GROUP_PAIRS", 500)
    rated = spark.createDataFrame([(u, i, 3.0) for u in range(200) for i in (0, 1 + u, 201 + u, 401 + u)], SCHEMA)
    tasks = pair_sums.pair_sums(rated).where("item_a = 0").groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 2 and max(r["count"] for r in tasks) < 400


def test_pairs_of_a_task_fall_into_few_buckets(spark):
    scores = similarity.item_similarity(made_up_ratings(spark, 4))
    ends = scores.select(F.spark_partition_id().alias("task"), F.explode(F.array("item_a", "item_b")).alias("item_id"))
    quarters = ends.groupBy("task").agg(F.countDistinct(F.pmod(F.hash("item_id"), F.lit(4))).alias("n"))
    assert max(r.n for r in quarters.collect()) <= 2
