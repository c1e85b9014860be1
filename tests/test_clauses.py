"""Rules whose expected values are worked out by hand."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from tessera.functions.geo import haversine_km
from tessera.functions.text import space_tokens, word_tokens
from tessera.operators.components import connected_components
from tessera.operators.model import split_by_hash, train_rating_model
from tessera.plans import incremental_similarity as incremental
from tessera.sources.tiles import region_tiles_scan
from tessera.streaming import batches


def test_components_of_a_long_chain_and_a_hub(spark):
    chain = [*range(2, 301), 1]
    hub = [(1000, n) for n in range(1001, 1100)]
    edges = spark.createDataFrame([*zip(chain, chain[1:], strict=False), *hub, (5000, 5000), (None, 7)], "src long, dst long")
    got = {r.node: r.component for r in connected_components(spark, edges).collect()}
    assert got == {n: 1 for n in chain} | {n: 1000 for n in range(1000, 1100)} | {5000: 5000}
    assert connected_components(spark, edges.limit(0)).count() == 0


def test_tokenisers_are_linear_in_runs_of_separators(spark):
    lines = spark.createDataFrame([(" " * 200_000 + "x",), ("," * 200_000 + "x",), ("ж" * 200_000 + "x",)], "t string")
    start = time.monotonic()
    sizes = [(len(r.s), len(r.w)) for r in lines.select(space_tokens(F.col("t")).alias("s"), word_tokens(F.col("t")).alias("w")).collect()]
    assert sizes == [(200_001, 2), (1, 2), (1, 2)]
    assert time.monotonic() - start < 20


def test_null_coordinates_and_null_regions(spark):
    row = spark.range(1).select(haversine_km(F.lit(1.0), F.lit(None).cast("double"), F.lit(1.0), F.lit(2.0)).alias("d"),
                                haversine_km(F.lit(1.0), F.lit(2.0), F.lit(1.0), F.lit(2.0)).alias("z")).first()
    assert (row.d, row.z) == (None, 0.0)
    tiles = spark.createDataFrame([(None, "12"), ("A", "4"), ("A", "")], "region string, quadkey string")
    assert [tuple(r) for r in region_tiles_scan(tiles).collect()] == [(None, "12")]


def test_held_out_pairs_are_unseen_and_all_predicted(spark):
    rows = [(u, i, float((u + i + k) % 5)) for u in range(30) for i in range(20) for k in range(2)]
    ratings = spark.createDataFrame(rows, "user_id int, item_id int, rating double")
    train, test = split_by_hash(ratings)
    assert test.count() > 0 and train.join(test, ["user_id", "item_id"]).count() == 0
    unseen = spark.createDataFrame([(999, 1), (1, 999)], "user_id int, item_id int")
    model = train_rating_model(train, max_iter=2)
    assert [round(r.prediction, 6) for r in model.predict(unseen).collect()] == [round(model.mean, 6)] * 2


def test_similarity_survives_a_stop_between_its_two_tables(spark, tmp_path, monkeypatch):
    line = lambda user, item, rating: (f"{user}\t{item}\t{rating}\t1",)
    first = spark.createDataFrame([line(1, 1, 4), line(1, 2, 5)], "value string")
    second = spark.createDataFrame([line(2, 3, 2), line(2, 4, 1)], "value string")

    def stopped(*_):
        raise KeyboardInterrupt

    for attempts in (("a", "b", "c"), ("c", "b", "a")):
        state, names = str(tmp_path / attempts[0]), iter(attempts)
        monkeypatch.setattr(incremental, "new_attempt", lambda names=names: next(names))
        monkeypatch.setattr(incremental, "commit_batch", stopped)
        try:
            incremental.apply_batch(spark, state, "first", first)
        except KeyboardInterrupt:
            pass
        monkeypatch.setattr(incremental, "commit_batch", batches.commit_batch)
        assert incremental.apply_batch(spark, state, "second", second)
        assert incremental.apply_batch(spark, state, "first", first)
        assert not incremental.apply_batch(spark, state, "first", first)
        pairs = {(r.item_a, r.item_b, r.n_pairs) for r in incremental.current_similarity(spark, state).collect()}
        assert pairs == {(1, 2, 1), (3, 4, 1)}
