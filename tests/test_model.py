"""The rating model on small ratings with planted structure, built here."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tessera.operators.model import held_out_predictions, rmse


def test_model_learns_planted_structure(spark):
    rng = random.Random(3)
    users = [(rng.choice([-1.0, 1.0]), u) for u in range(120)]
    items = [(rng.choice([-1.0, 1.0]), i) for i in range(60)]
    rows = []
    for su, u in users:
        for si, i in items:
            if rng.random() < 0.5:
                rows.append((u, i, 3.0 + 1.5 * su * si + rng.gauss(0, 0.2)))
    ratings = spark.createDataFrame(rows, "user_id int, item_id int, rating double")
    preds = held_out_predictions(ratings, rank=4, reg=0.05, max_iter=15)
    mean = preds.agg(F.avg("rating")).first()[0]
    baseline = rmse(preds.withColumn("m", F.lit(mean)), predicted="m")
    assert preds.count() > 0
    assert rmse(preds) < 0.5 * baseline
