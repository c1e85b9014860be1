"""Rating prediction with alternating least squares (Spark ML's ALS).

The model is the global mean rating plus a low-rank factorisation of the
residuals: ALS factorises the sparse user x item residual matrix into user and
item factors, partitioned in blocks across the cluster. A prediction is the
mean plus the dot product of the user's and item's factors, clipped to the
observed rating range. With strong regularisation the factors stay near zero
when the ratings carry no structure, so the model never does much worse than
predicting the mean. Users or items unseen in training get no prediction
(``coldStartStrategy='drop'``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class RatingModel:
    factors: ALSModel
    mean: float
    low: float
    high: float

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``prediction`` to rows with user_id and item_id."""
        raw = self.factors.transform(pairs)
        # Users and items without ratings have no factors: the mean is all that is known.
        residual = F.when(F.isnan("prediction"), F.lit(0.0)).otherwise(F.col("prediction"))
        clipped = F.least(F.greatest(residual + F.lit(self.mean), F.lit(self.low)), F.lit(self.high))
        return raw.withColumn("prediction", clipped.cast("double"))


def train_rating_model(ratings: DataFrame, rank: int = 5, max_iter: int = 10, reg: float = 0.5,
                       seed: int = 7) -> RatingModel:
    """Fit the mean-plus-factors model on (user_id, item_id, rating) rows."""
    stats = ratings.agg(F.avg("rating").alias("m"), F.min("rating").alias("lo"), F.max("rating").alias("hi")).first()
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg, userCol="user_id", itemCol="item_id",
              ratingCol="_residual", coldStartStrategy="nan", seed=seed)
    factors = als.fit(ratings.withColumn("_residual", F.col("rating") - F.lit(stats["m"])))
    return RatingModel(factors, stats["m"], stats["lo"], stats["hi"])


def split_by_hash(ratings: DataFrame, test_fraction: float = 0.2) -> tuple[DataFrame, DataFrame]:
    """Deterministic train/test split by a hash of user and item, so that all
    ratings of a pair, and every recomputed row, land on the same side."""
    bucket = F.pmod(F.xxhash64("user_id", "item_id"), F.lit(1000))
    cut = int(test_fraction * 1000)
    return ratings.where(bucket >= cut), ratings.where(bucket < cut)


def held_out_predictions(ratings: DataFrame, test_fraction: float = 0.2, **params) -> DataFrame:
    """Train on most rows and predict the held-out rows:
    user_id, item_id, rating, prediction."""
    train, test = split_by_hash(ratings, test_fraction)
    model = train_rating_model(train, **params)
    return model.predict(test).select("user_id", "item_id", "rating", "prediction")


def rmse(predictions: DataFrame, actual: str = "rating", predicted: str = "prediction") -> float:
    """Root mean squared error between two columns."""
    return predictions.agg(F.sqrt(F.avg(F.pow(F.col(actual) - F.col(predicted), 2)))).first()[0]
