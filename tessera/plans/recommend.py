"""Item recommendations from raw rating lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.reports import top_k_per_group
from tessera.operators.similarity import both_sides, item_similarity
from tessera.plans.similar import RATINGS_CTE
from tessera.session import fresh_path, join_path, stage
from tessera.sources.ratings import parsed_ratings, ratings_rejected, ratings_scan
from tessera.sources.tables import read_parquet


def item_neighbours(similarity: DataFrame, k: int = 10, min_pairs: int = 10) -> DataFrame:
    """(item_id, partner, similarity): each item's ``k`` most similar partners
    among pairs rated together more than ``min_pairs`` times."""
    order = [F.round("similarity", 9).desc(), F.col("n_pairs").desc(), F.col("partner").asc()]
    pairs = both_sides(similarity.where(F.col("n_pairs") > min_pairs))
    return top_k_per_group(pairs, "item_id", order, k).select("item_id", "partner", "similarity")


def recommendations(ratings: DataFrame, neighbours: DataFrame, k: int = 10) -> DataFrame:
    """(user_id, rank, item_id, score): per user the ``k`` best items not yet
    rated. An item scores the sum of similarity times mean rating over the
    user's rated items that have it as a neighbour."""
    rated = ratings.groupBy("user_id", "item_id").agg(F.avg("rating").alias("rating"))
    near = neighbours.groupBy("item_id").agg(F.collect_list(F.struct("partner", "similarity")).alias("near"))
    # A rated item is its own candidate with no score, which marks it for removal.
    own = F.array(F.struct(F.col("item_id").alias("item_id"), F.lit(None).cast("double").alias("score")))
    scored = F.transform(F.coalesce("near", F.array()),
                         lambda n: F.struct(n["partner"].alias("item_id"), (n["similarity"] * F.col("rating")).alias("score")))
    candidates = (rated.join(near, "item_id", "left").select("user_id", F.explode(F.concat(own, scored)).alias("c"))
                  .groupBy("user_id", F.col("c.item_id").alias("item_id"))
                  .agg(F.sum("c.score").alias("score"), F.count_if(F.col("c.score").isNull()).alias("_rated"))
                  .where("_rated = 0"))
    return (top_k_per_group(candidates, "user_id", [F.round("score", 6).desc(), F.col("item_id").asc()], k)
            .select("user_id", "rank", "item_id", "score"))


def run_recommendations(spark: SparkSession, ratings_path: str, out_path: str, rejected_path: str) -> DataFrame:
    """Write every user's recommendations to ``out_path`` and return them as
    stored; lines that do not parse go to ``rejected_path``."""
    lines = stage(parsed_ratings(read_parquet(spark, ratings_path)), "parsed_ratings")
    ratings_rejected(lines).write.mode("errorifexists").parquet(rejected_path)
    ratings = ratings_scan(lines)
    neighbours = stage(item_neighbours(item_similarity(ratings)), "neighbours")
    recommendations(ratings, neighbours).write.mode("errorifexists").parquet(out_path)
    return read_parquet(spark, out_path)


def recommend_items_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best items for every user among those the user has not rated."""
    return run_recommendations(spark, join_path(base_dir, "rating_lines.parquet"), fresh_path(spark, "recommendations"),
                               fresh_path(spark, "ratings_rejected"))


RECOMMEND_ITEMS_SQL = f"""WITH {RATINGS_CTE},
sides AS (
  SELECT item_a AS item_id, item_b AS partner, similarity, n_pairs FROM similarity WHERE n_pairs > 10
  UNION ALL SELECT item_b, item_a, similarity, n_pairs FROM similarity WHERE n_pairs > 10),
neighbours AS (
  SELECT * FROM sides QUALIFY row_number() OVER (
    PARTITION BY item_id ORDER BY round(similarity, 9) DESC, n_pairs DESC, partner) <= 10),
rated AS (SELECT user_id, item_id, avg(rating) AS rating FROM ratings GROUP BY user_id, item_id),
scores AS (
  SELECT r.user_id, n.partner AS item_id, sum(n.similarity * r.rating) AS score
  FROM rated r JOIN neighbours n ON n.item_id = r.item_id GROUP BY r.user_id, n.partner)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 6) DESC, item_id)::INT AS rank, item_id, score
FROM scores s WHERE NOT EXISTS (SELECT 1 FROM rated r WHERE r.user_id = s.user_id AND r.item_id = s.item_id)
QUALIFY rank <= 10"""
