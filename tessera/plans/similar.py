"""Similar-items jobs: parse ratings, score co-rated pairs, answer lookups.

The pair-score table is written once and reused by every later lookup, so the
quadratic self-join runs once per rating snapshot, not once per question.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.model import held_out_predictions
from tessera.operators.similarity import (co_rated_pairs, item_rating_summary, item_similarity, pair_partials,
                                          pairs_with_item, similar_items, similar_items_batch, similarity_clusters,
                                          similarity_from_partials, strong_pairs_sampled, top_similar_items)
from tessera.session import fresh_path, join_path, stage
from tessera.sources.ratings import parsed_ratings, ratings_line_counts, ratings_rejected, ratings_scan
from tessera.sources.tables import read_parquet, read_table
from tessera.sources.text import stored_lines

RATINGS_CTE = r"""
rating_fields AS (
  SELECT value,
         CASE WHEN value <> '' AND regexp_full_match(value, '\t+') THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, '\t+$', ''), chr(9)) END AS f
  FROM rating_lines),
ratings AS (
  SELECT TRY_CAST(f[1] AS INTEGER) AS user_id, TRY_CAST(f[2] AS INTEGER) AS item_id,
         TRY_CAST(f[3] AS DOUBLE) AS rating
  FROM rating_fields
  WHERE len(f) >= 3 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND regexp_full_match(f[2], '[+-]?[0-9]+')
    AND regexp_full_match(f[3], '[+-]?[0-9]+(\.[0-9]+)?')
    AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL),
pairs AS (
  SELECT a.user_id, a.item_id AS item_a, b.item_id AS item_b, a.rating AS rating_a, b.rating AS rating_b
  FROM ratings a JOIN ratings b ON a.user_id = b.user_id AND a.item_id < b.item_id),
similarity AS (
  SELECT item_a, item_b,
         CASE WHEN sqrt(sum(rating_a * rating_a)) * sqrt(sum(rating_b * rating_b)) = 0 THEN 0.0
              ELSE sum(rating_a * rating_b) / (sqrt(sum(rating_a * rating_a)) * sqrt(sum(rating_b * rating_b))) END
           AS similarity,
         count(*)::BIGINT AS n_pairs
  FROM pairs GROUP BY item_a, item_b)
"""


def _ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return ratings_scan(read_table(spark, base_dir, "rating_lines"))


def ratings_scan_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write unparsable lines and the counts of valid and invalid ones aside,
    and return the typed ratings."""
    lines = read_table(spark, base_dir, "rating_lines")
    ratings_line_counts(lines).write.mode("errorifexists").parquet(fresh_path(spark, "ratings_counts"))
    ratings_rejected(lines).write.mode("errorifexists").parquet(fresh_path(spark, "ratings_rejected"))
    return ratings_scan(lines)


RATINGS_SCAN_SQL = f"WITH {RATINGS_CTE} SELECT user_id, item_id, rating FROM ratings"


def co_rated_pairs_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every pair of one user's ratings on two items, smaller item first."""
    return co_rated_pairs(_ratings(spark, base_dir))


CO_RATED_PAIRS_SQL = f"WITH {RATINGS_CTE} SELECT user_id, item_a, item_b, rating_a, rating_b FROM pairs"


def store_pair_table(spark: SparkSession, ratings_path: str, pair_table_path: str) -> DataFrame:
    """Score every co-rated pair of the ratings at ``ratings_path``, write the
    table for later lookups, and return it as stored."""
    item_similarity(ratings_scan(read_parquet(spark, ratings_path))).write.mode("errorifexists").parquet(
        pair_table_path)
    return read_parquet(spark, pair_table_path)


def item_similarity_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every co-rated pair, store the table and return it."""
    return store_pair_table(spark, join_path(base_dir, "rating_lines.parquet"), fresh_path(spark, "item_similarity"))


ITEM_SIMILARITY_SQL = f"WITH {RATINGS_CTE} SELECT item_a, item_b, similarity, n_pairs FROM similarity"


def similar_items_query(spark: SparkSession, base_dir: str, item_id: int = 1, min_similarity: float = 0.9,
                        min_pairs: int = 20) -> DataFrame:
    """One lookup: pairs holding an item above similarity and support thresholds,
    scored from that item's raters alone."""
    scores = similarity_from_partials(pair_partials(pairs_with_item(_ratings(spark, base_dir), item_id)))
    return similar_items(scores, item_id, min_similarity, min_pairs)


SIMILAR_ITEMS_SQL = (f"WITH {RATINGS_CTE} SELECT item_a, item_b, similarity, n_pairs FROM similarity "
                     "WHERE (item_a = 1 OR item_b = 1) AND similarity > 0.9 AND n_pairs > 20")


@dataclass
class SimilarItemsRun:
    pair_table_path: str
    valid_lines: int
    invalid_lines: int
    answers: DataFrame


def run_similar_items(spark: SparkSession, ratings_path: str, requests_path: str, pair_table_path: str,
                      rejected_path: str | None = None, lines_format: str = "parquet") -> SimilarItemsRun:
    """Parse ratings, store the pair-score table, and answer every request.

    Unparsable lines go to ``rejected_path`` when given. The answers read the
    stored table, so later lookups can reuse it without re-pairing.
    """
    lines = stage(parsed_ratings(stored_lines(spark, ratings_path, lines_format)), "parsed_ratings")
    counts = ratings_line_counts(lines).first()
    if rejected_path:
        ratings_rejected(lines).write.mode("errorifexists").parquet(rejected_path)
    item_similarity(ratings_scan(lines)).write.mode("errorifexists").parquet(pair_table_path)
    pairs = read_parquet(spark, pair_table_path)
    answers = similar_items_batch(pairs, read_parquet(spark, requests_path))
    return SimilarItemsRun(pair_table_path, counts["valid_lines"], counts["invalid_lines"], answers)


def similar_items_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score pairs, store the table, and answer every stored request in one pass."""
    run = run_similar_items(spark, join_path(base_dir, "rating_lines.parquet"),
                            join_path(base_dir, "similarity_requests.parquet"),
                            fresh_path(spark, "item_similarity"), fresh_path(spark, "ratings_rejected"))
    return run.answers


SIMILAR_ITEMS_JOB_SQL = (f"WITH {RATINGS_CTE} SELECT q.request_id, s.item_a, s.item_b, s.similarity, s.n_pairs "
                         "FROM similarity s JOIN similarity_requests q ON q.item_id IN (s.item_a, s.item_b) "
                         "WHERE s.similarity > q.min_similarity AND s.n_pairs > q.min_pairs")


def top_similar_items_query(spark: SparkSession, base_dir: str, k: int = 10, min_pairs: int = 10) -> DataFrame:
    """For every item, its k most similar partners with enough co-ratings."""
    return top_similar_items(item_similarity(_ratings(spark, base_dir)), k, min_pairs)


TOP_SIMILAR_ITEMS_SQL = f"""WITH {RATINGS_CTE},
sides AS (SELECT item_a AS item_id, item_b AS partner, similarity, n_pairs FROM similarity
          UNION ALL SELECT item_b, item_a, similarity, n_pairs FROM similarity)
SELECT item_id, rank::INT AS rank, partner AS similar_item_id, similarity, n_pairs FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY similarity DESC, n_pairs DESC, partner) AS rank
  FROM sides WHERE n_pairs > 10) WHERE rank <= 10"""


def similar_item_clusters(spark: SparkSession, base_dir: str, min_similarity: float = 0.95,
                          min_pairs: int = 20) -> DataFrame:
    """Connected components of the strong-similarity graph."""
    return similarity_clusters(spark, item_similarity(_ratings(spark, base_dir)), min_similarity, min_pairs)


SIMILAR_ITEM_CLUSTERS_SQL = f"""WITH RECURSIVE {RATINGS_CTE},
edges AS (SELECT item_a AS s, item_b AS d FROM similarity WHERE similarity > 0.95 AND n_pairs > 20
          UNION SELECT item_b, item_a FROM similarity WHERE similarity > 0.95 AND n_pairs > 20),
reach(node, other) AS (SELECT s, s FROM edges UNION SELECT r.node, e.d FROM reach r JOIN edges e ON r.other = e.s),
comp AS (SELECT node, min(other) AS cluster_id FROM reach GROUP BY node)
SELECT node AS item_id, cluster_id, count(*) OVER (PARTITION BY cluster_id)::BIGINT AS cluster_size FROM comp"""


def item_similarity_approx(spark: SparkSession, base_dir: str, min_similarity: float = 0.9,
                           min_pairs: int = 20) -> DataFrame:
    """Strong pairs among those that a sample of the users suggests."""
    return strong_pairs_sampled(_ratings(spark, base_dir), min_similarity, min_pairs)


def item_rating_summary_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ratings, distinct raters and mean rating per item."""
    return item_rating_summary(_ratings(spark, base_dir))


ITEM_RATING_SUMMARY_SQL = f"""WITH {RATINGS_CTE}
SELECT item_id, count(*)::BIGINT AS n_ratings, count(DISTINCT user_id)::BIGINT AS n_users, avg(rating) AS mean_rating
FROM ratings GROUP BY item_id"""


def rating_prediction_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out predictions of an ALS model trained on the other ratings:
    user_id, item_id, rating, prediction."""
    return held_out_predictions(_ratings(spark, base_dir))
