"""Item-to-item cosine similarity over co-raters.

For every pair of items rated by the same user, the pair's rows are the user's
rating pairs; similarity is ``sum(x*y) / (sqrt(sum(x^2)) * sqrt(sum(y^2)))``
over those rows only, 0.0 when the denominator is 0, and ``n_pairs`` counts
the rows (repeated ratings multiply).

The pairs are inherently quadratic per user. The scores only need four sums per
pair, which :mod:`tessera.operators.pair_sums` forms without moving any pair.
Where the rating pairs themselves are asked for, users with very many ratings are
joined in blocks: their ratings are dealt into blocks of bounded size and every
two blocks meet on a key of their own, so one user's pairs spread over many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.components import connected_components
from tessera.operators.pair_sums import pair_sums
from tessera.operators.sizing import DEFAULT_BROADCAST_ROWS, broadcast_if_small
from tessera.session import stage

PAIR_COLUMNS = ("item_a", "item_b", "similarity", "n_pairs")


#: Ratings of one user that are paired within one task.
BLOCK_ROWS = 4000


def co_rated_pairs(ratings: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Every two rating rows of one user on items a < b: user_id, item_a,
    item_b, rating_a, rating_b.

    Users with more than ``block_rows`` ratings are joined block by block; each
    rating of theirs is sent once per block, and no pair arises twice.
    """
    per_user = ratings.groupBy("user_id").agg(F.count("*").alias("_n")).where(F.col("_n") > block_rows)
    heavy = per_user.select("user_id", F.ceil(F.col("_n") / block_rows).alias("_blocks"))
    n_heavy = heavy.count()
    keys, first, second = ["user_id"], [], []
    if n_heavy:
        ratings = (ratings.join(broadcast_if_small(heavy, n_heavy), "user_id", "left")
                   .withColumn("_blocks", F.coalesce("_blocks", F.lit(1)))
                   .withColumn("_own", F.pmod(F.xxhash64("item_id", "rating"), "_blocks")))
        every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_blocks") - 1))
        keys += ["_block_a", "_block_b"]
        first = [F.col("_own").alias("_block_a"), every.alias("_block_b")]
        second = [F.col("_own").alias("_block_b"), every.alias("_block_a")]
    a = ratings.select("user_id", F.col("item_id").alias("item_a"), F.col("rating").alias("rating_a"), *first)
    b = ratings.select("user_id", F.col("item_id").alias("item_b"), F.col("rating").alias("rating_b"), *second)
    return (a.join(b, keys).where(F.col("item_a") < F.col("item_b"))
            .select("user_id", "item_a", "item_b", "rating_a", "rating_b"))


def pairs_with_item(ratings: DataFrame, item_id: int) -> DataFrame:
    """The rows of :func:`co_rated_pairs` that hold ``item_id``, found from that
    item's own ratings without forming any other pair."""
    own = ratings.where(F.col("item_id") == item_id).select("user_id", F.col("rating").alias("_own"))
    others = ratings.where(F.col("item_id") != item_id).join(own, "user_id")
    first = F.col("item_id") > item_id

    def side(if_first, otherwise, name):
        return F.when(first, if_first).otherwise(otherwise).alias(name)

    item = F.lit(item_id).cast(ratings.schema["item_id"].dataType)
    return others.select("user_id", side(item, F.col("item_id"), "item_a"), side(F.col("item_id"), item, "item_b"),
                         side(F.col("_own"), F.col("rating"), "rating_a"), side(F.col("rating"), F.col("_own"), "rating_b"))


def pair_partials(pairs: DataFrame) -> DataFrame:
    """Per (item_a, item_b): sxy, sxx, syy and n, which add up across batches."""
    x, y = F.col("rating_a"), F.col("rating_b")
    return pairs.groupBy("item_a", "item_b").agg(
        F.sum(x * y).alias("sxy"), F.sum(x * x).alias("sxx"), F.sum(y * y).alias("syy"),
        F.count("*").alias("n"))


def similarity_from_partials(partials: DataFrame) -> DataFrame:
    """Cosine similarity and support from per-pair sums; 0.0 for a zero denominator."""
    denom = F.sqrt("sxx") * F.sqrt("syy")
    return partials.select("item_a", "item_b",
                           F.when(denom == 0, F.lit(0.0)).otherwise(F.col("sxy") / denom).alias("similarity"),
                           F.col("n").alias("n_pairs"))


def item_similarity(ratings: DataFrame) -> DataFrame:
    """(item_a, item_b, similarity, n_pairs) for every co-rated pair."""
    return similarity_from_partials(pair_sums(ratings))


def similar_items(similarity: DataFrame, item_id: int, min_similarity: float, min_pairs: int) -> DataFrame:
    """Pairs holding ``item_id`` with similarity and support strictly above the thresholds."""
    return similarity.where(((F.col("item_a") == item_id) | (F.col("item_b") == item_id))
                            & (F.col("similarity") > min_similarity) & (F.col("n_pairs") > min_pairs))


def similar_items_batch(similarity: DataFrame, requests: DataFrame,
                        broadcast_limit_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Answer many lookups in one pass.

    Each pair is listed once under each of its two items and equi-joined to the
    requests on the item; each request's thresholds then filter. The request
    table is broadcast when a count shows it is small.
    """
    sides = similarity.select(*PAIR_COLUMNS, F.explode(F.array("item_a", "item_b")).alias("_item"))
    req = requests.select("request_id", F.col("item_id").alias("_item"), "min_similarity", "min_pairs")
    req = broadcast_if_small(req, requests.count(), broadcast_limit_rows)
    return (sides.join(req, "_item")
            .where((F.col("similarity") > F.col("min_similarity")) & (F.col("n_pairs") > F.col("min_pairs")))
            .select("request_id", *PAIR_COLUMNS))


def both_sides(similarity: DataFrame) -> DataFrame:
    """Each pair seen from both of its items: item_id, partner, similarity, n_pairs."""
    # One scan of the pair table: each pair emits both orientations.
    sides = F.array(F.struct(F.col("item_a").alias("item_id"), F.col("item_b").alias("partner")),
                    F.struct(F.col("item_b").alias("item_id"), F.col("item_a").alias("partner")))
    return (similarity.select(F.explode(sides).alias("_s"), "similarity", "n_pairs")
            .select("_s.item_id", "_s.partner", "similarity", "n_pairs"))


def top_similar_items(similarity: DataFrame, k: int = 10, min_pairs: int = 10) -> DataFrame:
    """For each item, its k most similar partners among pairs with n_pairs > min_pairs.

    ``row_number() <= k`` is planned with a per-task group limit before the
    shuffle, so a very popular item sends at most k rows per task.
    """
    w = Window.partitionBy("item_id").orderBy(F.col("similarity").desc(), F.col("n_pairs").desc(),
                                              F.col("partner").asc())
    return (both_sides(similarity).where(F.col("n_pairs") > min_pairs)
            .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("item_id", "rank", F.col("partner").alias("similar_item_id"), "similarity", "n_pairs"))


def similarity_clusters(spark: SparkSession, similarity: DataFrame, min_similarity: float = 0.95,
                        min_pairs: int = 20) -> DataFrame:
    """item_id, cluster_id (smallest item in its component) and cluster_size
    for every item with at least one strong link."""
    edges = (similarity.where((F.col("similarity") > min_similarity) & (F.col("n_pairs") > min_pairs))
             .select(F.col("item_a").alias("src"), F.col("item_b").alias("dst")))
    comp = connected_components(spark, edges)
    sizes = comp.groupBy("component").agg(F.count("*").alias("cluster_size"))
    return (comp.join(sizes, "component")
            .select(F.col("node").alias("item_id"), F.col("component").alias("cluster_id"), "cluster_size"))


#: Co-ratings by sampled users that make a pair a candidate, and by any single user.
SAMPLED_HITS, ONE_USER_HITS = 2, 3


def sampled_share(min_pairs: int, missed: float = 0.04) -> float:
    """The smallest share of users, in hundredths, whose sample shows a pair with
    more than ``min_pairs`` co-ratings SAMPLED_HITS times but for a chance of
    ``missed``, whether its users give one each or the most that is not counted alone."""
    most = ONE_USER_HITS - 1
    for percent in range(1, 100):
        none = [(1 - percent / 100) ** math.ceil((min_pairs + 1) / each) for each in (1, most)]
        one = (min_pairs + 1) * percent / 100 * (1 - percent / 100) ** min_pairs
        if max(none[0] + one, none[1]) <= missed:
            return percent / 100
    return 1.0


def candidate_pairs(ratings: DataFrame, min_pairs: int) -> DataFrame:
    """(item_a, item_b) of pairs that may have more than ``min_pairs`` co-ratings.

    They are judged by a sample of the users, the same one on every run. A user
    who rated the items repeatedly adds several co-ratings at once; pairs that
    one user alone makes likely are all found, from the repeated items.
    """
    share = sampled_share(min_pairs)
    sampled = F.pmod(F.xxhash64("user_id"), F.lit(100)) < round(100 * share)
    hits = SAMPLED_HITS if share < 1 else 1
    found = pair_sums(ratings.where(sampled)).where(F.col("n") >= hits).select("item_a", "item_b")
    times = ratings.groupBy("user_id", "item_id").agg(F.count("*").alias("_times"))
    repeated = times.where("_times > 1").select("user_id", F.col("item_id").alias("_again"), F.col("_times").alias("_more"))
    alone = (times.join(repeated, "user_id").where((F.col("item_id") != F.col("_again")) & (F.col("_times") * F.col("_more") >= ONE_USER_HITS))
             .select(F.least("item_id", "_again").alias("item_a"), F.greatest("item_id", "_again").alias("item_b")))
    return found.union(alone).distinct()


def score_pairs(ratings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Exact similarity of the given (item_a, item_b) only.

    Ratings of items in none of the pairs are left out first. Looking each pair's
    ratings up instead would move those of a popular item once per partner.
    """
    items = pairs.select(F.explode(F.array("item_a", "item_b")).alias("item_id")).distinct()
    return (similarity_from_partials(pair_sums(ratings.join(items, "item_id", "left_semi")))
            .join(pairs, ["item_a", "item_b"], "left_semi"))


def strong_pairs_sampled(ratings: DataFrame, min_similarity: float = 0.9, min_pairs: int = 20) -> DataFrame:
    """Pairs above both thresholds, found among the candidates of a user sample.

    Scores are exact. A pair just above ``min_pairs`` is missed with a chance of
    at most 4 %, one with more support hardly ever.
    """
    return (score_pairs(ratings, stage(candidate_pairs(ratings, min_pairs), "candidates"))
            .where((F.col("similarity") > min_similarity) & (F.col("n_pairs") > min_pairs)))


def item_rating_summary(ratings: DataFrame) -> DataFrame:
    """n_ratings, n_users and mean_rating per item."""
    return ratings.groupBy("item_id").agg(F.count("*").alias("n_ratings"),
                                          F.countDistinct("user_id").alias("n_users"),
                                          F.avg("rating").alias("mean_rating"))
