"""Item similarities stored by item, so that a lookup reads one bucket.

Each pair is kept under both of its items, in files bucketed and sorted by item.
A lookup of one item opens the files of its bucket only, and a batch of lookups
joins without moving the stored side.

The files are an external table: :func:`open_pair_index` registers them in any
later session, under the name and bucket count that they were written with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.similarity import PAIR_COLUMNS, both_sides, item_similarity
from tessera.plans.similar import _ratings
from tessera.session import fresh_path

BUCKETS = 64


def store_pair_index(similarity: DataFrame, table: str, path: str, buckets: int = BUCKETS) -> DataFrame:
    """Write (item_a, item_b, similarity, n_pairs) rows as a new bucketed table
    at ``path`` and return it as stored: item_id, partner, similarity, n_pairs."""
    # Scored pairs come by groups of items that share few buckets, so they are written where they are.
    (both_sides(similarity).write.mode("errorifexists").option("path", path)
     .bucketBy(buckets, "item_id").sortBy("item_id").saveAsTable(table))
    return similarity.sparkSession.table(table)


def open_pair_index(spark: SparkSession, table: str, path: str, schema: str, buckets: int = BUCKETS) -> DataFrame:
    """Register files of :func:`store_pair_index` in this session, unless they are, and return them."""
    if not spark.catalog.tableExists(table):
        location = path.replace("'", "\\'")
        spark.sql(f"CREATE TABLE {table} ({schema}) USING parquet CLUSTERED BY (item_id) SORTED BY (item_id) "
                  f"INTO {int(buckets)} BUCKETS LOCATION '{location}'")
    return spark.table(table)


def _as_pairs(index: DataFrame, *more: str) -> DataFrame:
    return index.select(*more, F.least("item_id", "partner").alias("item_a"), F.greatest("item_id", "partner").alias("item_b"),
                        *PAIR_COLUMNS[2:])


def look_up_item(index: DataFrame, item_id: int, min_similarity: float, min_pairs: int) -> DataFrame:
    """Pairs holding ``item_id`` strictly above both thresholds, from its bucket."""
    return _as_pairs(index.where((F.col("item_id") == item_id) & (F.col("similarity") > min_similarity)
                                 & (F.col("n_pairs") > min_pairs)))


def look_up_requests(index: DataFrame, requests: DataFrame) -> DataFrame:
    """The answers to (request_id, item_id, min_similarity, min_pairs) rows."""
    asked = requests.select("request_id", "item_id", F.col("min_similarity").alias("_least"), F.col("min_pairs").alias("_support"))
    found = index.join(asked, "item_id").where((F.col("similarity") > F.col("_least")) & (F.col("n_pairs") > F.col("_support")))
    return _as_pairs(found, "request_id")


def similar_items_from_index(spark: SparkSession, base_dir: str, item_id: int = 1, min_similarity: float = 0.9,
                             min_pairs: int = 20) -> DataFrame:
    """Store all pairs by item, then look one item up in its bucket."""
    path = fresh_path(spark, "pair_index")
    index = store_pair_index(item_similarity(_ratings(spark, base_dir)), f"pairs_{path.rsplit('/', 1)[1]}", path)
    return look_up_item(index, item_id, min_similarity, min_pairs)
