"""Keeping the item-pair similarity table current as rating batches arrive.

State, all in one folder:

* ``partials/`` - per batch, the pair sums (sxy, sxx, syy, n) the batch adds;
* ``seen/`` - per batch, the valid ratings it brought (each user's history);
* markers written last, through :mod:`tessera.streaming.batches`.

A new batch pairs its ratings with each other and with the same users'
ratings from committed batches; its pair sums are appended. Because the sums
only add, the current table is the per-pair total over committed batches,
and a pair untouched by a batch keeps its value. A batch whose marker exists
is skipped, so a restarted run never applies a batch twice; an interrupted
batch has no marker and is redone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from tessera.operators.pair_sums import pair_sums, pair_sums_between
from tessera.operators.similarity import similarity_from_partials
from tessera.operators.sizing import broadcast_if_small
from tessera.session import join_path, stage
from tessera.sources.ratings import ratings_scan
from tessera.streaming.batches import commit_batch, committed, new_attempt, read_committed, write_batch

RATING_SCHEMA = StructType([StructField("user_id", IntegerType()), StructField("item_id", IntegerType()),
                            StructField("rating", DoubleType())])
PARTIALS_SCHEMA = StructType([StructField("item_a", IntegerType()), StructField("item_b", IntegerType()),
                              StructField("sxy", DoubleType()), StructField("sxx", DoubleType()),
                              StructField("syy", DoubleType()), StructField("n", LongType())])


def is_applied(spark: SparkSession, state_dir: str, batch_name: str) -> bool:
    """Whether the batch of that name is already part of the table."""
    marks = committed(spark, join_path(state_dir, "seen"))
    return not marks.where(F.col("metrics") == batch_name).isEmpty()


def apply_batch(spark: SparkSession, state_dir: str, batch_name: str, lines: DataFrame) -> bool:
    """Merge one batch of raw rating lines; returns False when it was already applied."""
    if is_applied(spark, state_dir, batch_name):
        return False
    seen_dir = join_path(state_dir, "seen")
    partials_dir = join_path(state_dir, "partials")
    done = committed(spark, seen_dir)
    batch_no = (done.agg(F.max("batch_id")).first()[0] or 0) + 1
    new = stage(ratings_scan(lines), "ratings")
    # Only the batch's users need their history: filter it against them (a
    # broadcast semi-join when a count bounds them) before pairing, so other
    # users' history is dropped at the scan instead of shuffled.
    users = new.select("user_id").distinct()
    users = broadcast_if_small(users, users.count())
    earlier = (read_committed(spark, seen_dir, RATING_SCHEMA).select("user_id", "item_id", "rating")
               .join(users, "user_id", "left_semi"))
    attempt = new_attempt()
    write_batch(pair_sums(new).unionByName(pair_sums_between(new, earlier)), partials_dir, batch_no, attempt)
    write_batch(new, seen_dir, batch_no, attempt)
    run_id = uuid.uuid4().hex
    # One marker commits both tables: the partial sums are read by its attempt.
    commit_batch(spark, seen_dir, batch_no, attempt, run_id, batch_name)
    return True


def current_similarity(spark: SparkSession, state_dir: str) -> DataFrame:
    """The similarity table over every applied batch."""
    parts = read_committed(spark, join_path(state_dir, "partials"), PARTIALS_SCHEMA, join_path(state_dir, "seen"))
    totals = parts.groupBy("item_a", "item_b").agg(F.sum("sxy").alias("sxy"), F.sum("sxx").alias("sxx"),
                                                   F.sum("syy").alias("syy"), F.sum("n").alias("n"))
    return similarity_from_partials(totals)
