"""Sums over the co-ratings of every item pair, formed where a pair's items belong.

The number of co-ratings is quadratic per user, so they are never moved. Items are
dealt into groups, and every two groups meet in a task of their own, to which each
user's ratings of their items are sent in lists. The task forms the pairs and adds
them up as they arrive, so it keeps one row per pair. The partners of an item that
very many users rated are thus spread over as many tasks as there are groups.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Co-ratings between the items of two groups, about.
GROUP_PAIRS = 6_000_000
#: Ratings of one user in a list; longer lists are cut.
LIST_RATINGS = 4000
#: More ratings than a user has.
ALL = (1 << 31) - 1
#: Co-ratings that are added up at once.
CHUNK_PAIRS = 2_000_000

SUMS = ("sxy", "sxx", "syy", "n")
FIELDS = ("item_id", "total", "spread", "times")


def _per_item(ratings: DataFrame) -> DataFrame:
    """One row per user and item. Repeated ratings are given by their sum, number and
    squared deviation, which is 0 for a single one."""
    total, times = F.sum("rating"), F.count("*")
    return (ratings.where("user_id IS NOT NULL AND item_id IS NOT NULL").groupBy("user_id", "item_id")
            .agg(total.alias("total"), (F.sum(F.col("rating") * F.col("rating")) - total * total / times).alias("spread"),
                 times.cast("int").alias("times")))


def _add_up(keys: np.ndarray, sums: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else order
    return keys[starts], [np.add.reduceat(s[order], starts) if len(starts) else s for s in sums]


def _lists(batch: pa.RecordBatch, side: str) -> tuple[np.ndarray, list[np.ndarray]]:
    """The lengths of one side's lists, and its fields end to end."""
    columns = [batch.column(f"{side}_{name}") for name in FIELDS]
    return (columns[0].value_lengths().to_numpy(zero_copy_only=False).astype(np.int64),
            [c.flatten().to_numpy(zero_copy_only=False) for c in columns])


def _co_ratings(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Keys and sums of the pairs of each own item with the first ``reach`` listed ones."""
    own_lengths, own = _lists(batch, "own")
    lengths, listed = _lists(batch, "list")
    row = np.repeat(np.arange(len(lengths)), own_lengths)
    reach = np.clip(batch.column("reach").flatten().to_numpy(zero_copy_only=False), 0, lengths[row]).astype(np.int64)
    first, ends = (np.cumsum(lengths) - lengths)[row], np.cumsum(reach)
    start = 0
    while start < len(row):
        done = ends[start] - reach[start]
        stop = max(start + 1, int(np.searchsorted(ends, done + CHUNK_PAIRS, "right")))
        times = reach[start:stop]
        a = np.repeat(np.arange(start, stop), times)
        b = np.arange(len(a)) + np.repeat(first[start:stop] - (ends[start:stop] - times - done), times)
        (item_a, x, dx, nx), (item_b, y, dy, ny) = [c[a] for c in own], [c[b] for c in listed]
        nx, ny = nx.astype(np.float64), ny.astype(np.float64)
        xx, yy = (dx + x * x / nx) * ny, (dy + y * y / ny) * nx
        low, high = np.minimum(item_a, item_b), np.maximum(item_a, item_b)
        turned = item_a > item_b
        keys = (low.astype(np.int64) << 32) | (high.astype(np.int64) + (1 << 31))
        sums = [x * y, np.where(turned, yy, xx), np.where(turned, xx, yy), nx * ny]
        apart = item_a != item_b
        yield _add_up(keys, sums) if apart.all() else _add_up(keys[apart], [s[apart] for s in sums])
        start = stop


def _sum_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys, sums = np.empty(0, np.int64), [np.empty(0)] * len(SUMS)
    waiting, n_waiting = [], 0

    def merged() -> tuple[np.ndarray, list[np.ndarray]]:
        runs = [(keys, sums), *waiting]
        return _add_up(np.concatenate([k for k, _ in runs]), [np.concatenate(s) for s in zip(*(s for _, s in runs), strict=True)])

    for batch in batches:
        for found in _co_ratings(batch):
            waiting.append(found)
            n_waiting += len(found[0])
            if n_waiting > max(CHUNK_PAIRS, len(keys) // 2):
                keys, sums = merged()
                waiting, n_waiting = [], 0
    keys, sums = merged()
    for i in range(0, len(keys), 100_000):
        part = slice(i, i + 100_000)
        ends = (keys[part] >> 32).astype(np.int32), ((keys[part] & 0xFFFFFFFF) - (1 << 31)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [*map(pa.array, ends), *(pa.array(s[part]) for s in sums[:3]), pa.array(np.rint(sums[3][part]).astype(np.int64))],
            ["item_a", "item_b", *SUMS])


def _groups(ratings: DataFrame, n_pairs: int) -> int:
    """Into how many groups items are dealt: a power of two, so that a group's items
    also fall into few buckets of a table that is bucketed by item."""
    tasks = 1 + max(n_pairs // GROUP_PAIRS, ratings.sparkSession.sparkContext.defaultParallelism)
    return 1 << (math.isqrt(2 * tasks) - 1).bit_length()


def _placed(ratings: DataFrame, groups: int) -> DataFrame:
    """The rows of :func:`_per_item`, numbered from 0 for each user and group of items."""
    group = F.pmod(F.hash("item_id"), F.lit(groups)).alias("_group")
    place = F.row_number().over(Window.partitionBy("user_id", "_group").orderBy("item_id")) - 1
    # Few ratings make many lists, so their number of tasks follows that of the groups.
    return _per_item(ratings.repartition(groups * groups, "user_id")).select("*", group).withColumn("_place", place)


def _spread_pairs(own: DataFrame, listed: DataFrame, tasks: int, task: Column, reach: Callable[[Column], Column]) -> DataFrame:
    """The sums of the pairs of each row of ``own`` with the same user's rows of
    ``listed``. Two groups meet in ``task``, unless it is NULL, and ``reach`` tells from
    a row's place how many of the other group's rows it is paired with."""
    own = own.groupBy("user_id", "_group").agg(F.collect_list(F.struct(*FIELDS, "_place")).alias("_own"))
    listed = (listed.groupBy("user_id", F.col("_group").alias("_other"), F.floor(F.col("_place") / LIST_RATINGS).alias("_cut"))
              .agg(F.sort_array(F.collect_list(F.struct("_place", *FIELDS))).alias("_list")))
    before = (F.col("_cut") * LIST_RATINGS).cast("int")
    sent = (own.join(listed, "user_id").withColumn("_task", task)
            .withColumn("reach", F.transform("_own._place", lambda place: reach(place) - before))
            .where(F.col("_task").isNotNull() & (F.array_max("reach") > 0))
            .select("_task", "reach", *(F.col(f"_own.{name}").alias(f"own_{name}") for name in FIELDS),
                    *(F.col(f"_list.{name}").alias(f"list_{name}") for name in FIELDS)))
    return (sent.repartitionById(tasks, "_task").drop("_task")
            .mapInArrow(_sum_pairs, "item_a int, item_b int, sxy double, sxx double, syy double, n bigint"))


def pair_sums(ratings: DataFrame) -> DataFrame:
    """Per (item_a, item_b) with item_a < item_b that a user rated both: the sums sxy,
    sxx and syy over the user's pairs of ratings, and their number n. One row per pair."""
    per_user = ratings.groupBy("user_id").agg(F.count("*").alias("_n"))
    n_pairs = per_user.agg(F.sum(F.col("_n") * (F.col("_n") - 1) / 2)).first()[0] or 0
    groups = _groups(ratings, int(n_pairs))
    placed = _placed(ratings, groups)
    group, other = F.col("_group"), F.col("_other")
    task = F.when(group <= other, (other * (other + 1) / 2).cast("int") + group)
    # Within a group, those before an item are its partners.
    return _spread_pairs(placed, placed, groups * (groups + 1) // 2, task,
                         lambda place: F.when(group == other, place).otherwise(ALL))


def pair_sums_between(new: DataFrame, earlier: DataFrame) -> DataFrame:
    """The same sums over pairs of one new and one earlier rating of a user. A pair
    may have two rows, which add up."""
    counts = earlier.groupBy("user_id").agg(F.count("*").cast("double").alias("_n"))
    n_pairs = new.join(counts, "user_id").agg(F.sum("_n")).first()[0] or 0
    groups = _groups(new, int(n_pairs))
    return _spread_pairs(_placed(new, groups), _placed(earlier, groups), groups * groups,
                         F.col("_group") * groups + F.col("_other"), lambda place: F.lit(ALL))
