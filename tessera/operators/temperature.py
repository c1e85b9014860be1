"""Daily mean temperatures from mergeable (sum, count) partials.

Sums are 64-bit, so they never wrap, and the mean is the integer quotient
truncated toward zero (``div``): {-3, -4} gives -3. Partials from any split of
the input add up, so the result does not depend on partitioning or batching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def day_partials(day_temp: DataFrame) -> DataFrame:
    """Per day: temp_sum (BIGINT) and n."""
    return day_temp.groupBy("day").agg(F.sum(F.col("temp").cast("bigint")).alias("temp_sum"),
                                       F.count("temp").alias("n"))


def merge_partials(partials: DataFrame) -> DataFrame:
    """Add partials of the same day together."""
    return partials.groupBy("day").agg(F.sum("temp_sum").alias("temp_sum"), F.sum("n").alias("n"))


def with_mean(partials: DataFrame) -> DataFrame:
    """Add mean_temp = temp_sum div n (truncated toward zero) as INT."""
    return partials.withColumn("mean_temp", F.expr("CAST(temp_sum div n AS INT)"))


def daily_means(day_temp: DataFrame) -> DataFrame:
    """Truncated integer mean per day."""
    return with_mean(day_partials(day_temp)).select("day", "mean_temp")


def quality_counts(with_outcome: DataFrame) -> DataFrame:
    """Lines per validation outcome."""
    return with_outcome.groupBy("outcome").agg(F.count("*").alias("lines"))


def daily_quantiles(day_temp: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per day: n and approximate p50 and p90 (values that occur in the day).

    ``percentile_approx`` keeps a bounded sketch per group, so a day with a
    huge number of readings costs the same memory as any other.
    """
    q = F.percentile_approx("temp", [0.5, 0.9], accuracy)
    return (day_temp.groupBy("day").agg(F.count("*").alias("n"), q.alias("_q"))
            .select("day", "n", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90")))
