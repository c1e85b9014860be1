"""Word frequencies over text lines.

Counting is a ``groupBy(word).count()``, which Spark combines per task before
the shuffle, so a very frequent word never moves more than one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.text import space_tokens, word_tokens


def tokenize(lines: DataFrame, tokens, value: str = "value") -> DataFrame:
    """One row per token occurrence: the source line, its 0-based position and the token."""
    return lines.select(value, F.posexplode(tokens(F.col(value))).alias("pos", "token"))


def tokenize_space(lines: DataFrame, value: str = "value") -> DataFrame:
    """Single-space tokens with positions."""
    return tokenize(lines, space_tokens, value)


def tokenize_words(lines: DataFrame, value: str = "value") -> DataFrame:
    """Lower-cased word tokens with positions."""
    return tokenize(lines, word_tokens, value)


def count_tokens(lines: DataFrame, tokens, value: str = "value") -> DataFrame:
    """(word, count) for every distinct token."""
    return (lines.select(F.explode(tokens(F.col(value))).alias("word"))
            .groupBy("word").agg(F.count("*").alias("count")))


def word_count(lines: DataFrame, value: str = "value") -> DataFrame:
    """Counts of single-space tokens, compared exactly."""
    return count_tokens(lines, space_tokens, value)


def count_by_value(df: DataFrame, *cols: str) -> DataFrame:
    """Frequency of each distinct value of ``cols``, left distributed."""
    return df.groupBy(*cols).agg(F.count("*").alias("count"))


def normalized_word_count(lines: DataFrame, value: str = "value") -> DataFrame:
    """Counts of lower-cased word tokens."""
    return count_tokens(lines, word_tokens, value)


def sorted_by_word(counts: DataFrame) -> DataFrame:
    """Ascending by word in binary order (a range-partitioned sort)."""
    return counts.orderBy(F.col("word").asc())


def non_empty_words(lines: DataFrame, value: str = "value") -> DataFrame:
    """Lower-cased word tokens, the empty token left out."""
    return (lines.select(F.explode(word_tokens(F.col(value))).alias("word"))
            .where(F.col("word") != ""))


def top_words(lines: DataFrame, k: int = 100, value: str = "value") -> DataFrame:
    """The k most frequent non-empty normalised words, ties by word ascending.

    ``orderBy(...).limit(k)`` is planned as a per-task top-k followed by a
    single merge of at most k rows per task; only those k rows are ranked.
    """
    counts = non_empty_words(lines, value).groupBy("word").agg(F.count("*").alias("count"))
    order = [F.col("count").desc(), F.col("word").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "word", "count")


def heavy_hitters(lines: DataFrame, phi: float = 0.001, value: str = "value") -> DataFrame:
    """Every non-empty normalised word whose share of all tokens is at least ``phi``.

    Counts are exact (a combining aggregation), which meets any error
    allowance. The token total is one scalar computed first; the counts are
    then filtered against it, so no row ever meets a one-row side table.
    """
    words = non_empty_words(lines, value)
    total = words.agg(F.count("*")).first()[0]
    counts = words.groupBy("word").agg(F.count("*").alias("est_count"))
    return counts.where(F.col("est_count") >= F.lit(total * phi)).select("word", "est_count")


def distinct_words_estimate(lines: DataFrame, lg_k: int = 16, value: str = "value") -> DataFrame:
    """HyperLogLog estimate of distinct non-empty words (DataSketches HLL, relative
    error about 0.4% at the default size), and the exact token total. Each task
    builds one sketch of at most 2^lg_k registers; only sketches are shuffled."""
    return non_empty_words(lines, value).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("word", lg_k)), F.lit(0)).cast("bigint")
        .alias("distinct_words"),
        F.count("*").alias("tokens"))
