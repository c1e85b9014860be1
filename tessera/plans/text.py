"""Word-count jobs over text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.words import (count_by_value, distinct_words_estimate, heavy_hitters,
                                     normalized_word_count, sorted_by_word, tokenize_space, tokenize_words,
                                     top_words, word_count)
from tessera.session import fresh_path, join_path, stage
from tessera.sources.sinks import write_text_lines, write_tuple_text
from tessera.sources.tables import read_table, spread
from tessera.sources.text import read_lines, stored_lines

SPACE_TOKENS_CTE = r"""
space_lines AS (
  SELECT value, CASE WHEN value <> '' AND regexp_full_match(value, ' +') THEN []::VARCHAR[]
                     ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END AS t
  FROM book_lines),
space_tokens AS (
  SELECT value, (i - 1)::INT AS pos, t[i] AS token FROM space_lines, range(1, len(t) + 1) r(i))
"""

WORD_TOKENS_CTE = r"""
word_lines AS (
  SELECT value, CASE WHEN value <> '' AND regexp_full_match(value, '[^A-Za-z0-9_]+') THEN []::VARCHAR[]
                     ELSE string_split_regex(regexp_replace(value, '[^A-Za-z0-9_]+$', ''), '[^A-Za-z0-9_]+') END AS t
  FROM book_lines),
word_tokens AS (
  SELECT value, (i - 1)::INT AS pos, lower(t[i]) AS token FROM word_lines, range(1, len(t) + 1) r(i))
"""


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return spread(read_table(spark, base_dir, "book_lines"))


def tokenize_space_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every single-space token with its line and position."""
    return tokenize_space(_lines(spark, base_dir)).select("value", "pos", "token")


TOKENIZE_SPACE_SQL = f"WITH {SPACE_TOKENS_CTE} SELECT value, pos, token FROM space_tokens"


def tokenize_words_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every lower-cased word token with its line and position."""
    return tokenize_words(_lines(spark, base_dir)).select("value", "pos", "token")


TOKENIZE_WORDS_SQL = f"WITH {WORD_TOKENS_CTE} SELECT value, pos, token FROM word_tokens"

WORD_COUNT_SQL = f"WITH {SPACE_TOKENS_CTE} SELECT token AS word, count(*)::BIGINT AS count FROM space_tokens GROUP BY 1"
WORD_COUNT_SORTED_SQL = (f"WITH {WORD_TOKENS_CTE} SELECT token AS word, count(*)::BIGINT AS count "
                         "FROM word_tokens GROUP BY 1 ORDER BY 1")


def run_word_count(spark: SparkSession, input_path: str, output_path: str, lines_format: str = "parquet") -> DataFrame:
    """Count single-space tokens of every line at ``input_path`` and write one
    '(word,count)' line per word to the new folder ``output_path``.

    The counts are stored once; the text is written from them, and they are returned.
    """
    counts = stage(word_count(spread(stored_lines(spark, input_path, lines_format))), "word_counts")
    write_tuple_text(counts, "word", "count", output_path)
    return counts


def word_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count space tokens, save '(word,count)' text to a new work folder, return the counts."""
    return run_word_count(spark, join_path(base_dir, "book_lines.parquet"), fresh_path(spark, "word_count"))


def word_count_sorted(spark: SparkSession, input_path: str, lines_format: str = "parquet") -> DataFrame:
    """Lower-cased word counts, ordered ascending by word."""
    return sorted_by_word(normalized_word_count(spread(stored_lines(spark, input_path, lines_format))))


def word_count_sorted_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-cased word counts ordered by word."""
    return word_count_sorted(spark, join_path(base_dir, "book_lines.parquet"))


def word_count_by_value_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token frequencies returned to the caller as a distributed DataFrame."""
    tokens = tokenize_space(_lines(spark, base_dir)).withColumnRenamed("token", "word")
    return count_by_value(tokens, "word")


def top_words_query(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The k most frequent non-empty words."""
    return top_words(_lines(spark, base_dir), k)


TOP_WORDS_SQL = f"""WITH {WORD_TOKENS_CTE}
SELECT row_number() OVER (ORDER BY count DESC, word)::INT AS rank, word, count FROM (
  SELECT token AS word, count(*)::BIGINT AS count FROM word_tokens WHERE token <> '' GROUP BY 1
  ORDER BY count DESC, word LIMIT 100)"""


def word_heavy_hitters_approx(spark: SparkSession, base_dir: str, phi: float = 0.001) -> DataFrame:
    """Words whose share of all tokens is at least phi."""
    return heavy_hitters(_lines(spark, base_dir), phi)


def distinct_words_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct words and the exact token total."""
    return distinct_words_estimate(_lines(spark, base_dir))


def text_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the stored lines as a text folder and read them back, one row per line."""
    out = fresh_path(spark, "text_lines")
    write_text_lines(read_table(spark, base_dir, "book_lines").select("value"), out)
    return read_lines(spark, out)


TEXT_SCAN_SQL = "SELECT value FROM book_lines"
