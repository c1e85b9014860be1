"""Daily mean temperature jobs over raw weather lines."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tessera.operators.temperature import (daily_means, daily_quantiles, day_partials, quality_counts,
                                           with_mean)
from tessera.session import fresh_path, join_path
from tessera.sources.sinks import write_tuple_text
from tessera.sources.tables import read_table
from tessera.sources.text import stored_lines
from tessera.sources.weather import filter_valid_int, project_day_temp, with_outcome

WEATHER_CTE = r"""
weather_fields AS (
  SELECT value, CASE WHEN value <> '' AND regexp_full_match(value, ',+') THEN []::VARCHAR[]
                     ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS f
  FROM weather_lines),
weather AS (
  SELECT value, f[2] AS day, TRY_CAST(f[11] AS INTEGER) AS temp,
         CASE WHEN len(f) < 11 THEN 'short'
              WHEN NOT regexp_full_match(f[11], '[+-]?[0-9]+') THEN 'not_integer'
              WHEN TRY_CAST(f[11] AS INTEGER) IS NULL THEN 'overflow'
              ELSE 'valid' END AS outcome
  FROM weather_fields),
valid AS (SELECT value, day, temp FROM weather WHERE outcome = 'valid')
"""


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "weather_lines")


def daily_mean_temperature(spark: SparkSession, input_path: str, lines_format: str = "parquet") -> DataFrame:
    """Truncated integer mean per day of the valid readings at ``input_path``."""
    return daily_means(project_day_temp(stored_lines(spark, input_path, lines_format)))


def daily_mean_temperature_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Truncated integer mean temperature per day."""
    return daily_mean_temperature(spark, join_path(base_dir, "weather_lines.parquet"))


DAILY_MEAN_TEMPERATURE_SQL = f"""WITH {WEATHER_CTE}
SELECT day, (sum(temp)::BIGINT // count(*))::INT AS mean_temp FROM valid GROUP BY day"""


@dataclass
class SavedMeans:
    days: int
    output_path: str
    means: DataFrame


def run_daily_means_saved(spark: SparkSession, input_path: str, output_path: str,
                          lines_format: str = "parquet") -> SavedMeans:
    """Compute the means once (persisted), count the days, save '(day,mean)'
    lines to the new folder, and return the rows.

    The persisted result is reused by all three outputs; the caller unpersists
    ``means`` when done with it.
    """
    partials = day_partials(project_day_temp(stored_lines(spark, input_path, lines_format)))
    means = with_mean(partials).select("day", "mean_temp").persist(StorageLevel.MEMORY_AND_DISK)
    days = means.count()
    write_tuple_text(means, "day", "mean_temp", output_path)
    return SavedMeans(days, output_path, means)


def daily_mean_temperature_saved_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compute daily means once, count days, save text, return the rows."""
    run = run_daily_means_saved(spark, join_path(base_dir, "weather_lines.parquet"),
                                fresh_path(spark, "daily_means"))
    return run.means


def filter_valid_int_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw weather lines with a valid 32-bit temperature."""
    return filter_valid_int(_lines(spark, base_dir))


FILTER_VALID_INT_SQL = f"WITH {WEATHER_CTE} SELECT value FROM valid"


def project_day_temp_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """(day, temp) of every valid weather line."""
    return project_day_temp(_lines(spark, base_dir))


PROJECT_DAY_TEMP_SQL = f"WITH {WEATHER_CTE} SELECT day, temp FROM valid"


def avg_temperature_partials(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-day sum, count and truncated mean of valid temperatures."""
    return with_mean(day_partials(project_day_temp(_lines(spark, base_dir)))).select(
        "day", "temp_sum", "n", "mean_temp")


AVG_TEMPERATURE_PARTIALS_SQL = f"""WITH {WEATHER_CTE}
SELECT day, sum(temp)::BIGINT AS temp_sum, count(*)::BIGINT AS n, (sum(temp)::BIGINT // count(*))::INT AS mean_temp
FROM valid GROUP BY day"""


def result_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of days with at least one valid reading."""
    return project_day_temp(_lines(spark, base_dir)).agg(F.count_distinct("day").alias("days"))


RESULT_COUNT_SQL = f"WITH {WEATHER_CTE} SELECT count(DISTINCT day)::BIGINT AS days FROM valid"


def weather_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weather lines per validation outcome."""
    return quality_counts(with_outcome(_lines(spark, base_dir)))


WEATHER_QUALITY_REPORT_SQL = f"WITH {WEATHER_CTE} SELECT outcome, count(*)::BIGINT AS lines FROM weather GROUP BY 1"


def daily_temperature_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-day reading count and approximate median and 90th percentile."""
    return daily_quantiles(project_day_temp(_lines(spark, base_dir)))
