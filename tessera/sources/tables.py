"""Reading the input tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tessera.session import join_path


class MissingInputError(FileNotFoundError):
    """An input table or folder that a job needs does not exist."""


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table, raising MissingInputError when the path does not exist."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            raise MissingInputError(f"input not found: {path}") from exc
        raise


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return read_parquet(spark, join_path(base_dir, f"{name}.parquet"))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster when its scan has fewer partitions
    than the cluster has cores (a small file stored as one row group is read
    by one task). Large inputs already have many partitions and are returned
    unchanged, so no shuffle is added where the data is big."""
    if df.isStreaming:
        return df
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def read_log(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The ad log from a Parquet table (seq, received_at, source_file, line) or
    from raw delivered text files (``fmt='text'``), where each line is a record;
    text records have no sequence number or arrival time, and source_file is
    the file they were read from."""
    if fmt == "parquet":
        return read_parquet(spark, path)
    if fmt != "text":
        raise ValueError(f"unknown log format: {fmt}")
    lines = spark.read.text(path)
    return lines.select(F.lit(None).cast("bigint").alias("seq"),
                        F.lit(None).cast("timestamp").alias("received_at"),
                        F.input_file_name().alias("source_file"),
                        F.col("value").alias("line"))
