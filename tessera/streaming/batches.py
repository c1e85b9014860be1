"""Append-only, exactly-once batch outputs.

Each attempt at a batch writes its rows to a folder of its own,
``data/batch_id=<n>/attempt=<id>``, and then a marker
``markers/batch_id=<n>/attempt=<id>`` holding the batch's metrics. A batch
counts only once its marker exists. If a run stops between the two writes,
the rows of that attempt are ignored; if it stops after the marker but before
the stream records the batch, the replay writes a second, identical attempt,
and readers use exactly one attempt per batch (the smallest id). Nothing is
overwritten or deleted.

Running counts need no output of their own: they are the state of a streaming
aggregation, and :func:`read_state` reads it as of the last completed batch,
at a cost that does not grow with the number of batches.
"""

from __future__ import annotations

import uuid
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tessera.session import join_path

MARKER_SCHEMA = StructType([
    StructField("run_id", StringType()), StructField("metrics", StringType()),
    StructField("batch_id", LongType()), StructField("attempt", StringType()),
])


def new_attempt() -> str:
    """A fresh id for one attempt at writing a batch."""
    return uuid.uuid4().hex


def write_batch(df: DataFrame, base: str, batch_id: int, attempt: str) -> None:
    """Write a batch attempt's rows to their own new folder."""
    df.write.mode("errorifexists").parquet(join_path(base, "data", f"batch_id={batch_id}", f"attempt={attempt}"))


def commit_batch(spark: SparkSession, base: str, batch_id: int, attempt: str, run_id: str,
                 metrics: str = "") -> None:
    """Mark a batch attempt complete, with its metrics."""
    marker = spark.createDataFrame([(run_id, metrics)], "run_id string, metrics string")
    marker.coalesce(1).write.mode("errorifexists").parquet(
        join_path(base, "markers", f"batch_id={batch_id}", f"attempt={attempt}"))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = getattr(spark.sparkContext, "_jvm", None)
    if jvm is not None:
        hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
        fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        return bool(fs.exists(hadoop_path))
    try:
        spark.read.format("binaryFile").load(path).select("path").limit(1).collect()
        return True
    except Exception:
        return False


def committed(spark: SparkSession, base: str) -> DataFrame:
    """One marker row per committed batch: batch_id, attempt, run_id, metrics."""
    path = join_path(base, "markers")
    if not path_exists(spark, path):
        return spark.createDataFrame([], MARKER_SCHEMA)
    markers = spark.read.schema(MARKER_SCHEMA).parquet(path)
    return (markers.groupBy("batch_id")
            .agg(F.min_by(F.struct("attempt", "run_id", "metrics"), F.col("attempt")).alias("_m"))
            .select("batch_id", "_m.attempt", "_m.run_id", "_m.metrics"))


def publish(spark: SparkSession, base: str) -> None:
    """Show readers of :func:`published` every batch committed so far, all at once."""
    last = committed(spark, base).agg(F.max("batch_id").alias("last_batch")).first().last_batch
    if last is not None:
        spark.createDataFrame([(last,)], "last_batch bigint").coalesce(1).write.mode("errorifexists").parquet(
            join_path(base, "published", f"run={uuid.uuid4().hex}"))


def published(spark: SparkSession, base: str, rows: DataFrame) -> DataFrame:
    """Those of ``rows`` whose batch_id has been published."""
    path = join_path(base, "published")
    if not path_exists(spark, path):
        return rows.limit(0)
    last = spark.read.schema("last_batch bigint").parquet(path).agg(F.max("last_batch")).first()[0]
    return rows.where(F.col("batch_id") <= F.lit(last))


def read_committed(spark: SparkSession, base: str, schema: StructType, markers: str | None = None) -> DataFrame:
    """Rows of every committed batch, one attempt each, with batch_id. The
    markers are those in ``base``, or in the folder ``markers`` where another
    table of the same attempts is committed last."""
    full = StructType(schema.fields + [StructField("batch_id", LongType()), StructField("attempt", StringType())])
    path = join_path(base, "data")
    if not path_exists(spark, path):
        return spark.createDataFrame([], full).drop("attempt")
    data = spark.read.schema(full).parquet(path)
    chosen = committed(spark, markers or base).select("batch_id", "attempt")
    return data.join(chosen, ["batch_id", "attempt"], "left_semi").drop("attempt")


def read_state(spark: SparkSession, checkpoint: str, keys: StructType, values: StructType) -> DataFrame:
    """The groups of a streaming aggregation as its last completed batch left
    them: its grouping columns ``keys``, and its sums and counts in the order of
    ``values``. Before the first batch there are none."""
    if not path_exists(spark, join_path(checkpoint, "state", "0")):
        return spark.createDataFrame([], StructType(keys.fields + values.fields))
    state = spark.read.format("statestore").load(checkpoint)
    return state.select(F.col("key").cast(keys).alias("k"), F.col("value").cast(values).alias("v")).select("k.*", "v.*")
