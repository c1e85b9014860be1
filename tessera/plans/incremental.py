"""Incremental enrichment of newly delivered log files.

Delivered files land in a folder (Parquet with the log's columns). Each run
is a Structured Streaming query with an ``availableNow`` trigger over that
folder: the stream's checkpoint records which files are done, so a run picks
up exactly the files not yet completed, and a run that stopped part-way
resumes with its unfinished batch. Every batch's enriched rows and its
located/unlocated counts are committed through :mod:`tessera.streaming.batches`,
so none is ever counted twice. Readers see a run's output only when the whole
run is complete: its last step publishes all its batches with one marker. What a
stopped run had finished is published with the run that ends its work.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from tessera.plans.enrichment import ENRICHED_SCHEMA, observed_enrichment
from tessera.session import join_path, work_dir
from tessera.sources.ranges import ip_ranges_scan
from tessera.sources.tables import read_parquet
from tessera.streaming.batches import commit_batch, committed, new_attempt, publish, published, read_committed, write_batch

LOG_SCHEMA = StructType([
    StructField("seq", LongType()), StructField("received_at", TimestampType()),
    StructField("source_file", StringType()), StructField("line", StringType()),
])


def enrich_new_files(spark: SparkSession, landing_glob: str, ranges_path: str, output_dir: str,
                     max_files_per_batch: int | None = None,
                     after_batch: Callable[[int], None] | None = None) -> str:
    """Enrich every delivered file not yet completed; returns this run's id.

    ``landing_glob`` names the delivered files (a folder or a glob such as
    ``landing/*``). ``after_batch`` is called with each batch id once its rows
    are written and before its commit marker, which lets callers stop a run
    at that point.
    """
    run_id = uuid.uuid4().hex
    work_dir(spark)
    # Validated once per run and read by every micro-batch.
    valid = ip_ranges_scan(read_parquet(spark, ranges_path)).checkpoint()
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    stream = reader.parquet(landing_glob)

    def process(batch: DataFrame, batch_id: int) -> None:
        attempt = new_attempt()
        obs = Observation(f"enrich_{batch_id}_{attempt}")
        write_batch(observed_enrichment(batch, valid, obs), output_dir, batch_id, attempt)
        counts = obs.get
        if after_batch:
            after_batch(batch_id)
        commit_batch(spark, output_dir, batch_id, attempt, run_id,
                     json.dumps({"located": counts.get("located", 0), "unlocated": counts.get("unlocated", 0)}))

    query = (stream.writeStream.foreachBatch(process)
             .option("checkpointLocation", join_path(output_dir, "_checkpoint"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    publish(spark, output_dir)
    return run_id


def enriched_output(spark: SparkSession, output_dir: str) -> DataFrame:
    """The enriched rows of every completed run."""
    return published(spark, output_dir, read_committed(spark, output_dir, ENRICHED_SCHEMA)).select(*[f.name for f in ENRICHED_SCHEMA.fields])


def run_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Located and unlocated counts per run, over its published batches."""
    m = published(spark, output_dir, committed(spark, output_dir))
    return (m.select("run_id", F.get_json_object("metrics", "$.located").cast("bigint").alias("located"),
                     F.get_json_object("metrics", "$.unlocated").cast("bigint").alias("unlocated"))
            .groupBy("run_id").agg(F.sum("located").alias("located"), F.sum("unlocated").alias("unlocated")))
