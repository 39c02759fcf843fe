"""Incremental enrichment and running totals over landed deliveries (Structured Streaming).

Landed lines arrive as Parquet files in a landing folder. A file stream source picks up new
files per micro-batch and records what it has read in the query's checkpoint, so a restart
resumes where it stopped. Two sink patterns keep results exactly once:

- Enriched rows go to a Parquet file sink, whose commit log makes replayed batches invisible.
- Running totals are stateful aggregations in update mode. Each micro-batch writes its changed
  keys to its own `_batch=<id>` folder, overwriting it if the batch is replayed; the current
  totals are the latest change per key.

No watermark is set: late deliveries count whenever they arrive, and state is bounded by the
number of keys (states, deliveries, payers), not by rows.
"""

from __future__ import annotations

import math
import threading

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from taxflow.functions import parse_int
from taxflow.operators import clean as C
from taxflow.operators import enrich as E

ORIGIN = ("file_name", "line_no", "loaded_at")
ENRICHED_STREAM_COLUMNS = ["file_name", "line_no", "loaded_at", "state", "city", "tax", "year", "zip", "households"]


def read_deliveries(spark: SparkSession, landing_path: str, schema: StructType,
                    files_per_batch: int = 1) -> DataFrame:
    """A stream of landed lines from the Parquet files arriving under `landing_path`."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing_path))


def enrich_stream(lines: DataFrame, directory: E.Directory) -> DataFrame:
    """Clean and enrich a stream of landed lines against a checked, static directory."""
    rows = E.clean_and_enrich(lines, directory, keep=ORIGIN)
    return rows.select(*ENRICHED_STREAM_COLUMNS)


def append_to_table(rows: DataFrame, out_path: str, checkpoint: str, available_now: bool = True,
                    partitions: int | None = None) -> StreamingQuery:
    """Append a stream to a Parquet table, exactly once."""
    writer = rows.writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    spark = rows.sparkSession
    return _start_with_partitions(spark, writer.outputMode("append"), partitions or state_partitions(spark))


def state_partitions(spark: SparkSession) -> int:
    """State partitions for running totals: one per core of the cluster.

    A stateful query keeps its partition count for life (it is stored in the checkpoint), so it
    is chosen from the cluster's parallelism rather than from a per-job shuffle setting.
    """
    return max(1, spark.sparkContext.defaultParallelism)


def keyed_totals(rows: DataFrame, keys: list[str | Column], aggs: list[Column], changes_path: str,
                 checkpoint: str, available_now: bool = True, partitions: int | None = None,
                 changed: Column | None = None) -> StreamingQuery:
    """Maintain running aggregates per key; each micro-batch writes its changed keys, or those of
    them that satisfy `changed`."""
    spark = rows.sparkSession
    totals = rows.groupBy(*keys).agg(*aggs)
    totals = totals if changed is None else totals.where(changed)

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes_path}/_batch={batch_id}")

    writer = (totals.writeStream.outputMode("update").foreachBatch(write_changes)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return _start_with_partitions(spark, writer, partitions or state_partitions(spark))


_START_LOCK = threading.Lock()


def _start_with_partitions(spark: SparkSession, writer, partitions: int) -> StreamingQuery:
    """Start a stateful query with `partitions` state partitions; the session keeps its setting.

    The query copies the session's settings when it starts, so the partition count only needs
    to be in place for the start; starts are serialised so two of them never interleave.
    """
    key = "spark.sql.shuffle.partitions"
    with _START_LOCK:
        before = spark.conf.get(key)
        spark.conf.set(key, str(partitions))
        try:
            return writer.start()
        finally:
            spark.conf.set(key, before)


def read_changes(spark: SparkSession, changes_path: str, schema: StructType) -> DataFrame:
    """What the micro-batches of a `keyed_totals` query wrote, with the number of each as `_batch`."""
    schema = StructType([*schema.fields, StructField("_batch", LongType())])
    try:
        return spark.read.schema(schema).parquet(changes_path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def latest_totals(spark: SparkSession, changes_path: str, keys: list[str], schema: StructType) -> DataFrame:
    """Current totals: for every key, its change from the latest micro-batch."""
    changes = read_changes(spark, changes_path, schema)
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "_batch").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def run(query: StreamingQuery) -> None:
    """Run a triggered query to completion, raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def files_per_batch(n_files: int, batches: int = 4) -> int:
    """Files per micro-batch so that `n_files` landed files pass in about `batches` batches."""
    return max(1, math.ceil(n_files / batches))


# Aggregates of the running totals --------------------------------------------------------------

def state_tax_aggs() -> list[Column]:
    """Counted tax (32-bit integer text only) and enriched rows."""
    return [F.sum(parse_int("tax")).cast("bigint").alias("sum_tax"), F.count("*").alias("n_rows")]


def hourly_delivery_keys() -> list[Column]:
    """Keys of per-delivery counts: the clock hour of arrival (as stored), file and arrival."""
    return [F.window("loaded_at", "1 hour").start.alias("window_start"), F.col("file_name"), F.col("loaded_at")]


def payer_aggs() -> list[Column]:
    """First arrival time and number of clean lines of a payer."""
    return [F.min("loaded_at").alias("first_loaded_at"), F.count("*").alias("n_lines")]


def first_arrival_aggs() -> list[Column]:
    """Time of the micro-batch (`batch`) that first held a payer, and the earliest arrival within it."""
    return [F.min(F.struct("batch", F.col("loaded_at").alias("seen_at"))).alias("first")]


def clean_payer_lines(lines: DataFrame) -> DataFrame:
    """Clean landed lines of a stream as (id, loaded_at)."""
    return C.clean_lines(lines, keep=("loaded_at",)).select("id", "loaded_at")
