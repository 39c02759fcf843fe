"""Streaming jobs over a landing folder of delivery files.

Each job starts a Structured Streaming query over the Parquet files arriving in a landing folder
and keeps its progress in a checkpoint folder, so a restart resumes where it stopped. With
`available_now=True` a query processes what has landed and stops; otherwise it keeps running as
deliveries arrive. The readers return the current result tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType, TimestampType

from taxflow.operators import enrich as E
from taxflow.operators import landing as L
from taxflow.session import scratch_path
from taxflow.streaming import deliveries as D


def _directory_at_start(zip_lines: DataFrame) -> E.Directory:
    """The checked ZIP directory as it is now: the query joins this copy for as long as it runs,
    whatever happens to the table it came from."""
    path = scratch_path(zip_lines.sparkSession, "stream-directory")
    zip_lines.write.parquet(path)
    return E.checked_directory(zip_lines.sparkSession.read.schema(zip_lines.schema).parquet(path))


def enrichment_stream(spark: SparkSession, landing_path: str, schema: StructType, zip_lines: DataFrame,
                      out_path: str, checkpoint: str, files_per_batch: int = 1,
                      available_now: bool = True) -> StreamingQuery:
    """Clean and enrich arriving lines into a Parquet table, exactly once.

    The ZIP directory is checked (repeated ZIPs, short lines) and copied before the query starts.
    """
    checked = _directory_at_start(zip_lines)
    stream = D.read_deliveries(spark, landing_path, schema, files_per_batch)
    return D.append_to_table(D.enrich_stream(stream, checked), out_path, checkpoint, available_now)


ENRICHED_SCHEMA = StructType(
    [StructField("file_name", StringType()), StructField("line_no", LongType()),
     StructField("loaded_at", TimestampNTZType())]
    + [StructField(c, StringType()) for c in ("state", "city", "tax", "year", "zip", "households")])


def enriched_table(spark: SparkSession, out_path: str) -> DataFrame:
    """The rows an enrichment stream has committed (none yet is an empty table)."""
    return spark.read.schema(ENRICHED_SCHEMA).parquet(out_path).select(*D.ENRICHED_STREAM_COLUMNS)


STATE_TOTALS_SCHEMA = StructType([
    StructField("state", StringType()), StructField("sum_tax", LongType()), StructField("n_rows", LongType())])


def state_totals_stream(spark: SparkSession, landing_path: str, schema: StructType, zip_lines: DataFrame,
                        changes_path: str, checkpoint: str, files_per_batch: int = 1,
                        available_now: bool = True) -> StreamingQuery:
    """Running counted tax and enriched rows per state, updated per arriving micro-batch."""
    checked = _directory_at_start(zip_lines)
    rows = D.enrich_stream(D.read_deliveries(spark, landing_path, schema, files_per_batch), checked)
    return D.keyed_totals(rows, ["state"], D.state_tax_aggs(), changes_path, checkpoint, available_now)


def state_totals(spark: SparkSession, changes_path: str) -> DataFrame:
    """Current per-state totals of a `state_totals_stream`."""
    return D.latest_totals(spark, changes_path, ["state"], STATE_TOTALS_SCHEMA)


DELIVERY_COUNTS_SCHEMA = StructType([
    StructField("window_start", TimestampNTZType()), StructField("file_name", StringType()),
    StructField("loaded_at", TimestampNTZType()), StructField("n_lines", LongType())])


def hourly_volume_stream(spark: SparkSession, landing_path: str, schema: StructType, changes_path: str,
                         checkpoint: str, files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Running line counts per delivery and clock hour of arrival (as stored, no zone shift)."""
    stream = D.read_deliveries(spark, landing_path, schema, files_per_batch)
    return D.keyed_totals(stream, D.hourly_delivery_keys(), [F.count("*").alias("n_lines")],
                          changes_path, checkpoint, available_now)


def hourly_volume(spark: SparkSession, changes_path: str) -> DataFrame:
    """Lines and deliveries per hour from an `hourly_volume_stream`; late rows count in their hour."""
    per_delivery = D.latest_totals(spark, changes_path, ["window_start", "file_name", "loaded_at"],
                                   DELIVERY_COUNTS_SCHEMA)
    return per_delivery.groupBy("window_start").agg(
        F.sum("n_lines").cast("bigint").alias("n_lines"), F.count("*").alias("n_deliveries"))


PAYER_SCHEMA = StructType([
    StructField("id", StringType()), StructField("first_loaded_at", TimestampNTZType()),
    StructField("n_lines", LongType())])


def first_seen_streams(spark: SparkSession, landing_path: str, schema: StructType, first_seen_path: str,
                       changes_path: str, checkpoint_dir: str, files_per_batch: int = 1,
                       available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Two queries over clean arriving lines: one writes each payer id once, when it first arrives,
    with the earliest arrival time among its lines of that micro-batch; the other keeps per-id
    first arrival time and line count.

    The state of the first query remembers every id with the time of its first micro-batch. That
    time is stored with the batch, so a replay gives the same rows. It is the clock of Spark's
    driver, which must not be set back between two batches.
    """
    payers = D.clean_payer_lines(D.read_deliveries(spark, landing_path, schema, files_per_batch))
    emit = D.keyed_totals(payers.withColumn("batch", F.current_timestamp()), ["id"], D.first_arrival_aggs(), first_seen_path,
                          f"{checkpoint_dir}/first", available_now, changed=F.col("first.batch") == F.current_timestamp())
    totals = D.keyed_totals(payers, ["id"], D.payer_aggs(), changes_path, f"{checkpoint_dir}/totals", available_now)
    return emit, totals


FIRST_SEEN_SCHEMA = StructType([
    StructField("id", StringType()),
    StructField("first", StructType([StructField("batch", TimestampType()), StructField("seen_at", TimestampNTZType())]))])


def first_seen_payers(spark: SparkSession, first_seen_path: str) -> DataFrame:
    """Every payer id written so far by `first_seen_streams`: (id, first_seen_at)."""
    return D.read_changes(spark, first_seen_path, FIRST_SEEN_SCHEMA).select("id", F.col("first.seen_at").alias("first_seen_at"))


def payer_totals(spark: SparkSession, changes_path: str) -> DataFrame:
    """One row per payer id: first arrival time and all its clean lines."""
    return D.latest_totals(spark, changes_path, ["id"], PAYER_SCHEMA)


DELIVERY_SCHEMA = StructType([
    StructField("file_name", StringType()), StructField("loaded_at", TimestampNTZType()),
    StructField("n_lines", LongType())])


def delivery_counts_stream(spark: SparkSession, landing_path: str, schema: StructType, changes_path: str,
                           checkpoint: str, files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Running line counts per delivery (file_name, loaded_at); a delivery split across
    micro-batches keeps one count."""
    stream = D.read_deliveries(spark, landing_path, schema, files_per_batch)
    return D.keyed_totals(stream, ["file_name", "loaded_at"], [F.count("*").alias("n_lines")],
                          changes_path, checkpoint, available_now)


def late_files(spark: SparkSession, changes_path: str) -> DataFrame:
    """Deliveries that landed after a delivery of a later year, from a `delivery_counts_stream`;
    whatever order files arrived in, the result is the batch answer over what has landed."""
    per_delivery = D.latest_totals(spark, changes_path, ["file_name", "loaded_at"], DELIVERY_SCHEMA)
    return L.late_among(per_delivery)
