"""CSV files exported from a spreadsheet: reading their records, and checking them as one dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxflow.operators import quality as Q
from taxflow.operators.positions import _materialize
from taxflow.operators.records import csv_records, typed_records
from taxflow.sources import read_table
from taxflow.sources.files import numbered_lines


def import_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched records of the export files, with their place; a record may cover several lines."""
    return typed_records(csv_records(read_table(spark, folder, "export_lines")))


def scan_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """The same from a folder of text files."""
    return typed_records(csv_records(numbered_lines(spark, path)))


def export_file_checks(lines: DataFrame) -> DataFrame:
    """Size, records, first and last state, inversions and rows out of range of every export file.

    The files in name order are one dataset: a file's first record is compared with the last one of
    the nearest earlier file that has records. A null state counts as empty text.
    """
    out_of_range = Q.range_violation("households", 0, 25_000)
    rows = _materialize(typed_records(csv_records(lines)).select(
        "file_name", "record_no", F.coalesce("state", F.lit("")).alias("state"), out_of_range.alias("bad")), "export-records")
    falls = Q.order_inversions(rows, order="record_no").groupBy("file_name").agg(F.count("*").alias("n_inversions"))
    files = rows.groupBy("file_name").agg(
        F.count("*").alias("n_records"), F.min_by("state", "record_no").alias("first_state"),
        F.max_by("state", "record_no").alias("last_state"), F.count_if("bad").alias("n_out_of_range"))
    files = Q.with_edge_inversions(files.join(falls, "file_name", "left").fillna(0, ["n_inversions"]), ["file_name"])
    sizes = lines.groupBy("file_name").agg(F.sum(F.octet_length("value") + 1).cast("bigint").alias("n_bytes"))
    counts = ("n_records", "n_inversions", "n_out_of_range")
    return sizes.join(files, "file_name", "left").fillna(0, list(counts)).select(
        "file_name", "n_bytes", "n_records", "first_state", "last_state", "n_inversions", "n_out_of_range")


def validate_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Which export file breaks the size, state order or households check of the whole dataset."""
    return export_file_checks(read_table(spark, folder, "export_lines"))


def export_verdicts(files: DataFrame, min_gib: int = 10) -> DataFrame:
    """The three verdicts on all export files together, from their checks."""
    parts = files.withColumnRenamed("n_records", "n_rows")
    return Q.dataset_verdicts(parts, files.select(F.col("n_bytes").alias("bytes")), min_gib)
