"""Line sources: text files, the landed line tables, the ZIP directory and the value pools."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxflow.functions import field, split_fields, strip_controls

# Layout of a landed payer line and of a ZIP directory entry, in field order.
RAW_FIELDS = ["id", "name", "tax", "year", "zip", "households"]
ZIP_DIM_FIELDS = ["zip", "city", "state"]
ENRICHED_FIELDS = ["state", "city", "tax", "year", "zip", "households"]
# Order of the fields in a line written by the sort job.
SORTED_FIELDS = ["state", "tax", "city", "year", "households", "zip"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a data folder, e.g. `tax_lines` or `zip_lines`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def scan_lines(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """Read a text file or folder as one row per line (`value`), with the file it came from.

    By default a line ends at a line feed, a carriage return or both; `line_sep` names one ending.
    """
    return spark.read.text(path, lineSep=line_sep).select(F.col("_metadata.file_path").alias("file_name"), "value")


@contextmanager
def packed_splits(spark: SparkSession, max_split_bytes: int = 128_000_000):
    """Set the file split size for the jobs run inside the block, then restore the setting."""
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, str(max_split_bytes))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def zip_dim(zip_lines: DataFrame) -> DataFrame:
    """Directory entries from directory lines: zip, city and state as the first three fields.

    No header skip, no quoting and no trimming; `n_fields` is kept so the guard can refuse
    lines with fewer than three fields.
    """
    fields = split_fields("value")
    return zip_lines.select(
        field(fields, 0).alias("zip"), field(fields, 1).alias("city"), field(fields, 2).alias("state"),
        F.size(fields).alias("n_fields"))


def scan_zip_dim(spark: SparkSession, path: str) -> DataFrame:
    """The directory read from a text file or folder."""
    return zip_dim(spark.read.text(path))


def value_pool(pool_lines: DataFrame) -> DataFrame:
    """A draw pool: `idx` numbers lines 0.. in line order, `value` is the stripped line.

    Blank and repeated entries stay, so repeats weight a uniform draw over `idx`. Pools are
    small fixed tables; the window over them runs in one task by design.
    """
    w = Window.orderBy("line_no")
    return pool_lines.select(
        (F.row_number().over(w) - 1).cast("bigint").alias("idx"),
        strip_controls("value").alias("value"))


def scan_value_pool(spark: SparkSession, path: str) -> DataFrame:
    """A draw pool read from text files, numbered in file order (file, split start, then line
    within the split). Only a line feed ends a line."""
    lines = spark.read.text(path, lineSep="\n").select(
        F.struct(F.col("_metadata.file_path"), F.col("_metadata.file_block_start"),
                 F.monotonically_increasing_id()).alias("line_no"), "value")
    return value_pool(lines)
