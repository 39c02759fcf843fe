"""Text sinks: enriched lines, sorted bucket files and per-year shard files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from taxflow.functions import join_fields
from taxflow.sources.lines import ENRICHED_FIELDS, SORTED_FIELDS


def _mode(replace: bool) -> str:
    """Writers never remove an existing folder unless the caller asks for a replacement."""
    return "overwrite" if replace else "errorifexists"


def write_enriched(df: DataFrame, path: str, replace: bool = False) -> None:
    """Write unquoted comma lines in Enriched field order; nulls become empty text.

    With `replace`, an existing folder at `path` is replaced; otherwise it must not exist.
    """
    df.select(join_fields(ENRICHED_FIELDS, ",").alias("value")).write.mode(_mode(replace)).text(path)


def write_sorted(df: DataFrame, path: str) -> None:
    """Write tab lines (state, tax, city, year, households, zip), one folder and file per bucket.

    `df` must already be laid out one bucket per task and ordered within it (see
    `taxflow.operators.sorting.secondary_sort`). Fails when `path` exists.
    """
    lines = df.select("bucket", join_fields(SORTED_FIELDS, "\t").alias("value"))
    lines.write.mode("errorifexists").partitionBy("bucket").text(path)


def write_year_shards(df: DataFrame, path: str, replace: bool = False) -> None:
    """Write one folder per year holding one text file per shard (`replace` as in
    `write_enriched`).

    `df` has `year`, `shard` and `value`; rows are routed so that each (year, shard) is written
    by exactly one task.
    """
    (df.repartition("year", "shard")
       .sortWithinPartitions("year", "shard")
       .select("year", "shard", "value")
       .write.mode(_mode(replace)).partitionBy("year", "shard").text(path))


def write_global_order(df: DataFrame, order: list, path: str, replace: bool = False) -> None:
    """Write enriched lines range-partitioned by `order`, so part files in name order are sorted."""
    df.orderBy(*order).select(join_fields(ENRICHED_FIELDS, ",").alias("value")) \
      .write.mode(_mode(replace)).text(path)

