"""Typed reading of enriched (merged) lines: quote-aware CSV with strict integers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxflow.functions import csv_field, csv_fields, parse_int

TYPED_COLUMNS = ["state", "city", "tax", "year", "zip", "households"]


CSV = "_csv"


def with_csv_fields(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add the record's raw CSV fields as column `_csv`, parsed once per row (a one-element
    `explode` keeps Catalyst from re-parsing the record for every field)."""
    return lines.select("*", F.explode(F.array(csv_fields(value))).alias(CSV))


def typed_enriched_columns(read: Callable[[Column, int], Column] = csv_field) -> list[Column]:
    """On rows with `_csv`: state, city, tax, year, zip, households from one CSV record, fields read by `read`.

    Fields are separated by commas; a double-quoted field may hold commas and doubled quotes.
    Text fields keep their text exactly; an empty field is null; missing fields are null and
    fields after the sixth are ignored. Integers are parsed strictly (sign and ASCII digits
    within 32 bits), so other text becomes null.
    """
    fields = F.col(CSV)

    def text(i: int):
        v = read(fields, i)
        return F.when(v != "", v)

    return [
        text(0).alias("state"),
        text(1).alias("city"),
        parse_int(text(2)).alias("tax"),
        parse_int(text(3)).alias("year"),
        text(4).alias("zip"),
        parse_int(text(5)).alias("households"),
    ]


def typed_rows(lines: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """`keep` plus the six typed columns. The record is parsed once per row; each typed column is
    a cheap expression over the parsed fields, so a filter pushed below the projection only
    evaluates the fields it tests."""
    return with_csv_fields(lines).select(*keep, *typed_enriched_columns())


def parse_enriched(lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Typed enriched rows from a table of lines, keeping the origin columns in `keep`."""
    return typed_rows(lines, keep)


def scan_enriched(spark: SparkSession, path: str) -> DataFrame:
    """Typed enriched rows read from headerless comma-separated text files."""
    lines = spark.read.text(path, lineSep="\n").select(F.col("_metadata.file_path").alias("file_name"), "value")
    return typed_rows(lines, ("file_name",))


def households_text():
    """On rows with `_csv`: the sixth CSV field, enclosing quotes removed; null when missing."""
    return csv_field(F.col(CSV), 5)
