"""Cleaning rules for landed payer lines.

A line passes when it is non-empty, has exactly six comma fields once trailing commas are
removed (quotes protect nothing), and none of its fields is blank (made only of characters
U+0020 or below).

Each line is split once: `split_lines` adds the field array through a one-element `explode`,
a generator that Catalyst cannot inline into the predicates and projections above it. Without
it the split would be recomputed for every field test and every projected field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxflow.functions import field, is_blank, split_fields
from taxflow.sources.lines import RAW_FIELDS

N_FIELDS = len(RAW_FIELDS)
FIELDS = "_fields"


def split_lines(lines: DataFrame, value: str = "value", name: str = FIELDS) -> DataFrame:
    """Add the line's field array as column `name`, computed once per row."""
    return lines.select("*", F.explode(F.array(split_fields(value))).alias(name))


def _f() -> Column:
    return F.col(FIELDS)


def no_blank_field(n: int = N_FIELDS) -> Column:
    """On split lines: none of the first `n` fields is blank (one predicate per field)."""
    cond = F.lit(True)
    for i in range(n):
        cond = cond & ~is_blank(field(_f(), i))
    return cond


def passes_cleaning_split(value: str = "value") -> Column:
    """On split lines: the whole cleaning rule as one predicate."""
    return (F.length(value) > 0) & (F.size(_f()) == N_FIELDS) & no_blank_field()


def drop_empty_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Drop zero-length lines."""
    return lines.where(F.length(value) > 0)


def filter_field_count(lines: DataFrame, n: int = N_FIELDS, value: str = "value") -> DataFrame:
    """Keep lines with exactly `n` fields after trailing commas are removed."""
    return split_lines(lines, value).where(F.size(_f()) == n).drop(FIELDS)


def drop_blank_fields(lines: DataFrame, n: int = N_FIELDS, value: str = "value") -> DataFrame:
    """Drop lines with any blank field among the first `n`; a line may have fewer."""
    return split_lines(lines, value).where(~F.exists(F.slice(_f(), 1, n), is_blank)).drop(FIELDS)


def raw_field_columns() -> list[Column]:
    """On split lines: id, name, tax, year, zip, households as untouched text."""
    return [field(_f(), i).alias(name) for i, name in enumerate(RAW_FIELDS)]


def clean_lines(lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no", "loaded_at"),
                value: str = "value") -> DataFrame:
    """Lines that pass cleaning, split into their six text fields, with origin columns `keep`."""
    split = split_lines(lines.where(F.length(value) > 0), value)
    return split.where(passes_cleaning_split(value)).select(*keep, *raw_field_columns())


def rejection_reason(value: str = "value") -> Column:
    """On split lines: the first rule a line breaks ('empty', 'field_count', 'blank_field'),
    else null."""
    return (F.when(F.length(value) == 0, F.lit("empty"))
             .when(F.size(_f()) != N_FIELDS, F.lit("field_count"))
             .when(~no_blank_field(), F.lit("blank_field")))


def has_blank_among_six() -> Column:
    """On split lines of six fields: at least one field is blank."""
    return ~no_blank_field()
