"""Strict number parsing and number formatting for text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from taxflow.functions.text import strip_controls

# An optional sign followed by ASCII digits, nothing else (no spaces, no line ends).
_SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
_DIGITS = r"^[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c: str | Column, on_error: str = "null") -> Column:
    """Parse a signed 32-bit integer written as an optional sign and ASCII digits.

    Other text (spaces, decimals, out-of-range values, carriage returns) gives null, or fails
    the query with `on_error="fail"`.
    """
    c = _col(c)
    parsed = F.when(c.rlike(_SIGNED_DIGITS), c.try_cast("int"))
    if on_error == "fail":
        return F.when(c.isNull() | parsed.isNotNull(), parsed).otherwise(
            F.raise_error(F.concat(F.lit("not a 32-bit integer: "), c)).cast("int"))
    if on_error != "null":
        raise ValueError(f"on_error must be 'null' or 'fail', not {on_error!r}")
    return parsed


def parse_digits(c: str | Column, to: str = "bigint") -> Column:
    """Read text made of ASCII digits only as a number; anything else is null."""
    c = _col(c)
    return F.when(c.rlike(_DIGITS), c.try_cast(to))


def format_zip(c: str | Column) -> Column:
    """Show a ZIP as the whole number it stands for, with zeros in front up to five digits.

    '501' and '00501' are one ZIP; longer numbers stay whole. Text that isn't made of ASCII digits
    only has no number and becomes null.
    """
    number = F.ltrim(_col(c).cast("string"), F.lit("0"))
    return F.when(_col(c).cast("string").rlike(_DIGITS), F.lpad(number, F.greatest(F.length(number), F.lit(5)), F.lit("0")))


def repair_zip(c: str | Column) -> Column:
    """A ZIP text without characters U+0020 and below at its ends; one to four digits get zeros in front."""
    text = strip_controls(c)
    return F.when(text.rlike(r"^[0-9]{1,4}\z"), F.lpad(text, 5, "0")).otherwise(text)


def path_year(file_name: str | Column) -> Column:
    """The year written after `year=` in a landing path, as an int."""
    return F.regexp_extract(_col(file_name), r"year=([0-9]+)", 1).try_cast("int")


def in_path_year(file_name: str | Column, year: int) -> Column:
    """True when the landing path's year is `year`.

    The text test (`year=<year>`, or `year=0` for a year written with leading zeros) is implied
    by the exact test and is pushed to the Parquet scan, so row groups without such paths are
    skipped.
    """
    c = _col(file_name)
    return (c.contains(f"year={year}") | c.contains("year=0")) & (path_year(c) == year)
