"""Payer panels as text files: a base year from ZIP and name files, or further years from a folder of earlier files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxflow.functions import field, split_all_fields
from taxflow.operators import generate as G
from taxflow.operators.lookups import measured_join
from taxflow.plans.generation import DEFAULT_SEED, SEED_YEAR
from taxflow.session import require_disjoint
from taxflow.sources import RAW_FIELDS, scan_value_pool
from taxflow.sources.files import numbered_lines, write_named_files


def base_files(records: DataFrame, n: int) -> DataFrame:
    """Cut generated records into 10 files, or 100 from 10,000 records on; the last also takes the remainder."""
    files = 100 if n >= 10_000 else 10
    size = n // files
    file = F.least(F.floor(F.col("row_no") / size), F.lit(files - 1)) if size else F.lit(files - 1)
    return records.select(file.cast("int").alias("file"), "row_no", *RAW_FIELDS) \
        .select("file", (F.col("row_no") - F.col("file") * size).alias("line_no"), *RAW_FIELDS)


def seed_files(lines: DataFrame) -> DataFrame:
    """Lines of exactly six fields from a folder of payer files, which are numbered from 0 in name order.

    A number at the end of a name counts as one, so 2001_9.csv comes before 2001_10.csv.
    """
    stem, number = (F.regexp_extract("file_name", r"^(.*?)([0-9]*)(\.[^.]*)?$", i) for i in (1, 2))
    by_name = Window.orderBy(stem, number.try_cast("decimal(38,0)"), "file_name")  # One row per file.
    files = lines.select("file_name").distinct().select("file_name", (F.row_number().over(by_name) - 1).alias("file"))
    fields = split_all_fields("value")
    whole = lines.where(F.size(fields) == len(RAW_FIELDS))
    return measured_join(whole, files, ["file_name"]).select(
        "file", "line_no", *[field(fields, i).alias(name) for i, name in enumerate(RAW_FIELDS)])


def build_panel_files(spark: SparkSession, zip_path: str, name_path: str, out_path: str, n: int = 0, num_years: int = 1,
                      base_year: int = SEED_YEAR, seed_path: str | None = None, percent: int = 20, seed: int = DEFAULT_SEED,
                      replace: bool = False) -> None:
    """Write payer lines for `num_years` years from `base_year` on to files <year>_<number>.csv.

    `zip_path` and `name_path` are text files with one ZIP or name per line, to draw from. Without
    `seed_path`, the first year has `n` new payers and later years are derived from it. With it, its
    files are the base, so every year is derived from them, file by file: a fifth of each file's
    payers is replaced by new ones. The output folder is replaced only with `replace`, and never if
    it overlaps an input.
    """
    require_disjoint(out_path, zip_path, name_path, *([seed_path] if seed_path else []))
    names, zips = (G.Pool.of(scan_value_pool(spark, path)) for path in (name_path, zip_path))
    years = list(range(base_year, base_year + num_years))
    if seed_path:
        base, written = seed_files(numbered_lines(spark, seed_path)), []
    else:
        base = base_files(G.generate_records(spark, n, base_year, names, zips, percent, seed), n)
        written, years = [base.withColumn("_year", F.lit(years[0]))], years[1:]
    if years:
        base = G.materialize(base, "panel-files-base")
        written.append(G.derive_years(base, ["file"], "line_no", years, names, zips, percent, seed))
    lines = G.union_records(*[rows.select("_year", "file", "line_no", *RAW_FIELDS) for rows in written])
    name = F.format_string("%d_%d.csv", "_year", "file")
    write_named_files(G.with_line(lines).select(name.alias("file_name"), "line_no", "value"), out_path, replace)
