"""Landing analytics: deliveries, repeats, late files and payers across years.

A delivery is one arrival of a file: a distinct (file_name, loaded_at). Per-line work is
aggregated before any shuffle; windows run only over one row per delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxflow.functions import parse_digits, path_year
from taxflow.operators.clean import FIELDS, N_FIELDS, has_blank_among_six, split_lines
from taxflow.operators.lookups import measured_join


def deliveries(lines: DataFrame) -> DataFrame:
    """One row per delivery with its path year and line count (repeated rows each count)."""
    return lines.groupBy("file_name", "loaded_at").agg(F.count("*").alias("n_lines")) \
        .withColumn("year", path_year("file_name"))


def late_deliveries(lines: DataFrame) -> DataFrame:
    """Deliveries that arrived after a delivery of a later year had landed."""
    return late_among(deliveries(lines))


def late_among(d: DataFrame) -> DataFrame:
    """Late deliveries among one row per delivery (file_name, loaded_at, n_lines[, year]).

    newest_year_before is the greatest year that had a delivery with a strictly earlier arrival,
    found from the first arrival of each year: a handful of values, however many deliveries.
    """
    if "year" not in d.columns:
        d = d.withColumn("year", path_year("file_name"))
    first = d.where("year IS NOT NULL").groupBy("year").agg(F.min("loaded_at").alias("first"))
    years = first.select(F.collect_list(F.struct("year", "first"))).scalar()
    earlier = F.filter("_years", lambda y: y["first"] < F.col("loaded_at"))
    return (d.withColumn("_years", years)
            .withColumn("newest_year_before", F.array_max(F.transform(earlier, lambda y: y["year"])))
            .where(F.col("newest_year_before") > F.col("year"))
            .select("file_name", "loaded_at", "year", "newest_year_before", "n_lines"))


def latest_delivery_lines(lines: DataFrame) -> DataFrame:
    """Lines of each file's latest delivery, each line position once."""
    latest = lines.groupBy("file_name").agg(F.max("loaded_at").alias("loaded_at"))
    kept = measured_join(lines, latest, ["file_name", "loaded_at"], "left_semi")
    return kept.dropDuplicates(["file_name", "line_no"])


def duplicate_positions(lines: DataFrame) -> DataFrame:
    """(file_name, line_no) positions held by more than one row, from retried chunks or
    redelivered files."""
    return (lines.groupBy("file_name", "line_no").agg(
                F.count("*").alias("n_rows"),
                F.count_distinct("loaded_at").alias("n_deliveries"),
                F.count_distinct("value").alias("n_values"))
            .where("n_rows > 1"))


def payer_years(clean: DataFrame) -> DataFrame:
    """Clean lines with a digits-only year, as (id, year int)."""
    return clean.select("id", parse_digits("year", "int").alias("year")).where(F.col("year").isNotNull())


def retention_by_year(clean: DataFrame, base_year: int = 2001) -> DataFrame:
    """Distinct payers per year, how many were present in the base year and how many are new.

    One aggregation per payer collects its years (a handful, bounded by the year range) and
    whether the base year is among them; exploding those years and counting gives the answer
    without joining the payers of every year to the payers of the base year.
    """
    per_payer = payer_years(clean).groupBy("id").agg(
        F.collect_set("year").alias("_years"),
        F.max((F.col("year") == base_year).cast("int")).alias("_in_base"))
    per_year = per_payer.select(F.explode("_years").alias("year"), "_in_base")
    return per_year.groupBy("year").agg(
        F.count("*").alias("n_payers"),
        F.coalesce(F.sum("_in_base"), F.lit(0)).cast("bigint").alias("n_in_base")) \
        .withColumn("n_new", F.col("n_payers") - F.col("n_in_base"))


def year_span(clean: DataFrame) -> DataFrame:
    """Per payer: first and last year, number of distinct years and of lines."""
    return payer_years(clean).groupBy("id").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.count_distinct("year").alias("n_years"), F.count("*").alias("n_lines"))


def blank_rates(lines: DataFrame) -> DataFrame:
    """Per path year: all lines, six-field lines, and six-field lines with a blank field."""
    six = F.size(F.col(FIELDS)) == N_FIELDS
    tagged = split_lines(lines).select(path_year("file_name").alias("year"), six.alias("_six"),
                                       (six & has_blank_among_six()).alias("_blank"))
    return tagged.groupBy("year").agg(
        F.count("*").alias("n_lines"), F.count_if("_six").alias("n_six"),
        F.count_if("_blank").alias("n_blank")) \
        .withColumn("blank_share", F.when(F.col("n_six") > 0, F.col("n_blank") / F.col("n_six")))


def pool_coverage(entries: DataFrame, directory_zips: DataFrame) -> DataFrame:
    """One row on a draw pool: entries, blanks, entries found in the directory, distinct
    non-empty values, and the most frequent non-empty value with its share."""
    counts = entries.groupBy("value").agg(F.count("*").alias("n"))
    known = directory_zips.select(F.col("zip").alias("value")).distinct().withColumn("_known", F.lit(True))
    counts = counts.join(known, "value", "left")
    nonempty = F.col("value") != ""
    return counts.agg(
        F.sum("n").cast("bigint").alias("n_entries"),
        F.coalesce(F.sum(F.when(~nonempty, F.col("n"))), F.lit(0)).cast("bigint").alias("n_blank"),
        F.coalesce(F.sum(F.when(F.col("_known").isNotNull(), F.col("n"))), F.lit(0)).cast("bigint")
         .alias("n_in_directory"),
        F.count_if(nonempty).alias("n_distinct"),
        F.min_by(F.when(nonempty, F.col("value")),
                 F.when(nonempty, F.struct((-F.col("n")).alias("n"), F.col("value")))).alias("top_value"),
        F.max(F.when(nonempty, F.col("n"))).alias("_top_n"),
    ).select("n_entries", "n_blank", "n_in_directory", "n_distinct", "top_value",
             (F.col("_top_n") / F.col("n_entries")).alias("top_share"))
