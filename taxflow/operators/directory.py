"""From a raw ZIP table to a directory that enrichment accepts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxflow.functions import csv_field, repair_zip, strip_controls
from taxflow.sources.enriched import CSV, with_csv_fields


def sorted_out_entries(zip_lines: DataFrame) -> DataFrame:
    """Every raw line (line_no, value) as zip, city and state, with the reason why it can't be used, or null.

    Lines are CSV records; commas inside fields and spaces around them are removed, and ZIPs of fewer
    than five digits get zeros in front. Reasons: 'zip' (not five digits, such as a header), 'state'
    (empty), 'repeated' (an earlier line has the ZIP). States that differ in case only are spelled as
    most usable lines have them. A ZIP table has a fixed, small size.
    """
    def text(i: int) -> Column:
        return strip_controls(F.replace(F.coalesce(csv_field(F.col(CSV), i), F.lit("")), F.lit(","), F.lit("")))

    rows = with_csv_fields(zip_lines).select("line_no", repair_zip(text(0)).alias("zip"), text(1).alias("city"), text(2).alias("state"))
    wrong = F.when(~F.col("zip").rlike(r"^[0-9]{5}\z"), "zip").when(F.col("state") == "", "state")
    rows = rows.withColumn("reason", wrong)
    place = F.row_number().over(Window.partitionBy("zip", F.col("reason").isNull()).orderBy("line_no"))
    rows = rows.withColumn("reason", F.when(F.col("reason").isNull() & (place > 1), "repeated").otherwise(F.col("reason")))

    spelled = rows.where("reason IS NULL").groupBy(F.lower("state").alias("_lower"), "state").agg(F.count("*").alias("_n"))
    usual = spelled.groupBy("_lower").agg(F.min_by("state", F.struct(-F.col("_n"), "state")).alias("_usual"))
    joined = rows.join(usual, (F.lower("state") == F.col("_lower")) & F.col("reason").isNull(), "left")
    return joined.select("line_no", "zip", "city", F.coalesce("_usual", "state").alias("state"), "reason")
