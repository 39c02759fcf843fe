"""Estimated measures: distinct counts and percentiles from mergeable sketches, and hot ZIPs.

Sketches (HyperLogLog++ for distinct counts, a quantile summary for percentiles) are built per
task and merged, so their memory does not grow with the rows of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxflow.functions import parse_digits
from taxflow.operators import clean as C
from taxflow.plans.enrichment import landed_lines
from taxflow.plans.reports import merged_rows

# Logarithm of the distinct-count sketch's size: about 0.8% standard error for large groups, and
# exact counting of small ones, where one collision would already be a 5% error.
SKETCH_BITS = 14
# Accuracy of the percentile summary: rank error about 1 / accuracy of the group's count.
PERCENTILE_ACCURACY = 10_000


def approx_distinct_zips_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct ZIP texts per state."""
    return merged_rows(spark, folder).groupBy("state").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("zip", SKETCH_BITS)).cast("double").alias("n_zips_est"))


def approx_tax_p95_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated 95th percentile of tax per state: one of the group's values near that rank."""
    return merged_rows(spark, folder).groupBy("state").agg(
        F.percentile_approx("tax", 0.95, PERCENTILE_ACCURACY).cast("double").alias("p95_tax_est"))


def approx_distinct_payers_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct payer ids per year of clean landed lines."""
    clean = C.clean_lines(landed_lines(spark, folder), keep=())
    years = clean.select("id", parse_digits("year", "int").alias("year")).where(F.col("year").isNotNull())
    return years.groupBy("year").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("id", SKETCH_BITS)).cast("double").alias("n_payers_est"))


def frequent_zips(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    """ZIPs carrying at least `min_share` of clean landed lines, with their shares.

    Counts per ZIP are combined map-side before the shuffle, so a hot ZIP costs one partial
    count per task; the total comes from the same counts through a scalar subquery.
    """
    clean = C.clean_lines(landed_lines(spark, folder), keep=())
    counts = clean.groupBy("zip").agg(F.count("*").alias("n"))
    total = counts.select(F.sum("n")).scalar()
    share = F.col("n") / total
    return counts.where(share >= min_share).select("zip", share.alias("share_est"))
