"""Reports that follow payers across years, over each file's latest delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxflow.functions import parse_int
from taxflow.operators.clean import clean_lines
from taxflow.operators.enrich import join_zip_dim
from taxflow.operators.landing import latest_delivery_lines
from taxflow.operators.payers import complete_years, releasable_totals, top_shares, year_transitions
from taxflow.operators.positions import _materialize
from taxflow.plans.enrichment import CLEAN_LINES_BASE_SQL, ZIP_DIM_SQL, directory, landed_lines


def latest_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched lines of each file's latest delivery with the payer's id; tax, year and households as integers."""
    lines = clean_lines(latest_delivery_lines(landed_lines(spark, folder)), keep=())
    numbers = {c: parse_int(c) for c in ("tax", "year", "households")}
    return join_zip_dim(lines, directory(spark, folder)).withColumns(numbers).select(
        "id", "state", "city", "zip", "tax", "year", "households")


_INT = "CASE WHEN regexp_full_match({0}, '[+-]?[0-9]+') THEN TRY_CAST({0} AS INTEGER) END AS {0}"
LATEST_PAYMENTS_SQL = f"""
SELECT id, dim.state, dim.city, clean.zip, {_INT.format('tax')}, {_INT.format('year')}, {_INT.format('households')}
FROM ({CLEAN_LINES_BASE_SQL.replace('FROM tax_lines', """FROM (
  SELECT DISTINCT t.* FROM tax_lines t
  JOIN (SELECT file_name, max(loaded_at) AS loaded_at FROM tax_lines GROUP BY file_name) m
    ON t.file_name = m.file_name AND t.loaded_at = m.loaded_at)""")}) clean
JOIN ({ZIP_DIM_SQL}) dim ON clean.zip = dim.zip"""


def state_tax_change_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Each state's change in tax from one year to the next, split by new, gone and staying payers.

    Only lines whose tax and year are integers count.
    """
    payments = latest_payments(spark, folder).where("tax IS NOT NULL AND year IS NOT NULL")
    changes = year_transitions(payments, ["state", "id"])
    new, gone = F.col("before").isNull(), F.col("after").isNull()

    def total(value: Column, where: Column | None = None) -> Column:
        return F.coalesce(F.sum(value if where is None else F.when(where, value)), F.lit(0)).cast("bigint")

    per_state = changes.groupBy("state", "year").agg(
        total(F.col("before")).alias("tax_before"), total(F.col("after")).alias("tax_after"),
        total(F.col("after"), new).alias("from_new"), total(-F.col("before"), gone).alias("from_gone"),
        total(F.col("after") - F.col("before")).alias("from_stayed"),
        F.count_if(new).alias("n_new"), F.count_if(gone).alias("n_gone"), F.count_if(~new & ~gone).alias("n_stayed"))
    # Both years must occur in some state; by now there is one row per state and year.
    year = Window.partitionBy("year")
    both = per_state.select("*", F.sum(F.col("n_new") + F.col("n_stayed")).over(year).alias("_now"),
                            F.sum(F.col("n_gone") + F.col("n_stayed")).over(year).alias("_earlier"))
    return both.where("_now > 0 AND _earlier > 0").drop("_now", "_earlier").withColumn("year", F.col("year").try_cast("int"))


STATE_TAX_CHANGE_SOURCES_SQL = f"""
WITH p AS (SELECT state, id, year, sum(tax) AS tax FROM ({LATEST_PAYMENTS_SQL})
           WHERE tax IS NOT NULL AND year IS NOT NULL GROUP BY state, id, year),
c AS (SELECT coalesce(a.state, b.state) AS state, coalesce(a.year, b.year + 1) AS year, b.tax AS before, a.tax AS after
      FROM p a FULL JOIN p b ON a.state = b.state AND a.id = b.id AND a.year = b.year + 1)
SELECT state, year, CAST(coalesce(sum(before), 0) AS BIGINT) AS tax_before, CAST(coalesce(sum(after), 0) AS BIGINT) AS tax_after,
       CAST(coalesce(sum(after) FILTER (WHERE before IS NULL), 0) AS BIGINT) AS from_new,
       CAST(coalesce(-sum(before) FILTER (WHERE after IS NULL), 0) AS BIGINT) AS from_gone,
       CAST(coalesce(sum(after - before), 0) AS BIGINT) AS from_stayed,
       count(*) FILTER (WHERE before IS NULL) AS n_new, count(*) FILTER (WHERE after IS NULL) AS n_gone,
       count(after - before) AS n_stayed
FROM c WHERE year IN (SELECT year FROM p) AND year - 1 IN (SELECT year FROM p) GROUP BY state, year"""


def top_payer_tax_shares(spark: SparkSession, folder: str) -> DataFrame:
    """How much of the tax the top 1, 10 and 50 percent of payers pay, per year, by state and in the country (null)."""
    payments = latest_payments(spark, folder).where("tax IS NOT NULL AND year IS NOT NULL")
    by_state = _materialize(payments.groupBy("state", "id", "year").agg(F.sum("tax").alias("tax")), "payer-taxes")
    country = by_state.groupBy("id", "year").agg(F.sum("tax").alias("tax")).withColumn("state", F.lit(None).cast("string"))
    return top_shares(by_state.unionByName(country), ["state", "year"])


TOP_PAYER_TAX_SHARES_SQL = f"""
WITH l AS (SELECT * FROM ({LATEST_PAYMENTS_SQL}) WHERE tax IS NOT NULL AND year IS NOT NULL),
p AS (SELECT state, year, id, sum(tax) AS tax FROM l GROUP BY state, year, id
      UNION ALL SELECT NULL, year, id, sum(tax) FROM l GROUP BY year, id),
r AS (SELECT *, row_number() OVER (PARTITION BY state, year ORDER BY tax DESC) AS n,
             count(*) OVER (PARTITION BY state, year) AS payers, sum(tax) OVER (PARTITION BY state, year) AS total FROM p)
SELECT state, year, top_percent, count(*) AS n_payers, CAST(min(tax) AS BIGINT) AS min_tax, CAST(sum(tax) AS BIGINT) AS sum_tax,
       CASE WHEN min(total) <> 0 THEN CAST(sum(tax) AS DOUBLE) / min(total) END AS share
FROM r, (VALUES (1), (10), (50)) t(top_percent) WHERE n <= (payers * top_percent + 99) // 100 GROUP BY state, year, top_percent"""


def complete_payer_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Every payer in every year from its first to its last, with skipped years and the previous payment."""
    payments = _materialize(latest_payments(spark, folder).where("year IS NOT NULL").select("id", "year", "tax"), "payments")
    years = [r.year for r in payments.select("year").distinct().collect()]  # One value per year.
    return complete_years(payments, ["id"], years)


COMPLETE_PAYER_PANEL_SQL = f"""
WITH p AS (SELECT id, year, sum(tax) AS tax FROM ({LATEST_PAYMENTS_SQL}) WHERE year IS NOT NULL GROUP BY id, year),
g AS (SELECT s.id, y.year FROM (SELECT id, min(year) AS a, max(year) AS b FROM p GROUP BY id) s
      JOIN (SELECT DISTINCT year FROM p) y ON y.year BETWEEN a AND b),
f AS (SELECT g.id, g.year, p.id IS NOT NULL AS has_line, CAST(p.tax AS BIGINT) AS tax
      FROM g LEFT JOIN p ON g.id = p.id AND g.year = p.year)
SELECT *, last_value(CASE WHEN tax IS NOT NULL THEN year END IGNORE NULLS) OVER w AS last_year,
       last_value(tax IGNORE NULLS) OVER w AS last_tax
FROM f WINDOW w AS (PARTITION BY id ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""


def release_zip_statistics(spark: SparkSession, folder: str, least: int = 5) -> DataFrame:
    """Tax totals per ZIP and year in which every row stands for at least `least` payers."""
    payments = latest_payments(spark, folder).where("year IS NOT NULL")
    return releasable_totals(payments, ["state", "year"], "zip", least).select(
        "state", "year", "zip", F.col("n_parts").alias("n_zips"), "n_payers", "sum_tax")


RELEASE_ZIP_STATISTICS_SQL = f"""
WITH l AS (SELECT * FROM ({LATEST_PAYMENTS_SQL}) WHERE year IS NOT NULL),
z AS (SELECT state, year, zip, count(DISTINCT id) AS n FROM l GROUP BY state, year, zip),
small AS (SELECT state, year, count(DISTINCT id) AS n FROM l JOIN z USING (state, year, zip) WHERE z.n < 5 GROUP BY state, year),
extra AS (SELECT state, year, zip FROM (
            SELECT z.*, row_number() OVER (PARTITION BY z.state, z.year ORDER BY z.n, z.zip) AS k
            FROM z JOIN small ON z.state = small.state AND z.year = small.year WHERE small.n < 5 AND z.n >= 5) WHERE k = 1),
m AS (SELECT state, year, zip FROM z WHERE n < 5 UNION ALL SELECT * FROM extra)
SELECT l.state, l.year, CASE WHEN m.zip IS NULL THEN l.zip END AS zip, count(DISTINCT l.zip) AS n_zips,
       count(DISTINCT id) AS n_payers, CAST(sum(tax) AS BIGINT) AS sum_tax
FROM l LEFT JOIN m ON l.state = m.state AND l.year = m.year AND l.zip = m.zip
GROUP BY 1, 2, 3 HAVING count(DISTINCT id) >= 5"""
