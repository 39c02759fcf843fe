"""The clean-and-enrich job and the landing reports built on it.

Landed payer lines (`tax_lines`) are cleaned, joined to the ZIP directory (`zip_lines`) by
exact ZIP text and projected to the Enriched layout. The directory is guarded and measured
before any fact row is read; the fact side stays a single narrow stage (scan, filter,
broadcast hash join, project).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxflow.functions import join_fields, parse_int
from taxflow.operators import clean as C
from taxflow.operators import enrich as E
from taxflow.operators.directory import sorted_out_entries
from taxflow.operators.lookups import lookup_join
from taxflow.operators.measures import rank_column
from taxflow.operators.recover import recover_records
from taxflow.session import require_disjoint
from taxflow.sources import read_table, write_enriched, zip_dim
from taxflow.sources.files import numbered_lines

ORIGIN = ("file_name", "line_no", "loaded_at")


def landed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed row of a data folder, repeats included."""
    return read_table(spark, folder, "tax_lines")


def directory(spark: SparkSession, folder: str, buckets: int | None = None) -> E.Directory:
    """The checked ZIP directory of a data folder (raises on repeated ZIPs or short lines)."""
    return E.checked_directory(read_table(spark, folder, "zip_lines"), buckets)


def enriched_rows(spark: SparkSession, folder: str, keep: tuple[str, ...] = (),
                  buckets: int | None = None) -> DataFrame:
    """Every enriched row of the landed lines, repeats included, with origin columns `keep`."""
    return E.clean_and_enrich(landed_lines(spark, folder), directory(spark, folder, buckets), keep)


# Cleaning -------------------------------------------------------------------------------------

# Landed lines split in SQL: trailing commas removed, then a cut at every comma.
_SPLIT_SQL = "string_split(regexp_replace(value, ',+$', ''), ',')"
_NOT_BLANK_SQL = "regexp_matches(x, '[^\\x00-\\x20]')"
CLEAN_LINES_BASE_SQL = f"""
SELECT file_name, line_no, loaded_at, f[1] AS id, f[2] AS name, f[3] AS tax, f[4] AS year,
       f[5] AS zip, f[6] AS households
FROM (SELECT *, {_SPLIT_SQL} AS f FROM tax_lines)
WHERE length(value) > 0 AND len(f) = 6
  AND len(list_filter(f, lambda x: NOT regexp_matches(x, '[^\\x00-\\x20]'))) = 0"""
ZIP_DIM_SQL = """
SELECT f[1] AS zip, f[2] AS city, f[3] AS state, len(f) AS n_fields
FROM (SELECT string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM zip_lines)"""


def clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed lines that pass cleaning, split into six text fields, with their origin."""
    return C.clean_lines(landed_lines(spark, folder), keep=ORIGIN)


CLEAN_LINES_SQL = CLEAN_LINES_BASE_SQL

ENRICHED_ROWS_SQL = f"""
WITH clean AS ({CLEAN_LINES_BASE_SQL}),
dim AS ({ZIP_DIM_SQL})
SELECT clean.file_name, clean.line_no, clean.loaded_at, dim.state, dim.city, clean.tax, clean.year,
       clean.zip, clean.households
FROM clean JOIN dim ON clean.zip = dim.zip"""


def _enriched_sql(select: str) -> str:
    return f"WITH enriched AS ({ENRICHED_ROWS_SQL})\n{select}"


def clean_and_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched rows: state and city from the directory, then tax, year, zip, households as text."""
    return enriched_rows(spark, folder)


CLEAN_AND_ENRICH_SQL = _enriched_sql(
    "SELECT state, city, tax, year, zip, households FROM enriched")


def clean_and_enrich_job(spark: SparkSession, lines_path: str, zip_path: str, out_path: str,
                         replace: bool = False) -> None:
    """The path form: read text lines and the directory, then write enriched lines to `out_path`.

    The directory check runs before the output is touched, and an output path that overlaps an
    input is refused. An existing output folder is replaced only with `replace=True`.
    """
    require_disjoint(out_path, lines_path, zip_path)
    checked = E.checked_directory(spark.read.text(zip_path))
    lines = spark.read.text(lines_path)
    write_enriched(E.clean_and_enrich(lines, checked), out_path, replace)


def prepare_zip_directory(spark: SparkSession, folder: str) -> DataFrame:
    """The usable entries of the raw ZIP table: enrichment accepts them as lines zip,city,state."""
    return sorted_out_entries(read_table(spark, folder, "zip_lines")).where("reason IS NULL").drop("reason")


PREPARE_ZIP_DIRECTORY_SQL = r"""
WITH f AS (
  SELECT line_no, list_transform(regexp_extract_all(',' || value, ',("(?:[^"]|"")*"|[^,]*)', 1),
    lambda x: regexp_replace(replace(CASE WHEN length(x) >= 2 AND left(x, 1) = '"' AND right(x, 1) = '"'
                     THEN replace(x[2:-2], '""', '"') ELSE x END, ',', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS f FROM zip_lines),
e AS (SELECT line_no, CASE WHEN regexp_full_match(f[1], '[0-9]{1,4}') THEN lpad(f[1], 5, '0') ELSE f[1] END AS zip,
             coalesce(f[2], '') AS city, coalesce(f[3], '') AS state FROM f),
k AS (SELECT * FROM e WHERE regexp_full_match(zip, '[0-9]{5}') AND state <> ''
      QUALIFY row_number() OVER (PARTITION BY zip ORDER BY line_no) = 1),
s AS (SELECT lower(state) AS l, state AS usual FROM k GROUP BY state
      QUALIFY row_number() OVER (PARTITION BY lower(state) ORDER BY count(*) DESC, state) = 1)
SELECT line_no, zip, city, usual AS state FROM k JOIN s ON lower(k.state) = s.l"""


def prepare_zip_directory_job(spark: SparkSession, zip_path: str, out_path: str, aside_path: str, replace: bool = False) -> None:
    """Write the usable entries of a raw ZIP file as unquoted lines, and the others with their reason as CSV."""
    require_disjoint(out_path, zip_path, aside_path)
    require_disjoint(aside_path, zip_path)
    entries = sorted_out_entries(numbered_lines(spark, zip_path))
    mode = "overwrite" if replace else "errorifexists"
    usable = entries.where("reason IS NULL").orderBy("line_no").select(join_fields(["zip", "city", "state"]).alias("value"))
    usable.write.mode(mode).text(out_path)
    entries.where("reason IS NOT NULL").orderBy("line_no").write.mode(mode).csv(aside_path, header=True)


def recover_rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Records won back from landed lines that enrichment drops, with their origin and part of the line."""
    return recover_records(landed_lines(spark, folder), directory(spark, folder), keep=ORIGIN)


RECOVER_REJECTED_LINES_SQL = f"""
WITH dim AS ({ZIP_DIM_SQL}),
l AS (SELECT file_name, line_no, loaded_at, {_SPLIT_SQL} AS f FROM tax_lines),
r AS (
  SELECT file_name, line_no, loaded_at, 0 AS part, f FROM l WHERE len(f) = 6
  UNION ALL
  SELECT file_name, line_no, loaded_at, part,
         CASE part WHEN 1 THEN list_append(f[1:5], f[6][:-37]) ELSE list_prepend(f[6][-36:], f[7:11]) END
  FROM l, (VALUES (1), (2)) p(part)
  WHERE len(f) = 11 AND regexp_matches(f[6], '[0-9A-Fa-f]{{8}}(-[0-9A-Fa-f]{{4}}){{3}}-[0-9A-Fa-f]{{12}}$')),
s AS (
  SELECT *, f[5] IN (SELECT zip FROM dim) AS known, regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS bare
  FROM r WHERE len(list_filter(f, lambda x: NOT regexp_matches(x, '[^\x00-\x20]'))) = 0),
t AS (
  SELECT *, CASE WHEN known THEN f[5] WHEN regexp_full_match(bare, '[0-9]{{1,4}}') THEN lpad(bare, 5, '0') ELSE bare END AS key
  FROM s WHERE part > 0 OR NOT known)
SELECT file_name, line_no, loaded_at, part, dim.state, dim.city, f[3] AS tax, f[4] AS year, key AS zip, f[6] AS households
FROM t JOIN dim ON t.key = dim.zip"""


def recover_rejected_lines_job(spark: SparkSession, lines_path: str, zip_path: str, out_path: str,
                               replace: bool = False) -> None:
    """Write the records that `clean_and_enrich_job` drops but that can be won back, in its line format.

    Its output and this one never hold the same record, so reports may read both folders.
    """
    require_disjoint(out_path, lines_path, zip_path)
    checked = E.checked_directory(spark.read.text(zip_path))
    write_enriched(recover_records(spark.read.text(lines_path), checked), out_path, replace)


def zip_directory_guard(spark: SparkSession, folder: str) -> DataFrame:
    """Directory problems that must stop enrichment; empty when enrichment may run."""
    return E.directory_problems(read_table(spark, folder, "zip_lines"))


ZIP_DIRECTORY_GUARD_SQL = f"""
WITH dim AS ({ZIP_DIM_SQL})
SELECT zip, 'repeated' AS problem, count(*) AS n_lines FROM dim GROUP BY zip HAVING count(*) > 1
UNION ALL
SELECT zip, 'short', count(*) FROM dim WHERE n_fields < 3 GROUP BY zip"""


def rejected_line_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Landed lines counted by the first reason enrichment drops them, or 'kept'."""
    lines = landed_lines(spark, folder)
    checked = directory(spark, folder)
    hits = checked.entries.select("zip", F.lit(True).alias("_hit"))
    split = C.split_lines(lines)
    tagged = split.select(C.rejection_reason("value").alias("reason"), C.raw_field_columns()[4])
    joined = lookup_join(tagged, hits, "zip", "left", checked.broadcastable)
    reason = F.coalesce("reason", F.when(F.col("_hit").isNull(), F.lit("zip_miss")), F.lit("kept"))
    return joined.groupBy(reason.alias("reason")).agg(F.count("*").alias("n_lines"))


REJECTED_LINE_REASONS_SQL = f"""
WITH dim AS ({ZIP_DIM_SQL}),
l AS (SELECT value, {_SPLIT_SQL} AS f FROM tax_lines),
r AS (
  SELECT CASE WHEN length(value) = 0 THEN 'empty'
              WHEN len(f) <> 6 THEN 'field_count'
              WHEN len(list_filter(f, lambda x: NOT regexp_matches(x, '[^\\x00-\\x20]'))) > 0 THEN 'blank_field'
              WHEN f[5] NOT IN (SELECT zip FROM dim WHERE zip IS NOT NULL) THEN 'zip_miss'
              ELSE 'kept' END AS reason
  FROM l)
SELECT reason, count(*) AS n_lines FROM r GROUP BY reason"""


def zip_join_misses(spark: SparkSession, folder: str) -> DataFrame:
    """ZIP texts of clean lines with no directory entry, with the lines each loses."""
    clean = C.clean_lines(landed_lines(spark, folder), keep=())
    checked = directory(spark, folder)
    dim = checked.entries.select("zip")
    missed = lookup_join(clean, dim, "zip", "left_anti", checked.broadcastable)
    return missed.groupBy("zip").agg(F.count("*").alias("n_lines"))


ZIP_JOIN_MISSES_SQL = f"""
WITH clean AS ({CLEAN_LINES_BASE_SQL}), dim AS ({ZIP_DIM_SQL})
SELECT zip, count(*) AS n_lines FROM clean
WHERE zip NOT IN (SELECT zip FROM dim WHERE zip IS NOT NULL) GROUP BY zip"""


def cleaning_yield_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery: lines that arrived, passed cleaning and were enriched."""
    lines = landed_lines(spark, folder)
    checked = directory(spark, folder)
    hits = checked.entries.select("zip", F.lit(True).alias("_hit"))
    tagged = C.split_lines(lines).select("file_name", "loaded_at", C.passes_cleaning_split("value").alias("_clean"),
                                         C.raw_field_columns()[4])
    joined = lookup_join(tagged, hits, "zip", "left", checked.broadcastable)
    return joined.groupBy("file_name", "loaded_at").agg(
        F.count("*").alias("n_lines"),
        F.count_if("_clean").alias("n_clean"),
        F.count_if(F.col("_clean") & F.col("_hit").isNotNull()).alias("n_enriched"))


CLEANING_YIELD_BY_FILE_SQL = f"""
WITH dim AS ({ZIP_DIM_SQL}),
l AS (SELECT file_name, loaded_at, value, {_SPLIT_SQL} AS f FROM tax_lines),
t AS (SELECT file_name, loaded_at, f[5] AS zip,
             length(value) > 0 AND len(f) = 6
             AND len(list_filter(f, lambda x: NOT regexp_matches(x, '[^\\x00-\\x20]'))) = 0 AS ok
      FROM l)
SELECT file_name, loaded_at, count(*) AS n_lines, count(*) FILTER (WHERE ok) AS n_clean,
       count(*) FILTER (WHERE ok AND zip IN (SELECT zip FROM dim WHERE zip IS NOT NULL)) AS n_enriched
FROM t GROUP BY file_name, loaded_at"""


# Typed reports on enriched rows ---------------------------------------------------------------

def states_paid_most_tax(spark: SparkSession, folder: str) -> DataFrame:
    """From raw landed lines to states ranked by total tax: clean, enrich, type, rank."""
    rows = enriched_rows(spark, folder)
    sums = rows.groupBy("state").agg(F.sum(parse_int("tax")).cast("bigint").alias("sum_tax"))
    return sums.select("state", "sum_tax", rank_column(
        [F.desc_nulls_last("sum_tax"), F.asc_nulls_last("state")]))


_INT_SQL = "CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END"

STATES_PAID_MOST_TAX_SQL = _enriched_sql(f"""
SELECT state, sum_tax, CAST(row_number() OVER (ORDER BY sum_tax DESC NULLS LAST, state) AS INTEGER) AS pos
FROM (SELECT state, CAST(sum({_INT_SQL.format(c='tax')}) AS BIGINT) AS sum_tax FROM enriched GROUP BY state)""")


def state_tax_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Total tax and rows per state and year; rows whose year is not an integer are left out."""
    rows = enriched_rows(spark, folder).select("state", parse_int("year").alias("year"),
                                               parse_int("tax").alias("tax"))
    return rows.where(F.col("year").isNotNull()).groupBy("state", "year").agg(
        F.count("*").alias("n_rows"), F.sum("tax").cast("bigint").alias("sum_tax"))


STATE_TAX_BY_YEAR_SQL = _enriched_sql(f"""
SELECT state, year, count(*) AS n_rows, CAST(sum(tax) AS BIGINT) AS sum_tax
FROM (SELECT state, {_INT_SQL.format(c='year')} AS year, {_INT_SQL.format(c='tax')} AS tax FROM enriched)
WHERE year IS NOT NULL GROUP BY state, year""")


def tax_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Tax texts of enriched rows that are not 32-bit integers, with their row counts."""
    rows = enriched_rows(spark, folder)
    return rows.where(parse_int("tax").isNull()).groupBy(F.col("tax").alias("tax_text")) \
        .agg(F.count("*").alias("n_rows"))


TAX_PARSE_FAILURES_SQL = _enriched_sql(f"""
SELECT tax AS tax_text, count(*) AS n_rows FROM enriched
WHERE ({_INT_SQL.format(c='tax')}) IS NULL GROUP BY tax""")


def city_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """City names of the directory that occur with two or more distinct state texts."""
    entries = zip_dim(read_table(spark, folder, "zip_lines"))
    return entries.groupBy("city").agg(
        F.count_distinct("state").alias("n_states"), F.count("*").alias("n_zips")).where("n_states >= 2")


CITY_NAME_COLLISIONS_SQL = f"""
WITH dim AS ({ZIP_DIM_SQL})
SELECT city, count(DISTINCT state) AS n_states, count(*) AS n_zips FROM dim
GROUP BY city HAVING count(DISTINCT state) >= 2"""


def state_share_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each state's counted tax per year and its share of that year's counted tax.

    Shows whether the concentration of payments in a few states moves over time. Rows whose
    year or tax is not a 32-bit integer do not count; the share is null when a year has no tax.
    """
    rows = enriched_rows(spark, folder).select("state", parse_int("year").alias("year"),
                                               parse_int("tax").alias("tax"))
    sums = (rows.where(F.col("year").isNotNull() & F.col("tax").isNotNull())
            .groupBy("state", "year").agg(F.sum("tax").cast("bigint").alias("sum_tax")))
    year_total = F.sum("sum_tax").over(Window.partitionBy("year"))
    return sums.select("state", "year", "sum_tax", (F.col("sum_tax") / year_total).alias("share"))


STATE_SHARE_BY_YEAR_SQL = _enriched_sql(f"""
, t AS (SELECT state, {_INT_SQL.format(c='year')} AS year, {_INT_SQL.format(c='tax')} AS tax FROM enriched)
, s AS (SELECT state, year, CAST(sum(tax) AS BIGINT) AS sum_tax FROM t
        WHERE year IS NOT NULL AND tax IS NOT NULL GROUP BY state, year)
SELECT state, year, sum_tax, sum_tax / sum(sum_tax) OVER (PARTITION BY year) AS share FROM s""")


def state_tax_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Counted tax per state and year with the change from the state's previous year.

    prev_year is the state's latest earlier year with counted tax (null for its first year) and
    growth the relative change of sum_tax from that year. The window runs over one row per
    state and year.
    """
    sums = state_share_by_year(spark, folder).select("state", "year", "sum_tax")
    w = Window.partitionBy("state").orderBy("year")
    prev = sums.select("state", "year", "sum_tax", F.lag("year").over(w).alias("prev_year"),
                       F.lag("sum_tax").over(w).alias("_prev_tax"))
    growth = F.when(F.col("_prev_tax") != 0, (F.col("sum_tax") - F.col("_prev_tax")) / F.col("_prev_tax"))
    return prev.select("state", "year", "sum_tax", "prev_year", growth.alias("growth"))


STATE_TAX_GROWTH_SQL = _enriched_sql(f"""
, t AS (SELECT state, {_INT_SQL.format(c='year')} AS year, {_INT_SQL.format(c='tax')} AS tax FROM enriched)
, s AS (SELECT state, year, CAST(sum(tax) AS BIGINT) AS sum_tax FROM t
        WHERE year IS NOT NULL AND tax IS NOT NULL GROUP BY state, year)
, p AS (SELECT *, lag(year) OVER (PARTITION BY state ORDER BY year) AS prev_year,
               lag(sum_tax) OVER (PARTITION BY state ORDER BY year) AS prev_tax FROM s)
SELECT state, year, sum_tax, prev_year,
       CASE WHEN prev_tax <> 0 THEN (sum_tax - prev_tax) / prev_tax END AS growth FROM p""")
