"""Reports over the merged enriched files (`merged_lines`).

Each function takes a session and a data folder and returns the report's DataFrame. The SQL
constants state the same results in plain SQL over the raw tables; the tests run them in
DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxflow.functions import bucket_of, ignore_case
from taxflow.operators import measures as M
from taxflow.operators import reports as R
from taxflow.operators.positions import with_group_position
from taxflow.sources import parse_enriched, read_table


def merged_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of every merged line: quote-aware CSV, strict integers, ZIP kept as text."""
    return parse_enriched(read_table(spark, folder, "merged_lines"))


def scan_enriched_typed(spark: SparkSession, folder: str) -> DataFrame:
    """The merged lines as typed rows with their file and line position."""
    return merged_rows(spark, folder)


# Typed merged rows in SQL: a leading comma is added so every field match starts at a comma.
SCAN_ENRICHED_TYPED_SQL = r"""
SELECT file_name, line_no,
       nullif(f[1], '') AS state,
       nullif(f[2], '') AS city,
       CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS INTEGER) END AS tax,
       CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS year,
       nullif(f[5], '') AS zip,
       CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') THEN TRY_CAST(f[6] AS INTEGER) END AS households
FROM (
  SELECT file_name, line_no,
         list_transform(regexp_extract_all(',' || value, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda x: CASE WHEN length(x) >= 2 AND left(x, 1) = '"' AND right(x, 1) = '"'
                     THEN replace(x[2:-2], '""', '"') ELSE x END) AS f
  FROM merged_lines)
"""


def _typed(sql: str) -> str:
    return f"WITH typed AS ({SCAN_ENRICHED_TYPED_SQL})\n{sql}"


# Declared per-state measures ------------------------------------------------------------------

def state_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Per-state sums of tax, households, year and (digits-only) ZIP."""
    return M.sum_by(merged_rows(spark, folder), "state", ["tax", "households", "year", "zip"])


STATE_SUMS_SQL = _typed("""
SELECT state, CAST(sum(tax) AS BIGINT) AS sum_tax, CAST(sum(households) AS BIGINT) AS sum_households,
       CAST(sum(year) AS BIGINT) AS sum_year,
       CAST(sum(CASE WHEN regexp_full_match(zip, '[0-9]+') THEN TRY_CAST(zip AS BIGINT) END) AS BIGINT) AS sum_zip
FROM typed GROUP BY state""")


def state_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Largest tax and largest household count per state, each taken independently."""
    return M.max_by_group(merged_rows(spark, folder), "state")


STATE_PEAKS_SQL = _typed(
    "SELECT state, max(tax) AS max_tax, max(households) AS max_households FROM typed GROUP BY state")


def state_min_tax(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest tax per state."""
    return M.min_by_group(merged_rows(spark, folder), "state")


STATE_MIN_TAX_SQL = _typed("SELECT state, min(tax) AS min_tax FROM typed GROUP BY state")


def state_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and non-null counts of tax, ZIP and households per state."""
    return M.count_by(merged_rows(spark, folder), "state")


STATE_COUNTS_SQL = _typed("""
SELECT state, count(*) AS n_rows, count(tax) AS n_tax, count(zip) AS n_zip, count(households) AS n_households
FROM typed GROUP BY state""")


def state_distinct_zips(spark: SparkSession, folder: str) -> DataFrame:
    """Exact number of distinct ZIP texts per state."""
    return M.count_distinct_by(merged_rows(spark, folder), "state", "zip", "n_zips")


STATE_DISTINCT_ZIPS_SQL = _typed("SELECT state, count(DISTINCT zip) AS n_zips FROM typed GROUP BY state")


def state_tax_p95(spark: SparkSession, folder: str) -> DataFrame:
    """95th percentile of tax per state, linear interpolation."""
    return M.percentile_by(merged_rows(spark, folder), "state", "tax", 0.95, "p95_tax")


STATE_TAX_P95_SQL = _typed(
    "SELECT state, CAST(quantile_cont(tax, 0.95) AS DOUBLE) AS p95_tax FROM typed GROUP BY state")


def state_households_max_total(spark: SparkSession, folder: str) -> DataFrame:
    """Household totals per state plus a total row holding the largest state total."""
    return M.sums_with_max_total(merged_rows(spark, folder), "state", "households")


STATE_HOUSEHOLDS_MAX_TOTAL_SQL = _typed("""
, sums AS (SELECT state, CAST(sum(households) AS BIGINT) AS sum_households FROM typed GROUP BY state)
SELECT state, sum_households, false AS is_total FROM sums
UNION ALL
SELECT NULL, max(sum_households), true FROM sums""")


def city_zip_members(spark: SparkSession, folder: str, state: str = "Texas",
                     city: str = "Houston") -> DataFrame:
    """Distinct ZIPs left once the state and city filters apply."""
    return M.relevant_members(merged_rows(spark, folder), "zip", state=state, city=city)


CITY_ZIP_MEMBERS_SQL = _typed(
    "SELECT DISTINCT zip FROM typed WHERE state = 'Texas' AND city = 'Houston' AND zip IS NOT NULL")


def payment_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Row-level tax and household values with their dimensions."""
    return M.project_measures(merged_rows(spark, folder), ["file_name", "line_no", "state", "city", "zip"])


PAYMENT_MEASURES_SQL = _typed(
    "SELECT file_name, line_no, state, city, zip, tax, households FROM typed")


def state_totals_ignore_case(spark: SparkSession, folder: str) -> DataFrame:
    """Total tax per state, state names compared without letter case."""
    rows = merged_rows(spark, folder)
    return rows.groupBy(ignore_case("state").alias("state_key")).agg(
        F.sum("tax").cast("bigint").alias("sum_tax"),
        F.count_distinct("state").alias("n_spellings"))


STATE_TOTALS_IGNORE_CASE_SQL = _typed("""
SELECT lower(state) AS state_key, CAST(sum(tax) AS BIGINT) AS sum_tax, count(DISTINCT state) AS n_spellings
FROM typed GROUP BY lower(state)""")


def top_cities_by_tax(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The `n` (state, city) pairs with the largest total tax."""
    sums = M.sum_by(merged_rows(spark, folder), ["state", "city"], ["tax"]).where("sum_tax IS NOT NULL")
    order = [F.desc_nulls_last("sum_tax"), F.asc_nulls_last("state"), F.asc_nulls_last("city")]
    return sums.orderBy(*order).limit(n).select("state", "city", "sum_tax", M.rank_column(order))


TOP_CITIES_BY_TAX_SQL = _typed("""
SELECT state, city, sum_tax, CAST(row_number() OVER (
         ORDER BY sum_tax DESC, state ASC NULLS LAST, city ASC NULLS LAST) AS INTEGER) AS pos
FROM (SELECT state, city, CAST(sum(tax) AS BIGINT) AS sum_tax FROM typed GROUP BY state, city)
WHERE sum_tax IS NOT NULL
ORDER BY pos LIMIT 10""")


def top_zips_by_tax(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The `n` ZIPs with the largest total tax across all states and cities."""
    rows = merged_rows(spark, folder).where(F.col("zip").isNotNull())
    sums = rows.groupBy("zip").agg(F.sum("tax").cast("bigint").alias("sum_tax"),
                                   F.count("*").alias("n_rows")).where("sum_tax IS NOT NULL")
    order = [F.desc_nulls_last("sum_tax"), F.asc_nulls_last("zip")]
    return sums.orderBy(*order).limit(n).select("zip", "sum_tax", "n_rows", M.rank_column(order))


TOP_ZIPS_BY_TAX_SQL = _typed("""
SELECT zip, sum_tax, n_rows, CAST(row_number() OVER (ORDER BY sum_tax DESC, zip) AS INTEGER) AS pos
FROM (SELECT zip, CAST(sum(tax) AS BIGINT) AS sum_tax, count(*) AS n_rows
      FROM typed WHERE zip IS NOT NULL GROUP BY zip)
WHERE sum_tax IS NOT NULL
ORDER BY pos LIMIT 10""")


# Workbook sheets ----------------------------------------------------------------------------

def state_tax_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """States ranked by total tax, largest first."""
    return R.state_tax_ranking(merged_rows(spark, folder))


STATE_TAX_RANKING_SQL = _typed("""
SELECT state, sum_tax, CAST(row_number() OVER (
         ORDER BY sum_tax DESC NULLS LAST, state ASC NULLS LAST) AS INTEGER) AS pos
FROM (SELECT state, CAST(sum(tax) AS BIGINT) AS sum_tax FROM typed GROUP BY state)""")


def state_tax_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Total tax per state, unordered."""
    return R.state_tax_distribution(merged_rows(spark, folder))


STATE_TAX_DISTRIBUTION_SQL = _typed(
    "SELECT state, CAST(sum(tax) AS BIGINT) AS sum_tax FROM typed GROUP BY state")


def national_city_totals(spark: SparkSession, folder: str, lo=86_345_380, hi=163_971_085) -> DataFrame:
    """Totals by city name across all states within a tax range, long form, largest first."""
    return R.national_city_totals(merged_rows(spark, folder), lo, hi)


def _long_sql(dim: str, sums_sql: str, order: str) -> str:
    return f"""
, sums AS ({sums_sql})
, ranked AS (SELECT *, CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS pos FROM sums)
SELECT {dim}, 'sum_tax' AS measure, sum_tax AS value, pos FROM ranked
UNION ALL
SELECT {dim}, 'sum_households', sum_households, pos FROM ranked"""


NATIONAL_CITY_TOTALS_SQL = _typed(_long_sql(
    "city",
    "SELECT city, CAST(sum(tax) AS BIGINT) AS sum_tax, CAST(sum(households) AS BIGINT) AS sum_households "
    "FROM typed GROUP BY city HAVING sum(tax) BETWEEN 86345380 AND 163971085",
    "sum_tax DESC NULLS LAST, city ASC NULLS LAST"))


def state_city_tax(spark: SparkSession, folder: str, state: str = "Texas",
                   lo=17_317_766, hi=149_176_211) -> DataFrame:
    """Total tax per city of one state within a range."""
    return R.state_city_tax(merged_rows(spark, folder), state, lo, hi)


STATE_CITY_TAX_SQL = _typed("""
SELECT city, CAST(sum(tax) AS BIGINT) AS sum_tax FROM typed WHERE state = 'Texas'
GROUP BY city HAVING sum(tax) BETWEEN 17317766 AND 149176211""")


def state_city_peaks(spark: SparkSession, folder: str, state: str = "Texas",
                     lo=99_986, hi=99_999) -> DataFrame:
    """Peak tax and households per city of one state, peak tax within a range."""
    return R.state_city_peaks(merged_rows(spark, folder), state, lo, hi)


STATE_CITY_PEAKS_SQL = _typed("""
SELECT city, max_tax, max_households,
       CAST(row_number() OVER (ORDER BY max_tax DESC NULLS LAST, city ASC NULLS LAST) AS INTEGER) AS pos
FROM (SELECT city, max(tax) AS max_tax, max(households) AS max_households
      FROM typed WHERE state = 'Texas' GROUP BY city)
WHERE max_tax BETWEEN 99986 AND 99999""")


def state_city_totals(spark: SparkSession, folder: str, state: str = "Florida",
                      lo=7_143_704, hi=88_423_375) -> DataFrame:
    """Tax and household totals per city of one state within a range, largest first."""
    return R.state_city_totals(merged_rows(spark, folder), state, lo, hi)


STATE_CITY_TOTALS_SQL = _typed("""
SELECT city, sum_tax, sum_households,
       CAST(row_number() OVER (ORDER BY sum_tax DESC NULLS LAST, city ASC NULLS LAST) AS INTEGER) AS pos
FROM (SELECT city, CAST(sum(tax) AS BIGINT) AS sum_tax, CAST(sum(households) AS BIGINT) AS sum_households
      FROM typed WHERE state = 'Florida' GROUP BY city)
WHERE sum_tax BETWEEN 7143704 AND 88423375""")


def state_city_totals_by_peak(spark: SparkSession, folder: str, state: str = "Pennsylvania",
                              lo=218_621, hi=1_376_483) -> DataFrame:
    """Totals per city of one state within a range, ordered by each city's peak tax."""
    return R.state_city_totals_by_peak(merged_rows(spark, folder), state, lo, hi)


STATE_CITY_TOTALS_BY_PEAK_SQL = _typed("""
SELECT city, sum_tax, sum_households,
       CAST(row_number() OVER (ORDER BY max_tax DESC NULLS LAST, city ASC NULLS LAST) AS INTEGER) AS pos
FROM (SELECT city, CAST(sum(tax) AS BIGINT) AS sum_tax, CAST(sum(households) AS BIGINT) AS sum_households,
             max(tax) AS max_tax
      FROM typed WHERE state = 'Pennsylvania' GROUP BY city)
WHERE sum_tax BETWEEN 218621 AND 1376483""")


def city_top_zips(spark: SparkSession, folder: str, state: str = "Texas", city: str = "Houston",
                  zips=R.HOUSTON_ZIPS, n: int = 10) -> DataFrame:
    """Top listed ZIPs by tax, then only rows of the state and city; long form."""
    return R.city_top_zips(merged_rows(spark, folder), state, city, zips, n)


_HOUSTON_LIST = ", ".join(f"'{z}'" for z in R.HOUSTON_ZIPS)
CITY_TOP_ZIPS_SQL = _typed(f"""
, top AS (SELECT zip FROM typed WHERE zip IN ({_HOUSTON_LIST}) GROUP BY zip
          ORDER BY sum(tax) DESC NULLS LAST, zip LIMIT 10)
""" + _long_sql(
    "zip",
    "SELECT zip, CAST(sum(tax) AS BIGINT) AS sum_tax, CAST(sum(households) AS BIGINT) AS sum_households "
    "FROM typed WHERE state = 'Texas' AND city = 'Houston' AND zip IN (SELECT zip FROM top) GROUP BY zip",
    "sum_tax DESC NULLS LAST, zip")[1:])


def city_zip_totals(spark: SparkSession, folder: str, city: str = "Houston") -> DataFrame:
    """Totals for every ZIP of any city with the name, in any state; long form."""
    return R.city_zip_totals(merged_rows(spark, folder), city)


CITY_ZIP_TOTALS_SQL = _typed("""
, sums AS (SELECT zip, CAST(sum(tax) AS BIGINT) AS sum_tax, CAST(sum(households) AS BIGINT) AS sum_households
           FROM typed WHERE city = 'Houston' GROUP BY zip)
, long AS (SELECT zip, 'sum_tax' AS measure, sum_tax AS value FROM sums
           UNION ALL SELECT zip, 'sum_households', sum_households FROM sums)
SELECT zip, measure, value,
       CAST(row_number() OVER (ORDER BY zip ASC NULLS LAST, measure ASC) AS INTEGER) AS pos
FROM long""")


def zip_payment_report(spark: SparkSession, folder: str) -> DataFrame:
    """Tax and household totals for every ZIP with its state and city, ZIPs shown as five digits."""
    return R.zip_payment_report(merged_rows(spark, folder))


ZIP_PAYMENT_REPORT_SQL = _typed("""
SELECT state, city, CASE WHEN regexp_full_match(zip, '[0-9]+')
         THEN CASE WHEN length(ltrim(zip, '0')) < 5 THEN lpad(ltrim(zip, '0'), 5, '0') ELSE ltrim(zip, '0') END END AS zip,
       count(*) AS n_rows, CAST(sum(tax) AS BIGINT) AS sum_tax, CAST(sum(households) AS BIGINT) AS sum_households
FROM typed GROUP BY 1, 2, 3""")


# Sort-related reports over merged rows --------------------------------------------------------

def ordered_state_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every row of each state with its position in the group by tax descending.

    Positions come from a range-partitioned global sort, so a state holding a large share of
    the rows is spread over many tasks rather than one window partition.
    """
    rows = merged_rows(spark, folder).select("state", "tax", "city", "year", "zip", "households")
    order = [F.desc_nulls_last("tax"), F.asc_nulls_last("city"), F.asc_nulls_last("year"),
             F.asc_nulls_last("zip"), F.asc_nulls_last("households")]
    ranked = with_group_position(rows, ["state"], order, pos="pos", label="ordered-state-groups")
    return ranked.select("state", "pos", "tax", "city", "year", "zip", "households")


ORDERED_STATE_GROUPS_SQL = _typed("""
SELECT state, row_number() OVER (PARTITION BY state ORDER BY tax DESC NULLS LAST, city ASC NULLS LAST,
         year ASC NULLS LAST, zip ASC NULLS LAST, households ASC NULLS LAST) AS pos,
       tax, city, year, zip, households
FROM typed""")


def state_buckets(spark: SparkSession, folder: str, buckets: int = 100) -> DataFrame:
    """The sort bucket of each state and its row count; the hash runs once per state."""
    per_state = merged_rows(spark, folder).where(F.col("state").isNotNull()) \
        .groupBy("state").agg(F.count("*").alias("n_rows"))
    return per_state.select("state", bucket_of("state", buckets).alias("bucket"), "n_rows")


# The sort bucket in SQL: the JVM string hash folded over the characters (code points stand in
# for UTF-16 units, which differ only beyond U+FFFF).
JAVA_BUCKET_SQL = """CASE WHEN {c} = '' THEN 0 ELSE
  (list_reduce(list_transform(string_split({c}, ''), lambda ch: unicode(ch)),
               lambda h, u: (h * 31 + u) % 4294967296, 0::BIGINT) % 2147483648) % 100 END"""

STATE_BUCKETS_SQL = _typed(f"""
SELECT state, CAST({JAVA_BUCKET_SQL.format(c='state')} AS INTEGER) AS bucket, count(*) AS n_rows
FROM typed WHERE state IS NOT NULL GROUP BY state""")
