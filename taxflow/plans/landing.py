"""Reports on the landed deliveries themselves: arrival order, repeats, payers and pools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from taxflow.functions import path_year
from taxflow.operators import clean as C
from taxflow.operators import enrich as E
from taxflow.operators import landing as L
from taxflow.operators.lookups import measured_join
from taxflow.operators.positions import numbered_in_groups
from taxflow.plans.enrichment import CLEAN_LINES_BASE_SQL, ORIGIN, ZIP_DIM_SQL, directory, landed_lines
from taxflow.session import require_disjoint
from taxflow.sources import read_table, value_pool, zip_dim
from taxflow.sources import write_year_shards as write_shard_files

_PATH_YEAR_SQL = "CAST(regexp_extract(file_name, 'year=([0-9]+)', 1) AS INTEGER)"


def late_arriving_files(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries that landed after a delivery of a later year."""
    return L.late_deliveries(landed_lines(spark, folder))


LATE_ARRIVING_FILES_SQL = f"""
WITH d AS (SELECT file_name, loaded_at, {_PATH_YEAR_SQL} AS year, count(*) AS n_lines
           FROM tax_lines GROUP BY file_name, loaded_at),
b AS (SELECT d.*, (SELECT max(e.year) FROM d e WHERE e.loaded_at < d.loaded_at) AS newest_year_before FROM d)
SELECT file_name, loaded_at, year, newest_year_before, n_lines FROM b WHERE newest_year_before > year"""


def duplicate_lines_across_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Line positions that occur in more than one landed row."""
    return L.duplicate_positions(landed_lines(spark, folder))


DUPLICATE_LINES_ACROSS_DELIVERIES_SQL = """
SELECT file_name, line_no, count(*) AS n_rows, count(DISTINCT loaded_at) AS n_deliveries,
       count(DISTINCT value) AS n_values
FROM tax_lines GROUP BY file_name, line_no HAVING count(*) > 1"""


def clean_landed(spark: SparkSession, folder: str) -> DataFrame:
    """Clean landed lines with their origin columns."""
    return C.clean_lines(landed_lines(spark, folder), keep=ORIGIN)


_PAYER_YEARS_SQL = f"""
SELECT id, CAST(year AS INTEGER) AS year FROM ({CLEAN_LINES_BASE_SQL}) WHERE regexp_full_match(year, '[0-9]+')"""


def payer_retention_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per year: distinct payers, those already present in 2001, and new ones."""
    return L.retention_by_year(clean_landed(spark, folder), 2001)


PAYER_RETENTION_BY_YEAR_SQL = f"""
WITH p AS (SELECT DISTINCT id, year FROM ({_PAYER_YEARS_SQL})),
base AS (SELECT DISTINCT id FROM p WHERE year = 2001)
SELECT year, count(*) AS n_payers, count(base.id) AS n_in_base, count(*) - count(base.id) AS n_new
FROM p LEFT JOIN base USING (id) GROUP BY year"""


def payer_year_span(spark: SparkSession, folder: str) -> DataFrame:
    """Per payer id: first and last year, distinct years and landed lines."""
    return L.year_span(clean_landed(spark, folder))


PAYER_YEAR_SPAN_SQL = f"""
SELECT id, min(year) AS first_year, max(year) AS last_year, count(DISTINCT year) AS n_years, count(*) AS n_lines
FROM ({_PAYER_YEARS_SQL}) GROUP BY id"""


def blank_field_rates_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Share of six-field landed lines with a blank field, per path year."""
    return L.blank_rates(landed_lines(spark, folder))


BLANK_FIELD_RATES_BY_YEAR_SQL = f"""
WITH l AS (SELECT {_PATH_YEAR_SQL} AS year, string_split(regexp_replace(value, ',+$', ''), ',') AS f FROM tax_lines),
t AS (SELECT year, len(f) = 6 AS six,
             len(f) = 6 AND len(list_filter(f, lambda x: NOT regexp_matches(x, '[^\\x00-\\x20]'))) > 0 AS blank
      FROM l)
SELECT year, count(*) AS n_lines, count(*) FILTER (WHERE six) AS n_six, count(*) FILTER (WHERE blank) AS n_blank,
       CASE WHEN count(*) FILTER (WHERE six) > 0
            THEN count(*) FILTER (WHERE blank) / count(*) FILTER (WHERE six) END AS blank_share
FROM t GROUP BY year"""


def zip_pool_entries(spark: SparkSession, folder: str) -> DataFrame:
    """The ZIP pool as numbered, stripped entries; blanks and repeats stay."""
    return value_pool(read_table(spark, folder, "zip_pool"))


def name_pool_entries(spark: SparkSession, folder: str) -> DataFrame:
    """The first-name pool as numbered, stripped entries; blanks and repeats stay."""
    return value_pool(read_table(spark, folder, "name_pool"))


def _pool_sql(table: str) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY line_no) - 1 AS BIGINT) AS idx,
       regexp_replace(value, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS value
FROM {table}"""


ZIP_POOL_ENTRIES_SQL = _pool_sql("zip_pool")
NAME_POOL_ENTRIES_SQL = _pool_sql("name_pool")


def zip_pool_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How much of the ZIP pool the directory can enrich, and how concentrated the pool is."""
    entries = value_pool(read_table(spark, folder, "zip_pool"))
    return L.pool_coverage(entries, zip_dim(read_table(spark, folder, "zip_lines")))


ZIP_POOL_COVERAGE_SQL = f"""
WITH e AS ({ZIP_POOL_ENTRIES_SQL}),
dim AS ({ZIP_DIM_SQL}),
c AS (SELECT value, count(*) AS n FROM e GROUP BY value),
top AS (SELECT value, n FROM c WHERE value <> '' ORDER BY n DESC, value LIMIT 1)
SELECT (SELECT count(*) FROM e) AS n_entries,
       (SELECT count(*) FROM e WHERE value = '') AS n_blank,
       (SELECT count(*) FROM e WHERE value IN (SELECT zip FROM dim WHERE zip IS NOT NULL)) AS n_in_directory,
       (SELECT count(*) FROM c WHERE value <> '') AS n_distinct,
       (SELECT value FROM top) AS top_value,
       (SELECT n FROM top) / (SELECT count(*) FROM e) AS top_share"""


def enriched_latest_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched rows keyed by file and line, where a file's latest delivery replaces earlier ones."""
    latest = L.latest_delivery_lines(landed_lines(spark, folder))
    rows = E.clean_and_enrich(latest, directory(spark, folder), keep=ORIGIN)
    return rows.select("file_name", "line_no", "loaded_at", "state", "city", "tax", "year", "zip", "households")


ENRICHED_LATEST_DELIVERY_SQL = f"""
WITH latest AS (
  SELECT DISTINCT t.* FROM tax_lines t
  JOIN (SELECT file_name, max(loaded_at) AS loaded_at FROM tax_lines GROUP BY file_name) m
    ON t.file_name = m.file_name AND t.loaded_at = m.loaded_at),
clean AS ({CLEAN_LINES_BASE_SQL.replace('FROM tax_lines', 'FROM latest')}),
dim AS ({ZIP_DIM_SQL})
SELECT clean.file_name, clean.line_no, clean.loaded_at, dim.state, dim.city, clean.tax, clean.year,
       clean.zip, clean.households
FROM clean JOIN dim ON clean.zip = dim.zip"""


def year_shards(lines: DataFrame) -> DataFrame:
    """Landed lines with their path year and a shard: 10 per year, or 100 when the year has at
    least 10,000 lines; shard sizes within a year differ by at most one."""
    rows = lines.select(path_year("file_name").alias("year"), "value")
    numbered = numbered_in_groups(rows, ["year"], "_pos", "_n", label="year-shards")
    shards = F.when(F.col("_n") >= 10_000, F.lit(100)).otherwise(F.lit(10))
    return numbered.select("year", (F.col("_pos") % shards).cast("int").alias("shard"), "value")


def write_year_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Landed lines assigned to shard files per year, the generator's layout."""
    return year_shards(landed_lines(spark, folder))


def write_year_shards_job(spark: SparkSession, folder: str, out_path: str, replace: bool = False) -> None:
    """Write one folder per year holding one text file per shard; an existing output folder is
    replaced only with `replace=True`."""
    require_disjoint(out_path, folder)
    write_shard_files(year_shards(landed_lines(spark, folder)), out_path, replace)


# Lines of one landing file that go to the same file of the merged table.
LINES_PER_FILE = 5_000_000


def merge_deliveries(spark: SparkSession, table_path: str, deliveries: DataFrame, zip_lines: DataFrame) -> None:
    """Merge landed deliveries into an enriched table keyed by file and line.

    The table is partitioned by file_name; a merge rewrites only the partitions of files that
    arrive again (dynamic partition overwrite). For each file the latest delivery wins: a batch
    older than what the table holds for that file is ignored, and rerunning a delivery rewrites
    the same rows, so it changes nothing. Lines of the winning delivery count once each. Every
    accepted delivery leaves one row without a line number, so a delivery none of whose lines can
    be enriched still replaces the file's earlier lines and is remembered.
    """
    checked = E.checked_directory(zip_lines)
    incoming = L.latest_delivery_lines(deliveries)
    try:
        arriving = deliveries.select("file_name").distinct()
        current = (spark.read.parquet(table_path).where("line_no IS NULL").join(arriving, "file_name", "left_semi")
                   .groupBy("file_name").agg(F.max("loaded_at").alias("_held")))
        incoming = (measured_join(incoming, current, "file_name", "left")
                    .where(F.col("_held").isNull() | (F.col("loaded_at") >= F.col("_held"))).drop("_held"))
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
    rows = E.clean_and_enrich(incoming, checked, keep=ORIGIN)
    columns = ["line_no", "loaded_at", "state", "city", "tax", "year", "zip", "households", "file_name"]
    accepted = incoming.select("file_name", "loaded_at").distinct()
    # Blocks of lines keep a large file's rows in several tasks and a small one's in a single file.
    (rows.select(*columns).unionByName(accepted, allowMissingColumns=True)
         .repartition("file_name", F.floor(F.col("line_no") / LINES_PER_FILE))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("file_name").parquet(table_path))


def read_merged_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The enriched table kept by `merge_deliveries`, in the query's column order."""
    return spark.read.parquet(table_path).where("line_no IS NOT NULL").select(
        "file_name", "line_no", "loaded_at", "state", "city", "tax", "year", "zip", "households")


def payer_zip_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Payer ids whose ZIP text differs between their clean lines.

    Carried payers keep id, name and ZIP from year to year, so an id seen with several ZIPs
    points at a broken upstream join or a reused id. One row per such id: the number of
    distinct ZIP texts, and the first and last year (digits-only years) it was seen.
    """
    clean = clean_landed(spark, folder)
    years = clean.select("id", "zip", F.when(F.col("year").rlike(r"^[0-9]+\z"), F.col("year").try_cast("int"))
                         .alias("year"))
    return (years.groupBy("id").agg(F.count_distinct("zip").alias("n_zips"),
                                    F.min("year").alias("first_year"), F.max("year").alias("last_year"))
            .where("n_zips > 1"))


PAYER_ZIP_CHANGES_SQL = f"""
SELECT id, count(DISTINCT zip) AS n_zips,
       min(CASE WHEN regexp_full_match(year, '[0-9]+') THEN TRY_CAST(year AS INTEGER) END) AS first_year,
       max(CASE WHEN regexp_full_match(year, '[0-9]+') THEN TRY_CAST(year AS INTEGER) END) AS last_year
FROM ({CLEAN_LINES_BASE_SQL}) GROUP BY id HAVING count(DISTINCT zip) > 1"""


def redelivery_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Line positions of redelivered files whose text changed between deliveries.

    A redelivery should repeat the same lines at the same positions; a position held by more
    than one delivery with more than one distinct text shows that a file changed in transit.
    One row per such position: its deliveries and distinct texts.
    """
    return (landed_lines(spark, folder).groupBy("file_name", "line_no").agg(
                F.count_distinct("loaded_at").alias("n_deliveries"),
                F.count_distinct("value").alias("n_values"))
            .where("n_deliveries > 1 AND n_values > 1"))


REDELIVERY_DIFFERENCES_SQL = """
SELECT file_name, line_no, count(DISTINCT loaded_at) AS n_deliveries, count(DISTINCT value) AS n_values
FROM tax_lines GROUP BY file_name, line_no
HAVING count(DISTINCT loaded_at) > 1 AND count(DISTINCT value) > 1"""
