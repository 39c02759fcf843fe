"""The secondary-sort job, its variants and the globally merged enriched dataset."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxflow.functions import bucket_of, field, parse_int
from taxflow.operators import sorting as S
from taxflow.operators.clean import FIELDS, drop_empty_lines, split_lines
from taxflow.operators.lookups import lookup_join
from taxflow.operators.positions import with_global_position
from taxflow.plans.enrichment import ENRICHED_ROWS_SQL, enriched_rows
from taxflow.plans.reports import JAVA_BUCKET_SQL
from taxflow.plans.validation import validate_path
from taxflow.session import BROADCAST_ROW_LIMIT, require_disjoint
from taxflow.sources import ENRICHED_FIELDS, read_table, scan_lines, write_global_order, write_sorted
from taxflow.sources.enriched import typed_rows
from taxflow.sources.files import publish, staging_path, write_ordered_files
from taxflow.sources.lines import packed_splits
from taxflow.sources.lines import SORTED_FIELDS

SORT_COLUMNS = ["bucket", "pos", *SORTED_FIELDS]


def sortable_rows(spark: SparkSession, folder: str, buckets: int = 100) -> DataFrame:
    """Enriched rows whose tax is a 32-bit integer, typed, with the bucket of their state.

    The bucket is hashed once per directory entry and arrives through the broadcast join.
    """
    rows = enriched_rows(spark, folder, buckets=buckets)
    return rows.withColumn("tax", parse_int("tax")).where(F.col("tax").isNotNull())


def secondary_sort_job(spark: SparkSession, folder: str, buckets: int = 100) -> DataFrame:
    """Rows of the sort job with their bucket and 1-based place in it (state, then tax descending).

    Positions are exact and the work is range-split, so the bucket of a state holding a third
    of the rows does not fall to one task; `sort_job` writes the same order to files.
    """
    rows = sortable_rows(spark, folder, buckets)
    return S.bucket_positions(rows, "state", "tax", descending=True).select(*SORT_COLUMNS)


def secondary_sort_ascending(spark: SparkSession, folder: str, buckets: int = 100) -> DataFrame:
    """As the sort job, with tax ascending inside each state."""
    rows = sortable_rows(spark, folder, buckets)
    return S.bucket_positions(rows, "state", "tax", descending=False).select(*SORT_COLUMNS)


def sort_bucket_sizes(spark: SparkSession, folder: str, buckets: int = 100) -> DataFrame:
    """Rows and distinct states per non-empty bucket: the sort job's skew before it runs."""
    return sortable_rows(spark, folder, buckets).groupBy("bucket").agg(
        F.count("*").alias("n_rows"), F.count_distinct("state").alias("n_states"))


def merge_sorted_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched rows with integer tax in global order (state ascending, tax descending) with `pos`."""
    rows = enriched_rows(spark, folder).withColumn("tax", parse_int("tax")).where(F.col("tax").isNotNull())
    return S.merge_sorted(rows).select("pos", *ENRICHED_FIELDS)


def merge_sorted_job(spark: SparkSession, folder: str, out_path: str, replace: bool = False) -> None:
    """Write the merged enriched lines so that part files read in name order are globally sorted."""
    rows = enriched_rows(spark, folder).withColumn("tax", parse_int("tax")).where(F.col("tax").isNotNull())
    write_global_order(rows, [F.asc("state"), F.desc("tax")], out_path, replace)


def merged_order(lines: DataFrame) -> DataFrame:
    """Non-empty enriched lines with the state (null as empty text) and tax they are merged by."""
    typed = typed_rows(lines.where(F.length("value") > 0), ("value",))
    return typed.select(F.coalesce("state", F.lit("")).alias("state"), "tax", "value")


def _by_state_and_tax() -> list[Column]:
    return [F.asc("state"), F.desc_nulls_last("tax")]


def merge_enriched_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-empty merged line, unchanged, with its place in one dataset: state ascending, tax descending."""
    rows = merged_order(read_table(spark, folder, "merged_lines"))
    return with_global_position(rows, _by_state_and_tax(), label="merged-files").select("pos", "state", "tax", "value")


def merge_enriched_files_job(spark: SparkSession, in_path: str, out_path: str, replace: bool = False,
                             min_gib: int = 10) -> dict[str, bool | None]:
    """Merge a folder of enriched text files into files merged-000.csv and on, in global order, and check them.

    Lines stay as they are; empty ones are dropped. The files are written to a staging folder, checked
    for size, state order and households range there, and published whatever the verdicts, which are
    returned by name, except that files out of order are an error. `replace` allows an existing
    output folder to be replaced.
    """
    require_disjoint(out_path, in_path)
    staged = staging_path(spark, out_path, replace)
    names = write_ordered_files(merged_order(spark.read.text(in_path, lineSep="\n")), _by_state_and_tax(), staged)
    verdicts = {r.check_name: r.passed for r in validate_path(spark, staged, min_gib).collect()}
    if not verdicts["sorted"]:
        raise RuntimeError(f"the merged files in {staged} are not in order")
    publish(spark, staged, names, out_path, replace)
    return verdicts


def sort_job(spark: SparkSession, in_path: str, out_path: str, key: str = "state",
             buckets: int = 100, rejects_path: str | None = None, split_hot_buckets: bool = False,
             max_split_bytes: int = 128_000_000, descending: bool = True) -> int:
    """The path form of the sort job over enriched comma lines.

    Small files are packed into splits; empty lines are dropped; lines with fewer than six fields
    or whose tax is not a 32-bit integer are set aside (written to `rejects_path` when given) and
    counted. Only a line feed ends a line, so a carriage return inside a field stays there. The rest
    are written as tab lines, one folder per non-empty bucket with one ordered file each: one
    exchange and one local sort. With `split_hot_buckets`, buckets are range-split instead and
    a bucket folder may hold several ordered part files (read them in name order), so no task
    sorts a whole hot bucket. `descending=False` orders tax ascending inside each state instead.
    Fails if `out_path` exists. Returns the number of lines set aside.
    """
    require_disjoint(out_path, in_path, *([rejects_path] if rejects_path else []))
    with packed_splits(spark, max_split_bytes):
        lines = split_lines(drop_empty_lines(scan_lines(spark, in_path, line_sep="\n")))
        rows = lines.select("value", *[field(F.col(FIELDS), i).alias(n) for i, n in enumerate(ENRICHED_FIELDS)])
        # A line without its last field is short; like one without an integer tax it is set aside.
        whole = F.col(ENRICHED_FIELDS[-1]).isNotNull()
        typed = rows.withColumn("tax_int", F.when(whole, parse_int("tax")))
        # One pass over the input finds the distinct keys and counts the set-aside lines; the keys
        # (a small table) are hashed once each and kept for the sort pass.
        keys = (typed.groupBy(key).agg(F.count_if(F.col("tax_int").isNull()).alias("n_bad"))
                     .withColumn("bucket", bucket_of(key, buckets)).cache())
        try:
            n_rejects = keys.agg(F.coalesce(F.sum("n_bad"), F.lit(0))).first()[0]
            if rejects_path:
                typed.where(F.col("tax_int").isNull()).select("value").write.mode("errorifexists").text(rejects_path)
            good = (typed.where(F.col("tax_int").isNotNull())
                         .select(*[F.col(c) for c in ENRICHED_FIELDS if c != "tax"], F.col("tax_int").alias("tax")))
            keyed = lookup_join(good, keys.select(key, "bucket"), key, "inner",
                                keys.count() <= BROADCAST_ROW_LIMIT)
            layout = (S.split_bucket_layout(keyed, key, "tax", descending) if split_hot_buckets
                      else S.secondary_sort(keyed, key, "tax", buckets, descending))
            write_sorted(layout, out_path)
        finally:
            keys.unpersist()
    return int(n_rejects)


# Oracle statements. Bucket positions tie on (state, tax), so the checks compare the rows with
# their buckets and leave the positions to the order tests.
SORTABLE_ROWS_SQL = f"""
WITH enriched AS ({ENRICHED_ROWS_SQL})
SELECT state, CAST(tax AS INTEGER) AS tax, city, year, households, zip FROM enriched
WHERE regexp_full_match(tax, '[+-]?[0-9]+') AND TRY_CAST(tax AS INTEGER) IS NOT NULL"""

SORT_BUCKET_SIZES_SQL = f"""
SELECT CAST({JAVA_BUCKET_SQL.format(c='state')} AS INTEGER) AS bucket, count(*) AS n_rows,
       count(DISTINCT state) AS n_states
FROM ({SORTABLE_ROWS_SQL}) GROUP BY 1"""
