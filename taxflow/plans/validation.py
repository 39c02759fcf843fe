"""Post-run validation of the merged enriched files: total size, state order, households range."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxflow.functions import parse_int
from taxflow.operators import quality as Q
from taxflow.plans.reports import SCAN_ENRICHED_TYPED_SQL, merged_rows
from taxflow.sources import households_text, read_table, with_csv_fields


def _merged_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "merged_lines")


def _states_in_file_order(spark: SparkSession, folder: str) -> DataFrame:
    """file_name, line_no and the first CSV field as typed rows read it, null as empty text."""
    return merged_rows(spark, folder).select(
        "file_name", "line_no", F.coalesce("state", F.lit("")).alias("state"))


def check_merged_size(spark: SparkSession, folder: str, min_gib: int = 10) -> DataFrame:
    """Passes when the merged lines, as written, reach `min_gib` GiB once rounded."""
    return Q.size_check(Q.line_bytes(_merged_lines(spark, folder)), min_gib)


CHECK_MERGED_SIZE_SQL = """
SELECT 'size' AS check_name, round_even(CAST(observed AS DOUBLE) / 1073741824, 0) >= 10 AS passed, observed
FROM (SELECT CAST(coalesce(sum(octet_length(encode(value)) + 1), 0) AS BIGINT) AS observed FROM merged_lines)"""


def check_merged_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Passes when no merged file has a line whose state is smaller than the line before."""
    return Q.check_sorted_rows(_states_in_file_order(spark, folder))


_INVERSIONS_SQL = f"""
WITH typed AS ({SCAN_ENRICHED_TYPED_SQL}),
p AS (SELECT file_name, line_no, coalesce(state, '') AS state,
             lag(coalesce(state, '')) OVER (PARTITION BY file_name ORDER BY line_no) AS prev_state
      FROM typed)
SELECT file_name, line_no, prev_state, state FROM p WHERE state < prev_state"""

CHECK_MERGED_SORTED_SQL = f"""
SELECT 'sorted' AS check_name, count(*) = 0 AS passed, count(*) AS observed FROM ({_INVERSIONS_SQL})"""


def merged_sort_inversions(spark: SparkSession, folder: str) -> DataFrame:
    """Every adjacent line pair within a merged file where the state decreases."""
    pairs = Q.order_inversions(_states_in_file_order(spark, folder))
    return pairs.select("file_name", "line_no", F.col("prev_value").alias("prev_state"), "state")


MERGED_SORT_INVERSIONS_SQL = _INVERSIONS_SQL


def check_households_range(spark: SparkSession, folder: str) -> DataFrame:
    """Passes when every merged row's households lies strictly between 0 and 25,000."""
    return Q.check_range(merged_rows(spark, folder), "households", 0, 25_000)


_RANGE_VIOLATIONS = "NOT coalesce(households > 0 AND households < 25000, false)"
CHECK_HOUSEHOLDS_RANGE_SQL = f"""
WITH typed AS ({SCAN_ENRICHED_TYPED_SQL})
SELECT 'range' AS check_name, CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE {_RANGE_VIOLATIONS}) = 0 END AS passed,
       count(*) FILTER (WHERE {_RANGE_VIOLATIONS}) AS observed
FROM typed"""


def households_out_of_range_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Merged rows failing the range check, with the households text found."""
    text = households_text()
    rows = with_csv_fields(_merged_lines(spark, folder)).select(
        "file_name", "line_no", text.alias("households_text"),
        parse_int(F.when(text != "", text)).alias("households"))
    return rows.where(Q.range_violation("households", 0, 25_000)).select(
        "file_name", "line_no", "households_text")


HOUSEHOLDS_OUT_OF_RANGE_ROWS_SQL = f"""
WITH typed AS ({SCAN_ENRICHED_TYPED_SQL}),
raw AS (SELECT file_name, line_no,
               list_transform(regexp_extract_all(',' || value, ',("(?:[^"]|"")*"|[^,]*)', 1),
                 lambda x: CASE WHEN length(x) >= 2 AND left(x, 1) = '"' AND right(x, 1) = '"'
                           THEN replace(x[2:-2], '""', '"') ELSE x END)[6] AS households_text
        FROM merged_lines)
SELECT typed.file_name, typed.line_no, raw.households_text
FROM typed JOIN raw ON typed.file_name = raw.file_name AND typed.line_no = raw.line_no
WHERE {_RANGE_VIOLATIONS}"""


def validate_merged_file(spark: SparkSession, folder: str) -> DataFrame:
    """The three checks as three rows: 'size', 'sorted' and 'range'.

    Size and range come from one aggregation over one scan (both rows read the same shuffle);
    the order check runs its block windows beside it.
    """
    lines = with_csv_fields(_merged_lines(spark, folder))
    text = households_text()
    totals = lines.select(
        (F.octet_length("value") + 1).cast("bigint").alias("bytes"),
        parse_int(F.when(text != "", text)).alias("households"),
    ).agg(F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes"),
          F.count("*").alias("n"),
          F.count_if(Q.range_violation("households", 0, 25_000)).alias("bad"))
    size = F.struct(F.lit("size").alias("check_name"),
                    (F.bround(F.col("bytes") / F.lit(Q.GIB), 0) >= 10).alias("passed"),
                    F.col("bytes").alias("observed"))
    in_range = F.struct(F.lit("range").alias("check_name"),
                        F.when(F.col("n") > 0, F.col("bad") == 0).alias("passed"),
                        F.col("bad").cast("bigint").alias("observed"))
    both = totals.select(F.inline(F.array(size, in_range)))
    return both.unionByName(check_merged_sorted(spark, folder))


VALIDATE_MERGED_FILE_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({q})" for q in (CHECK_MERGED_SIZE_SQL, CHECK_MERGED_SORTED_SQL, CHECK_HOUSEHOLDS_RANGE_SQL))


def validate_path(spark: SparkSession, path: str, min_gib: int = 10) -> DataFrame:
    """The three checks over merged text files at `path`, which in name order form one dataset.

    Size comes from file metadata. Each file split is summed up by the task that reads it, and the
    splits are compared in order, so the last state of a file counts against the first of the next.
    """
    parts = Q.with_edge_inversions(Q.split_summaries(spark, path), ["file_name", "block_start"])
    return Q.dataset_verdicts(parts, Q.file_bytes(spark, path), min_gib)
