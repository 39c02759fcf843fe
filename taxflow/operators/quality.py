"""Post-run data-quality checks, distributed.

Each check returns one row `(check_name, passed, observed)`; a failed check never stops the
others. File order is checked in blocks of consecutive lines, so one large file is spread over
many tasks: pairs inside a block come from a window over the block, pairs across block edges
from a small window over one summary row per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxflow.sources.enriched import typed_enriched_columns, with_csv_fields
from taxflow.sources.files import file_splits

GIB = 1 << 30
# Lines per block when checking order within a file.
ORDER_BLOCK_LINES = 1 << 20


def _check_row(df: DataFrame, name: str, passed, observed) -> DataFrame:
    return df.select(F.lit(name).alias("check_name"), passed.alias("passed"),
                     observed.cast("bigint").alias("observed"))


def size_check(sizes: DataFrame, min_gib: int = 10, name: str = "size") -> DataFrame:
    """Total bytes from a `bytes` column; passes when the size rounded (half to even) to whole
    GiB is at least `min_gib`. Empty input observes 0 and fails."""
    total = sizes.agg(F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("observed"))
    passed = F.bround(F.col("observed") / F.lit(GIB), 0) >= min_gib
    return _check_row(total, name, passed, F.col("observed"))


def line_bytes(lines: DataFrame, value: str = "value") -> DataFrame:
    """Bytes of each line as written: UTF-8 length plus one line end."""
    return lines.select((F.octet_length(value) + 1).cast("bigint").alias("bytes"))


def file_bytes(spark: SparkSession, path: str) -> DataFrame:
    """Bytes of each file under `path`, from file metadata only (contents are not read)."""
    return spark.read.format("binaryFile").load(path).select(F.col("length").alias("bytes"))


def adjacent_pairs(df: DataFrame, part: str = "file_name", order: str = "line_no",
                   value: str = "state", block_col: str | None = None,
                   block: int = ORDER_BLOCK_LINES) -> DataFrame:
    """Every pair of rows adjacent in `order` within `part`: (part, order of the later row,
    prev_value, value).

    Rows are cut into blocks: by `block_col` when given (such as a file split's start offset,
    whose rows `order` ranks), else `block` consecutive values of `order`. Windows never span
    more than one block; block edges are joined through one summary row per block.
    """
    blk = F.col(block_col) if block_col else F.floor(F.col(order) / block)
    b = df.select(part, order, value, blk.alias("_blk"))
    in_block = Window.partitionBy(part, "_blk").orderBy(order)
    whole_block = in_block.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # One window pass gives each row its predecessor and each block its first and last value.
    t = b.select(part, order, value, "_blk",
                 F.lag(value).over(in_block).alias("prev_value"),
                 F.row_number().over(in_block).alias("_rn"),
                 F.last(value).over(whole_block).alias("_last_value"))
    inner = t.where("_rn > 1").select(part, order, "prev_value", value)
    ends = t.where("_rn = 1").select(part, "_blk", F.col(order).alias("_first"),
                                     F.col(value).alias("_first_value"), "_last_value")
    across = Window.partitionBy(part).orderBy("_blk")
    edges = (ends.select(part, F.col("_first").alias(order),
                         F.lag("_last_value").over(across).alias("prev_value"),
                         F.col("_first_value").alias(value),
                         F.lag("_blk").over(across).alias("_prev_blk"))
                  .where(F.col("_prev_blk").isNotNull()).drop("_prev_blk"))
    return inner.unionByName(edges)


def order_inversions(df: DataFrame, part: str = "file_name", order: str = "line_no",
                     value: str = "state", block_col: str | None = None) -> DataFrame:
    """Adjacent pairs whose later value is smaller (by code point) than the earlier one."""
    return adjacent_pairs(df, part, order, value, block_col).where(F.col(value) < F.col("prev_value"))


def check_sorted_rows(df: DataFrame, part: str = "file_name", order: str = "line_no",
                 value: str = "state", name: str = "sorted", block_col: str | None = None) -> DataFrame:
    """Passes when no adjacent pair within a part decreases; empty input passes."""
    counted = order_inversions(df, part, order, value, block_col).agg(F.count("*").alias("observed"))
    return _check_row(counted, name, F.col("observed") == 0, F.col("observed"))


def range_violation(col: str, lo: int, hi: int):
    """True unless the value is non-null and strictly between the bounds."""
    return ~F.coalesce((F.col(col) > lo) & (F.col(col) < hi), F.lit(False))


def check_range(df: DataFrame, col: str = "households", lo: int = 0, hi: int = 25_000,
                name: str = "range") -> DataFrame:
    """Counts rows outside (lo, hi) exclusive, nulls included. Passes with rows and no violation;
    no verdict (null) without rows."""
    counted = df.agg(F.count("*").alias("_n"),
                     F.count_if(range_violation(col, lo, hi)).alias("observed"))
    passed = F.when(F.col("_n") > 0, F.col("observed") == 0)
    return _check_row(counted, name, passed, F.col("observed"))


# Text files as one dataset ----------------------------------------------------------------------

SPLITS = ("file_name string, block_start long, first_state string, last_state string, n_rows long, n_inversions long, "
          "n_out_of_range long")


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per file split from its rows in scan order."""
    done: list[list] = []
    for batch in filter(len, batches):
        names, starts, states, bad = (batch[c] for c in ("file_name", "block_start", "state", "out_of_range"))
        later, earlier = slice(1, None), slice(None, -1)
        new = np.append(True, pc.or_(pc.not_equal(names[later], names[earlier]), pc.not_equal(starts[later], starts[earlier])))
        falls = np.append(False, pc.less(states[later], states[earlier])) & ~new
        firsts = np.flatnonzero(new)
        for start, end in zip(firsts, np.append(firsts[1:], len(batch))):
            split = [names[start].as_py(), starts[start].as_py()]
            first, last = states[start].as_py(), states[end - 1].as_py()
            if not done or done[-1][:2] != split:
                done.append([*split, first, first, 0, 0, 0])
            now = done[-1]
            now[5] += int(falls[start:end].sum()) + (first < now[3])
            now[3], now[4], now[6] = last, now[4] + int(end - start), now[6] + bad[start:end].true_count
    schema = pa.schema([(f.split()[0], pa.string() if f.endswith("string") else pa.int64()) for f in SPLITS.split(", ")])
    yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in done], f.type) for i, f in enumerate(schema)], schema=schema)


def split_summaries(spark: SparkSession, path: str, lo: int = 0, hi: int = 25_000) -> DataFrame:
    """First and last state, inversions and rows out of range of every split of enriched text files.

    A task sees the lines of a split in order, so nothing is shuffled or sorted.
    """
    rows = with_csv_fields(file_splits(spark, path)).select("file_name", "block_start", *typed_enriched_columns())
    return rows.select("file_name", "block_start", F.coalesce("state", F.lit("")).alias("state"),
                       range_violation("households", lo, hi).alias("out_of_range")).mapInArrow(_summarise, SPLITS)


def with_edge_inversions(parts: DataFrame, order: list[str]) -> DataFrame:
    """Add to n_inversions of each part whether its first state is smaller than the last one before it.

    `parts` has one row per split or file with rows, so a single task can put them in order.
    """
    before = F.lag("last_state").over(Window.orderBy(*order))
    edge = F.coalesce(F.col("first_state") < before, F.lit(False)).cast("bigint")
    return parts.withColumn("n_inversions", F.col("n_inversions") + edge)


def dataset_verdicts(parts: DataFrame, n_bytes: DataFrame, min_gib: int = 10) -> DataFrame:
    """The 'size', 'sorted' and 'range' verdicts of a dataset from its parts (see `with_edge_inversions`)."""
    totals = parts.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_rows", "n_inversions", "n_out_of_range")])
    return (size_check(n_bytes, min_gib)
            .unionByName(_check_row(totals, "sorted", F.col("n_inversions") == 0, F.col("n_inversions")))
            .unionByName(_check_row(totals, "range", F.when(F.col("n_rows") > 0, F.col("n_out_of_range") == 0), F.col("n_out_of_range"))))
