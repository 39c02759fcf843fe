"""Secondary sort: bucket rows by a text key, order each bucket by key then an integer measure.

The file layout is one exchange and one local sort: `repartitionById` routes each row to the
partition named by its bucket, and `sortWithinPartitions` orders the bucket. Keys compare by
UTF-16 code units (the order of JVM strings) through their UTF-16BE bytes. All rows of a key
share one bucket, so in that layout a hot key's bucket is sorted by one task (Spark's external
sort spills, nothing is dropped). `split_bucket_layout` and `bucket_positions` range-split
buckets instead, and `merge_sorted` and `ordered_groups` split hot keys the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxflow.functions import bucket_of
from taxflow.operators.positions import with_global_position, with_group_position, with_position_in_small_groups
from taxflow.sources.lines import SORTED_FIELDS

_INDEX_MASK = (1 << 33) - 1


def utf16_order(c: str | Column) -> Column:
    """A binary sort key that orders texts by UTF-16 code units."""
    return F.encode(F.col(c) if isinstance(c, str) else c, "UTF-16BE")


def project_sorted(df: DataFrame) -> DataFrame:
    """The sort job's field order: state, tax, city, year, households, zip."""
    return df.select(*SORTED_FIELDS)


def bucket_by_key(df: DataFrame, key: str = "state", buckets: int = 100) -> DataFrame:
    """Add `bucket`: the JVM string hash of `key`, sign bit cleared, modulo `buckets`."""
    return df.withColumn("bucket", bucket_of(key, buckets))


def secondary_sort(df: DataFrame, key: str = "state", by: str = "tax", buckets: int = 100,
                   descending: bool = True) -> DataFrame:
    """One partition per bucket, ordered by `key` (UTF-16 units) then `by` (numeric).

    `df` needs a `bucket` column. The result keeps that layout and adds `pos`, each row's
    1-based place in its bucket, read from the row's index inside its sorted partition.
    """
    measure = F.desc(by) if descending else F.asc(by)
    # The bucket leads the local sort (one value per partition, so it costs nothing) so that a
    # writer partitioning files by bucket finds its required order and adds no sort of its own.
    laid_out = (df.repartitionById(buckets, F.col("bucket"))
                  .sortWithinPartitions("bucket", utf16_order(key), measure))
    index = F.monotonically_increasing_id().bitwiseAND(F.lit(_INDEX_MASK))
    return laid_out.withColumn("pos", (index + 1).cast("bigint"))


def secondary_sort_desc(df: DataFrame, key: str = "state", by: str = "tax", buckets: int = 100) -> DataFrame:
    """Key ascending, measure descending: the order the sort job writes."""
    return secondary_sort(df, key, by, buckets, descending=True)


def secondary_sort_asc(df: DataFrame, key: str = "state", by: str = "tax", buckets: int = 100) -> DataFrame:
    """Key ascending, measure ascending: the composite key's natural order."""
    return secondary_sort(df, key, by, buckets, descending=False)


def bucket_positions(df: DataFrame, key: str = "state", by: str = "tax", descending: bool = True) -> DataFrame:
    """Add `pos`, each row's place in its bucket (key in UTF-16 order, then `by`), exactly and
    without giving a bucket to one task: a hot key's bucket is range-split over many tasks, and
    bucket starts come from one row count per bucket."""
    measure = F.desc(by) if descending else F.asc(by)
    return with_position_in_small_groups(df, "bucket", [utf16_order(key), measure], pos="pos",
                                         label="bucket-positions")


def split_bucket_layout(df: DataFrame, key: str = "state", by: str = "tax", descending: bool = True) -> DataFrame:
    """Range-partition rows on (bucket, key, `by`) so hot buckets spread over many tasks.

    Written with `partitionBy("bucket")`, each bucket folder then holds several part files whose
    names follow the range order, so reading them in name order gives the bucket's order.
    """
    measure = F.desc(by) if descending else F.asc(by)
    return df.orderBy("bucket", utf16_order(key), measure)


def ordered_groups(df: DataFrame, key: str, order: list) -> DataFrame:
    """Every row of each key group with its 1-based position under `order`."""
    return with_group_position(df, [key], order, pos="pos", label="ordered-groups")


def merge_sorted(df: DataFrame, key: str = "state", by: str = "tax") -> DataFrame:
    """One dataset in global order (key ascending by code point, `by` descending) with `pos`.

    Range partitioning splits a hot key across tasks; positions are exact (see `positions`).
    """
    return with_global_position(df, [F.asc(key), F.desc(by)], pos="pos", label="merge-sorted")
