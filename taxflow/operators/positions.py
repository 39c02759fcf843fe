"""Exact row positions in a global or per-group order, without funnelling a group into one task.

A window `row_number()` partitioned by a hot key sends the whole key to one task. Instead the
rows are range-partitioned and sorted on the full order (a hot key spreads over many tasks),
tagged with their partition and index inside it, and materialised once in the shared scratch
folder. The per-partition counts (one row per partition, bounded by the shuffle partition
count) become offsets that are broadcast back.

Positions within a group subtract the group's first global position. That start is joined back
on (partition, group) rather than on the group alone: a hot group spans many partitions, so the
join key splits it as the sort did, and the joined table has about one row per partition plus
one per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxflow.operators.lookups import measured_join
from taxflow.session import scratch_path

_INDEX_BITS = 33
_INDEX_MASK = (1 << _INDEX_BITS) - 1


def _materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to a fresh folder of the shared scratch area and read it back."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _ranked(df: DataFrame, order: list[str | Column], pos: str, label: str) -> DataFrame:
    """Rows with `pos` (global 1-based place under `order`) and `_part`, their sorted partition."""
    ordered = df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id())
    tagged = _materialize(ordered, label)
    tagged = tagged.select(
        "*", F.shiftright("_rid", _INDEX_BITS).alias("_part"),
        F.col("_rid").bitwiseAND(F.lit(_INDEX_MASK)).alias("_idx"))
    sizes = tagged.groupBy("_part").agg(F.count("*").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(pos, (F.col("_off") + F.col("_idx") + 1).cast("bigint"))
            .drop("_rid", "_idx", "_off"))


def with_position_in_small_groups(df: DataFrame, groups: str | list[str], order: list[str | Column],
                                  pos: str = "pos", label: str = "small-group-positions") -> DataFrame:
    """Add `pos` within groups of non-null columns with few distinct values (sort buckets, years
    and shards, deliveries).

    Rows are ordered by the groups first, so a group starts after all rows of the groups before
    it; those row counts (one row per group) are broadcast back. Hot groups are still
    range-split by the sort.
    """
    groups = [groups] if isinstance(groups, str) else list(groups)
    ranked = _ranked(df, [*[F.asc(g) for g in groups], *order], "_g", label)
    sizes = ranked.groupBy(*groups).agg(F.count("*").alias("_n"))
    before = Window.orderBy(*[F.asc(g) for g in groups]).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*groups, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return (ranked.join(F.broadcast(starts), groups)
            .withColumn(pos, (F.col("_g") - F.col("_before")).cast("bigint"))
            .drop("_g", "_before", "_part"))


def with_global_position(df: DataFrame, order: list[str | Column], pos: str = "pos",
                         label: str = "positions") -> DataFrame:
    """Add `pos`, the 1-based place of each row in the total order `order` (ties in any order)."""
    return _ranked(df, order, pos, label).drop("_part")


def _same(left: DataFrame, right: DataFrame, cols: list[str], prefix: str) -> Column:
    """Null-safe equality of `cols` in `left` with the prefixed copies in `right`."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[f"{prefix}{c}"])
    return cond


def with_group_position(df: DataFrame, groups: list[str], order: list[str | Column],
                        pos: str = "pos", label: str = "group-positions") -> DataFrame:
    """Add `pos`, the 1-based place of each row within its group of `groups` under `order`.

    Null group values form their own group.
    """
    ranked = _ranked(df, [*groups, *order], "_g", label)
    firsts = ranked.groupBy("_part", *groups).agg(F.min("_g").alias("_first"))
    starts = firsts.groupBy(*groups).agg(F.min("_first").alias("_start")) \
        .select(*[F.col(g).alias(f"_s_{g}") for g in groups], "_start")
    keyed = firsts.join(starts, _same(firsts, starts, groups, "_s_")) \
        .select(F.col("_part").alias("_k__part"), *[F.col(g).alias(f"_k_{g}") for g in groups], "_start")
    cond = _same(ranked, keyed, ["_part", *groups], "_k_")
    return (ranked.join(keyed, cond)
            .withColumn(pos, (F.col("_g") - F.col("_start") + 1).cast("bigint"))
            .drop("_g", "_start", "_part", "_k__part", *[f"_k_{g}" for g in groups]))


def numbered_in_groups(df: DataFrame, groups: list[str], pos: str = "pos", size: str = "size",
                       label: str = "group-numbers") -> DataFrame:
    """Number the rows of each group from 1 in no particular order, and add the group's row count.

    No row leaves its partition: each partition sorts its own rows by group, and the rows that earlier
    partitions hold of a group are added. Null group values form their own group.
    """
    sorted_rows = df.sortWithinPartitions(*groups).withColumn("_rid", F.monotonically_increasing_id())
    tagged = _materialize(sorted_rows, label).withColumn("_part", F.shiftright("_rid", _INDEX_BITS))
    runs = tagged.groupBy("_part", *groups).agg(F.min("_rid").alias("_first"), F.count("*").alias("_n"))
    group = Window.partitionBy(*groups)
    before = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("_part", *groups, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
                       F.sum("_n").over(group).alias(size))
    return (measured_join(tagged, _materialize(runs, f"{label}-runs"), ["_part", *groups])
            .withColumn(pos, F.col("_before") + F.col("_rid") - F.col("_first") + 1)
            .drop("_rid", "_part", "_first", "_before"))
