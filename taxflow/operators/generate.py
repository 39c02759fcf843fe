"""Reproducible generation of payer lines: base years, blanks, exact samples and derived years.

Every random choice is a keyed hash of (seed, purpose, row keys), so results do not depend on
partitioning or task retries. Rows come from `spark.range` or from existing tables; names and
ZIPs are drawn from small pools measured before they are broadcast. Per-batch choices rank
rows inside batches of at most 1,000; choices over a whole shard count draws in ranges to find
the last one chosen (`sample_cuts`), so no shard is sorted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from taxflow.functions import draw, draw_below, draw_between, join_fields, uuid4_from
from taxflow.operators.lookups import measured_join, with_group_sizes
from taxflow.operators.positions import _materialize, with_position_in_small_groups
from taxflow.session import BROADCAST_ROW_LIMIT
from taxflow.sources.lines import RAW_FIELDS

# Value ranges of generated payers, both bounds inclusive.
TAX_RANGE = (100, 99_999)
HOUSEHOLDS_RANGE = (1_500, 14_999)
# Rows per blanking batch.
BATCH_ROWS = 1_000


@dataclass(frozen=True)
class Pool:
    """A draw pool (idx, value) with its measured size."""

    entries: DataFrame
    size: int

    @classmethod
    def of(cls, entries: DataFrame) -> "Pool":
        return cls(entries.select("idx", "value"), entries.count())

    def lookup(self, name: str) -> DataFrame:
        df = self.entries.select(F.col("idx").alias(f"_{name}_idx"), F.col("value").alias(name))
        return F.broadcast(df) if self.size <= BROADCAST_ROW_LIMIT else df


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate table once to the shared scratch folder and read it back, so
    several derived years reuse it without recomputing it."""
    return _materialize(df, label)


def _cols(keys) -> list[Column]:
    return [F.col(k) if isinstance(k, str) else k for k in keys]


def fresh_payers(keys: DataFrame, key_cols: list[str], year: Column | int, names: Pool, zips: Pool,
                 seed: int, purpose: str = "new") -> DataFrame:
    """One new payer per row of `keys`: UUID v4, drawn name and ZIP, uniform tax and households.

    Key columns must identify rows uniquely; all draws are keyed by them and the purpose.
    """
    if names.size == 0 or zips.size == 0:
        raise ValueError("name and ZIP pools must not be empty")
    k = _cols(key_cols)
    year_col = year if isinstance(year, Column) else F.lit(year)
    base = keys.select(
        "*", year_col.cast("string").alias("year"),
        uuid4_from(seed, f"{purpose}:id", *k).alias("id"),
        draw_below(names.size, seed, f"{purpose}:name", *k).alias("_name_idx"),
        draw_below(zips.size, seed, f"{purpose}:zip", *k).alias("_zip_idx"),
        draw_between(*TAX_RANGE, seed, f"{purpose}:tax", *k).cast("string").alias("tax"),
        draw_between(*HOUSEHOLDS_RANGE, seed, f"{purpose}:households", *k).cast("string").alias("households"))
    with_names = base.join(names.lookup("name"), "_name_idx").join(zips.lookup("zip"), "_zip_idx")
    return with_names.drop("_name_idx", "_zip_idx")


def blank_one_field(df: DataFrame, group_cols: list[str], index_col: str, group_size_col: str,
                    key_cols: list[str], percent: int, seed: int, purpose: str = "blank") -> DataFrame:
    """Blank exactly floor(size * percent / 100) rows per batch, one uniformly chosen field each.

    Batches are runs of `BATCH_ROWS` consecutive `index_col` values (0-based) within each group
    of `group_cols`; `group_size_col` holds the group's row count, so the last batch's size is
    known without counting. Adds `blank_field` (1-6, null when untouched).
    """
    batch = F.floor(F.col(index_col) / BATCH_ROWS)
    size = F.least(F.lit(BATCH_ROWS), F.col(group_size_col) - batch * BATCH_ROWS)
    quota = F.floor(size * percent / 100)
    k = _cols(key_cols)
    tagged = df.withColumn("_batch", batch).withColumn("_quota", quota) \
        .withColumn("_r", draw(seed, f"{purpose}:row", *k))
    w = Window.partitionBy(*group_cols, "_batch").orderBy("_r", *key_cols)
    chosen = F.row_number().over(w) <= F.col("_quota")
    which = (draw_below(len(RAW_FIELDS), seed, f"{purpose}:field", *k) + 1).cast("int")
    tagged = tagged.withColumn("blank_field", F.when(chosen, which))
    for i, name in enumerate(RAW_FIELDS, start=1):
        tagged = tagged.withColumn(name, F.when(F.col("blank_field") == i, F.lit("")).otherwise(F.col(name)))
    return tagged.drop("_batch", "_quota", "_r")


def with_line(df: DataFrame) -> DataFrame:
    """Add `value`: the six fields joined by commas."""
    return df.withColumn("value", join_fields(RAW_FIELDS, ","))


def generate_records(spark, n: int, year: int, names: Pool, zips: Pool, percent: int = 20,
                     seed: int = 0) -> DataFrame:
    """`n` payer lines for one year: row_no 0..n-1, with exact per-batch blanks."""
    keys = spark.range(n).select(F.col("id").alias("row_no"))
    rows = fresh_payers(keys.withColumn("_year", F.lit(year)), ["_year", "row_no"], year, names, zips,
                        seed, purpose="base").drop("_year")
    rows = rows.withColumn("_n", F.lit(n).cast("bigint"))
    rows = blank_one_field(rows.withColumn("_g", F.lit(0)), ["_g"], "row_no", "_n", ["row_no"],
                           percent, seed, purpose=f"base:{year}:blank")
    return with_line(rows.drop("_g", "_n")).select("row_no", *RAW_FIELDS, "value", "blank_field")


def carry_forward(rows: DataFrame, key_cols: list[str], year: int | Column, seed: int) -> DataFrame:
    """Keep id, name and ZIP; set the year; draw fresh tax and households (old blanks heal)."""
    year_col = year if isinstance(year, Column) else F.lit(year)
    k = [year_col, *_cols(key_cols)]
    return rows.withColumns({
        "year": year_col.cast("string"),
        "tax": draw_between(*TAX_RANGE, seed, "carry:tax", *k).cast("string"),
        "households": draw_between(*HOUSEHOLDS_RANGE, seed, "carry:households", *k).cast("string"),
    })


# Ranges that draws are counted in: the k-th smallest draw of a group of m rows lies among about m / 4096 of them.
_RANGE_BITS = 12


def sample_cuts(rows: DataFrame, groups: list[str], keys: list[str], percent: int, seed: int, purpose: str) -> DataFrame:
    """Up to which draw rows belong to an exact sample: one row (`groups`, `_cut`) per group with a sample.

    Of the m rows of a group, floor(m * percent / 100) have a `sample_place` up to `_cut`. Keys tell
    rows apart. Draws are first counted in ranges; only the range that holds the last one is sorted.
    """
    drawn = rows.select(*groups, sample_place(keys, seed, purpose).alias("_place"))
    drawn = drawn.withColumn("_range", F.shiftright("_place.draw", 60 - _RANGE_BITS))
    counts = drawn.groupBy(*groups, "_range").agg(F.count("*").alias("_n"))
    whole = Window.partitionBy(*groups)
    before = F.sum("_n").over(whole.orderBy("_range")) - F.col("_n")
    quota = F.floor(F.sum("_n").over(whole) * percent / 100)
    last = counts.select(*groups, "_range", "_n", (quota - before).alias("_rank")).where("_rank BETWEEN 1 AND _n").drop("_n")
    near = measured_join(drawn, materialize(last, "sample-ranges"), [*groups, "_range"])
    rank = F.row_number().over(whole.orderBy("_place"))
    cuts = near.withColumn("_nth", rank).where("_nth = _rank").select(*groups, F.col("_place").alias("_cut"))
    return materialize(cuts, "sample-cuts")


def sample_place(keys: list[str], seed: int, purpose: str) -> Column:
    """A row's place in the random order of its group: its draw, then its keys."""
    return F.struct(draw(seed, purpose, *_cols(keys)).alias("draw"), *keys)


def derive_years(base: DataFrame, shard_cols: list[str], row_col: str, years: list[int], names: Pool,
                 zips: Pool, percent: int = 20, seed: int = 0) -> DataFrame:
    """Derived years of every shard of `base` (six text fields plus shard and row keys), each
    made from the base, all in one pass; `_year` holds the derived year.

    Per year and shard of m rows, k = floor(m * percent / 100) rows chosen uniformly are dropped
    and the rest carried forward; each dropped slot is taken by a new payer (origin 'new'),
    numbered 0..k-1 in drop order and blanked per batch like a base year. Shard and row keys
    are kept, so each shard yields exactly m rows per year. Only the keys of dropped rows are sorted;
    the base is read several times, so it should be a table rather than a long computation.
    """
    groups = ["_year", *shard_cols]
    every = F.explode(F.array(*[F.lit(y) for y in years])).alias("_year")
    keys = base.select(*shard_cols, row_col, every)
    cuts = sample_cuts(keys, groups, [*groups, row_col], percent, seed, "drop")
    place = sample_place([*groups, row_col], seed, "drop")
    dropped = F.coalesce(place <= F.col("_cut"), F.lit(False))

    kept = measured_join(base.select("*", every), cuts, groups, "left").where(~dropped).drop("_cut")
    carried = carry_forward(kept, [*shard_cols, row_col], F.col("_year"), seed) \
        .withColumn("origin", F.lit("carried")).withColumn("blank_field", F.lit(None).cast("int"))

    slots = measured_join(keys, cuts, groups).where(dropped).select(*groups, row_col, place.alias("_place"))
    slots = with_position_in_small_groups(slots, groups, ["_place"], pos="_nth", label="new-payers")
    slots = with_group_sizes(slots, groups, "_k").select(*groups, row_col, "_k", (F.col("_nth") - 1).alias("_j"))
    fresh = fresh_payers(slots, [*groups, "_j"], F.col("_year"), names, zips, seed, purpose="new")
    fresh = blank_one_field(fresh, groups, "_j", "_k", [*groups, "_j"], percent, seed, purpose="new:blank")
    fresh = fresh.withColumn("origin", F.lit("new"))
    cols = ["_year", "origin", *shard_cols, row_col, *RAW_FIELDS, "blank_field"]
    return carried.select(*cols).unionByName(fresh.select(*cols))


def derive_year(base: DataFrame, shard_cols: list[str], row_col: str, year: int, names: Pool,
                zips: Pool, percent: int = 20, seed: int = 0) -> DataFrame:
    """One derived year of every shard of `base` (see `derive_years`)."""
    return derive_years(base, shard_cols, row_col, [year], names, zips, percent, seed).drop("_year")


def union_records(*dfs: DataFrame) -> DataFrame:
    """All rows of several record sets (new and carried payers, or several years), as UNION ALL."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df)
    return out


def expand_copies(rows: DataFrame, identity: list[str], extra: list[str]) -> DataFrame:
    """One row per physical copy: identical rows are grouped, counted and numbered `_copy`."""
    grouped = rows.groupBy(*identity, *extra).agg(F.count("*").alias("_copies"))
    return grouped.select(*identity, *extra,
                          F.explode(F.sequence(F.lit(0), (F.col("_copies") - 1).cast("int"))).alias("_copy"))


def drop_exact_sample(rows: DataFrame, shard_cols: list[str], identity: list[str], percent: int = 20,
                      seed: int = 0) -> DataFrame:
    """Remove exactly floor(m * percent / 100) rows from every shard of m rows, uniformly and
    without replacement; rows equal in `identity` are copies, but separate candidates.

    Rows without copies are judged where they are read. Only identities are counted and shuffled; of
    rows with copies, one is kept and repeated as often as copies remain.
    """
    counted = materialize(rows.groupBy(*identity).agg(F.count("*").alias("_copies")), "sample-identities")
    copies = counted.select("*", F.explode(F.sequence(F.lit(0), (F.col("_copies") - 1).cast("int"))).alias("_copy"))
    keys = [*identity, "_copy"]
    cuts = sample_cuts(copies, shard_cols, keys, percent, seed, "sample")
    remains = F.coalesce(sample_place(keys, seed, "sample") > F.col("_cut"), F.lit(True))

    repeated = measured_join(copies.where("_copies > 1"), cuts, shard_cols, "left").groupBy(*identity) \
        .agg(F.count_if(remains).alias("_remaining"))
    repeated = materialize(repeated, "sample-copies")
    judged = measured_join(measured_join(rows, repeated, identity, "left").withColumn("_copy", F.lit(0)), cuts, shard_cols, "left")
    unique = judged.where(F.col("_remaining").isNull() & remains).select(*rows.columns)
    copied = judged.where("_remaining > 0").dropDuplicates(identity)
    return unique.unionByName(copied.select(*rows.columns, F.explode(F.sequence(F.lit(1), "_remaining"))).select(*rows.columns))
