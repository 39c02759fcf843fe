"""Report building blocks: member filters, grouped measures, ranking and long form.

Every aggregate is a `groupBy().agg()` with partial aggregation before the shuffle, so a hot
state or ZIP is combined map-side and never collected into one task. Rankings run over the
aggregated result, whose size is the number of groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxflow.functions import parse_digits
from taxflow.operators.lookups import measured_join
from taxflow.operators.positions import _materialize


def _names(dims: str | list[str] | tuple[str, ...]) -> list[str]:
    return [dims] if isinstance(dims, str) else list(dims)


# Member and aggregate filters ---------------------------------------------------------------

def filter_member(df: DataFrame, **equals) -> DataFrame:
    """Exact equality on one or more dimensions, combined with AND."""
    for col, value in equals.items():
        df = df.where(F.col(col) == F.lit(value))
    return df


def filter_member_list(df: DataFrame, col: str, members=None) -> DataFrame:
    """Keep listed members; None or an empty list keeps every row."""
    if not members:
        return df
    return df.where(F.col(col).isin(list(members)))


def filter_aggregate_range(df: DataFrame, measure: str, lo=None, hi=None) -> DataFrame:
    """Inclusive range on an aggregate (a HAVING clause); a missing bound is open."""
    if lo is not None:
        df = df.where(F.col(measure) >= F.lit(lo))
    if hi is not None:
        df = df.where(F.col(measure) <= F.lit(hi))
    return df


def unpivot_measures(df: DataFrame, dims: list[str], measures: list[str],
                     name: str = "measure", value: str = "value") -> DataFrame:
    """Long form: one row per dimension member and measure."""
    return df.unpivot(dims, measures, name, value)


def project_measures(df: DataFrame, dims: list[str]) -> DataFrame:
    """Row-level measures with their dimensions, unaggregated."""
    return df.select(*dims, "tax", "households")


# Grouped measures ---------------------------------------------------------------------------

def sum_by(df: DataFrame, dims, cols=("tax", "households")) -> DataFrame:
    """Sums of non-null values per group (bigint); `zip` is summed as digits-only text."""
    aggs = []
    for c in cols:
        expr = parse_digits(F.col("zip")) if c == "zip" else F.col(c)
        aggs.append(F.sum(expr).cast("bigint").alias(f"sum_{c}"))
    return df.groupBy(*_names(dims)).agg(*aggs)


def max_by_group(df: DataFrame, dims, cols=("tax", "households")) -> DataFrame:
    """Largest value of each column per group, taken independently."""
    return df.groupBy(*_names(dims)).agg(*[F.max(c).alias(f"max_{c}") for c in cols])


def min_by_group(df: DataFrame, dims, cols=("tax",)) -> DataFrame:
    """Smallest value of each column per group."""
    return df.groupBy(*_names(dims)).agg(*[F.min(c).alias(f"min_{c}") for c in cols])


def count_by(df: DataFrame, dims, cols=("tax", "zip", "households")) -> DataFrame:
    """Row count and non-null counts per group."""
    return df.groupBy(*_names(dims)).agg(
        F.count("*").alias("n_rows"), *[F.count(c).alias(f"n_{c}") for c in cols])


def count_distinct_by(df: DataFrame, dims, col: str = "zip", name: str = "n_zips") -> DataFrame:
    """Exact number of distinct non-null values per group."""
    return df.groupBy(*_names(dims)).agg(F.count_distinct(col).alias(name))


# Values whose highest bits agree are sorted together once no more than this many bits are left.
_SORTED_BITS = 20
_BITS_PER_STEP = 12


def percentile_by(df: DataFrame, dims, col: str = "tax", p: float = 0.95,
                  name: str = "p95_tax") -> DataFrame:
    """Exact percentile of an integer column with linear interpolation between neighbouring values.

    Rows are first counted by value. The values wanted are then found by narrowing: each step counts
    ranges of values, 4,096 at a time, and keeps the range that holds the wanted place. So no task
    holds more than a million values of a group, however many distinct ones it has.
    """
    dims = _names(dims)
    bits = 32 if df.schema[col].dataType.simpleString() in ("int", "smallint", "tinyint") else 64
    counts = _materialize(df.groupBy(*dims, F.col(col).cast("bigint").alias("_value")).agg(F.count("*").alias("_n")), "value-counts")
    groups = counts.groupBy(*dims).agg(F.sum(F.when(F.col("_value").isNotNull(), F.col("_n"))).alias("_k"))
    place = F.lit(p) * (F.col("_k") - 1)
    wanted = groups.where("_k > 0").select(*dims, F.explode(F.array_distinct(F.array(F.floor(place), F.ceil(place)))).alias("_place"))
    wanted = wanted.select("*", F.col("_place").alias("_left"), F.lit(None).cast("bigint").alias("_start"))
    shift = bits
    while shift > _SORTED_BITS:
        finer = max(shift - _BITS_PER_STEP, 0)
        near = _values_near(counts, wanted, dims, shift)
        ranges = near.groupBy(*dims, "_place", "_left", F.shiftright("_value", finer).alias("_start")).agg(F.sum("_n").alias("_n"))
        wanted = _materialize(_holding_place(ranges, dims, "_start"), "value-ranges")
        shift = finer
    found = _holding_place(_values_near(counts, wanted, dims, shift).drop("_start"), dims, "_value").groupBy(*dims).agg(
        F.min("_value").alias("_low"), F.max("_value").alias("_high"))
    value = F.col("_low") + (place - F.floor(place)) * (F.col("_high") - F.col("_low"))
    return measured_join(groups, found, dims, "left").select(*dims, value.cast("double").alias(name))


def _values_near(counts: DataFrame, wanted: DataFrame, dims: list[str], shift: int) -> DataFrame:
    """Counted values in the range of each wanted place (a null range holds all)."""
    joined = measured_join(counts.where("_value IS NOT NULL"), wanted, dims)
    return joined.where(F.col("_start").isNull() | (F.shiftright("_value", shift) == F.col("_start")))


def _holding_place(ranges: DataFrame, dims: list[str], order: str) -> DataFrame:
    """The range or value of each group that holds the wanted place, and how many places of it lie before."""
    before = F.sum("_n").over(Window.partitionBy(*dims, "_place").orderBy(order)) - F.col("_n")
    return ranges.withColumn("_before", before).where("_left >= _before AND _left < _before + _n").select(
        *dims, "_place", (F.col("_left") - F.col("_before")).alias("_left"), order)


def sums_with_max_total(df: DataFrame, dims, col: str = "households") -> DataFrame:
    """Group sums plus one total row whose value is the largest group sum (not the grand sum)."""
    dims = _names(dims)
    name = f"sum_{col}"
    groups = sum_by(df, dims, [col]).withColumn("is_total", F.lit(False))
    total = groups.agg(F.max(name).alias(name)).select(
        *[F.lit(None).cast("string").alias(d) for d in dims], name, F.lit(True).alias("is_total"))
    return groups.unionByName(total)


def relevant_members(df: DataFrame, dim: str, **equals) -> DataFrame:
    """Distinct non-null members of `dim` left after the other filters."""
    return filter_member(df, **equals).where(F.col(dim).isNotNull()).select(dim).distinct()


# Ordering and ranking -------------------------------------------------------------------------

def rank_column(order: list[Column], name: str = "pos") -> Column:
    """1-based position over an aggregated result (one row per group)."""
    return F.row_number().over(Window.orderBy(*order)).cast("int").alias(name)


def sort_by_aggregate(df: DataFrame, dim: str, measure: str) -> DataFrame:
    """Groups ordered by an aggregate, largest first, ties by member."""
    return df.orderBy(F.desc_nulls_last(measure), F.asc_nulls_last(dim))


def top_n(df: DataFrame, dim: str, measure: str, n: int = 10) -> DataFrame:
    """The `n` members with the largest aggregate (a distributed top-k, no global sort)."""
    return sort_by_aggregate(df, dim, measure).limit(n)


def keep_top_members(df: DataFrame, dim: str, measure: str = "tax", n: int = 10,
                     members=None) -> DataFrame:
    """Fact rows of the top `n` members of `dim` by sum of `measure`, ranked among `members`."""
    ranked = sum_by(filter_member_list(df, dim, members).where(F.col(dim).isNotNull()), dim, [measure])
    top = top_n(ranked, dim, f"sum_{measure}", n).select(dim)
    return df.join(F.broadcast(top), dim, "left_semi")
