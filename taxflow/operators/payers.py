"""How payments of the same payer follow each other from year to year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxflow.operators.lookups import measured_join
from taxflow.operators.positions import _materialize


def year_transitions(payments: DataFrame, payer: list[str], amount: str = "tax") -> DataFrame:
    """What each payer paid in one year and in the year before: `payer`, year, before, after.

    One row for every year in which the payer paid or had paid the year before; before or after is
    null without a payment then. Payments are first summed up per payer and year, so a payer's list
    of years stays short however many lines one id has; no join of the table to itself is needed.
    """
    yearly = payments.groupBy(*payer, F.col("year").cast("bigint").alias("year")).agg(F.sum(amount).alias("paid"))
    paid = yearly.groupBy(*payer).agg(F.map_from_entries(F.collect_list(F.struct("year", "paid"))).alias("paid"))

    def change(year: Column) -> Column:
        return F.struct(year.alias("year"), F.try_element_at("paid", year - 1).alias("before"), F.try_element_at("paid", year).alias("after"))

    years = F.map_keys("paid")
    touched = F.array_union(years, F.transform(years, lambda y: y + 1))
    return paid.select(*payer, F.inline(F.transform(touched, change)))


def top_shares(payments: DataFrame, groups: list[str], percents: tuple[int, ...] = (1, 10, 50)) -> DataFrame:
    """What the payers with the most tax paid in each group of (`groups`, tax; one row per payer).

    For each percentage p, the top group is the n * p / 100 payers, rounded up, with the most tax:
    top_percent, n_payers, min_tax, sum_tax and their share of the group's tax. Payers are counted by
    the tax they paid, so only distinct amounts are put in order, not the payers of a large group.
    """
    amounts = payments.groupBy(*groups, "tax").agg(F.count("*").alias("_n"))
    whole = Window.partitionBy(*groups)
    falling = whole.orderBy(F.desc("tax"))
    counted = amounts.select(
        "*", (F.sum("_n").over(falling) - F.col("_n")).alias("_before"), F.sum("_n").over(whole).alias("_all"),
        (F.sum(F.col("tax") * F.col("_n")).over(falling) - F.col("tax") * F.col("_n")).alias("_above"),
        F.sum(F.col("tax") * F.col("_n")).over(whole).alias("_total"))
    size = F.floor((F.col("_all") * F.col("top_percent") + 99) / 100)
    top = counted.withColumn("top_percent", F.explode(F.array(*map(F.lit, percents)))).withColumn("n_payers", size)
    last = top.where("_before < n_payers AND n_payers <= _before + _n")
    paid = (F.col("_above") + F.col("tax") * (F.col("n_payers") - F.col("_before"))).cast("bigint")
    return last.select(*groups, "top_percent", "n_payers", F.col("tax").cast("bigint").alias("min_tax"), paid.alias("sum_tax"),
                       F.when(F.col("_total") != 0, paid / F.col("_total")).alias("share"))


def complete_years(payments: DataFrame, payer: list[str], years: list[int]) -> DataFrame:
    """Every payer in each of `years` from its first to its last: has_line, tax, last_year and last_tax.

    last_year is the latest earlier year in which the payer's tax isn't null.
    """
    yearly = payments.groupBy(*payer, "year").agg(F.sum("tax").cast("bigint").alias("tax"))
    paid = yearly.groupBy(*payer).agg(F.collect_list(F.struct("year", "tax")).alias("paid"))

    def in_year(year: Column) -> Column:
        now = F.filter("paid", lambda p: p["year"] == year)
        last = F.array_max(F.filter("paid", lambda p: (p["year"] < year) & p["tax"].isNotNull()))
        return F.struct(year.alias("year"), (F.size(now) > 0).alias("has_line"), F.get(now, F.lit(0))["tax"].alias("tax"),
                        last["year"].alias("last_year"), last["tax"].alias("last_tax"))

    first, last = F.array_min("paid")["year"], F.array_max("paid")["year"]
    spanned = F.filter(F.array(*map(F.lit, sorted(years))).cast("array<int>"), lambda y: (y >= first) & (y <= last))
    return paid.select(*payer, F.inline(F.transform(spanned, in_year)))


def releasable_totals(payments: DataFrame, area: list[str], part: str, least: int = 5) -> DataFrame:
    """Tax totals of the parts of each area such that no row stands for fewer than `least` payers (id).

    Parts with too few payers share one row, whose `part` is null. If they still have too few
    together, the part with the fewest payers joins them; an area without one has no row.
    """
    payers = _materialize(payments.groupBy(*area, part, "id").agg(F.sum("tax").alias("tax")), "payers-by-part")
    parts = payers.groupBy(*area, part).agg(F.count("*").alias("_payers"))
    small = measured_join(payers, parts.where(F.col("_payers") < least), [*area, part], "left_semi")
    together = small.groupBy(*area).agg(F.count_distinct("id").alias("_together"))
    order = F.row_number().over(Window.partitionBy(*area).orderBy("_payers", part))
    joining = parts.where(F.col("_payers") >= least).withColumn("_nth", order).where("_nth = 1")
    joining = joining.join(together.where(F.col("_together") < least), area).select(*area, part)
    merged = parts.where(F.col("_payers") < least).select(*area, part).unionByName(joining).withColumn("_merged", F.lit(True))
    marked = measured_join(payers, _materialize(merged, "merged-parts"), [*area, part], "left")
    released = marked.groupBy(*area, F.when(F.col("_merged").isNull(), F.col(part)).alias("_part")).agg(
        F.count_distinct(part).alias("n_parts"), F.count_distinct("id").alias("n_payers"), F.sum("tax").cast("bigint").alias("sum_tax"))
    return released.where(F.col("n_payers") >= least).withColumnRenamed("_part", part)
