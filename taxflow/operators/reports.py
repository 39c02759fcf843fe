"""The workbook's report sheets as DataFrame functions over typed enriched rows.

Each takes rows with state, city, tax, year, zip, households and returns the sheet's table.
Range bounds and members are parameters; ordered sheets expose a 1-based `pos`.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxflow.functions import format_zip
from taxflow.operators.measures import (
    filter_aggregate_range,
    filter_member,
    max_by_group,
    rank_column,
    sum_by,
    unpivot_measures,
)

# The 97 ZIPs listed on the Houston sheet: 77002-77051, 77053-77096, 77098, 77099 and 77201.
HOUSTON_ZIPS = (
    "77002", "77003", "77004", "77005", "77006", "77007", "77008", "77009", "77010", "77011",
    "77012", "77013", "77014", "77015", "77016", "77017", "77018", "77019", "77020", "77021",
    "77022", "77023", "77024", "77025", "77026", "77027", "77028", "77029", "77030", "77031",
    "77032", "77033", "77034", "77035", "77036", "77037", "77038", "77039", "77040", "77041",
    "77042", "77043", "77044", "77045", "77046", "77047", "77048", "77049", "77050", "77051",
    "77053", "77054", "77055", "77056", "77057", "77058", "77059", "77060", "77061", "77062",
    "77063", "77064", "77065", "77066", "77067", "77068", "77069", "77070", "77071", "77072",
    "77073", "77074", "77075", "77076", "77077", "77078", "77079", "77080", "77081", "77082",
    "77083", "77084", "77085", "77086", "77087", "77088", "77089", "77090", "77091", "77092",
    "77093", "77094", "77095", "77096", "77098", "77099", "77201",
)


def state_tax_ranking(df: DataFrame) -> DataFrame:
    """States by total tax, largest first, ties by state, a null state last."""
    sums = sum_by(df, "state", ["tax"])
    return sums.select("state", "sum_tax", rank_column(
        [F.desc_nulls_last("sum_tax"), F.asc_nulls_last("state")]))


def state_tax_distribution(df: DataFrame) -> DataFrame:
    """Total tax per state, unordered (the table behind the map)."""
    return sum_by(df, "state", ["tax"])


def _long_form(sums: DataFrame, dim: str) -> DataFrame:
    return unpivot_measures(sums, [dim, "pos"], ["sum_tax", "sum_households"]) \
        .select(dim, "measure", F.col("value").cast("bigint").alias("value"), "pos")


def national_city_totals(df: DataFrame, lo=86_345_380, hi=163_971_085) -> DataFrame:
    """Tax and household totals by city name alone (same-named cities of all states merge)."""
    sums = filter_aggregate_range(sum_by(df, "city"), "sum_tax", lo, hi)
    ranked = sums.withColumn("pos", rank_column([F.desc_nulls_last("sum_tax"), F.asc_nulls_last("city")]))
    return _long_form(ranked, "city")


def state_city_tax(df: DataFrame, state: str = "Texas", lo=17_317_766, hi=149_176_211) -> DataFrame:
    """Total tax per city of one state, within a range."""
    return filter_aggregate_range(sum_by(filter_member(df, state=state), "city", ["tax"]), "sum_tax", lo, hi)


def state_city_peaks(df: DataFrame, state: str = "Texas", lo=99_986, hi=99_999) -> DataFrame:
    """Largest single tax and household count per city of one state, peak tax within a range."""
    peaks = filter_aggregate_range(max_by_group(filter_member(df, state=state), "city"), "max_tax", lo, hi)
    return peaks.select("city", "max_tax", "max_households", rank_column(
        [F.desc_nulls_last("max_tax"), F.asc_nulls_last("city")]))


def state_city_totals(df: DataFrame, state: str = "Florida", lo=7_143_704, hi=88_423_375) -> DataFrame:
    """Tax and household totals per city of one state within a range, largest first."""
    sums = filter_aggregate_range(sum_by(filter_member(df, state=state), "city"), "sum_tax", lo, hi)
    return sums.select("city", "sum_tax", "sum_households", rank_column(
        [F.desc_nulls_last("sum_tax"), F.asc_nulls_last("city")]))


def state_city_totals_by_peak(df: DataFrame, state: str = "Pennsylvania",
                              lo=218_621, hi=1_376_483, peak: str = "tax") -> DataFrame:
    """As `state_city_totals`, ordered by each city's largest single tax (not shown), read from `peak`."""
    rows = filter_member(df, state=state)
    sums = rows.groupBy("city").agg(
        F.sum("tax").cast("bigint").alias("sum_tax"),
        F.sum("households").cast("bigint").alias("sum_households"),
        F.max(peak).alias("max_tax"))
    sums = filter_aggregate_range(sums, "sum_tax", lo, hi)
    return sums.select("city", "sum_tax", "sum_households", rank_column(
        [F.desc_nulls_last("max_tax"), F.asc_nulls_last("city")]))


def city_top_zips(df: DataFrame, state: str = "Texas", city: str = "Houston",
                  zips=HOUSTON_ZIPS, n: int = 10) -> DataFrame:
    """Top `n` listed ZIPs by tax over all their rows, then only rows of the state and city.

    The ranking ignores the state and city filters; a ranked ZIP without rows in the city
    gives nothing. Both totals in long form. One aggregation over the listed ZIPs' rows gives
    each ZIP its overall tax (for the ranking) and its tax and households in the city.
    """
    in_city = (F.col("state") == F.lit(state)) & (F.col("city") == F.lit(city))
    per_zip = df.where(F.col("zip").isin(list(zips))).groupBy("zip").agg(
        F.sum("tax").cast("bigint").alias("_rank_tax"),
        F.sum(F.when(in_city, F.col("tax"))).cast("bigint").alias("sum_tax"),
        F.sum(F.when(in_city, F.col("households"))).cast("bigint").alias("sum_households"),
        F.count_if(F.coalesce(in_city, F.lit(False))).alias("_city_rows"))
    top = per_zip.orderBy(F.desc_nulls_last("_rank_tax"), F.asc_nulls_last("zip")).limit(n)
    kept = top.where(F.col("_city_rows") > 0)
    sums = kept.withColumn("pos", rank_column([F.desc_nulls_last("sum_tax"), F.asc_nulls_last("zip")]))
    return _long_form(sums, "zip")


def city_zip_totals(df: DataFrame, city: str = "Houston") -> DataFrame:
    """Tax and household totals for every ZIP of any city with the name, in any state, long form."""
    sums = sum_by(filter_member(df, city=city), "zip")
    long = unpivot_measures(sums, ["zip"], ["sum_tax", "sum_households"])
    return long.select("zip", "measure", F.col("value").cast("bigint").alias("value"), rank_column(
        [F.asc_nulls_last("zip"), F.asc("measure")]))


def zip_payment_report(df: DataFrame) -> DataFrame:
    """Rows and totals for every ZIP of every state and city, ZIPs shown as five digits (see `format_zip`)."""
    return df.groupBy("state", "city", format_zip("zip").alias("zip")).agg(
        F.count("*").alias("n_rows"), F.sum("tax").cast("bigint").alias("sum_tax"),
        F.sum("households").cast("bigint").alias("sum_households"))


# All sheets at once ---------------------------------------------------------------------------

def zip_totals(df: DataFrame) -> DataFrame:
    """Typed rows summed up by state, city and ZIP: everything the sheets need, in one row per ZIP.

    tax and households hold sums, so that functions which sum them give the same totals as over the
    rows; max_tax and max_households hold the largest single values.
    """
    return df.groupBy("state", "city", "zip").agg(
        F.sum("tax").cast("bigint").alias("tax"), F.sum("households").cast("bigint").alias("households"),
        F.max("tax").alias("max_tax"), F.max("households").alias("max_households"))


def worksheets(totals: DataFrame) -> DataFrame:
    """Every sheet with its default parameters from `zip_totals`: sheet, member, measure, value, pos.

    pos is null where a sheet has no order. Each sheet is computed by its own function; peaks read
    the largest values in place of the sums.
    """
    peaks = totals.select("state", "city", "zip", F.col("max_tax").alias("tax"), F.col("max_households").alias("households"))
    sheets = {
        "state_tax_ranking": state_tax_ranking(totals),
        "state_tax_distribution": state_tax_distribution(totals),
        "national_city_totals": national_city_totals(totals),
        "state_city_tax": state_city_tax(totals),
        "state_city_peaks": state_city_peaks(peaks),
        "state_city_totals": state_city_totals(totals),
        "state_city_totals_by_peak": state_city_totals_by_peak(totals, peak="max_tax"),
        "city_top_zips": city_top_zips(totals),
        "city_zip_totals": city_zip_totals(totals),
    }
    long = []
    for name, sheet in sheets.items():
        member = sheet.columns[0]
        if "measure" not in sheet.columns:
            measures = [c for c in sheet.columns if c not in (member, "pos")]
            sheet = unpivot_measures(sheet, [c for c in sheet.columns if c not in measures], measures)
        pos = F.col("pos") if "pos" in sheet.columns else F.lit(None)
        long.append(sheet.select(F.lit(name).alias("sheet"), F.col(member).alias("member"), "measure",
                                 F.col("value").cast("bigint").alias("value"), pos.cast("int").alias("pos")))
    return functools.reduce(DataFrame.unionByName, long)
