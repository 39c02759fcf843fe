"""All nine report sheets from the landed lines in one run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxflow.functions import parse_int
from taxflow.operators import reports as R
from taxflow.operators.positions import _materialize
from taxflow.plans import reports
from taxflow.plans.enrichment import ENRICHED_ROWS_SQL, enriched_rows
from taxflow.session import require_disjoint


def refresh_worksheets(spark: SparkSession, folder: str) -> DataFrame:
    """All nine report sheets from the landed lines: sheet, member, measure, value and pos.

    The lines are read, enriched and summed up by ZIP once. Those sums are written to the shared
    folder, as they are far fewer than the lines, and every sheet is computed from them.
    """
    texts = [F.when(F.col(c) != "", F.col(c)).alias(c) for c in ("state", "city", "zip")]
    typed = enriched_rows(spark, folder).select(*texts, *[parse_int(c).alias(c) for c in ("tax", "households")])
    return R.worksheets(_materialize(R.zip_totals(typed), "worksheet-totals"))


def refresh_worksheets_job(spark: SparkSession, folder: str, out_path: str, replace: bool = False) -> None:
    """Write every sheet as one CSV file with a header, in a folder of its own."""
    require_disjoint(out_path, folder)
    (refresh_worksheets(spark, folder).repartition("sheet").sortWithinPartitions("sheet", "pos", "member", "measure")
     .write.partitionBy("sheet").mode("overwrite" if replace else "errorifexists").csv(out_path, header=True))


# The sheets' own statements over enriched landed rows instead of merged lines.
_ENRICHED_TYPED_SQL = f"""
SELECT nullif(state, '') AS state, nullif(city, '') AS city, nullif(zip, '') AS zip,
       CASE WHEN regexp_full_match(tax, '[+-]?[0-9]+') THEN TRY_CAST(tax AS INTEGER) END AS tax,
       CASE WHEN regexp_full_match(households, '[+-]?[0-9]+') THEN TRY_CAST(households AS INTEGER) END AS households
FROM ({ENRICHED_ROWS_SQL})"""


def _sheet_sql(sheet: str, statement: str, member: str, measures: list[str], pos: str = "pos") -> str:
    statement = statement.replace(reports.SCAN_ENRICHED_TYPED_SQL, _ENRICHED_TYPED_SQL)
    picks = [("measure", "value")] if not measures else [(f"'{m}'", m) for m in measures]
    return "\nUNION ALL\n".join(
        f"SELECT '{sheet}' AS sheet, {member} AS member, {m} AS measure, CAST({v} AS BIGINT) AS value, CAST({pos} AS INTEGER) AS pos\n"
        f"FROM ({statement})" for m, v in picks)


REFRESH_WORKSHEETS_SQL = "\nUNION ALL\n".join([
    _sheet_sql("state_tax_ranking", reports.STATE_TAX_RANKING_SQL, "state", ["sum_tax"]),
    _sheet_sql("state_tax_distribution", reports.STATE_TAX_DISTRIBUTION_SQL, "state", ["sum_tax"], "NULL"),
    _sheet_sql("national_city_totals", reports.NATIONAL_CITY_TOTALS_SQL, "city", []),
    _sheet_sql("state_city_tax", reports.STATE_CITY_TAX_SQL, "city", ["sum_tax"], "NULL"),
    _sheet_sql("state_city_peaks", reports.STATE_CITY_PEAKS_SQL, "city", ["max_tax", "max_households"]),
    _sheet_sql("state_city_totals", reports.STATE_CITY_TOTALS_SQL, "city", ["sum_tax", "sum_households"]),
    _sheet_sql("state_city_totals_by_peak", reports.STATE_CITY_TOTALS_BY_PEAK_SQL, "city", ["sum_tax", "sum_households"]),
    _sheet_sql("city_top_zips", reports.CITY_TOP_ZIPS_SQL, "zip", []),
    _sheet_sql("city_zip_totals", reports.CITY_ZIP_TOTALS_SQL, "zip", []),
])
