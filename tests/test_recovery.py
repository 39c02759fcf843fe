"""Recovered records, payers' yearly changes and report sheets on small rows whose results are known."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from taxflow.functions import format_zip, repair_zip
from taxflow.operators import reports as R
from taxflow.operators.enrich import DirectoryError, checked_directory, clean_and_enrich
from taxflow.operators.payers import releasable_totals
from taxflow.operators.recover import recover_records
from taxflow.plans import enrichment, payers, worksheets

A, B = "00000000-0000-4000-8000-00000000000a", "00000000-0000-4000-8000-00000000000B"
DIRECTORY = ["zip,city,state", "00501,Holtsville,New York", "77036,Houston,Texas", "9,Nine,Ohio"]
# Made-up landed lines, with the records that each should give.
LINES = {
    f"{A},ann,5,2001,77036,10{B},bob,6,2002,501,11": [(1, "Texas", "5", "77036", "10"), (2, "New York", "6", "00501", "11")],
    f"{A},ann,5,2001,77036,{B},bob,6,2002,501,11,,": [(2, "New York", "6", "00501", "11")],  # No households before the cut.
    f"{A},ann,5,2001,nowhere,10{B},bob,\t,2002,501,11": [],
    f"{A},ann,5,2001,77036,10x{B[1:]},bob,6,2002,501,11": [],  # No UUID at the end of the sixth field.
    f"{A},ann,5,2001,77036,10": [],  # Kept by enrichment.
    f"{A},ann,5,2001, 77036\r,10": [(0, "Texas", "5", "77036", "10")],
    f"{A},ann,5,2001,501,10": [(0, "New York", "5", "00501", "10")],
    f"{A},ann,5,2001,9,10": [],  # Known as it stands.
    f"{A},ann,5,2001,09,10": [],
    f"{A},,5,2001,501,10": [],
    f"{A},ann,5,2001,501,10,more": [],
    "": [],
}


def test_recovered_records(spark):
    directory = checked_directory(spark.createDataFrame([(v,) for v in DIRECTORY], "value string"))
    lines = spark.createDataFrame(list(enumerate(LINES)), "line_no int, value string")
    lines = lines.unionByName(lines.where("line_no = 6"))
    found = recover_records(lines, directory, ("line_no",)).select("line_no", "part", "state", "tax", "zip", "households").collect()
    expected = [(i, *r) for i, records in enumerate(LINES.values()) for r in records for _ in range(2 if i == 6 else 1)]
    assert sorted(map(tuple, found)) == sorted(expected)
    kept = {r.line_no for r in clean_and_enrich(lines, directory, ("line_no",)).collect()}
    assert kept == {4, 7} and not kept & {r.line_no for r in found}


def test_recovered_lines_are_written_beside_the_enriched_ones(spark, tmp_dir):
    for name, lines in (("lines", LINES), ("zips", DIRECTORY)):
        spark.createDataFrame([(v,) for v in lines], "value string").write.text(f"{tmp_dir}/{name}")
    enrichment.recover_rejected_lines_job(spark, f"{tmp_dir}/lines", f"{tmp_dir}/zips", f"{tmp_dir}/out")
    # The text reader ends a line at the lone carriage return, so that record is lost to it.
    assert "New York,Holtsville,6,2002,00501,11" in [r.value for r in spark.read.text(f"{tmp_dir}/out").collect()]
    with pytest.raises(ValueError):
        enrichment.recover_rejected_lines_job(spark, f"{tmp_dir}/lines", f"{tmp_dir}/zips", f"{tmp_dir}/lines")


def test_zip_texts(spark):
    texts = ["501", "00501", "0", "", None, "123456", "0123456", "n/a", "12.5", " 501", "9" * 30, "٣٤"]
    rows = spark.createDataFrame([(t,) for t in texts], "zip string").select(format_zip("zip"), repair_zip("zip")).collect()
    assert [r[0] for r in rows] == ["00501", "00501", "00000", None, None, "123456", "123456", None, None, None, "9" * 30, None]
    assert [r[1] for r in rows] == ["00501", "00501", "00000", "", None, "123456", "0123456", "n/a", "12.5", "00501", "9" * 30, "٣٤"]


def landed(spark, folder, rows):
    """Tables of made-up payments: (file, line, hour of arrival, id, tax, year, zip)."""
    lines = [(f, n, datetime.datetime(2026, 3, 2, hour), f"{i},ann,{tax},{year},{z},10") for f, n, hour, i, tax, year, z in rows]
    spark.createDataFrame(lines, "file_name string, line_no long, loaded_at timestamp, value string").write.parquet(f"{folder}/tax_lines.parquet")
    spark.createDataFrame(list(enumerate(DIRECTORY)), "line_no long, value string").write.parquet(f"{folder}/zip_lines.parquet")


def test_sources_of_yearly_change(spark, tmp_dir):
    landed(spark, tmp_dir, [
        ("a", 0, 1, "p", 10, 2001, "77036"), ("a", 1, 1, "q", 20, 2001, "77036"), ("a", 2, 1, "r", 5, 2001, "00501"),
        ("b", 0, 1, "p", 999, 2002, "77036"),  # Replaced by the next delivery of the file, which holds a line twice.
        ("b", 0, 2, "p", 15, 2002, "77036"), ("b", 0, 2, "p", 15, 2002, "77036"), ("b", 1, 2, "p", 1, 2002, "77036"),
        ("b", 2, 2, "s", 7, 2002, "77036"), ("b", 3, 2, "r", "n/a", 2002, "00501"), ("b", 4, 2, "q", 3, 2004, "77036")])
    found = payers.state_tax_change_sources(spark, tmp_dir).collect()
    assert sorted(map(tuple, found)) == [("New York", 2002, 5, 0, 0, -5, 0, 0, 1, 0), ("Texas", 2002, 30, 23, 7, -20, 6, 1, 1, 1)]


def test_every_sheet_equals_its_own_report(spark):
    # Made-up payments, large enough for the sheets' default ranges.
    rows = [(s, c, str(77001 + i % 7), tax, 2001, i) for i, (s, c, tax) in enumerate(
        [("Texas", "Houston", 60_000_000), ("Texas", "Houston", 30_000_000), ("Ohio", "Houston", 9), ("Texas", "Austin", 99_990),
         ("Texas", "Austin", None), ("Florida", "Tampa", 8_000_000), ("Florida", None, 9_000_000), (None, "Tampa", 80_000_000),
         ("Pennsylvania", "Erie", 300_000), ("Pennsylvania", "York", 250_000), ("Pennsylvania", "York", 240_000), ("Texas", "Waco", 20_000_000)])]
    df = spark.createDataFrame(rows, "state string, city string, zip string, tax int, year int, households int")
    found = {}
    for r in R.worksheets(R.zip_totals(df)).collect():
        found.setdefault(r.sheet, set()).add((r.member, r.measure, r.value, r.pos))
    names = ["state_tax_ranking", "state_tax_distribution", "national_city_totals", "state_city_tax", "state_city_peaks",
             "state_city_totals", "state_city_totals_by_peak", "city_top_zips", "city_zip_totals"]
    for name in names:
        expected = set()
        for r in getattr(R, name)(df).collect():
            r = r.asDict()
            member, pos = next(iter(r.values())), r.get("pos")
            long = [(r["measure"], r["value"])] if "measure" in r else [(k, v) for k, v in list(r.items())[1:] if k != "pos"]
            expected |= {(member, *m, pos) for m in long}
        assert expected and found[name] == expected, name


def test_sheets_are_written_from_one_scan(spark, tmp_dir):
    landed(spark, f"{tmp_dir}/in", [("a", 0, 1, "p", 10, 2001, "77036"), ("a", 1, 1, "q", 20, 2001, "501")])
    plan = worksheets.refresh_worksheets(spark, f"{tmp_dir}/in")._jdf.queryExecution().toString()
    assert "tax_lines.parquet" not in plan and "worksheet-totals" in plan
    worksheets.refresh_worksheets_job(spark, f"{tmp_dir}/in", f"{tmp_dir}/out")
    assert sorted(os.listdir(f"{tmp_dir}/out/sheet=state_tax_ranking"))[-1].endswith(".csv")
    assert spark.read.csv(f"{tmp_dir}/out", header=True).where("sheet = 'city_zip_totals'").count() == 2


def test_directory_with_repeated_or_short_lines_stops_enrichment(spark, tmp_dir):
    lines = [(0, "zip,city,state"), (1, "1,a,b"), (2, "1,a,b"), (3, "2,c"), (4, "3,"), (5, "3,d,e")]
    spark.createDataFrame(lines, "line_no long, value string").write.parquet(f"{tmp_dir}/zip_lines.parquet")
    found = {tuple(r) for r in enrichment.zip_directory_guard(spark, tmp_dir).collect()}
    assert found == {("1", "repeated", 2), ("2", "short", 1), ("3", "short", 1), ("3", "repeated", 2)}
    with pytest.raises(DirectoryError):
        checked_directory(spark.read.parquet(f"{tmp_dir}/zip_lines.parquet").select(F.col("value")))


def test_prepared_directory_is_accepted(spark, tmp_dir):
    # A made-up raw ZIP table with a header, quoted names, repeats and odd spellings.
    lines = ["zip,city,state", '501,"Lin Heights, East",Ohio', "00501,Again,Ohio", " 77036 ,Houston,TEXAS", "77037,Houston,Texas ",
             "77038,,Texas", "77039,Nowhere", "1234567,Long,Ohio", ""]
    os.makedirs(f"{tmp_dir}/raw")
    with open(f"{tmp_dir}/raw/zips.csv", "w") as out:
        out.write("\n".join(lines) + "\n")
    enrichment.prepare_zip_directory_job(spark, f"{tmp_dir}/raw", f"{tmp_dir}/out", f"{tmp_dir}/aside")
    written = spark.read.text(f"{tmp_dir}/out")
    assert sorted(r.value for r in written.collect()) == [
        "00501,Lin Heights East,Ohio", "77036,Houston,Texas", "77037,Houston,Texas", "77038,,Texas"]
    assert checked_directory(written).n_rows == 4
    aside = {r.line_no: r.reason for r in spark.read.csv(f"{tmp_dir}/aside", header=True).collect()}
    assert aside == {"0": "zip", "2": "repeated", "6": "state", "7": "zip", "8": "zip"}


def test_no_released_row_stands_for_few_payers(spark):
    # Payers per ZIP: a has 6, b has 5, c has 2, one of whom also pays in b; the second area has too few of all.
    rows = [("x", "a", f"p{i}", 1) for i in range(6)] + [("x", "b", f"q{i}", 10) for i in range(5)] + [
        ("x", "c", "q0", 100), ("x", "c", "r", 100), ("x", "c", "r", 100), ("y", "a", "p0", 7)]
    found = releasable_totals(spark.createDataFrame(rows, "area string, zip string, id string, tax int"), ["area"], "zip")
    assert sorted(map(tuple, found.collect()), key=str) == [("x", "a", 1, 6, 6), ("x", None, 2, 6, 350)]
