"""Odd but valid input: very long quoted fields, stray carriage returns, bad directories, overlapping paths."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from taxflow.functions.text import csv_field, csv_fields
from taxflow.operators import clean, enrich
from taxflow.operators.landing import late_among
from taxflow.plans import landing
from taxflow.plans.sorting import sort_job
from taxflow.session import cluster_settings, require_disjoint


@pytest.mark.parametrize("city", ["a" * 100_000, 'x"y,' * 30_000], ids=["plain", "doubled quotes"])
def test_long_quoted_field(spark, city):
    line = f'Texas,"{city.replace(chr(34), chr(34) * 2)}",5,2001,00001,9'
    fields = spark.createDataFrame([(line,)], "value string").select(csv_fields("value").alias("f"))
    row = fields.select(F.size("f").alias("n"), csv_field("f", 1).alias("city"), csv_field("f", 5).alias("last")).first()
    assert (row.n, row.city, row.last) == (6, city, "9")


def test_sort_job_sets_aside_carriage_returns_and_short_lines(spark, tmp_dir):
    source = os.path.join(tmp_dir, "enriched")
    os.makedirs(source)
    with open(os.path.join(source, "part-0.txt"), "wb") as f:
        f.write(b"Texas,Houston,512\r,2001,77002,9\nTexas,Austin,7,2001,73301,8\nTexas,Waco,6\n")
    assert sort_job(spark, source, os.path.join(tmp_dir, "sorted")) == 2
    assert [r.value for r in spark.read.text(os.path.join(tmp_dir, "sorted")).collect()] == ["Texas\t7\tAustin\t2001\t8\t73301"]


def test_directory_error_counts_all_bad_zips(spark):
    lines = spark.range(100).select(F.format_string("%05d,City,State", (F.col("id") % 50).cast("int")).alias("value"))
    with pytest.raises(enrich.DirectoryError, match="50 bad ZIPs"):
        enrich.checked_directory(lines)


@pytest.mark.parametrize("out, source", [("/data/in", "hdfs://nn:8020/data/in"), ("/data/in/a", "/data/in/*"),
                                         ("hdfs://nn/data", "hdfs://nn/data/2001/part-*"), ("/data", "/data/in")])
def test_overlapping_paths_are_refused(out, source):
    with pytest.raises(ValueError, match="overlaps"):
        require_disjoint(out, source)


def test_separate_paths_pass():
    require_disjoint("/data/out", "/data/in", "/data/in/*", "/data/output/*.txt", "hdfs://nn/data/out2")
    require_disjoint("hdfs://a/data", "hdfs://b/data")


def test_fields_shorter_than_a_record_are_not_blank(spark):
    lines = spark.createDataFrame([("a,b,c",), ("a, ,c",), ("a,b,c,d,e,f",)], "value string")
    assert {r.value for r in clean.drop_blank_fields(lines).collect()} == {"a,b,c", "a,b,c,d,e,f"}


def test_shuffle_partitions_keep_their_size():
    for size in (1 << 40, 100 << 40):
        assert size / int(cluster_settings(size)["spark.sql.shuffle.partitions"]) <= 256 << 20


def test_late_deliveries_compare_with_earlier_arrivals_only(spark):
    day = lambda n: dt.datetime(2020, 1, n)
    rows = [("a", day(1), 1, 2003), ("b", day(1), 1, 2001), ("c", day(2), 1, 2002), ("d", day(3), 1, 2003), ("e", day(3), 1, None)]
    found = late_among(spark.createDataFrame(rows, "file_name string, loaded_at timestamp, n_lines long, year int"))
    assert [(r.file_name, r.newest_year_before) for r in found.collect()] == [("c", 2003)]


def test_merge_remembers_a_delivery_without_enrichable_lines(spark, tmp_dir):
    zips = spark.createDataFrame([("77002,Houston,Texas",)], "value string")
    table = os.path.join(tmp_dir, "table")

    def deliver(day, *values):
        rows = [("f", n, dt.datetime(2020, 1, day), v) for n, v in enumerate(values)]
        landing.merge_deliveries(spark, table, spark.createDataFrame(
            rows, "file_name string, line_no long, loaded_at timestamp, value string"), zips)
        return [r.line_no for r in landing.read_merged_table(spark, table).collect()]

    line = "id,Ann,5,2001,77002,9"
    assert deliver(1, line, line) == [0, 1] or deliver(1, line, line) == [1, 0]
    assert deliver(3, "no record") == []
    assert deliver(2, line) == []
    assert deliver(4, line) == [0]
