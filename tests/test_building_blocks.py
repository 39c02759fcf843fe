"""Operators that jobs are put together from, each on a few rows whose result is plain."""

from taxflow.operators.clean import filter_field_count
from taxflow.operators.enrich import duplicate_keys
from taxflow.operators.measures import filter_member_list, keep_top_members
from taxflow.operators.sorting import bucket_by_key, project_sorted
from taxflow.sources import scan_zip_dim
from taxflow.sources.lines import packed_splits


def test_field_count_ignores_trailing_commas(spark):
    lines = spark.createDataFrame([("a,b,c,,",), ("a,b",), ("",), ("a,,c",)], "value string")
    assert sorted(r.value for r in filter_field_count(lines, 3).collect()) == ["a,,c", "a,b,c,,"]


def test_zip_file_and_its_repeated_keys(spark, tmp_dir):
    spark.createDataFrame([("1,A,Ohio,more",), ("1,B,Ohio",), ("2,C",)], "value string").write.text(f"{tmp_dir}/zips")
    entries = scan_zip_dim(spark, f"{tmp_dir}/zips")
    assert {tuple(r) for r in entries.collect()} == {("1", "A", "Ohio", 4), ("1", "B", "Ohio", 3), ("2", "C", None, 2)}
    assert [tuple(r) for r in duplicate_keys(entries).collect()] == [("1", 2)]


def test_listed_and_top_members(spark):
    rows = spark.createDataFrame([("a", 5), ("a", 1), ("b", 9), ("c", 7), (None, 99)], "zip string, tax int")
    assert filter_member_list(rows, "zip").count() == 5 == filter_member_list(rows, "zip", []).count()
    assert filter_member_list(rows, "zip", ["a", "x"]).count() == 2
    assert sorted(r.zip for r in keep_top_members(rows, "zip", n=2).collect()) == ["b", "c"]
    assert sorted(r.tax for r in keep_top_members(rows, "zip", n=1, members=["a", "c"]).collect()) == [7]


def test_bucket_and_field_order_of_the_sort(spark):
    rows = spark.createDataFrame([("Aa", "c", 1, "2001", "9", "5"), ("BB", "c", 1, "2001", "9", "5")],
                                 "state string, city string, tax int, year string, zip string, households string")
    assert [r.bucket for r in bucket_by_key(rows).collect()] == [2112 % 100] * 2  # Both texts hash to 2112.
    assert project_sorted(rows).columns == ["state", "tax", "city", "year", "households", "zip"]


def test_small_files_share_splits_only_inside_the_block(spark, tmp_dir):
    spark.range(4000).selectExpr("cast(id as string) value").repartition(1).write.text(f"{tmp_dir}/lines")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    with packed_splits(spark, 4000):
        assert spark.read.text(f"{tmp_dir}/lines").rdd.getNumPartitions() > 3
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before
