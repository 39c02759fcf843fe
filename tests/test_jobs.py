"""Path-form jobs: written files, replaced outputs, refused overlaps, ordered bucket files."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from taxflow.operators import enrich as E
from taxflow.plans import enrichment as EN
from taxflow.plans import landing as LA
from taxflow.plans import sorting as SO
from taxflow.plans import validation as VA
from tests.conftest import data_root


def write_lines(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("".join(line + "\n" for line in lines))


def read_parts(folder):
    out = []
    for p in sorted(glob.glob(os.path.join(folder, "**", "part-*"), recursive=True)):
        with open(p, encoding="utf-8", newline="") as fh:  # A carriage return belongs to its line.
            out.extend(fh.read().split("\n")[:-1])
    return out


# Made-up landed lines and directory entries for the tests.
LINES = ["a,n,5,2001,00501,7", "b,m,6,2002,77036,8,,", "c,,7,2001,00501,9", "", "d,o,8,2003,99999,1"]
DIRECTORY = ["zip,city,state", "00501,Alder,New York", '77036,"Houston, West",Texas']


def test_clean_and_enrich_job_writes_and_replaces(spark, tmp_dir):
    write_lines(f"{tmp_dir}/in/a.csv", LINES)
    write_lines(f"{tmp_dir}/dim/zips.csv", DIRECTORY)
    out = f"{tmp_dir}/out"
    EN.clean_and_enrich_job(spark, f"{tmp_dir}/in", f"{tmp_dir}/dim", out)
    # Quotes protect nothing: the quoted city splits at its comma and shifts the state.
    assert sorted(read_parts(out)) == [' West","Houston,6,2002,77036,8', "New York,Alder,5,2001,00501,7"]
    with pytest.raises(Exception):
        EN.clean_and_enrich_job(spark, f"{tmp_dir}/in", f"{tmp_dir}/dim", out)
    EN.clean_and_enrich_job(spark, f"{tmp_dir}/in", f"{tmp_dir}/dim", out, replace=True)
    assert len(read_parts(out)) == 2


def test_clean_and_enrich_job_refuses_overlap_and_bad_directory(spark, tmp_dir):
    write_lines(f"{tmp_dir}/in/a.csv", LINES)
    write_lines(f"{tmp_dir}/dim/zips.csv", DIRECTORY + ["00501,Other,Ohio"])
    with pytest.raises(ValueError):
        EN.clean_and_enrich_job(spark, f"{tmp_dir}/in", f"{tmp_dir}/dim", f"{tmp_dir}/in/out")
    with pytest.raises(E.DirectoryError):
        EN.clean_and_enrich_job(spark, f"{tmp_dir}/in", f"{tmp_dir}/dim", f"{tmp_dir}/out")
    assert not os.path.exists(f"{tmp_dir}/out")


def test_sort_job_writes_one_ordered_file_per_bucket(spark, tmp_dir):
    folder = os.path.join(data_root(), "sf0.001")
    enriched = f"{tmp_dir}/enriched"
    rows = EN.clean_and_enrich(spark, folder)
    rows.select(F.concat_ws(",", "state", "city", "tax", "year", "zip", "households")).write.text(enriched)
    out = f"{tmp_dir}/sorted"
    rejects = SO.sort_job(spark, enriched, out, rejects_path=f"{tmp_dir}/rejects")
    assert rejects == spark.read.text(f"{tmp_dir}/rejects").count()
    buckets = sorted(glob.glob(f"{out}/bucket=*"))
    assert buckets
    n = 0
    for b in buckets:
        files = glob.glob(f"{b}/part-*")
        assert len(files) == 1
        lines = read_parts(b)
        keys = [(line.split("\t")[0].encode("utf-16-be"), -int(line.split("\t")[1])) for line in lines]
        assert keys == sorted(keys)
        n += len(lines)
    assert n + rejects == rows.count()
    with pytest.raises(Exception):
        SO.sort_job(spark, enriched, out)


def test_sort_job_ascending(spark, tmp_dir):
    folder = os.path.join(data_root(), "sf0.001")
    enriched = f"{tmp_dir}/enriched"
    EN.clean_and_enrich(spark, folder).select(
        F.concat_ws(",", "state", "city", "tax", "year", "zip", "households")).write.text(enriched)
    out = f"{tmp_dir}/sorted"
    SO.sort_job(spark, enriched, out, descending=False)
    for b in sorted(glob.glob(f"{out}/bucket=*")):
        assert len(glob.glob(f"{b}/part-*")) == 1
        lines = read_parts(b)
        keys = [(line.split("\t")[0].encode("utf-16-be"), int(line.split("\t")[1])) for line in lines]
        assert keys == sorted(keys)


def test_sort_job_split_hot_buckets_keeps_name_order(spark, tmp_dir):
    folder = os.path.join(data_root(), "sf0.001")
    enriched = f"{tmp_dir}/enriched"
    rows = EN.clean_and_enrich(spark, folder)
    rows.select(F.concat_ws(",", "state", "city", "tax", "year", "zip", "households")).write.text(enriched)
    out = f"{tmp_dir}/sorted"
    rejects = SO.sort_job(spark, enriched, out, split_hot_buckets=True)
    n = 0
    states = {}
    for b in sorted(glob.glob(f"{out}/bucket=*")):
        lines = read_parts(b)
        keys = [(line.split("\t")[0].encode("utf-16-be"), -int(line.split("\t")[1])) for line in lines]
        assert keys == sorted(keys)
        for line in lines:
            assert states.setdefault(line.split("\t")[0], b) == b
        n += len(lines)
    assert n + rejects == rows.count()


def test_merge_sorted_job_part_files_in_name_order(spark, tmp_dir):
    folder = os.path.join(data_root(), "sf0.01")
    out = f"{tmp_dir}/merged"
    SO.merge_sorted_job(spark, folder, out)
    lines = read_parts(out)
    keys = [(line.split(",")[0], -int(line.split(",")[2])) for line in lines]
    assert keys == sorted(keys)
    assert len(lines) == SO.merge_sorted_enriched(spark, folder).count()


def test_merge_sorted_positions_follow_order(spark):
    folder = os.path.join(data_root(), "odd")
    rows = sorted(SO.merge_sorted_enriched(spark, folder).collect(), key=lambda r: r.pos)
    assert [r.pos for r in rows] == list(range(1, len(rows) + 1))
    assert all((a.state, -a.tax) <= (b.state, -b.tax) for a, b in zip(rows, rows[1:]))


def test_secondary_sort_positions_follow_order(spark):
    folder = os.path.join(data_root(), "odd")
    rows = SO.secondary_sort_job(spark, folder).collect()
    by_bucket = {}
    for r in rows:
        by_bucket.setdefault(r.bucket, []).append(r)
    states = {}
    for bucket, rs in by_bucket.items():
        rs.sort(key=lambda r: r.pos)
        assert [r.pos for r in rs] == list(range(1, len(rs) + 1))
        keys = [(r.state.encode("utf-16-be"), -r.tax) for r in rs]
        assert keys == sorted(keys)
        for r in rs:
            assert states.setdefault(r.state, bucket) == bucket
    asc = SO.secondary_sort_ascending(spark, folder).collect()
    assert sorted((r.state, r.tax) for r in asc) == sorted((r.state, r.tax) for r in rows)


def test_write_year_shards_job(spark, tmp_dir):
    folder = os.path.join(data_root(), "sf0.001")
    out = f"{tmp_dir}/shards"
    LA.write_year_shards_job(spark, folder, out)
    years = sorted(glob.glob(f"{out}/year=*"))
    assert years
    for y in years:
        shards = glob.glob(f"{y}/shard=*")
        sizes = [len(read_parts(s)) for s in shards]
        assert len(shards) in (10, 100)
        assert max(sizes) - min(sizes) <= 1
    total = sum(len(read_parts(y)) for y in years)
    assert total == spark.read.parquet(f"{folder}/tax_lines.parquet").count()


def test_validate_path_counts_inversion_on_a_split_edge(spark, tmp_dir):
    # A made-up merged file whose only inversion sits where the file is cut into splits.
    first = ["Alabama,X,5,2001,00001,100"] * 3000
    second = ["Aaa,X,5,2001,00001,100"] + ["Zeta,X,5,2001,00001,100"] * 2999
    path = f"{tmp_dir}/merged/merged-1.csv"
    write_lines(path, first + second)
    edge = len(("\n".join(first) + "\n").encode())
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(edge))
    try:
        checks = {r.check_name: (r.passed, r.observed) for r in VA.validate_path(spark, f"{tmp_dir}/merged").collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert checks["sorted"] == (False, 1)
    assert checks["range"] == (True, 0)
    assert checks["size"][0] is False and checks["size"][1] == os.path.getsize(path)


def test_sorted_rows_are_the_enriched_rows_with_integer_tax(spark):
    from collections import Counter

    from taxflow.plans.reports import JAVA_BUCKET_SQL
    from tests.oracle import rows_of_sql

    folder = os.path.join(data_root(), "odd")
    sql = (f"SELECT CAST({JAVA_BUCKET_SQL.format(c='state')} AS INTEGER) AS bucket, state, tax, city, year, "
           f"households, zip FROM ({SO.SORTABLE_ROWS_SQL})")
    _, expected = rows_of_sql(folder, sql)
    for query in (SO.secondary_sort_job, SO.secondary_sort_ascending):
        got = Counter(tuple(r) for r in query(spark, folder).drop("pos").collect())
        assert got == expected
    merged = Counter(tuple(r) for r in SO.merge_sorted_enriched(spark, folder)
                     .select("state", "tax", "city", "year", "households", "zip").collect())
    assert merged == Counter(t[1:] for t in expected.elements())


def test_scan_value_pool_keeps_file_order_blanks_and_repeats(spark, tmp_dir):
    from taxflow.sources import scan_value_pool

    # A made-up pool file: a repeat, a blank line, a trailing space and a carriage return.
    write_lines(f"{tmp_dir}/pool/zips.txt", ["77036 ", "", "00501\r", "77036"])
    got = [(r.idx, r.value) for r in scan_value_pool(spark, f"{tmp_dir}/pool").orderBy("idx").collect()]
    assert got == [(0, "77036"), (1, ""), (2, "00501"), (3, "77036")]


def test_extend_panel_from_seed_job_writes_year_and_file_folders(spark, tmp_dir):
    from taxflow.plans import generation as GE

    folder = os.path.join(data_root(), "sf0.001")
    out = f"{tmp_dir}/extended"
    GE.extend_panel_from_seed_job(spark, folder, out, num_years=2)
    years = sorted(os.path.basename(p) for p in glob.glob(f"{out}/year=*"))
    assert years == ["year=2002", "year=2003"]
    seed = GE.seed_lines(spark, folder)
    per_file = {os.path.basename(r.file_name).rsplit(".", 1)[0]: r["count"]
                for r in seed.groupBy("file_name").count().collect()}
    for y in years:
        for shard_dir in glob.glob(f"{out}/{y}/shard=*"):
            name = os.path.basename(shard_dir).split("=", 1)[1]
            assert len(glob.glob(f"{shard_dir}/part-*")) == 1
            assert len(read_parts(shard_dir)) == per_file[name]


def test_enriched_lines_are_written_verbatim(spark, tmp_dir):
    from taxflow.sources import write_enriched

    # Made-up rows: a null city, a quoted city text and a carriage return stay as they are.
    df = spark.createDataFrame([("Texas", None, "5", "2001", "77002", "7"),
                                ("Ohio", '"Lin, East"', "6", "2002", "43001", "8\r")],
                               "state string, city string, tax string, year string, zip string, households string")
    out = f"{tmp_dir}/enriched"
    write_enriched(df, out)
    with pytest.raises(Exception):
        write_enriched(df, out)
    lines = []
    for p in sorted(glob.glob(f"{out}/part-*")):
        with open(p, encoding="utf-8", newline="") as fh:
            lines.extend(fh.read().split("\n")[:-1])
    assert sorted(lines) == sorted(["Texas,,5,2001,77002,7", 'Ohio,"Lin, East",6,2002,43001,8\r'])
