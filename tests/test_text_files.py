"""Text files: line numbers across splits, named files, merging in global order, and checks across files."""

import os

import pytest
from pyspark.sql import functions as F

from taxflow.plans.panel_files import build_panel_files
from taxflow.plans.sorting import merge_enriched_files, merge_enriched_files_job
from taxflow.plans.validation import validate_path
from taxflow.sources.files import numbered_lines, write_named_files
from tests.conftest import data_root


@pytest.fixture
def small_splits(spark):
    """Splits of a few hundred bytes, so that small files are cut."""
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "300b")
    yield
    spark.conf.set(key, before)


def write(folder, files):
    os.makedirs(folder)
    for name, lines in files.items():
        with open(f"{folder}/{name}", "w", newline="") as out:
            out.write("".join(f"{line}\n" for line in lines))


def test_line_numbers_across_splits(spark, tmp_dir, small_splits):
    files = {"b.csv": [f"row {i}" for i in range(500)], "a b=1.csv": ["", "x\r", "y z"], "empty.csv": []}
    write(f"{tmp_dir}/in", files)
    assert spark.read.text(f"{tmp_dir}/in").rdd.getNumPartitions() > 3
    found = sorted(map(tuple, numbered_lines(spark, f"{tmp_dir}/in").collect()))
    assert found == sorted((name, i, line) for name, lines in files.items() for i, line in enumerate(lines))


def test_named_files_keep_their_lines_and_replace_only_when_asked(spark, tmp_dir):
    rows = [(f"{2001 + i % 3}_{i % 4}=%.csv", 1000 - i, f"line {i}") for i in range(200)]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, value string").repartition(7)
    out = f"{tmp_dir}/out"
    write_named_files(lines, out)
    for name in {r[0] for r in rows}:
        assert open(f"{out}/{name}").read().splitlines() == [v for _, _, v in sorted(r for r in rows if r[0] == name)]
    with pytest.raises(FileExistsError):
        write_named_files(lines, out)
    write_named_files(lines.where("line_no = 1000"), out, replace=True)
    assert sorted(f for f in os.listdir(out) if not f.startswith(".")) == ["2001_0=%.csv", "_SUCCESS"]
    assert os.listdir(tmp_dir) == ["out"]


def checks(spark, path):
    return {r.check_name: (r.passed, r.observed) for r in validate_path(spark, path).collect()}


def test_order_is_checked_across_files_and_splits(spark, tmp_dir, small_splits):
    write(f"{tmp_dir}/swapped", {"part-0.csv": ["Texas,A,5,2001,1,10"] * 40, "part-1.csv": ["Alabama,A,5,2001,1,0"] * 40})
    assert checks(spark, f"{tmp_dir}/swapped") == {"size": (False, 1640), "sorted": (False, 1), "range": (False, 40)}
    write(f"{tmp_dir}/right", {"part-0.csv": ["Alabama,A,5,2001,1,10"] * 40, "part-1.csv": [], "part-2.csv": ["Texas,A,5,2001,1,10"] * 40})
    assert checks(spark, f"{tmp_dir}/right")["sorted"] == (True, 0)
    write(f"{tmp_dir}/none", {"part-0.csv": []})
    assert checks(spark, f"{tmp_dir}/none") == {"size": (False, 0), "sorted": (True, 0), "range": (None, 0)}


def test_merged_files(spark, tmp_dir):
    # Made-up lines with odd states and taxes.
    lines = ['"Ohio",B,7,2001,1,10', "Ohio,A,9,2001,1,10", "Ohio,A,n/a,2001,1,10", "ohio,A,1,2001,1,10", "", ",A,3,2001,1,10", "x",
             "Ohio ,A,1,2001,1,10\r", "Alabama,A,1,2001,1,10", "Alabama,A,1,2001,1,10"]
    write(f"{tmp_dir}/in", {"a.csv": lines, "b.csv": lines[::-1]})
    verdicts = merge_enriched_files_job(spark, f"{tmp_dir}/in", f"{tmp_dir}/out")
    assert verdicts == {"size": False, "sorted": True, "range": False}
    names = sorted(f for f in os.listdir(f"{tmp_dir}/out") if f.startswith("merged-"))
    merged = [line for name in names for line in open(f"{tmp_dir}/out/{name}", newline="").read().split("\n") if line]
    expected = [lines[i] for i in (5, 8, 9, 1, 0, 2, 7, 3, 6)]
    assert merged == [line for line in expected for _ in range(2)]
    with pytest.raises(ValueError):
        merge_enriched_files_job(spark, f"{tmp_dir}/in", f"{tmp_dir}/in/out")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_merged_lines_have_their_places(spark, folder):
    path = os.path.join(data_root(), folder)
    rows = sorted(map(tuple, merge_enriched_files(spark, path).collect()))
    lines = spark.read.parquet(f"{path}/merged_lines.parquet").where(F.length("value") > 0)
    assert sorted(r[3] for r in rows) == sorted(r.value for r in lines.collect())
    assert [r[0] for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r[1], r[2] is None, -(r[2] or 0)) for r in rows]
    assert keys == sorted(keys)


def test_panel_from_files(spark, tmp_dir):
    write(f"{tmp_dir}/zips", {"zips.txt": ["77036", " 501 ", ""]})
    write(f"{tmp_dir}/names", {"names.txt": ["ann", "bob\r"]})
    write(f"{tmp_dir}/seed", {f"2001_{i}.csv": [f"id{i}-{n},ann,5,2001,1,2000" for n in range(i)] + ["short"] for i in (9, 10)})
    pools = f"{tmp_dir}/zips", f"{tmp_dir}/names"
    build_panel_files(spark, *pools, f"{tmp_dir}/out", num_years=2, base_year=2002, seed_path=f"{tmp_dir}/seed")
    for year in (2002, 2003):
        for i, size in ((0, 9), (1, 10)):
            ids = [line.split(",")[0] for line in open(f"{tmp_dir}/out/{year}_{i}.csv")]
            assert len(ids) == size and len({x for x in ids if x.startswith(f"id{size}-")}) == size - size // 5
    build_panel_files(spark, *pools, f"{tmp_dir}/out", n=25, num_years=2, replace=True)
    sizes = {(y, i): len(open(f"{tmp_dir}/out/{y}_{i}.csv").readlines()) for y in (2001, 2002) for i in range(10)}
    assert sizes == {(y, i): 7 if i == 9 else 2 for y in (2001, 2002) for i in range(10)}
    with pytest.raises(ValueError):
        build_panel_files(spark, *pools, f"{tmp_dir}/seed", seed_path=f"{tmp_dir}/seed", replace=True)
