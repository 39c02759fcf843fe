"""Laws of the generation jobs over the landed tables (including the odd copy with repeats)."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from taxflow.functions import path_year
from taxflow.plans import generation as GE
from taxflow.plans import landing as LA
from taxflow.sources import read_table
from tests.conftest import data_root


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "odd")


def test_drop_exact_sample_keeps_m_minus_k_per_delivery(spark, folder):
    lines = read_table(spark, folder, "tax_lines")
    out = GE.drop_exact_sample(spark, folder, percent=20, seed=9)
    before = {(r.file_name, r.loaded_at): r["count"] for r in lines.groupBy("file_name", "loaded_at").count().collect()}
    after = {(r.file_name, r.loaded_at): r["count"] for r in out.groupBy("file_name", "loaded_at").count().collect()}
    for key, m in before.items():
        assert after.get(key, 0) == m - (m * 20) // 100
    assert not Counter(map(tuple, out.collect())) - Counter(map(tuple, lines.collect()))


def test_inject_blanks_exact_per_batch(spark, folder):
    out = GE.inject_blanks(spark, folder, percent=20, seed=4).cache()
    clean = LA.clean_landed(spark, folder)
    assert out.count() == clean.count()
    per_delivery = {(r.file_name, r.loaded_at): (r.n, r.b)
                    for r in out.groupBy("file_name", "loaded_at").agg(
                        F.count("*").alias("n"), F.count("blank_field").alias("b")).collect()}
    for (_, _), (m, blanks) in per_delivery.items():
        full, rest = divmod(m, 1000)
        assert blanks == full * 200 + (rest * 20) // 100
    touched = out.where("blank_field IS NOT NULL").limit(50).collect()
    for r in touched:
        fields = r.value.split(",")
        assert fields[r.blank_field - 1] == ""
    out.unpersist()


def test_carry_forward_keeps_identity(spark, folder):
    carried = GE.carry_forward(spark, folder, year=2005, seed=1)
    seed = GE.seed_lines(spark, folder)
    joined = carried.alias("c").join(seed.alias("s"), ["file_name", "line_no"])
    assert joined.count() == seed.count() == carried.count()
    assert joined.where("c.id <=> s.id AND c.name <=> s.name AND c.zip <=> s.zip").count() == seed.count()
    assert carried.where("year <> '2005'").count() == 0
    bad = carried.where(~F.col("tax").cast("int").between(100, 99_999)
                        | ~F.col("households").cast("int").between(1_500, 14_999))
    assert bad.count() == 0


def test_panel_from_landed_size(spark, folder):
    panel = GE.panel(spark, folder, n=1_234, num_years=3, seed=3)
    sizes = {r.year: r["count"] for r in panel.groupBy("year").count().collect()}
    assert sizes == {2001: 1_234, 2002: 1_234, 2003: 1_234}
    shards = panel.where("year = 2002").groupBy("shard").count().collect()
    assert len(shards) == 10 and max(r["count"] for r in shards) - min(r["count"] for r in shards) <= 1
    keys = panel.select("year", "shard", "row_no")
    assert keys.distinct().count() == keys.count()
    for r in panel.limit(50).collect():
        f = r.value.split(",")
        assert [f[0], f[1], f[2], f[4], f[5]] == [r.id, r.name, r.tax, r.zip, r.households]
        assert f[3] in (str(r.year), "")  # the year field itself may be the blanked one


def test_extend_from_seed_shard_sizes(spark, folder):
    out = GE.extend_panel_from_seed(spark, folder, num_years=2, base_year=2002, seed=5)
    seed = {r.file_name: r["count"] for r in GE.seed_lines(spark, folder).groupBy("file_name").count().collect()}
    got = {(r.year, r.shard): r["count"] for r in out.groupBy("year", "shard").count().collect()}
    assert got == {(y, s): m for y in (2002, 2003) for s, m in seed.items()}


def test_year_shards_balanced(spark, folder):
    shards = LA.write_year_shards(spark, folder)
    lines = read_table(spark, folder, "tax_lines")
    per_year = {r.year: r["count"] for r in lines.groupBy(path_year("file_name").alias("year")).count().collect()}
    got = {}
    for r in shards.groupBy("year", "shard").count().collect():
        got.setdefault(r.year, []).append(r["count"])
    for year, n in per_year.items():
        expected_shards = 100 if n >= 10_000 else 10
        assert len(got[year]) == min(expected_shards, n)
        assert sum(got[year]) == n and max(got[year]) - min(got[year]) <= 1
