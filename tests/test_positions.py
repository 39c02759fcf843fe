"""Exact positions against sorting in plain Python, with a hot key holding a third of the rows."""

import random

import pytest
from pyspark.sql import functions as F

from taxflow.operators.positions import numbered_in_groups, with_global_position, with_group_position


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(5)
    # Made-up rows: one state carries a third of them, some states and taxes are null.
    data = []
    for i in range(3000):
        state = "Texas" if i % 3 == 0 else rng.choice(["Ohio", "Iowa", "Maine", None, "ohio"])
        tax = rng.choice([None, rng.randint(100, 500)])
        data.append((i, state, tax))
    return spark.createDataFrame(data, "id long, state string, tax int")


@pytest.mark.parametrize("partitions", ["1", "7", "64"])
def test_global_position(spark, rows, partitions):
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = with_global_position(rows, [F.asc_nulls_last("tax"), F.asc("id")]).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    expected = sorted(rows.collect(), key=lambda r: (r.tax is None, r.tax or 0, r.id))
    assert sorted(((r.pos, r.id) for r in got)) == [(i + 1, r.id) for i, r in enumerate(expected)]


@pytest.mark.parametrize("partitions", ["3", "16"])
def test_group_position(spark, rows, partitions):
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = with_group_position(rows, ["state"], [F.desc_nulls_last("tax"), F.asc("id")]).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    groups = {}
    for r in rows.collect():
        groups.setdefault(r.state, []).append(r)
    expected = {}
    for state, rs in groups.items():
        rs.sort(key=lambda r: (r.tax is None, -(r.tax or 0), r.id))
        for i, r in enumerate(rs):
            expected[r.id] = i + 1
    assert {r.id: r.pos for r in got} == expected


def test_release_scratch_removes_only_its_own_tables(spark, rows, tmp_dir):
    import os

    from taxflow.session import release_scratch, scratch_path

    keep = os.path.join(tmp_dir, "keep")
    os.makedirs(keep)
    with_global_position(rows, ["id"]).count()
    mine = scratch_path(spark, "release-test")
    spark.range(3).write.parquet(mine)
    assert release_scratch(spark) >= 2
    assert not os.path.exists(mine.removeprefix("file:"))
    assert os.path.exists(keep)


def test_position_in_small_groups(spark, rows):
    from taxflow.operators.positions import with_position_in_small_groups

    bucketed = rows.withColumn("bucket", (F.col("id") % 4).cast("int"))
    got = {r.id: r.pos for r in with_position_in_small_groups(
        bucketed, "bucket", [F.desc_nulls_last("tax"), F.asc("id")]).collect()}
    groups = {}
    for r in bucketed.collect():
        groups.setdefault(r.bucket, []).append(r)
    expected = {}
    for rs in groups.values():
        rs.sort(key=lambda r: (r.tax is None, -(r.tax or 0), r.id))
        expected.update({r.id: i + 1 for i, r in enumerate(rs)})
    assert got == expected


def test_positions_of_empty_input(spark, rows):
    from taxflow.operators.positions import with_position_in_small_groups

    empty = rows.limit(0)
    assert with_global_position(empty, ["id"]).count() == 0
    assert with_group_position(empty, ["state"], ["id"]).count() == 0
    assert with_position_in_small_groups(empty.withColumn("b", F.lit(1)), "b", ["id"]).count() == 0


def test_numbers_in_groups_leave_no_gap_and_move_no_row(spark, rows):
    spread = rows.repartition(6)
    numbered = numbered_in_groups(spread, ["state"])
    found = {}
    for r in numbered.collect():
        found.setdefault(r.state, []).append((r.pos, r["size"]))
    for state, n in rows.groupBy("state").count().collect():
        assert sorted(found[state], key=str) == sorted(((i + 1, n) for i in range(n)), key=str)
    assert sorted(r.id for r in numbered.collect()) == list(range(3000))
    assert numbered_in_groups(rows.limit(0), ["state"]).count() == 0
