"""Broadcast and salted lookup joins give the same rows, including semi joins and null keys."""

import pytest

from taxflow.operators.lookups import lookup_join, with_group_sizes


@pytest.fixture(scope="module")
def facts(spark):
    # Made-up facts: one file holds most rows, one row has no file.
    rows = [("hot", i, f"v{i}") for i in range(500)] + [("cold", 1, "x"), (None, 2, "y"), ("cold", 1, "x")]
    return spark.createDataFrame(rows, "file_name string, line_no long, value string")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_equals_broadcast(spark, facts, how):
    lookup = spark.createDataFrame([("hot", 7), ("cold", 9), ("other", 1)], "file_name string, n int")
    a = sorted(map(tuple, lookup_join(facts, lookup, "file_name", how, True).collect()), key=repr)
    b = sorted(map(tuple, lookup_join(facts, lookup, "file_name", how, False, salt_buckets=5).collect()), key=repr)
    assert a == b


def test_group_sizes(spark, facts):
    got = {(r.file_name, r.line_no): r._m for r in with_group_sizes(facts, ["file_name"]).collect()}
    assert got[("hot", 0)] == 500 and got[("cold", 1)] == 2
    assert got[(None, 2)] == 1  # a null key is a group of its own
