"""Percentiles by narrowing ranges against Spark's own, for narrow and wide value ranges."""

import random

import pytest
from pyspark.sql import functions as F

from taxflow.operators.measures import percentile_by


@pytest.mark.parametrize("kind,spread", [("int", 50), ("int", 2**31 - 1), ("bigint", 2**52)])
@pytest.mark.parametrize("share", [0.0, 0.5, 0.95, 1.0])
def test_percentiles_match(spark, kind, spread, share):
    draw = random.Random(spread)
    rows = [(draw.choice(["a", "b", "b", "b", None]), draw.choice([None, draw.randint(-spread, spread), 7])) for _ in range(400)]
    rows += [("one", 5), ("none", None), ("none", None)]
    df = spark.createDataFrame(rows, f"state string, tax {kind}")
    found = percentile_by(df, "state", "tax", share).collect()
    expected = df.groupBy("state").agg(F.percentile("tax", share)).collect()
    assert {r[0]: r[1] for r in found} == pytest.approx({r[0]: r[1] for r in expected})
    assert percentile_by(df.where("false"), "state").count() == 0
