"""Merging deliveries one batch at a time gives the latest-delivery table, in any replay."""

import os

from pyspark.sql import functions as F

from taxflow.plans import landing as LA
from taxflow.session import scratch_path
from taxflow.sources import read_table
from tests.conftest import data_root


def test_merge_in_arrival_order_with_reruns(spark):
    folder = os.path.join(data_root(), "odd")
    lines = read_table(spark, folder, "tax_lines")
    zip_lines = read_table(spark, folder, "zip_lines")
    times = sorted(r.loaded_at for r in lines.select("loaded_at").distinct().collect())
    cuts = [times[len(times) // 3], times[2 * len(times) // 3]]
    chunks = [lines.where(F.col("loaded_at") < cuts[0]),
              lines.where((F.col("loaded_at") >= cuts[0]) & (F.col("loaded_at") < cuts[1])),
              lines.where(F.col("loaded_at") >= cuts[1])]
    table = scratch_path(spark, "merge-test")
    for chunk in chunks:
        LA.merge_deliveries(spark, table, chunk, zip_lines)
    LA.merge_deliveries(spark, table, chunks[2], zip_lines)  # rerun: nothing changes
    LA.merge_deliveries(spark, table, chunks[0], zip_lines)  # an old batch again: ignored
    got = sorted(map(tuple, LA.read_merged_table(spark, table).collect()))
    expected = sorted(map(tuple, LA.enriched_latest_delivery(spark, folder).collect()))
    assert got == expected
