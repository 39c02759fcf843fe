"""One run through the path forms: generate, enrich, merge in global order, validate, report."""

import os

from pyspark.sql import functions as F

from taxflow.operators import reports as R
from taxflow.plans import enrichment as EN
from taxflow.plans import generation as GE
from taxflow.plans import sorting as SO
from taxflow.plans import validation as VA
from taxflow.sources import read_table, scan_enriched, write_global_order
from tests.conftest import data_root


def test_generate_enrich_merge_validate_report(spark, tmp_dir):
    folder = os.path.join(data_root(), "sf0.01")
    generated = f"{tmp_dir}/generated"
    GE.generate_payer_panel_job(spark, folder, generated, n=3_000, num_years=2)
    # The directory as a text file, one entry per line, as it would be delivered.
    zips = f"{tmp_dir}/zips"
    read_table(spark, folder, "zip_lines").orderBy("line_no").select("value").coalesce(1).write.text(zips)

    enriched = f"{tmp_dir}/enriched"
    EN.clean_and_enrich_job(spark, generated, zips, enriched)
    lines = spark.read.text(enriched)
    assert lines.count() > 0

    sorted_out = f"{tmp_dir}/sorted"
    assert SO.sort_job(spark, enriched, sorted_out) == 0

    rows = scan_enriched(spark, enriched)
    merged = f"{tmp_dir}/merged"
    write_global_order(rows.where(F.col("tax").isNotNull()), [F.asc("state"), F.desc("tax")], merged)

    checks = {r.check_name: (r.passed, r.observed) for r in VA.validate_path(spark, merged).collect()}
    assert checks["sorted"] == (True, 0)
    assert checks["range"] == (True, 0)
    assert checks["size"][0] is False

    ranking = R.state_tax_ranking(scan_enriched(spark, merged)).orderBy("pos").collect()
    total = rows.agg(F.sum("tax")).first()[0]
    assert sum(r.sum_tax for r in ranking) == total
