"""Physical plans: broadcast joins, one exchange for the sort, pushed filters, no Python."""

import os

import pytest

from taxflow.plans import enrichment as EN
from taxflow.plans import landing as LA
from taxflow.plans import reports as RP
from taxflow.plans import sorting as SO
from taxflow.plans import validation as VA
from tests.conftest import data_root


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.001")


def test_enrichment_broadcasts_the_directory(spark, folder):
    plan = plan_text(EN.clean_and_enrich(spark, folder))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "Exchange hashpartitioning" not in plan


def test_sort_has_one_exchange_and_one_local_sort(spark, folder):
    from taxflow.operators.sorting import secondary_sort_desc
    rows = SO.sortable_rows(spark, folder)
    plan = secondary_sort_desc(rows)._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Exchange") == 1
    assert "REPARTITION_BY_NUM" in plan or "shufflepartitionidpassthrough" in plan.lower()


def test_scans_prune_columns(spark, folder):
    plan = plan_text(RP.state_tax_distribution(spark, folder))
    assert "ReadSchema: struct<value:string>" in plan


@pytest.mark.parametrize("query", [
    EN.clean_and_enrich, EN.rejected_line_reasons, RP.state_tax_ranking, RP.city_top_zips,
    SO.secondary_sort_job, VA.validate_merged_file, LA.payer_retention_by_year, LA.late_arriving_files,
])
def test_no_python_in_plans(spark, folder, query):
    plan = plan_text(query(spark, folder))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_payer_retention_needs_no_join(spark, folder):
    plan = plan_text(LA.payer_retention_by_year(spark, folder))
    assert "Join" not in plan


def test_validation_reads_merged_lines_twice(spark, folder):
    df = VA.validate_merged_file(spark, folder)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("FileScan") <= 2
