"""Estimates against exact answers computed from the same rows."""

import os

import pytest

from taxflow.plans import estimates as ES
from taxflow.plans import landing as LA
from taxflow.plans import reports as RP
from tests.conftest import data_root

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_zips_within_five_percent(spark, folder):
    path = os.path.join(data_root(), folder)
    exact = {r.state: r.n_zips for r in RP.state_distinct_zips(spark, path).collect()}
    est = {r.state: r.n_zips_est for r in ES.approx_distinct_zips_by_state(spark, path).collect()}
    assert set(est) == set(exact)
    for state, n in exact.items():
        assert (est[state] == 0) == (n == 0)
        assert abs(est[state] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_p95_rank_within_one_percent(spark, folder):
    path = os.path.join(data_root(), folder)
    rows = RP.merged_rows(spark, path)
    est = {r.state: r.p95_tax_est for r in ES.approx_tax_p95_by_state(spark, path).collect()}
    taxes = {}
    for r in rows.select("state", "tax").collect():
        taxes.setdefault(r.state, [])
        if r.tax is not None:
            taxes[r.state].append(r.tax)
    assert set(est) == set(taxes)
    for state, values in taxes.items():
        if not values:
            assert est[state] is None
            continue
        k = len(values)
        at_most = sum(1 for v in values if v <= est[state])
        assert est[state] in values
        assert 0.94 * k <= at_most <= 0.96 * k + 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_payers_within_five_percent(spark, folder):
    path = os.path.join(data_root(), folder)
    exact = {r.year: r.n_payers for r in LA.payer_retention_by_year(spark, path).collect()}
    est = {r.year: r.n_payers_est for r in ES.approx_distinct_payers_by_year(spark, path).collect()}
    assert set(est) == set(exact)
    for year, n in exact.items():
        assert abs(est[year] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_frequent_zips_shares(spark, folder):
    path = os.path.join(data_root(), folder)
    clean = LA.clean_landed(spark, path)
    total = clean.count()
    counts = {r.zip: r["count"] / total for r in clean.groupBy("zip").count().collect()}
    got = {r.zip: r.share_est for r in ES.frequent_zips(spark, path).collect()}
    for z, share in counts.items():
        if share >= 0.011:
            assert z in got
    for z, share_est in got.items():
        assert counts[z] >= 0.009
        assert abs(share_est - counts[z]) <= 0.001
    assert got, "the hot ZIP should be found"
