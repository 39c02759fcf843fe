"""Stream jobs over a landing folder: final tables equal the batch answers, and a stopped
stream resumes without loss or double counting."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from taxflow.plans import enrichment as EN
from taxflow.plans import landing as LA
from taxflow.session import scratch_path
from taxflow.sources import read_table
from taxflow.streaming import deliveries as D
from taxflow.streaming import jobs as J
from tests.conftest import data_root


def land(lines, path, n_files):
    """Write landed rows as delivery files cut by arrival time (the test's own input)."""
    lines.repartitionByRange(n_files, "loaded_at").write.parquet(path)


@pytest.fixture(scope="module")
def landed(spark):
    folder = os.path.join(data_root(), "odd")
    lines = read_table(spark, folder, "tax_lines")
    work = scratch_path(spark, "stream-test")
    land(lines, f"{work}/landing", 6)
    return folder, lines, work


def test_enrichment_stream_equals_batch(spark, landed):
    folder, lines, work = landed
    zips = read_table(spark, folder, "zip_lines")
    D.run(J.enrichment_stream(spark, f"{work}/landing", lines.schema, zips, f"{work}/enriched", f"{work}/ck1", 2))
    got = Counter(map(tuple, J.enriched_table(spark, f"{work}/enriched").collect()))
    expected = Counter(map(tuple, EN.enriched_rows(spark, folder, keep=("file_name", "line_no", "loaded_at"))
                           .select("file_name", "line_no", "loaded_at", "state", "city", "tax", "year", "zip",
                                   "households").collect()))
    assert got == expected


def test_state_totals_stream_equals_batch(spark, landed):
    folder, lines, work = landed
    zips = read_table(spark, folder, "zip_lines")
    D.run(J.state_totals_stream(spark, f"{work}/landing", lines.schema, zips, f"{work}/states", f"{work}/ck2", 2))
    got = {r.state: r.sum_tax for r in J.state_totals(spark, f"{work}/states").collect()}
    expected = {r.state: r.sum_tax for r in EN.states_paid_most_tax(spark, folder).collect()}
    assert got == expected


def test_hourly_volume_stream(spark, landed):
    folder, lines, work = landed
    D.run(J.hourly_volume_stream(spark, f"{work}/landing", lines.schema, f"{work}/hours", f"{work}/ck3", 2))
    got = {r.window_start: (r.n_lines, r.n_deliveries) for r in J.hourly_volume(spark, f"{work}/hours").collect()}
    hour = F.date_trunc("hour", F.col("loaded_at").cast("timestamp")).cast("timestamp_ntz")
    expected = {r.h: (r.n, r.d) for r in lines.groupBy(hour.alias("h")).agg(
        F.count("*").alias("n"), F.count_distinct("file_name", "loaded_at").alias("d")).collect()}
    assert got == expected


def test_first_seen_streams(spark, landed):
    folder, lines, work = landed
    emit, totals = J.first_seen_streams(spark, f"{work}/landing", lines.schema, f"{work}/first",
                                        f"{work}/payers", f"{work}/ck4", 2)
    D.run(emit)
    D.run(totals)
    clean = LA.clean_landed(spark, folder)
    expected = {r.id: (r.t, r.n) for r in clean.groupBy("id").agg(
        F.min("loaded_at").alias("t"), F.count("*").alias("n")).collect()}
    got = {r.id: (r.first_loaded_at, r.n_lines) for r in J.payer_totals(spark, f"{work}/payers").collect()}
    assert got == expected
    first = J.first_seen_payers(spark, f"{work}/first")
    assert first.count() == first.select("id").distinct().count() == len(expected)


def test_first_arrival_within_a_batch_is_the_earliest_and_stays(spark):
    work = scratch_path(spark, "first-arrival-test")
    # Made-up payer lines: both payers occur many times, in the second delivery with earlier arrivals too.
    def deliver(name, payers, day):
        rows = spark.range(400).select(
            F.lit("year=2001/0.csv").alias("file_name"), F.col("id").alias("line_no"),
            F.expr(f"timestamp_ntz'2020-01-{day:02d} 12:00:00' - make_dt_interval(0, 0, cast(id as int))").alias("loaded_at"),
            F.concat(F.element_at(F.array(*map(F.lit, payers)), (F.col("id") % len(payers) + 1).cast("int")),
                     F.lit(",Ann,75001,10,2001,3")).alias("value"))
        rows.repartition(5).write.parquet(f"{work}/landing/{name}")
        return rows

    def run_once():
        for query in J.first_seen_streams(spark, f"{work}/landing/*/*.parquet", schema, f"{work}/first", f"{work}/totals",
                                          f"{work}/ck", 100):
            D.run(query)
        return {r.id: str(r.first_seen_at) for r in J.first_seen_payers(spark, f"{work}/first").collect()}

    schema = deliver("a", ["p0", "p1"], 20).schema
    seen = {"p0": "2020-01-20 05:22:00", "p1": "2020-01-20 05:21:00"}
    assert run_once() == seen
    deliver("b", ["p1", "p2"], 10)
    assert run_once() == seen | {"p2": "2020-01-10 05:21:00"}
    assert J.first_seen_payers(spark, f"{work}/first").count() == 3


def test_running_stream_keeps_the_directory_it_started_with(spark):
    folder = os.path.join(data_root(), "sf0.001")
    lines = read_table(spark, folder, "tax_lines")
    work = scratch_path(spark, "fixed-directory")
    zips = read_table(spark, folder, "zip_lines")
    zips.write.parquet(f"{work}/zips")
    lines.limit(0).write.parquet(f"{work}/landing/a")
    query = J.enrichment_stream(spark, f"{work}/landing/*/*.parquet", lines.schema, spark.read.parquet(f"{work}/zips"),
                                f"{work}/out", f"{work}/ck", available_now=False)
    try:
        query.processAllAvailable()
        zips.limit(0).write.mode("overwrite").parquet(f"{work}/zips")
        land(lines, f"{work}/landing/b", 2)
        query.processAllAvailable()
    finally:
        query.stop()
    assert J.enriched_table(spark, f"{work}/out").count() == EN.clean_and_enrich(spark, folder).count() > 0


def test_late_files_stream_equals_batch(spark, landed):
    folder, lines, work = landed
    D.run(J.delivery_counts_stream(spark, f"{work}/landing", lines.schema, f"{work}/deliveries", f"{work}/ck5", 2))
    got = sorted(map(tuple, J.late_files(spark, f"{work}/deliveries").collect()))
    assert got == sorted(map(tuple, LA.late_arriving_files(spark, folder).collect()))
    assert got, "the landed tables hold late deliveries"


def test_restart_resumes_without_loss_or_double_count(spark):
    folder = os.path.join(data_root(), "sf0.001")
    lines = read_table(spark, folder, "tax_lines")
    cut = lines.agg(F.percentile_approx(F.unix_micros(F.col("loaded_at").cast("timestamp")), 0.5)).first()[0]
    early = lines.where(F.unix_micros(F.col("loaded_at").cast("timestamp")) <= cut)
    late = lines.where(F.unix_micros(F.col("loaded_at").cast("timestamp")) > cut)
    work = scratch_path(spark, "restart-test")
    landing, out, ckpt = f"{work}/landing", f"{work}/out", f"{work}/ckpt"
    zip_lines = read_table(spark, folder, "zip_lines")

    def run_once():
        D.run(J.enrichment_stream(spark, f"{landing}/*/*.parquet", lines.schema, zip_lines, out, ckpt, 2))

    land(early, f"{landing}/part-a", 3)
    run_once()
    first = spark.read.parquet(out).count()
    assert 0 < first < EN.clean_and_enrich(spark, folder).count()
    run_once()  # nothing new has landed: nothing changes
    assert spark.read.parquet(out).count() == first
    land(late, f"{landing}/part-b", 3)
    run_once()
    got = spark.read.parquet(out).select("state", "city", "tax", "year", "zip", "households")
    expected = EN.clean_and_enrich(spark, folder)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_running_stream_picks_up_new_deliveries(spark):
    folder = os.path.join(data_root(), "sf0.001")
    lines = read_table(spark, folder, "tax_lines")
    years = sorted(r.y for r in lines.select(F.regexp_extract("file_name", r"year=(\d+)", 1).alias("y"))
                   .distinct().collect())
    first_year = lines.where(F.col("file_name").contains(f"year={years[0]}/"))
    rest = lines.where(~F.col("file_name").contains(f"year={years[0]}/"))
    work = scratch_path(spark, "running-stream")
    zips = read_table(spark, folder, "zip_lines")
    land(first_year, f"{work}/landing/a", 2)
    query = J.state_totals_stream(spark, f"{work}/landing/*/*.parquet", lines.schema, zips, f"{work}/changes",
                                  f"{work}/ck", files_per_batch=1, available_now=False)
    try:
        query.processAllAvailable()
        partial = {r.state: r.n_rows for r in J.state_totals(spark, f"{work}/changes").collect()}
        land(rest, f"{work}/landing/b", 3)
        query.processAllAvailable()
    finally:
        query.stop()
    final = {r.state: (r.sum_tax, r.n_rows) for r in J.state_totals(spark, f"{work}/changes").collect()}
    expected = {r.state: r.sum_tax for r in EN.states_paid_most_tax(spark, folder).collect()}
    assert {s: v[0] for s, v in final.items()} == expected
    assert sum(partial.values()) < sum(v[1] for v in final.values())


def test_empty_landing_gives_empty_tables(spark):
    folder = os.path.join(data_root(), "sf0.001")
    lines = read_table(spark, folder, "tax_lines")
    work = scratch_path(spark, "empty-stream")
    lines.limit(0).write.parquet(f"{work}/landing")
    zips = read_table(spark, folder, "zip_lines")
    D.run(J.enrichment_stream(spark, f"{work}/landing", lines.schema, zips, f"{work}/out", f"{work}/ck1"))
    assert J.enriched_table(spark, f"{work}/out").count() == 0
    D.run(J.state_totals_stream(spark, f"{work}/landing", lines.schema, zips, f"{work}/changes", f"{work}/ck2"))
    assert J.state_totals(spark, f"{work}/changes").count() == 0
