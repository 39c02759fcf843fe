"""Hand-written cases for cleaning, joining, sorting, reports and checks.

All lines and rows below are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from taxflow.functions import bucket_of, join_fields, parse_int
from taxflow.operators import enrich as E
from taxflow.operators import measures as M
from taxflow.operators import quality as Q
from taxflow.operators import reports as R
from taxflow.operators import sorting as S
from taxflow.operators.clean import clean_lines
from taxflow.sources import parse_enriched


def lines_df(spark, values):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "line_no long, value string")


@pytest.fixture
def one_zip(spark):
    return E.checked_directory(lines_df(spark, ["00501,Alder,New York"]))


CLEANING = [
    ("a,n,5,2001,00501,7", True, True),
    ("a,n,5,2001,00501,7,,", True, True),
    ("a,n,5,2001,00501,7, ", False, False),
    ("a,n,5,2001,00501,", False, False),
    (",n,5,2001,00501,7", False, False),
    ("a,\t,5,2001,00501,7", False, False),
    ("a,\xa0,5,2001,00501,7", True, True),
    ('a,"x,y",5,2001,00501,7', False, False),
    ('a,"",5,2001,00501,7', True, True),
    ("", False, False),
    (",,,,,", False, False),
    ("a,n,5,2001,00501,7b,m,6,2001,00501,8", False, False),
    ("a,n,abc,2001,00501,7", True, True),
    ("a,n,5,2001,501,7", True, False),
    ("a,n,5,2001, 00501,7", True, False),
    ("a,n,5,2001,99999,7", True, False),
    ("a,n,5,2001,00501,7\r", True, True),
]


@pytest.mark.parametrize("line,cleans,joins", CLEANING)
def test_cleaning_and_join(spark, one_zip, line, cleans, joins):
    df = lines_df(spark, [line])
    assert (clean_lines(df, keep=()).count() == 1) == cleans
    enriched = E.clean_and_enrich(df, one_zip).collect()
    assert (len(enriched) == 1) == joins
    if joins:
        row = enriched[0]
        assert (row.state, row.city, row.zip) == ("New York", "Alder", "00501")


def test_enriched_line_layout(spark, one_zip):
    row = E.clean_and_enrich(lines_df(spark, ["a,n,5,2001,00501,7,,"]), one_zip) \
        .select(join_fields(["state", "city", "tax", "year", "zip", "households"]).alias("v")).first()
    assert row.v == "New York,Alder,5,2001,00501,7"


@pytest.mark.parametrize("dim", [
    ["00501,Alder,New York", "00501,Alder,New York"],
    ["00501,Alder"],
    ["00501,Alder,"],
])
def test_bad_directory_stops_enrichment(spark, dim):
    with pytest.raises(E.DirectoryError):
        E.checked_directory(lines_df(spark, dim))


def test_directory_fields(spark):
    d = E.checked_directory(lines_df(spark, ["00501,,New York,Kings County,5,1.0", "zip,city,state"]))
    rows = {r.zip: (r.city, r.state) for r in d.entries.collect()}
    assert rows == {"00501": ("", "New York"), "zip": ("city", "state")}


def test_secondary_sort_orders_numerically_and_keeps_duplicates(spark):
    df = spark.createDataFrame([("Texas", t) for t in (900, 10000, 900, 95)], "state string, tax int")
    df = df.withColumn("bucket", bucket_of("state"))
    desc = [r.tax for r in S.secondary_sort_desc(df).orderBy("pos").collect()]
    asc = [r.tax for r in S.secondary_sort_asc(df).orderBy("pos").collect()]
    assert desc == [10000, 900, 900, 95]
    assert asc == list(reversed(desc))


def test_sorted_line_layout(spark):
    df = spark.createDataFrame([("Texas", "Houston", 900, "2001", "77002", "1500")],
                               "state string, city string, tax int, year string, zip string, households string")
    line = df.select(join_fields(["state", "tax", "city", "year", "households", "zip"], "\t").alias("v")).first().v
    assert line == "Texas\t900\tHouston\t2001\t1500\t77002"


def test_buckets_follow_the_jvm_string_hash(spark):
    df = spark.createDataFrame([(s,) for s in ["Pennsylvania", "Florida", "New York", "California", "Texas", "Ohio"]],
                               "state string")
    got = {r.state: r.b for r in df.select("state", bucket_of("state").alias("b")).collect()}
    assert got == {"Pennsylvania": 6, "Florida": 45, "New York": 75, "California": 96, "Texas": 97, "Ohio": 99}

    def jvm_hash(s):
        units = s.encode("utf-16-be")
        h = 0
        for i in range(0, len(units), 2):
            h = (31 * h + int.from_bytes(units[i:i + 2], "big")) % (1 << 32)
        return (h % (1 << 31)) % 100

    odd = ["", "é", "Ñandú", "TEXAS ", "a" * 300, "日本"]
    df = spark.createDataFrame([(s,) for s in odd], "state string")
    for r in df.select("state", bucket_of("state").alias("b")).collect():
        assert r.b == jvm_hash(r.state)


REPORT_ROWS = [
    "Texas,Houston,600,2001,77002,2000",
    "Texas,Houston,500,2002,77002,3000",
    "Texas,Houston,700,2001,77003,1500",
    "Texas,Dallas,900,2001,75201,4000",
    "Pennsylvania,Houston,200,2001,15342,2500",
]


@pytest.fixture
def report_rows(spark):
    lines = spark.createDataFrame([("m", i, v) for i, v in enumerate(REPORT_ROWS)],
                                  "file_name string, line_no long, value string")
    return parse_enriched(lines)


def test_reports_on_hand_rows(report_rows):
    df = report_rows
    assert [(r.state, r.sum_tax) for r in R.state_tax_ranking(df).orderBy("pos").collect()] == [
        ("Texas", 2700), ("Pennsylvania", 200)]
    national = {(r.city, r.measure): (r.value, r.pos) for r in R.national_city_totals(df, None, None).collect()}
    assert national == {("Houston", "sum_tax"): (2000, 1), ("Houston", "sum_households"): (9000, 1),
                        ("Dallas", "sum_tax"): (900, 2), ("Dallas", "sum_households"): (4000, 2)}
    assert [r.city for r in R.state_city_tax(df, "Texas", 900, 1799).collect()] == ["Dallas"]
    peaks = [(r.city, r.max_tax, r.max_households) for r in R.state_city_peaks(df, "Texas", None, None).orderBy("pos").collect()]
    assert peaks == [("Dallas", 900, 4000), ("Houston", 700, 3000)]
    assert [r.city for r in R.state_city_totals(df, "Texas", None, None).orderBy("pos").collect()] == ["Houston", "Dallas"]
    assert [r.city for r in R.state_city_totals_by_peak(df, "Texas", None, None).orderBy("pos").collect()] == [
        "Dallas", "Houston"]
    top = {(r.zip, r.measure): r.value for r in R.city_top_zips(df, "Texas", "Houston", R.HOUSTON_ZIPS, 1).collect()}
    assert top == {("77002", "sum_tax"): 1100, ("77002", "sum_households"): 5000}
    assert R.city_top_zips(df, "Texas", "Houston", ["75201", "77003"], 1).count() == 0
    zips = [(r.zip, r.measure) for r in R.city_zip_totals(df, "Houston").orderBy("pos").collect()]
    assert [z for z, _ in zips] == ["15342", "15342", "77002", "77002", "77003", "77003"]


def test_declared_measures_on_hand_rows(report_rows):
    p95 = {r.state: round(r.p95_tax, 4) for r in M.percentile_by(report_rows, "state").collect()}
    assert p95 == {"Texas": 870.0, "Pennsylvania": 200.0}
    totals = {(r.state, r.is_total): r.sum_households for r in M.sums_with_max_total(report_rows, "state").collect()}
    assert totals == {("Texas", False): 10500, ("Pennsylvania", False): 2500, (None, True): 10500}


def test_size_check_boundary(spark):
    def verdict(n):
        return Q.size_check(spark.createDataFrame([(n,)], "bytes long")).first()
    assert verdict(10_200_547_328).passed is True
    assert verdict(10_200_547_327).passed is False
    empty = Q.size_check(spark.createDataFrame([], "bytes long")).first()
    assert (empty.passed, empty.observed) == (False, 0)


def test_sorted_check(spark):
    def observed(rows):
        df = spark.createDataFrame(rows, "file_name string, line_no long, state string")
        r = Q.check_sorted_rows(df).first()
        return r.passed, r.observed
    assert observed([("f", 0, "A"), ("f", 1, "A"), ("f", 2, "B")]) == (True, 0)
    assert observed([]) == (True, 0)
    assert observed([("f", 0, "B"), ("f", 1, "A")]) == (False, 1)
    # Files are checked on their own: [A, C] then [B, D] has no inversion inside a file.
    assert observed([("f1", 0, "A"), ("f1", 1, "C"), ("f2", 0, "B"), ("f2", 1, "D")]) == (True, 0)


def test_sorted_check_across_block_edges(spark):
    rows = [("f", i, "B" if i < 5 else "A") for i in range(10)]
    df = spark.createDataFrame(rows, "file_name string, line_no long, state string")
    pairs = Q.adjacent_pairs(df, block=5)
    assert pairs.count() == 9
    inversions = pairs.where(F.col("state") < F.col("prev_value"))
    assert [(r.line_no, r.prev_value, r.state) for r in inversions.collect()] == [(5, "B", "A")]


def test_range_check(spark):
    def verdict(values):
        df = spark.createDataFrame([(v,) for v in values], "h string").select(parse_int("h").alias("households"))
        r = Q.check_range(df).first()
        return r.passed, r.observed
    assert verdict(["1", "24999"]) == (True, 0)
    for bad in ["0", "25000", "-1", None, "abc"]:
        assert verdict(["1", bad]) == (False, 1)
    assert verdict([]) == (None, 0)


def test_salted_join_equals_broadcast_join(spark):
    lines = lines_df(spark, [f"p{i},n,{i},2001,{'00501' if i % 3 else '77036'},7" for i in range(300)]
                     + ["q,n,5,2001,99999,7", "q,n,5,2001,99999,7"])
    dim = lines_df(spark, ["00501,Alder,New York", "77036,Houston,Texas", "zip,city,state"])
    small = E.checked_directory(dim)
    large = E.Directory(small.entries, n_rows=10 ** 9)  # pretend the directory is too big to broadcast
    for how in ("inner", "left", "left_anti"):
        raw = clean_lines(lines, keep=("line_no",))
        a = sorted(map(tuple, E.join_zip_dim(raw, small, how).collect()))
        b = sorted(map(tuple, E.join_zip_dim(raw, large, how).collect()))
        assert a == b
    plan = E.join_zip_dim(clean_lines(lines, keep=("line_no",)), large)._jdf.queryExecution().executedPlan().toString()
    assert "_salt" in plan


def test_reports_and_checks_on_no_rows(spark):
    empty = spark.createDataFrame([], "file_name string, line_no long, value string")
    rows = parse_enriched(empty)
    assert R.state_tax_ranking(rows).count() == 0
    assert R.city_top_zips(rows).count() == 0
    totals = M.sums_with_max_total(rows, "state").collect()
    assert [(r.state, r.sum_households, r.is_total) for r in totals] == [(None, None, True)]
    assert Q.check_range(rows).first().passed is None
    assert Q.check_sorted_rows(rows.select("file_name", "line_no", "state")).first().passed is True
    d = E.checked_directory(lines_df(spark, []))
    assert d.n_rows == 0 and E.clean_and_enrich(lines_df(spark, ["a,n,5,2001,00501,7"]), d).count() == 0
