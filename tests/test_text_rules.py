"""Text rules against plain-Python statements of the same rules, on random made-up lines."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from taxflow.functions import csv_fields, csv_field, is_blank, parse_int, split_fields, strip_controls
from taxflow.operators.clean import clean_lines

ALPHABET = ["a", "b", "7", "0", ",", ",", ",", " ", "\t", "\r", "\xa0", '"', "é", "-", "+"]


def py_split(line):
    return line.rstrip(",").split(",")


def py_clean(line):
    if not line:
        return None
    fields = py_split(line)
    if len(fields) != 6 or any(all(ord(ch) <= 0x20 for ch in f) for f in fields):
        return None
    return tuple(fields)


def py_int(text):
    if text is None:
        return None
    body = text[1:] if text[:1] in "+-" else text
    if not body or not all("0" <= ch <= "9" for ch in body):
        return None
    value = int(text)
    return value if -(1 << 31) <= value < (1 << 31) else None


def random_lines(n, seed):
    rng = random.Random(seed)
    lines = []
    for _ in range(n):
        if rng.random() < 0.5:
            fields = ["".join(rng.choice(ALPHABET[:4] + [" ", "\t", "\xa0"]) for _ in range(rng.randint(0, 3)))
                      for _ in range(rng.choice([5, 6, 6, 6, 7]))]
            lines.append(",".join(fields) + rng.choice(["", "", ",", ",,", "\r"]))
        else:
            lines.append("".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 14))))
    return lines


def test_cleaning_matches_the_rules(spark):
    lines = random_lines(3000, seed=1)
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_no long, value string")
    got = {r.line_no: (r.id, r.name, r.tax, r.year, r.zip, r.households)
           for r in clean_lines(df, keep=("line_no",)).collect()}
    expected = {i: py_clean(v) for i, v in enumerate(lines) if py_clean(v) is not None}
    assert got == expected
    assert len(expected) > 50


def test_cleaning_is_idempotent(spark):
    lines = random_lines(2000, seed=2)
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_no long, value string")
    once = clean_lines(df, keep=("line_no",))
    again = clean_lines(once.select("line_no", F.concat_ws(",", "id", "name", "tax", "year", "zip", "households")
                                    .alias("value")), keep=("line_no",))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, once.collect()))


def test_parse_int_and_blank_and_strip(spark):
    texts = ["0", "+77", "-300", " 512", "12.50", "abc", "4294967296", "2147483647", "-2147483648",
             "2147483648", "", "+", "-", "007", "5\r", None, "\t", "\xa0", "  x \t"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", parse_int("t").alias("i"), is_blank("t").alias("b"), strip_controls("t").alias("s")).collect()
    for r in rows:
        assert r.i == py_int(r.t)
        if r.t is not None:
            assert r.b == all(ord(ch) <= 0x20 for ch in r.t)
            assert r.s == r.t.strip("".join(chr(c) for c in range(0x21)))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(st.text(alphabet='ab, "', max_size=5), min_size=1, max_size=7), min_size=1, max_size=20))
def test_csv_fields_round_trip(spark, records):
    def quote(f):
        return '"' + f.replace('"', '""') + '"' if ("," in f or '"' in f) else f
    lines = [",".join(quote(f) for f in rec) for rec in records]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i long, value string")
    width = max(len(r) for r in records)
    got = df.select("i", *[csv_field(csv_fields("value"), k).alias(f"f{k}") for k in range(width)]).collect()
    for r in got:
        rec = records[r.i]
        assert [r[f"f{k}"] for k in range(len(rec))] == rec
        assert all(r[f"f{k}"] is None for k in range(len(rec), width))


def test_split_fields_drops_only_trailing_commas(spark):
    lines = ["a,,b,,", ",a", "a,b,\r", ",,,", ""]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = [r.f for r in df.select(split_fields("value").alias("f")).collect()]
    assert got == [py_split(v) for v in lines]


def test_case_insensitive_grouping_keeps_spaces(spark):
    from taxflow.functions import case_insensitive, ignore_case

    df = spark.createDataFrame([("Texas",), ("TEXAS",), ("texas",), ("Texas ",), ("Ohio",)], "state string")
    groups = df.groupBy(case_insensitive("state").alias("s")).count().collect()
    assert sorted(r["count"] for r in groups) == [1, 1, 3]
    labels = {r.k for r in df.select(ignore_case("state").alias("k")).collect()}
    assert labels == {"texas", "texas ", "ohio"}


def test_format_zip_and_signed_string_hash(spark):
    from taxflow.functions import format_zip, java_string_hash

    df = spark.createDataFrame([(501, "Pennsylvania"), (123456, "a"), (None, "")], "z int, s string")
    rows = df.select(format_zip("z").alias("f"), java_string_hash("s").alias("h"), "s").collect()
    assert [r.f for r in rows] == ["00501", "123456", None]

    def jvm(s):
        h = 0
        for ch in s:
            h = (31 * h + ord(ch)) & 0xFFFFFFFF
        return h - (1 << 32) if h >= (1 << 31) else h
    assert [r.h for r in rows] == [jvm(r.s) for r in rows]


def test_in_path_year_matches_path_year(spark):
    from taxflow.functions import in_path_year, path_year

    # Made-up landing paths, some odd: leading zeros, no year, a second year-like part.
    paths = ["landing/year=2001/b-shard-000.csv", "landing/year=02001/x.csv", "landing/x.csv",
             "landing/year=2002/year=2001.csv", "landing/year=20011/x.csv", "year=2001"]
    df = spark.createDataFrame([(p,) for p in paths], "file_name string")
    rows = df.select("file_name", in_path_year("file_name", 2001).alias("a"),
                     (path_year("file_name") == 2001).alias("b")).collect()
    for r in rows:
        assert bool(r.a) == bool(r.b), r.file_name
