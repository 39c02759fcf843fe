"""Generation laws: exact counts, exact blanks per batch, carried identities, reproducibility."""

import pytest
from pyspark.sql import functions as F

from taxflow.operators import generate as G
from taxflow.sources import RAW_FIELDS


@pytest.fixture(scope="module")
def pools(spark):
    # Made-up pool entries for the test: a few names (one blank, one repeated) and ZIPs.
    names = spark.createDataFrame([(i, v) for i, v in enumerate(["Ana", "Bo", "", "Ana", "Éla"])], "idx long, value string")
    zips = spark.createDataFrame([(i, v) for i, v in enumerate(["77036", "00501", "77036", "", "9021"])], "idx long, value string")
    return G.Pool.of(names), G.Pool.of(zips)


def blanks(df):
    cond = F.lit(False)
    for c in RAW_FIELDS:
        cond = cond | (F.col(c) == "")
    return df.where(cond).count()


def test_base_year_blanks_are_exact_per_batch(spark, pools):
    names, zips = pools
    rows = G.generate_records(spark, 2_500, 2001, names, zips, 20, seed=7)
    assert rows.count() == 2_500
    assert rows.select("row_no").distinct().count() == 2_500
    per_batch = {r["b"]: r["n"] for r in rows.where("blank_field IS NOT NULL")
                 .groupBy((F.col("row_no") / 1000).cast("int").alias("b")).agg(F.count("*").alias("n")).collect()}
    # Batches of 1000, 1000 and 500 rows lose 200, 200 and 100 fields.
    assert per_batch == {0: 200, 1: 200, 2: 100}
    assert blanks(rows) >= 500  # drawn names and ZIPs may be blank too
    r = rows.where("row_no = 0").first()
    assert r.tax == "" or 100 <= int(r.tax) <= 99_999
    assert len(r.id) in (0, 36)


def test_same_seed_same_rows_under_any_partitioning(spark, pools):
    names, zips = pools
    a = G.generate_records(spark, 1_200, 2001, names, zips, 20, seed=3)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = G.generate_records(spark, 1_200, 2001, names, zips, 20, seed=3)
        assert sorted(a.collect()) == sorted(b.collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_panel_counts_and_carried_identities(spark, pools):
    names, zips = pools
    rows = G.generate_records(spark, 1_000, 2001, names, zips, 20, seed=11)
    base = rows.select((F.col("row_no") % 10).cast("int").alias("shard"),
                       (F.col("row_no") / 10).cast("bigint").alias("row_no"), *RAW_FIELDS)
    base = G.materialize(base, "test-base")
    assert blanks(base) >= 200
    assert rows.where("blank_field IS NOT NULL").count() == 200
    for year in (2002, 2003):
        d = G.derive_year(base, ["shard"], "row_no", year, names, zips, 20, seed=11)
        counts = {r.origin: r["count"] for r in d.groupBy("origin").count().collect()}
        assert counts == {"carried": 800, "new": 200}
        assert d.where("origin = 'new' AND blank_field IS NOT NULL").count() == 40
        per_shard = {r.shard: r["count"] for r in d.groupBy("shard").count().collect()}
        assert set(per_shard.values()) == {100}
        carried = d.where("origin = 'carried'").alias("d").join(base.alias("b"), ["shard", "row_no"])
        assert carried.where("d.id <=> b.id AND d.name <=> b.name AND d.zip <=> b.zip").count() == 800
        assert d.where(f"origin = 'carried' AND year <> '{year}'").count() == 0


def test_drop_exact_sample_keeps_exact_counts(spark):
    # Made-up landed rows for the test: two deliveries, one with a repeated (copied) line.
    rows = [("f1", i, "t1", f"v{i}") for i in range(23)] + [("f1", 3, "t1", "v3")]
    rows += [("f2", i, "t2", f"w{i}") for i in range(7)]
    df = spark.createDataFrame(rows, "file_name string, line_no long, loaded_at string, value string")
    out = G.drop_exact_sample(df, ["file_name", "loaded_at"], ["file_name", "loaded_at", "line_no"], 20, seed=5)
    counts = {r.file_name: r["count"] for r in out.groupBy("file_name").count().collect()}
    assert counts == {"f1": 24 - 4, "f2": 7 - 1}
    from collections import Counter
    assert not Counter(map(tuple, out.collect())) - Counter(map(tuple, df.collect()))
    again = G.drop_exact_sample(df.repartition(5), ["file_name", "loaded_at"],
                                ["file_name", "loaded_at", "line_no"], 20, seed=5)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))


def test_derived_years_in_one_pass_keep_shard_sizes(spark, pools):
    names, zips = pools
    rows = G.generate_records(spark, 1_003, 2001, names, zips, 20, seed=2)
    base = rows.select((F.col("row_no") % 10).cast("int").alias("shard"),
                       (F.col("row_no") / 10).cast("bigint").alias("row_no"), *RAW_FIELDS)
    base = G.materialize(base, "test-years")
    derived = G.derive_years(base, ["shard"], "row_no", [2002, 2003, 2004], names, zips, 20, seed=2)
    sizes = {(r["_year"], r.shard): r["count"] for r in derived.groupBy("_year", "shard").count().collect()}
    base_sizes = {r.shard: r["count"] for r in base.groupBy("shard").count().collect()}
    assert set(base_sizes.values()) == {100, 101}
    for (year, shard), n in sizes.items():
        assert n == base_sizes[shard]
    assert len(sizes) == 30
    keys = derived.select("_year", "shard", "row_no")
    assert keys.distinct().count() == keys.count()
    single = G.derive_year(base, ["shard"], "row_no", 2003, names, zips, 20, seed=2)
    assert sorted(map(tuple, single.collect())) == sorted(
        map(tuple, derived.where("_year = 2003").drop("_year").collect()))
