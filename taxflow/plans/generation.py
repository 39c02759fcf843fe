"""Generation jobs: base years, blanks, exact samples, carried and derived years, panels.

The pools (`zip_pool`, `name_pool`) are small fixed tables. The number of generated rows
defaults to the number of landed 2001 lines, so generated volume follows the landed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxflow.functions import field, in_path_year, split_all_fields
from taxflow.operators import generate as G
from taxflow.operators.clean import clean_lines
from taxflow.operators.landing import latest_delivery_lines
from taxflow.operators.lookups import with_group_sizes
from taxflow.operators.positions import with_position_in_small_groups
from taxflow.plans.enrichment import landed_lines
from taxflow.session import require_disjoint
from taxflow.sources import RAW_FIELDS, read_table, value_pool, write_year_shards

DEFAULT_SEED = 42
SEED_YEAR = 2001


def pools(spark: SparkSession, folder: str) -> tuple[G.Pool, G.Pool]:
    """The (names, zips) draw pools of a data folder, measured."""
    names = G.Pool.of(value_pool(read_table(spark, folder, "name_pool")))
    zips = G.Pool.of(value_pool(read_table(spark, folder, "zip_pool")))
    return names, zips


def landed_year_size(spark: SparkSession, folder: str, year: int = SEED_YEAR) -> int:
    """Number of landed lines whose path year is `year`: the default size of a generated year."""
    lines = landed_lines(spark, folder)
    return lines.where(in_path_year("file_name", year)).count()


def generate_base_year(spark: SparkSession, folder: str, n: int | None = None, year: int = SEED_YEAR,
                       percent: int = 20, seed: int = DEFAULT_SEED) -> DataFrame:
    """`n` payer lines for one year, a fifth of each 1,000-row batch with one empty field."""
    names, zips = pools(spark, folder)
    n = landed_year_size(spark, folder) if n is None else n
    rows = G.generate_records(spark, n, year, names, zips, percent, seed)
    return rows.select("row_no", *RAW_FIELDS, "value")


def inject_blanks(spark: SparkSession, folder: str, percent: int = 20, seed: int = DEFAULT_SEED) -> DataFrame:
    """Clean landed lines with exactly a share of each 1,000-line batch of a delivery blanked.

    Lines are numbered within their delivery by line position (copies of a line each get a
    number); batches are runs of 1,000 numbers. A touched line differs from its original only in
    the blanked field; trailing commas are kept.
    """
    lines = landed_lines(spark, folder)
    clean = clean_lines(lines, keep=("file_name", "loaded_at", "line_no", "value"))
    copies = G.expand_copies(clean, ["file_name", "loaded_at", "line_no"], ["value", *RAW_FIELDS])
    delivery = ["file_name", "loaded_at"]
    numbered = with_position_in_small_groups(copies, delivery, ["line_no", "_copy"], pos="_pos",
                                             label="inject-blanks")
    numbered = with_group_sizes(numbered, delivery, "_m").withColumn("_i", F.col("_pos") - 1)
    blanked = G.blank_one_field(numbered.withColumnRenamed("value", "_original"), delivery, "_i", "_m",
                                [*delivery, "_i"], percent, seed, purpose="inject")
    suffix = F.regexp_extract("_original", r",*\z", 0)
    value = F.when(F.col("blank_field").isNull(), F.col("_original")) \
        .otherwise(F.concat(G.join_fields(RAW_FIELDS, ","), suffix))
    return blanked.select("file_name", "loaded_at", "line_no", "blank_field", value.alias("value"))


def drop_exact_sample(spark: SparkSession, folder: str, percent: int = 20, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every delivery minus exactly floor(m * percent / 100) of its m rows, chosen uniformly."""
    lines = landed_lines(spark, folder)
    return G.drop_exact_sample(lines, ["file_name", "loaded_at"], ["file_name", "loaded_at", "line_no"],
                               percent, seed)


def seed_lines(spark: SparkSession, folder: str, year: int = SEED_YEAR) -> DataFrame:
    """Landed files of one path year as a seed: each file's latest delivery, each line once,
    split keeping trailing empty fields; only lines of exactly six fields."""
    lines = landed_lines(spark, folder).where(in_path_year("file_name", year))
    latest = latest_delivery_lines(lines)
    fields = split_all_fields("value")
    return latest.where(F.size(fields) == len(RAW_FIELDS)).select(
        "file_name", "line_no", *[field(fields, i).alias(n) for i, n in enumerate(RAW_FIELDS)])


def carry_forward(spark: SparkSession, folder: str, year: int = 2002, seed: int = DEFAULT_SEED) -> DataFrame:
    """Seed payers carried into `year`: same id, name and ZIP; fresh tax and households."""
    carried = G.carry_forward(seed_lines(spark, folder), ["file_name", "line_no"], year, seed)
    return carried.select("file_name", "line_no", *RAW_FIELDS)


def generated_base(spark: SparkSession, folder: str, n: int | None, base_year: int, percent: int,
                   seed: int, names: G.Pool, zips: G.Pool) -> DataFrame:
    """A generated base year cut into shards (10, or 100 from 10,000 rows; sizes differ by at
    most one), with `row_no` numbering rows within their shard."""
    n = landed_year_size(spark, folder) if n is None else n
    shards = 100 if n >= 10_000 else 10
    rows = G.generate_records(spark, n, base_year, names, zips, percent, seed)
    return rows.select((F.col("row_no") % shards).cast("int").alias("shard"),
                       (F.col("row_no") / shards).cast("bigint").alias("row_no"), *RAW_FIELDS)


def panel(spark: SparkSession, folder: str, n: int | None = None, num_years: int = 3,
          base_year: int = SEED_YEAR, percent: int = 20, seed: int = DEFAULT_SEED) -> DataFrame:
    """A multi-year panel: the base year, then each further year derived from the base."""
    names, zips = pools(spark, folder)
    base = G.materialize(generated_base(spark, folder, n, base_year, percent, seed, names, zips), "panel-base")
    rows = base.select(F.lit(base_year).alias("_year"), "shard", "row_no", *RAW_FIELDS)
    later = list(range(base_year + 1, base_year + num_years))
    if later:
        derived = G.derive_years(base, ["shard"], "row_no", later, names, zips, percent, seed)
        rows = G.union_records(rows, derived.select("_year", "shard", "row_no", *RAW_FIELDS))
    return G.with_line(rows).select(F.col("_year").alias("year"), "shard", "row_no", "id", "name", "tax",
                                    "zip", "households", "value")


def generate_payer_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Three years of payer lines (2001-2003) sized like the landed 2001 year."""
    return panel(spark, folder)


def generate_payer_panel_job(spark: SparkSession, folder: str, out_path: str, n: int | None = None,
                             num_years: int = 3, base_year: int = SEED_YEAR, seed: int = DEFAULT_SEED,
                             replace: bool = False) -> None:
    """Write the panel's lines in one folder per year and shard (`replace` allows an existing
    output folder to be replaced)."""
    require_disjoint(out_path, folder)
    write_year_shards(panel(spark, folder, n, num_years, base_year, seed=seed), out_path, replace)


def extend_panel_from_seed(spark: SparkSession, folder: str, num_years: int = 3, base_year: int = 2002,
                           percent: int = 20, seed: int = DEFAULT_SEED) -> DataFrame:
    """Derived years from the landed 2001 files as seed; each seed file is one shard."""
    names, zips = pools(spark, folder)
    base = G.materialize(seed_lines(spark, folder).withColumnRenamed("file_name", "shard"), "panel-seed")
    years = list(range(base_year, base_year + num_years))
    derived = G.derive_years(base, ["shard"], "line_no", years, names, zips, percent, seed)
    return G.with_line(derived).select(F.col("_year").alias("year"), "shard", "id", "name", "tax", "zip",
                                       "households", "value")


def extend_panel_from_seed_job(spark: SparkSession, folder: str, out_path: str, num_years: int = 3,
                               base_year: int = 2002, seed: int = DEFAULT_SEED, replace: bool = False) -> None:
    """Write the years derived from the landed 2001 files in one folder per year and seed file
    (the file's base name), one text file each."""
    require_disjoint(out_path, folder)
    rows = extend_panel_from_seed(spark, folder, num_years, base_year, seed=seed)
    shard = F.regexp_extract("shard", r"([^/]+?)(\.[^./]*)?$", 1)
    write_year_shards(rows.select("year", shard.alias("shard"), "value"), out_path, replace)
