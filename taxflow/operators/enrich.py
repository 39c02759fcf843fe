"""ZIP enrichment: guard the directory, then look up city and state by exact ZIP text.

The directory is a small, fixed-size table. It is checked once (repeated ZIPs or lines with
fewer than three fields stop the job) and measured in the same step; when its row count is
within `BROADCAST_ROW_LIMIT` it is broadcast, so the fact lines are never shuffled. A larger
directory is joined with a salt, so a hot ZIP's lines are spread over many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxflow.functions import bucket_of
from taxflow.operators.clean import clean_lines
from taxflow.operators.lookups import lookup_join
from taxflow.session import BROADCAST_ROW_LIMIT
from taxflow.sources.lines import ENRICHED_FIELDS, zip_dim


class DirectoryError(ValueError):
    """The ZIP directory holds a repeated ZIP or a line with fewer than three fields."""


def duplicate_keys(dim: DataFrame, key: str = "zip") -> DataFrame:
    """Keys that occur on more than one directory row: (key, n)."""
    return dim.groupBy(key).agg(F.count("*").alias("n")).where("n > 1")


def directory_problems(zip_lines: DataFrame) -> DataFrame:
    """Directory problems that must stop enrichment: (zip, problem, n_lines).

    'repeated' for a zip text on more than one line (identical lines count), 'short' for the
    zip text of lines with fewer than three fields. An empty result means enrichment may run.
    """
    per_zip = zip_dim(zip_lines).groupBy("zip").agg(
        F.count("*").alias("n_all"), F.count_if(F.col("n_fields") < 3).alias("n_short"))
    problems = F.array(
        F.when(F.col("n_all") > 1, F.struct(F.lit("repeated").alias("problem"),
                                             F.col("n_all").alias("n_lines"))),
        F.when(F.col("n_short") > 0, F.struct(F.lit("short").alias("problem"),
                                               F.col("n_short").alias("n_lines"))))
    return (per_zip.where("n_all > 1 OR n_short > 0")
            .select("zip", F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("p"))
            .select("zip", "p.problem", F.col("p.n_lines").cast("bigint").alias("n_lines")))


@dataclass(frozen=True)
class Directory:
    """A checked directory: its entries and whether its measured size allows a broadcast."""

    entries: DataFrame
    n_rows: int

    @property
    def broadcastable(self) -> bool:
        return self.n_rows <= BROADCAST_ROW_LIMIT


def checked_directory(zip_lines: DataFrame, buckets: int | None = None) -> Directory:
    """Check the directory eagerly and return its (zip, city, state) entries.

    Raises `DirectoryError` before anything is written when a ZIP repeats or a line is short.
    With `buckets`, each entry also carries the sort job's bucket of its state, so the string
    hash runs once per directory entry rather than once per fact row.
    """
    entries = zip_dim(zip_lines)
    # One pass over the directory both measures it and finds repeated ZIPs and short lines.
    per_zip = entries.groupBy("zip").agg(
        F.count("*").alias("n_all"), F.count_if(F.col("n_fields") < 3).alias("n_short"))
    bad = F.col("n_all") > 1
    short = F.col("n_short") > 0
    summary = per_zip.agg(
        F.coalesce(F.sum("n_all"), F.lit(0)).alias("n_rows"),
        F.count_if(bad | short).alias("n_bad"),
    ).first()
    if summary["n_bad"]:
        examples = per_zip.where(bad | short).orderBy("zip").limit(20).collect()
        shown = ", ".join(f"{r['zip']!r} on {r['n_all']} lines, {r['n_short']} short" for r in examples)
        raise DirectoryError(f"ZIP directory cannot be used: {summary['n_bad']} bad ZIPs, first {shown}")
    entries = entries.select("zip", "city", "state")
    n_rows = int(summary["n_rows"])
    if buckets is not None:
        entries = entries.withColumn("bucket", bucket_of("state", buckets))
    return Directory(entries, n_rows)


def join_zip_dim(raw: DataFrame, directory: Directory, how: str = "inner") -> DataFrame:
    """Join clean lines to the directory on the exact ZIP text (no trimming, zeros matter)."""
    return lookup_join(raw, directory.entries, "zip", how, directory.broadcastable)


def project_enriched(joined: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Replace id and name with state and city; other fields pass as untouched text."""
    extra = [c for c in ("bucket",) if c in joined.columns]
    return joined.select(*keep, *ENRICHED_FIELDS, *extra)


def clean_and_enrich(lines: DataFrame, directory: Directory,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Clean landed lines, join the directory and project to the Enriched layout.

    One plan: scan, filter, broadcast hash join, project. `keep` carries origin columns such as
    file_name, line_no and loaded_at through.
    """
    raw = clean_lines(lines, keep=keep)
    return project_enriched(join_zip_dim(raw, directory), keep=keep)
