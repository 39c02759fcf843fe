"""Folders of text files: lines with their exact place in a file, and files that get the names asked for.

Spark names its part files itself. Files with names of their own are first written to a staging
folder beside the output, where Spark's committer keeps one copy of each however often a task was
tried, and then moved into place one by one. An empty `_SUCCESS` file comes last, so a folder
without it is incomplete.
"""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxflow.operators.lookups import measured_join


def file_splits(spark: SparkSession, path: str) -> DataFrame:
    """Lines of text files with their file and split: file_name, block_start, scan_id, value.

    scan_id rises along the lines of a split. Only a line feed ends a line.
    """
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    return spark.read.text(path, lineSep="\n").select(
        name.alias("file_name"), F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("scan_id"), "value")


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of a folder's text files with its file's name and its place in it, from 0.

    A first pass counts the lines of each split (the scans cut files alike, so ids agree); the
    lines themselves aren't shuffled or sorted.
    """
    lines = file_splits(spark, path)
    split = ["file_name", "block_start"]
    earlier = Window.partitionBy("file_name").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    starts = lines.groupBy(*split).agg(F.min("scan_id").alias("first_id"), F.count("*").alias("n")) \
        .select(*split, (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first_id")).alias("shift"))
    return measured_join(lines, starts, split).select(
        "file_name", (F.col("scan_id") + F.col("shift")).cast("bigint").alias("line_no"), "value")


def _folder(spark: SparkSession, path: str):
    """Hadoop's file system of a path, and the path in its form."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def staging_path(spark: SparkSession, out_path: str, replace: bool) -> str:
    """A new folder beside `out_path`; fails if that exists and isn't to be replaced."""
    files, out = _folder(spark, out_path)
    if not replace and files.exists(out):
        raise FileExistsError(f"{out_path} exists; pass replace=True to replace it")
    return f"{out_path.rstrip('/')}-staging-{uuid.uuid4().hex}"


def part_files(spark: SparkSession, path: str) -> list[str]:
    """Paths of the files Spark wrote to a folder and its partition folders, in name order."""
    files, folder = _folder(spark, path)
    found, listed = [], files.listFiles(folder, True)
    while listed.hasNext():
        file = listed.next().getPath()
        if file.getName().startswith("part-"):
            found.append(file.toString())
    return sorted(found)


def publish(spark: SparkSession, staged: str, names: dict[str, str], out_path: str, replace: bool) -> None:
    """Move staged files (path: new name) to `out_path`, then remove the staging folder.

    With `replace`, Spark's overwrite mode first empties the output folder.
    """
    files, out = _folder(spark, out_path)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    if replace and files.exists(out):
        spark.createDataFrame([], "value string").write.mode("overwrite").text(out_path)
        for written in files.listStatus(out):  # Only what that write left.
            files.delete(written.getPath(), True)
    elif not files.mkdirs(out):
        raise OSError(f"cannot make {out_path}")
    for source, name in names.items():
        if not files.rename(path(source), path(out, name)):
            raise OSError(f"cannot move {source} to {out_path}/{name}")
    files.create(path(out, "_SUCCESS")).close()
    files.delete(path(staged), True)


def write_named_files(lines: DataFrame, out_path: str, replace: bool = False) -> None:
    """Write each line (file_name, line_no, value) to the file it names, in the order of line_no.

    A file is written by one task. Line numbers needn't be without gaps.
    """
    spark = lines.sparkSession
    staged = staging_path(spark, out_path, replace)
    (lines.select("file_name", "line_no", "value").repartition("file_name").sortWithinPartitions("file_name", "line_no")
     .select("file_name", "value").write.option("maxRecordsPerFile", 0).partitionBy("file_name").text(staged))
    names = {p: unquote(p.rsplit("/", 2)[1].removeprefix("file_name=")) for p in part_files(spark, staged)}
    publish(spark, staged, names, out_path, replace)


def write_ordered_files(lines: DataFrame, order: list, staged: str) -> dict[str, str]:
    """Write the `value` of globally ordered rows to `staged`: a name for each file, in the order of the rows."""
    lines.orderBy(*order).select("value").write.text(staged)
    written = part_files(lines.sparkSession, staged)
    return {p: f"merged-{i:0{max(3, len(str(len(written))))}}.csv" for i, p in enumerate(written)}
