"""CSV records that cover several lines, because a quoted field may hold line breaks.

Whether a line begins inside a quoted text depends on all lines before it. But a line can only do one
of three things to that state: leave it, turn it round, or set it, and what a run of lines does can be
put together from its parts. So a file is cut into blocks; each block is summed up by what it does,
the few blocks of a file are put in order, and then every line knows how it begins. No task needs a
whole file, and only lines of records that span several are grouped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxflow.functions import quoted_field, quoted_fields
from taxflow.operators.lookups import measured_join
from taxflow.operators.positions import _materialize
from taxflow.operators.quality import ORDER_BLOCK_LINES
from taxflow.sources.enriched import CSV, typed_enriched_columns

# Whole fields, each with its comma, then a field whose quotes are still open at the end.
_ENDS_QUOTED = r'^(?:(?:"(?:[^"]++|"")*+"[^,]*+|(?!")[^,]*+),)*+"(?:[^"]++|"")*+\z'
_BLOCK = ["file_name", "_block"]


def _follow(rows: DataFrame, order: str, within: list[str]) -> DataFrame:
    """From what each row does to the state (`_set` to 0 or 1, or `_turn` it), what all rows up to it do together.

    `_state` is the state after the row, or null if that still depends on the state before the
    first row; `_turns` counts the turns up to the row.
    """
    up_to = Window.partitionBy(*within).orderBy(order)
    turned = rows.withColumn("_turns", F.sum("_turn").over(up_to))
    last = F.last(F.when(F.col("_set").isNotNull(), F.struct("_set", "_turns")), ignorenulls=True).over(up_to)
    return turned.withColumn("_last", last).withColumn(
        "_state", (F.col("_last._set") + F.col("_turns") - F.col("_last._turns")) % 2).drop("_last", "_set", "_turn")


def _before(order: str, within: list[str], start: Column) -> Column:
    """The state before a row, given the one before the first row."""
    previous = Window.partitionBy(*within).orderBy(order)
    return F.coalesce(F.lag("_state").over(previous), (start + F.coalesce(F.lag("_turns").over(previous), F.lit(0))) % 2)


def marked_lines(lines: DataFrame, block_lines: int) -> DataFrame:
    """Non-empty lines and lines within quotes: whether they begin and end inside quotes, by file and block."""
    text = F.regexp_replace("value", r"\r\z", "")
    quote = text.contains('"')
    opens = F.coalesce(quote & text.rlike(_ENDS_QUOTED), F.lit(False)).cast("int")
    stays = (~quote | F.concat(F.lit('"'), text).rlike(_ENDS_QUOTED)).cast("int")
    rows = lines.select("file_name", "line_no", F.floor(F.col("line_no") / block_lines).alias("_block"), text.alias("value"),
                        F.when(opens == stays, opens).alias("_set"), F.when(opens > stays, 1).otherwise(0).alias("_turn"))
    rows = _follow(rows, "line_no", _BLOCK)
    blocks = rows.groupBy(*_BLOCK).agg(F.max_by(F.struct("_state", "_turns"), "line_no").alias("_end")).select(
        *_BLOCK, F.col("_end._state").alias("_set"), F.when(F.col("_end._state").isNull(), F.col("_end._turns") % 2).otherwise(0).alias("_turn"))
    blocks = _follow(blocks, "_block", ["file_name"])
    starts = blocks.select(*_BLOCK, _before("_block", ["file_name"], F.lit(0)).alias("_start"))
    known = measured_join(rows, starts, _BLOCK)
    return known.select(
        "file_name", "line_no", "_block", "value", (_before("line_no", _BLOCK, F.col("_start")) == 1).alias("inside"),
        (F.coalesce("_state", (F.col("_start") + F.col("_turns")) % 2) == 1).alias("open")).where("inside OR value <> ''")


def csv_records(lines: DataFrame, block_lines: int = ORDER_BLOCK_LINES) -> DataFrame:
    """Records of CSV files given as lines (file_name, line_no, value).

    A quote that begins a field opens a text in which commas and line breaks are text and two quotes
    stand for one; a single one closes it. Any other quote is text. A carriage return at the end of a
    line is dropped; empty lines between records are skipped; quotes still open at the end of a file
    close there. Returns file_name, record_no (from 0 within the file), first_line, n_lines and value,
    the record's text with its line breaks.
    """
    numbered = Window.partitionBy(*_BLOCK).orderBy("line_no")
    marked = _materialize(marked_lines(lines, block_lines).withColumn("_nth", F.count_if(~F.col("inside")).over(numbered)), "csv-lines")
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = marked.groupBy(*_BLOCK).agg(F.max("_nth").alias("_n")).select(*_BLOCK, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_first"))
    placed = measured_join(marked, blocks, _BLOCK).withColumn("record_no", F.col("_first") + F.col("_nth") - 1)
    single = placed.where("NOT inside AND NOT open").select(
        "file_name", "record_no", F.col("line_no").alias("first_line"), F.lit(1).cast("bigint").alias("n_lines"), "value")
    texts = F.transform(F.array_sort(F.collect_list(F.struct("line_no", "value"))), lambda line: line["value"])
    several = placed.where("inside OR open").groupBy("file_name", "record_no").agg(
        F.min("line_no").alias("first_line"), F.count("*").alias("n_lines"), F.array_join(texts, "\n").alias("value"))
    return single.unionByName(several)


def typed_records(records: DataFrame) -> DataFrame:
    """Records with their fields as enriched columns in place of their text."""
    parsed = records.select("*", F.explode(F.array(quoted_fields("value"))).alias(CSV))
    return parsed.select("file_name", "record_no", "first_line", "n_lines", *typed_enriched_columns(quoted_field))
