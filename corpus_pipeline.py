"""Prepares a training corpus: good texts, no near duplicates, no benchmark passages, mixed, as token files.

Each stage is a function of (spark, docs, folder): it takes the documents its predecessor left and
returns those it keeps, with the columns of `documents`. The last stage writes token files and
returns what they hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taxflow.llm import decontamination, mixing, near_duplicates, text_quality, token_files
from taxflow.llm.common import materialise, read_table, tokenizer_file

#: Bytes of rows that Spark hands to a Python worker at a time. Its usual batches of 10,000 whole documents take
#: hundreds of megabytes, in the executor and again in each worker, and both keep much of that for later stages.
BATCH_BYTES = "4m"


def _hand_over_little(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the compression classifier, learnt from the labelled ones among them, accepts."""
    _hand_over_little(spark)
    return text_quality.good_documents(docs, read_table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose five-word shingles are at least 80 % alike."""
    _hand_over_little(spark)
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of ten words from the benchmark."""
    _hand_over_little(spark)
    return decontamination.without_benchmark(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated and cut so that each source supplies its share of words."""
    return mixing.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files of the mix; returns place, number and checksum of each document's ids.

    Executors still hold memory from the stages before, so fewer pieces of text are remembered than usual.
    """
    _hand_over_little(spark)
    return token_files.token_file_summary(docs, tokenizer_file("byte_bpe_50k.json"), pieces_remembered=150_000)


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_texts),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, each written to shared storage and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, folder), f"stage-{name}")
    return docs
