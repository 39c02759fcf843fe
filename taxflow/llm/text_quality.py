"""Text quality by compression: which of two dictionaries helps a text more.

One zstandard dictionary is made of pieces of good labelled texts, one of pieces of bad ones. A text
is compressed with each, piece by piece so that its own content never outgrows the dictionary. The
difference of the two sizes per byte of text, calibrated on further labelled texts, is the score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxflow.llm.common import fit_logistic, in_fold, probability, read_table, sample_rows

KEEP_SCORE = 0.7
FOLDS, HELD_OUT = 4, 2
#: Size of each dictionary, and of the pieces of labelled texts that fill it.
DICTIONARY_BYTES, PIECE_CHARS = 256 * 1024, 600
#: Labelled texts used per class for the dictionary, and in all for the calibration.
DICTIONARY_TEXTS, CALIBRATION_TEXTS = 500, 6000
#: Bytes compressed at a time, and a text length at which the length alone stops mattering.
COMPRESSED_BYTES, LEVEL, SHORT_BYTES = 512, 6, 150


def _dictionary(labelled: DataFrame, good: int) -> bytes:
    """Pieces from pseudo-random places of the texts of one class, as many per text as needed."""
    texts = labelled.where(F.col("label") == good)
    length = F.length("text")
    place = F.pmod(F.xxhash64("doc_id", "piece"), F.greatest(length - PIECE_CHARS, F.lit(1))).cast("int") + 1
    pieces = texts.select("doc_id", "text", F.explode(F.sequence(F.lit(1), F.lit(20))).alias("piece")).select(
        "piece", F.xxhash64("doc_id").alias("order"), F.substring("text", place, F.lit(PIECE_CHARS)).alias("text"))
    wanted = DICTIONARY_BYTES // PIECE_CHARS + 1
    chosen = pieces.orderBy("piece", "order", "text").limit(wanted).toPandas()
    return b"\n".join(t.encode() for t in chosen["text"])[:DICTIONARY_BYTES]


def size_difference(text: Column, good: bytes, bad: bytes) -> Column:
    """Struct of the bytes of each text and how much smaller the good dictionary makes it, in bytes."""
    @F.pandas_udf("size long, saved long")
    def compare(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        with_good, with_bad = (zstandard.ZstdCompressor(
            level=LEVEL, write_content_size=False, write_dict_id=False,
            dict_data=zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT)).compress if d
            else zstandard.ZstdCompressor(level=LEVEL, write_content_size=False).compress for d in (good, bad))
        for texts in batches:
            rows = []
            for text in texts:
                data, saved = memoryview((text or "").encode()), 0
                for start in range(0, len(data), COMPRESSED_BYTES):
                    piece = data[start:start + COMPRESSED_BYTES]
                    saved += len(with_bad(piece)) - len(with_good(piece))
                rows.append((len(data), saved))
            yield pd.DataFrame(rows, columns=["size", "saved"])

    return compare(text)


def train_quality_score(docs: DataFrame, labels: DataFrame):
    """A function from a text column to a score column, learnt from `labels` (doc_id, quality).

    Rows in the held-out fold, without id or without label are not used. Learning takes a bounded
    sample of labelled texts; with no usable rows every text scores 0.5.
    """
    usable = labels.select("doc_id", F.col("quality").alias("label")).where(
        "doc_id IS NOT NULL AND label IN (0, 1)").where(~in_fold(F.col("doc_id"), FOLDS, HELD_OUT)).distinct()
    for_dictionary = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    texts = docs.select("doc_id", "text").where("text <> ''")

    def labelled(rows: DataFrame, most: int) -> DataFrame:
        return texts.join(F.broadcast(sample_rows(rows, most, "doc_id", "label")), "doc_id")

    good, bad = (_dictionary(labelled(usable.where(for_dictionary & (F.col("label") == k)), DICTIONARY_TEXTS), k) for k in (1, 0))
    measured = labelled(usable.where(~for_dictionary), CALIBRATION_TEXTS).select(
        "label", size_difference(F.col("text"), good, bad).alias("m")).select("label", "m.*").toPandas()
    size = measured["size"].to_numpy(float)
    features = np.column_stack([100 * measured["saved"].to_numpy(float) / (size + SHORT_BYTES), SHORT_BYTES / (size + SHORT_BYTES)])
    by_difference, by_shortness, constant = map(float, fit_logistic(features, measured["label"].to_numpy(float)))

    def score(text: Column) -> Column:
        measure = size_difference(text, good, bad)
        return F.transform(F.array(measure), lambda m: probability(
            (by_difference * 100 * m["saved"] + by_shortness * SHORT_BYTES) / (m["size"] + SHORT_BYTES) + constant))[0]

    return score


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: whether it was held out of learning, its score from 0 to 1, and 1 for scores of 0.7 or more.

    Every row of `docs` gives one row; a null text counts as empty, and empty texts get the score
    that very short ones tend to.
    """
    score = train_quality_score(docs, labels)
    return docs.select("doc_id", in_fold(F.col("doc_id"), FOLDS, HELD_OUT).alias("held_out"), score(F.col("text")).alias("score")).select(
        "*", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents of `docs`, all columns kept, whose text scores 0.7 or more."""
    return docs.where(train_quality_score(docs, labels)(F.col("text")) >= KEEP_SCORE)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents, learnt from the labelled ones."""
    return quality_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
