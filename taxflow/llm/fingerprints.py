"""MinHash fingerprints of texts: likeness read from the fingerprints alone, and the search for similar texts.

A text's shingles are its runs of five words, A-Z lower-cased, with its start and its end marked: the
first word with the start before it is a shingle too, so that texts of a few words can still be
alike in part. A fingerprint holds, for each of 128 universal hash functions, the last 16 bits of
the lowest value over all shingles. The share of equal values estimates the Jaccard similarity of
the shingle sets, with a standard error of at most 0.045.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxflow.llm.common import materialise, slices
from taxflow.llm.near_duplicates import Sketcher

SHINGLE_WORDS = 5
#: Texts at similarity 0.8 have no band in common with probability (1 - 0.8**4)**32, about 5 in 100 million.
BANDS, BAND_VALUES = 32, 4
#: Hexadecimal digits of one value of a fingerprint.
DIGITS = 4

_DRAW = np.random.Generator(np.random.PCG64(7))
_FACTORS = _DRAW.integers(0, 1 << 63, BANDS * BAND_VALUES, np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _DRAW.integers(0, 1 << 64, BANDS * BAND_VALUES, np.uint64)
_PLACES = _DRAW.integers(0, 1 << 63, SHINGLE_WORDS, np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(sketcher: Sketcher, text: str | None) -> np.ndarray:
    """64-bit hashes of a text's shingles, repeats included; never none, as both ends are marked."""
    edge = np.zeros(SHINGLE_WORDS - 1, np.uint64)
    words = np.concatenate([edge, sketcher.word_hashes(text), edge])
    mixed = np.zeros(len(words) - SHINGLE_WORDS + 1, np.uint64)
    for place, factor in enumerate(_PLACES):
        mixed += (words[place:place + len(mixed)] ^ (words[place:place + len(mixed)] >> np.uint64(32))) * factor
    return mixed ^ (mixed >> np.uint64(32))


def signature(values: np.ndarray) -> np.ndarray:
    """Lowest value of every hash function over the shingles, cut to 16 bits."""
    lowest = np.full(len(_FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(values), 256):  # Small enough for the processor's cache.
        np.minimum(lowest, (values[start:start + 256, None] * _FACTORS + _SHIFTS).min(axis=0), out=lowest)
    return (lowest >> np.uint64(16)).astype(">u2")


def fingerprint(text: Column) -> Column:
    """Fingerprint of a text in hexadecimal digits; a null text counts as empty, and equal texts have equal ones."""
    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        sketcher = Sketcher(SHINGLE_WORDS)
        for texts in batches:
            yield pd.Series([signature(shingles(sketcher, t)).tobytes().hex() for group in slices(texts) for t in group], dtype=str)

    return run(text)


def likeness(left: Column, right: Column) -> Column:
    """Share of equal values in two fingerprints, from 0 to 1: an estimate of the texts' similarity."""
    @F.pandas_udf("double")
    def run(first: pd.Series, second: pd.Series) -> pd.Series:
        values = [np.frombuffer("".join(prints).encode(), f"S{DIGITS}").reshape(len(prints), -1) for prints in (first, second)]
        return pd.Series((values[0] == values[1]).mean(axis=1), dtype=float)

    return run(left, right)


def _similarity(left: Column, right: Column) -> Column:
    """Jaccard similarity of two texts' shingle sets."""
    @F.pandas_udf("double")
    def run(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        sketcher = Sketcher(SHINGLE_WORDS)
        for first, second in batches:
            sets = ((np.unique(shingles(sketcher, a)), np.unique(shingles(sketcher, b))) for a, b in zip(first, second))
            shared = [(len(np.intersect1d(a, b, assume_unique=True)), len(a) + len(b)) for a, b in sets]
            yield pd.Series([both / (total - both) for both, total in shared], dtype=float)

    return run(left, right)


def similar_texts(queries: DataFrame, archive: DataFrame, least: float = 0.8) -> DataFrame:
    """Texts of the archive that are similar to a query text: query_class, doc_class, similarity, query_ids, doc_ids.

    Both tables have doc_id and text (null: empty). Texts with equal fingerprints form a class, which
    stands in the result once with the ids of its members, so copies aren't compared or listed pair by
    pair. Classes that agree in a band of their fingerprints are candidates; a pair is returned if the
    Jaccard similarity of the shingle sets of its smallest texts reaches `least`. Other columns aren't
    read, and an empty table on either side gives no rows.
    """
    def classes(docs: DataFrame, name: str) -> DataFrame:
        text = F.coalesce("text", F.lit(""))
        rows = docs.select("doc_id", text.alias("text")).withColumn("print", fingerprint(F.col("text")))
        return materialise(rows.groupBy("print").agg(F.min("text").alias(f"{name}_text"), F.sort_array(F.collect_list("doc_id")).alias(f"{name}_ids")),
                           "text-classes").withColumnRenamed("print", f"{name}_class")

    def bands(found: DataFrame, name: str) -> DataFrame:
        size = BAND_VALUES * DIGITS
        cut = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.struct(
            i.alias("band"), F.substring(f"{name}_class", i * size + 1, F.lit(size)).alias("values")))
        return found.select(f"{name}_class", F.inline(cut))

    asked, held = classes(queries, "query"), classes(archive, "doc")
    pairs = bands(asked, "query").join(bands(held, "doc"), ["band", "values"]).select("query_class", "doc_class").distinct()
    texts = pairs.join(asked, "query_class").join(held, "doc_class")
    return (texts.withColumn("similarity", _similarity(F.col("query_text"), F.col("doc_text"))).where(F.col("similarity") >= least)
            .select("query_class", "doc_class", "similarity", "query_ids", "doc_ids"))
