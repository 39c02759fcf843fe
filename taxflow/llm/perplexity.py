"""Quality rules: repetition and symbol counts, and the perplexity of a corpus-wide n-gram model.

The model is a modified Kneser-Ney model over the bytes of words. Spark counts the n-grams of all
documents and joins every order to the one below; no n-gram is left out, so the model grows with the
corpus. A text is judged by what it shares with others: an n-gram that no other text has counts as
its longest ending that another text has, or else nonsense would predict itself. Texts are scored in
passes over parts of the model, so that memory stays bounded. Documents whose mean log-perplexity
lies outside the band of their language are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxflow.llm.common import WHITE_SPACE, materialise, read_table, slices

#: Longest n-gram in bytes, spaces included.
ORDER = 5
#: N-grams that a worker holds at a time, at 12 bytes each; a larger model takes more passes.
PART_NGRAMS = 4_000_000
#: Dealing n-grams to parts by their remainder mixes all their bytes.
_MIXER = 1_000_003
#: Half-width of a language's band in robust standard deviations of its documents, and the least
#: half-width in nats per byte, so that uniform corpora reject nothing. Among labelled texts, 4
#: deviations reject about a quarter of the bad ones and fewer than one in a hundred good ones.
BAND_DEVIATIONS, LEAST_BAND = 4.0, 0.08
#: Bytes of text after which the length of a document no longer widens its band.
STEADY_BYTES = 400
FEWEST_WORDS, MOST_REPEATED_PERCENT, REPEAT_WINDOW = 10, 20, 5
SYMBOLS = "#*$%&|<>"

_SPACES = np.isin(np.arange(256), list(WHITE_SPACE))


def _text_bytes(texts: list[str]) -> np.ndarray:
    """UTF-8 bytes of texts, words separated and texts enclosed by single spaces."""
    data = np.frombuffer((" " + " ".join(texts) + " ").encode(), np.uint8)
    space = _SPACES[data]
    return np.where(space, np.uint8(32), data)[~(space & np.append(False, space[:-1]))]


def _keys(data: np.ndarray, length: int) -> np.ndarray:
    """The n-gram that ends at each byte from the `length`th on, as a number with its last byte lowest."""
    keys = np.zeros(max(0, len(data) - length + 1), np.int64)
    for place in range(length):
        keys = keys << 8 | data[place:place + len(keys)]
    return keys


def _ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of the highest order of texts, one text after the other, and the place of each one's text."""
    keys = [_keys(_text_bytes([text]), ORDER) for text in texts]
    return np.concatenate(keys), np.repeat(np.arange(len(texts)), list(map(len, keys)))


def count_ngrams(texts: DataFrame) -> DataFrame:
    """All n-grams of the highest order over a column of texts: key, n, low, high.

    `low` and `high` are the least and greatest hash of the texts that have it: equal if only one has.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for group in slices(filter(None, batch["text"])):
                keys, places = _ngrams(group)
                if not len(keys):
                    continue
                # Keys have 40 bits, which leaves 23 for the place of a text: one sort orders both.
                held = np.sort(keys << 23 | places)
                keys, hashes = held >> 23, np.array([xxhash.xxh3_64_intdigest(t) >> 1 for t in group])[held & (1 << 23) - 1]
                first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
                yield pd.DataFrame({"key": keys[first], "n": np.diff(np.append(first, len(keys))),
                                    "low": np.minimum.reduceat(hashes, first), "high": np.maximum.reduceat(hashes, first)})

    counted = texts.select("text").mapInPandas(count, "key long, n long, low long, high long")
    return counted.groupBy("key").agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"))


def _ending(order: int) -> Column:
    """An n-gram of this order without its first byte."""
    return F.col("key").bitwiseAND(F.lit((1 << 8 * (order - 1)) - 1))


def _probabilities(counts: DataFrame, below: DataFrame, order: int) -> DataFrame:
    """Of each n-gram of an order: key, probability, what its context leaves to the order below, and score.

    A discount depends on whether an n-gram was counted once, twice or more often. The score is the
    probability of the longest ending that several texts have.
    """
    of = counts.agg(*[F.count_if(F.col("n") == k).alias(f"n{k}") for k in (1, 2, 3, 4)]).first()
    n1, n2, n3, n4 = (max(1, n) for n in of)
    share_once = n1 / (n1 + 2 * n2)
    discounts = [min(k, max(0.05 * k, k - (k + 1) * share_once * after / now)) for k, now, after in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    n = F.col("n")
    discount = F.when(n == 1, discounts[0]).when(n == 2, discounts[1]).otherwise(discounts[2])
    # A context has at most 256 n-grams, and so has an ending.
    context = Window.partitionBy(F.shiftright("key", 8))
    total = F.sum("n").over(context)
    rows = counts.select("key", _ending(order).alias("ending"), (F.col("low") < F.col("high")).alias("shared"),
                         ((n - discount) / total).alias("share"), (F.sum(discount).over(context) / total).alias("left"))
    lower = below.select(F.col("key").alias("ending"), F.col("probability").alias("lower"), F.col("score").alias("lower_score"))
    return rows.join(lower, "ending").withColumn("probability", F.col("share") + F.col("left") * F.col("lower")).select(
        "key", "probability", "left", F.when(F.col("shared"), F.col("probability")).otherwise(F.col("lower_score")).alias("score"))


def train_ngram_model(texts: DataFrame) -> list[DataFrame]:
    """Modified Kneser-Ney model of all texts of a column `text`: the n-grams of each order from 1 up."""
    counts = [materialise(count_ngrams(texts), "ngrams")]
    for order in range(ORDER, 1, -1):
        # The order below counts how many different bytes precede each of its n-grams.
        shorter = counts[-1].groupBy(_ending(order).alias("key")).agg(
            F.count("*").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"))
        counts.append(materialise(shorter, "ngrams"))
    uniform = F.lit(1 / 256)
    orders = [texts.sparkSession.range(1).select(F.col("id").alias("key"), uniform.alias("probability"), uniform.alias("score"))]
    for order, table in enumerate(reversed(counts), 1):
        orders.append(materialise(_probabilities(table, orders[-1], order), f"order-{order}"))
    return orders[1:]


def _model_parts(scores: DataFrame) -> Iterator[Broadcast]:
    """The n-grams' keys, ascending, and their negative log-scores, in parts of about `PART_NGRAMS`."""
    parts = max(1, -(-scores.count() // PART_NGRAMS))
    for part in range(parts):
        chosen = scores.where(F.col("key") % _MIXER % parts == part)
        # Arrow columns: as rows, a part would take many times its size in the driver.
        table = chosen.select("key", (-F.log("score")).cast("float").alias("surprise")).toArrow()
        keys = table["key"].to_numpy()
        order = np.argsort(keys)
        yield scores.sparkSession.sparkContext.broadcast((keys[order], table["surprise"].to_numpy()[order]))


def _surprises(texts: list[str], part: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Per text: its n-grams, and the summed surprise of those in this part of the model."""
    known, values = part
    keys, places = _ngrams(texts)
    if len(known):
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        found = np.where(known[at] == keys, values[at], 0)
    else:
        found = np.zeros(len(keys))
    return np.bincount(places, minlength=len(texts)), np.bincount(places, found, len(texts))


def _rule_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, and words in five-word windows found twice or more."""
    words = text.encode().split()
    white = sum(map(text.count, WHITE_SPACE.decode()))
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE.decode())]
    windows = list(zip(*(words[place:] for place in range(REPEAT_WINDOW))))
    repeated = 0
    if len(set(windows)) < len(windows):
        seen: dict[tuple, int] = {}
        for window in windows:
            seen[window] = seen.get(window, 0) + 1
        covered = 0
        for start, window in enumerate(windows):
            if seen[window] > 1:
                repeated += start + REPEAT_WINDOW - max(start, covered)
                covered = start + REPEAT_WINDOW
    return len(words), len(text) - white, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated


def measure_texts(text: Column, part: Broadcast) -> Column:
    """Struct of the rules' counts, the bytes the model predicts, and their summed surprise in nats."""
    @F.pandas_udf("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_bytes long, surprise double")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_bytes", "surprise"]
        for texts in batches:
            yield pd.DataFrame([(*_rule_counts(t), n, surprise) for group in slices(texts)
                                for t, n, surprise in zip(group, *_surprises(group, part.value))], columns=columns)

    return measure(text)


def further_surprise(text: Column, part: Broadcast) -> Column:
    """Summed surprise in nats of the n-grams in one more part of the model."""
    @F.pandas_udf("double")
    def add(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([surprise for group in slices(texts) for surprise in _surprises(group, part.value)[1]], dtype=float)

    return add(text)


def measured_texts(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, lang, the rules' counts, the bytes the model predicts, and their mean surprise in nats."""
    key = F.xxhash64("text").alias("text_key")
    measured = None
    for part in _model_parts(train_ngram_model(docs)[-1]):
        if measured is None:
            measured = docs.select("doc_id", "lang", key, measure_texts(F.col("text"), part).alias("m")).select("doc_id", "lang", "text_key", "m.*")
        else:
            more = docs.select(key, further_surprise(F.col("text"), part).alias("more")).groupBy("text_key").agg(F.first("more").alias("more"))
            measured = measured.join(more, "text_key").withColumn("surprise", F.col("surprise") + F.col("more")).drop("more")
        measured = materialise(measured, "measured")
        part.destroy()
    return measured.drop("text_key").withColumn("surprise", F.col("surprise") / F.greatest("n_bytes", F.lit(1)))


def quality_rules(docs: DataFrame) -> DataFrame:
    """Per document: the rules' counts, `base_failed`, log-perplexity per byte, and whether it is kept.

    A document fails the base rules with fewer than 10 words or with more than 20 % of them in
    repeated five-word windows. The band of a language is centred on the median of its documents that
    pass, and widens for short texts, whose mean is less certain. A null lang is a language of its
    own; a null text counts as empty. Only doc_id, text and lang are read.
    """
    docs = docs.select("doc_id", "lang", "text")
    measured = measured_texts(docs)
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    measured = measured.withColumn("base_failed", failed)
    quartiles = F.percentile_approx("surprise", [0.25, 0.5, 0.75], 10_000)
    # Half the distance between quartiles is 0.674 standard deviations of a normal distribution.
    deviation = (F.col("q")[2] - F.col("q")[0]) / 1.349
    bands = measured.where("NOT base_failed").groupBy(F.col("lang").alias("of_lang")).agg(quartiles.alias("q")).select(
        "of_lang", F.col("q")[1].alias("centre"), F.greatest(BAND_DEVIATIONS * deviation, F.lit(LEAST_BAND)).alias("half_width"))
    widened = F.col("half_width") * F.sqrt(1 + F.lit(STEADY_BYTES) / F.greatest("n_bytes", F.lit(1)))
    inside = F.abs(F.col("surprise") - F.col("centre")) <= widened
    return measured.join(bands, F.col("lang").eqNullSafe(F.col("of_lang")), "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(inside, F.lit(False))).alias("kept"), "surprise")


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Quality rules and perplexity bands over all documents."""
    return quality_rules(read_table(spark, folder, "documents"))
