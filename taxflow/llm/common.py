"""Table access, intermediate tables and text normalisation shared by the corpus operators."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxflow.session import scratch_path

#: Bytes of ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = b" \t\n\x0b\x0c\r"

#: Byte table that lower-cases A-Z and leaves every other byte alone.
ASCII_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to the cluster's shared scratch folder and read it back.

    Later passes reuse the rows instead of computing them again, and a lost executor costs only
    the tasks it was running.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """True where the CRC-32 of the id's text leaves `fold` as remainder; a null id is in no fold."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


_held: dict[tuple, Any] = {}


def held_by_worker(make: Callable[..., Any], *args: Any) -> Any:
    """`make(*args)`, kept for the next task in the same Python worker until another object is asked for.

    Automata, vocabularies and remembered words are large, and workers outlive the operator that
    needed them, so a worker holds one such object at a time.
    """
    key = (make, *args)
    if key not in _held:
        _held.clear()
        pa.default_memory_pool().release_unused()
        _held[key] = make(*args)
    return _held[key]


def slices(texts: Iterable[str | None], most_chars: int = 4_000_000) -> Iterator[list[str]]:
    """Consecutive groups of texts of about `most_chars`, so that working memory stays bounded.

    Null texts become empty ones. A longer text forms a group of its own.
    """
    group, chars = [], 0
    for text in texts:
        text = text or ""
        if group and chars + len(text) > most_chars:
            yield group
            group, chars = [], 0
        group.append(text)
        chars += len(text)
    if group:
        yield group


def sample_rows(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """About `rows` rows chosen by a hash of their keys, the same ones on every run; never over twice as many."""
    total = df.count()
    most = 1 << 62
    chosen = F.xxhash64(F.lit("sample"), *keys).bitwiseAND(F.lit(most - 1)) < F.lit(most * min(rows, total) // max(total, 1))
    return df.where(chosen).limit(2 * rows)


def shared_dictionary(samples: list[bytes], size: int) -> bytes:
    """A zstandard dictionary for records like the samples; with too few to train on, their own bytes."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-size:]


def dictionary_hash(dictionary: bytes) -> str:
    return hashlib.sha256(dictionary).hexdigest()


def fit_logistic(features: np.ndarray, labels: np.ndarray, weights: np.ndarray | None = None, ridge: float = 1.0) -> np.ndarray:
    """Coefficients of a ridge-regularised logistic regression, the intercept last and unpenalised.

    Labels may be probabilities. Without rows, or with one class only, the intercept alone says so.
    """
    rows = np.column_stack([features, np.ones(len(features))])
    weights = np.ones(len(rows)) if weights is None else weights
    penalty = np.full(rows.shape[1], ridge)
    penalty[-1] = 1e-3
    beta = np.zeros(rows.shape[1])
    for _ in range(50):  # Newton steps; a handful suffice.
        p = 1 / (1 + np.exp(-np.clip(rows @ beta, -30, 30)))
        slope = rows.T @ (weights * (labels - p)) - penalty * beta
        curve = (rows.T * (weights * p * (1 - p))) @ rows + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return beta


def probability(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-F.greatest(F.least(log_odds, F.lit(30.0)), F.lit(-30.0))))
