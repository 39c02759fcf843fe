"""Embedding vectors as whole numbers, so that sums, products and distances are exact on every machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Products and squared distances of longer vectors would no longer be exact in double precision.
LARGEST_NORM = 2.0**25


def whole_numbers(embedding: Column, scale: int) -> Column:
    """floor(scale * component) for every component, or null for a vector with a null or non-finite one."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x.cast("double"))
                      & (F.abs(x.cast("double")) != float("inf")))
    return F.when(finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale).cast("double")))


def as_matrix(column: pa.Array, width: int) -> np.ndarray:
    """An Arrow column of number lists as rows of a matrix; shorter vectors end in zeros."""
    lengths = np.asarray(column.value_lengths())
    matrix = np.zeros((len(lengths), width))
    matrix[np.arange(width) < lengths[:, None]] = np.asarray(column.flatten())
    if len(matrix) and np.einsum("ij,ij->i", matrix, matrix).max() > LARGEST_NORM**2:
        raise ValueError("vectors are too long for exact products; use a smaller scale")
    return matrix


def row_slices(batches: Iterator[pa.RecordBatch], rows: int = 8192) -> Iterator[pa.RecordBatch]:
    """Record batches of at most `rows` rows, so that working memory stays bounded."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
