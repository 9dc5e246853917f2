"""Helpers for embedding vectors as Spark columns and NumPy matrices."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exists, forall, lit


def is_valid_vector(vector_col: Column | str) -> Column:
    """Return false for a vector that is null, empty, all zeros, or has a null or non-finite value."""
    is_finite = forall(vector_col, lambda value: F.abs(value) < float("inf"))
    return coalesce(
        is_finite & exists(vector_col, lambda value: value != 0), lit(False)
    )


def select_valid_vectors(df: DataFrame, key_col: str, vector_col: str) -> DataFrame:
    """Select ``id`` and ``vector`` for the rows with a non-null key and a valid vector."""
    renamed_df = df.select(
        col(key_col).cast("long").alias("id"), col(vector_col).alias("vector")
    )
    return renamed_df.filter(col("id").isNotNull() & is_valid_vector("vector"))


def as_matrix(lists: pa.Array, dtype: type = np.float64) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().astype(dtype, copy=False).reshape(len(lists), -1)


def as_lists(matrix: np.ndarray) -> pa.Array:
    """Convert to an Arrow list array with one flattened list per entry along the first axis."""
    offsets = np.arange(len(matrix) + 1) * (matrix.size // max(len(matrix), 1))
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, rescaling first to avoid overflow or underflow when squaring."""
    scaled = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def uniform_slices(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``max_rows`` rows with the same ``vector`` length."""
    for batch in batches:
        lengths = pc.list_value_length(batch["vector"])
        for length in lengths.unique():
            same_length_batch = batch.filter(pc.equal(lengths, length))
            for start in range(0, len(same_length_batch), max_rows):
                yield same_length_batch.slice(start, max_rows)
