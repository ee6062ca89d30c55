"""Helpers for vectors in array columns, including Arrow/NumPy conversion within a task."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    array_size,
    expr,
    lit,
)


def is_usable(vector: Column | str, dimensions: int) -> Column:
    """Check whether a vector is nonzero and has exactly ``dimensions`` elements, all finite."""
    # NaN sorts above infinity, so the check on the maximum also rejects it.
    min_value = array_min(vector)
    max_value = array_max(vector)
    is_finite = (min_value > float("-inf")) & (max_value < float("inf"))
    # A finite vector has no infinity, so array_contains returns null only if an element is null.
    has_no_nulls = array_contains(vector, lit(float("inf")).cast("float")).isNotNull()
    return (
        (array_size(vector) == dimensions)
        & is_finite
        & has_no_nulls
        & ((min_value < 0) | (max_value > 0))
    )


def aggregate_elementwise(agg_func: str, vector: str, dimensions: int) -> Column:
    """Apply an aggregate function such as 'avg' or 'sum' element-wise to a group's vectors."""
    agg_exprs = ", ".join(
        f"{agg_func}({vector}[{index}])" for index in range(dimensions)
    )
    return expr(f"array({agg_exprs})")


def to_normalized_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix with L2-normalized rows."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return normalize_rows(values.reshape(len(vectors), -1).astype(np.float64))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )
