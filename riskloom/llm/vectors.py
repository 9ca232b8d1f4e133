"""Helpers for vectors stored as Spark arrays, Arrow lists and NumPy matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, forall, transform, when


def is_finite(vector: Column) -> Column:
    """Return whether the vector is non-null and all its components are non-null and finite."""
    return forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")).eqNullSafe(
        True
    )


def quantize(vector: Column, scale: int) -> Column:
    """Map each component x to floor(scale * x). Return null if any is null or not finite."""
    quantized = transform(vector, lambda x: floor(x.cast("double") * scale))
    return when(is_finite(vector), quantized)


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Convert vectors to matrix rows, zero-padded or truncated to ``width``.

    The vectors must not contain nulls. ``width`` defaults to the length of the longest vector.
    """
    lengths = pc.list_value_length(vectors).to_numpy()
    max_length = lengths.max(initial=0)
    width = max_length if width is None else width
    if max_length > width:
        return to_matrix(pc.list_slice(vectors, 0, width), width)
    values = pc.list_flatten(vectors).to_numpy()
    if (lengths == width).all():
        return values.reshape(len(lengths), width)
    matrix = np.zeros((len(lengths), width), values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert the rows of a matrix to an Arrow list array."""
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )
