"""PCA whitening: transform embeddings into uncorrelated components with unit variance.

The centred vectors are QR-factorized with shifted CholeskyQR. The singular vectors of the small R
factor are the principal components, and its singular values give their standard deviations. Unlike
the eigenvalues of a covariance matrix, these stay accurate for components a billion times smaller
than the first, which matters because whitening scales every component to the same size.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    col,
    concat,
    lit,
    posexplode,
    size,
)

from riskloom.llm.cholesky_qr import compute_gram_matrix, compute_r_factor
from riskloom.llm.tasks import prepare_session
from riskloom.llm.vectors import to_list_array, to_matrix, is_finite
from riskloom.sources.workspace import materialized

# A square matrix of this size takes 128 MB, and each task holds several in memory.
MAX_DIMENSIONS = 4096


@dataclass(frozen=True)
class WhiteningModel:
    """Whitening parameters fitted by ``fit_whitening`` on ``count`` distinct vectors in ``fitted``.

    ``sums`` holds the per-dimension totals, which are exact for integer vectors. The rows of
    ``components`` are unit eigenvectors of the population covariance matrix. They are sorted by
    descending ``variances``, and signed so that the entry with the largest magnitude is positive.
    """

    fitted: DataFrame
    count: int
    sums: list[int] | list[float]
    components: np.ndarray
    variances: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """Explained variance ratio of each component, or 0 if the total variance is 0."""
        return self.variances / (self.variances.sum() or 1)

    def whitened(self, vector: Column, num_components: int | None = None) -> Column:
        """Project a vector onto the leading components, in standard deviations from the mean.

        Zero-variance components yield 0. Returns null if the vector is null or contains a null or
        non-finite value. Dimensions beyond the fitted ones are ignored. As during fitting, integers
        wider than 53 bits are rounded to doubles.
        """
        stddevs = np.sqrt(self.variances[:num_components])
        scaling = self.components[:num_components].T / np.where(
            stddevs > 0, stddevs, np.inf
        )
        project = partial(_project, _compute_mean(self.count, self.sums), scaling)

        @arrow_udf("array<double>")
        def coordinates(vectors: pa.Array) -> pa.Array:
            return project(vectors)

        prepare_session(self.fitted.sparkSession)
        return coordinates(vector)

    def identity_error(self, num_components: int | None = None) -> float:
        """Return the maximum absolute deviation of the whitened covariance from the identity.

        Measured directly on the whitened training vectors, excluding zero-variance components.
        """
        rank = int(np.count_nonzero(self.variances[:num_components]))
        if not rank:
            return 0.0
        whitened_df = materialized(
            self.fitted.select(self.whitened(col("vector"), rank).alias("vector"))
        )
        covariance = (
            compute_gram_matrix(
                whitened_df, _compute_mean(self.count, _sum_by_dimension(whitened_df))
            )
            / self.count
        )
        return float(np.abs(covariance - np.eye(rank)).max())


def fit_whitening(df: DataFrame, vector: Column) -> WhiteningModel:
    """Fit a whitening model on deduplicated vectors, so duplicates do not bias the components.

    Vectors that are null or contain a null or non-finite value are dropped. Shorter vectors are
    zero-padded, and vectors longer than ``MAX_DIMENSIONS`` raise an error. Directions that vary only
    by rounding error get variance 0, and components with equal variance form an arbitrary orthogonal
    basis of their subspace. Other columns are ignored. Empty input yields no components.
    """
    training_df = _distinct_vectors(df.select(vector.alias("vector")))
    count = training_df.count()
    sums = _sum_by_dimension(training_df)
    if not sums:
        return WhiteningModel(training_df, count, sums, np.zeros((0, 0)), np.zeros(0))

    mean = _compute_mean(count, sums)
    _, singular_values, components = np.linalg.svd(compute_r_factor(training_df, mean))
    stddevs = singular_values / sqrt(count)
    tolerance = len(mean) * np.finfo(float).eps * (stddevs[0] + np.linalg.norm(mean))
    largest_entries = components[
        np.arange(len(mean)), np.abs(components).argmax(axis=1)
    ]
    signed_components = components * np.sign(largest_entries)[:, None]
    return WhiteningModel(
        training_df,
        count,
        sums,
        signed_components,
        np.where(stddevs > tolerance, stddevs**2, 0),
    )


def _distinct_vectors(df: DataFrame) -> DataFrame:
    vector = col("vector")
    distinct_df = materialized(df.where(is_finite(vector)).distinct())
    min_dims, max_dims = distinct_df.agg(
        F.min(size(vector)), F.max(size(vector))
    ).first()
    if (max_dims or 0) > MAX_DIMENSIONS:
        raise ValueError(
            f"cannot whiten {max_dims} dimensions; the limit is {MAX_DIMENSIONS}"
        )
    if min_dims == max_dims:
        return distinct_df
    zero = lit(0).cast(df.schema["vector"].dataType.elementType)
    padded = concat(vector, array_repeat(zero, max_dims - size(vector)))
    return materialized(distinct_df.select(padded.alias("vector")).distinct())


def _sum_by_dimension(vectors: DataFrame) -> list[int] | list[float]:
    exploded_df = vectors.select(posexplode("vector").alias("dimension", "value"))
    is_integer = dict(exploded_df.dtypes)["value"].endswith("int")
    total = F.sum(col("value").cast("decimal(28, 0)" if is_integer else "double"))
    sums = sorted(exploded_df.groupBy("dimension").agg(total).collect())
    return [int(value) if is_integer else value for _, value in sums]


def _compute_mean(count: int, sums: list[int] | list[float]) -> np.ndarray:
    return np.array([float(Fraction(total) / count) for total in sums])


def _project(mean: np.ndarray, scaling: np.ndarray, vectors: pa.Array) -> pa.Array:
    lists = vectors.cast(pa.list_(pa.float64()), safe=False).fill_null([])
    nan_filled = pa.ListArray.from_arrays(lists.offsets, lists.values.fill_null(np.nan))
    is_non_finite = ~np.isfinite(nan_filled.flatten().to_numpy())
    null_mask = vectors.is_null().to_numpy(False)
    null_mask[nan_filled.value_parent_indices().to_numpy()[is_non_finite]] = True

    centred = np.where(null_mask[:, None], 0, to_matrix(nan_filled, len(mean)) - mean)
    projected = to_list_array(centred @ scaling)
    return pa.ListArray.from_arrays(
        projected.offsets, projected.values, mask=pa.array(null_mask)
    )
