"""Compute the R factor of a tall-and-skinny matrix by shifted CholeskyQR (Fukaya et al., 2020).

The first pass computes the Gram matrix, whose Cholesky factor is an initial R. This squares the
condition number, so a small diagonal shift is added to prevent breakdown. Each later pass solves
every row against the previous factors, giving nearly orthogonal columns, and factorises their Gram
matrix. The product of the factors is as accurate as Householder QR.

The input is only scanned: Q is never materialised, and each task shuffles one square matrix.
"""

from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.llm.tasks import Batches, map_batches
from riskloom.llm.vectors import to_list_array, to_matrix

_MATRIX_ROW_SCHEMA = "position long, sums array<double>"
_EPSILON = np.finfo(float).eps
# Each shifted pass improves the condition number by over four orders of magnitude, so only true
# null-space directions remain by the last pass.
_MAX_PASSES = 5
# Columns count as nearly orthonormal once their Gram matrix is this close to the identity.
_IDENTITY_TOLERANCE = 0.5


def compute_r_factor(vectors: DataFrame, centre: np.ndarray) -> np.ndarray:
    """Return the upper triangular R of the QR decomposition of the centred ``vector`` rows.

    For rank-deficient input, R has singular values on the order of the rounding error.
    """
    identity, factors = np.eye(len(centre)), []
    for _ in range(_MAX_PASSES):
        gram = compute_gram_matrix(vectors, centre, factors)
        if not gram.any():
            return gram
        if np.linalg.norm(gram - identity) < _IDENTITY_TOLERANCE:
            factors.append(np.linalg.cholesky(gram, upper=True))
            break
        factors.append(_shifted_cholesky(gram))
    return reduce(lambda product, factor: factor @ product, factors)


def compute_gram_matrix(
    vectors: DataFrame, centre: np.ndarray, factors: Sequence[np.ndarray] = ()
) -> np.ndarray:
    """Return the Gram matrix of ``vector`` after centring and solving against each factor."""
    gram_fn = partial(_compute_partial_gram, centre, tuple(factors))
    partial_grams = map_batches(vectors.select("vector"), gram_fn, _MATRIX_ROW_SCHEMA)
    sums = map_batches(
        partial_grams.repartition("position"), _sum_partial_grams, _MATRIX_ROW_SCHEMA
    ).toArrow()
    gram = np.zeros((len(centre), len(centre)))
    gram[sums["position"].to_numpy()] = to_matrix(sums["sums"], len(centre))
    return gram


def solve_triangular(rows: np.ndarray, upper: np.ndarray) -> None:
    """Solve ``X @ upper = rows`` by recursive block substitution, overwriting ``rows`` with X."""
    half = len(upper) // 2
    if not half:
        rows /= upper.diagonal()
        return
    solve_triangular(rows[:, :half], upper[:half, :half])
    rows[:, half:] -= rows[:, :half] @ upper[:half, half:]
    solve_triangular(rows[:, half:], upper[half:, half:])


def _shifted_cholesky(gram: np.ndarray) -> np.ndarray:
    """Return the upper Cholesky factor of ``gram`` with a small diagonal shift.

    The shift starts at the typical rounding error of the sums and grows if factorisation fails.
    """
    shift = len(gram) * _EPSILON * np.trace(gram)
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(len(gram)), upper=True)
        except np.linalg.LinAlgError:
            if not 0 < shift < np.inf:
                raise
            shift *= 4


def _compute_partial_gram(
    centre: np.ndarray, factors: Sequence[np.ndarray], batches: Batches
) -> Batches:
    gram = np.zeros((len(centre), len(centre)))
    for batch in batches:
        rows = np.subtract(to_matrix(batch["vector"], len(centre)), centre, order="F")
        for factor in factors:
            solve_triangular(rows, factor)
        gram += rows.T @ rows
    if gram.any():
        yield pa.record_batch(
            {"position": np.arange(len(gram)), "sums": to_list_array(gram)}
        )


def _sum_partial_grams(batches: Batches) -> Batches:
    totals = {}
    for batch in batches:
        for row_index, sums in zip(
            batch["position"].to_pylist(), to_matrix(batch["sums"])
        ):
            totals[row_index] = totals.get(row_index, 0) + sums
    if totals:
        sums = to_list_array(np.array(list(totals.values())))
        yield pa.record_batch({"position": list(totals), "sums": sums})
