"""Whiten embeddings using shifted CholeskyQR.

Forming a covariance matrix squares the condition number, losing half the significant digits in
low-variance directions. This module factors the centred rows ``X`` as ``Q R`` instead. Each pass
solves the rows against the existing triangular factors and aggregates their Gram matrix, whose
Cholesky factor becomes the next factor, until ``Q`` is orthonormal. A small diagonal shift keeps an
ill-conditioned Gram matrix positive definite (Fukaya et al., "Shifted Cholesky QR for computing the
QR factorization of ill-conditioned matrices", 2020). The right singular vectors of ``R`` are the
principal components.

Vectors are never shuffled and ``Q`` is never materialized. Each pass collects one square matrix to
the driver.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from fillscope.functions.expressions import aliased_columns
from fillscope.llm.batches import split_batches_by_size, map_arrow_kernel

EPSILON = float(np.finfo(np.float64).eps)
# Products of entries below this bound cannot overflow. Spark orders NaN above it.
MAX_ENTRY = 1e100
# Three passes are typical. Rank-deficient input never converges and always reaches this limit.
MAX_PASSES = 6

RowMap = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class CentreStats:
    """Vector ``count`` and per-dimension ``sums`` for mean centring, exact for integer input."""

    count: int
    sums: Sequence[Fraction]

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """Subtract the mean from each row, compensating for the mean's rounding error."""
        mean, residual = self._mean
        return rows - mean - residual

    @cached_property
    def _mean(self) -> tuple[np.ndarray, np.ndarray]:
        means = [total / self.count for total in self.sums]
        residuals = [mean - Fraction(float(mean)) for mean in means]
        return np.array(means, float), np.array(residuals, float)


@dataclass(frozen=True)
class WhiteningModel:
    """A fitted PCA whitening transform.

    The rows of ``components`` are unit vectors sorted by descending ``variances``, each with its
    largest-magnitude entry positive. ``explained`` holds their explained variance ratios, and
    ``passes`` is the number of Gram matrices computed during fitting.
    """

    centre: CentreStats
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    passes: int

    def apply(self, vectors: DataFrame, column: str = "embedding") -> DataFrame:
        """Return the rows with valid vectors, adding a ``whitened`` array column.

        An existing column with that name is replaced. All other columns are preserved.
        """
        dim = len(self.centre.sums)

        def whiten_batch(embeddings: pa.Array) -> list[pa.Array]:
            is_valid, rows = _extract_valid_vectors(embeddings, dim)
            offsets = np.append(0, np.cumsum(is_valid) * len(self.variances)).astype(
                np.int32
            )
            values = self._whiten(rows).ravel()
            return [pa.ListArray.from_arrays(offsets, values, mask=pa.array(~is_valid))]

        schema = "whitened array<double>"
        whitened = map_arrow_kernel(
            vectors, f"`{column}`", lambda: whiten_batch, schema, vectors.columns
        )
        return whitened.where("whitened IS NOT NULL")

    def identity_error(self, vectors: DataFrame, column: str = "embedding") -> float:
        """Return the maximum absolute difference between the whitened covariance and the identity.

        Returns 0 if the model has no components, or 1 if there are no valid vectors.
        """
        if not (num_components := len(self.variances)):
            return 0.0

        def whiten_and_append_ones(rows: np.ndarray) -> np.ndarray:
            return np.column_stack([self._whiten(rows), np.ones(len(rows))])

        gram = _compute_gram_matrix(
            vectors,
            column,
            len(self.centre.sums),
            whiten_and_append_ones,
            num_components + 1,
        )
        moments = gram / max(gram[-1, -1], 1)
        covariance = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
        return float(np.abs(covariance - np.eye(num_components)).max())

    def _whiten(self, rows: np.ndarray) -> np.ndarray:
        return self.centre.centred(rows) @ self.components.T / np.sqrt(self.variances)


def fit_whitening(
    vectors: DataFrame, max_components: int | None = None, column: str = "embedding"
) -> WhiteningModel:
    """Fit a whitening model to all valid vectors, using population variances.

    A vector is invalid if it is null or empty, has an entry that is null, non-finite or beyond
    ``MAX_ENTRY``, or does not have the most common length (ties go to the longest). Zero-variance
    directions cannot be whitened and are dropped, so empty input or identical vectors yield no
    components. Components with equal variance form an arbitrary orthonormal basis of their
    subspace. Duplicate rows are all counted, and other columns are ignored. The input is scanned
    once per pass, so it should be read directly from storage.
    """
    centre = _centre(vectors, column)
    r_factor, passes = _compute_r_factor(vectors, column, centre)
    _, singular_values, axes = np.linalg.svd(r_factor)
    variances = singular_values**2 / centre.count
    # Rounding error scales with the magnitude of the entries, not just their variance.
    scale = math.hypot(
        *(total / centre.count for total in centre.sums), *np.sqrt(variances)
    )
    rank = np.count_nonzero(np.sqrt(variances) > len(axes) * EPSILON * scale)
    top_k = slice(rank if max_components is None else min(rank, max_components))
    signs = np.array([np.sign(axis[np.abs(axis).argmax()]) for axis in axes[top_k]])
    explained = variances[top_k] / variances.sum()
    return WhiteningModel(
        centre, axes[top_k] * signs[:, None], variances[top_k], explained, passes
    )


def _centre(vectors: DataFrame, column: str) -> CentreStats:
    is_in_range = f"forall(vector, entry -> abs(double(entry)) < {MAX_ENTRY}D)"
    rows = vectors.selectExpr(f"`{column}` AS vector").where(is_in_range)
    is_integral = isinstance(rows.schema["vector"].dataType.elementType, IntegralType)
    sum_expr = f"sum(CAST(entry AS {'DECIMAL(20, 0)' if is_integral else 'DOUBLE'}))"
    modal_dim_stats = (
        rows.selectExpr("size(vector) AS width", "posexplode(vector) AS (place, entry)")
        .groupBy("width", "place")
        .agg(*aliased_columns(vectors="count(*)", total=sum_expr))
        .groupBy("width", "vectors")
        .agg(
            *aliased_columns(
                sums="sort_array(collect_list(struct(place, total))).total"
            )
        )
        .orderBy(F.desc("vectors"), F.desc("width"))
        .first()
    )
    if modal_dim_stats is None:
        return CentreStats(0, ())
    return CentreStats(
        modal_dim_stats.vectors, tuple(map(Fraction, modal_dim_stats.sums))
    )


def _compute_r_factor(
    vectors: DataFrame, column: str, centre: CentreStats
) -> tuple[np.ndarray, int]:
    """Return the ``R`` factor of the centred rows and the number of passes used."""
    dim = len(centre.sums)
    identity = np.eye(dim)
    # The shift from Fukaya et al. Rows are summed in blocks, so error grows as sqrt(row count).
    relative_shift = 11 * dim * (math.sqrt(centre.count) + dim + 1) * EPSILON
    r_factor, factors, gain = identity, (), 0.0
    while dim and len(factors) < MAX_PASSES:
        gram = _compute_gram_matrix(
            vectors, column, dim, partial(_solve_q_rows, centre, factors), dim
        )
        min_eigval, max_eigval = np.linalg.eigvalsh(gram)[[0, -1]]
        if max_eigval == 0:
            return gram, len(factors) + 1
        shift = (
            0.0
            if factors and min_eigval > relative_shift * max_eigval
            else relative_shift * max_eigval
        )
        factors += (np.linalg.cholesky(gram + shift * identity).T,)
        r_factor = factors[-1] @ r_factor
        # A shift preserves the singular vectors of R but scales its squared singular values.
        gain = 1 + shift * gain
        if np.abs(gram - identity).max() < relative_shift / dim:
            break
    return r_factor / math.sqrt(gain or 1), len(factors)


def _solve_q_rows(
    centre: CentreStats, factors: Sequence[np.ndarray], rows: np.ndarray
) -> np.ndarray:
    """Solve for the rows of ``Q`` one factor at a time, as their product is ill-conditioned."""

    def solve_triangular(block: np.ndarray, factor: np.ndarray) -> np.ndarray:
        # Reversing makes the system upper triangular, so the solve reduces to back substitution.
        return np.linalg.solve(factor.T[::-1, ::-1], block.T[::-1])[::-1].T

    return reduce(solve_triangular, factors, centre.centred(rows))


def _compute_gram_matrix(
    vectors: DataFrame, column: str, dim: int, transform: RowMap, output_dim: int
) -> np.ndarray:
    """Compute the Gram matrix after ``transform`` maps each vector to ``output_dim`` entries.

    Each partition computes a partial matrix. These are shuffled by row index and summed, so the
    matrix rows are reduced in parallel.
    """

    def compute_partial_gram(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (
            transform(_extract_valid_vectors(batch.column(0), dim)[1])
            for batch in split_batches_by_size(batches)
        )
        gram = sum(block.T @ block for block in blocks)
        if np.any(gram):
            yield pa.record_batch({"i": np.arange(output_dim), "cells": list(gram)})

    cells = (
        vectors.select(f"`{column}`")
        .mapInArrow(compute_partial_gram, "i bigint, cells array<double>")
        .repartition("i")
        .selectExpr("i", "posexplode(cells) AS (j, cell)")
        .groupBy("i", "j")
        .sum("cell")
    )
    i, j, sums = map(np.asarray, cells.toArrow().columns)
    gram = np.zeros((output_dim, output_dim))
    gram[i, j] = sums
    return gram


def _extract_valid_vectors(
    embeddings: pa.Array, dim: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a validity mask and a matrix of the valid vectors. Null entries are read as NaN."""
    is_valid = (embeddings.value_lengths().fill_null(0).to_numpy() == dim) & (dim > 0)
    entries = embeddings.filter(is_valid).flatten().to_numpy(zero_copy_only=False)
    rows = entries.astype(np.float64).reshape(is_valid.sum(), dim)
    is_in_range = (np.abs(rows) < MAX_ENTRY).all(axis=1)
    is_valid[is_valid] = is_in_range
    return is_valid, rows[is_in_range]
