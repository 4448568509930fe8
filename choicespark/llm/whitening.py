"""PCA whitening: centre embeddings and scale their principal components to unit variance.

Raw embeddings, and the distances between them, are dominated by a few directions. Fitting takes two passes and does
not shuffle the vectors: one computes the mean and the other the centred scatter matrix, so a large common offset
causes no loss of precision. Executors return only that dimension-by-dimension matrix.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    forall,
    lit,
    max_by,
    size,
    struct,
    when,
)

from choicespark.llm.batches import lengths_to_offsets
from choicespark.llm.spectrum import compute_eigenpairs
from choicespark.models.blocks import aggregate_table


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening transform fitted on ``n`` vectors.

    The columns of ``components`` are unit eigenvectors for the covariance matrix's top eigenvalues, ``variances``.
    """

    n: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def of(self, vector: Column | str) -> Column:
        """Whiten a vector column, returning null unless the vector is finite and has the fitted dimension."""
        mean = self.mean
        projection = self.components / np.sqrt(self.variances)

        def project(vectors: pa.Array) -> pa.Array:
            whitened = (_to_matrix(vectors.drop_null(), len(mean)) - mean) @ projection
            lengths = (
                vectors.is_valid().to_numpy(zero_copy_only=False) * projection.shape[1]
            )
            offsets = pa.array(lengths_to_offsets(lengths), pa.int32())
            return pa.ListArray.from_arrays(
                offsets, whitened.ravel(), mask=vectors.is_null()
            )

        valid_vector = when(
            is_finite(vector) & (size(vector) == len(mean)) & (self.n > 0),
            _to_double_array(vector),
        )
        return arrow_udf(project, "array<double>")(valid_vector)

    def identity_error(self, df: DataFrame, column: str = "embedding") -> float:
        """Return the maximum absolute difference between the whitened covariance and the identity matrix."""
        n_components = len(self.variances)
        n, _, scatter = _compute_moments(df.select(self.of(column)), n_components)
        return float(np.abs(scatter / max(n, 1) - np.eye(n_components)).max(initial=0))


def is_finite(vector: Column | str) -> Column:
    """Return whether a vector is non-null and has no null, NaN or infinite elements."""
    all_finite = forall(_to_double_array(vector), lambda x: F.abs(x) < float("inf"))
    return coalesce(all_finite, lit(False))


def fit_whitening(
    df: DataFrame, column: str = "embedding", components: int | None = None
) -> WhiteningModel:
    """Fit a whitening model on the column's finite vectors, keeping at most ``components`` principal components.

    If vector lengths differ, only the most common is used, with ties going to the longer. Empty vectors are ignored
    and rows are not deduplicated. Zero-variance directions cannot be scaled and are dropped, so empty input or
    identical vectors yield no components. Repeated eigenvalues get an arbitrary orthogonal basis of their eigenspace.
    """
    vectors_df = df.select(_to_double_array(column).alias("vector")).filter(
        is_finite("vector") & (size("vector") > 0)
    )
    length_counts_df = vectors_df.groupBy(size("vector").alias("length")).count()
    dim = (
        length_counts_df.agg(max_by("length", struct("count", "length"))).first()[0]
        or 0
    )
    n, mean, scatter = _compute_moments(vectors_df.filter(size("vector") == dim), dim)
    if not np.isfinite(scatter).all():
        raise OverflowError(
            "the vectors are too large for their covariance to be finite"
        )
    covariance = scatter / max(n, 1)
    variances, eigenvectors = compute_eigenpairs(covariance)
    return WhiteningModel(
        n,
        mean,
        eigenvectors[:, :components],
        variances[:components],
        float(np.trace(covariance)),
    )


def whiten(
    df: DataFrame, column: str = "embedding", components: int | None = None
) -> DataFrame:
    """Fit a whitening model on ``df`` and add or replace the ``whitened`` column with the transformed vectors.

    The column is null for rows that ``fit_whitening`` excludes. Empty input yields an empty result.
    """
    return df.withColumn("whitened", fit_whitening(df, column, components).of(column))


def _compute_moments(
    vectors_df: DataFrame, dim: int
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the count, mean and centred scatter matrix of the non-null vectors in a single-column DataFrame."""

    def count_and_sum(batch: pa.RecordBatch) -> tuple:
        matrix = _to_matrix(batch[0].drop_null(), dim)
        return len(matrix), matrix.sum(axis=0)

    n, total = aggregate_table(vectors_df, count_and_sum) or (0, None)
    if not n:
        return 0, np.zeros(dim), np.zeros((dim, dim))
    mean = total / n

    def compute_centred_stats(batch: pa.RecordBatch) -> tuple:
        centred = _to_matrix(batch[0].drop_null(), dim) - mean
        extrema = centred.min(axis=0, initial=np.inf), centred.max(
            axis=0, initial=-np.inf
        )
        return centred.sum(axis=0), centred.T @ centred, *extrema

    residual, scatter, mins, maxs = aggregate_table(
        vectors_df, compute_centred_stats, [np.add, np.add, np.minimum, np.maximum]
    )
    # The residual is rounding error from the first pass. It must not give constant dimensions a nonzero variance.
    has_variance = mins < maxs
    return (
        int(n),
        mean + residual / n,
        (scatter - np.outer(residual, residual) / n)
        * np.outer(has_variance, has_variance),
    )


def _to_double_array(vector: Column | str) -> Column:
    return (col(vector) if isinstance(vector, str) else vector).cast("array<double>")


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), dim)
