"""Principal component analysis (PCA) for sparse or dense vectors.

Spark ML's PCA builds the full covariance matrix in every task and decomposes it on one machine, which takes minutes at
a few thousand columns. Block Lanczos iteration only needs the matrix's product with a small block of vectors, computed
in one pass per iteration.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    isnotnull,
    max_by,
    size,
    struct,
    transform,
    when,
)

from textlens.functions.sparse import matrix_rows, get_parent_indices, to_dense
from textlens.operators.summation import slices, sum_over_partitions
from textlens.session import core_count

DIRECTIONS_PER_PASS = 64
# A component converges once its residual, which bounds its variance error, is at most this fraction of its variance.
TOLERANCE = 0.005
ROWS_PER_CHUNK = 256


@dataclass(frozen=True)
class PrincipalAxes:
    """The mean vector and one unit column vector per component. Components beyond the data's rank are all zero."""

    mean: np.ndarray
    axes: np.ndarray

    def coordinates(self) -> Column:
        """Project the vector stored in `indices` and `values` onto each principal axis."""
        axes = self.axes.T.copy()
        projected_mean = self.mean @ self.axes

        def project(indices: pa.Array, values: pa.Array) -> pa.Array:
            rows = get_parent_indices(indices)
            columns = indices.flatten().to_numpy()
            data = values.flatten().to_numpy()
            # Unlike a matrix product, summing row by row gives bitwise identical results for identical vectors.
            sums = np.column_stack(
                [np.bincount(rows, data * axis[columns], len(indices)) for axis in axes]
            )
            return matrix_rows(sums - projected_mean)

        return arrow_udf(project, "array<double>")("indices", "values")


def _count_and_mean(vectors: DataFrame, num_features: int) -> tuple[int, np.ndarray]:
    def sum_columns(batches):
        sums = np.zeros(num_features + 1)
        for batch in batches:
            sums += np.bincount(
                batch["indices"].flatten(), batch["values"].flatten(), num_features + 1
            )
            sums[num_features] += batch.num_rows
        return sums

    sums = sum_over_partitions(vectors, sum_columns, num_features + 1)
    return int(sums[num_features]), sums[:num_features] / max(sums[num_features], 1)


def _multiply_scatter_matrix(
    vectors: DataFrame, mean: np.ndarray, block: np.ndarray
) -> np.ndarray:
    def multiply_partition(batches):
        total = np.zeros(block.shape)
        for chunk in slices(batches, ROWS_PER_CHUNK):
            centred = to_dense(chunk, len(mean)) - mean
            total += centred.T @ (centred @ block)
        return total

    return sum_over_partitions(vectors, multiply_partition, block.size).reshape(
        block.shape
    )


def fit_principal_axes(
    df: DataFrame, num_features: int, num_components: int, seed: int = 0
) -> PrincipalAxes:
    """Compute the top principal components of the vectors in `df`, scanning it once per iteration."""
    vectors = df.select("indices", "values").coalesce(core_count(df.sparkSession))
    count, mean = _count_and_mean(vectors, num_features)
    axes = np.zeros((num_features, num_components))
    if count < 2 or num_features == 0:
        return PrincipalAxes(mean, axes)
    initial_block = np.random.default_rng(seed).normal(
        size=(num_features, max(DIRECTIONS_PER_PASS, num_components))
    )
    basis = np.linalg.qr(initial_block).Q
    cov_products = np.empty((num_features, 0))
    while True:
        block_product = (
            _multiply_scatter_matrix(vectors, mean, basis[:, cov_products.shape[1] :])
            / count
        )
        cov_products = np.hstack([cov_products, block_product])
        variances, eigenvectors = np.linalg.eigh(basis.T @ cov_products)
        variances = variances[::-1][:num_components]
        eigenvectors = eigenvectors[:, ::-1][:, :num_components]
        is_nonzero = variances > max(1e-13 * variances[0], 1e-26 * (mean @ mean))
        residuals = np.linalg.norm(
            cov_products @ eigenvectors - basis @ eigenvectors * variances, axis=0
        )
        if basis.shape[1] == num_features or np.all(
            residuals[is_nonzero] <= TOLERANCE * variances[is_nonzero]
        ):
            axes[:, : len(is_nonzero)] = basis @ eigenvectors * is_nonzero
            return PrincipalAxes(mean, axes)
        basis = np.hstack(
            [
                basis,
                np.linalg.qr(np.hstack([basis, block_product])).Q[:, basis.shape[1] :],
            ]
        )


def project_to_2d(df: DataFrame, axes: PrincipalAxes) -> DataFrame:
    """Replace each vector with its `x` and `y` coordinates on the first two axes, or nulls if the vector is null."""
    projected = df.withColumn("place", when(isnotnull("values"), axes.coordinates()))
    return projected.selectExpr("*", "place[0] AS x", "place[1] AS y").drop(
        "indices", "values", "place"
    )


def project_array_column(df: DataFrame, column: str) -> DataFrame:
    """Fit PCA on a raw array column and apply `project_to_2d`, using only finite arrays of the most common length."""
    is_valid = expr(
        f"array_size({column}) > 0 AND forall({column}, x -> coalesce(abs(x) < double('inf'), false))"
    )
    length_counts = df.where(is_valid).groupBy(size(column).alias("width")).count()
    num_features = (
        length_counts.agg(max_by("width", struct("count", "width"))).first()[0] or 0
    )
    values = when(
        is_valid & (size(column) == num_features), col(column).cast("array<double>")
    )
    vectors = df.withColumn("values", values).drop(column)
    vectors = vectors.withColumn("indices", transform("values", lambda _, index: index))
    return project_to_2d(
        vectors, fit_principal_axes(vectors.where(isnotnull("values")), num_features, 2)
    )
