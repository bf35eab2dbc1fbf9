"""Tests for multiplying a sparse matrix by a factor matrix. All matrices are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import collect_sorted_rows
from textlens.operators import factorization


@pytest.mark.parametrize(("cells_per_tile", "sums_per_id"), [(400, 1), (100, 4)])
def test_partial_sum_count_depends_on_tile_size_not_partition_count(
    spark, many_partitions, monkeypatch, cells_per_tile, sums_per_id
):
    monkeypatch.setattr(factorization, "BAND", 10)
    for limit in ("LEAST_CELLS_PER_TILE", "MOST_CELLS_PER_TILE"):
        monkeypatch.setattr(factorization, limit, cells_per_tile)
    matrix, vectors = np.hsplit(np.random.default_rng(0).normal(size=(40, 33)), [30])
    rows = [
        (row_id, list(range(30)), values)
        for row_id, values in enumerate(matrix.tolist())
    ]
    matrix_df = spark.createDataFrame(
        rows, "id int, others array<int>, values array<double>"
    )
    factor_df = spark.createDataFrame(
        enumerate(vectors.tolist()), factorization.FACTOR_SCHEMA
    )
    operands = (
        *factorization._tile_matrix(matrix_df, matrix.size, transposed=False),
        factor_df,
        np.eye(3),
    )
    assert (
        factorization._compute_partial_products(*operands).count() == 30 * sums_per_id
    )
    assert np.allclose(
        [
            vector
            for _, vector in collect_sorted_rows(
                factorization._multiply_by_factor(*operands)
            )
        ],
        matrix.T @ vectors,
    )


def test_sums_vectors_by_id_across_batches():
    batches = [
        pa.record_batch({"id": ids, "vector": [[1.0]] * len(ids)})
        for ids in ([1, 2], [2], [2, 3], [4])
    ]
    totals = pa.Table.from_batches(factorization._sum_vectors_by_id(iter(batches)))
    assert totals.to_pydict() == {"id": [1, 2, 3, 4], "vector": [[1], [3], [1], [1]]}
