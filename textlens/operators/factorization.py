"""Truncated singular value decomposition of a sparse matrix of any shape, using randomized subspace iteration.

Follows Halko, Martinsson and Tropp, "Finding structure with randomness" (2011). The matrix and both factors remain
DataFrames. Each matrix product is one join and one aggregation; only rank-sized square matrices are collected.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, pmod, xxhash64

from textlens.functions.arrays import nested_literal
from textlens.functions.sparse import matrix_rows, get_parent_indices
from textlens.operators.summation import (
    KeyedSums,
    blocks,
    find_run_starts,
    sum_by_key,
    sum_over_partitions,
)
from textlens.session import checkpoint, run_concurrently, core_count

# Rows and columns are split into bands of this many ids, which bounds the size of a packed row and a task's sum buffer.
BAND = 2**15
OVERSAMPLING = 10
CELLS_PER_GROUP = 2**20
CELLS_PER_CHUNK = 1024
# Approximate size bounds for the tiles that each band is hash-partitioned into. Each tile emits its partial sums once.
LEAST_CELLS_PER_TILE = 2**20
MOST_CELLS_PER_TILE = 2**23
LINE_COLUMNS = ["id", "band", "others", "values"]
FACTOR_SCHEMA = "id bigint, vector array<double>"


def matrix_lines(
    rows: DataFrame,
    cells: Callable[[Iterator[pa.RecordBatch]], Iterator[KeyedSums]],
    size: int,
    band: int,
):
    """Build a sparse matrix with one record per row `id` and column `band`, holding indices (`others`) and `values`.

    `cells` maps `rows` to about `size` entries, which are summed by the key `row_id << 32 | col_id`.
    """
    num_groups = max(size // CELLS_PER_GROUP, 4 * core_count(rows.sparkSession))

    def pack_rows(keys: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
        row_ids, col_ids = keys >> 32, keys & 2**32 - 1
        starts = find_run_starts(keys - col_ids % band)
        offsets = np.append(starts, len(keys))
        list_arrays = [
            pa.ListArray.from_arrays(offsets, array)
            for array in (col_ids.astype(np.int32), sums)
        ]
        return pa.record_batch(
            [row_ids[starts].astype(np.int32), col_ids[starts] // band, *list_arrays],
            LINE_COLUMNS,
        )

    schema = "id int, band bigint, others array<int>, values array<double>"
    return checkpoint(
        sum_by_key(
            rows, cells, lambda keys: (keys >> 32) % num_groups, pack_rows, schema
        )
    )


def _tile_matrix(
    lines: DataFrame, size: int, transposed: bool
) -> tuple[DataFrame, int]:
    """Split the matrix or its transpose into tiles. Return the banded rows with a `tile` column, and the tile count."""

    def emit_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[KeyedSums]:
        for batch in batches:
            row_ids = (
                batch["id"]
                .to_numpy()
                .astype(np.int64)[get_parent_indices(batch["others"])]
            )
            col_ids = batch["others"].flatten().to_numpy().astype(np.int64)
            yield (
                col_ids << 32 | row_ids if transposed else row_ids << 32 | col_ids
            ), batch["values"].flatten().to_numpy()

    banded_df = matrix_lines(lines, emit_entries, size, BAND)
    band_sizes = dict(banded_df.groupBy("band").agg(F.sum(F.size("others"))).collect())
    tile_size = np.clip(
        size // core_count(lines.sparkSession),
        LEAST_CELLS_PER_TILE,
        MOST_CELLS_PER_TILE,
    )
    tile_counts = [
        math.ceil(band_sizes.get(band, 0) / tile_size)
        for band in range(max(band_sizes, default=0) + 1)
    ]
    offset, count = (
        nested_literal(per_band, "array<int>")[col("band")]
        for per_band in ([0, *accumulate(tile_counts)], tile_counts)
    )
    return banded_df.withColumn(
        "tile", (offset + pmod(xxhash64("id"), count)).cast("int")
    ), max(sum(tile_counts), 1)


def _vectors_to_numpy(batch: pa.RecordBatch) -> np.ndarray:
    return batch["vector"].flatten().to_numpy().reshape(batch.num_rows, -1)


def _add_scaled_vectors(
    sums: np.ndarray,
    targets: np.ndarray,
    values: np.ndarray,
    vectors: np.ndarray,
    lines: np.ndarray,
):
    """Add `values[i] * vectors[lines[i]]` to `sums[targets[i]]` for each cell, batching targets by cell count."""
    order = np.argsort(targets.astype(np.uint16), kind="stable")
    starts = find_run_starts(targets[order])
    lengths = np.diff(starts, append=len(order))
    for length in np.unique(lengths):
        run_starts = starts[lengths == length]
        for chunk in np.array_split(
            run_starts,
            min(len(run_starts), 1 + len(run_starts) * length // CELLS_PER_CHUNK),
        ):
            cells = order[chunk[:, None] + np.arange(length)]
            sums[targets[cells[:, 0]]] += (
                values[cells][:, None] @ vectors[lines[cells]]
            )[:, 0]


def _sum_vectors_by_id(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum vectors by id within a partition. The input must be sorted by id."""
    carry = []
    for batch in batches:
        batch = pa.concat_batches([*carry, batch])
        starts = find_run_starts(batch["id"].to_numpy())
        sums = matrix_rows(np.add.reduceat(_vectors_to_numpy(batch), starts))
        totals = pa.record_batch({"id": batch["id"].take(starts), "vector": sums}).cast(
            batch.schema
        )
        yield totals.slice(0, len(starts) - 1)
        carry = [totals.slice(len(starts) - 1)]
    yield from carry


def _compute_partial_products(
    lines: DataFrame, num_tiles: int, factor: DataFrame, transform: np.ndarray
) -> DataFrame:
    """Compute each tile's partial product. A task processes one tile, so it emits sums for one band, not all ids."""

    def multiply_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for band, band_blocks in groupby(
            blocks(batches), lambda block: block["band"][0].as_py()
        ):
            sums = np.zeros((BAND, transform.shape[1]))
            is_updated = np.zeros(BAND, bool)
            for batch in band_blocks:
                targets = (
                    batch["others"].flatten().to_numpy().astype(np.intp) - band * BAND
                )
                is_updated[targets] = True
                values = batch["values"].flatten().to_numpy()
                _add_scaled_vectors(
                    sums,
                    targets,
                    values,
                    _vectors_to_numpy(batch) @ transform,
                    get_parent_indices(batch["others"]),
                )
            yield pa.record_batch(
                {
                    "id": band * BAND + np.flatnonzero(is_updated),
                    "vector": matrix_rows(sums[is_updated]),
                }
            )

    return (
        lines.join(factor.hint("merge"), "id")
        .repartitionById(num_tiles, "tile")
        .mapInArrow(multiply_tile, FACTOR_SCHEMA)
    )


def _multiply_by_factor(
    lines: DataFrame, num_tiles: int, factor: DataFrame, transform: np.ndarray
) -> DataFrame:
    """Multiply the transpose of `lines` by `factor @ transform`, returning an `id` and `vector` per `others` index."""
    partial_products = _compute_partial_products(lines, num_tiles, factor, transform)
    return checkpoint(
        partial_products.repartition(num_tiles, "id")
        .sortWithinPartitions("id")
        .mapInArrow(_sum_vectors_by_id, FACTOR_SCHEMA)
    )


def _compute_orthonormal_transform(factor: DataFrame, width: int) -> np.ndarray:
    """Return the matrix that orthonormalizes a factor's columns, largest eigenvalue first, zeroing dependent ones."""

    def compute_gram(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        return sum(
            (rows.T @ rows for rows in map(_vectors_to_numpy, batches)),
            np.zeros((width, width)),
        )

    eigenvalues, eigenvectors = np.linalg.eigh(
        sum_over_partitions(factor, compute_gram, width**2).reshape(width, width)
    )
    is_nonzero = eigenvalues > 1e-12 * eigenvalues[-1]
    # Eigenvector signs are arbitrary, so normalize them to keep rounding errors from flipping them.
    scales = np.where(
        is_nonzero, np.copysign(1, eigenvectors.sum(axis=0)), 0
    ) / np.sqrt(np.where(is_nonzero, eigenvalues, 1))
    return (eigenvectors * scales)[:, ::-1]


def truncated_svd_from_rows(
    lines: DataFrame, rank: int, iterations: int = 1, seed: int = 0
) -> DataFrame:
    """Project sparse rows (`id`, `others`, `values`) onto the top `rank` components, returning `id` and `vector`."""
    num_cells = lines.agg(F.sum(F.size("others"))).first()[0] or 0
    tiling_jobs = [
        partial(_tile_matrix, lines, num_cells, transposed)
        for transposed in (False, True)
    ]
    (rows, columns), width = (
        run_concurrently(lines.sparkSession, tiling_jobs),
        rank + OVERSAMPLING,
    )
    random_vector = expr(
        f"transform(sequence(1, {width}), axis -> xxhash64(id, axis, {seed}) / pow(2, 63)) AS vector"
    )
    right = columns[0].select("id").distinct().select("id", random_vector)
    transform = np.eye(width)
    for _ in range(iterations):
        left = _multiply_by_factor(*columns, right, transform)
        right = _multiply_by_factor(
            *rows, left, _compute_orthonormal_transform(left, width)
        )
        transform = _compute_orthonormal_transform(right, width)
    return _multiply_by_factor(*columns, right, transform[:, :rank])


def truncated_svd_from_cells(
    cells: DataFrame, rank: int, iterations: int = 1, seed: int = 0
) -> DataFrame:
    """Project a COO matrix (`row`, `column`, `value`) onto the top `rank` components, returning `id` and `vector`."""
    sparse_rows = cells.selectExpr(
        "row AS id", "array(column) AS others", "array(value) AS values"
    )
    return truncated_svd_from_rows(sparse_rows, rank, iterations, seed)
