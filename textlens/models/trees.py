"""Decision trees on sparse vectors, grown level by level from histograms aggregated in Spark.

Spark ML's trees store and scan every entry, although text vectors are almost entirely zeros. Here the training letters
are checkpointed as blocks of non-zero entries. One aggregation grows a level of all trees: tasks build histograms by
node, column and bin, the histograms are shuffled by node, and only each node's best split is collected.

Sampling depends only on the seed and the letter keys, and all sums are exact, so a model doesn't depend on the cluster.
"""

import base64
import io
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param import Param, Params
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from textlens.functions.sparse import matrix_rows, get_parent_indices
from textlens.models.layers import softmax
from textlens.models.stages import CELLS, with_scores
from textlens.operators.stage import SavableStage
from textlens.operators.summation import (
    KeyedSums,
    merge_keyed_sums,
    blocks,
    find_run_starts,
    slices,
    sum_by_key,
    sum_over_partitions,
)
from textlens.session import checkpoint, core_count, with_shuffle_cleanup

# Maximum number of cells, zeros included, in the dense matrix that a task builds for tree traversal.
CELLS_PER_CHUNK = 2**25
# The number of non-zero cells that justifies a separate task, and the upper bound per task.
LEAST_CELLS_PER_TASK = 2**22
MOST_CELLS_PER_TASK = 2**25
HISTOGRAM_ENTRIES_PER_GROUP = 2**21
# Boosting quantizes residuals to multiples of this step, which makes their sums independent of summation order.
RESIDUAL_STEP = 2.0**-16
# A quantized residual sum and its sample count are packed into one integer, with the count in the low bits.
COUNT_BITS = 20
# Up to this many nodes per tree, scanning the cells once per node is faster than aggregating them by key.
FEW_NODES = 8
MIN_SPLIT_GAIN = 1e-9
POISSON_CDF_THRESHOLDS = (
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]) * 2.0**64
)


@dataclass(frozen=True)
class Trees:
    """Node arrays of a tree ensemble. A sample goes to `left`, or to `left + 1` if its `column` value exceeds `limit`.

    A leaf is its own `left` and has an infinite threshold. `sums` holds the statistics of each node's training samples.
    """

    roots: np.ndarray
    column: np.ndarray
    limit: np.ndarray
    left: np.ndarray
    gain: np.ndarray
    sums: np.ndarray

    @classmethod
    def none(cls, channels: int) -> "Trees":
        empty = np.zeros(0, np.intp)
        return cls(
            empty,
            empty,
            np.zeros(0, np.float32),
            empty,
            np.zeros(0),
            np.zeros((0, channels)),
        )

    def with_leaves(self, count: int, as_roots: bool = False) -> "Trees":
        leaf_ids = len(self.left) + np.arange(count)
        return Trees(
            np.append(self.roots, leaf_ids) if as_roots else self.roots,
            np.append(self.column, np.zeros(count, np.intp)),
            np.append(self.limit, np.full(count, np.inf, np.float32)),
            np.append(self.left, leaf_ids),
            np.append(self.gain, np.zeros(count)),
            np.vstack([self.sums, np.zeros((count, self.sums.shape[1]))]),
        )


def _find_leaf_indices(
    matrix: np.ndarray,
    roots: np.ndarray,
    column: np.ndarray,
    limit: np.ndarray,
    left: np.ndarray,
):
    """Return the leaf index for each tree and sample. `matrix` has shape (features, samples)."""
    num_samples = matrix.shape[1]
    values = matrix.ravel()
    nodes = np.repeat(roots[:, None], num_samples, axis=1)
    is_internal = np.isfinite(limit)
    offsets = column * num_samples
    for tree_nodes in nodes:
        active = np.flatnonzero(is_internal[tree_nodes])
        while len(active):
            current = tree_nodes[active]
            tree_nodes[active] = current = left[current] + (
                values[offsets[current] + active] > limit[current]
            )
            active = active[is_internal[current]]
    return nodes


def _compute_bin_thresholds(rows: DataFrame, width: int, num_bins: int) -> np.ndarray:
    """Return sorted thresholds per column: zero, plus points within a standard deviation of its non-zero values' mean."""

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros((3, width))
        for batch in batches:
            columns, values = (
                batch[name].flatten().to_numpy() for name in ("indices", "values")
            )
            sums += [
                np.bincount(columns, weights, width)
                for weights in (None, values, values * values)
            ]
        return sums

    count, *power_sums = sum_over_partitions(
        rows.select("indices", "values"), sum_moments, 3 * width
    ).reshape(3, width, 1)
    mean, mean_square = power_sums / np.maximum(count, 1)
    thresholds = (
        mean
        + np.sqrt(np.maximum(mean_square - mean**2, 0))
        * np.linspace(-1, 1, num_bins)[1:-1]
    )
    return np.sort(np.hstack([np.zeros((width, 1)), thresholds]).astype(np.float32))


@dataclass(frozen=True)
class BinnedLetters:
    """Binned training data. Each block stores labels and, per column and bin, the indices of non-zero samples."""

    blocks: DataFrame
    limits: np.ndarray

    @classmethod
    def of(cls, rows: DataFrame, width: int, num_bins: int) -> "BinnedLetters":
        """Bin and checkpoint `rows`, which must have `label`, `indices`, `values` and a random 64-bit `draw`."""
        if not 2 <= num_bins <= 256:
            raise ValueError("trees need from 2 to 256 bins")
        thresholds = _compute_bin_thresholds(rows, width, num_bins)
        max_block_rows = min(max(CELLS_PER_CHUNK // width, 1), 2**16)

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches, max_block_rows):
                columns = block["indices"].flatten().to_numpy().astype(np.int64)
                values = block["values"].flatten().to_numpy().astype(np.float32)
                slots = columns * num_bins + sum(
                    values > threshold[columns] for threshold in thresholds.T
                )
                arrays = {
                    "label": block["label"].to_numpy().astype(np.int32),
                    "draw": block["draw"].to_numpy(),
                    "sizes": np.bincount(slots, minlength=width * num_bins).astype(
                        np.int32
                    ),
                    "letters": np.sort(
                        slots << 16 | get_parent_indices(block["indices"])
                    ).astype(np.uint16),
                }
                packed = {name: [array.tobytes()] for name, array in arrays.items()}
                yield pa.record_batch(packed | {"cells": [len(slots)]})

        schema = "label binary, draw binary, sizes binary, letters binary, cells bigint"
        packed_df = checkpoint(rows.mapInArrow(pack_blocks, schema))
        num_cells = packed_df.agg(F.sum("cells")).first()[0] or 1
        num_tasks = min(
            math.ceil(num_cells / LEAST_CELLS_PER_TASK), core_count(rows.sparkSession)
        )
        return cls(
            packed_df.coalesce(
                max(num_tasks, math.ceil(num_cells / MOST_CELLS_PER_TASK))
            ),
            thresholds,
        )

    def in_values(self, trees: Trees) -> np.ndarray:
        """Convert split thresholds from the bin indices used during training to feature values."""
        is_internal = np.isfinite(trees.limit)
        return np.where(
            is_internal,
            self.limits[
                trees.column, np.where(is_internal, trees.limit, 0).astype(int)
            ],
            np.inf,
        )


class _Block:
    """One row of `BinnedLetters.blocks`, deserialized on an executor."""

    def __init__(self, row: dict, zero_bins: np.ndarray):
        self.label = np.frombuffer(row["label"], np.int32)
        self.draw = np.frombuffer(row["draw"], np.uint64)
        self.sizes = np.frombuffer(row["sizes"], np.int32).reshape(len(zero_bins), -1)
        self.letters = np.frombuffer(row["letters"], np.uint16)
        self.zero_bins = zero_bins.astype(np.uint8)
        self.ends = np.append(0, self.sizes.sum(axis=1).cumsum()).tolist()

    def _holders(self, columns: np.ndarray) -> list[np.ndarray]:
        return [
            self.letters[self.ends[column] : self.ends[column + 1]]
            for column in columns.tolist()
        ]

    def table(self, columns: np.ndarray) -> np.ndarray:
        """Return a dense matrix of bin indices with shape (columns, samples)."""
        sizes = self.sizes[columns]
        matrix = np.repeat(self.zero_bins[columns], len(self.label))
        row_offsets = np.repeat(
            np.arange(len(columns)) * len(self.label), sizes.sum(axis=1)
        )
        bins = np.tile(np.arange(sizes.shape[1]).astype(np.uint8), len(columns))
        matrix[row_offsets + np.concatenate(self._holders(columns))] = np.repeat(
            bins, sizes.ravel()
        )
        return matrix.reshape(len(columns), -1)

    def cells(self, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return sample indices in histogram slot order, and slot sizes. Slot 0 has all samples; column bins follow."""
        sizes = np.concatenate(
            [
                [len(self.label)],
                np.zeros(self.sizes.shape[1] - 1, int),
                self.sizes[columns].ravel(),
            ]
        )
        return (
            np.concatenate([np.arange(len(self.label)), *self._holders(columns)]),
            sizes,
        )


def _tally_by_cell(
    held: np.ndarray,
    sizes: np.ndarray,
    first: np.ndarray,
    tallies: list[tuple],
    channels: int,
):
    """Yield one tree's histograms for a block by summing `tallies` by key. `first` is each sample's node key offset."""
    slots = np.repeat(np.arange(len(sizes)) * channels, sizes)
    if not (is_active := (first >= 0) & (tallies[0][1] > 0)).all():
        active_cells = np.flatnonzero(is_active[held])
        held = held[active_cells]
        slots = slots[active_cells]
    for channel, weights in tallies:
        yield merge_keyed_sums([((first + channel)[held] + slots, weights[held])])


def _build_node_histograms(
    held: np.ndarray,
    sizes: np.ndarray,
    first: np.ndarray,
    tallies: list[tuple],
    channels: int,
):
    """Yield histograms for a boosted tree with few nodes. Cells are sorted by slot, so no per-cell keys are needed."""
    slots = np.flatnonzero(sizes)
    starts = (sizes.cumsum() - sizes)[slots]
    packed = (tallies[1][1] / RESIDUAL_STEP).astype(np.int64) << COUNT_BITS | 1
    for offset in np.unique(first[first >= 0]):
        residuals, counts = np.divmod(
            np.add.reduceat((packed * (first == offset)).take(held), starts),
            2**COUNT_BITS,
        )
        keys = offset + slots[:, None] * channels + np.arange(channels)
        yield keys.ravel(), np.stack(
            [counts, residuals * RESIDUAL_STEP], axis=1
        ).ravel()


@dataclass(frozen=True)
class Bagging:
    """Objective that minimizes Gini impurity on a bootstrap sample per tree. Node statistics are class counts."""

    channels: int

    def tallies(self, block: _Block, leaves: np.ndarray) -> Iterator[list[tuple]]:
        """Yield the samples' histogram channels and weights for each tree being grown."""
        for tree in range(len(leaves)):
            # SplitMix64 (Steele et al., 2014) gives each sample its own stream of random numbers.
            state = block.draw + np.uint64((tree + 1) * 0x9E3779B97F4A7C15 % 2**64)
            for shift, multiplier in (
                (30, 0xBF58476D1CE4E5B9),
                (27, 0x94D049BB133111EB),
            ):
                state = (state ^ state >> shift) * np.uint64(multiplier)
            weights = (
                np.searchsorted(POISSON_CDF_THRESHOLDS, state)
                if len(leaves) > 1
                else np.ones(len(state))
            )
            yield [(block.label, weights.astype(np.float64))]

    def sizes_and_targets(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return sums.sum(axis=0), sums


@dataclass(frozen=True)
class Boosting:
    """Objective that fits a regression tree per class to logistic loss residuals. Nodes sum counts and residuals."""

    classes: int
    # Each node's contribution to its class margin, for the trees of previous rounds.
    steps: np.ndarray

    channels = 2

    def tallies(self, block: _Block, leaves: np.ndarray) -> Iterator[list[tuple]]:
        prior_leaves = leaves[: -self.classes]
        for label in range(self.classes):
            sign = np.where(block.label == label, 1.0, -1.0)
            margin = self.steps[prior_leaves[label :: self.classes]].sum(0)
            residual = (
                2 * sign * (1 - np.tanh(sign * margin)) if len(prior_leaves) else sign
            )
            yield [
                (0, np.ones(len(sign))),
                (1, np.rint(residual / RESIDUAL_STEP) * RESIDUAL_STEP),
            ]

    def sizes_and_targets(self, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return sums[0], sums[1:]


TreeObjective = Bagging | Boosting


def _find_best_splits(
    letters: BinnedLetters,
    trees: Trees,
    objective: TreeObjective,
    nodes: np.ndarray,
    tree_ids: np.ndarray,
    candidates: np.ndarray,
) -> pa.Table:
    """Find the split that most reduces squared error for each of `nodes`, among its tree's candidate columns."""
    used_columns, column_positions = np.unique(trees.column, return_inverse=True)
    tree_arrays = trees.roots, column_positions, trees.limit, trees.left
    channels = objective.channels
    num_bins = letters.limits.shape[1] + 1
    aggregate = (
        _build_node_histograms
        if isinstance(objective, Boosting) and len(nodes) <= FEW_NODES * len(candidates)
        else _tally_by_cell
    )
    zero_bins = (letters.limits < 0).sum(axis=1)
    rows_per_node = candidates.shape[1] + 1
    keys_per_node = rows_per_node * num_bins * channels
    node_offsets = np.full(len(trees.left), -1)
    node_offsets[nodes] = np.arange(len(nodes)) * keys_per_node

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[KeyedSums]:
        for row in slices(batches, 1):
            block = _Block(row.to_pylist()[0], zero_bins)
            leaves = _find_leaf_indices(block.table(used_columns), *tree_arrays)
            for offsets, columns, stats in zip(
                node_offsets[leaves[-len(candidates) :]],
                candidates,
                objective.tallies(block, leaves),
            ):
                yield from aggregate(*block.cells(columns), offsets, stats, channels)

    def score_nodes(sums: np.ndarray) -> np.ndarray:
        sizes, targets = objective.sizes_and_targets(sums)
        return (targets * targets).sum(axis=0) / np.maximum(sizes, 1)

    def select_splits(keys: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
        row_idx, entry_idx = np.divmod(keys, num_bins * channels)
        starts = find_run_starts(row_idx)
        (node, position), all_rows = np.divmod(
            row_idx[starts], rows_per_node
        ), np.arange(len(starts))
        hist = np.zeros((num_bins * channels, len(starts)))
        hist[entry_idx, np.repeat(all_rows, np.diff(starts, append=len(keys)))] = sums
        hist = hist.reshape(num_bins, channels, -1).swapaxes(0, 1)
        is_total = position == 0
        node_idx = np.cumsum(position == 0) - 1
        totals = hist[:, 0, is_total][:, node_idx]
        hist[
            :, zero_bins[candidates[tree_ids[node], position - 1]], all_rows
        ] += totals - hist.sum(axis=1)
        left_sums = hist.cumsum(axis=1)[:, :-1]
        gains = (
            score_nodes(left_sums)
            + score_nodes(totals[:, None] - left_sums)
            - score_nodes(totals)
        )
        max_gains = gains.max(axis=0)
        tied = np.flatnonzero(
            max_gains
            == np.maximum.reduceat(max_gains, np.flatnonzero(is_total))[node_idx]
        )
        best = tied[find_run_starts(node_idx[tied])]
        best_bin = gains[:, best].argmax(axis=0)
        split = {
            "column": candidates[tree_ids[node[best]], position[best] - 1],
            "bin": best_bin,
            "gain": max_gains[best],
        }
        split_stats = {
            "below": matrix_rows(left_sums[:, best_bin, best].T),
            "total": matrix_rows(totals[:, best].T),
        }
        return pa.record_batch({"node": node[best], **split, **split_stats})

    keys_per_group = (
        math.ceil(HISTOGRAM_ENTRIES_PER_GROUP / keys_per_node) * keys_per_node
    )
    schema = "node bigint, column bigint, bin bigint, gain double, below array<double>, total array<double>"
    return with_shuffle_cleanup(
        sum_by_key(
            letters.blocks,
            build_histograms,
            lambda keys: keys // keys_per_group,
            select_splits,
            schema,
        )
    ).toArrow()


def grow_trees(
    letters: BinnedLetters,
    trees: Trees,
    objective: TreeObjective,
    count: int,
    depth: int,
    draw: Callable,
) -> Trees:
    """Add `count` trees to `trees`. `draw` samples the candidate split columns for one tree and level."""
    trees = trees.with_leaves(count, as_roots=True)
    nodes = trees.roots[-count:]
    tree_ids = np.arange(count)
    for _ in range(max(depth, 1)):
        candidates = np.array([draw() for _ in range(count)])
        splits = _find_best_splits(
            letters, trees, objective, nodes, tree_ids, candidates
        ).sort_by("node")
        node_idx, column, split_bin, gain = (
            splits[name].to_numpy() for name in ("node", "column", "bin", "gain")
        )
        split_stats = (
            splits[name].combine_chunks().flatten().to_numpy()
            for name in ("below", "total")
        )
        left_sums, totals = (
            stats.reshape(-1, objective.channels) for stats in split_stats
        )
        trees.sums[nodes[node_idx]] = totals
        should_split = (
            gain > MIN_SPLIT_GAIN * objective.sizes_and_targets(totals.T)[0]
        ) & (depth > 0)
        parents = nodes[node_idx[should_split]]
        nodes = len(trees.left) + np.arange(2 * should_split.sum())
        trees = trees.with_leaves(len(nodes))
        tree_ids = np.repeat(tree_ids[node_idx[should_split]], 2)
        trees.column[parents], trees.limit[parents], trees.gain[parents] = (
            column[should_split],
            split_bin[should_split],
            gain[should_split],
        )
        trees.left[parents] = nodes[::2]
        trees.sums[nodes[::2]], trees.sums[nodes[1::2]] = (
            left_sums[should_split],
            (totals - left_sums)[should_split],
        )
        splittable = (
            np.count_nonzero(trees.sums[nodes], axis=1) > 1
            if isinstance(objective, Bagging)
            else slice(None)
        )
        nodes = nodes[splittable]
        tree_ids = tree_ids[splittable]
        if not len(nodes):
            break
    return trees


class TreeScores(SavableStage):
    """Fitted tree ensemble. Scores are the mean leaf class probabilities, or the softmax of the per-class margins."""

    nodes = Param(
        Params._dummy(), "nodes", "the trees' arrays, as a numpy archive in Base64"
    )
    width = Param(Params._dummy(), "width", "number of columns")
    classes = Param(Params._dummy(), "classes", "number of classes")

    @classmethod
    def of(
        cls, letters: BinnedLetters, trees: Trees, outputs: np.ndarray, classes: int
    ) -> "TreeScores":
        """Build a model. `outputs` has per-node class probabilities, or margin updates with trees cycling by class."""
        arrays = {"roots": trees.roots, "column": trees.column, "left": trees.left}
        buffer = io.BytesIO()
        np.savez_compressed(
            buffer,
            **arrays,
            limit=letters.in_values(trees),
            gain=trees.gain,
            outputs=outputs,
        )
        return cls(
            nodes=base64.b64encode(buffer.getvalue()).decode(),
            width=len(letters.limits),
            classes=classes,
        )

    def _arrays(self) -> dict[str, np.ndarray]:
        return dict(
            np.load(io.BytesIO(base64.b64decode(self.getOrDefault(self.nodes))))
        )

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature's fraction of the total split gain."""
        arrays = self._arrays()
        gains = np.bincount(
            arrays["column"], arrays["gain"], self.getOrDefault(self.width)
        )
        return DenseVector(gains / (gains.sum() or 1))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        arrays = self._arrays()
        num_classes = self.getOrDefault(self.classes)
        used_columns, column_positions = np.unique(
            arrays["column"], return_inverse=True
        )
        column_to_row = np.full(self.getOrDefault(self.width), len(used_columns))
        column_to_row[used_columns] = np.arange(len(used_columns))
        tree_arrays = (
            arrays["roots"],
            column_positions,
            arrays["limit"],
            arrays["left"],
        )
        outputs = arrays["outputs"]

        def score_batch(batch: pa.RecordBatch) -> np.ndarray:
            matrix = np.zeros((len(used_columns) + 1, batch.num_rows), np.float32)
            matrix[
                column_to_row[batch["indices"].flatten()],
                get_parent_indices(batch["indices"]),
            ] = batch["values"].flatten()
            leaves = _find_leaf_indices(matrix, *tree_arrays)
            if outputs.ndim == 1:
                return softmax(
                    sum(
                        outputs[round_leaves]
                        for round_leaves in leaves.reshape(
                            -1, num_classes, batch.num_rows
                        )
                    ).T.copy()
                )
            probability_sums = sum(outputs[tree_leaves] for tree_leaves in leaves)
            return probability_sums / probability_sums.sum(axis=1, keepdims=True)

        def score_vectors(vectors: pa.Array) -> pa.Array:
            batches = slices(
                [pa.RecordBatch.from_struct_array(vectors)],
                max(CELLS_PER_CHUNK // 4 // len(used_columns), 1),
            )
            return matrix_rows(
                np.vstack([np.zeros((0, num_classes)), *map(score_batch, batches)])
            )

        return with_scores(
            dataset, arrow_udf(score_vectors, "array<double>")(CELLS)
        ).drop(CELLS)
