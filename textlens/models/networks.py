"""Self-normalizing and recurrent networks with data-parallel training.

Each task trains a model replica on its partition with Adam, and Spark averages the weights (Stich, "Local SGD
converges fast and communicates little", 2019). Only weights are transferred, and failed tasks are safe to retry.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, pmod, struct, xxhash64

from textlens.functions.sparse import matrix_rows, to_dense
from textlens.models import layers
from textlens.models.embeddings import WordVectors
from textlens.models.stages import with_scores
from textlens.models.training import (
    TrainingSet,
    repartition_deterministically,
    choose_partition_count,
)
from textlens.operators.summation import blocks, sum_over_partitions
from textlens.session import scratch_folder
from textlens.sources.schemas import KEY

Weights = dict[str, np.ndarray]

PREDICTION_BATCH_SIZE = 256
WEIGHT_CHUNK_SIZE = 2**14


class Adam:
    """Adam optimizer (Kingma and Ba, 2015) that updates a task-local copy of the weights."""

    MEAN_DECAY, SQUARE_DECAY, EPSILON = 0.9, 0.999, 1e-7

    def __init__(self, weights: Weights, learning_rate: float):
        self.weights = {name: matrix.copy() for name, matrix in weights.items()}
        self.means, self.squares = (
            {name: np.zeros_like(matrix) for name, matrix in weights.items()}
            for _ in range(2)
        )
        self.learning_rate, self.steps = learning_rate, 0

    def step(self, gradients: Weights) -> None:
        """Update the weights in place, in chunks of rows so that intermediate results stay in the CPU cache."""
        self.steps += 1
        rate = (
            self.learning_rate
            * math.sqrt(1 - self.SQUARE_DECAY**self.steps)
            / (1 - self.MEAN_DECAY**self.steps)
        )
        for name, full_gradient in gradients.items():
            matrices = (
                full_gradient,
                self.means[name],
                self.squares[name],
                self.weights[name],
            )
            chunk_rows = math.ceil(WEIGHT_CHUNK_SIZE / max(full_gradient.shape[1], 1))
            for start in range(0, len(full_gradient), chunk_rows):
                gradient, mean, mean_square, weights = (
                    matrix[start : start + chunk_rows] for matrix in matrices
                )
                mean += (1 - self.MEAN_DECAY) * (gradient - mean)
                mean_square += (1 - self.SQUARE_DECAY) * (gradient**2 - mean_square)
                weights -= rate * mean / (np.sqrt(mean_square) + self.EPSILON)


@dataclass(frozen=True, kw_only=True)
class Network:
    """Base class with the hyperparameters and training loop. Subclasses define the layers."""

    passes: int = 4
    batch_size: int = 32
    learning_rate: float = 0.003
    dropout: float = 0.3
    # Maximum number of replicas trained in parallel.
    copies: int = 1024
    # Approximate bounds on a replica's local steps per averaging round. Small partitions are repeated to reach the
    # minimum; the maximum keeps replicas from diverging.
    least_steps: int = 16
    most_steps: int = 500
    seed: int = 0

    input_columns = ("indices", "values")

    def shapes(self, num_features: int, num_classes: int) -> dict[str, tuple[int, int]]:
        """Return the input and output dimensions of each weight matrix."""
        raise NotImplementedError

    def layers(
        self, weights: Weights, gradients: Weights, random: np.random.Generator | None
    ) -> list[Callable]:
        """Return the layers in order. The first takes the mini-batch and the last outputs one logit per class."""
        raise NotImplementedError

    def initial_weights(self, num_features: int, num_classes: int) -> Weights:
        random = np.random.default_rng(self.seed)
        return {
            name: np.vstack(
                [random.normal(0, fan_in**-0.5, (fan_in, fan_out)), np.zeros(fan_out)]
            ).astype(np.float32)
            for name, (fan_in, fan_out) in self.shapes(
                num_features, num_classes
            ).items()
        }

    def group_rows(self, batch: pa.RecordBatch, batch_size: int) -> list[np.ndarray]:
        """Return the row indices of each mini-batch."""
        return np.split(
            np.arange(batch.num_rows), range(batch_size, batch.num_rows, batch_size)
        )

    def forward(
        self,
        weights: Weights,
        batch: pa.RecordBatch,
        random: np.random.Generator | None = None,
    ):
        """Return the logits and a function that backpropagates their gradient to the weights."""
        activations, gradients, grad_fns = batch, {}, []
        for layer in self.layers(weights, gradients, random):
            activations, grad_fn = layer(activations)
            grad_fns.append(grad_fn)

        def backpropagate(gradient: np.ndarray) -> Weights:
            for grad_fn in reversed(grad_fns):
                gradient = grad_fn(gradient)
            return gradients

        return activations, backpropagate

    def gradients(
        self,
        weights: Weights,
        batch: pa.RecordBatch,
        random: np.random.Generator | None,
    ) -> Weights:
        """Compute the gradients of the mean cross-entropy loss."""
        logits, backpropagate = self.forward(weights, batch, random)
        d_logits = layers.softmax(logits)
        d_logits[np.arange(batch.num_rows), batch["label"]] -= 1
        return backpropagate(d_logits / batch.num_rows)

    def _train_copy(
        self,
        weights: Weights,
        round_id: int,
        repeats: int,
        batches: Iterator[pa.RecordBatch],
    ) -> np.ndarray:
        """Train one replica and return its row count, followed by its flattened weights scaled by that count."""
        random = np.random.default_rng(
            [self.seed, round_id, TaskContext.get().partitionId()]
        )
        optimizer = Adam(weights, self.learning_rate)
        num_rows = 0
        for batch in blocks(batches):
            for _ in range(repeats):
                shuffled = batch.take(random.permutation(batch.num_rows))
                mini_batches = self.group_rows(shuffled, self.batch_size)
                random.shuffle(mini_batches)
                for row_indices in mini_batches:
                    optimizer.step(
                        self.gradients(
                            optimizer.weights, shuffled.take(row_indices), random
                        )
                    )
            num_rows += batch.num_rows
        return num_rows * np.concatenate(
            [[1.0], *(matrix.ravel() for matrix in optimizer.weights.values())]
        )

    def _segments(self, train: TrainingSet, num_replicas: int) -> list[DataFrame]:
        """Split the training rows into enough segments to average the replicas within about `most_steps` steps."""
        df = train.rows.select(*KEY, "label", *self.input_columns)
        spark = train.rows.sparkSession
        num_segments = math.ceil(
            train.size / (num_replicas * self.batch_size * self.most_steps)
        )
        segments = [df] * num_segments
        if num_segments > 1:
            staging_path = scratch_folder(spark)
            segmented_df = df.withColumn("segment", pmod(xxhash64(*KEY), num_segments))
            segmented_df.hint("rebalance", "segment").write.parquet(
                staging_path, partitionBy="segment"
            )
            staged_df = spark.read.parquet(staging_path)
            segments = [
                staged_df.where(col("segment") == segment_id)
                for segment_id in range(num_segments)
            ]
        return [
            repartition_deterministically(segment_df, num_replicas)
            for segment_df in segments
        ]

    def fit(self, train: TrainingSet) -> "NetworkModel":
        weights = self.initial_weights(train.width, train.classes)
        offsets = np.cumsum([1, *(matrix.size for matrix in weights.values())])
        num_replicas = min(self.copies, choose_partition_count(train.size))
        repeats = math.ceil(
            self.least_steps / max(train.size / (num_replicas * self.batch_size), 1)
        )
        for round_id, segment_df in enumerate(
            self._segments(train, num_replicas) * self.passes
        ):
            total = sum_over_partitions(
                segment_df,
                partial(self._train_copy, weights, round_id, repeats),
                offsets[-1],
            )
            (num_rows,), *weighted_sums = np.split(total, offsets[:-1])
            if num_rows:
                means = (
                    (weighted_sum / num_rows).astype(np.float32)
                    for weighted_sum in weighted_sums
                )
                weights = {
                    name: mean.reshape(matrix.shape)
                    for (name, matrix), mean in zip(weights.items(), means)
                }
        return NetworkModel(train.rows.sparkSession, self, weights)


@dataclass(frozen=True)
class NetworkModel:
    spark: SparkSession
    network: Network
    weights: Weights

    def transform(self, df: DataFrame) -> DataFrame:
        # Compute in float64 and round to float32 so that a row's logits don't depend on the rest of its batch.
        network = self.network
        weights = {
            name: matrix.astype(np.float64) for name, matrix in self.weights.items()
        }

        def predict_probabilities(inputs: pa.Array) -> pa.Array:
            batch = pa.RecordBatch.from_struct_array(inputs)
            logits = np.empty((batch.num_rows, weights["output"].shape[1]), np.float32)
            for row_indices in network.group_rows(batch, PREDICTION_BATCH_SIZE):
                logits[row_indices], _ = network.forward(
                    weights, batch.take(row_indices)
                )
            return matrix_rows(layers.softmax(logits.astype(np.float64)))

        return with_scores(
            df,
            arrow_udf(predict_probabilities, "array<double>")(
                struct(*network.input_columns)
            ),
        )

    def save(self, path: str) -> None:
        matrices = pa.table(
            {
                "name": list(self.weights),
                "matrix": [list(matrix) for matrix in self.weights.values()],
            }
        )
        self.spark.createDataFrame(matrices).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, network: Network) -> "NetworkModel":
        records = spark.read.parquet(path).toArrow().to_pylist()
        return cls(
            spark,
            network,
            {
                record["name"]: np.array(record["matrix"], np.float32)
                for record in records
            },
        )


@dataclass(frozen=True, kw_only=True)
class SelfNormalizingNetwork(Network):
    """Dense SELU layers with alpha dropout. Sparse input vectors are densified one mini-batch at a time."""

    hidden: tuple[int, ...] = (32, 32)

    def shapes(self, num_features: int, num_classes: int) -> dict[str, tuple[int, int]]:
        names = [f"hidden_{depth}" for depth in range(len(self.hidden))]
        return dict(
            zip(
                [*names, "output"],
                zip([num_features, *self.hidden], [*self.hidden, num_classes]),
            )
        )

    def layers(
        self, weights: Weights, gradients: Weights, random: np.random.Generator | None
    ) -> list[Callable]:
        linear = partial(layers.linear, weights=weights, gradients=gradients)
        input_weights = weights["hidden_0"]
        stack = [
            lambda batch: (
                to_dense(batch, len(input_weights) - 1, input_weights.dtype),
                lambda gradient: None,
            )
        ]
        for depth in range(len(self.hidden)):
            stack.append(partial(linear, name=f"hidden_{depth}", is_first=depth == 0))
            stack += [
                layers.selu,
                partial(layers.alpha_dropout, rate=self.dropout, random=random),
            ]
        return [*stack, partial(linear, name="output")]


@dataclass(frozen=True, kw_only=True)
class RecurrentNetwork(Network):
    """An optionally bidirectional LSTM or GRU over frozen word embeddings (`vectors`), followed by a dense layer."""

    cell: str = "lstm"
    both_ways: bool = False
    units: int = 32
    hidden: int = 50
    learning_rate: float = 0.01
    vectors: WordVectors | None = field(default=None, repr=False)

    input_columns = WordVectors.COLUMNS

    @property
    def _directions(self) -> dict[str, int]:
        return {"forward": 1, "backward": -1} if self.both_ways else {"forward": 1}

    def shapes(self, num_features: int, num_classes: int) -> dict[str, tuple[int, int]]:
        cells = dict.fromkeys(
            self._directions,
            (self.units + num_features, self.units * layers.CELLS[self.cell][1]),
        )
        return cells | {
            "hidden": (self.units * len(cells), self.hidden),
            "output": (self.hidden, num_classes),
        }

    def initial_weights(self, num_features: int, num_classes: int) -> Weights:
        weights = super().initial_weights(num_features, num_classes)
        # Chrono initialization (Tallec and Ollivier, 2018): time scales range from two words to a typical letter.
        log_timescales = np.log(np.geomspace(2, 200, self.units))
        for direction in self._directions:
            # An LSTM whose input gates start near zero just sums its inputs and is slow to learn word order.
            biases = (
                [log_timescales, -log_timescales / 2]
                if self.cell == "lstm"
                else [log_timescales]
            )
            weights[direction][-1, : self.units * len(biases)] = np.concatenate(biases)
        return weights

    def group_rows(self, batch: pa.RecordBatch, batch_size: int) -> list[np.ndarray]:
        """Bucket rows by sequence length, since a mini-batch takes as many time steps as its longest sequence."""
        longest_first = np.argsort(
            -batch["word_ids"].value_lengths().to_numpy(), kind="stable"
        )
        return [
            longest_first[row_indices]
            for row_indices in super().group_rows(batch, batch_size)
        ]

    def layers(
        self, weights: Weights, gradients: Weights, random: np.random.Generator | None
    ) -> list[Callable]:
        linear = partial(layers.linear, weights=weights, gradients=gradients)
        dropout = partial(layers.dropout, rate=self.dropout, random=random)

        def encode(batch: pa.RecordBatch):
            # Variational dropout: apply the same mask to every word in a sequence.
            masks, _ = dropout(
                np.ones((batch.num_rows, self.vectors.size), weights["output"].dtype)
            )
            sequences = [
                seq * mask for seq, mask in zip(self.vectors.of_letters(batch), masks)
            ]
            outputs = [
                layers.run_recurrent_layer(
                    [seq[::stride] for seq in sequences],
                    weights,
                    gradients,
                    direction,
                    self.cell,
                )
                for direction, stride in self._directions.items()
            ]

            def backward(gradient: np.ndarray) -> None:
                for (_, grad_fn), d_state in zip(
                    outputs, np.hsplit(gradient, len(outputs))
                ):
                    grad_fn(d_state)

            return np.hstack([state for state, _ in outputs]), backward

        return [
            encode,
            partial(linear, name="hidden"),
            layers.relu,
            dropout,
            partial(linear, name="output"),
        ]
