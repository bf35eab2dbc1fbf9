"""The training set, model interfaces and partitioning helpers shared by all learners."""

import math
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

from textlens.session import checkpoint
from textlens.sources.schemas import LETTER_GROUP_KEY, KEY

# Iterative learners run many short jobs, so partitions must be large enough to amortize task startup but fit in memory.
MIN_TASKS = 4
ROWS_PER_SQUARED_TASK = 200
MAX_ROWS_PER_TASK = 25_000


@dataclass(frozen=True)
class TrainingSet:
    """Training rows with the letter key, a `label` in `range(classes)`, and a feature vector of size `width`."""

    rows: DataFrame
    width: int
    classes: int
    # As in VectorSet.
    unlimited_from: int | None = None
    # The partition count, if the rows are the output of `repartition_deterministically` or a subset of it.
    laid_out_in: int | None = None

    def where(self, condition: Column | str) -> "TrainingSet":
        return replace(self, rows=self.rows.where(condition))

    def joined(self, other_df: DataFrame) -> "TrainingSet":
        """Join extra columns on the letter key and checkpoint the result, since it will be read many times."""
        return replace(
            self,
            rows=checkpoint(self.rows.join(other_df, LETTER_GROUP_KEY)),
            laid_out_in=None,
        )

    @cached_property
    def class_sizes(self) -> list[int]:
        label_counts = dict(self.rows.groupBy("label").count().collect())
        return [label_counts.get(label, 0) for label in range(self.classes)]

    @property
    def size(self) -> int:
        return sum(self.class_sizes)


class Model(Protocol):
    def transform(self, df: DataFrame) -> DataFrame: ...

    def save(self, path: str) -> None: ...


class Learner(Protocol):
    def fit(self, train: TrainingSet) -> Model: ...


def choose_partition_count(num_rows: int) -> int:
    """Return a partition count that scales with sqrt(num_rows), with a minimum and a cap on rows per partition."""
    return max(
        MIN_TASKS,
        math.isqrt(num_rows // ROWS_PER_SQUARED_TASK),
        math.ceil(num_rows / MAX_ROWS_PER_TASK),
    )


def repartition_deterministically(df: DataFrame, num_partitions: int) -> DataFrame:
    """Hash-partition and checkpoint the rows in a pseudorandom order that depends only on their keys.

    This makes seeded training reproducible regardless of the cluster, the storage layout of the input, or executor
    failures.
    """
    return checkpoint(
        df.repartition(num_partitions, *LETTER_GROUP_KEY).sortWithinPartitions(
            xxhash64(*KEY)
        )
    )
