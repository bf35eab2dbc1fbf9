"""Label encoding and training set splits for model evaluation."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    explode,
    get,
    lit,
    nullifzero,
    sort_array,
    transform,
    xxhash64,
)

from textlens.functions.arrays import nested_literal
from textlens.operators.ranking import add_row_index, add_row_index_per_group
from textlens.sources.schemas import LETTER_GROUP_KEY, KEY


@dataclass(frozen=True)
class LabelEncoder:
    """Encodes a category from either split as its index in the training categories, sorted by code point."""

    names: list[str]

    def code(self, category: Column) -> Column:
        return (
            nullifzero(
                array_position(nested_literal(self.names, "array<string>"), category)
            )
            - 1
        ).cast("int")

    def name(self, code: Column) -> Column:
        return get(nested_literal(self.names, "array<string>"), code)

    def one_hot(self, code: Column) -> Column:
        return transform(
            nested_literal(self.names, "array<string>"),
            lambda _, index: (index == code).cast("int"),
        )


def in_validation(train: DataFrame) -> Column:
    """Return a predicate matching the last 20% of training letters by id. It can filter any table without a join."""
    indexed = add_row_index(train.select("pk_id"), ["pk_id"], "position")
    cutoff_row = indexed.where(col("position") == 4 * indexed.count() // 5).first()
    return col("pk_id") >= cutoff_row.pk_id if cutoff_row else lit(False)


def assign_stratified_folds(train: DataFrame, num_folds: int) -> DataFrame:
    """Return each letter's key and `fold`, assigned round-robin by ascending id within each category."""
    indexed = add_row_index_per_group(
        train.select(*KEY, "category"), "category", ["pk_id"], "position"
    )
    return indexed.select(*KEY, (col("position") % num_folds).cast("int").alias("fold"))


def generate_permutations(
    letters: DataFrame, num_letters: int, seeds: range
) -> DataFrame:
    """Return each letter's key and `positions`: its zero-based index in one random permutation per seed.

    Permutations are derived from key hashes, so they are deterministic across reruns and task retries. Filtering to
    positions below k gives a sample of exactly k letters.
    """
    seeded = letters.select(*KEY, explode(lit(list(seeds))).alias("seed"))
    indexed = add_row_index(seeded, ["seed", xxhash64("seed", *KEY), *KEY], "position")
    positions = transform(
        sort_array(collect_list("position")), lambda position: position % num_letters
    )
    return indexed.groupBy(LETTER_GROUP_KEY).agg(positions.alias("positions"))
