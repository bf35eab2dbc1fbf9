"""Tests for concatenating the features of two vector sets. All vectors are synthetic."""

from tests.helpers import get_query_plan, collect_sorted_rows
from textlens.operators.vectorizers import VectorSet

SCHEMA = "split string, pk_id bigint, indices array<bigint>, values array<double>"


def test_concatenates_vectors_without_sort_or_broadcast(spark):
    flags_df = spark.createDataFrame(
        [("train", 1, [0], [1.0]), ("test", 1, [1], [1.0])], SCHEMA
    )
    counts_df = spark.createDataFrame(
        [("train", 1, [0, 4], [2.0, 3.0]), ("test", 1, [], []), ("test", 2, [], [])],
        SCHEMA,
    )
    combined_df = VectorSet(flags_df, 2).followed_by(VectorSet(counts_df, 5)).rows
    assert "Sort" not in get_query_plan(
        combined_df
    ) and "Broadcast" not in get_query_plan(combined_df)
    assert collect_sorted_rows(combined_df, "split", "indices", "values") == [
        ("test", [1], [1]),
        ("train", [0, 2, 6], [1, 2, 3]),
    ]
