"""Tests for the term counts used to build an unbounded vocabulary, using synthetic texts."""

from tests.helpers import get_query_plan, collect_sorted_rows
from textlens.operators.vectorizers import Analyzer


def test_count_terms_skips_per_letter_aggregation(spark):
    texts_df = spark.createDataFrame(
        [("a b a",), ("",), (None,), ("b a",)], "text_normalized string"
    )
    counts_df = Analyzer(sizes=(1, 2, 2)).count_terms(texts_df)
    assert "squares" not in get_query_plan(counts_df)
    assert collect_sorted_rows(counts_df) == [
        ("a", 3),
        ("a b", 2),
        ("b", 2),
        ("b a", 4),
    ]
