"""Tests for bigram counts over letter bodies. All texts are synthetic."""

from tests.helpers import get_query_plan, collect_sorted_rows
from textlens.operators import frequencies


def letters(spark):
    rows = [
        ("x", "A b a b"),
        ("x", "a b"),
        ("y", "b"),
        ("y", ""),
        ("z", None),
        (None, "a"),
    ]
    return spark.createDataFrame(rows, "category string, body string").coalesce(1)


def test_bigrams_are_counted_without_explode(spark):
    pairs_df = frequencies.count_pairs(letters(spark))
    by_category_df = frequencies.count_bigrams_by_category(letters(spark))
    assert "Generate" not in get_query_plan(pairs_df) + get_query_plan(by_category_df)
    assert set(collect_sorted_rows(pairs_df)) == {
        ("a", "b", 3),
        ("b", "a", 1),
        ("b", None, 3),
        ("a", None, 1),
    }
    assert collect_sorted_rows(by_category_df) == [
        ("x", "a", "b", 3, 2),
        ("x", "b", "a", 1, 1),
    ]


def test_hits_are_deduplicated_and_do_not_span_letters(spark):
    term_rows = [
        ("word", "top", "a", None),
        ("word", "top", "c", None),
        ("bigram", "bottom", "b", "a"),
    ]
    terms_df = spark.createDataFrame(
        term_rows, "kind string, side string, w1 string, w2 string"
    )
    hits = {
        body: counts
        for _, body, *counts in frequencies.add_hit_counts(
            letters(spark), terms_df
        ).collect()
    }
    no_hits, one_word_hit = [0, 0, 0, 0], [1, 0, 0, 0]
    assert hits == {
        "A b a b": [1, 0, 0, 1],
        "a b": one_word_hit,
        "b": no_hits,
        "": no_hits,
        None: [None] * 4,
        "a": one_word_hit,
    }
