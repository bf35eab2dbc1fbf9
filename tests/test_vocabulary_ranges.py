"""Tests for indexing an unbounded vocabulary by range partition, using deliberately garbled synthetic texts."""

import random
from collections import Counter
from itertools import pairwise

import pytest

from tests.helpers import collect_sorted_rows
from textlens.operators import ranking
from textlens.operators.vectorizers import Analyzer, build_vocabulary


def test_indexes_terms_across_ranges_without_checkpointing_a_row_per_term(
    spark, monkeypatch
):
    rng = random.Random(0)
    row_counts = []
    original_checkpoint = ranking.checkpoint
    words = [
        rng.choice(["", "x" * 300])
        + "".join(rng.choices("aZ_\x01é\uffff😀", k=1 + n % 3))
        for n in range(99)
    ]
    letters = [rng.choices(words, k=100) for _ in range(40)]
    counts = Counter(
        term
        for tokens in letters
        for term in [*tokens, *map(" ".join, pairwise(tokens))]
    )

    def checkpoint_spy(df):
        row_counts.append((checkpointed_df := original_checkpoint(df)).count())
        return checkpointed_df

    monkeypatch.setattr(ranking, "checkpoint", checkpoint_spy)
    monkeypatch.setattr(ranking, "BYTES_PER_MARK", 2000, raising=False)
    monkeypatch.setattr(ranking, "STRINGS_PER_PAGE", 100, raising=False)
    texts_df = spark.createDataFrame(
        [(None,), ("",), *((" ".join(tokens),) for tokens in letters)],
        "text_normalized string",
    )
    vocabulary_df = build_vocabulary(texts_df, Analyzer(sizes=(1, 2), pattern="[^ ]+"))
    assert collect_sorted_rows(vocabulary_df) == [
        (term, counts[term], index) for index, term in enumerate(sorted(counts))
    ]
    assert (
        max(row_counts) < len(counts) / 50 and vocabulary_df.rdd.getNumPartitions() > 3
    )


@pytest.mark.parametrize("rows", [[], [(None,), (" . ",)]])
def test_texts_without_words_have_an_empty_vocabulary(spark, rows):
    vocabulary_df = build_vocabulary(
        spark.createDataFrame(rows, "text_normalized string"), Analyzer(sizes=(1, 2))
    )
    assert vocabulary_df.dtypes == [
        ("term", "string"),
        ("occurrences", "bigint"),
        ("term_index", "bigint"),
    ]
    assert collect_sorted_rows(vocabulary_df) == []
