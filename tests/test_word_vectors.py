"""Tests for word embedding training, using synthetic sequences."""

import numpy as np

from textlens.models.embeddings import WordEmbedding
from textlens.operators import factorization


def test_factorization_input_has_one_row_per_word(spark, monkeypatch):
    word_ids = np.random.default_rng(0).integers(1, 21, size=500).tolist()
    word_index_df = spark.range(1, 21).selectExpr(
        "int(id) AS word_id", "25 AS occurrences"
    )
    row_counts = []
    original_matrix_lines = factorization.matrix_lines

    def matrix_lines_spy(df, *args):
        row_counts.append(df.count())
        return original_matrix_lines(df, *args)

    monkeypatch.setattr(factorization, "matrix_lines", matrix_lines_spy)
    assert (
        WordEmbedding(size=4)
        .fit(spark.createDataFrame([(word_ids,)], "word_ids array<int>"), word_index_df)
        .count()
        == 20
    )
    assert row_counts == [20, 20]
