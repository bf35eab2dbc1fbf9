from collections import Counter
from dataclasses import replace
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from tests.helpers import collect_sorted_rows
from textlens.models import embeddings
from textlens.models.embeddings import WordEmbedding, WordVectors
from textlens.models.layers import softmax
from textlens.models.networks import (
    NetworkModel,
    RecurrentNetwork,
    SelfNormalizingNetwork,
)
from textlens.models.training import TrainingSet
from textlens.operators import factorization, sequences

VECTORS = np.random.default_rng(0).normal(size=(6, 3)).astype(np.float32)


@pytest.fixture
def learned(spark):
    rows = [(word_id, vector.tolist()) for word_id, vector in enumerate(VECTORS, 1)]
    return spark.createDataFrame(rows, "word_id int, embedding array<float>")


def accuracy(model, df) -> float:
    return model.transform(df).agg(expr("avg(double(prediction = label))")).first()[0]


def assert_gradients_match_numerical(
    network, batch: pa.RecordBatch, input_dim: int
) -> None:
    rng = np.random.default_rng(2)
    weights = {
        name: rng.normal(0, 0.5, matrix.shape)
        for name, matrix in network.initial_weights(input_dim, 3).items()
    }

    def compute_loss(name: str, delta: np.ndarray) -> float:
        logits, _ = network.forward(
            weights | {name: weights[name] + delta}, batch, np.random.default_rng(1)
        )
        return -np.log(
            softmax(logits)[np.arange(batch.num_rows), batch["label"]]
        ).mean()

    gradients = network.gradients(weights, batch, np.random.default_rng(1))
    for name, matrix in weights.items():
        step = rng.normal(0, 1e-6, matrix.shape)
        assert (gradients[name] * step).sum() == pytest.approx(
            (compute_loss(name, step) - compute_loss(name, -step)) / 2, rel=1e-4
        )


def test_dense_gradients():
    batch = pa.record_batch(
        {
            "indices": [[0, 3], [], [1]],
            "values": [[1.0, 2.0], [], [-1.0]],
            "label": [0, 1, 2],
        }
    )
    assert_gradients_match_numerical(SelfNormalizingNetwork(hidden=(5, 4)), batch, 4)


@pytest.mark.parametrize("cell", ["lstm", "gru"])
@pytest.mark.parametrize("both_ways", [False, True])
def test_recurrent_gradients(learned, cell, both_ways):
    network = RecurrentNetwork(
        cell=cell,
        both_ways=both_ways,
        units=4,
        hidden=6,
        vectors=WordVectors.share(learned, 3),
    )
    word_ids = [[1, 2, 3, 9, 4], [5, 6], [2, 2], []]
    batch = pa.record_batch(
        {"word_ids": word_ids, "rare_words": [None] * 4, "label": [0, 1, 2, 0]}
    )
    assert_gradients_match_numerical(network, batch, 3)


@pytest.mark.parametrize("cell", ["lstm", "gru"])
def test_recurrent_networks_learn_word_order(spark, learned, cell):
    vectors = WordVectors.share(learned, 3)
    word_ids_expr = "concat(if(id % 2 = 0, array(1, 2), array(2, 1)), array_repeat(3, int(id % 7))) AS word_ids"
    df = spark.range(1500).selectExpr(
        "'train' AS split", "id AS pk_id", "int(id % 2) AS label", word_ids_expr
    )
    df = vectors.with_rare_words(df, learned)
    network = RecurrentNetwork(cell=cell, dropout=0.0, passes=6, vectors=vectors)
    model = network.fit(TrainingSet(df.where("pk_id < 1200"), 3, 2))
    assert accuracy(model, df.where("pk_id >= 1200")) == 1


def test_segmented_training_is_reproducible_and_model_round_trips(spark, tmp_path):
    df = spark.range(4000).selectExpr(
        "'train' AS split",
        "id AS pk_id",
        "int((id + id div 2) % 2) AS label",
        "array(id % 2, 2 + id div 2 % 2) AS indices",
        "array(1D, 1D) AS values",
    )
    network = SelfNormalizingNetwork(
        dropout=0.0, learning_rate=0.01, passes=2, copies=2, most_steps=20
    )
    training_set = TrainingSet(df.where("pk_id < 3600"), 4, 2)
    network.fit(training_set).save(str(tmp_path / "model"))
    model = NetworkModel.load(spark, str(tmp_path / "model"), network)
    refit_model = network.fit(
        replace(training_set, rows=training_set.rows.repartition(3))
    )
    assert accuracy(model, df.where("pk_id >= 3600")) == 1
    assert all(
        np.allclose(matrix, refit_model.weights[name], atol=1e-5)
        for name, matrix in model.weights.items()
    )


@pytest.mark.parametrize("head_words", [6, 2, 0])
def test_mean_embedding_includes_non_broadcast_words(
    spark, learned, monkeypatch, head_words
):
    monkeypatch.setattr(embeddings, "SHARED_VECTOR_BYTES", head_words * 12)
    vectors = WordVectors.share(learned, 3)
    letters = [[6, 1, 3, 6, 9], [2], [], [9]]
    schema = "split string, pk_id bigint, word_ids array<int>"
    df = spark.createDataFrame([("train", *row) for row in enumerate(letters)], schema)
    means_df = vectors.with_rare_words(df, learned).select("pk_id", vectors.mean())
    expected = [
        VECTORS[[5, 0, 2, 5]].sum(axis=0) / 5,
        VECTORS[1],
        np.zeros(3),
        np.zeros(3),
    ]
    assert vectors.head_words == head_words
    assert np.allclose([mean for _, mean in collect_sorted_rows(means_df)], expected)


def test_cooccurrence_counts_respect_letter_and_window_boundaries(spark):
    letters = [[1, 2, 3, 1, 9, 2], [], [2], [3, 8], [1, 1]]
    expected = Counter()
    for word_ids in letters:
        for (word_pos, word), (context_pos, context) in permutations(
            enumerate(word_ids), 2
        ):
            if word <= 3 and abs(word_pos - context_pos) <= 3:
                expected[word, context] += 4 - abs(word_pos - context_pos)
    df = spark.createDataFrame(
        [(word_ids,) for word_ids in letters], "word_ids array<int>"
    ).coalesce(2)
    counts = WordEmbedding(window=3).neighbour_counts(df, learned=3).collect()
    assert {(word, context): weight for word, context, weight in counts} == expected


def test_words_with_similar_contexts_have_similar_embeddings(spark):
    lines = [f"feed the {animal} some hay" for animal in ("cow", "goat", "horse")] * 5
    lines += (
        [f"pay a {charge} by wire" for charge in ("fee", "fine", "tax")] * 5
        + ["alone"] * 5
        + ["rare words"] * 4
    )
    texts_df = spark.createDataFrame(
        [("train", *row) for row in enumerate(lines)],
        ["split", "pk_id", "text_normalized"],
    )
    index_df = sequences.index_words(texts_df)
    matrix_df = embeddings.embedding_matrix(
        index_df,
        WordEmbedding().fit(sequences.encode(texts_df, index_df), index_df),
        100,
    )
    rows = matrix_df.collect()
    vectors = {row.word: np.array(row.embedding) for row in rows}
    assert {row.word for row in rows if not row.found} == {None, "rare", "words"}
    assert all(
        len(row.embedding) == 100 and any(row.embedding) == row.found for row in rows
    )
    assert len({tuple(row.embedding) for row in rows}) == len(rows) - 2
    assert 10 * np.linalg.norm(vectors["cow"] - vectors["goat"]) < np.linalg.norm(
        vectors["cow"] - vectors["tax"]
    )


def test_embeddings_separate_distinct_contexts_in_large_vocabulary(spark):
    distinct_df = spark.range(10_000).selectExpr(
        "'word' || (id % 2000) || ' beside' || (id % 2000) AS text"
    )
    similar_df = spark.range(10).selectExpr(
        "'like' || (id % 2) || ' beside7' || if(id = 0, ' stray', '') AS text"
    )
    texts_df = distinct_df.union(similar_df).selectExpr(
        "'train' AS split", "monotonically_increasing_id() AS pk_id", "text"
    )
    texts_df = texts_df.withColumnRenamed("text", "text_normalized")
    index_df = sequences.index_words(texts_df)
    embeddings_df = index_df.join(
        WordEmbedding().fit(sequences.encode(texts_df, index_df), index_df), "word_id"
    )
    vectors = {
        word: np.array(embedding) / 10
        for word, embedding in collect_sorted_rows(embeddings_df, "word", "embedding")
    }
    word_matrix = np.array([vectors[f"word{i}"] for i in range(2000)])
    assert np.abs(word_matrix @ word_matrix.T - np.eye(2000)).max() < 0.7
    assert np.allclose(np.linalg.norm(word_matrix[8:], axis=1), 1, atol=1e-6)
    assert (
        min(vectors["like0"] @ vectors["word7"], vectors["like1"] @ vectors["word7"])
        > 0.8
    )
    assert not np.array_equal(vectors["like1"], vectors["word7"])


def test_truncated_svd_matches_numpy_across_multiple_bands(spark, monkeypatch):
    monkeypatch.setattr(factorization, "BAND", 16)
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(70, 3)) @ rng.normal(size=(3, 50)) + 0.01 * rng.normal(
        size=(70, 50)
    )
    entries = [
        (row, column, float(value)) for (row, column), value in np.ndenumerate(matrix)
    ]
    projected_df = factorization.truncated_svd_from_cells(
        spark.createDataFrame(entries, "row int, column int, value double"), 3
    )
    left_vectors, singular_values, _ = np.linalg.svd(matrix)
    actual = [vector for _, vector in collect_sorted_rows(projected_df)]
    assert np.allclose(
        np.abs(actual), np.abs(left_vectors[:, :3] * singular_values[:3]), atol=1e-3
    )
