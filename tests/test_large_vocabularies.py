"""Tests for steps whose cost must not scale with the number of matrix entries. All texts and vectors are synthetic."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import get_query_plan, collect_sorted_rows
from textlens.models import embeddings
from textlens.models.naive_bayes import NaiveBayes
from textlens.models.training import TrainingSet
from textlens.operators import factorization, joins, sequences, vectorizers
from textlens.operators.vectorizers import Analyzer
from textlens.plans.corpus import Corpus


def make_texts_df(spark, *texts):
    rows = [("train", pk_id, text) for pk_id, text in enumerate(texts)]
    return spark.createDataFrame(
        rows, "split string, pk_id bigint, text_normalized string"
    )


@pytest.fixture(params=[0, joins.BROADCAST_BYTES], ids=["joined", "broadcast"])
def any_size(request, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", request.param)


def test_count_vectors_avoid_collect_list(spark, any_size):
    analyzer = Analyzer(sizes=(1, 2))
    vocabulary = vectorizers.build_vocabulary(make_texts_df(spark, "a b a"), analyzer)
    vectors_df = vectorizers.count_vectors(
        make_texts_df(spark, "b a x b a", "", None, "x"), analyzer, vocabulary
    )
    assert "collect_list" not in get_query_plan(vectors_df)
    expected = [(0, [0, 2, 3], [2, 2, 2]), (1, [], []), (2, [], []), (3, [], [])]
    assert collect_sorted_rows(vectors_df, "pk_id", "indices", "values") == expected


def test_naive_bayes_scores_vectors_without_aggregation(spark, any_size):
    schema = "pk_id bigint, label int, indices array<bigint>, values array<double>"
    train_df = spark.createDataFrame(
        [(0, 0, [0, 1], [2.0, 1.0]), (1, 1, [1], [1.0])], schema
    )
    test_df = spark.createDataFrame(
        [(2, 0, [0, 2], [1.0, 1.0]), (3, 0, [], [])], schema
    )
    scored_df = NaiveBayes().fit(TrainingSet(train_df, 3, 2)).transform(test_df)
    assert "Aggregate" not in get_query_plan(scored_df)
    assert [
        scores[0] for _, scores in collect_sorted_rows(scored_df, "pk_id", "scores")
    ] == pytest.approx([4 / 7, 1 / 2])


def test_tfidf_weights_are_stored_as_counts_and_restored_exactly(spark, odd_dir):
    corpus = Corpus(spark, odd_dir)
    columns = ["split", "pk_id", "indices", "values"]
    assert (
        "array<double>"
        not in dict(corpus.save_vectors("tfidf_char").read().dtypes).values()
    )
    expected_df = corpus.vectorize("tfidf_char", corpus.texts())
    assert collect_sorted_rows(
        corpus.vectors("tfidf_char").rows, *columns
    ) == collect_sorted_rows(expected_df, *columns)


@pytest.mark.parametrize(("buckets", "most_counted"), [(2**19, 100), (32, 3000)])
def test_top_bigrams_are_exact_when_rare_terms_are_pruned(
    spark, monkeypatch, buckets, most_counted
):
    words = [f"w{word_id}" for word_id in np.random.default_rng(0).zipf(1.3, 3000)]
    bigram_counts = Counter(map(" ".join, pairwise(words)))
    row_counts = []
    original_collect_first = vectorizers.collect_first

    def collect_first_spy(df, *args):
        row_counts.append(df.count())
        return original_collect_first(df, *args)

    monkeypatch.setattr(vectorizers, "TERM_BUCKETS", buckets)
    monkeypatch.setattr(vectorizers, "collect_first", collect_first_spy)
    model = vectorizers.fit_tfidf(
        make_texts_df(spark, " ".join(words)), Analyzer(sizes=(2,)), 10
    )
    assert model.terms == sorted(
        sorted(bigram_counts, key=lambda term: (-bigram_counts[term], term))[:10]
    )
    assert max(row_counts) < most_counted


def test_sequence_encoding_avoids_collect_list(spark, any_size):
    word_index = sequences.index_words(make_texts_df(spark, "b a b"))
    encoded_df = sequences.encode(make_texts_df(spark, "a x b a", "", None), word_index)
    assert "collect_list" not in get_query_plan(encoded_df)
    expected = [(0, [2, 1, 2], ["a", "b", "a"]), (1, [], []), (2, [], [])]
    assert (
        collect_sorted_rows(
            sequences.decode(encoded_df, word_index), "pk_id", "word_ids", "words"
        )
        == expected
    )


def test_word_embedding_does_not_checkpoint_a_row_per_word_pair(spark, monkeypatch):
    text = " ".join(
        f"w{word_id}" for word_id in np.random.default_rng(0).integers(50, size=2000)
    )
    texts_df = make_texts_df(spark, text)
    row_counts = []
    word_index = sequences.index_words(texts_df)

    def checkpoint_spy(df):
        checkpointed_df = joins.checkpoint(df)
        row_counts.append(checkpointed_df.count())
        return checkpointed_df

    for module in (embeddings, factorization):
        monkeypatch.setattr(module, "checkpoint", checkpoint_spy)
    assert (
        embeddings.WordEmbedding(size=4)
        .fit(sequences.encode(texts_df, word_index), word_index)
        .count()
        == 50
    )
    assert max(row_counts) == 50


def test_corpus_limits_arrow_batch_bytes(spark, odd_dir):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    Corpus(spark, odd_dir)
    texts_df = spark.range(0, 3000, 1, 1).selectExpr(
        "repeat('word ', 2000) || id AS text"
    )
    assert (
        max(
            collect_sorted_rows(
                texts_df.mapInArrow(get_batch_sizes, "size bigint"), "size"
            )
        )[0]
        < 5_000_000
    )


def test_large_table_lookup_avoids_explode_and_join(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ENTRIES_AT_A_TIME", 7)
    word_index = spark.range(1, 200).selectExpr(
        "'w' || id AS word", "int(id) AS word_id"
    )
    id_sequences = np.random.default_rng(0).integers(1, 250, (20, 30)).tolist()
    encoded_df = sequences.encode(
        make_texts_df(
            spark,
            *(
                " ".join(f"w{word_id}" for word_id in word_ids)
                for word_ids in id_sequences
            ),
        ),
        word_index,
    )
    assert "Generate" not in get_query_plan(
        encoded_df
    ) and "Join" not in get_query_plan(encoded_df)
    expected = [
        [word_id for word_id in word_ids if word_id < 200] for word_ids in id_sequences
    ]
    assert dict(collect_sorted_rows(encoded_df, "pk_id", "word_ids")) == dict(
        enumerate(expected)
    )
