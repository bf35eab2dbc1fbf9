"""Test vectorizers, ID sequences and naive Bayes against brute-force results on small synthetic texts."""

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from tests.helpers import (
    build_letter_tables,
    get_query_plan,
    collect_sorted_rows,
    write_tables,
)
from textlens.config import Config
from textlens.models.naive_bayes import NaiveBayes, NaiveBayesModel
from textlens.models.stages import HashedVectorBuilder
from textlens.models.training import TrainingSet
from textlens.operators import joins, sequences, vectorizers
from textlens.operators.vectorizers import Analyzer, TermWeights, VectorSet
from textlens.plans.features.jobs import user_defined_features
from textlens.plans.vectors.jobs import (
    count_vectors,
    flag_count_features,
    tfidf_ngrams,
    tfidf_words,
)

WORDS = ["a", "file", "b_2", "it's", "x-ray", "...", *(f"w{i}" for i in range(40))]
FREQUENCIES = [1 / rank for rank in range(1, len(WORDS) + 1)]
TEXTS = [
    "",
    "a",
    *(
        " ".join(random.Random(n).choices(WORDS, FREQUENCIES, k=n % 9))
        for n in range(600)
    ),
]


def make_texts_df(spark, texts=TEXTS):
    rows = [("train", pk_id, text) for pk_id, text in enumerate(texts)]
    return spark.createDataFrame(
        rows, "split string, pk_id bigint, text_normalized string"
    ).coalesce(2)


def term_counts(analyzer: Analyzer) -> list[Counter]:
    counts = []
    for text in TEXTS:
        symbols = (
            text
            if analyzer.characters
            else text.translate(str.maketrans("'-.", "   ")).split()
        )
        ngrams = [
            symbols[i : i + size]
            for size in analyzer.sizes
            for i in range(len(symbols) - size + 1)
        ]
        counts.append(
            Counter(
                ngram if analyzer.characters else " ".join(ngram) for ngram in ngrams
            )
        )
    return counts


def as_matrix(vectors_df, width: int) -> np.ndarray:
    rows = collect_sorted_rows(vectors_df, "pk_id", "indices", "values")
    matrix = np.zeros((len(rows), width))
    for pk_id, indices, values in rows:
        assert indices == sorted(set(indices)) and all(values)
        matrix[pk_id, indices] = values
    return matrix


def build_top_term_matrix(
    counts: list[Counter], max_terms: int | None
) -> tuple[list[str], np.ndarray]:
    totals = sum(counts, Counter())
    terms = sorted(sorted(totals, key=lambda term: (-totals[term], term))[:max_terms])
    return terms, np.array(
        [[letter_counts[term] for term in terms] for letter_counts in counts], float
    )


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    """Run a test with both the broadcast join and the shuffle join used for large vocabularies."""
    if request.param == "shuffled":
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 500)


@pytest.mark.parametrize(
    "analyzer", [Analyzer(), Analyzer((2, 3)), Analyzer((2, 3), characters=True)]
)
def test_tfidf_matches_reference(spark, tmp_path, analyzer):
    terms, counts = build_top_term_matrix(term_counts(analyzer), 30)
    weights = counts * (
        np.log((1 + len(TEXTS)) / (1 + np.count_nonzero(counts, axis=0))) + 1
    )
    weights /= np.maximum(np.linalg.norm(weights, axis=1, keepdims=True), 1e-30)
    vectorizers.fit_tfidf(make_texts_df(spark), analyzer, 30).save(
        str(tmp_path / "model")
    )
    loaded_model = TermWeights.load(str(tmp_path / "model"))
    vectors_df = loaded_model.transform(make_texts_df(spark))
    assert loaded_model.terms == terms
    assert np.allclose(as_matrix(vectors_df, 30), weights, rtol=1e-12)
    assert "Exchange" not in get_query_plan(vectors_df)


def test_scaled_counts_append_newline_count_feature(spark):
    texts_df = make_texts_df(
        spark, ["all one\n\nx the one", "all two and beyond the opening"]
    )
    analyzer = Analyzer(pattern=r"\w{2,}", stop_words=("the", "and"), opening=18)
    model = vectorizers.fit_scaled_counts(texts_df, analyzer, 3)
    assert model.terms == ["all", "beyond", "one"]
    assert as_matrix(model.transform(texts_df), model.width).tolist() == [
        [1, 0, 2, 1],
        [1, 2, 0, -1],
    ]


@pytest.mark.parametrize(
    "analyzer", [Analyzer((1, 2)), Analyzer((2, 3), characters=True)]
)
def test_count_vectors_match_reference(spark, either_join, analyzer):
    terms, counts = build_top_term_matrix(term_counts(analyzer), None)
    vocabulary_df = vectorizers.build_vocabulary(make_texts_df(spark), analyzer)
    vectors_df = vectorizers.count_vectors(
        make_texts_df(spark, [*TEXTS, "unknown"]), analyzer, vocabulary_df
    )
    assert collect_sorted_rows(vocabulary_df, "term_index", "term") == list(
        enumerate(terms)
    )
    assert np.array_equal(
        as_matrix(vectors_df, len(terms)), np.vstack([counts, np.zeros(len(terms))])
    )


def test_terms_are_counted_per_row_in_one_tokenization_pass(spark, either_join):
    texts_df = make_texts_df(spark)
    analyzer = Analyzer((1, 2))
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    plan = get_query_plan(analyzer.count_in_each(texts_df))
    vocabulary_df = vectorizers.build_vocabulary(texts_df, analyzer)
    assert plan.count("regexp_extract_all") == 1 and "Exchange" not in plan
    vectorizers.count_vectors(
        texts_df.mapInArrow(count_rows, texts_df.schema), analyzer, vocabulary_df
    ).collect()
    assert rows_read.value == len(TEXTS)


def test_prepends_flags_and_rejects_unseen_values(spark):
    rows = [
        ("train", 1, True, False, [0], [2.0]),
        ("train", 2, True, True, [], []),
        ("test", 3, True, True, [1], [5.0]),
        ("test", 4, False, True, [1], [5.0]),
    ]
    schema = "split string, pk_id bigint, a boolean, b boolean, indices array<bigint>, values array<double>"
    input_df = spark.createDataFrame(rows, schema)
    vectors = VectorSet(input_df.drop("a", "b"), 2)
    letters_df = input_df.drop("indices", "values")
    vectors_with_flags, rejected_df = vectorizers.prepend_flags(
        vectors, letters_df, ["a", "b"]
    )
    assert vectors_with_flags.width == 5
    assert collect_sorted_rows(
        vectors_with_flags.rows, "pk_id", "indices", "values"
    ) == [
        (1, [0, 1, 3], [1, 1, 2]),
        (2, [0, 2], [1, 1]),
        (3, [0, 2, 4], [1, 1, 5]),
    ]
    assert collect_sorted_rows(rejected_df) == [("test", 4, False, True)]
    with pytest.raises(ValueError, match="at least one flag"):
        vectorizers.prepend_flags(vectors, letters_df, [])


def test_model_flags_and_fit_on_test_texts_are_configurable(spark, tmp_path):
    letters = [
        ("train", 1, "A", "Branch Chief"),
        ("train", 2, "B", "chief"),
        ("test", 3, "A", "branch chief unseen"),
    ]
    config = Config(model_flags=("fl_0",), fit_on_test_texts=False)
    vectors_df = flag_count_features(
        spark, write_tables(tmp_path, **build_letter_tables(letters)), config
    )
    assert collect_sorted_rows(
        vectors_df.where("split = 'test'"), "width", "indices"
    ) == [(5, [1, 2, 3, 4])]


def test_each_vectorizer_has_its_own_settings(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        **build_letter_tables(
            [("train", 1, "A", "ab 12 ab cd"), ("train", 2, "B", "12 ab")]
        ),
    )
    config = Config(
        count=Analyzer(sizes=(2,), max_terms=1),
        tfidf_word=Analyzer(pattern="[a-z]+"),
        tfidf_ngram=Analyzer(sizes=(1,), characters=True, max_terms=3),
    )
    jobs = count_vectors, tfidf_words, tfidf_ngrams
    terms = [
        {term for (term,) in collect_sorted_rows(job(spark, data_dir, config), "term")}
        for job in jobs
    ]
    assert terms == [{"12 ab"}, {"ab", "cd"}, {" ", "a", "b"}]


def test_model_flags_accept_stored_features_from_any_version(spark, tmp_path, config):
    tables = build_letter_tables(
        [("train", 1, "A", "x"), ("train", 2, "B", "x x"), ("test", 3, "A", "x x")]
    )
    stored_features = [
        (1, "train", "v1", "page_count", "7"),
        (3, "test", "v1", "page_count", "7"),
    ]
    data_dir = write_tables(
        tmp_path / "input", stored_features=stored_features, **tables
    )
    user_defined_features(
        spark, data_dir, replace(config, store_version="v2"), {"my size/2.0": F.length}
    )

    def collect_test_vectors(*flags: str) -> list[tuple]:
        vectors_df = flag_count_features(
            spark, data_dir, replace(config, model_flags=flags)
        )
        return collect_sorted_rows(
            vectors_df.where("split = 'test'"), "width", "indices"
        )

    assert collect_test_vectors("v2:my size/2.0", "v1:page_count") == [
        (6, [1, 3, 4, 5])
    ]
    user_defined_features(
        spark, data_dir, replace(config, store_version="v2"), {"my size/2.0": isnotnull}
    )
    assert collect_test_vectors("v2:my size/2.0", "v1:page_count") == [
        (5, [0, 2, 3, 4])
    ]
    with pytest.raises(LookupError, match="v3 lacks the feature colour"):
        collect_test_vectors("colour")


def test_sequence_encoding_round_trips_known_words(spark, either_join):
    word_index_df = sequences.index_words(make_texts_df(spark))
    encoded_df = sequences.encode(
        make_texts_df(spark, [*TEXTS, "a unknown a"]), word_index_df
    )
    decoded_df = sequences.decode(
        encoded_df.withColumn("word_ids", sequences.pad(col("word_ids"), 20)),
        word_index_df,
    )
    words = [text.translate(str.maketrans("_-.", "   ")).split() for text in TEXTS]
    assert collect_sorted_rows(decoded_df, "pk_id", "words") == list(
        enumerate([*words, ["a", "a"]])
    )


@pytest.mark.parametrize(
    ("length", "padded"), [(0, []), (2, [2, 3]), (3, [1, 2, 3]), (5, [0, 0, 1, 2, 3])]
)
def test_sequences_are_padded_and_truncated_on_the_left(spark, length, padded):
    assert (
        spark.range(1).select(sequences.pad(lit([1, 2, 3]), length)).first()[0]
        == padded
    )


def make_vectors_df(spark, matrix: np.ndarray, labels: list[int]):
    rows = [
        (n, labels[n], np.flatnonzero(row).tolist(), row[row > 0].tolist())
        for n, row in enumerate(matrix)
    ]
    return spark.createDataFrame(
        rows, "pk_id bigint, label int, indices array<bigint>, values array<double>"
    )


def test_feature_hashing_preserves_leading_columns_and_total_counts(spark):
    vectors_df = make_vectors_df(
        spark,
        np.array([[1.0, 2, 3, 4, 5, 6], [0, 0, 0, 0, 0, 7], [0, 0, 0, 0, 0, 0]]),
        [0] * 3,
    )
    hashed_rows = (
        HashedVectorBuilder(kept=1, buckets=2)
        .transform(vectors_df)
        .orderBy("pk_id")
        .collect()
    )
    assert [row.features.toArray().tolist() for row in hashed_rows] == [
        [1, 12, 8],
        [0, 7, 0],
        [0, 0, 0],
    ]


def test_naive_bayes_matches_reference(spark, tmp_path, either_join):
    _, counts = build_top_term_matrix(term_counts(Analyzer()), None)
    counts[-1] *= 10**6
    labels = np.array([(0, 0, 1, 3)[len(text) % 4] for text in TEXTS])
    log_probs = np.full((len(counts), 4), -np.inf)
    for label in (0, 1, 3):
        class_counts = counts[:50][labels[:50] == label]
        likelihoods = (class_counts.sum(axis=0) + 0.1) / (
            class_counts.sum() + 0.1 * counts.shape[1]
        )
        log_probs[:, label] = math.log(len(class_counts) / 50) + counts @ np.log(
            likelihoods
        )
    relative_probs = np.exp(log_probs - log_probs.max(axis=1, keepdims=True))

    vectors_df = make_vectors_df(spark, counts, labels.tolist())
    NaiveBayes(0.1).fit(
        TrainingSet(vectors_df.where("pk_id < 50"), counts.shape[1], 4)
    ).save(str(tmp_path / "model"))
    scored_df = NaiveBayesModel.load(spark, str(tmp_path / "model")).transform(
        vectors_df
    )
    _, predictions, scores = zip(
        *collect_sorted_rows(scored_df, "pk_id", "prediction", "scores")
    )
    assert list(predictions) == log_probs.argmax(axis=1).tolist()
    assert np.allclose(
        scores, relative_probs / relative_probs.sum(axis=1, keepdims=True)
    )


def test_naive_bayes_breaks_ties_by_lowest_class_index(spark):
    vectors_df = make_vectors_df(
        spark, np.array([[0.1 + 0.2, 0], [0, 0.3], [1, 1], [0, 0]]), [1, 0, 0, 0]
    )
    model = NaiveBayes().fit(TrainingSet(vectors_df.where("pk_id < 2"), 2, 2))
    assert collect_sorted_rows(model.transform(vectors_df), "pk_id", "prediction") == [
        (0, 1),
        (1, 0),
        (2, 0),
        (3, 0),
    ]
