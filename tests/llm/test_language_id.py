import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)
from textlens.llm.language_id import Lattice, fit_language_model, identify_languages
from textlens.llm.pieces import PieceAutomaton, read_vocabulary

LANGUAGES = sorted(SYLLABLES)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            doc_id,
            generate_text(doc_id, 80, LANGUAGES[doc_id % 3]),
            LANGUAGES[doc_id % 3],
        )
        for doc_id in range(90)
    ]
    edge_cases = [(None, text, "aa") for text in EDGE_CASE_TEXTS] + [
        (100, "no label", None)
    ]
    return fit_language_model(
        with_conflicting_columns(documents(spark, rows + edge_cases)),
        examples_per_language=20,
    )


def enumerate_segmentations(
    word: bytes, piece_to_id: dict[bytes, int]
) -> list[list[int]]:
    prefix_lengths = [n for n in range(1, len(word) + 1) if word[:n] in piece_to_id]
    return (
        [
            [piece_to_id[word[:n]], *rest]
            for n in prefix_lengths
            for rest in enumerate_segmentations(word[n:], piece_to_id)
        ]
        if word
        else [[]]
    )


def test_lattice_marginalizes_over_all_segmentations():
    pieces, log_probs = vocabulary = read_vocabulary()
    piece_to_id = {piece: i for i, piece in enumerate(pieces)}
    word_counts = {b" nation": 3, " über".encode(): 1, b"x": 2}
    likelihoods, expected_counts = [], Counter()
    for word, count in word_counts.items():
        paths = [
            (path, math.exp(log_probs[path].sum()))
            for path in enumerate_segmentations(word, piece_to_id)
        ]
        likelihoods.append(sum(prob for _, prob in paths))
        for path, prob in paths:
            for piece_id in path:
                expected_counts[piece_id] += count * prob / likelihoods[-1]
    lattice = Lattice(PieceAutomaton(*vocabulary), pa.array(list(word_counts)))
    assert lattice.log_likelihoods(log_probs) == pytest.approx(np.log(likelihoods))
    actual = lattice.expected_uses(log_probs, np.array(list(word_counts.values())))
    assert {
        piece_id: actual[piece_id] for piece_id in np.flatnonzero(actual)
    } == pytest.approx(dict(expected_counts))


def test_identifies_language_of_short_held_out_texts(spark, model):
    rows = [
        (
            doc_id,
            generate_text(doc_id, 3, LANGUAGES[doc_id % 3]).title(),
            LANGUAGES[doc_id % 3],
        )
        for doc_id in range(1000, 1300)
    ]
    predictions = collect_sorted_rows(
        identify_languages(documents(spark, rows), model), "lang", "lang_pred", "score"
    )
    assert sum(lang == predicted for lang, predicted, _ in predictions) >= 297
    assert all(1 / 3 <= score <= 1 for *_, score in predictions)


def test_handles_edge_cases_and_scores_long_texts_without_truncation(spark, model):
    long_text = f"{generate_text(0, 100_000, 'aa')} {generate_text(1, 300_000, 'cc')}"
    texts = [
        None,
        "",
        " \n",
        "12 34 ?!",
        long_text,
        "keit" * 50_000,
        "schung",
        "schung",
    ]
    docs = with_conflicting_columns(
        documents(spark, enumerate(texts)), "score", "lang_pred"
    )
    predictions = collect_sorted_rows(
        identify_languages(docs, model), "doc_id", "lang_pred", "score"
    )
    assert [row[1] for row in predictions] == ["und"] * 4 + ["cc", "bb", "bb", "bb"]
    assert [row[2] for row in predictions[:5]] == [0, 0, 0, 0, 1] and predictions[6][
        2
    ] == predictions[7][2]


def test_breaks_ties_alphabetically(spark):
    docs = documents(spark, [(1, "same words", "zz"), (2, "same words", "mm")])
    assert (
        collect_sorted_rows(
            identify_languages(docs, fit_language_model(docs)), "lang_pred", "score"
        )
        == [("mm", 0.5)] * 2
    )


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = fit_language_model(documents(spark, []))
    assert collect_sorted_rows(
        identify_languages(documents(spark, [(1, "text")]), empty_model),
        "lang_pred",
        "score",
    ) == [("und", 0)]
    assert identify_languages(documents(spark, []), model).collect() == []
