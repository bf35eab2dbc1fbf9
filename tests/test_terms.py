"""Tests for batched term counting. All texts are synthetic."""

import re
from collections import Counter

import pytest

from tests.helpers import get_query_plan, collect_sorted_rows
from textlens.operators.vectorizers import Analyzer

TEXTS = ["ab ab-ab c_1 no ab", "", None, "x", " é.ab\nc_1 ", "no"] * 100
ANALYZERS = [
    Analyzer(sizes=(1, 2, 3)),
    Analyzer(sizes=(1, 2), pattern=r"\w{2,}", stop_words=("no",), opening=16),
    Analyzer(sizes=(2, 2), pattern="[a-z]+"),
    Analyzer(sizes=(2, 3), characters=True),
]


def reference_term_counts(analyzer: Analyzer, text: str) -> Counter:
    words = [
        word
        for word in re.findall(analyzer.pattern, text, re.ASCII)
        if word not in analyzer.stop_words
    ]
    tokens, separator = (text, "") if analyzer.characters else (words, " ")
    ngrams = (
        tokens[i : i + size]
        for size in analyzer.sizes
        for i in range(len(tokens) - size + 1)
    )
    return Counter(map(separator.join, ngrams))


@pytest.mark.parametrize("analyzer", ANALYZERS)
def test_terms_are_counted_without_explode(spark, analyzer):
    texts_df = spark.createDataFrame(
        [(text,) for text in TEXTS], "text_normalized string"
    )
    assert "Generate" not in get_query_plan(analyzer.count_terms(texts_df))
    counts_by_doc = [
        reference_term_counts(analyzer, (text or "")[: analyzer.opening])
        for text in TEXTS
    ]
    counts_by_term = {
        term: [counts[term] for counts in counts_by_doc if term in counts]
        for term in set().union(*counts_by_doc)
    }
    expected = [
        (term, sum(counts), len(counts), sum(count**2 for count in counts))
        for term, counts in counts_by_term.items()
    ]
    assert sorted(collect_sorted_rows(analyzer.tally_terms(texts_df))) == sorted(
        expected
    )
