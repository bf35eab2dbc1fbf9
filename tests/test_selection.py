"""Test model searches, saved runs and retraining against a pure Python classifier and their upstream jobs."""

import math
import re
from collections import Counter, defaultdict
from dataclasses import replace
from functools import partial

import pytest

from tests.helpers import (
    january_timestamp,
    build_letter_tables,
    collect_sorted_rows,
    run_concurrently,
    write_tables,
)
from textlens.cli import find_jobs
from textlens.config import Config
from textlens.models.classifiers import BoostedTrees, RandomForest, SupportVector
from textlens.plans import runs, sql

JOBS = find_jobs()
SMALL_MODELS = Config(
    random_forest=RandomForest(trees=3, depth=2),
    boosted_trees=BoostedTrees(trees=1, depth=1),
    support_vector=SupportVector(iterations=1),
)


def naive_bayes(
    examples: list[tuple[str, dict]], num_features: int, vector: dict
) -> tuple[str, float]:
    feature_sums = defaultdict(Counter)
    class_counts = Counter(category for category, _ in examples)
    for category, features in examples:
        feature_sums[category].update(features)
    scores = {
        category: math.log(class_counts[category] / len(examples))
        + sum(
            value
            * math.log((class_sums[term] + 1) / (class_sums.total() + num_features))
            for term, value in vector.items()
        )
        for category, class_sums in feature_sums.items()
    }
    prediction = min(
        category
        for category, score in scores.items()
        if score >= max(scores.values()) - 1e-9
    )
    return prediction, 1 / sum(
        math.exp(score - scores[prediction]) for score in scores.values()
    )


def count_ngrams(tokens, sizes: tuple[int, ...], separator: str = " ") -> Counter:
    return Counter(
        separator.join(tokens[i : i + size])
        for size in sizes
        for i in range(len(tokens) - size + 1)
    )


def tfidf(counts_by_doc: dict) -> dict:
    doc_freqs = Counter(term for counts in counts_by_doc.values() for term in counts)
    idf = {
        term: math.log((1 + len(counts_by_doc)) / (1 + doc_freq)) + 1
        for term, doc_freq in doc_freqs.items()
    }
    norms = {
        key: math.hypot(*(count * idf[term] for term, count in counts.items()))
        for key, counts in counts_by_doc.items()
    }
    return {
        key: {term: n * idf[term] / norms[key] for term, n in counts.items()}
        for key, counts in counts_by_doc.items()
    }


def test_model_makes_no_predictions_until_training_letters_arrive(spark, tmp_path):
    arrivals = [
        (
            1,
            1,
            "train",
            "A",
            "desk",
            "txt",
            january_timestamp(11),
            january_timestamp(11),
            "first words",
        )
    ]
    data_dir = write_tables(
        tmp_path,
        **build_letter_tables([("test", 2, "A", "other words")]),
        letter_arrivals=arrivals
    )
    job_names = ["retrain_after_merge", "filed_run_scoring"]
    retrained, scored = run_concurrently(
        {name: partial(JOBS[name], spark, data_dir) for name in job_names}
    ).values()
    assert (
        collect_sorted_rows(retrained.result()) == [(2, "A", None, "A", True)]
        and collect_sorted_rows(scored.result()) == []
    )
