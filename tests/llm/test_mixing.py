import random
import re
from collections import Counter

import pytest

from tests.helpers import get_query_plan, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from textlens.llm.domains import fit_domain_classifier
from textlens.llm.mixing import MixtureTargets, fit_mixture
from textlens.session import checkpoint

LABELS_SCHEMA = "doc_id bigint, domain string"
DOMAINS = ["web"] * 4 + ["code", "law"]
SOURCES = ["hot", "hot", "hot", "small", None]
DOMAIN_WEIGHTS = {"web": 0.4, "code": 0.35, "law": 0.25}


def generate_domain_text(doc_id: int) -> str:
    """Generate text from common words plus a few keywords biased towards the document's domain."""
    rng = random.Random(doc_id)
    keyword_domains = rng.choices(
        [DOMAINS[doc_id % 6], "web", "code", "law"], [7, 1, 1, 1], k=6
    )
    common_words = [f"word{rng.randrange(50)}" for _ in range(rng.randint(5, 60))]
    return " ".join(
        [f"{domain}{rng.randrange(12)}" for domain in keyword_domains] + common_words
    )


@pytest.fixture(scope="module")
def docs(spark):
    return documents(
        spark,
        [
            (doc_id, generate_domain_text(doc_id), None, SOURCES[doc_id % 5])
            for doc_id in range(3000)
        ],
    )


@pytest.fixture(scope="module")
def classifier(spark, docs):
    labels = [(doc_id, DOMAINS[doc_id % 6]) for doc_id in range(1000)] + [
        (None, "law"),
        (5, None),
        (10**6, "unseen"),
    ]
    return fit_domain_classifier(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA), max_examples=800
    )


def compute_shares(rows: list, weight_column: str) -> tuple[dict, dict]:
    domain_shares = Counter()
    source_shares = Counter()
    total_tokens = sum(row.tokens for row in rows)
    for row in rows:
        source_shares[row.source] += row[weight_column] * row.tokens / total_tokens
        for domain, prob in row.posteriors.items():
            domain_shares[domain] += (
                row[weight_column] * row.tokens * prob / total_tokens
            )
    return dict(domain_shares), dict(source_shares)


def test_expected_token_shares_match_domain_and_source_targets(docs, classifier):
    source_weights = {"hot": 0.4, "small": 0.35, None: 0.25}
    result = fit_mixture(
        docs, classifier, MixtureTargets(DOMAIN_WEIGHTS | {"absent": 1}, source_weights)
    ).rates(docs)
    assert not re.search("Python|Arrow|Pandas", get_query_plan(result))
    rows = result.collect()
    held_out_correct = [
        max(row.posteriors, key=row.posteriors.get) == DOMAINS[row.doc_id % 6]
        for row in rows[1000:]
    ]
    assert (
        sum(held_out_correct) / len(held_out_correct) > 0.9
        and sum(max(row.posteriors.values()) < 0.9 for row in rows) > 100
    )
    assert all(0 <= row.rate <= 4 and abs(row.copies - row.rate) < 1 for row in rows)
    assert compute_shares(rows, "rate") == (
        pytest.approx(DOMAIN_WEIGHTS, abs=2e-4),
        pytest.approx(source_weights, abs=2e-4),
    )
    assert compute_shares(rows, "copies") == (
        pytest.approx(DOMAIN_WEIGHTS, abs=0.02),
        pytest.approx(source_weights, abs=0.02),
    )


def test_clips_rates_when_targets_are_infeasible(docs, classifier, caplog):
    targets = MixtureTargets(sources={"small": 1}, flattening=1, max_rate=1.5)
    rows = fit_mixture(docs, classifier, targets).rates(docs).collect()
    assert {row.rate for row in rows if row.source == "small"} == {1.5} and min(
        row.rate for row in rows
    ) >= 0
    assert "misses a target" in caplog.text


def test_resampling_repeats_rows_unchanged(spark, classifier):
    texts = [*EDGE_CASE_TEXTS, "law1 " * 200_000, "code1 code2", "code1 code2"]
    rows = [
        (None if i == 3 else min(i, 9), text, None, "only")
        for i, text in enumerate(texts)
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "rate", "tokens", "posteriors"
    )
    mixture = fit_mixture(docs, classifier, MixtureTargets(flattening=1, budget=2))
    resampled = mixture.resample(docs)
    assert resampled.dtypes == docs.dtypes
    non_blank_docs = docs.where("text RLIKE r'\\S'")
    assert collect_sorted_rows(resampled) == collect_sorted_rows(
        non_blank_docs.union(non_blank_docs)
    )
    assert (
        mixture.rates(documents(spark, [(1, "law1", None, "new source")])).first().rate
        == 0
    )


def test_balances_only_sources_without_labels(spark, docs):
    empty_classifier = fit_domain_classifier(
        docs, spark.createDataFrame([], LABELS_SCHEMA)
    )
    rows = (
        fit_mixture(docs, empty_classifier, MixtureTargets(flattening=0))
        .rates(docs)
        .collect()
    )
    assert compute_shares(rows, "rate") == (
        {},
        pytest.approx(dict.fromkeys(SOURCES, 1 / 3), abs=2e-4),
    )


def test_handles_empty_input_and_rejects_negative_weights(spark, docs, classifier):
    empty_df = documents(spark, [])
    assert fit_mixture(empty_df, classifier).resample(empty_df).collect() == []
    with pytest.raises(ValueError, match="negative"):
        fit_mixture(docs, classifier, MixtureTargets({"web": -1}))


def test_classifier_is_not_inlined_in_query_plans(docs, classifier, monkeypatch):
    plan_sizes = []

    def checkpoint_spy(df):
        plan_sizes.append(len(get_query_plan(df, "extended")))
        return checkpoint(df)

    monkeypatch.setattr("textlens.llm.mixing.checkpoint", checkpoint_spy)
    fit_mixture(docs, classifier, MixtureTargets(max_iterations=1))
    assert max(plan_sizes) < 100_000
