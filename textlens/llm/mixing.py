"""Reweight sources and domains to match target weights, using soft (probabilistic) domain assignments.

A document with sampling rate r, t tokens and membership m in a group contributes r * t * m expected tokens to that
group. Its memberships are the classifier's posteriors for the domains, and 1 for its own source. Projected gradient
descent finds rates in [0, max_rate] that minimize the sum of (expected - target)^2 / available over all groups. Each
iteration is one aggregation over a narrow numeric table with a row per document. Only DataFrame functions are used.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    asc_nulls_first,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    posexplode,
    struct,
    when,
    xxhash64,
)

from textlens.functions.arrays import nested_literal
from textlens.llm.domains import DomainClassifier, split_words
from textlens.llm.sampling import deterministic_uniform
from textlens.operators.bounded import collect_at_most
from textlens.session import checkpoint

log = logging.getLogger(__name__)

MAX_SOURCES = 10_000
DOCUMENT_KEY_COLUMNS = ["origin", "content"]
# A document's memberships sum to 2, so this step size can never overshoot.
SAFE_STEP_SIZE = 0.5
# The larger spectral step is sized from the previous step's progress, and accepted if it beats the worst recent loss
# (Birgin, Martinez and Raydan, "Nonmonotone spectral projected gradient methods on convex sets", 2000).
MAX_STEP_SIZE = 100.0
LOSS_HISTORY_SIZE = 5


@dataclass(frozen=True)
class MixtureTargets:
    # Relative weights by name. Unlisted groups get weight 0; names without documents are ignored. If unset, each group
    # is weighted by its token count to the power `flattening`: 1 keeps the current mix and 0 makes it uniform.
    domains: Mapping[str, float] | None = None
    sources: Mapping[str | None, float] | None = None
    flattening: float = 0.5
    # Token budget of the mixture, as a multiple of the available tokens.
    budget: float = 1.0
    # Maximum sampling rate, which limits how often a document is repeated.
    max_rate: float = 4.0
    # Fitting stops when every group's error is within this fraction of the mixture, or the loss stops improving.
    tolerance: float = 2e-4
    max_iterations: int = 60


def _compute_token_targets(
    available_tokens: dict, weights: Mapping | None, targets: MixtureTargets
) -> list[float]:
    if weights is not None and min(weights.values(), default=0) < 0:
        raise ValueError("weights must not be negative")
    shares = [
        (
            0
            if tokens == 0
            else (
                tokens**targets.flattening
                if weights is None
                else weights.get(name, 0)
            )
        )
        for name, tokens in available_tokens.items()
    ]
    return [
        targets.budget * sum(available_tokens.values()) * share / (sum(shares) or 1)
        for share in shares
    ]


def _apply_projected_gradient_step(
    group_updates: list[float], domain_count: int, max_rate: float
) -> Column:
    """Return a document's rate after applying the per-group gradient updates and clipping to [0, max_rate]."""
    updates = nested_literal(group_updates, "array<double>")
    domain_updates = [
        col("posteriors")[domain] * updates[domain] for domain in range(domain_count)
    ]
    updated_rate = col("rate") - sum(
        domain_updates, updates[domain_count + col("source_number")]
    )
    return least(greatest(updated_rate, lit(0.0)), lit(float(max_rate)))


def _compute_expected_tokens(
    members: DataFrame, rates: list[Column], domain_count: int, source_count: int
) -> list[list]:
    """Return the expected tokens per group (domains first, then sources) for each rate column."""
    memberships = [
        *(col("posteriors")[domain] for domain in range(domain_count)),
        lit(1.0),
    ]
    trials = members.select("*", posexplode(array(*rates)).alias("trial", "tried"))
    token_sums = array(
        *(
            F.sum(expr("tried * tokens * rows") * membership)
            for membership in memberships
        )
    )
    totals = [[0.0] * (domain_count + source_count) for _ in rates]
    for trial, source, (*domain_tokens, source_tokens) in sorted(
        trials.groupBy("trial", "source_number").agg(token_sums).collect()
    ):
        totals[trial][domain_count + source] = source_tokens
        for domain, tokens in enumerate(domain_tokens):
            totals[trial][domain] += tokens
    return totals


def _document_key() -> list[Column]:
    """Return the key columns that identify a document, even when ids are null or duplicated."""
    return [
        xxhash64("doc_id", "source").alias("origin"),
        xxhash64("text").alias("content"),
    ]


def _members(
    docs: DataFrame, classifier: DomainClassifier, sources: list[str | None]
) -> DataFrame:
    """Return each distinct document with its memberships, token count (`tokens`) and row count (`rows`)."""
    position = (
        array_position(
            nested_literal(sources, "array<string>"), col("source").cast("string")
        )
        - 1
    )
    source_number = coalesce(position, lit(0)).cast("int").alias("source_number")
    tokenized = docs.select(
        *_document_key(), source_number, split_words(col("text")).alias("words")
    )
    scored = classifier.with_posteriors(
        tokenized.withColumn("tokens", F.size("words")), col("words")
    )
    return scored.groupBy(scored.drop("words").columns).agg(count("*").alias("rows"))


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates. Token counts are listed for the domains first, then the sources."""

    members: DataFrame
    domains: list[str]
    sources: list[str | None]
    target_tokens: list[float]
    expected_tokens: list[float]

    def _drawn(self, seed: int) -> DataFrame:
        rate = when(col("tokens") > 0, col("rate")).otherwise(0.0)
        copies = floor(
            rate + deterministic_uniform(lit(seed), *DOCUMENT_KEY_COLUMNS)
        ).cast("int")
        return self.members.withColumns({"rate": rate, "copies": copies})

    def rates(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Add `tokens` (word count), `posteriors` by domain, `rate`, and `copies` (the stochastically rounded rate).

        Documents that have no words or were not seen during fitting get rate 0. Null is treated as its own source.
        Texts are never truncated. Rounding is deterministic given the id, source and text, so duplicate rows get
        identical results.
        """
        base_docs = docs.drop("tokens", "posteriors", "rate", "copies")
        joined = base_docs.select(*_document_key(), struct("*").alias("row")).join(
            self._drawn(seed), DOCUMENT_KEY_COLUMNS, "left"
        )
        posteriors = map_from_arrays(
            nested_literal(self.domains, "array<string>"), "posteriors"
        ).alias("posteriors")
        return joined.fillna(0, ["rate", "copies"]).select(
            "row.*", "tokens", posteriors, "rate", "copies"
        )

    def resample(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Return the resampled dataset, with each row emitted unchanged `copies` times."""
        sampled = docs.select(*_document_key(), struct("*").alias("row")).join(
            self._drawn(seed).where("copies > 0"), DOCUMENT_KEY_COLUMNS
        )
        return sampled.select(
            "row", explode(array_repeat(lit(0), col("copies")))
        ).select("row.*")


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    targets: MixtureTargets = MixtureTargets(),
) -> Mixture:
    """Fit a sampling rate for every row of `docs` (`doc_id`, `text`, `source`).

    If the targets are infeasible within the rate bounds, return the closest fit and log a warning.
    """
    source_names = (
        docs.select(col("source").cast("string"))
        .distinct()
        .orderBy(asc_nulls_first("source"))
    )
    sources = [
        row.source for row in collect_at_most(source_names, MAX_SOURCES, "sources")
    ]
    domains = classifier.domains
    initial_rate = lit(float(min(targets.budget, targets.max_rate)))
    members = checkpoint(
        _members(docs, classifier, sources).withColumn("rate", initial_rate)
    )
    available, expected = _compute_expected_tokens(
        members, [lit(1.0), col("rate")], len(domains), len(sources)
    )
    target_tokens = _compute_token_targets(
        dict(zip(domains, available)), targets.domains, targets
    )
    target_tokens += _compute_token_targets(
        dict(zip(sources, available[len(domains) :])), targets.sources, targets
    )
    token_tolerance = (
        targets.tolerance * targets.budget * sum(available[len(domains) :])
    )

    def gradient(totals: list[float]) -> list[float]:
        return [
            (total - target) / size if size else 0.0
            for total, target, size in zip(totals, target_tokens, available)
        ]

    def gradient_inner_product(left: list[float], right: list[float]) -> float:
        return sum(
            x * y * size
            for x, y, size in zip(gradient(left), gradient(right), available)
        )

    def max_abs_error(totals: list[float]) -> float:
        return max(
            (abs(total - target) for total, target in zip(totals, target_tokens)),
            default=0,
        )

    spectral_step_size = SAFE_STEP_SIZE
    losses = [gradient_inner_product(expected, expected)]
    while (
        max_abs_error(expected) > token_tolerance
        and len(losses) <= targets.max_iterations
    ):
        step_sizes = SAFE_STEP_SIZE, spectral_step_size
        updates = [
            [step_size * grad for grad in gradient(expected)]
            for step_size in step_sizes
        ]
        trial_rates = [
            _apply_projected_gradient_step(update, len(domains), targets.max_rate)
            for update in updates
        ]
        safe_totals, spectral_totals = trial_totals = _compute_expected_tokens(
            members, trial_rates, len(domains), len(sources)
        )
        if (
            gradient_inner_product(safe_totals, safe_totals)
            > (1 - targets.tolerance) * losses[-1]
        ):
            break
        accepted_idx = int(
            gradient_inner_product(spectral_totals, spectral_totals)
            < max(losses[-LOSS_HISTORY_SIZE:])
        )
        progress = (
            1
            - gradient_inner_product(expected, trial_totals[accepted_idx]) / losses[-1]
        )
        spectral_step_size = step_sizes[accepted_idx] / max(
            progress, step_sizes[accepted_idx] / MAX_STEP_SIZE
        )
        expected, members = trial_totals[accepted_idx], checkpoint(
            members.withColumn("rate", trial_rates[accepted_idx])
        )
        losses.append(gradient_inner_product(expected, expected))
    level = (
        logging.WARNING if max_abs_error(expected) > token_tolerance else logging.INFO
    )
    log.log(
        level,
        "the mixture misses a target by %.0f tokens after %d steps",
        max_abs_error(expected),
        len(losses) - 1,
    )
    return Mixture(members, domains, sources, target_tokens, expected)
