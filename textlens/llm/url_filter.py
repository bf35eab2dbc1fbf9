"""URL filtering: curated rules first, then gradient-boosted trees on lexical features. DataFrame functions only."""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    endswith,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    log1p,
    log2,
    lower,
    regexp_extract,
    replace,
    size,
    split,
    startswith,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from textlens.functions.arrays import array_sum, nested_literal
from textlens.llm.boosting import BoostedTrees, BoostingConfig, fit_boosted_trees
from textlens.llm.sampling import bounded_sample
from textlens.session import checkpoint

ALLOW, BLOCK = "allow", "block"
URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Pseudo-count that smooths each suffix's block rate toward the overall block rate.
SUFFIX_PRIOR = 20
EXAMPLES_PER_TASK = 10_000


@dataclass(frozen=True)
class Rule:
    """Matches URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule's verdict is {ALLOW} or {BLOCK}")


def _parse_urls(pages: DataFrame) -> DataFrame:
    """Return each input `row` with non-null `url`, `host`, `path` and `query`, plus its hashed TLD and extension."""
    url = coalesce("url", lit(""))
    host, path, query = (regexp_extract(url, URL_PATTERN, group) for group in (1, 2, 3))
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed = pages.select(struct("*").alias("row"), url, host, path, query).toDF(
        "row", "url", "host", "path", "query"
    )
    file_name = substring_index("path", "/", -1)
    extension = when(
        file_name.contains("."), lower(substring_index(file_name, ".", -1))
    ).otherwise("")
    tld = substring_index(substring_index("host", ".", -1), ":", 1)
    return parsed.withColumns(
        {"top_level": xxhash64(tld), "extension": xxhash64(extension)}
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return the matching rule with the longest host plus path, or null if none matches. Block rules win ties."""
    sorted_rules = sorted(
        rules,
        key=lambda rule: (
            -len(rule.host + rule.path),
            rule.verdict != BLOCK,
            rule.host,
        ),
    )
    records = [
        {"host": rule.host.lower(), "path": rule.path, "verdict": rule.verdict}
        for rule in sorted_rules
    ]

    def matches_url(rule: Column) -> Column:
        host_matches = endswith(
            concat(lit("."), "host"), concat(lit("."), rule["host"])
        )
        return host_matches & startswith("path", rule["path"])

    return get(
        F.filter(
            nested_literal(
                records, "array<struct<host: string, path: string, verdict: string>>"
            ),
            matches_url,
        ),
        0,
    )


def _occurrences(column: str, characters: str) -> Column:
    return length(column) - length(translate(column, characters, ""))


def _digit_ratio(column: str) -> Column:
    return _occurrences(column, string.digits) / greatest(length(column), lit(1))


def _entropy(column: str) -> Column:
    """Return the character-level Shannon entropy of a string column, in bits."""
    characters = array_remove(array_distinct(split(column, "")), "")
    probabilities = transform(
        characters, lambda char: 1 - length(replace(column, char)) / length(column)
    )
    return array_sum(
        transform(probabilities, lambda p: coalesce(-p * log2(p), lit(0.0)))
    )


def lexical_features() -> dict[str, Column]:
    """Return the feature expressions that depend only on the `url`, `host`, `path` and `query` columns."""
    return {
        "url_length": length("url"),
        "host_length": length("host"),
        "host_depth": _occurrences("host", "."),
        "host_hyphens": _occurrences("host", "-"),
        "path_depth": size(array_remove(split("path", "/"), "")),
        "digit_ratio": _digit_ratio("url"),
        "host_digit_ratio": _digit_ratio("host"),
        "entropy": _entropy("url"),
        "host_entropy": _entropy("host"),
        "parameters": size(array_remove(split("query", "&"), "")),
        "query_length": length("query"),
    }


def _with_features(
    parsed: DataFrame, suffix_stats: dict[str, DataFrame], block_rate: float
) -> DataFrame:
    """Add `features`: the lexical features, plus each suffix's log count and smoothed block rate in training."""
    features = list(lexical_features().values())
    for suffix, stats in suffix_stats.items():
        parsed = parsed.join(broadcast(stats), suffix, "left")
        seen, blocked = (
            coalesce(f"{suffix}_{name}", lit(0)) for name in ("seen", "blocked")
        )
        features += [
            log1p(seen),
            (blocked + SUFFIX_PRIOR * block_rate) / (seen + SUFFIX_PRIOR),
        ]
    return parsed.withColumn(
        "features", array(*(feature.cast("double") for feature in features))
    )


@dataclass(frozen=True)
class UrlModel:
    trees: BoostedTrees
    # One row (hash, seen, blocked) per suffix, so table size is bounded by the number of training examples.
    suffixes: dict[str, DataFrame]
    blocked_share: float


def label_by_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the URLs that match a rule, with a `blocked` label, so a model can generalize the rules to similar URLs."""
    labelled = _parse_urls(pages).select(
        "url", (_longest_matching_rule(rules)["verdict"] == BLOCK).alias("blocked")
    )
    return labelled.where(isnotnull("blocked"))


def fit_url_model(
    labelled: DataFrame,
    max_examples: int = 100_000,
    config: BoostingConfig = BoostingConfig(),
) -> UrlModel:
    """Fit on a sample of `max_examples` distinct rows of `labelled` (`url`, `blocked`), ignoring rows with nulls."""
    examples = (
        labelled.select("url", col("blocked").cast("boolean")).dropna().distinct()
    )
    sample = checkpoint(bounded_sample(examples, max_examples))
    num_blocked, num_examples = sample.agg(count_if("blocked"), count("*")).first()
    parsed = checkpoint(
        _parse_urls(
            sample.repartition(math.ceil(num_examples / EXAMPLES_PER_TASK) or 1)
        )
    )

    def compute_suffix_stats(suffix: str) -> DataFrame:
        counts = count("*").alias(f"{suffix}_seen"), count_if("row.blocked").alias(
            f"{suffix}_blocked"
        )
        return checkpoint(parsed.groupBy(suffix).agg(*counts))

    suffix_stats = {
        suffix: compute_suffix_stats(suffix) for suffix in ("top_level", "extension")
    }
    block_rate = (num_blocked + 1) / (num_examples + 2)
    train_df = _with_features(parsed, suffix_stats, block_rate).withColumn(
        "label", col("row.blocked")
    )
    return UrlModel(fit_boosted_trees(train_df, config), suffix_stats, block_rate)


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Add `host`, `path`, the matched `rule` (or null), the `verdict`, and the model's `block_probability`.

    The host runs from the first `://` to the next `/`, `?`, `#` or the end, with A-Z lowercased, and the path follows
    up to `?` or `#`. Both are empty if the URL is null or has no `://`. The longest matching rule sets the verdict. If
    none matches, a URL is blocked when its probability exceeds `threshold`; a model fitted on no examples always
    predicts 0.5. URLs are never truncated, and duplicate rows get identical results. Requires no shuffle.
    """
    parsed = _parse_urls(
        pages.drop("host", "path", "rule", "verdict", "block_probability")
    )
    scored = _with_features(parsed, model.suffixes, model.blocked_share).withColumns(
        {
            "fitting": _longest_matching_rule(rules),
            "block_probability": model.trees.probability(col("features")),
        }
    )
    model_verdict = when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    rule = concat("fitting.host", "fitting.path")
    verdict = coalesce("fitting.verdict", model_verdict)
    return scored.select(
        "row.*",
        "host",
        "path",
        rule.alias("rule"),
        verdict.alias("verdict"),
        "block_probability",
    )
