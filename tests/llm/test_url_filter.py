"""Tests for URL filtering. All URLs are synthetic."""

import math
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.helpers import get_query_plan, collect_sorted_rows
from tests.llm.corpus import with_conflicting_columns
from textlens.llm.boosting import BoostingConfig, fit_boosted_trees
from textlens.llm.queries import URL_RULES
from textlens.llm.url_filter import (
    Rule,
    fit_url_model,
    classify_urls,
    label_by_rules,
    lexical_features,
)

PAGES_SCHEMA = "page_id bigint, url string"
LABELLED_SCHEMA = "url string, blocked boolean"
# Each URL with its expected host, path, matching rule and verdict, given a model fitted on no data.
CASES = [
    (
        "https://A.Example.NET/en/X?q=/de/#f",
        "a.example.net",
        "/en/X",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/de/1", "example.net", "/de/1", "net/", "block"),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("http://net/", "net", "/", "net/", "block"),
    ("http://example.net", "example.net", "", None, "allow"),
    ("http://internet/", "internet", "/", None, "allow"),
    ("http://example.net:80/", "example.net:80", "/", None, "allow"),
    ("http://m.example.com/de/", "m.example.com", "/de/", "example.com/de/", "block"),
    ("http://m.example.com/DE/", "m.example.com", "/DE/", None, "allow"),
    ("http://É.org/fr/a\nb", "É.org", "/fr/a\nb", "org/fr/", "allow"),
    ("x?to=http://a.org#://b.net/", "a.org", "", None, "allow"),
    (
        "http://a.net/" + "long/" * 40_000,
        "a.net",
        "/" + "long/" * 40_000,
        "net/",
        "block",
    ),
    *(
        (url, "", "", None, "allow")
        for url in (None, None, "", "://", "example.net/de/")
    ),
]


def invented_url(seed: int) -> tuple[str, bool]:
    """Generate a (url, blocked) pair. Blocked URLs have a random hostname, or a .invalid TLD and 3+ query parameters."""
    rng = random.Random(seed)
    has_random_host = rng.random() < 0.25
    suffix = rng.choice(["test", "example", "invalid"])
    num_params = rng.randrange(6)
    name = (
        "".join(rng.choices("bcdfgxz0123456789", k=14))
        if has_random_host
        else rng.choice(["news", "library", "shop24"])
    )
    query = "&".join(f"k{i}={'v' * rng.randrange(9)}" for i in range(num_params))
    url = f"https://{name}.{suffix}/{'a/' * rng.randrange(4)}{rng.randrange(9999)}.html?{query}"
    return url, has_random_host or (suffix == "invalid" and num_params > 2)


@pytest.fixture(scope="module")
def unlearned(spark):
    return fit_url_model(spark.createDataFrame([], LABELLED_SCHEMA))


def test_parses_urls_and_applies_longest_matching_rule(spark, unlearned):
    pages_df = spark.createDataFrame(
        [(page_id, case[0]) for page_id, case in enumerate(CASES)], PAGES_SCHEMA
    )
    classified_df = classify_urls(
        with_conflicting_columns(pages_df, "host", "verdict", "top_level"),
        URL_RULES,
        unlearned,
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            classified_df, "page_id", "url", "host", "path", "rule", "verdict"
        )
    ] == CASES
    expected_labels = sorted(
        (url, verdict == "block") for url, _, _, rule, verdict in CASES if rule
    )
    assert collect_sorted_rows(label_by_rules(pages_df, URL_RULES)) == expected_labels


def test_block_rule_takes_precedence_at_equal_length(spark, unlearned):
    pages_df = spark.createDataFrame([(None, "http://a.test/xy")], PAGES_SCHEMA)
    rules = [Rule("allow", "a.test"), Rule("block", "test", "/xy")]
    assert classify_urls(pages_df, rules, unlearned).first().rule == "test/xy"
    assert classify_urls(pages_df.limit(0), [], unlearned).collect() == []
    with pytest.raises(ValueError, match="verdict"):
        Rule("deny", "test")


def test_lexical_features_for_single_url(spark):
    url_parts_df = spark.createDataFrame(
        [("aab1", "a-1.b", "/x//y/", "a=1&&b")], ["url", "host", "path", "query"]
    )
    actual = (
        url_parts_df.withColumns(lexical_features()).select(*lexical_features()).first()
    )
    assert list(actual) == pytest.approx(
        [4, 5, 1, 1, 2, 0.25, 0.2, 1.5, math.log2(5), 2, 6]
    )


def test_model_generalizes_and_rules_override_predictions(spark):
    train_df = spark.createDataFrame(
        [*map(invented_url, range(1500)), (None, True), ("x", None)], LABELLED_SCHEMA
    )
    model = fit_url_model(train_df, max_examples=1200)
    test_df = spark.createDataFrame(
        map(invented_url, range(2000, 2600)), LABELLED_SCHEMA
    )
    classified_df = classify_urls(test_df, [Rule("block", "news.test")], model)
    assert not re.search(
        "Python|Arrow|Pandas|hashpartitioning", get_query_plan(classified_df)
    )
    rows = classified_df.collect()
    assert (
        np.mean(
            [(row.verdict == "block") == row.blocked for row in rows if not row.rule]
        )
        > 0.97
    )
    assert {(row.verdict, row.block_probability < 0.5) for row in rows if row.rule} == {
        ("block", True)
    }


def test_single_stump_matches_newton_step(spark):
    rows = [([7.0, float(i)], i >= 4) for i in range(8)]
    train_df = spark.createDataFrame(rows, "features array<double>, label boolean")
    model = fit_boosted_trees(
        train_df, BoostingConfig(trees=1, depth=1, learning_rate=1, l2=1)
    )
    # Each leaf has four gradients of magnitude 1/2 and four Hessians of 1/4, so |weight| = 2 / (1 + l2).
    actual = collect_sorted_rows(
        train_df.select("label", model.log_odds(col("features"))).distinct()
    )
    assert actual == [(False, -1), (True, 1)]
