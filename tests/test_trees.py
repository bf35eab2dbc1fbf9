"""Tests for aggregating split statistics during tree training. All vectors are synthetic."""

import pytest

from tests.helpers import collect_sorted_rows
from tests.test_fitting import letters
from textlens.models import trees
from textlens.models.classifiers import BoostedTrees
from textlens.models.training import TrainingSet


def test_shallow_boosted_trees_skip_per_cell_aggregation_with_identical_scores(
    spark, monkeypatch
):
    df = letters(spark, 600, "array(id % 7, 7 + id % 11)", "(id % 7 + id % 11) % 3")

    def fit_and_score() -> list[tuple]:
        return collect_sorted_rows(
            BoostedTrees(2, 3, 0.5).fit(TrainingSet(df, 20, 3)).transform(df),
            "pk_id",
            "scores",
        )

    with monkeypatch.context() as patch:
        patch.setattr(trees, "FEW_NODES", 0)
        per_cell_scores = fit_and_score()
    monkeypatch.setattr(
        trees, "_tally_by_cell", lambda *_: pytest.fail("each cell was given a key")
    )
    assert fit_and_score() == per_cell_scores
