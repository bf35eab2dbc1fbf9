"""Gradient-boosted trees for binary classification, trained with aggregations and scored as one column expression."""

import math
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    count,
    count_if,
    exp,
    lit,
    percentile,
    posexplode,
    size,
    zip_with,
)

from textlens.functions.arrays import evaluate_once, nested_literal
from textlens.session import checkpoint

# Trees are complete, in heap order: the root is 1, and node n leads to 2n + 1 if its feature exceeds its threshold.
TREE_TYPE = (
    "struct<feature: array<int>, threshold: array<double>, value: array<double>>"
)
NO_SPLIT_THRESHOLD = 1e308
# Gradients are summed as integer multiples of 1 / FIXED_POINT_SCALE, so splits do not depend on row order.
FIXED_POINT_SCALE = 2**24


@dataclass(frozen=True)
class BoostingConfig:
    trees: int = 12
    depth: int = 3
    learning_rate: float = 0.4
    bins: int = 32
    l2: float = 1.0


def _traverse_tree(features: Column, tree: Column, depth: int) -> Column:
    def descend(node: Column, level: Column) -> Column:
        return 2 * node + (
            features[tree["feature"][node]] > tree["threshold"][node]
        ).cast("int")

    return aggregate(array_repeat(lit(0), depth), lit(1), descend)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


@dataclass(frozen=True)
class BoostedTrees:
    base: float
    depth: int
    trees: list[dict]

    def log_odds(self, features: Column) -> Column:
        """Return the predicted log-odds. Features are bound once so Spark does not recompute them at every node."""

        def sum_trees(feature_values: Column) -> Column:
            return aggregate(
                nested_literal(self.trees, f"array<{TREE_TYPE}>"),
                lit(self.base),
                lambda acc, tree: acc
                + tree["value"][_traverse_tree(feature_values, tree, self.depth)],
            )

        return evaluate_once(features, sum_trees)

    def probability(self, features: Column) -> Column:
        return _sigmoid(self.log_odds(features))


def _find_best_split(
    histogram: list[Row], l2: float
) -> tuple[int, int | None, float, float]:
    """Return the feature, last left bin, and left and right Newton steps of the highest-gain split.

    The bin is None if no split reduces the loss. Ties are broken by lowest feature index, then lowest bin.
    """
    by_feature = defaultdict(list)
    for row in sorted(histogram):
        by_feature[row.feature].append(row)
    grad, hess = (
        sum(row[name] for row in by_feature[0]) / FIXED_POINT_SCALE
        for name in ("slope", "curve")
    )
    best_gain = grad**2 / (hess + l2)
    best_split = (0, None, -grad / (hess + l2), 0.0)
    for feature, rows in by_feature.items():
        left_grad = left_hess = 0.0
        for row in rows[:-1]:
            left_grad = left_grad + row.slope / FIXED_POINT_SCALE
            left_hess = left_hess + row.curve / FIXED_POINT_SCALE
            left_step = -left_grad / (left_hess + l2)
            right_step = (left_grad - grad) / (hess - left_hess + l2)
            if (
                gain := -left_step * left_grad - right_step * (grad - left_grad)
            ) > best_gain:
                best_gain = gain
                best_split = (feature, row.bin, left_step, right_step)
    return best_split


def _grow(df: DataFrame, bin_edges: list[list[float]], config: BoostingConfig) -> dict:
    """Grow one tree level by level, collecting a nodes x features x bins histogram to the driver at each level."""
    num_leaves = 2**config.depth
    tree = {
        "feature": [0] * num_leaves,
        "threshold": [NO_SPLIT_THRESHOLD] * num_leaves,
        "value": [0.0] * 2 * num_leaves,
    }
    for level in range(config.depth):
        assigned_df = df.withColumn(
            "node",
            _traverse_tree(col("features"), nested_literal(tree, TREE_TYPE), level),
        )
        bins_df = assigned_df.select(
            "node", "slope", "curve", posexplode("bins").alias("feature", "bin")
        )
        sums_df = bins_df.groupBy("node", "feature", "bin").agg(
            F.sum("slope").alias("slope"), F.sum("curve").alias("curve")
        )
        histograms = defaultdict(list)
        for row in sums_df.collect():
            histograms[row.node].append(row)
        for node, histogram in histograms.items():
            tree["feature"][node], split_bin, *steps = _find_best_split(
                histogram, config.l2
            )
            tree["value"][2 * node : 2 * node + 2] = [
                config.learning_rate * step for step in steps
            ]
            if split_bin is not None:
                tree["threshold"][node] = bin_edges[tree["feature"][node]][split_bin]
    return tree


def fit_boosted_trees(
    train_df: DataFrame, config: BoostingConfig = BoostingConfig()
) -> BoostedTrees:
    """Minimize the logistic loss on a bounded sample of `features` (non-null doubles) and a boolean `label`.

    If either class is missing, the model has no trees and predicts the smoothed fraction of positive labels.
    """
    train_df = checkpoint(train_df.select("features", "label"))
    num_positives, num_rows = train_df.agg(count_if("label"), count("*")).first()
    model = BoostedTrees(
        math.log((num_positives + 1) / (num_rows - num_positives + 1)), config.depth, []
    )
    if num_positives in (0, num_rows):
        return model

    by_feature = train_df.select(
        posexplode("features").alias("feature", "value")
    ).groupBy("feature")
    quantiles = by_feature.agg(
        percentile("value", [i / config.bins for i in range(config.bins)])
    ).collect()
    bin_edges = [
        sorted(set(feature_quantiles)) for _, feature_quantiles in sorted(quantiles)
    ]
    bins = zip_with(
        "features",
        nested_literal(bin_edges, "array<array<double>>"),
        lambda value, feature_edges: size(
            F.filter(feature_edges, lambda edge: value > edge)
        ),
    )
    binned_df = checkpoint(train_df.withColumn("bins", bins))
    grad = (
        ((col("chance") - col("label").cast("double")) * FIXED_POINT_SCALE)
        .cast("bigint")
        .alias("slope")
    )
    hess = (
        (col("chance") * (1 - col("chance")) * FIXED_POINT_SCALE)
        .cast("bigint")
        .alias("curve")
    )
    for _ in range(config.trees):
        scored_df = binned_df.withColumn("chance", model.probability(col("features")))
        model.trees.append(
            _grow(scored_df.select("features", "bins", grad, hess), bin_edges, config)
        )
    return model
