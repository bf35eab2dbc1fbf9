"""Learners that return a Spark ML PipelineModel mapping a feature vector to `scores` and `prediction`."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import (
    LinearSVC,
    LogisticRegression,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from textlens.models.stages import (
    CELLS,
    FEATURES,
    SparseVectorBuilder,
    ClassScorer,
    DenseVectorBuilder,
    ConstantScorer,
    SparseStructBuilder,
)
from textlens.models.training import (
    TrainingSet,
    repartition_deterministically,
    choose_partition_count,
)
from textlens.models.trees import (
    Bagging,
    BinnedLetters,
    Boosting,
    Trees,
    TreeScores,
    grow_trees,
)
from textlens.session import run_concurrently
from textlens.sources.schemas import KEY


def _nominal_label_metadata(num_classes: int) -> dict:
    """Return label metadata that ensures every class gets a score, even if it is absent from the training data."""
    return {"ml_attr": {"type": "nominal", "num_vals": num_classes}}


def _fit(estimator: Estimator, df: DataFrame, margin_col: str = "") -> Transformer:
    """Fit a model that adds a single column: raw margins in `margin_col` if given, otherwise probabilities."""
    model = (
        estimator.copy().fit(df).setPredictionCol("").setRawPredictionCol(margin_col)
    )
    if margin_col and model.hasParam("probabilityCol"):
        model.setProbabilityCol("")
    if getattr(model, "hasSummary", False):
        # The summary serializes the session into every task, which fails once the session has observed any metric.
        model._java_obj.setSummary(df.sparkSession._jvm.scala.Option.empty())
    return model


def _fit_multiclass(estimator: Estimator, df: DataFrame) -> list[Transformer]:
    return [_fit(estimator, df), ClassScorer(inputCols=["probability"])]


def _fit_one_vs_rest(
    estimator: Estimator, df: DataFrame, num_classes: int
) -> list[Transformer]:
    """Fit one binary model per class. Unlike with PySpark's OneVsRest, inference stays inside the JVM."""
    margin_cols = [f"margin_{label}" for label in range(num_classes)]

    def fit_binary(label: int) -> Transformer:
        target = (
            (col("label") == label)
            .cast("double")
            .alias("label", metadata=_nominal_label_metadata(2))
        )
        return _fit(estimator, df.select(target, FEATURES), margin_cols[label])

    models = run_concurrently(
        df.sparkSession, [partial(fit_binary, label) for label in range(num_classes)]
    )
    return [*models, ClassScorer(inputCols=margin_cols)]


class PipelineLearner:
    """Base learner. Subclasses provide the stage that builds the feature vector and fit the scoring stages."""

    def _features(self, train: TrainingSet) -> Transformer:
        raise NotImplementedError

    def _scorers(self, df: DataFrame, train: TrainingSet) -> list[Transformer]:
        raise NotImplementedError

    def _examples(self, df: DataFrame, train: TrainingSet) -> DataFrame:
        label = (
            col("label")
            .cast("double")
            .alias("label", metadata=_nominal_label_metadata(train.classes))
        )
        examples = df.select(*KEY, label, FEATURES)
        num_partitions = choose_partition_count(train.size)
        return (
            examples.persist()
            if train.laid_out_in == num_partitions
            else repartition_deterministically(examples, num_partitions)
        )

    def fit(self, train: TrainingSet) -> PipelineModel:
        if sum(size > 0 for size in train.class_sizes) < 2:
            return PipelineModel(
                [ConstantScorer(scores=[float(size > 0) for size in train.class_sizes])]
            )
        feature_stage = self._features(train)
        examples = self._examples(feature_stage.transform(train.rows), train)
        try:
            return PipelineModel([feature_stage, *self._scorers(examples, train)])
        finally:
            if examples.is_cached:
                examples.unpersist()


@dataclass(frozen=True)
class TreeLearner(PipelineLearner):
    """Tree ensembles on all features. An unbounded vocabulary is hashed into `hash_buckets` columns, not truncated."""

    trees: int
    depth: int
    # Fraction of the features considered for each split, resampled for every tree and level.
    column_share: float
    # Number of bins per feature for finding splits. Most features are sparse, so only presence is informative.
    bins: int = 4
    hash_buckets: int = 4096
    seed: int = 0

    def _features(self, train: TrainingSet) -> SparseStructBuilder:
        if train.unlimited_from is None:
            return SparseStructBuilder(kept=train.width, buckets=0)
        num_terms = max(train.width - train.unlimited_from, 1)
        return SparseStructBuilder(
            kept=train.unlimited_from, buckets=min(self.hash_buckets, num_terms)
        )

    def _examples(self, df: DataFrame, train: TrainingSet) -> DataFrame:
        return df.select(
            "label", xxhash64(*KEY, lit(self.seed)).alias("draw"), f"{CELLS}.*"
        )

    def _grow(
        self, binned: BinnedLetters, train: TrainingSet, sample_features: Callable
    ) -> tuple[Trees, np.ndarray]:
        """Fit the trees and return them with the output value of each node."""
        raise NotImplementedError

    def _scorers(self, df: DataFrame, train: TrainingSet) -> list[Transformer]:
        if self.trees < 1 or self.depth < 0 or not 0 < self.column_share <= 1:
            raise ValueError(
                f"{self} needs a tree, a depth from 0, and a column share above 0 and up to 1"
            )
        num_features = self._features(train).width
        rng = np.random.default_rng(self.seed % 2**64)
        binned = BinnedLetters.of(df, num_features, self.bins)
        sample_features = partial(
            rng.choice,
            num_features,
            math.ceil(self.column_share * num_features),
            replace=False,
        )
        return [
            TreeScores.of(
                binned, *self._grow(binned, train, sample_features), train.classes
            )
        ]


@dataclass(frozen=True)
class RandomForest(TreeLearner):
    trees: int = 20
    depth: int = 14
    column_share: float = 0.05

    def _grow(
        self, binned: BinnedLetters, train: TrainingSet, sample_features: Callable
    ) -> tuple[Trees, np.ndarray]:
        trees = grow_trees(
            binned,
            Trees.none(train.classes),
            Bagging(train.classes),
            self.trees,
            self.depth,
            sample_features,
        )
        # On a tiny training set a tree's bootstrap sample may be empty, so fall back to the class priors.
        class_counts = np.where(
            trees.sums.any(axis=1, keepdims=True), trees.sums, train.class_sizes
        )
        return trees, class_counts / class_counts.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class BoostedTrees(TreeLearner):
    """Gradient-boosted trees, one ensemble per class."""

    trees: int = 6
    depth: int = 3
    column_share: float = 0.3
    learning_rate: float = 0.5

    def _grow(
        self, binned: BinnedLetters, train: TrainingSet, sample_features: Callable
    ) -> tuple[Trees, np.ndarray]:
        trees = Trees.none(Boosting.channels)
        node_values = np.zeros(0)
        for iteration in range(self.trees):
            trees = grow_trees(
                binned,
                trees,
                Boosting(train.classes, node_values),
                train.classes,
                self.depth,
                sample_features,
            )
            counts, residuals = trees.sums[len(node_values) :].T
            node_values = np.append(
                node_values,
                residuals / counts * (self.learning_rate if iteration else 1),
            )
        return trees, node_values


@dataclass(frozen=True)
class SupportVector(PipelineLearner):
    """One-vs-rest linear SVM on all features."""

    iterations: int = 15
    regularization: float = 0.001

    def _features(self, train: TrainingSet) -> Transformer:
        return SparseVectorBuilder(width=train.width)

    def _scorers(self, df: DataFrame, train: TrainingSet) -> list[Transformer]:
        svc = LinearSVC(
            maxIter=self.iterations, regParam=self.regularization, standardization=False
        )
        return _fit_one_vs_rest(svc, df, train.classes)


@dataclass(frozen=True)
class Perceptron(PipelineLearner):
    """Multilayer perceptron on standardized dense `values`, for inputs of up to a few hundred features."""

    hidden: tuple[int, ...] = (16,)
    iterations: int = 30
    seed: int = 0

    def _features(self, train: TrainingSet) -> Transformer:
        return DenseVectorBuilder(width=train.width)

    def _scorers(self, df: DataFrame, train: TrainingSet) -> list[Transformer]:
        scaler = StandardScaler(
            inputCol=FEATURES, outputCol="standardized", withMean=True
        ).fit(df)
        network = MultilayerPerceptronClassifier(
            featuresCol="standardized",
            layers=[train.width, *self.hidden, train.classes],
            maxIter=self.iterations,
            seed=self.seed,
        )
        return [scaler, *_fit_multiclass(network, scaler.transform(df))]


@dataclass(frozen=True)
class Logistic(PipelineLearner):
    """Multinomial logistic regression on dense `values`."""

    iterations: int = 20
    regularization: float = 0.01

    def _features(self, train: TrainingSet) -> Transformer:
        return DenseVectorBuilder(width=train.width)

    def _scorers(self, df: DataFrame, train: TrainingSet) -> list[Transformer]:
        regression = LogisticRegression(
            family="multinomial", maxIter=self.iterations, regParam=self.regularization
        )
        return _fit_multiclass(regression, df)
