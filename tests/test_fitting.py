"""Contract tests for model fitting. All vectors are synthetic."""

from dataclasses import dataclass

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import array, col, expr, lit

from tests.helpers import collect_sorted_rows
from textlens.models.classifiers import BoostedTrees, RandomForest
from textlens.models.networks import SelfNormalizingNetwork
from textlens.models.stacking import BaseModel, fit_predict_stacked
from textlens.models.stages import with_scores
from textlens.models.topics import TopicModel
from textlens.models.training import TrainingSet


def letters(spark, num_rows: int, indices_expr: str, label_expr: str = "id % 2"):
    columns = [
        f"int({label_expr}) AS label",
        f"string({label_expr}) AS category",
        f"{indices_expr} AS indices",
    ]
    df = spark.range(num_rows).selectExpr("'train' AS split", "id AS pk_id", *columns)
    return df.withColumn("values", expr("array_repeat(1D, size(indices))"))


def accuracy(model, df) -> float:
    return model.transform(df).agg(expr("avg(double(prediction = label))")).first()[0]


@pytest.mark.parametrize("unlimited_from", [None, 0])
def test_random_forest_learns_signal_spread_over_600_terms(spark, unlimited_from):
    """Each letter has one term, so any subset of 150 terms could classify only a quarter of the letters."""
    df = letters(spark, 3600, "array(id % 600)")
    forest = RandomForest(trees=100, depth=30, column_share=0.01)
    model = forest.fit(TrainingSet(df.where("pk_id >= 600"), 600, 2, unlimited_from))
    assert model.stages[1].featureImportances.numNonzeros() > 500
    assert accuracy(model, df.where("pk_id < 600")) > 0.85


def test_boosted_trees_use_high_index_term_in_unlimited_vocabulary(spark):
    df = letters(spark, 200, "if(id % 2 = 0, array(id), array(id, 999999999L))")
    assert (
        accuracy(
            BoostedTrees(trees=2, column_share=1).fit(TrainingSet(df, 10**9, 2, 0)), df
        )
        == 1
    )


def test_fitted_models_are_independent_of_default_parallelism(spark):
    def fit_and_collect_outputs() -> list[np.ndarray]:
        df = letters(
            spark,
            9000,
            "array(id % 7, 7 + id % 11, 18 + id % 13)",
            "(id % 7 + id % 11 + id % 3) % 2",
        )
        train = TrainingSet(df, 31, 2)
        eval_df = df.where("pk_id < 200")
        models = RandomForest(trees=5, depth=4).fit(train), SelfNormalizingNetwork(
            passes=2
        ).fit(train)
        scores = [
            [
                row[1]
                for row in collect_sorted_rows(
                    model.transform(eval_df), "pk_id", "scores"
                )
            ]
            for model in models
        ]
        return [
            *map(np.array, scores),
            TopicModel(3, 1, 3).fit(df, 31).topicsMatrix().toArray(),
        ]

    spark_conf = spark.sparkContext._jsc.sc().conf()
    original_parallelism = spark.sparkContext.defaultParallelism
    results = []
    try:
        for parallelism in (2, 7):
            spark_conf.set("spark.default.parallelism", str(parallelism))
            assert spark.sparkContext.defaultParallelism == parallelism
            results.append(fit_and_collect_outputs())
    finally:
        spark_conf.set("spark.default.parallelism", str(original_parallelism))
    assert all(
        np.allclose(first, second, rtol=0, atol=1e-6) for first, second in zip(*results)
    )


@dataclass
class Witness:
    """Spy estimator whose scores report whether each letter was in the training set, and the training set size."""

    fitted_on: list | None = None

    def fit(self, train: TrainingSet) -> "Witness":
        self.fitted_on = rows = train.rows.collect()
        return Witness(rows)

    def transform(self, df):
        in_training_set = (
            col("pk_id").isin([row.pk_id for row in self.fitted_on]).cast("double")
        )
        return with_scores(df, array(in_training_set, lit(float(len(self.fitted_on)))))


def test_stacking_trains_meta_learner_on_out_of_fold_scores(spark):
    df = letters(spark, 24, "array(0L)")
    meta_learner = Witness()
    base = BaseModel(
        Witness(), TrainingSet(df.where("pk_id < 20"), 1, 2), df.where("pk_id >= 20")
    )
    assert fit_predict_stacked({"base": base}, meta_learner, folds=2).count() == 4
    assert sorted((row.pk_id, row["values"]) for row in meta_learner.fitted_on) == [
        (n, [0, 10]) for n in range(20)
    ]


@pytest.mark.parametrize("learner", [RandomForest(1, 2, 1), BoostedTrees(1, 2, 1)])
def test_trees_split_on_rare_terms_in_large_dataset(spark, learner):
    """Computing bins from a sample would leave most terms that occur in only one letter without split candidates."""
    df = letters(spark, 100_000, "if(id < 2, array(id, 2L), array(2L))", "id < 2")
    model = learner.fit(TrainingSet(df, 3, 2))
    assert accuracy(model, df.where("pk_id < 10")) == 1


@pytest.mark.parametrize("learner", [RandomForest(3, 2, 1), BoostedTrees(2, 2, 1)])
def test_reloaded_trees_separate_negative_zero_and_positive_values(
    spark, tmp_path, learner
):
    df = letters(spark, 90, "if(id % 3 = 1, array(), array(1L))", "id % 3")
    df = df.withColumn("values", expr("transform(values, one -> one * (label - 1))"))
    learner.fit(TrainingSet(df, 2, 3)).save(str(tmp_path / "model"))
    assert accuracy(PipelineModel.load(str(tmp_path / "model")), df) == 1
