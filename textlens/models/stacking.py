"""Stacking ensemble that trains a meta-learner on the scores of its base models."""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, first, lit

from textlens.models.training import Learner, TrainingSet
from textlens.operators.labels import assign_stratified_folds
from textlens.session import checkpoint, run_concurrently
from textlens.sources.schemas import LETTER_GROUP_KEY, KEY


@dataclass(frozen=True)
class BaseModel:
    """A base learner with its own training and test features."""

    learner: Learner
    train: TrainingSet
    test: DataFrame


def fit_predict_stacked(
    base_models: dict[str, BaseModel], meta_learner: Learner, folds: int
) -> DataFrame:
    """Return the test rows with the ensemble's `scores` and `prediction`, and each base model's `<name>_prediction`.

    `meta_learner` is trained on the base models' out-of-fold scores. It then predicts from the test scores of base
    models trained on all folds.
    """
    first_train = next(iter(base_models.values())).train
    spark = first_train.rows.sparkSession
    folds_df = checkpoint(assign_stratified_folds(first_train.rows, folds))

    def fit_and_score(
        name: str, train: TrainingSet, holdout_df: DataFrame
    ) -> DataFrame:
        scored_df = base_models[name].learner.fit(train).transform(holdout_df)
        return scored_df.select(
            *KEY, "category", "label", lit(name).alias("base"), "scores", "prediction"
        )

    jobs = []
    for name, base_model in base_models.items():
        train = base_model.train.joined(folds_df)
        jobs.append(
            partial(
                fit_and_score,
                name,
                train,
                base_model.test.withColumn("label", lit(None).cast("int")),
            )
        )
        for fold in range(folds):
            jobs.append(
                partial(
                    fit_and_score,
                    name,
                    train.where(f"fold != {fold}"),
                    train.rows.where(f"fold = {fold}"),
                )
            )
    scored_df = reduce(DataFrame.union, run_concurrently(spark, jobs))
    by_letter = scored_df.groupBy(*LETTER_GROUP_KEY, "category", "label").pivot(
        "base", list(base_models)
    )
    pivoted_df = by_letter.agg(
        first("scores").alias("scores"), first("prediction").alias("prediction")
    )
    score_cols = [f"{name}_scores" for name in base_models]
    meta_df = checkpoint(
        pivoted_df.withColumn("values", concat(*score_cols)).drop(*score_cols)
    )
    model = meta_learner.fit(
        TrainingSet(
            meta_df.where("label IS NOT NULL"),
            first_train.classes * len(base_models),
            first_train.classes,
        )
    )
    return model.transform(meta_df.where("label IS NULL")).drop("label", "values")
