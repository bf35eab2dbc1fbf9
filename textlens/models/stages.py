"""Spark ML stages that convert this package's vectors to classifier features, and classifier output to scores."""

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCols
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_max, col, exp, struct, transform

from textlens.functions.arrays import (
    array_sum,
    evaluate_once,
    nested_literal,
    array_argmax,
)
from textlens.functions.sparse import hash_tail_features, to_ml_vector
from textlens.operators.labels import LabelEncoder
from textlens.operators.stage import SavableStage

FEATURES = "features"
CELLS = "_cells"


def _with_features(dataset: DataFrame, vector: Column, num_features: int) -> DataFrame:
    """Add the features column with size metadata, so Spark ML doesn't run a job to infer the size."""
    return dataset.select(
        "*", vector.alias(FEATURES, metadata={"ml_attr": {"num_attrs": num_features}})
    )


class SparseVectorBuilder(SavableStage):
    """Builds a sparse vector of all features from `indices` and `values`."""

    width = Param(Params._dummy(), "width", "number of columns")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        num_features = max(self.getOrDefault(self.width), 1)
        return _with_features(
            dataset,
            to_ml_vector(struct("indices", "values"), num_features),
            num_features,
        )


class DenseVectorBuilder(SavableStage):
    """Builds a dense vector from `values`, which must contain a value for every feature."""

    width = Param(Params._dummy(), "width", "number of columns")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return _with_features(
            dataset, array_to_vector(col("values")), self.getOrDefault(self.width)
        )


class HashedVectorBuilder(SavableStage):
    """Keeps the first `kept` features unchanged and sums the rest into `buckets` hash buckets (feature hashing).

    Spark's tree models store a bin for every value, including zeros, so they can't handle an unbounded vocabulary.
    """

    kept = Param(Params._dummy(), "kept", "number of leading columns that stay apart")
    buckets = Param(
        Params._dummy(), "buckets", "number of columns that the others share"
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        kept = self.getOrDefault(self.kept)
        buckets = self.getOrDefault(self.buckets)
        return _with_features(
            dataset,
            to_ml_vector(hash_tail_features(kept, buckets), kept + buckets),
            kept + buckets,
        )


class SparseStructBuilder(SavableStage):
    """Packs `indices` and `values` into a struct, hashing them like HashedVectorBuilder if `buckets` is nonzero."""

    kept = Param(Params._dummy(), "kept", "number of leading columns that stay apart")
    buckets = Param(
        Params._dummy(),
        "buckets",
        "number of columns that the others share, if there are any",
    )

    @property
    def width(self) -> int:
        return max(self.getOrDefault(self.kept) + self.getOrDefault(self.buckets), 1)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        kept = self.getOrDefault(self.kept)
        buckets = self.getOrDefault(self.buckets)
        return dataset.withColumn(
            CELLS,
            (
                hash_tail_features(kept, buckets)
                if buckets
                else struct("indices", "values")
            ),
        )


def with_scores(dataset: DataFrame, scores: Column) -> DataFrame:
    return dataset.withColumn("scores", scores).withColumn(
        "prediction", array_argmax(col("scores"))
    )


def _softmax(margins: Column) -> Column:
    exp_margins = transform(margins, lambda margin: exp(margin - array_max(margins)))
    return evaluate_once(
        exp_margins,
        lambda values: transform(values, lambda value: value / array_sum(values)),
    )


class ClassScorer(SavableStage, HasInputCols):
    """Computes scores from a single class probability vector, or as the softmax of one-vs-rest margins."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        outputs = [vector_to_array(col(name)) for name in self.getInputCols()]
        scores = (
            outputs[0]
            if len(outputs) == 1
            else evaluate_once(array(*(margins[1] for margins in outputs)), _softmax)
        )
        return with_scores(dataset, scores).drop(FEATURES, *self.getInputCols())


class ConstantScorer(SavableStage):
    """Assigns the same scores to every row."""

    scores = Param(Params._dummy(), "scores", "one score per class")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_scores(
            dataset, nested_literal(self.getOrDefault(self.scores), "array<double>")
        )


class CategoryDecoder(SavableStage):
    """Decodes `prediction` to its category name in a `predicted` column."""

    names = Param(
        Params._dummy(), "names", "the categories in the order of their codes"
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            "predicted",
            LabelEncoder(self.getOrDefault(self.names)).name(col("prediction")),
        )
