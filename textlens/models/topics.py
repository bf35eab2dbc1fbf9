"""Latent Dirichlet allocation on term weights."""

from dataclasses import dataclass

from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import SparseVector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_repeat, col, desc, get, lit, size, when

from textlens.functions.arrays import nested_literal, array_argmax
from textlens.models.stages import FEATURES, SparseVectorBuilder
from textlens.models.training import (
    repartition_deterministically,
    choose_partition_count,
)
from textlens.operators.ranking import top_n_per_group
from textlens.session import core_count
from textlens.sources.schemas import KEY

INFERENCE_TASKS_PER_CORE = 2


@dataclass(frozen=True)
class TopicModel:
    """LDA trained with online variational Bayes, using `updates` mini-batch updates over `passes` epochs."""

    topics: int = 10
    passes: int = 5
    updates: int = 20
    seed: int = 0

    def fit(self, vectors_df: DataFrame, vocab_size: int) -> LocalLDAModel:
        num_rows = vectors_df.count()
        if num_rows:
            corpus_df = (
                SparseVectorBuilder(width=vocab_size)
                .transform(vectors_df)
                .select(*KEY, FEATURES)
            )
            corpus_df = repartition_deterministically(
                corpus_df, choose_partition_count(num_rows)
            )
        else:
            # Spark ML can't fit an empty DataFrame. A single empty document leaves the topics at their initial values.
            corpus_df = vectors_df.sparkSession.createDataFrame(
                [(SparseVector(max(vocab_size, 1), {}),)], [FEATURES]
            )
        lda = LDA(
            k=self.topics,
            maxIter=self.updates,
            subsamplingRate=min(self.passes / self.updates, 1.0),
            learningOffset=1.0,
            optimizeDocConcentration=False,
            topicDistributionCol="topics",
            seed=self.seed,
        )
        return lda.fit(corpus_df)


def infer_topic_distributions(
    model: LocalLDAModel, vectors_df: DataFrame, key: list[str] = KEY
) -> DataFrame:
    """Return each letter's `terms` count, `topics` distribution (uniform if it has no terms) and `top_topic`.

    Inference costs far more than shuffling the vectors, so the input is repartitioned first to balance the load.
    """
    repartitioned_df = vectors_df.repartition(
        INFERENCE_TASKS_PER_CORE * core_count(vectors_df.sparkSession), *key
    )
    inferred_df = model.transform(
        SparseVectorBuilder(width=model.vocabSize()).transform(repartitioned_df)
    )
    uniform = array_repeat(lit(1 / model.getK()), model.getK())
    topics = when(size("indices") > 0, vector_to_array(col("topics"))).otherwise(
        uniform
    )
    distributions_df = inferred_df.select(
        *key, size("indices").alias("terms"), topics.alias("topics")
    )
    return distributions_df.withColumn("top_topic", array_argmax(col("topics")))


def describe_topics(
    model: LocalLDAModel, vocabulary: list[str], top_n: int
) -> DataFrame:
    """Return the `top_n` most probable terms per topic, breaking ties by code point order."""
    explode_sql = (
        "inline(arrays_zip(termIndices, termWeights)) AS (term_index, probability)"
    )
    weights_df = model.describeTopics(model.vocabSize()).selectExpr(
        "topic", explode_sql
    )
    terms_df = weights_df.withColumn(
        "term", get(nested_literal(vocabulary, "array<string>"), "term_index")
    )
    ranked_df = top_n_per_group(
        terms_df.where("term IS NOT NULL"),
        ["topic"],
        [desc("probability"), "term"],
        top_n,
    )
    return ranked_df.select("topic", "place", "term", "probability")
