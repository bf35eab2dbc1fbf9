"""Jobs that train neural networks. Each is fitted on 80% of the train split and validated on the rest."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from textlens.config import DEFAULTS, Config
from textlens.models.embeddings import WordVectors
from textlens.models.networks import NetworkModel
from textlens.models.stacking import BaseModel, fit_predict_stacked
from textlens.models.training import Learner, Model
from textlens.operators.sequences import truncate_left
from textlens.operators.vectorizers import VectorSet
from textlens.plans import runs
from textlens.plans.corpus import Corpus
from textlens.session import checkpoint, run_concurrently
from textlens.sources.schemas import KEY
from textlens.sources.store import Snapshot

RECURRENT_VARIANTS = {
    "bidirectional_lstm": {"cell": "lstm", "both_ways": True},
    "bidirectional_gru": {"cell": "gru", "both_ways": True},
    "lstm": {"cell": "lstm", "both_ways": False},
    "gru": {"cell": "gru", "both_ways": False},
}
STACKING_FOLDS = 2


def _run_network(
    corpus: Corpus,
    name: str,
    vectors: VectorSet,
    source: Snapshot,
    learner: Learner,
    loader: Callable[[str], Model],
) -> Snapshot:
    """Train a network on `vectors` (derived from `source`), or reuse a saved one, and log the run as `name`."""
    training_set = corpus.training_set(vectors)
    fit_set = training_set.where(~corpus.in_validation)

    def build(snapshot: Snapshot) -> None:
        learner.fit(fit_set).save(snapshot.part("model"))
        snapshot.notes["train_letters"] = fit_set.size

    model_snapshot = corpus.stages.ensure(
        name.replace(runs.RUNS, "networks", 1), [source, learner], build
    )
    eval_df = vectors.rows.where((col("split") == "test") | corpus.in_validation)
    scored = runs.predict(corpus, loader(model_snapshot.part("model")), eval_df)
    scored = checkpoint(scored.select(*KEY, "category", "scores", "predicted"))
    run_metadata = {
        "parameters": runs.parameters(learner),
        "train_letters": model_snapshot.notes["train_letters"],
        "holdout_accuracy": scored.where("split = 'train'")
        .agg(expr("avg(double(predicted = category))"))
        .first()[0],
    }
    return runs.log_run(
        corpus,
        name,
        scored.where("split = 'test'"),
        corpus.labels.names,
        **run_metadata,
    )


def topic_network_classifier(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Classify each test letter with a feed-forward network, using only its topic distribution."""
    corpus = Corpus(spark, data_dir, config)
    topics = corpus.save_topics()
    unlabelled = VectorSet(
        topics.read().selectExpr(*KEY, "topics AS values"), config.topics.topics
    )
    topic_vectors = unlabelled.labelled_by(corpus.texts())
    name = runs.run_name("feed_forward", "topics")
    run = _run_network(
        corpus, name, topic_vectors, topics, config.topic_network, PipelineModel.load
    )
    return run.read().select("pk_id", "category", "predicted")


def count_network_classifier(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Predict each test letter's category and class probabilities with a self-normalizing network on scaled counts."""
    corpus = Corpus(spark, data_dir, config)
    network = config.count_network
    name = runs.run_name("self_normalizing", "scaled_count")
    loader = partial(NetworkModel.load, spark, network=network)
    run = _run_network(
        corpus,
        name,
        corpus.vectors("scaled_count"),
        corpus.save_vectors("scaled_count"),
        network,
        loader,
    )
    return run.read().select("pk_id", "category", "scores", "predicted")


def _load_embedding_inputs(corpus: Corpus) -> tuple[WordVectors, DataFrame]:
    """Return the word vectors and each letter's word ids, truncated to the sequence length with implicit padding."""
    embeddings = corpus.save_embeddings().read()
    vectors = WordVectors.share(embeddings, corpus.config.embedding.size)
    word_ids = truncate_left(col("word_ids"), corpus.sequence_length)
    return vectors, vectors.with_rare_words(
        corpus.save_sequences().read().withColumn("word_ids", word_ids), embeddings
    )


def embedding_classifier(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Classify each test letter with a feed-forward network on the mean of its word vectors."""
    corpus = Corpus(spark, data_dir, config)
    vectors, letters = _load_embedding_inputs(corpus)
    means = VectorSet(
        checkpoint(letters.select(*KEY, "category", vectors.mean().alias("values"))),
        vectors.size,
    )
    name = runs.run_name("feed_forward", "mean_embedding")
    run = _run_network(
        corpus,
        name,
        means,
        corpus.save_embeddings(),
        config.embedding_network,
        PipelineModel.load,
    )
    return run.read().select("pk_id", "category", "predicted")


def recurrent_classifiers(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Train unidirectional and bidirectional LSTMs and GRUs on frozen embeddings and compare accuracy and recall."""
    corpus = Corpus(spark, data_dir, config)
    vectors, letters = _load_embedding_inputs(corpus)
    sequences = VectorSet(checkpoint(letters), vectors.size)

    def run_variant(variant: str) -> Snapshot:
        network = replace(
            config.recurrent_network, vectors=vectors, **RECURRENT_VARIANTS[variant]
        )
        name = runs.run_name(variant, "word_sequences")
        loader = partial(NetworkModel.load, spark, network=network)
        return _run_network(
            corpus, name, sequences, corpus.save_embeddings(), network, loader
        )

    variant_runs = run_concurrently(
        spark, [partial(run_variant, variant) for variant in RECURRENT_VARIANTS]
    )
    return runs.build_recall_table(variant_runs, "holdout_accuracy").drop("feature_set")


def stacking_ensemble(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Stack the random forest and count network using logistic regression, and log a run for each of the three."""
    corpus = Corpus(spark, data_dir, config)
    specs = {
        "forest": (config.random_forest, "tfidf_word"),
        "network": (config.count_network, "scaled_count"),
    }

    def build_base_model(learner: Learner, vector_set: str) -> BaseModel:
        vectors = corpus.vectors(vector_set)
        return BaseModel(learner, corpus.training_set(vectors), vectors.split("test"))

    base_models = dict(
        zip(
            specs,
            run_concurrently(
                spark, [partial(build_base_model, *spec) for spec in specs.values()]
            ),
        )
    )
    prefixes = {"forest": "forest_", "network": "network_", "ensemble": ""}
    prediction_cols = [
        corpus.labels.name(col(f"{prefix}prediction")).alias(f"{prefix}predicted")
        for prefix in prefixes.values()
    ]
    predictions = checkpoint(
        fit_predict_stacked(base_models, config.stacking, STACKING_FOLDS).select(
            "pk_id", "category", *prediction_cols
        )
    )

    def log_model_run(model_name: str) -> None:
        scored = predictions.selectExpr(
            "pk_id", "category", f"{prefixes[model_name]}predicted AS predicted"
        )
        params = runs.parameters(
            base_models[model_name].learner
            if model_name in base_models
            else config.stacking
        )
        runs.log_run(
            corpus,
            runs.run_name("stacking", model_name),
            scored,
            corpus.labels.names,
            parameters=params,
        )

    run_concurrently(
        spark, [partial(log_model_run, model_name) for model_name in prefixes]
    )
    return predictions
