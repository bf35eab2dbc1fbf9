"""Jobs that process the `letter_arrivals` table as a single batch."""

from collections.abc import Callable, Sequence
from functools import cache, partial, reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from textlens.config import DEFAULTS, Config
from textlens.models.stages import CategoryDecoder
from textlens.models.topics import infer_topic_distributions
from textlens.operators import merging
from textlens.operators.evaluation import compute_class_metrics
from textlens.operators.features import add_features, attach_features
from textlens.operators.frequencies import update_word_counts
from textlens.operators.normalization import normalizer
from textlens.plans import runs
from textlens.plans.corpus import LETTERS, RAW, VECTOR_SETS, WORD_FREQUENCIES, Corpus
from textlens.plans.stages import describe_lineage
from textlens.session import checkpoint, run_concurrently
from textlens.sources.schemas import KEY
from textlens.sources.store import FeatureStore, Snapshot


def _quarantine_rejected_arrivals(
    corpus: Corpus, store: FeatureStore, name: str, need_split: bool
) -> None:
    rejected_df = merging.rejections(
        merging.with_rejection_reason(corpus.input.table("letter_arrivals"), need_split)
    )
    store.save(f"quarantine/{name}", rejected_df)


def _save_arrival_results(
    corpus: Corpus,
    name: str,
    build_results: Callable[[], DataFrame],
    quarantine_name: str,
) -> DataFrame:
    """Save the results for readable arrivals, and quarantine arrivals without a body under `quarantine_name`."""
    write_rejected = partial(
        _quarantine_rejected_arrivals,
        corpus,
        corpus.store,
        quarantine_name,
        need_split=False,
    )
    return run_concurrently(
        corpus.spark, [lambda: corpus.store.save(name, build_results()), write_rejected]
    )[0]


def _merge_arrivals(corpus: Corpus, target_store: FeatureStore) -> Snapshot:
    """Upsert arrivals into `target_store`, writing only changed letters. The old snapshot is current until commit."""
    base_snapshot = corpus.save_letters()

    def write_merged() -> Snapshot:
        upserts = merging.select_upserts(
            base_snapshot.read(), corpus.input.table("letter_arrivals")
        )
        return target_store.revise(
            LETTERS, base_snapshot, upserts, partition_by=["split"]
        )

    write_rejected = partial(
        _quarantine_rejected_arrivals,
        corpus,
        target_store,
        "unmerged_arrivals",
        need_split=True,
    )
    return run_concurrently(corpus.spark, [write_merged, write_rejected])[0]


def _load_with_source_letters(
    corpus: Corpus, name: str, save_output: Callable[[], Snapshot]
) -> tuple[DataFrame, DataFrame]:
    """Load an output and the letters snapshot it was computed from, which may be several merges old."""
    current_letters = corpus.save_letters()
    output = corpus.store.latest(name)
    for snapshot in corpus.store.snapshots(LETTERS):
        if output and output.notes.get("basis") == describe_lineage([snapshot]):
            return output.read(), snapshot.read()
    return save_output().read(), current_letters.read()


def upsert_letters(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Upsert the arrivals into the saved letters table, keeping the latest version of each letter.

    Only inserted and updated letters are written. Arrivals without a body or with an unknown split go to
    `quarantine/unmerged_arrivals`.
    """
    corpus = Corpus(spark, data_dir, config)
    return _merge_arrivals(corpus, corpus.store).read()


def refresh_raw_features(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Write the merged letters and their raw features to the next store version, recomputing only changed letters."""
    corpus = Corpus(spark, data_dir, config)
    features, old_letters = _load_with_source_letters(
        corpus, RAW, corpus.save_raw_features
    )
    next_store = corpus.store.at(config.next_version)
    merged_snapshot = _merge_arrivals(corpus, next_store)
    new_letters = merged_snapshot.read()
    changes = merging.find_changed_keys(old_letters, new_letters)
    refreshed_df = (
        add_features(changes.holders(new_letters))
        .select(features.columns)
        .unionByName(changes.others(features))
    )
    saved_df = next_store.save(
        RAW, refreshed_df, basis=describe_lineage([merged_snapshot])
    )
    return attach_features(
        saved_df, changes.keys.withColumn("recomputed", lit(True))
    ).fillna({"recomputed": False})


def update_word_frequencies(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Merge the arrivals, incrementally update the saved word counts, and return the words whose count changed."""
    corpus = Corpus(spark, data_dir, config)
    counts, old_letters = _load_with_source_letters(
        corpus, WORD_FREQUENCIES, corpus.save_word_frequencies
    )
    merged_snapshot = _merge_arrivals(corpus, corpus.store)
    new_letters = merged_snapshot.read()
    changes = merging.find_changed_keys(old_letters, new_letters)
    updated_counts = checkpoint(
        update_word_counts(
            counts,
            added=changes.holders(new_letters),
            removed=changes.holders(old_letters),
        )
    )
    current_counts = updated_counts.where("new_count > 0").selectExpr(
        "word", "new_count AS occurrences"
    )
    corpus.store.save(
        WORD_FREQUENCIES, current_counts, basis=describe_lineage([merged_snapshot])
    )
    return updated_counts.where("old_count != new_count")


def vectorize_arrivals(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Vectorize readable arrivals with the saved word TF-IDF vectorizer, so saved models can score them."""
    corpus = Corpus(spark, data_dir, config)
    vectorizer = corpus.vectorizer("tfidf_word")
    vectors = vectorizer.transform(corpus.normalize(corpus.input.readable_arrivals()))
    return vectorizer.named_cells(vectors, ["arrival_id"], "weight")


def _build_arrival_vectors(corpus: Corpus, vector_set: str) -> DataFrame:
    arrivals = corpus.input.readable_arrivals().select(
        "arrival_id", *KEY, "category", "body"
    )
    return corpus.vectorize(vector_set, corpus.normalize(arrivals).drop("body"))


def score_arrivals(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Score readable arrivals with a logged run's model, training it first if the run is not in the store."""
    corpus = Corpus(spark, data_dir, config)
    model = runs.load_model(
        runs.train(corpus, config.chosen_model, config.chosen_vectors)
    )
    scored_df = runs.predict(
        corpus, model, _build_arrival_vectors(corpus, config.chosen_vectors)
    )
    return scored_df.select("arrival_id", *KEY, "category", "predicted", "scores")


def filed_run_scoring(
    spark: SparkSession,
    data_dir: str,
    config: Config = DEFAULTS,
    run_ids: Sequence[str] = (),
) -> DataFrame:
    """Score readable arrivals with each of the given logged runs, without refitting, and flag the `best` run.

    `run_ids` defaults to the naive Bayes runs on the four vector sets, which are trained first if missing from the
    store. The best run has the most correct test predictions, with ties broken by vector set name. A run with no
    training data produces no predictions. Predictions are saved with their run ids as `filed_run_predictions`, and
    arrivals without a body go to `quarantine/unscored_arrivals`.
    """
    corpus = Corpus(spark, data_dir, config)
    run_ids = run_ids or [
        run.id for run in runs.train_all(corpus, {"naive_bayes": VECTOR_SETS})
    ]
    logged_runs = [
        runs.FiledRun.load(corpus.store, run_id) for run_id in dict.fromkeys(run_ids)
    ]
    best_run = min(
        logged_runs, key=lambda run: (-run.notes["correct"], run.notes["feature_set"])
    )

    @cache
    def normalize_arrivals(stop_words: tuple[str, ...]) -> DataFrame:
        arrivals = corpus.input.readable_arrivals().select(
            "arrival_id", "category", "body"
        )
        return checkpoint(normalizer(list(stop_words)).transform(arrivals).drop("body"))

    def score_with_run(run: runs.FiledRun) -> DataFrame:
        scored_df = run.label(normalize_arrivals(tuple(run.notes["stop_words"]))).where(
            lit(bool(run.notes["categories"]))
        )
        run_cols = lit(run.notes["run_id"]).alias("run_id"), lit(
            run.notes["feature_set"]
        ).alias("vector_set")
        return scored_df.select(*run_cols, "*", lit(run is best_run).alias("best"))

    def score_with_all_runs() -> DataFrame:
        return reduce(DataFrame.unionByName, map(score_with_run, logged_runs))

    return _save_arrival_results(
        corpus, "filed_run_predictions", score_with_all_runs, "unscored_arrivals"
    ).drop("run_id")


def arrival_topics(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Infer the topic distribution of each readable arrival using the saved vectorizer and topic model.

    Distributions are saved as `arrival_topics`; arrivals without a body go to `quarantine/arrivals_without_topics`.
    """
    corpus = Corpus(spark, data_dir, config)

    def infer_topics() -> DataFrame:
        corpus.save_topics()
        return infer_topic_distributions(
            corpus.topic_model(),
            _build_arrival_vectors(corpus, "tfidf_ngram"),
            ["arrival_id"],
        )

    return _save_arrival_results(
        corpus, "arrival_topics", infer_topics, "arrivals_without_topics"
    )


def classify_arrivals(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Classify readable arrivals with `models/text_to_category`, a saved pipeline from raw body to category name.

    Predictions are saved as `arrival_predictions`; arrivals without a body go to `quarantine/unclassified_arrivals`.
    """
    corpus = Corpus(spark, data_dir, config)

    def build(snapshot: Snapshot) -> None:
        forest = config.random_forest.fit(
            corpus.training_set(corpus.vectors("tfidf_word"))
        )
        decoder = CategoryDecoder(names=corpus.labels.names)
        stages = [
            *normalizer(corpus.stop_words).stages,
            corpus.vectorizer("tfidf_word"),
            *forest.stages,
            decoder,
        ]
        PipelineModel(stages).save(snapshot.part("model"))

    def classify() -> DataFrame:
        dependencies = [corpus.save_vectors("tfidf_word"), config.random_forest]
        model = PipelineModel.load(
            corpus.stages.ensure("models/text_to_category", dependencies, build).part(
                "model"
            )
        )
        scored_df = model.transform(corpus.input.readable_arrivals())
        return scored_df.selectExpr(
            "arrival_id",
            *KEY,
            "category",
            "predicted",
            "array_max(scores) AS confidence",
        )

    return _save_arrival_results(
        corpus, "arrival_predictions", classify, "unclassified_arrivals"
    )


def retrain_after_merge(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Merge the arrivals into the next store version, retrain the chosen model, and compare it with the old one.

    Both models score the same merged test set; `improved` is true if the new one has more correct predictions. The
    merge does not modify the current version. Accuracy and recalls go to `reports/retraining` in the next version.
    """
    old_corpus = Corpus(spark, data_dir, config)
    old_corpus.save_letters()
    old_corpus.save_normalized()
    new_corpus = old_corpus.at(config.next_version)
    train = partial(
        runs.train, model_name=config.chosen_model, feature_set=config.chosen_vectors
    )

    def retrain() -> Snapshot:
        _merge_arrivals(old_corpus, new_corpus.store)
        new_corpus.save_normalized_after(old_corpus)
        return train(new_corpus)

    old_run, new_run = run_concurrently(spark, [partial(train, old_corpus), retrain])
    old_predictions = runs.FiledRun.load(old_corpus.store, old_run.id).label(
        new_corpus.texts().where("split = 'test'")
    )
    old_predictions = old_predictions.selectExpr(
        *KEY, "category", "predicted AS old_predicted"
    )
    comparison_df = checkpoint(
        attach_features(
            old_predictions,
            new_run.read().selectExpr(*KEY, "predicted AS new_predicted"),
        ).drop("split")
    )
    stacked_df = comparison_df.selectExpr(
        "category",
        "stack(2, 'old', old_predicted, 'new', new_predicted) AS (model, predicted)",
    )
    correct, total = (
        F.sum(name).over(Window.partitionBy("model")) for name in ("correct", "support")
    )
    new_corpus.store.save(
        "reports/retraining",
        compute_class_metrics(stacked_df, ["model"]).withColumn(
            "accuracy", correct / total
        ),
    )
    improved_df = comparison_df.selectExpr(
        "count_if(new_predicted = category) > count_if(old_predicted = category)"
    )
    return comparison_df.withColumn("improved", improved_df.scalar())
