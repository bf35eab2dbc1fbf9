"""Training runs and run history.

A run is a store snapshot at `runs/<model>/<feature set>/<run id>`. It contains the model, its vectorizer, the test
predictions and a text report, and its manifest records parameters and metrics. The run history is loaded by reading
all manifests as one table.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, fields
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit

from textlens.models.naive_bayes import NaiveBayesModel
from textlens.models.training import Learner, Model
from textlens.operators.bounded import MAX_CATEGORIES, collect_at_most
from textlens.operators.evaluation import classification_report, format_report
from textlens.operators.features import attach_features
from textlens.operators.labels import LabelEncoder
from textlens.operators.normalization import NORMALIZED
from textlens.operators.vectorizers import (
    Analyzer,
    TermWeights,
    VectorSet,
    count_vectors,
)
from textlens.plans.corpus import FLAGS_COUNT, Corpus
from textlens.session import run_concurrently
from textlens.sources import files
from textlens.sources.schemas import KEY
from textlens.sources.store import MANIFEST, FeatureStore, Snapshot

RUNS = "runs"
VECTORIZER = "vectorizer"
RECORD_SCHEMA = """
    run_id string, model string, feature_set string, finished_at timestamp, parameters map<string, string>,
    train_letters bigint, test_letters bigint, correct bigint,
    accuracy double, macro_recall double, holdout_accuracy double, classes_complete boolean,
    classes array<struct<
        category: string, support: bigint, assigned: bigint, correct: bigint,
        precision: double, recall: double, f1: double
    >>
"""
EMPTY_CLASS_METRICS = {
    "support": 0,
    "assigned": 0,
    "correct": 0,
    "precision": 0.0,
    "recall": 0.0,
    "f1": 0.0,
}


def run_name(model: str, feature_set: str) -> str:
    return f"{RUNS}/{model}/{feature_set}"


def _parse_run_path(run: Snapshot) -> dict[str, str]:
    return dict(zip(["model", "feature_set", "run_id"], run.path.split("/")[-3:]))


def parameters(learner: Learner) -> dict:
    return {
        field.name: getattr(learner, field.name)
        for field in fields(learner)
        if field.repr
    }


def _decode_predictions(scored_df: DataFrame, encoder: LabelEncoder) -> DataFrame:
    label_index = col("prediction")
    return scored_df.withColumns(
        {
            "predicted": encoder.name(label_index),
            "probability": get("scores", label_index),
        }
    )


def predict(corpus: Corpus, model: Model, df: DataFrame) -> DataFrame:
    """Score `df` with `model`, adding the `predicted` category name and its `probability`."""
    return _decode_predictions(model.transform(df), corpus.labels)


def fit_and_predict(corpus: Corpus, learner: Learner, vectors: VectorSet) -> DataFrame:
    """Fit `learner` and return its test predictions without logging a run."""
    return predict(
        corpus, learner.fit(corpus.training_set(vectors)), vectors.split("test")
    )


def write_run_report(
    run: Snapshot, predictions_df: DataFrame, categories: Sequence[str], **extra_fields
) -> None:
    """Evaluate the predictions and write the run's report and record, adding `extra_fields` to the record.

    `classes_complete` is true if every entry of `categories` appears as a label or a prediction.
    """
    report = collect_at_most(
        classification_report(predictions_df), MAX_CATEGORIES, "report rows"
    )
    class_metrics = {
        row.name: {field: row[field] for field in EMPTY_CLASS_METRICS}
        for row in report
        if row.kind == "class"
    }
    total, correct = (
        sum(metrics[field] for metrics in class_metrics.values())
        for field in ("support", "correct")
    )
    recalls = [
        metrics["recall"] for metrics in class_metrics.values() if metrics["support"]
    ]
    record = {
        **_parse_run_path(run),
        "finished_at": datetime.now(UTC).isoformat(),
        "test_letters": total,
        "correct": correct,
        "accuracy": correct / total if total else None,
        "macro_recall": sum(recalls) / len(recalls) if recalls else None,
        "classes_complete": all(name in class_metrics for name in categories),
        "classes": [
            {"category": name, **class_metrics.get(name, EMPTY_CLASS_METRICS)}
            for name in sorted({*categories, *class_metrics})
        ],
    }
    title = "-".join(_parse_run_path(run).values())
    files.write_text(run.spark, run.part(f"{title}.txt"), format_report(title, report))
    run.notes |= record | extra_fields


def log_run(
    corpus: Corpus,
    name: str,
    predictions_df: DataFrame,
    categories: Sequence[str],
    **extra_fields,
) -> Snapshot:
    """Log a run from precomputed test predictions."""
    with corpus.store.writing(name) as run:
        run.write(predictions_df)
        write_run_report(run, run.read(), categories, **extra_fields)
    return run


def _save_run_vectorizer(corpus: Corpus, run: Snapshot, feature_set: str) -> None:
    """Copy the vectorizer and preprocessing settings into the run, so later rebuilds cannot change them."""
    if feature_set == FLAGS_COUNT:
        return
    if corpus.holds_counts(feature_set):
        run.write(corpus.save_vectorizer(feature_set).read(), VECTORIZER)
    else:
        corpus.vectorizer(feature_set).save(run.part(VECTORIZER))
    analyzer_params = asdict(corpus.analyzer(feature_set))
    run.notes |= {
        "stop_words": corpus.stop_words,
        "analyzer": analyzer_params,
        "categories": corpus.labels.names,
    }


def train(
    corpus: Corpus, model_name: str, feature_set: str, learner: Learner | None = None
) -> Snapshot:
    """Train on the saved vectors and cleaned labels. `learner` defaults to the one configured as `model_name`."""
    learner, cleaned = (
        learner or getattr(corpus.config, model_name),
        corpus.save_cleaned(),
    )

    def build(run: Snapshot) -> None:
        vectors = corpus.vectors(feature_set).labelled_by(cleaned.read())
        training_set = corpus.training_set(vectors)
        model = learner.fit(training_set)
        predictions_df = predict(corpus, model, vectors.split("test")).select(
            *KEY, "predicted"
        )
        # Test letters with no vector in the feature set count as misclassified.
        test_labels = cleaned.read().where("split = 'test'").select(*KEY, "category")
        results = attach_features(test_labels, predictions_df)
        save_actions = [
            partial(model.save, run.part("model")),
            partial(_save_run_vectorizer, corpus, run, feature_set),
        ]
        run_concurrently(corpus.spark, [partial(run.write, results), *save_actions])
        write_run_report(
            run,
            run.read(),
            corpus.labels.names,
            parameters=parameters(learner),
            train_letters=training_set.size,
        )

    dependencies = [corpus.save_vectors(feature_set), cleaned, learner]
    return corpus.stages.ensure(run_name(model_name, feature_set), dependencies, build)


def load_model(run: Snapshot) -> Model:
    """Load the model that `train` saved with a run."""
    if files.exists(run.spark, run.part("model/metadata")):
        return PipelineModel.load(run.part("model"))
    return NaiveBayesModel.load(run.spark, run.part("model"))


@dataclass(frozen=True)
class FiledRun:
    """A logged run that classifies text using only its own saved artifacts."""

    snapshot: Snapshot

    @classmethod
    def load(cls, store: FeatureStore, run_id: str) -> "FiledRun":
        """Load a run by id. Raise LookupError if the id is unknown, or ValueError if the run has no vectorizer."""
        for model in files.list_folder(store.spark, store.folder(RUNS)):
            for feature_set in files.list_folder(
                store.spark, store.folder(f"{RUNS}/{model}")
            ):
                folder = store.folder(run_name(model, feature_set))
                run_exists = run_id in files.list_folder(store.spark, folder)
                if run_exists and (
                    run := Snapshot.open(store.spark, f"{folder}/{run_id}")
                ):
                    if "analyzer" not in run.notes:
                        raise ValueError(
                            f"run {run_id} of {model} on {feature_set} holds no vectorizer for texts"
                        )
                    return cls(run)
        raise LookupError(f"store version {store.version} has no run {run_id}")

    @property
    def notes(self) -> dict:
        return self.snapshot.notes

    def _vectorize(self, texts: DataFrame) -> DataFrame:
        if VECTORIZER in self.snapshot.tables:
            return count_vectors(
                texts,
                Analyzer(**self.notes["analyzer"]),
                self.snapshot.read(VECTORIZER),
            )
        return (
            TermWeights.load(self.snapshot.part(VECTORIZER))
            .transform(texts)
            .drop(NORMALIZED)
        )

    def label(self, texts: DataFrame) -> DataFrame:
        """Replace the normalized text with `predicted` and `probability` (null if the run had no training data).

        The remaining columns must uniquely identify each row.
        """
        scored_df = load_model(self.snapshot).transform(self._vectorize(texts))
        decoded_df = _decode_predictions(
            scored_df, LabelEncoder(self.notes["categories"])
        )
        return decoded_df.select(
            *texts.drop(NORMALIZED).columns, "predicted", "probability"
        )


def train_all(corpus: Corpus, grid: dict[str, Sequence[str]]) -> list[Snapshot]:
    """Train every (model, feature set) combination in `grid` concurrently."""
    actions = [
        partial(train, corpus, model, feature_set)
        for model, feature_sets in grid.items()
        for feature_set in feature_sets
    ]
    return run_concurrently(corpus.spark, actions)


def _read_records(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.read.json(
        paths, f"notes struct<{RECORD_SCHEMA}>", pathGlobFilter=MANIFEST
    ).select("notes.*")


def load_run_records(runs: Sequence[Snapshot]) -> DataFrame:
    return _read_records(runs[0].spark, [run.path for run in runs])


def predictions(runs: Sequence[Snapshot]) -> DataFrame:
    """Union the saved test predictions of `runs`, tagging each row with its model, feature set and run id."""
    tagged_dfs = [
        run.read().withColumns(
            {name: lit(value) for name, value in _parse_run_path(run).items()}
        )
        for run in runs
    ]
    return reduce(DataFrame.unionByName, tagged_dfs)


def build_recall_table(runs: Sequence[Snapshot], *extra_cols: str) -> DataFrame:
    """Return one row per run and test set category, with the category's recall and the run's accuracy."""
    metrics = (
        load_run_records(runs)
        .drop("correct")
        .selectExpr("*", "inline(classes)")
        .where("support > 0")
    )
    return metrics.select(
        "model",
        "feature_set",
        "category",
        "support",
        "correct",
        "recall",
        "accuracy",
        *extra_cols,
    )


def load_run_history(store: FeatureStore) -> DataFrame:
    """Load the records of all runs in a store version."""
    has_runs = files.exists(store.spark, store.folder(RUNS))
    return _read_records(
        store.spark, [store.folder(f"{RUNS}/*/*/*")] if has_runs else []
    )
