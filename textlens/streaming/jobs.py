"""Streaming jobs. Each maintains a table under `streams/` in the store and returns it after consuming the feed.

No job uses a watermark, because letters can arrive years late and must never be dropped as late data.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, length, lit, unix_micros

from textlens.config import DEFAULTS, Config
from textlens.functions.text import unify_newlines
from textlens.models.naive_bayes import NaiveBayesModel
from textlens.operators.features import RAW_FEATURES, add_features
from textlens.operators.frequencies import count_words_with_doc_frequency
from textlens.operators.merging import (
    newest_versions,
    rejections,
    with_rejection_reason,
)
from textlens.operators.normalization import NORMALIZED
from textlens.plans.corpus import Corpus
from textlens.plans.runs import predict
from textlens.plans.stages import open_store
from textlens.sources.schemas import KEY
from textlens.sources.store import FeatureStore, Snapshot
from textlens.streaming.feed import read_feed, run_stream
from textlens.streaming.sinks import BatchTable, BatchTransform, unchanged

SECONDS_PER_DAY = 24 * 60 * 60


def _filter_valid_arrivals(batch: DataFrame) -> DataFrame:
    return batch.where("reason IS NULL").drop("reason")


def _make_quarantine_table(store: FeatureStore, job_name: str) -> BatchTable:
    return BatchTable(store, f"quarantine/streams/{job_name}", rejections)


def _sum_columns_by_key(rows: DataFrame, key: list[str]) -> DataFrame:
    return rows.groupBy(key).agg(
        *(F.sum(name).alias(name) for name in rows.columns if name not in key)
    )


# Functions that merge rows across batches for tables with one row per key. All other tables are append-only.
TABLE_COMBINERS = {
    "normalized_letters": newest_versions,
    "word_frequencies": partial(_sum_columns_by_key, key=["word"]),
    "daily_category_mix": partial(
        _sum_columns_by_key, key=["modified_day", "category"]
    ),
}


def _make_stream_table(
    store: FeatureStore, name: str, rows: BatchTransform = unchanged
) -> BatchTable:
    return BatchTable(
        store, f"streams/{name}", rows, TABLE_COMBINERS.get(name, unchanged)
    )


def read_table(store: FeatureStore, name: str) -> DataFrame | None:
    """Read a sink table, such as 'word_frequencies', as of its last committed batch. Safe while the stream runs."""
    return _make_stream_table(store, name).read()


def stream_raw_features(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Append raw features for each valid arrival, computing them before deduplication to avoid shuffling `body`."""
    store = open_store(spark, config)
    arrivals_df = with_rejection_reason(
        read_feed(spark, data_dir, config.feed), need_split=False
    )
    features_df = add_features(
        arrivals_df.withColumn("body", unify_newlines(col("body")))
    )
    sinks = _make_stream_table(
        store, "raw_features", _filter_valid_arrivals
    ), _make_quarantine_table(store, "raw_features")
    return run_stream(
        features_df.select("arrival_id", *KEY, *RAW_FEATURES, "reason"),
        config.feed,
        *sinks,
    )


def stream_upsert_normalized(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Upsert the label and normalized text of each letter's latest version, handling out-of-order arrivals."""
    corpus = Corpus(spark, data_dir, config)
    arrivals_df = read_feed(spark, data_dir, config.feed).select(
        *KEY, "arrival_id", "modified_at", "category", "body"
    )
    sink = _make_stream_table(
        corpus.store,
        "normalized_letters",
        lambda batch: newest_versions(_filter_valid_arrivals(batch)),
    )
    quarantine_sink = _make_quarantine_table(corpus.store, "normalized_letters")
    normalized_df = corpus.normalize(
        with_rejection_reason(arrivals_df, need_split=True)
    ).drop("body")
    return run_stream(normalized_df, config.feed, sink, quarantine_sink)


def stream_word_frequencies(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Maintain running counts of each word's occurrences and of the arrivals that contain it."""

    def count_words(batch: DataFrame) -> DataFrame:
        return count_words_with_doc_frequency(batch).withColumnRenamed(
            "letters", "arrivals"
        )

    sink = _make_stream_table(
        open_store(spark, config), "word_frequencies", count_words
    )
    arrivals_df = (
        read_feed(spark, data_dir, config.feed)
        .where("body IS NOT NULL")
        .select("arrival_id", "body")
    )
    return run_stream(arrivals_df, config.feed, sink)


def stream_classify_letters(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Append a prediction for each valid arrival, using a naive Bayes model saved before the stream starts."""
    corpus = Corpus(spark, data_dir, config)

    def train_model(snapshot: Snapshot) -> None:
        config.naive_bayes.fit(corpus.training_set(corpus.vectors("tfidf_word"))).save(
            snapshot.part("model")
        )

    model_snapshot = corpus.stages.ensure(
        "models/naive_bayes",
        [corpus.save_vectors("tfidf_word"), config.naive_bayes],
        train_model,
    )
    vectorizer = corpus.vectorizer("tfidf_word")
    model = NaiveBayesModel.load(spark, model_snapshot.part("model"))

    def classify(batch: DataFrame) -> DataFrame:
        vectors_df = vectorizer.transform(_filter_valid_arrivals(batch)).drop(
            NORMALIZED
        )
        return predict(corpus, model, vectors_df).select(
            "arrival_id", *KEY, "predicted", "probability"
        )

    arrivals_df = read_feed(spark, data_dir, config.feed).select(
        "arrival_id", *KEY, "body"
    )
    sinks = _make_stream_table(
        corpus.store, "predictions", classify
    ), _make_quarantine_table(corpus.store, "predictions")
    normalized_df = corpus.normalize(
        with_rejection_reason(arrivals_df, need_split=False)
    ).drop("body")
    return run_stream(normalized_df, config.feed, *sinks)


def stream_daily_category_mix(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Maintain counts of total, late (by over a day) and overlong arrivals per UTC modification date and category."""
    delay_micros = unix_micros("received_at") - unix_micros("modified_at")
    is_overlong = length(unify_newlines(col("body"))) >= config.max_length
    arrivals_df = read_feed(spark, data_dir, config.feed).select(
        "arrival_id",
        expr(
            f"date_from_unix_date(int(floor(unix_seconds(modified_at) / {SECONDS_PER_DAY}))) AS modified_day"
        ),
        "category",
        lit(1).alias("arrivals"),
        (delay_micros > SECONDS_PER_DAY * 10**6).cast("int").alias("late"),
        coalesce(is_overlong.cast("int"), lit(0)).alias("overlong"),
    )
    sum_counts = TABLE_COMBINERS["daily_category_mix"]
    sink = _make_stream_table(
        open_store(spark, config),
        "daily_category_mix",
        lambda batch: sum_counts(batch.drop("arrival_id")),
    )
    return run_stream(arrivals_df, config.feed, sink)
