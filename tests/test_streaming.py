"""Test streaming jobs on a synthetic letter feed with incremental files, duplicates and mid-batch failures."""

from collections import Counter
from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.helpers import collect_sorted_rows, run_sql, write_table
from tests.odd_corpus import build_edge_case_tables
from textlens.config import StreamConfig
from textlens.operators.features import add_features
from textlens.plans import sql
from textlens.plans.corpus import Corpus
from textlens.plans.runs import predict
from textlens.plans.stages import open_store
from textlens.streaming import jobs
from textlens.streaming.sinks import BatchTable

ARRIVALS = build_edge_case_tables()["letter_arrivals"]
# Newer versions arrive first, and some arrivals are redelivered after a restart.
MICRO_BATCHES = [
    [ARRIVALS[1], ARRIVALS[3]],
    [ARRIVALS[0], *ARRIVALS[4:7]],
    [ARRIVALS[2], *ARRIVALS[5:]],
]


@pytest.fixture
def follow(spark, odd_dir, tmp_path, config, monkeypatch):
    """Return a runner that fails a job after its second micro-batch is written, then adds a third and restarts it."""
    config = replace(
        config,
        feed=StreamConfig(
            str(tmp_path / "feed"), files_per_batch=1, state_partitions=2
        ),
    )
    original_apply = BatchTable.apply

    def apply_and_fail(table: BatchTable, batch_df, batch_id: int) -> None:
        original_apply(table, batch_df, batch_id)
        if batch_id == 1:
            raise InterruptedError

    def write_input_batch(index: int) -> None:
        write_table(
            tmp_path / "feed" / f"{index}.parquet",
            "letter_arrivals",
            MICRO_BATCHES[index],
        )

    def run_with_restart(job):
        write_input_batch(0)
        write_input_batch(1)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            patch.setattr(BatchTable, "apply", apply_and_fail)
            job(spark, odd_dir, config)
        write_input_batch(2)
        return job(spark, odd_dir, config)

    return run_with_restart


@pytest.fixture
def readable(spark, odd_dir):
    return spark.createDataFrame(
        run_sql(odd_dir, sql.load_statement("readable_arrivals"))
    )


def test_raw_features(spark, config, follow, readable):
    features_df = follow(jobs.stream_raw_features)
    assert collect_sorted_rows(features_df) == collect_sorted_rows(
        add_features(readable), *features_df.columns
    )
    assert collect_sorted_rows(
        open_store(spark, config).load("quarantine/streams/raw_features")
    ) == [(6, "train", 5, "no_body")]


def test_upsert_keeps_latest_version(spark, config, follow):
    assert collect_sorted_rows(
        follow(jobs.stream_upsert_normalized),
        "arrival_id",
        "pk_id",
        "category",
        "text_normalized",
    ) == [
        (2, 50, None, "it rewritten unlabel version"),
        (4, 2, "UU", "have review your file have follow comment"),
        (5, 4, "UU", "older than store file"),
        (8, 32, "CL", ""),
        (9, 21, "RL", ""),
        (10, 51, "RL", " ".join(["ab"] * 11_667)),
    ]
    rejected_df = open_store(spark, config).load(
        "quarantine/streams/normalized_letters"
    )
    assert collect_sorted_rows(rejected_df, "arrival_id", "reason") == [
        (6, "no_body"),
        (7, "unknown_split"),
    ]


def test_word_frequencies(odd_dir, follow):
    statement = sql.complete(
        "-- uses: readable_arrivals\nSELECT $treebank_tokens(body) FROM readable_arrivals"
    )
    texts = [
        [token.lower() for token in tokens]
        for tokens in run_sql(odd_dir, statement).column(0).to_pylist()
    ]
    counts = Counter(word for text in texts for word in text)
    expected = [
        (word, count, sum(word in text for text in texts))
        for word, count in sorted(counts.items())
    ]
    assert collect_sorted_rows(follow(jobs.stream_word_frequencies)) == expected


def test_streaming_classification_matches_batch(
    spark, odd_dir, config, follow, readable
):
    streamed_df = follow(jobs.stream_classify_letters)
    corpus = Corpus(spark, odd_dir, config)
    model = config.naive_bayes.fit(corpus.training_set(corpus.vectors("tfidf_word")))
    expected_df = predict(
        corpus, model, corpus.vectorize("tfidf_word", corpus.normalize(readable))
    )
    assert collect_sorted_rows(streamed_df) == [
        pytest.approx(row)
        for row in collect_sorted_rows(expected_df, *streamed_df.columns)
    ]


def test_daily_category_mix_uses_utc_and_includes_late_arrivals(spark, follow):
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Honolulu")
    try:
        daily_counts = collect_sorted_rows(follow(jobs.stream_daily_category_mix))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert daily_counts == [
        (date(2024, 1, 1), "UU", 1, 1, 0),
        (date(2024, 1, 2), "CL", 1, 0, 0),
        (date(2024, 1, 10), "CL", 1, 1, 0),
        (date(2024, 1, 10), "UU", 1, 1, 0),
        (date(2024, 1, 11), "RL", 1, 0, 0),
        (date(2024, 1, 12), None, 1, 0, 0),
        (date(2024, 1, 20), "UU", 2, 0, 0),
        (date(2024, 1, 21), "RL", 2, 0, 1),
    ]


def test_stream_source_defaults_to_input_table(spark, odd_dir):
    original_conf = dict(spark.conf.getAll)
    assert jobs.stream_raw_features(spark, odd_dir).count() == 9
    assert spark.conf.getAll == original_conf


def test_empty_source_directory_returns_empty_result(spark, odd_dir, tmp_path, config):
    (tmp_path / "feed").mkdir()
    counts_df = jobs.stream_word_frequencies(
        spark, odd_dir, replace(config, feed=StreamConfig(str(tmp_path / "feed")))
    )
    assert (
        counts_df.columns == ["word", "occurrences", "arrivals"]
        and counts_df.count() == 0
    )


def test_batches_are_compacted_periodically_and_applied_idempotently(
    spark, config, monkeypatch
):
    monkeypatch.setattr("textlens.sources.store.LEAST_CHANGES_TO_FOLD", 2)

    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    store = open_store(spark, config)
    table = BatchTable(store, "counts", lambda batch_df: batch_df, sum_by_id)
    for batch_id in (0, 1, 1, 2, 3, 3, 0, 4):
        table.apply(spark.range(batch_id + 1).selectExpr("id", "1L AS n"), batch_id)
    assert collect_sorted_rows(table.read()) == [(0, 5), (1, 4), (2, 3), (3, 2), (4, 1)]
    assert len(store.superseded("counts")) == 3
