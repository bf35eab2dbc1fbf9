"""Tests for reruns, incremental updates and interrupted upserts, using synthetic letters."""

from dataclasses import replace

import pytest

from tests.helpers import (
    january_timestamp,
    collect_sorted_rows,
    write_table,
    write_tables,
)
from tests.odd_corpus import build_edge_case_tables
from textlens.operators.frequencies import count_words
from textlens.plans import runs, sql
from textlens.plans.letters.jobs import load_letters
from textlens.plans.stages import open_store
from textlens.plans.updates.jobs import (
    refresh_raw_features,
    update_word_frequencies,
    upsert_letters,
)
from textlens.sources.store import Snapshot

LATER_ARRIVALS = [
    (
        20,
        50,
        "train",
        "RL",
        "desk",
        "txt",
        january_timestamp(30),
        january_timestamp(30),
        "A third version",
    )
]


@pytest.fixture
def data_dir(tmp_path):
    return write_tables(tmp_path / "input", **build_edge_case_tables())


@pytest.fixture
def store(spark, config):
    return open_store(spark, config)


def write_arrivals(tmp_path, arrivals: list[tuple]) -> None:
    write_table(
        tmp_path / "input" / "letter_arrivals.parquet", "letter_arrivals", arrivals
    )


def inject_commit_failure(monkeypatch, output_name: str) -> None:
    original_commit = Snapshot.commit

    def failing_commit(snapshot: Snapshot) -> None:
        if f"/{output_name}/" in snapshot.path:
            raise InterruptedError
        original_commit(snapshot)

    monkeypatch.setattr(Snapshot, "commit", failing_commit)


def test_upsert_is_idempotent(spark, data_dir, config, store):
    assert collect_sorted_rows(
        upsert_letters(spark, data_dir, config)
    ) == collect_sorted_rows(upsert_letters(spark, data_dir, config))
    rejected_rows = collect_sorted_rows(
        store.load("quarantine/unmerged_arrivals"), "arrival_id", "reason"
    )
    assert rejected_rows == [(6, "no_body"), (7, "unknown_split")]


def test_snapshot_used_by_next_version_is_not_superseded(
    spark, data_dir, config, store
):
    refresh_raw_features(spark, data_dir, config)
    load_letters(spark, data_dir, config)
    assert (
        len(list(store.snapshots("letters"))) == 2 and store.superseded("letters") == []
    )


def test_interrupted_upsert_preserves_previous_snapshot(
    spark, data_dir, config, store, monkeypatch
):
    original_df = load_letters(spark, data_dir, config)
    inject_commit_failure(monkeypatch, "letters")
    with pytest.raises(InterruptedError):
        upsert_letters(spark, data_dir, config)
    assert collect_sorted_rows(
        store.load("letters"), *original_df.columns
    ) == collect_sorted_rows(original_df)


def test_word_frequencies_update_after_each_upsert(
    spark, tmp_path, data_dir, config, store
):
    assert update_word_frequencies(spark, data_dir, config).count() > 0
    assert update_word_frequencies(spark, data_dir, config).count() == 0
    write_arrivals(tmp_path, LATER_ARRIVALS)
    upsert_letters(spark, data_dir, config)
    assert ("third", 0, 1) in collect_sorted_rows(
        update_word_frequencies(spark, data_dir, config)
    )
    assert collect_sorted_rows(store.load("word_frequencies")) == collect_sorted_rows(
        count_words(store.load("letters"))
    )
