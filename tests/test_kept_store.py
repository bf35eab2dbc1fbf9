"""Test that a store persisted across jobs never serves stale results. All letters are synthetic."""

import pytest
from pyspark.sql.functions import length, lit

from tests.helpers import (
    january_timestamp,
    build_letter_tables,
    collect_sorted_rows,
    write_table,
    write_tables,
)
from textlens.plans.features import jobs as features
from textlens.plans.letters.jobs import load_letters
from textlens.plans.stages import open_store
from textlens.plans.updates.jobs import upsert_letters
from textlens.plans.vectors.jobs import tfidf_words
from textlens.sources import files

LETTERS = [("train", pk_id, "AB"[pk_id % 2], "red green blue") for pk_id in range(6)]


@pytest.fixture
def data_dir(tmp_path):
    arrival = (
        1,
        9,
        "train",
        "A",
        "desk",
        "txt",
        january_timestamp(20),
        january_timestamp(20),
        "new",
    )
    return write_tables(
        tmp_path / "input",
        letter_arrivals=[arrival],
        **build_letter_tables(LETTERS[:3]),
    )


@pytest.mark.parametrize("normalize_first", [True, False])
def test_vectors_are_recomputed_when_stop_words_change(
    spark, tmp_path, data_dir, config, normalize_first
):
    def collect_terms() -> set[str]:
        if normalize_first:
            features.normalize_text(spark, data_dir, config)
        return {row.term for row in tfidf_words(spark, data_dir, config).collect()}

    assert collect_terms() == {"red", "green", "blue"}
    write_table(
        tmp_path / "input" / "stop_words.parquet", "stop_words", [("green", "english")]
    )
    assert collect_terms() == {"red", "blue"}


@pytest.mark.parametrize("first_job", [load_letters, features.raw_feature_extraction])
def test_new_input_rows_invalidate_stored_results(
    spark, tmp_path, data_dir, config, first_job
):
    assert first_job(spark, data_dir, config).count() == 3
    write_tables(tmp_path / "input", **build_letter_tables(LETTERS))
    assert features.raw_feature_extraction(spark, data_dir, config).count() == 6


def test_upserts_are_not_silently_dropped_when_input_changes(
    spark, tmp_path, data_dir, config
):
    assert upsert_letters(spark, data_dir, config).count() == 4
    write_tables(tmp_path / "input", **build_letter_tables(LETTERS))
    with pytest.raises(ValueError, match="the input has changed"):
        features.raw_feature_extraction(spark, data_dir, config)
    assert load_letters(spark, data_dir, config).count() == 6


def test_only_copy_of_feature_is_never_superseded(spark, data_dir, config):
    store = open_store(spark, config)
    letters_df = load_letters(spark, data_dir, config)
    for name in ("a", "b", "b"):
        features.user_defined_features(spark, data_dir, config, {name: length})
        store.save_features(
            "shared",
            letters_df.select("split", "pk_id", lit(1).alias(f"shared_{name}")),
        )
    groups = files.list_folder(spark, store.folder("features"))
    superseded_paths = {
        path for group in groups for path in store.superseded(f"features/{group}")
    }
    active_paths = {
        store.holder_of(name).path for name in ("a", "b", "shared_a", "shared_b")
    }
    assert (
        len(superseded_paths) == 2
        and len(active_paths) == 4
        and not superseded_paths & active_paths
    )


def test_string_copies_do_not_overwrite_typed_features(spark, data_dir, config):
    features.raw_feature_extraction(spark, data_dir, config)
    features.word_density_from_store(spark, data_dir, config)
    assert (
        collect_sorted_rows(
            open_store(spark, config).load_features("letter_length"), "letter_length"
        )
        == [(14,)] * 3
    )
