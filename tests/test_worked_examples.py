"""Test jobs against hand-calculated results on small synthetic corpora."""

import pytest

from tests.helpers import (
    january_timestamp,
    build_letter_tables,
    collect_sorted_rows,
    write_tables,
)
from textlens.plans.exploration.jobs import column_profile, exploration_report

HEADER = "division of corporation finance"
# The eight letters have only ten distinct words and twelve bigrams, so every term is among both the most and least frequent.
WORDS = dict(
    zip(
        "no corporation division finance of yes . 1 : response".split(),
        [5, 4, 4, 4, 4, 3, 2, 2, 2, 2],
    )
)


def eight_letters() -> dict:
    tables = build_letter_tables(
        [
            ("train", 1, "RL", "response : yes"),
            ("train", 2, "RL", f"{HEADER} yes"),
            ("train", 3, "CL", f"{HEADER}\n1. no\n1. no"),
            ("train", 4, "UU", "no"),
            ("test", 5, "RL", "response : no"),
            ("test", 6, "CL", f"{HEADER} no"),
            ("test", 7, "UU", "Yes"),
            ("test", 8, None, HEADER.upper()),
        ]
    )
    for name in ("train_set", "test_set"):
        tables[name] = [
            (*row[:3], "pdf" if row[1] in ("CL", "UU") else "htm")
            for row in tables[name]
        ]
    return tables


def two_texts() -> dict:
    """Build a corpus with one text per category, plus a CL letter in each split that uses the RL text."""
    samples = [("RL", "apple pie"), ("CL", "berry jam"), ("CL", "apple pie")]
    train_rows = [
        ("train", pk_id, *samples[i]) for pk_id, i in enumerate([0] * 5 + [1] * 4 + [2])
    ]
    return build_letter_tables(
        train_rows + [("test", 20 + i, *samples[i]) for i in range(3)]
    )


def faulty() -> dict:
    bodies = {
        (1, "train"): "A*B\r\nCafé",
        (2, "train"): "",
        (1, "test"): None,
        (9, "test"): "cafe",
    }
    return {
        "train_set": [
            (1, "RL", None, None),
            (1, "RL", None, None),
            (2, "RL", "a", "x"),
            (2, None, "a", "x"),
        ],
        "test_set": [(1, "CL", "a", "x"), (3, "CL", "a", "x")],
        "letter_files": [
            (*key, None, january_timestamp(1), body) for key, body in bodies.items()
        ],
        "stored_features": [
            (1, "train", "v2", "page_count", "007"),
            (1, "train", "v1", "scan_quality", "0.5"),
            (2, "train", "v2", "page_count", "3.0"),
            (1, "test", "v1", "page_count", "4"),
            (3, "test", "v2", "hand_signed", "True"),
            (9, "test", "v2", "page_count", None),
        ],
        "flag_phrases": [
            ("signs", "a*b"),
            ("signs", "A*B"),
            ("signs", "b\ncafÉ"),
            ("blank", ""),
            ("blank", None),
        ],
    }


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    corpus_builders = eight_letters, two_texts, faulty
    return {
        builder: write_tables(tmp_path_factory.mktemp(builder.__name__), **builder())
        for builder in corpus_builders
    }


def test_column_profile_uses_selected_columns(spark, folders):
    profile_df = column_profile(
        spark, folders[eight_letters], columns=["file_type", "word_count"]
    )
    actual = collect_sorted_rows(profile_df.where("word_count = 5 AND letters > 0"))
    assert actual == [("htm", 5, "RL", 1, 100), ("pdf", 5, "CL", 1, 100)]
