import random
from itertools import accumulate, combinations

import pytest

from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    generate_text,
    reference_connected_components,
    with_conflicting_columns,
)
from textlens.llm.passages import PassageDedupConfig, remove_repeated_passages
from textlens.llm.word_hashes import tune_bands


def runs(words: list[bytes], length: int) -> list[tuple]:
    return [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]


def brute_force_retained_words(texts: list[str | None]) -> list[list[bytes]]:
    contents = [(text or "").encode() for text in texts]
    removed_by_doc = [set() for _ in texts]
    first_doc_by_window = {}
    paragraph_shingles = {}
    for doc_id, content in enumerate(contents):
        for i, window in enumerate(runs(content.lower().split(), 50)):
            if first_doc_by_window.setdefault(window, doc_id) < doc_id:
                removed_by_doc[doc_id].update(range(i, i + 50))
        lines = [line.split() for line in content.lower().split(b"\n")]
        for start, line in zip(accumulate(map(len, lines), initial=0), lines):
            if len(line) >= 50:
                paragraph_shingles[doc_id, start, start + len(line)] = set(
                    runs(line, 5)
                )
    pairs = combinations(paragraph_shingles.items(), 2)
    edges = [
        (a, b)
        for (a, left), (b, right) in pairs
        if (n := len(left & right)) / (len(left) + len(right) - n) >= 0.8
    ]
    for (doc_id, start, stop), (canonical_doc_id, *_) in reference_connected_components(
        paragraph_shingles, edges
    ).items():
        if doc_id > canonical_doc_id:
            removed_by_doc[doc_id].update(range(start, stop))
    return [
        [word for i, word in enumerate(text.split()) if i not in removed]
        for text, removed in zip(contents, removed_by_doc)
    ]


def make_texts_with_duplicates() -> list[str | None]:
    rng = random.Random(0)
    passage = generate_text(1, 53)
    paragraph = generate_text(2, 90)
    long_text = generate_text(3, 20_000)
    short_lines = "\n".join(generate_text(seed, 12) for seed in range(10, 16))
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        short_lines,
        "la " * 300,
        "la " * 70,
        f"{generate_text(4, 60)}\n{generate_text(4, 60)}",
    ]
    texts += [
        f"{generate_text(100 + n, 7 * n)} {passage} {generate_text(200 + n, 90 - 7 * n)}"
        for n in range(12)
    ]
    texts += [
        f"{generate_text(300 + n, 30)} {generate_text(5, 49)} {generate_text(400 + n, 30)}"
        for n in range(3)
    ]
    texts += [
        f"{generate_text(6, 5)}\n{short_lines.upper()}\n{generate_text(7, 5)}",
        long_text[50_003:51_000],
        long_text,
    ]
    for n in range(80):
        variant = replace_words(
            paragraph, *rng.sample(range(22, 70, 9), rng.randint(1, 4))
        )
        texts.append(
            f"{generate_text(500 + n, 8)}\n{variant}\n{generate_text(600 + n, 55)}"
        )
    return texts


@pytest.mark.parametrize(
    "settings", [PassageDedupConfig(), PassageDedupConfig(cell_size=4, anchor_words=5)]
)
def test_removals_match_brute_force(spark, settings):
    texts = make_texts_with_duplicates()
    cleaned = (
        remove_repeated_passages(documents(spark, enumerate(texts)), settings)
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (row.text or "").encode().split() for row in cleaned
    ] == brute_force_retained_words(texts)
    assert sum(row.removed_words > 0 for row in cleaned) > 80
    for row, text in zip(cleaned, texts):
        assert row.removed_words == len((text or "").encode().split()) - len(
            (row.text or "").encode().split()
        )
        for span in reversed(row.removed_spans):
            text = text[: span.start] + text[span.stop :]
        assert row.text == text


def test_removes_near_duplicate_paragraph_and_preserves_surrounding_lines(spark):
    paragraph = generate_text(0, 70)
    rows = [
        (1, f"Intro.\n{paragraph}"),
        (2, f"Before.\n{replace_words(paragraph, 35)}\nAfter."),
    ]
    rows.append((3, replace_words(paragraph, 9, 30, 50)))
    cleaned = collect_sorted_rows(
        remove_repeated_passages(documents(spark, rows)), "doc_id", "text"
    )
    assert cleaned == [rows[0], (2, "Before.\nAfter."), rows[2]]


def test_removes_consecutive_near_duplicate_lines_that_reach_passage_length(spark):
    # The lines and their edits are synthetic test data.
    heading = generate_text(0, 2)
    lines = [generate_text(seed, 24) for seed in (1, 2, 3)]
    unique_line = generate_text(4, 60)
    variant_1, variant_2, variant_3 = (replace_words(line, 23) for line in lines)
    texts = [
        "\n".join([heading, *lines, "End"]),
        f"Before.\n{variant_1}\n\n{variant_2}\n{variant_3}\nAfter.",
        f"{variant_3}\n{heading}\n{variant_1}",
        f"{variant_2}\nEnd\n{variant_1}\nNew.\n{heading}",
        f"{heading}\n{unique_line}\n{variant_1}\nBetween.\n{variant_3}\n{variant_2}",
    ]
    cleaned = collect_sorted_rows(
        remove_repeated_passages(documents(spark, enumerate(texts))), "doc_id", "text"
    )
    assert cleaned == list(enumerate([texts[0], "Before.\nAfter.", "", *texts[3:]]))


def test_handles_duplicate_rows_null_ids_skew_and_conflicting_columns(spark):
    text = generate_text(0, 60)
    unique_text = generate_text(1, 60)
    rows = [(None, text), (1, text), (1, text), (2, text), (2, unique_text)] + [
        (doc_id, text) for doc_id in range(3, 600)
    ]
    docs = with_conflicting_columns(documents(spark, rows), "removed_words")
    cleaned = remove_repeated_passages(docs)
    assert cleaned.columns == [*docs.columns, "removed_spans"]
    actual = collect_sorted_rows(cleaned, "doc_id", "text", "removed_words", "doc")
    assert [row[:3] for row in actual[:5]] == [
        (None, "", 60),
        (1, text, 0),
        (1, text, 0),
        (2, "", 60),
        (2, unique_text, 0),
    ]
    assert actual[5:] == [(doc_id, "", 60, "other") for doc_id in range(3, 600)]


@pytest.mark.parametrize("texts", [[], [None], ["", "short"]])
def test_input_without_passages_is_unchanged(spark, texts):
    rows = list(enumerate(texts))
    assert (
        collect_sorted_rows(
            remove_repeated_passages(documents(spark, rows)), "doc_id", "text"
        )
        == rows
    )


def test_lsh_bands_are_tuned_to_target_recall():
    bands, rows_per_band = tune_bands(0.8, 0.999, 128)
    assert bands * rows_per_band <= 128 and (
        1 - 0.8**rows_per_band
    ) ** bands <= 0.001 < (1 - 0.8**rows_per_band) ** (bands - 1)
    with pytest.raises(ValueError, match="recall"):
        tune_bands(0.1, 0.999, 8)
