import random

import pytest
import sentencepiece

from tests.helpers import get_query_plan, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from textlens.llm.batches import resolve_tokenizer_path
from textlens.llm.piece_encoding import decode_pieces, encode_pieces
from textlens.llm.pieces import DEFAULT_MODEL, read_vocabulary

TEXTS = [
    *EDGE_CASE_TEXTS,
    "  Leading and   inner spaces;\r\nunbelievable nationalities. ",
    "international" * 40,
    *(generate_text(1, 60, lang) for lang in ("aa", "bb", "cc")),
    *(
        "".join(random.Random(seed).choices("abe th.,\né▁梦𝒳  ", k=80))
        for seed in range(30)
    ),
]


def best_segmentation_score(text: str, scores: dict[bytes, float]) -> float:
    """Compute the Viterbi segmentation score by dynamic programming over substrings of the full text."""
    content, best_scores = f" {text}".encode(), [0.0]
    for end in range(1, len(content) + 1):
        starts = [
            start
            for start in range(max(0, end - 48), end)
            if content[start:end] in scores
        ]
        best_scores.append(
            max(best_scores[start] + scores[content[start:end]] for start in starts)
        )
    return best_scores[-1]


def test_segmentations_are_optimal_and_decodable_by_sentencepiece(spark):
    pieces, log_probs = read_vocabulary()
    scores = dict(sorted(zip(pieces, log_probs)))
    reference_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=resolve_tokenizer_path(DEFAULT_MODEL)
    )
    for row in encode_pieces(documents(spark, enumerate(TEXTS))).collect():
        text = TEXTS[row.doc_id]
        assert row.round_trip
        if not text:
            assert (row.piece_ids, row.n_pieces) == (
                (None, None) if text is None else ([], 0)
            )
            continue
        assert log_probs[row.piece_ids].sum() == pytest.approx(
            best_segmentation_score(text, scores), abs=1e-9
        )
        assert reference_tokenizer.decode(
            row.piece_ids
        ) == text and row.n_pieces == len(row.piece_ids)


def test_encode_decode_round_trip(spark):
    rows = [
        *enumerate(TEXTS),
        (None, "no id"),
        (3, "one"),
        (99, "a" * 300_000),
        (100, generate_text(2, 400_000)),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "piece_ids", "round_trip")
    encoded = encode_pieces(docs)
    assert "Exchange" not in get_query_plan(encoded)
    assert collect_sorted_rows(
        decode_pieces(encoded), "doc_id", "text"
    ) == collect_sorted_rows(docs, "doc_id", "text")


def test_decoding_handles_invalid_and_special_ids(spark):
    pieces = read_vocabulary().pieces
    ids = [1, pieces.index(b" the"), None, -4, 10**6, pieces.index(b"\xff"), 2]
    assert (
        decode_pieces(spark.createDataFrame([(ids,)], "piece_ids array<int>"))
        .first()
        .text
        == "the�"
    )


def test_handles_empty_input(spark):
    assert decode_pieces(encode_pieces(documents(spark, []))).collect() == []
