"""SentencePiece encoding and decoding. Encoding is a single Viterbi pass driven by an Aho-Corasick automaton."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    isnotnull,
    lit,
    make_valid_utf8,
    regexp_replace,
    when,
)

from textlens.llm.batches import (
    Spans,
    binary_array,
    flatten_bytes,
    list_array,
    map_text_batches,
    lengths_to_offsets,
    cache_per_worker,
)
from textlens.llm.pieces import PieceAutomaton, lattice_endpoints, read_vocabulary

# Longer spans are too rare to benefit from vectorization.
MAX_VECTORIZED_SPAN_BYTES = 256


def _viterbi_single_span(automaton: PieceAutomaton, span: bytes) -> list[int]:
    """Return a backpointer for each position in the span: the state of the last piece on the best path ending there."""
    arrays = (
        automaton.next,
        automaton.output,
        automaton.output_link,
        automaton.depth,
        automaton.piece,
    )
    transitions, output, output_link, depth, piece_ids = map(memoryview, arrays)
    log_probs = memoryview(automaton.log_probabilities)
    state, best_scores, backpointers = 0, [0.0], [0]
    for end, byte in enumerate(span, 1):
        state = transitions[state, byte]
        match_state = output[state]
        best_score = -np.inf
        best_state = 0
        while match_state:
            if (
                score := best_scores[end - depth[match_state]]
                + log_probs[piece_ids[match_state]]
            ) > best_score:
                best_score, best_state = score, match_state
            match_state = output_link[match_state]
        best_scores.append(best_score)
        backpointers.append(best_state)
    return backpointers


def _viterbi_segment(automaton: PieceAutomaton, spans: pa.Array) -> pa.ListArray:
    """Return the piece ids of each span's most probable segmentation, breaking ties by longest last piece."""
    data, offsets = flatten_bytes(spans)
    first_nodes, last_nodes = lattice_endpoints(offsets)
    best_scores = np.full(len(data) + len(spans), -np.inf)
    backpointers = np.zeros(len(data) + len(spans), np.intp)
    best_scores[first_nodes] = 0
    is_short = np.diff(offsets) <= MAX_VECTORIZED_SPAN_BYTES
    for starts, ends, match_states in automaton.matches(data, offsets, is_short):
        scores = (
            best_scores[starts]
            + automaton.log_probabilities[automaton.piece[match_states]]
        )
        improved = np.flatnonzero(scores > best_scores[ends])
        best_scores[ends[improved]], backpointers[ends[improved]] = (
            scores[improved],
            match_states[improved],
        )
    for i in np.flatnonzero(~is_short):
        backpointers[first_nodes[i] : last_nodes[i] + 1] = _viterbi_single_span(
            automaton, spans[i].as_py()
        )

    on_path = np.zeros(len(backpointers), bool)
    nodes = last_nodes
    while len(nodes):
        on_path[nodes] = True
        nodes = nodes - automaton.depth[backpointers[nodes]]
        nodes = nodes[backpointers[nodes] > 0]
    path = np.flatnonzero(on_path)
    return list_array(
        automaton.piece[backpointers[path]],
        np.append(np.searchsorted(path, first_nodes), len(path)),
    )


def _ids_to_bytes(pieces: pa.Array, ids: pa.ListArray) -> pa.Array:
    """Decode each list of piece ids to bytes."""
    data, offsets = flatten_bytes(pieces.take(ids.flatten()))
    return binary_array(
        data, offsets[lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())]
    )


def encode_pieces(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Encode each row as its most probable segmentation, returning `doc_id`, `piece_ids`, `n_pieces` and `round_trip`.

    As in SentencePiece, a space is prepended to the text and out-of-vocabulary characters use byte fallback.
    No normalization is applied, so decoding is lossless; `round_trip` records whether it reproduced the text.
    Empty text yields no pieces, and null text yields null ids and a null count. Texts are never truncated,
    duplicate rows are encoded independently, and `doc_id` is passed through. Does not trigger a shuffle.
    """
    vocabulary = read_vocabulary(model_path)
    get_automaton = cache_per_worker(docs.sparkSession, PieceAutomaton, *vocabulary)
    get_pieces = cache_per_worker(
        docs.sparkSession, pa.array, vocabulary.pieces, pa.large_binary()
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = Spans.cut(batch["text"], get_automaton().separable)
            ids = spans.concatenate(_viterbi_segment(get_automaton(), spans.distinct))
            round_trip_ok = pc.equal(
                _ids_to_bytes(get_pieces(), ids), batch["text"].cast(pa.large_binary())
            ).fill_null(True)
            ids = pa.ListArray.from_arrays(
                ids.offsets, ids.values, mask=batch["text"].is_null()
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "piece_ids": ids,
                    "n_pieces": ids.value_lengths(),
                    "round_trip": round_trip_ok,
                }
            )

    prefixed_text = when(col("text") != "", concat(lit(" "), "text")).otherwise(
        col("text")
    )
    texts = docs.select(col("doc_id").cast("bigint"), prefixed_text.alias("text"))
    return map_text_batches(
        texts,
        encode,
        "doc_id bigint, piece_ids array<int>, n_pieces int, round_trip boolean",
    )


def decode_pieces(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add a `text` column decoded from `piece_ids`. A null list yields null text.

    Control, null and out-of-vocabulary ids are skipped. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    get_pieces = cache_per_worker(
        encoded.sparkSession,
        pa.array,
        read_vocabulary(model_path).pieces,
        pa.large_binary(),
    )

    @arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(get_pieces()))),
            ids,
            None,
        )
        id_lists = list_array(
            valid_ids,
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy()),
        )
        return _ids_to_bytes(get_pieces(), id_lists).cast(pa.binary())

    text = regexp_replace(
        make_valid_utf8(decode("piece_ids").cast("string")), r"\A ", ""
    )
    return encoded.withColumn("text", when(isnotnull("piece_ids"), text))
