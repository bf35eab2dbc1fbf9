"""SentencePiece vocabulary loading and an Aho-Corasick automaton for matching pieces in UTF-8 text."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import sentencepiece

from textlens.llm.batches import resolve_tokenizer_path

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"
# Byte fallback pieces score this much below the rarest piece, so they are only used for out-of-vocabulary characters.
BYTE_PENALTY = 10.0


class Vocabulary(NamedTuple):
    # Piece bytes indexed by id; empty for control ids.
    pieces: list[bytes]
    log_probabilities: np.ndarray


def read_vocabulary(model_path: str | None = None) -> Vocabulary:
    """Load the vocabulary of a SentencePiece model, which must have byte fallback.

    Unigram models provide log probabilities. BPE models only have integer merge ranks and list their pieces in rank
    order, so their probabilities are derived from Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(
        model_file=model_path or resolve_tokenizer_path(DEFAULT_MODEL)
    )
    ids = range(model.get_piece_size())
    is_byte = np.array([model.is_byte(piece_id) for piece_id in ids])
    if is_byte.sum() != 256:
        raise ValueError("the SentencePiece model must have byte fallback")

    def get_piece_bytes(piece_id: int) -> bytes:
        if (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_unused(piece_id)
        ):
            return b""
        piece = model.id_to_piece(piece_id)
        return (
            bytes([int(piece.strip("<>"), 16)])
            if is_byte[piece_id]
            else piece.replace(SPACE_MARK, " ").encode()
        )

    scores = np.array([model.get_score(piece_id) for piece_id in ids])
    if np.array_equal(scores, scores.round()):
        zipf_weights = 1 / np.cumsum(~is_byte).clip(1)
        scores = np.log(zipf_weights / zipf_weights[~is_byte].sum())
    scores[is_byte] = scores.min() - BYTE_PENALTY
    return Vocabulary([get_piece_bytes(piece_id) for piece_id in ids], scores)


def lattice_endpoints(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each span's first and last lattice node. An n-byte span has n + 1 nodes; numbering continues across spans."""
    span_indices = np.arange(len(offsets) - 1)
    return offsets[:-1] + span_indices, offsets[1:] + span_indices


class PieceAutomaton:
    """Aho-Corasick automaton with one state per piece prefix (0 is the root). Failure links are compiled into `next`."""

    def __init__(self, pieces: list[bytes], log_probabilities: np.ndarray):
        piece_to_id = {
            pieces[piece_id]: piece_id
            for piece_id in np.argsort(log_probabilities, kind="stable")
            if pieces[piece_id]
        }
        prefixes = sorted(
            {piece[:size] for piece in piece_to_id for size in range(len(piece) + 1)}
        )
        prefix_to_state = {prefix: state for state, prefix in enumerate(prefixes)}
        parent = np.array([prefix_to_state[prefix[:-1]] for prefix in prefixes])
        last_byte = np.array([prefix[-1] if prefix else 0 for prefix in prefixes])

        self.log_probabilities = log_probabilities
        self.depth = np.array([len(prefix) for prefix in prefixes])
        self.piece = np.array(
            [piece_to_id.get(prefix, -1) for prefix in prefixes], np.int32
        )
        self.next = np.zeros((len(prefixes), 256), np.min_scalar_type(len(prefixes)))
        # The state of the longest piece that is a suffix (`output`) or proper suffix (`output_link`) of each prefix.
        self.output = np.zeros(len(prefixes), np.intp)
        self.output_link = np.zeros(len(prefixes), np.intp)
        for depth in range(1, self.depth.max() + 1):
            level = np.flatnonzero(self.depth == depth)
            failure_links = self.next[parent[level], last_byte[level]]
            self.next[parent[level], last_byte[level]] = level
            self.next[level] = self.next[failure_links]
            self.output_link[level] = self.output[failure_links]
            self.output[level] = np.where(
                self.piece[level] >= 0, level, self.output_link[level]
            )

        # If two bytes are never adjacent within a piece, every segmentation splits between them.
        self.separable = np.ones((256, 256), bool)
        is_multibyte = self.depth > 1
        self.separable[last_byte[parent[is_multibyte]], last_byte[is_multibyte]] = False

    def matches(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        selection: np.ndarray | slice = slice(None),
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Scan the selected spans in one vectorized pass, yielding the start nodes, end nodes and states of matches.

        Each yield contains at most one match per span, and matches are ordered by end position.
        """
        positions = offsets[:-1][selection]
        stops = offsets[1:][selection]
        nodes = lattice_endpoints(offsets)[0][selection]
        states = np.zeros(len(positions), np.intp)
        while len(positions):
            states = self.next[states, data[positions]]
            positions = positions + 1
            nodes = nodes + 1
            ends, match_states = nodes, self.output[states]
            while len(match_states):
                yield ends - self.depth[match_states], ends, match_states
                match_states = self.output_link[match_states]
                remaining = np.flatnonzero(match_states)
                ends = ends[remaining]
                match_states = match_states[remaining]
            active = np.flatnonzero(positions < stops)
            positions = positions[active]
            stops = stops[active]
            nodes = nodes[active]
            states = states[active]
