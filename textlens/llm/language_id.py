"""Language identification using unigram models over a fixed subword vocabulary, marginalized over all segmentations.

Each language assigns a probability to every subword piece. The likelihood of a text is the product of its piece
probabilities, summed over all segmentations. The forward algorithm computes that sum, and expectation-maximization
fits the probabilities. Pieces never cross word boundaries, so both work on distinct words and never shuffle full texts.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    get,
    isnotnull,
    lit,
    lower,
    regexp_replace,
    trim,
    when,
)

from textlens.functions.arrays import nested_literal
from textlens.llm.batches import (
    Spans,
    flatten_bytes,
    map_text_batches,
    cache_per_worker,
    make_text_udf,
)
from textlens.llm.pieces import (
    PieceAutomaton,
    Vocabulary,
    lattice_endpoints,
    read_vocabulary,
)
from textlens.llm.sampling import deterministic_uniform
from textlens.operators.bounded import collect_at_most
from textlens.session import checkpoint

UNDETERMINED = "und"
MAX_LANGUAGES = 500
# Longer words are split to bound the lattice depth.
MAX_WORD_BYTES = 256


@dataclass(frozen=True)
class LanguageModel:
    vocabulary: Vocabulary
    languages: list[str]
    log_priors: np.ndarray
    # One row per language and one column per piece.
    log_probabilities: np.ndarray


class Lattice:
    """All possible subword segmentations of each word in a batch."""

    def __init__(self, automaton: PieceAutomaton, words: pa.Array):
        data, offsets = flatten_bytes(words)
        self.first, self.last = lattice_endpoints(offsets)
        self.nodes = len(data) + len(words)
        self.edges = [
            (start, end, automaton.piece[match])
            for start, end, match in automaton.matches(data, offsets)
        ]

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        log_alpha = np.full(self.nodes, -np.inf)
        log_alpha[self.first] = 0
        for start, end, piece in self.edges:
            log_alpha[end] = np.logaddexp(
                log_alpha[end], log_alpha[start] + log_probs[piece]
            )
        return log_alpha

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        return self._forward(log_probs)[self.last]

    def expected_uses(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts with the forward-backward algorithm, weighting words by `word_counts`."""
        log_alpha = self._forward(log_probs)
        log_beta = np.full(self.nodes, -np.inf)
        log_beta[self.last] = np.log(word_counts) - log_alpha[self.last]
        expected_counts = np.zeros(len(log_probs))
        for start, end, piece in reversed(self.edges):
            suffix_score = log_probs[piece] + log_beta[end]
            log_beta[start] = np.logaddexp(log_beta[start], suffix_score)
            np.add.at(expected_counts, piece, np.exp(log_alpha[start] + suffix_score))
        return expected_counts


def _extract_words(text: Column) -> Column:
    """Return the lowercased words, each prefixed with a space. Digits and punctuation are dropped as weak signals."""
    return concat(lit(" "), trim(regexp_replace(lower(text), r"[^\p{L}\p{M}]+", " ")))


def _count_words(
    texts_df: DataFrame, get_automaton: Callable[[], PieceAutomaton]
) -> DataFrame:
    def count_batch_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = Spans.cut(batch["text"], get_automaton().separable, MAX_WORD_BYTES)
            packed_keys = (
                spans.codes.astype(np.int64) * MAX_LANGUAGES
                + batch["language"].to_numpy()[spans.text_numbers()]
            )
            packed_keys, counts = np.unique(packed_keys, return_counts=True)
            word_ids, language_ids = np.divmod(packed_keys, MAX_LANGUAGES)
            yield pa.record_batch(
                {
                    "language": language_ids,
                    "word": spans.distinct.take(word_ids).cast("binary"),
                    "n": counts,
                }
            )

    partial_counts_df = map_text_batches(
        texts_df, count_batch_words, "language bigint, word binary, n bigint"
    )
    return partial_counts_df.groupBy("word", "language").agg(F.sum("n").alias("n"))


def _compute_expected_counts(
    words_df: DataFrame,
    get_automaton: Callable[[], PieceAutomaton],
    log_probs: np.ndarray,
) -> np.ndarray:
    """Run the E-step. The data collected to the driver is bounded by the model size."""
    broadcast_log_probs = words_df.sparkSession.sparkContext.broadcast(log_probs)

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expected_counts = np.zeros(broadcast_log_probs.value.shape)
        for batch in batches:
            language_ids = batch["language"].to_numpy()
            for language_id in np.unique(language_ids):
                language_batch = batch.filter(language_ids == language_id)
                lattice = Lattice(get_automaton(), language_batch["word"])
                expected_counts[language_id] += lattice.expected_uses(
                    broadcast_log_probs.value[language_id],
                    language_batch["n"].to_numpy(),
                )
        nonzero_indices = np.flatnonzero(expected_counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "uses": expected_counts.ravel()[nonzero_indices]}
        )

    totals = (
        words_df.mapInArrow(run_e_step, "cell bigint, uses double")
        .groupBy("cell")
        .agg(F.sum("uses"))
        .toArrow()
    )
    return np.bincount(
        totals[0].to_numpy(), totals[1].to_numpy(), log_probs.size
    ).reshape(log_probs.shape)


def fit_language_model(
    train_df: DataFrame,
    model_path: str | None = None,
    examples_per_language: int = 20_000,
    iterations: int = 3,
    smoothing: float = 0.01,
) -> LanguageModel:
    """Fit piece probabilities on the rows of `train_df` (`doc_id`, `text`, `lang`) with a non-null language.

    Languages with more than `examples_per_language` rows are downsampled to about that many by hashing `doc_id`.
    `smoothing` is the fraction of each language's probability mass that is spread uniformly over the vocabulary.
    """
    vocabulary = read_vocabulary(model_path)
    labelled_df = train_df.where(isnotnull("lang"))
    language_counts = dict(
        sorted(
            collect_at_most(
                labelled_df.groupBy("lang").count(), MAX_LANGUAGES, "languages"
            )
        )
    )
    row_counts = np.array(list(language_counts.values()), float)
    log_probs = np.full(
        (len(language_counts), len(vocabulary.pieces)), -np.log(len(vocabulary.pieces))
    )

    get_automaton = cache_per_worker(train_df.sparkSession, PieceAutomaton, *vocabulary)
    language_id = (
        array_position(
            nested_literal(list(language_counts), "array<string>"), col("lang")
        )
        - 1
    )
    sample_rate = get(
        nested_literal((examples_per_language / row_counts).tolist(), "array<double>"),
        language_id.cast("int"),
    )
    sample_df = labelled_df.where(deterministic_uniform("doc_id") < sample_rate)
    texts_df = sample_df.select(
        language_id.alias("language"), _extract_words(col("text")).alias("text")
    )
    words_df = checkpoint(_count_words(texts_df, get_automaton))
    for _ in range(iterations):
        expected_counts = _compute_expected_counts(words_df, get_automaton, log_probs)
        probs = expected_counts / expected_counts.sum(axis=1, keepdims=True).clip(1)
        log_probs = np.log((1 - smoothing) * probs + smoothing / len(vocabulary.pieces))
    return LanguageModel(
        vocabulary,
        list(language_counts),
        np.log(row_counts / row_counts.sum()),
        log_probs,
    )


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the most probable language of the whole `text`, and its posterior probability as `score`.

    The result is `und` with score 0 if the text is null or has no letters, or if the model has no languages.
    Ties go to the language that sorts first. Predictions depend only on the text, so duplicates get the same result.
    """
    if not model.languages:
        return docs_df.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
    get_automaton = cache_per_worker(
        docs_df.sparkSession, PieceAutomaton, *model.vocabulary
    )
    broadcast_log_probs = docs_df.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )
    log_priors = model.log_priors

    def predict_language(texts: pa.Array) -> pa.Array:
        spans = Spans.cut(texts, get_automaton().separable, MAX_WORD_BYTES)
        lattice = Lattice(get_automaton(), spans.distinct)
        text_indices = spans.text_numbers()
        log_likelihoods = [
            np.bincount(
                text_indices,
                lattice.log_likelihoods(log_probs)[spans.codes],
                len(texts),
            )
            for log_probs in broadcast_log_probs.value
        ]
        log_joint = np.column_stack(log_likelihoods) + log_priors
        score = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(axis=1)
        return pa.StructArray.from_arrays(
            [log_joint.argmax(axis=1).astype(np.int32), score], ["language", "score"]
        )

    prediction = make_text_udf(
        docs_df.sparkSession, predict_language, "language int, score double"
    )(_extract_words(col("text")))
    has_letter = col("text").rlike(r"\p{L}")
    predicted_language = nested_literal(model.languages, "array<string>")[
        prediction["language"]
    ]
    return docs_df.withColumns(
        {
            "lang_pred": when(has_letter, predicted_language).otherwise(UNDETERMINED),
            "score": when(has_letter, prediction["score"]).otherwise(0.0),
        }
    )
