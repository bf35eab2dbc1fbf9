"""Train word embeddings on the corpus and use them to embed letters.

Skip-gram training amounts to factorizing the word-context pointwise mutual information (PMI) matrix (Levy and
Goldberg, "Neural word embedding as implicit matrix factorization", 2014). Doing that directly takes only joins and
aggregations, and keeps the vocabulary distributed; Spark ML's Word2Vec copies all vectors to every task and back.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    expr,
    greatest,
    isnull,
    lit,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from textlens.functions.arrays import evaluate_once, nested_literal
from textlens.functions.sparse import to_list_array, get_parent_indices
from textlens.operators.factorization import truncated_svd_from_rows, matrix_lines
from textlens.operators.joins import KEYS, map_with_lookup
from textlens.operators.sequences import PADDING_ID
from textlens.operators.summation import KeyedSums, find_run_starts, slices
from textlens.session import checkpoint
from textlens.sources.schemas import LETTER_GROUP_KEY, KEY

# Raising context counts to this power keeps rare contexts from dominating.
CONTEXT_SMOOTHING = 0.75
# Maximum per-component jitter added to a word vector that would otherwise be a duplicate.
OWN_OFFSET = 0.01
SHARED_VECTOR_BYTES = 64 * 2**20
LETTER_BATCH_SIZE = 2048
# Pairs repeat, so they need fewer shuffle groups than the same number of distinct entries. Every task writes to every group.
PAIRS_PER_CELL = 8


def _scale_to_norm(vector: Column, target_norm: float) -> Column:
    norm = sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))
    return evaluate_once(
        greatest(norm, lit(1e-12)) / target_norm,
        lambda divisor: transform(vector, lambda x: x / divisor),
    )


def _cells(matrix_rows: DataFrame) -> DataFrame:
    return matrix_rows.selectExpr(
        "id AS row", "inline(arrays_zip(others, values)) AS (column, value)"
    )


def _compute_ppmi(counts: DataFrame) -> DataFrame:
    """Convert the co-occurrence counts in `values` to positive pointwise mutual information (PPMI).

    `counts` and the result have one sparse row per word. Each output row is L2-normalized.
    """
    marginals = checkpoint(
        _cells(counts)
        .groupBy("column")
        .agg(F.pow(F.sum("value"), CONTEXT_SMOOTHING).alias("chance"))
    )
    marginal_total = marginals.agg(F.sum("chance")).first()[0] or 1

    def compute_batch_ppmi(
        batch: pa.RecordBatch, lookup_indices: pa.Array, entries: pa.Array
    ) -> list:
        words, weights = (
            get_parent_indices(lookup_indices),
            batch["values"].flatten().to_numpy(),
        )
        contexts, marginal = (
            field.to_numpy()
            for field in entries.take(lookup_indices.flatten()).flatten()
        )
        values = np.log(
            weights / np.bincount(words, weights)[words] / marginal * marginal_total
        )
        words, contexts, values = (
            array[values > 0] for array in (words, contexts, values)
        )
        values = values / np.sqrt(np.bincount(words, values * values))[words]
        return [
            batch["id"],
            *(
                to_list_array(words, array, batch.num_rows)
                for array in (contexts, values)
            ),
        ]

    matrix_rows = counts.select("id", "others", "values")
    lookup = marginals.select("column", struct("column", "chance"))
    return checkpoint(
        map_with_lookup(
            matrix_rows.withColumnRenamed("others", KEYS),
            lookup,
            compute_batch_ppmi,
            matrix_rows.schema,
        )
    )


@dataclass(frozen=True)
class WordEmbedding:
    """Learns embeddings by truncated SVD of the PPMI matrix. Every word, however rare, is a separate context."""

    size: int = 100
    window: int = 5
    least_occurrences: int = 5
    iterations: int = 1
    seed: int = 0

    def _count_in_batches(
        self, learned: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[KeyedSums]:
        """Pre-aggregate co-occurrences within a task, so the ten pairs per word are never materialized as rows."""
        for batch in slices(batches, LETTER_BATCH_SIZE):
            rows = get_parent_indices(batch["word_ids"])
            ids = batch["word_ids"].flatten().to_numpy()
            unique_ids, codes = np.unique(ids, return_inverse=True)
            weight_bits = self.window.bit_length()
            code_bits = len(unique_ids).bit_length()
            word_keys = codes << code_bits + weight_bits
            context_keys = codes << weight_bits
            pairs = []
            for distance in range(1, self.window + 1):
                left = slice(None, -distance)
                right = slice(distance, None)
                same_row = rows[left] == rows[right]
                weighted = context_keys | self.window + 1 - distance
                pairs += [
                    (word_keys[left] | weighted[right])[same_row],
                    (word_keys[right] | weighted[left])[same_row],
                ]
            pairs = np.concatenate(pairs)
            pairs.sort()
            pairs = pairs[
                : np.searchsorted(
                    pairs,
                    np.count_nonzero(unique_ids <= learned) << code_bits + weight_bits,
                )
            ]
            run_starts = find_run_starts(pairs >> weight_bits)
            pair_keys = pairs[run_starts] >> weight_bits
            words = unique_ids[pair_keys >> code_bits]
            contexts = unique_ids[pair_keys & 2**code_bits - 1]
            weights = np.add.reduceat(pairs & 2**weight_bits - 1, run_starts)
            yield words.astype(np.int64) << 32 | contexts, weights.astype(np.float64)

    def _neighbour_lines(self, sequences: DataFrame, learned: int) -> DataFrame:
        max_pairs = (
            2 * self.window * (sequences.agg(F.sum(F.size("word_ids"))).first()[0] or 0)
        )
        count_pairs = partial(self._count_in_batches, learned)
        return matrix_lines(
            sequences.select("word_ids"),
            count_pairs,
            max_pairs // PAIRS_PER_CELL,
            band=2**32,
        )

    def neighbour_counts(self, sequences: DataFrame, learned: int) -> DataFrame:
        """Return the co-occurrence `weight` per word (`row`, up to id `learned`) and context (`column`); closer pairs weigh more."""
        return _cells(self._neighbour_lines(sequences, learned)).selectExpr(
            "row", "column", "bigint(value) AS weight"
        )

    def fit(self, sequences: DataFrame, word_index: DataFrame) -> DataFrame:
        """Return `word_id` and `embedding` for each sufficiently frequent word. Components have a mean square near 1.

        To keep vectors unique, a small deterministic jitter is added to any word whose PPMI row is empty or identical
        to that of a more frequent word. All other vectors are left unchanged.
        """
        words = word_index.where(col("occurrences") >= self.least_occurrences).select(
            "word_id"
        )
        ppmi = _compute_ppmi(self._neighbour_lines(sequences, words.count()))
        vectors = truncated_svd_from_rows(
            ppmi, self.size, self.iterations, self.seed
        ).withColumnRenamed("id", "word_id")
        fingerprints = (
            _cells(ppmi)
            .groupBy("row")
            .agg(expr("bit_xor(xxhash64(column, float(value))) AS profile"))
        )
        canonical_words = fingerprints.groupBy("profile").agg(
            F.min("row").alias("word_id")
        )
        joined = words.join(vectors.hint("merge"), "word_id", "left").join(
            canonical_words, "word_id", "left"
        )
        scaled = coalesce(
            _scale_to_norm(col("vector"), self.size**0.5),
            array_repeat(lit(0.0), self.size),
        )
        jitter_scale = when(isnull("profile"), OWN_OFFSET / 2**63).otherwise(0)
        jittered = transform(
            scaled, lambda x, dim: x + xxhash64("word_id", dim) * jitter_scale
        )
        return joined.select(
            "word_id", jittered.cast("array<float>").alias("embedding")
        )


def embedding_matrix(
    word_index: DataFrame, embeddings: DataFrame, size: int
) -> DataFrame:
    """Return one row per word id plus a padding row, filling missing embeddings with zeros."""
    padding = word_index.sparkSession.sql(
        f"SELECT {PADDING_ID} AS word_id, string(NULL) AS word"
    )
    joined = (
        word_index.select("word_id", "word")
        .union(padding)
        .join(embeddings, "word_id", "left")
    )
    embedding_expr = f"coalesce(embedding, array_repeat(0F, {size})) AS embedding"
    return joined.selectExpr(
        "word_id", "word", "embedding IS NOT NULL AS found", embedding_expr
    )


@dataclass(frozen=True)
class WordVectors:
    """Executor-side embedding lookup for a vocabulary of any size.

    Word ids are ordered by frequency. A size-capped head of the matrix, which covers nearly all tokens, is broadcast;
    the vectors of rarer words are joined to the few letters that use them. Words without a vector map to zeros.
    """

    head: Broadcast
    head_words: int
    learned_words: int
    size: int

    COLUMNS = ("word_ids", "rare_words")

    @classmethod
    def share(cls, embeddings: DataFrame, size: int) -> "WordVectors":
        num_embeddings = embeddings.count()
        head_words = min(num_embeddings, SHARED_VECTOR_BYTES // (4 * size))
        table = embeddings.where(col("word_id") <= head_words).toArrow()
        head = np.zeros((head_words + 1, size), np.float32)
        head[table["word_id"].to_numpy()] = (
            table["embedding"].combine_chunks().flatten().to_numpy().reshape(-1, size)
        )
        return cls(
            embeddings.sparkSession.sparkContext.broadcast(head),
            head_words,
            num_embeddings,
            size,
        )

    def with_rare_words(self, sequences: DataFrame, embeddings: DataFrame) -> DataFrame:
        """Add `rare_words`: the ids and vectors of each letter's words outside the broadcast head, sorted by id."""
        if self.learned_words == self.head_words:
            empty_array = nested_literal(
                [], "array<struct<word_id: int, embedding: array<float>>>"
            )
            return sequences.withColumn("rare_words", empty_array)
        rare_ids = f"array_distinct(filter(word_ids, id -> id > {self.head_words} AND id <= {self.learned_words}))"
        rare_embeddings = sequences.selectExpr(
            *KEY, f"explode({rare_ids}) AS word_id"
        ).join(embeddings, "word_id")
        rare_words = expr(
            "sort_array(collect_list(struct(word_id, embedding))) AS rare_words"
        )
        rare_words_by_letter = rare_embeddings.groupBy(LETTER_GROUP_KEY).agg(rare_words)
        return sequences.join(rare_words_by_letter, LETTER_GROUP_KEY, "left")

    def of_letters(self, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Yield the matrix of word vectors for each row. Runs on executors."""
        for ids, rare_words in zip(batch["word_ids"], batch["rare_words"]):
            ids = ids.values.to_numpy()
            vectors = self.head.value[np.where(ids <= self.head_words, ids, PADDING_ID)]
            is_rare = (ids > self.head_words) & (ids <= self.learned_words)
            if is_rare.any():
                rare_vectors = (
                    rare_words.values.field("embedding")
                    .flatten()
                    .to_numpy()
                    .reshape(-1, self.size)
                )
                vectors[is_rare] = rare_vectors[
                    np.searchsorted(rare_words.values.field("word_id"), ids[is_rare])
                ]
            yield vectors

    def mean(self) -> Column:
        """Return the mean of each letter's word vectors, or a zero vector for a letter with no words."""

        def mean_vector(letters: pa.Array) -> pa.Array:
            matrices = self.of_letters(pa.RecordBatch.from_struct_array(letters))
            means = [
                vectors.sum(axis=0, dtype=np.float64) / max(len(vectors), 1)
                for vectors in matrices
            ]
            return pa.array(means, pa.list_(pa.float64()))

        return arrow_udf(mean_vector, "array<double>")(struct(*self.COLUMNS))
