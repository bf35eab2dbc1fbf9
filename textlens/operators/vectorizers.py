"""Count, TF-IDF and scaled count vectorizers for normalized text.

Vectors are stored as two array columns, `indices` and `values`, alongside the letter's key. A bounded vocabulary is
shipped with the tasks, so vectorizing needs no shuffle. The unbounded count vocabulary stays a DataFrame and is joined.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.param import Param, Params
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    avg,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    expr,
    inline_outer,
    lit,
    regexp_extract_all,
    sort_array,
    stddev_pop,
    struct,
    substring,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from textlens.functions.arrays import evaluate_once, nested_literal, find_equal_runs
from textlens.functions.sparse import (
    SPARSE_VECTOR_TYPE,
    build_count_vectors,
    get_parent_indices,
    tally_terms,
    vectorize_texts,
)
from textlens.functions.terms import (
    TERM_COUNTS_SCHEMA,
    TERM_STATS_SCHEMA,
    Ngrams,
    extract_ascii_words,
)
from textlens.functions.text import line_break_count
from textlens.functions.tokens import ngrams
from textlens.operators.joins import KEYS, LookupTable, map_with_lookup
from textlens.operators.normalization import NORMALIZED
from textlens.operators.ranking import (
    collect_first,
    add_row_index,
    aggregate_and_index_strings,
)
from textlens.operators.stage import SavableStage
from textlens.operators.summation import blocks, sum_over_partitions
from textlens.session import checkpoint, run_concurrently
from textlens.sources.schemas import LETTER_GROUP_KEY, KEY, order_id_columns_first
from textlens.sources.store import quoted

EXPLODE_CELLS_EXPR = "inline(arrays_zip(indices, values)) AS (term_index, value)"
# Number of hash buckets used in the first pass of word n-gram counting.
TERM_BUCKETS = 2**19
BUCKETS_PER_WANTED_TERM = 3
# Token patterns that have a regex-free fast path, mapped to their minimum token length.
PLAIN_PATTERNS = {r"\w+": 1, r"\w{2,}": 2}


@dataclass(frozen=True)
class Analyzer:
    """Extracts word or character n-grams of the given `sizes` from a text or its first `opening` characters."""

    sizes: tuple[int, ...] = (1,)
    characters: bool = False
    # A Java regular expression for one word. It must not match spaces.
    pattern: str = r"\w+"
    stop_words: tuple[str, ...] = ()
    opening: int | None = None
    # Number of most frequent terms to keep in the vocabulary. Overrides the vector set's default.
    max_terms: int | None = None

    def _text(self) -> Column:
        return (
            substring(NORMALIZED, 1, self.opening) if self.opening else col(NORMALIZED)
        )

    def symbols(self) -> Column:
        """Return the n-gram input: the array of words in `text_normalized`, or the text itself in character mode."""
        if self.characters:
            return self._text()
        words = regexp_extract_all(self._text(), lit(self.pattern), 0)
        return (
            F.filter(words, lambda word: ~word.isin(list(self.stop_words)))
            if self.stop_words
            else words
        )

    def source(self) -> Column:
        """Return the input column for `split`. A string transfers to a task much faster than an array of words."""
        return self._text() if self.pattern in PLAIN_PATTERNS else self.symbols()

    def split(self, sources: pa.Array) -> pa.Array:
        """Tokenize each `source` value into its `symbols`. Runs inside a task."""
        if self.characters or self.pattern not in PLAIN_PATTERNS:
            return sources
        return extract_ascii_words(
            sources, PLAIN_PATTERNS[self.pattern], self.stop_words
        )

    @property
    def _growth(self) -> int:
        return 64 if self.characters else 3

    def runs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Ngrams]:
        """Yield the n-grams for each block of `source` values. Runs inside a task."""
        return (
            Ngrams(self.split(block.column(0)))
            for block in blocks(batches, growth=self._growth)
        )

    def tally_terms(
        self, texts: DataFrame, bucket_mask: np.ndarray | None = None
    ) -> DataFrame:
        """Compute TERM_STATS_SCHEMA rows for all terms, or those in selected hash buckets, pre-aggregating per block."""

        def compute_block_stats(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                stats
                for block_ngrams in self.runs(batches)
                for stats in block_ngrams.tallies(self.sizes, bucket_mask)
            )

        partial_stats = texts.select(self.source().alias("source")).mapInArrow(
            compute_block_stats, TERM_STATS_SCHEMA
        )
        return partial_stats.groupBy("term").agg(
            *(F.sum(name).alias(name) for name in partial_stats.columns[1:])
        )

    def _block_counts(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return (
            counts
            for block_ngrams in self.runs(batches)
            for counts in block_ngrams.counts(self.sizes)
        )

    def count_terms(self, texts: DataFrame) -> DataFrame:
        """Count the `occurrences` of each `term`."""
        partial_counts = texts.select(self.source().alias("source")).mapInArrow(
            self._block_counts, TERM_COUNTS_SCHEMA
        )
        return partial_counts.groupBy("term").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def number_terms(self, texts: DataFrame) -> DataFrame:
        """Count the `occurrences` of each `term` and assign a `term_index` in code point order."""
        sources = texts.select(self.source().alias("source"))
        return aggregate_and_index_strings(
            sources, self._block_counts, f"{TERM_COUNTS_SCHEMA}, term_index bigint"
        )

    def look_up(
        self, texts: DataFrame, lookup_df: DataFrame, finalize_fn: Callable, added: str
    ) -> DataFrame:
        """Apply `map_with_lookup` to each text's terms, replacing the text with the columns in the DDL string `added`."""
        keyed_df = texts.withColumn(KEYS, self.source()).drop(NORMALIZED)
        schema = StructType(
            [*texts.drop(NORMALIZED).schema, *StructType.fromDDL(added)]
        )

        def extract_terms(sources: pa.Array) -> tuple[pa.Array, pa.Array]:
            return Ngrams(self.split(sources)).listed(self.sizes)

        return map_with_lookup(
            keyed_df, lookup_df, finalize_fn, schema, extract_terms, self._growth
        )

    def with_terms(self, texts: DataFrame) -> DataFrame:
        """Replace each text with an array of all its terms, for use as lookup keys."""

        def build_terms(symbols: Column) -> Column:
            return concat(
                *(
                    ngrams(symbols, size, "" if self.characters else " ")
                    for size in self.sizes
                )
            )

        symbols = (
            array_remove(F.split(self.symbols(), ""), "")
            if self.characters
            else self.symbols()
        )
        return texts.withColumn(KEYS, evaluate_once(symbols, build_terms)).drop(
            NORMALIZED
        )

    def count_in_each(self, texts: DataFrame) -> DataFrame:
        """Explode each text into its distinct terms and their `occurrences`, counted per row, or one null term if none."""

        def run_length_encode(sorted_terms: Column) -> Column:
            return transform(
                find_equal_runs(sorted_terms),
                lambda run: struct(sorted_terms[run["start"]], run["length"]),
            )

        term_counts = inline_outer(
            evaluate_once(sort_array(KEYS), run_length_encode)
        ).alias("term", "occurrences")
        return self.with_terms(texts).select(
            *texts.drop(NORMALIZED).columns, term_counts
        )


@dataclass(frozen=True)
class VectorizerSetting:
    """Configuration for a user-defined vectorizer: TF-IDF weights or raw counts of the analyzer's terms."""

    name: str
    analyzer: Analyzer
    weighted: bool = True

    @property
    def vector_set(self) -> str:
        """The vector set's name in the store, prefixed to avoid collisions with built-in sets."""
        return f"own-{quote(self.name, safe='')}"


@dataclass(frozen=True)
class VectorSet:
    """One vector of `width` features per letter, including all-zero vectors."""

    rows: DataFrame
    width: int
    # Feature index at which the unbounded vocabulary (one that grows with the corpus) starts, if any.
    unlimited_from: int | None = None

    def split(self, name: str) -> DataFrame:
        return self.rows.where(col("split") == name)

    def followed_by(self, other: "VectorSet") -> "VectorSet":
        """Inner-join the two sets by letter and append the features of `other` to this set's.

        This set should be the narrower one: it is the build side of a hash join, so `other` avoids a sort and spill.
        """
        other_df = other.rows.select(*KEY, struct("indices", "values").alias("more"))
        indices = concat(
            "indices", transform("more.indices", lambda index: index + self.width)
        )
        joined_df = self.rows.hint("shuffle_hash").join(other_df, LETTER_GROUP_KEY)
        joined_df = joined_df.withColumns(
            {"indices": indices, "values": concat("values", "more.values")}
        ).drop("more")
        unlimited_from = self.unlimited_from
        if unlimited_from is None and other.unlimited_from is not None:
            unlimited_from = self.width + other.unlimited_from
        return VectorSet(joined_df, self.width + other.width, unlimited_from)

    def labelled_by(self, letters: DataFrame) -> "VectorSet":
        """Return the vectors for `letters`, labelled with the categories in that DataFrame.

        Keys and categories are compared first, which avoids shuffling the vectors in the common case that they match.
        """
        labels = letters.select(*LETTER_GROUP_KEY, "category")
        if (
            "category" in self.rows.columns
            and self.rows.join(labels, labels.columns, "left_anti").count() == 0
        ):
            return self
        return replace(
            self,
            rows=checkpoint(self.rows.drop("category").join(labels, LETTER_GROUP_KEY)),
        )


class TermWeights(SavableStage):
    """A fitted vectorizer that adds a vector of vocabulary term counts, each scaled by the term's factor."""

    analyzer = Param(
        Params._dummy(), "analyzer", "fields of the Analyzer that finds the terms"
    )
    factors = Param(Params._dummy(), "factors", "the vocabulary, as a factor per term")
    unitLength = Param(
        Params._dummy(), "unitLength", "whether vectors are scaled to length 1"
    )
    lineBreaks = Param(
        Params._dummy(),
        "lineBreaks",
        "mean and scale of a last column that counts line feeds, if any",
    )

    @property
    def terms(self) -> list[str]:
        """The vocabulary in feature index order."""
        return sorted(self.getOrDefault(self.factors))

    @property
    def width(self) -> int:
        return len(self.terms) + self.isSet(self.lineBreaks)

    @property
    def _column_factors(self) -> list[float]:
        return [
            float(factor)
            for _, factor in sorted(self.getOrDefault(self.factors).items())
        ]

    def _symbols_and_terms(self) -> tuple[Column, Callable, pa.Array]:
        analyzer = Analyzer(**self.getOrDefault(self.analyzer))
        terms = pa.array(self.terms, pa.string())
        return (
            analyzer.source(),
            analyzer.split,
            terms if analyzer.characters else pc.split_pattern(terms, " "),
        )

    def tally(self, texts: DataFrame) -> DataFrame:
        """Replace each text with its unit-length vector in storage format: `indices`, `counts` and `norm`.

        A count takes a few bits on disk, whereas a weight takes eight incompressible bytes.
        """
        counts_df = texts.withColumn(
            "tally", tally_terms(*self._symbols_and_terms(), self._column_factors)
        )
        return counts_df.select("*", "tally.*").drop("tally", NORMALIZED)

    def weigh(self, counts_df: DataFrame) -> DataFrame:
        """Convert the output of `tally` into exactly the vectors that `transform` produces."""
        factors = nested_literal(self._column_factors, "array<double>")
        values = zip_with(
            "indices",
            "counts",
            lambda index, count: count * factors[index] / col("norm"),
        )
        return counts_df.withColumn("values", values).drop("counts", "norm")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        vector = vectorize_texts(
            *self._symbols_and_terms(),
            self._column_factors,
            self.getOrDefault(self.unitLength),
        )
        vectors = (
            dataset.withColumn("vector", vector).select("*", "vector.*").drop("vector")
        )
        return (
            self._append_line_breaks(vectors)
            if self.isSet(self.lineBreaks)
            else vectors
        )

    def _append_line_breaks(self, vectors: DataFrame) -> DataFrame:
        mean, scale = self.getOrDefault(self.lineBreaks)
        value = (line_break_count(col(NORMALIZED)) - mean) / scale
        last_feature = {"indices": lit(self.width - 1).cast("bigint"), "values": value}
        return vectors.withColumns(
            {
                name: when(value == 0, col(name)).otherwise(array_append(name, element))
                for name, element in last_feature.items()
            }
        )

    def named_cells(
        self, vectors: DataFrame, key: list[str], value_col: str
    ) -> DataFrame:
        """Explode vectors into long format, with one row for each term present in a vector."""
        cells = vectors.selectExpr(*key, EXPLODE_CELLS_EXPR).where(
            col("term_index") < len(self.terms)
        )
        index = col("term_index").cast("int")
        term = nested_literal(self.terms, "array<string>")[index]
        return cells.select(
            *key,
            term.alias("term"),
            index.alias("term_index"),
            col("value").alias(value_col),
        )


def _find_top_terms(texts: DataFrame, analyzer: Analyzer, size: int) -> list[dict]:
    """Return statistics for the exact top `size` terms by `occurrences`, breaking ties by ascending code point.

    Most word n-grams are rare, and shuffling all of them takes several times the size of the input text. A hash
    bucket's total is an upper bound on the count of any term in it, so only terms in the largest buckets are counted
    individually. Any pruned buckets that could contain a term as frequent as the last result are then counted too.
    """
    order = [desc("occurrences"), "term"]
    num_candidate_buckets = BUCKETS_PER_WANTED_TERM * size
    if (
        analyzer.characters
        or max(analyzer.sizes) == 1
        or not 0 < num_candidate_buckets < TERM_BUCKETS
    ):
        return collect_first(analyzer.tally_terms(texts), order, size)

    def count_by_bucket(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        bucket_arrays = (
            block_ngrams.buckets(n, TERM_BUCKETS)
            for block_ngrams in analyzer.runs(batches)
            for n in analyzer.sizes
        )
        return sum(
            (np.bincount(buckets, minlength=TERM_BUCKETS) for buckets in bucket_arrays),
            np.zeros(TERM_BUCKETS),
        )

    bucket_totals = sum_over_partitions(
        texts.select(analyzer.source().alias("source")), count_by_bucket, TERM_BUCKETS
    )

    def collect_top_terms(min_bucket_total: int) -> list[dict]:
        return collect_first(
            analyzer.tally_terms(texts, bucket_totals >= min_bucket_total), order, size
        )

    initial_threshold = max(np.sort(bucket_totals)[-num_candidate_buckets], 1)
    top_terms = collect_top_terms(initial_threshold)
    required_threshold = (
        min(entry["occurrences"] for entry in top_terms)
        if len(top_terms) == size
        else 1
    )
    return (
        top_terms
        if required_threshold >= initial_threshold
        else collect_top_terms(required_threshold)
    )


def fit_tfidf(texts: DataFrame, analyzer: Analyzer, size: int) -> TermWeights:
    """Fit a unit-length TF-IDF vectorizer using the smoothed IDF ln((1 + N) / (1 + df)) + 1."""
    term_stats, num_docs = run_concurrently(
        texts.sparkSession,
        [partial(_find_top_terms, texts, analyzer, size), texts.count],
    )
    idf = {
        stats["term"]: math.log((1 + num_docs) / (1 + stats["letters"])) + 1
        for stats in term_stats
    }
    return TermWeights(analyzer=asdict(analyzer), factors=idf, unitLength=True)


def fit_scaled_counts(texts: DataFrame, analyzer: Analyzer, size: int) -> TermWeights:
    """Fit a vectorizer that divides term counts by their population stddev (1 if zero) and appends a line break feature."""
    line_breaks = line_break_count(col(NORMALIZED))
    corpus_stats = texts.agg(F.count("*"), avg(line_breaks), stddev_pop(line_breaks))
    jobs = [partial(_find_top_terms, texts, analyzer, size), corpus_stats.first]
    term_stats, (num_docs, mean, stddev) = run_concurrently(texts.sparkSession, jobs)
    factors = {
        t["term"]: num_docs
        / (math.sqrt(num_docs * t["squares"] - t["occurrences"] ** 2) or num_docs)
        for t in term_stats
    }
    line_break_stats = [mean or 0, stddev or 1]
    return TermWeights(
        analyzer=asdict(analyzer),
        factors=factors,
        unitLength=False,
        lineBreaks=line_break_stats,
    )


def build_vocabulary(texts: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Return all terms, or the `max_terms` most frequent, with `occurrences` and a `term_index` in code point order."""
    if analyzer.max_terms is None:
        return analyzer.number_terms(texts)
    ranked_df = add_row_index(
        analyzer.count_terms(texts), [desc("occurrences"), "term"], "place"
    )
    return add_row_index(
        ranked_df.where(col("place") < analyzer.max_terms).drop("place"),
        ["term"],
        "term_index",
    )


def count_cells(
    texts: DataFrame, analyzer: Analyzer, vocabulary: DataFrame
) -> DataFrame:
    """Explode each text into one row per in-vocabulary `term`, with its `term_index` and `occurrences`."""

    def build_cells(
        block: pa.RecordBatch, key_indices: pa.Array, entries: pa.Array
    ) -> list:
        entry_indices = pa.array(
            np.arange(len(entries)),
            mask=entries.is_null().to_numpy(zero_copy_only=False),
        )
        indices, counts = build_count_vectors(key_indices, entry_indices).flatten()
        return [
            *block.take(get_parent_indices(indices)).columns,
            *entries.take(indices.flatten()).flatten(),
            counts.flatten(),
        ]

    lookup_df = vocabulary.select("term", struct("term", "term_index"))
    return analyzer.look_up(
        texts, lookup_df, build_cells, "term string, term_index bigint, occurrences int"
    )


def count_vectors(
    texts: DataFrame, analyzer: Analyzer, vocabulary: DataFrame
) -> DataFrame:
    """Replace each row's text with its count vector."""

    def build_vectors(
        block: pa.RecordBatch, key_indices: pa.Array, term_indices: pa.Array
    ) -> list:
        return [
            *block.columns,
            *build_count_vectors(key_indices, term_indices).flatten(),
        ]

    return analyzer.look_up(
        texts,
        vocabulary.select("term", "term_index"),
        build_vectors,
        SPARSE_VECTOR_TYPE,
    )


def one_hot_encode(letters: DataFrame, features: list[str]) -> VectorSet:
    """Replace `features` with a one-hot encoding over the values seen in the train split.

    Features can have any type and cardinality. Their values are sorted as strings, with nulls first.
    `unknown_values` counts the features of each letter whose value was not seen in training.
    """
    if not features:
        raise ValueError("at least one flag or feature is needed")
    value_strings = [
        concat(lit("="), col(quoted(feature)).cast("string")) for feature in features
    ]
    terms = array(
        *(
            concat_ws("", lit(f"{i:06d}"), value)
            for i, value in enumerate(value_strings)
        )
    )
    id_cols = [name for name in letters.columns if name not in features]
    cells = letters.select(*id_cols, explode(terms).alias("term"))
    train_counts = (
        cells.where("split = 'train'")
        .groupBy("term")
        .agg(F.count("*").alias("letters"))
    )
    vocabulary = checkpoint(add_row_index(train_counts, ["term"], "term_index"))
    indexed_cells = LookupTable(vocabulary, "term", uses="letters").attach(cells)
    encoded_df = indexed_cells.groupBy(order_id_columns_first(id_cols)).agg(
        expr("int(count_if(term_index IS NULL)) AS unknown_values"),
        expr("sort_array(collect_list(term_index)) AS indices"),
        expr("array_repeat(1D, int(count(term_index))) AS values"),
    )
    return VectorSet(checkpoint(encoded_df), vocabulary.count())


def find_letters_with_unseen_values(
    letters: DataFrame, one_hot_vectors: VectorSet
) -> DataFrame:
    """Return the letters with a feature value that has no index in `one_hot_vectors`."""
    return letters.join(
        one_hot_vectors.rows.where("unknown_values > 0"), KEY, "left_semi"
    )


def prepend_flags(
    vectors: VectorSet, letters: DataFrame, flags: list[str]
) -> tuple[VectorSet, DataFrame]:
    """Encode the `flags` of `letters` with `one_hot_encode` and prepend them to the letters' vectors.

    Returns the extended vector set and the letters excluded for having a value not seen in the train split.
    """
    flags_df = letters.select(*KEY, *map(quoted, flags)).join(
        vectors.rows.drop("indices", "values"), LETTER_GROUP_KEY
    )
    one_hot_vectors = one_hot_encode(flags_df, flags)
    valid_vectors = replace(
        one_hot_vectors,
        rows=one_hot_vectors.rows.where("unknown_values = 0").drop("unknown_values"),
    )
    return valid_vectors.followed_by(vectors), find_letters_with_unseen_values(
        letters, one_hot_vectors
    )
