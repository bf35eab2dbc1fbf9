"""Sparse vectors stored as two array columns: ascending `indices` and their `values`.

These row-level operations have no efficient Spark SQL equivalent, so they are vectorized over Arrow batches.
"""

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_type

SPARSE_VECTOR_TYPE = "struct<indices: array<bigint>, values: array<double>>"
COUNT_VECTOR_TYPE = "struct<indices: array<bigint>, counts: array<int>, norm: double>"
TEXT_BATCH_SIZE = 256
KEY_BATCH_SIZE = 2**14
# Integer keys below this limit use a direct-address table instead of a hash lookup.
DIRECT_KEYS = 2**22
# Strings are hashed in eight-byte blocks. These masks select the first 0 to 8 bytes of a block.
BYTE_PREFIX_MASKS = np.array(
    [256**byte_count - 1 for byte_count in range(9)], np.uint64
)


def get_parent_indices(list_array: pa.Array) -> np.ndarray:
    """Return the parent row index of each element in a list array."""
    return pc.list_parent_indices(list_array).to_numpy()


def to_list_array(
    rows: np.ndarray, elements: np.ndarray | pa.Array, row_count: int
) -> pa.Array:
    """Group `elements` into a list array by row index. `rows` must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(row_count + 1)), elements
    )


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a string array's offsets, including the end offset, and its data bytes. Nulls are treated as empty."""
    _, offsets, data = (strings := strings.fill_null("").cast(pa.string())).buffers()
    offsets = np.frombuffer(
        offsets or bytes(4), np.int32, len(strings) + 1, 4 * strings.offset
    )
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def _scrambled(numbers: np.ndarray) -> np.ndarray:
    mixed = numbers.astype(np.uint64) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed ^ mixed >> 29) * np.uint64(0x94D049BB133111EB) >> 16


def key_hashes(keys: pa.Array) -> np.ndarray:
    """Hash each key. Hashes are deterministic across tasks and uniform enough for partitioning."""
    if pa.types.is_integer(keys.type):
        return _scrambled(keys.fill_null(0).to_numpy())
    hashes = np.zeros(len(keys), np.uint64)
    for start in range(0, len(keys), KEY_BATCH_SIZE):
        offsets, data = get_string_buffers(
            keys.slice(start, KEY_BATCH_SIZE).cast(pa.string())
        )
        block_counts = (np.diff(offsets) + 7) // 8
        block_offsets = np.append(0, block_counts.cumsum())
        byte_positions = 8 * (
            np.arange(block_offsets[-1]) - np.repeat(block_offsets[:-1], block_counts)
        )
        windows = np.ndarray(len(data), "<u8", data.tobytes() + bytes(8), strides=1)
        blocks = windows[np.repeat(offsets[:-1], block_counts) + byte_positions]
        blocks &= BYTE_PREFIX_MASKS[
            np.minimum(np.repeat(np.diff(offsets), block_counts) - byte_positions, 8)
        ]
        prefix_sums = np.append(
            np.uint64(0),
            _scrambled(blocks ^ blocks >> 32 ^ _scrambled(byte_positions + 1)).cumsum(),
        )
        hashes[start : start + KEY_BATCH_SIZE] = np.diff(prefix_sums[block_offsets])
    return hashes


def matrix_rows(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list array with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def to_dense(batch: pa.RecordBatch, width: int, dtype: type = np.float64) -> np.ndarray:
    """Convert a small batch with `indices` and `values` columns to a dense matrix."""
    matrix = np.zeros((batch.num_rows, width), dtype)
    matrix[get_parent_indices(batch["indices"]), batch["indices"].flatten()] = batch[
        "values"
    ].flatten()
    return matrix


def _build_sparse_vectors(
    cells: np.ndarray, row_count: int, width: int, weight_func: Callable
) -> pa.Array:
    """Build sparse vectors from one flat index, `row * width + column`, per occurrence.

    `weight_func(rows, columns, counts)` computes the values.
    """
    index_dtype = np.int32 if row_count * width < 2**31 else np.int64
    cells, counts = np.unique(cells.astype(index_dtype, copy=False), return_counts=True)
    offsets = np.searchsorted(
        cells, (np.arange(row_count + 1) * width).astype(index_dtype)
    )
    rows = np.repeat(np.arange(row_count), np.diff(offsets))
    columns = cells - rows * width
    fields = [
        pa.ListArray.from_arrays(offsets, elements)
        for elements in (columns, weight_func(rows, columns, counts))
    ]
    return pa.StructArray.from_arrays(fields, ["indices", "values"])


def build_count_vectors(index_lists: pa.Array, columns: pa.Array) -> pa.Array:
    """Build a count vector from each list of indices into `columns`, ignoring null entries in `columns`."""
    column_ids = (
        columns.fill_null(-1)
        .to_numpy()
        .astype(np.int64)[index_lists.flatten().to_numpy()]
    )
    width = column_ids.max(initial=0) + 1
    return _build_sparse_vectors(
        (get_parent_indices(index_lists) * width + column_ids)[column_ids >= 0],
        len(index_lists),
        width,
        _raw_count_weights,
    )


def _raw_count_weights(
    rows: np.ndarray, columns: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    return counts.astype(np.float64)


def _make_vector_udf(
    vectors: Callable[[pa.Array], pa.Array], data_type: str = SPARSE_VECTOR_TYPE
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls `vectors` on small batches, so intermediate arrays fit in the CPU cache."""

    def sparse_vectors(batch: pa.Array) -> pa.Array:
        starts = range(0, max(len(batch), 1), TEXT_BATCH_SIZE)
        return pa.concat_arrays(
            [vectors(batch.slice(start, TEXT_BATCH_SIZE)) for start in starts]
        )

    return arrow_udf(sparse_vectors, data_type)


def hash_tail_features(kept: int, buckets: int) -> Column:
    """Preserve the first `kept` features of each vector and sum the rest into `buckets` hash buckets."""

    def hash_batch(batch: pa.Array) -> pa.Array:
        indices, values = batch.flatten()
        columns = indices.flatten().to_numpy()
        columns = np.where(columns < kept, columns, kept + (columns - kept) % buckets)
        cells = get_parent_indices(indices) * (kept + buckets) + columns
        sums = np.bincount(
            np.unique(cells, return_inverse=True)[1], values.flatten()
        ).astype(np.float64)
        return _build_sparse_vectors(cells, len(batch), kept + buckets, lambda *_: sums)

    return _make_vector_udf(hash_batch)(struct("indices", "values"))


def flatten_symbols(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Flatten word arrays into words, or strings into code points. Return the row indices and the symbols."""
    if pa.types.is_list(texts.type):
        return get_parent_indices(texts), texts.flatten()
    strings = texts.fill_null("").to_pylist()
    rows = np.repeat(np.arange(len(strings)), np.fromiter(map(len, strings), int))
    return rows, pa.array(
        np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    )


def _make_index_lookup(
    known_keys: pa.Array, limit: float
) -> Callable[[pa.Array | np.ndarray], np.ndarray]:
    """Return a function mapping each key to its index in `known_keys`, or -1. Integer keys must be in `[0, limit)`."""
    if limit > DIRECT_KEYS:
        return lambda keys: pc.index_in(keys, known_keys).fill_null(-1).to_numpy()
    table_cache = []

    def lookup(keys: pa.Array | np.ndarray) -> np.ndarray:
        if not table_cache:
            table_cache.append(np.full(limit, -1, np.int32))
            table_cache[0][known_keys.to_numpy()] = np.arange(len(known_keys))
        return table_cache[0].take(np.asarray(keys))

    return lookup


def _make_term_vectorizer(
    terms: pa.Array, weight_func: Callable
) -> Callable[[pa.Array], pa.Array]:
    """Return a function that converts texts to vectors of weighted term counts.

    Texts and terms must both be word arrays or both be strings. Each n-gram is encoded as an integer lookup key with one
    digit per symbol. This avoids allocating a string per n-gram and the shuffle that a vocabulary join would require.
    """
    term_rows, term_symbols = flatten_symbols(terms)
    alphabet = term_symbols.unique()
    width = max(len(terms), 1)
    term_sizes = np.bincount(term_rows)
    base = len(alphabet) + 2
    ngram_sizes = np.unique(term_sizes).tolist() or [1]
    if base ** ngram_sizes[-1] >= 2**63:
        raise ValueError(f"terms of {ngram_sizes[-1]} words need a smaller vocabulary")

    lookup_symbols = _make_index_lookup(
        alphabet, sys.maxunicode + 1 if pa.types.is_integer(alphabet.type) else np.inf
    )

    def encode_symbols(symbols: pa.Array) -> np.ndarray:
        return np.add(lookup_symbols(symbols), 2, dtype=np.int64)

    term_codes = np.zeros(len(terms), np.int64)
    exponents = term_sizes.cumsum()[term_rows] - 1 - np.arange(len(term_rows))
    np.add.at(term_codes, term_rows, encode_symbols(term_symbols) * base**exponents)
    lookup_terms = _make_index_lookup(pa.array(term_codes), base ** ngram_sizes[-1])

    def vectorize(batch: pa.Array) -> pa.Array:
        rows, symbols = flatten_symbols(batch)
        ngram_codes = symbol_codes = encode_symbols(symbols)
        row_offsets, matched_cells = rows * width, []
        for shift in range(ngram_sizes[-1]):
            ngram_codes = (
                ngram_codes[:-1] * base + symbol_codes[shift:] if shift else ngram_codes
            )
            if shift + 1 in ngram_sizes:
                columns = lookup_terms(ngram_codes)
                in_same_row = rows[shift:] == rows[: len(ngram_codes)]
                matched_cells.append(
                    (row_offsets[shift:] + columns)[(columns >= 0) & in_same_row]
                )
        return _build_sparse_vectors(
            np.concatenate(matched_cells), len(batch), width, weight_func
        )

    return vectorize


def vectorize_texts(
    texts: Column,
    tokenize: Callable,
    terms: pa.Array,
    factors: list[float],
    normalize: bool,
) -> Column:
    """Build vectors of term counts weighted by `factors`, optionally L2-normalized.

    `tokenize` converts a batch of texts to word arrays or strings.
    """
    term_weights = np.array(factors, np.float64)

    def apply_weights(
        rows: np.ndarray, columns: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        values = counts * term_weights[columns]
        return (
            values / np.sqrt(np.bincount(rows, values * values))[rows]
            if normalize
            else values
        )

    vectorize = _make_term_vectorizer(terms, apply_weights)
    return _make_vector_udf(lambda batch: vectorize(tokenize(batch)))(texts)


def tally_terms(
    texts: Column, tokenize: Callable, terms: pa.Array, factors: list[float]
) -> Column:
    """Return each text's term `indices` and `counts`, and the L2 `norm` of the counts weighted by `factors`."""
    term_weights = np.array(factors, np.float64)
    vectorize = _make_term_vectorizer(terms, _raw_count_weights)

    def count_terms(batch: pa.Array) -> pa.Array:
        indices, counts = vectorize(tokenize(batch)).flatten()
        values = (
            counts.flatten().to_numpy() * term_weights[indices.flatten().to_numpy()]
        )
        norms = np.sqrt(
            np.bincount(get_parent_indices(indices), values * values, len(batch))
        )
        fields = [indices, counts.cast(pa.list_(pa.int32())), pa.array(norms)]
        return pa.StructArray.from_arrays(fields, ["indices", "counts", "norm"])

    return _make_vector_udf(count_terms, COUNT_VECTOR_TYPE)(texts)


def to_ml_vector(vector: Column, width: int) -> Column:
    """Convert a struct of `indices` and `values` to a sparse Spark ML vector, which Spark SQL cannot construct."""
    arrow_type = to_arrow_type(VectorUDT.sqlType())
    defaults = dict(
        zip(arrow_type.names, VectorUDT().serialize(SparseVector(width, {})))
    )

    def to_vector_udt(vectors: pa.Array) -> pa.Array:
        input_fields = dict(zip(vectors.type.names, vectors.flatten()))
        fields = [
            (
                input_fields[name]
                if name in input_fields
                else pa.repeat(defaults[name], len(vectors))
            )
            for name in defaults
        ]
        return pa.StructArray.from_arrays(fields, arrow_type.names).cast(arrow_type)

    return arrow_udf(to_vector_udt, VectorUDT())(vector)
