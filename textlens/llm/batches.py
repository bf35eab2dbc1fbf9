"""Helpers for processing Arrow batches in Spark tasks."""

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from textlens.session import use_small_batches

Built = TypeVar("Built")

# Bytes of text a task processes at once. Memory use scales with this limit or the longest text, whichever is larger.
MAX_BATCH_BYTES = 2 * 2**20


def resolve_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file in the directory set by the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(f"give the path of {name}, or set TOKENIZER_DIR to its folder")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Built], *args
) -> Callable[[], Built]:
    """Broadcast the plain `args` and return a getter for tasks that calls `factory(*args)` once per Python worker."""
    broadcast_state = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Built:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(*state["arguments"])
        return state["built"]

    return get_or_create


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive items, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the indices of the given ranges into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def iter_batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive items with a total size of at most `limit`. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def _iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    return iter_batch_slices(
        pc.binary_length(texts).fill_null(0).to_numpy(), MAX_BATCH_BYTES
    )


def _release_memory() -> None:
    """Release unused Arrow memory. Workers outlive tasks and would otherwise hold it through JVM-only stages."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_text_batches(
    df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], Iterator], schema
) -> DataFrame:
    """Run `mapInArrow` in bounded memory by limiting the size of `text` in each batch passed to `func`."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(
            batch[row_slice]
            for batch in batches
            for row_slice in _iter_text_slices(batch["text"])
        )
        _release_memory()

    use_small_batches(df.sparkSession)
    return df.mapInArrow(process_batches, schema)


def make_text_udf(
    spark: SparkSession, values: Callable[[pa.Array], pa.Array], data_type: str
) -> Callable:
    """Create a bounded-memory Arrow UDF from `values`, which maps a size-limited batch to one value per text."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [values(texts[row_slice]) for row_slice in _iter_text_slices(texts)]
            )
        _release_memory()

    use_small_batches(spark)
    return arrow_udf(process_batches, data_type)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets. Null texts are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_values(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated elements of all lists and their offsets. Null lists are treated as empty."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


@dataclass(frozen=True)
class Spans:
    """Texts split into dictionary-encoded, word-like spans, so each distinct span is processed only once."""

    distinct: pa.Array
    # Index into `distinct` for each span, in text order.
    codes: np.ndarray
    # Start offset of each text in `codes`.
    offsets: np.ndarray

    @classmethod
    def cut(
        cls,
        texts: pa.Array,
        separable: np.ndarray,
        max_span_bytes: int | None = None,
        stand_ins: Callable = np.asarray,
    ) -> "Spans":
        """Split between bytes a and b wherever `separable[a, b]` is true, and whenever a span reaches `max_span_bytes`.

        `stand_ins` can map the input to substitute bytes for the `separable` lookup.
        """
        data, offsets = flatten_bytes(texts)
        is_boundary = np.ones(len(data) + 1, bool)
        lookup_bytes = stand_ins(data)
        is_boundary[1:-1] = separable.ravel()[
            lookup_bytes[:-1].astype(np.uint16) << 8 | lookup_bytes[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        if max_span_bytes:
            for span in np.flatnonzero(np.diff(boundaries) > max_span_bytes):
                is_boundary[
                    boundaries[span] : boundaries[span + 1] : max_span_bytes
                ] = True
            boundaries = np.flatnonzero(is_boundary)
        encoded = binary_array(data, boundaries).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries, offsets),
        )

    def concatenate(self, span_lists: pa.ListArray) -> pa.ListArray:
        """Given one list per distinct span, concatenate them into one list per text."""
        ordered_lists = span_lists.take(self.codes)
        return list_array(
            ordered_lists.values, ordered_lists.offsets.to_numpy()[self.offsets]
        )

    def text_numbers(self) -> np.ndarray:
        """Return the index of each span's source text, in text order."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))
