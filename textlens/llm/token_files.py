"""Token files: the token ids of all documents, sorted by doc_id and range-coded in independent, checksummed blocks.

The files are Parquet, so Spark can commit, split and read them on any file system. Each row is one block:

    part             partition index of the file, in document order
    offset           number of ids in the preceding blocks of that file
    n_ids            number of ids in this block
    vocabulary_size  exclusive upper bound on the ids
    doc_ids, lengths the block's document ids and their token counts
    code             range coder output; the coder's model is reset for every block
    code_crc32       checksum of lengths and code, verified before decoding
    ids_crc32        checksum of the ids as little-endian 32-bit integers, verified after decoding
"""

import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from textlens.functions.arrays import nested_literal
from textlens.llm.batches import (
    flatten_values,
    list_array,
    map_text_batches,
    lengths_to_offsets,
    cache_per_worker,
    resolve_tokenizer_path,
)
from textlens.llm.range_coder import compress, decompress
from textlens.llm.tokenizing import CachingTokenizer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
BLOCK_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "offset": pa.int64(),
        "n_ids": pa.int64(),
        "vocabulary_size": pa.int32(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "code": pa.binary(),
        "code_crc32": pa.int64(),
        "ids_crc32": pa.int64(),
    }
)
# Blocks are large and already compressed. Small row groups keep a reader from loading many of them at once.
PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
    "parquet.block.size": 8 * 2**20,
    "parquet.page.size.row.check.min": 1,
}


def _ids_crc32(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<i4", copy=False))


def _code_crc32(lengths: np.ndarray, compressed: bytes) -> int:
    return zlib.crc32(compressed, zlib.crc32(lengths.astype("<i8")))


def _pack_blocks(
    documents: Iterable[pa.RecordBatch], block_ids: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch whole documents into blocks, flushing each block once it holds at least `block_ids` token ids."""
    buffer, remaining = [], block_ids
    for batch in documents:
        while batch.num_rows:
            cumulative_tokens = np.cumsum(batch["ids"].value_lengths().to_numpy() + 1)
            num_docs = min(
                int(np.searchsorted(cumulative_tokens, remaining)) + 1, batch.num_rows
            )
            buffer.append(batch[:num_docs])
            batch = batch[num_docs:]
            remaining = remaining - cumulative_tokens[num_docs - 1]
            if remaining <= 0:
                yield pa.concat_batches(buffer)
                buffer, remaining = [], block_ids
    if buffer:
        yield pa.concat_batches(buffer)


def write_token_files(
    docs: DataFrame,
    path: str,
    eos_id: int,
    tokenizer_path: str | None = None,
    block_ids: int = 2**21,
) -> None:
    """Tokenize each text without truncation, append `eos_id`, and write the ids to the new directory `path`.

    A null text is treated as empty and yields only `eos_id`. Documents are never split, so a very long one produces a
    larger block. Null doc_ids sort first; rows with duplicate doc_ids are all written, ordered by text checksum.
    """
    tokenizer = Tokenizer.from_file(
        tokenizer_path or resolve_tokenizer_path(DEFAULT_TOKENIZER)
    )
    vocabulary_size = max(eos_id, *tokenizer.get_vocab().values()) + 1
    get_tokenizer = cache_per_worker(
        docs.sparkSession, CachingTokenizer, tokenizer.to_str()
    )

    def tokenize(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": get_tokenizer().encode(batch["text"])}
        )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for documents in _pack_blocks(map(tokenize, batches), block_ids):
            ids, doc_offsets = flatten_values(documents["ids"])
            ids = np.insert(ids, doc_offsets[1:], eos_id)
            lengths = np.diff(doc_offsets) + 1
            compressed = compress(ids, vocabulary_size)
            block = {
                "part": TaskContext.get().partitionId(),
                "offset": offset,
                "n_ids": len(ids),
                "vocabulary_size": vocabulary_size,
                "doc_ids": documents["doc_id"].to_pylist(),
                "lengths": lengths,
                "code": compressed,
                "code_crc32": _code_crc32(lengths, compressed),
                "ids_crc32": _ids_crc32(ids),
            }
            yield pa.RecordBatch.from_pylist([block], BLOCK_SCHEMA)
            offset += len(ids)

    sort_keys = ["doc_id", crc32(col("text").cast("binary"))]
    texts = (
        docs.select(col("doc_id").cast("bigint"), "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    map_text_batches(
        texts, encode_partition, from_arrow_schema(BLOCK_SCHEMA)
    ).write.options(**PARQUET_OPTIONS).parquet(path)


def _unpack_block(block: pa.StructScalar) -> tuple[np.ndarray, np.ndarray]:
    """Decode a block into token ids and document offsets. Raises ValueError on a checksum mismatch."""
    lengths = block["lengths"].values.to_numpy()
    compressed = block["code"].as_py()
    if _code_crc32(lengths, compressed) == block["code_crc32"].as_py():
        ids = decompress(
            compressed, int(lengths.sum()), block["vocabulary_size"].as_py()
        )
        if _ids_crc32(ids) == block["ids_crc32"].as_py():
            return ids, lengths_to_offsets(lengths)
    raise ValueError(
        f"checksum mismatch in part {block['part']}, in the block at offset {block['offset']}"
    )


def _read_documents(
    spark: SparkSession,
    path: str,
    name: str,
    data_type: str,
    build_column: Callable[[np.ndarray, np.ndarray], pa.Array],
) -> DataFrame:
    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_struct_array():
                ids, offsets = _unpack_block(block)
                doc_positions = {
                    "doc_id": block["doc_ids"].values,
                    "start": block["start"].as_py() + offsets[:-1],
                }
                yield pa.record_batch(
                    doc_positions
                    | {"n_tokens": np.diff(offsets), name: build_column(ids, offsets)}
                )

    blocks = spark.read.schema(from_arrow_schema(BLOCK_SCHEMA)).parquet(path)
    part_sizes = dict(blocks.groupBy("part").sum("n_ids").collect())
    part_offsets = list(
        accumulate(
            (part_sizes.get(part, 0) for part in range(max(part_sizes, default=0))),
            initial=0,
        )
    )
    with_start = blocks.withColumn(
        "start",
        nested_literal(part_offsets, "array<bigint>")[col("part")] + col("offset"),
    )
    return with_start.mapInArrow(
        decode_partition,
        f"doc_id bigint, start bigint, n_tokens bigint, {name} {data_type}",
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document with `doc_id`, `start` (its global token offset), `n_tokens` and `ids`."""
    return _read_documents(spark, path, "ids", "array<int>", list_array)


def audit_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Like `read_token_files`, but return `ids_crc32`, the checksum of the decoded ids, instead of `ids`."""

    def compute_checksums(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return pa.array(
            [_ids_crc32(ids[start:stop]) for start, stop in pairwise(offsets.tolist())],
            pa.int64(),
        )

    return _read_documents(spark, path, "ids_crc32", "bigint", compute_checksums)
