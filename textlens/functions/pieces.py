"""Tokenize whitespace-delimited substrings (pieces) once per distinct value instead of once per occurrence."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

REMEMBERED_BYTES = 16 * 2**20
CONVERTED_SCHEMA = pa.schema({"piece": pa.string(), "spaced": pa.string()})


class CachedPieceTokenizer:
    """Tokenize texts within a task by applying `tokenize` to each piece, with an LRU cache of the results."""

    def __init__(self, tokenize: Callable[[str], list[str]]):
        self.convert = tokenize
        self.remembered = pa.RecordBatch.from_pylist([], CONVERTED_SCHEMA)

    def _remember(self, entries: pa.RecordBatch) -> None:
        """Cache the leading entries that fit in REMEMBERED_BYTES, counting a four-byte offset per string."""
        entry_sizes = sum(
            pc.binary_length(column).fill_null(0).to_numpy() + 4
            for column in entries.columns
        )
        self.remembered = entries.slice(
            0, np.searchsorted(entry_sizes.cumsum(), REMEMBERED_BYTES)
        )

    def _spaced_tokens(self, distinct_pieces: pa.Array) -> pa.Array:
        piece_indices = pc.index_in(self.remembered["piece"], distinct_pieces)
        hit_indices = piece_indices.drop_null().to_numpy()
        miss_indices = np.flatnonzero(
            np.bincount(hit_indices, minlength=len(distinct_pieces)) == 0
        )
        new_pieces = distinct_pieces.take(miss_indices)
        token_strings = [
            " ".join(self.convert(piece)) or None
            for piece in new_pieces.to_numpy(zero_copy_only=False)
        ]
        used = self.remembered.filter(piece_indices.is_valid())
        unused = self.remembered.filter(piece_indices.is_null())
        entries = pa.concat_batches(
            [
                used,
                pa.record_batch(
                    [new_pieces, pa.array(token_strings, pa.string())], CONVERTED_SCHEMA
                ),
                unused,
            ]
        )
        self._remember(entries)
        return entries["spaced"].take(np.argsort(np.append(hit_indices, miss_indices)))

    def _converted(self, texts: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
        """Return each text's piece offset, the pieces' dictionary indices, and each entry's space-separated tokens."""
        pieces = pc.ascii_split_whitespace(texts)
        encoded = pieces.values.dictionary_encode()
        return (
            pieces.offsets,
            encoded.indices,
            self._spaced_tokens(encoded.dictionary.cast(pa.string())),
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        piece_offsets, piece_indices, token_strings = self._converted(texts)
        tokens = pc.split_pattern(token_strings, " ").take(piece_indices)
        return pa.ListArray.from_arrays(
            tokens.offsets.take(piece_offsets), tokens.values, mask=texts.is_null()
        )

    def joined(self, texts: pa.Array) -> pa.Array:
        """Tokenize each text and join its tokens with single spaces."""
        piece_offsets, piece_indices, token_strings = self._converted(texts)
        valid_positions = np.flatnonzero(
            token_strings.is_valid()
            .to_numpy(zero_copy_only=False)
            .take(piece_indices.to_numpy())
        )
        offsets = pa.array(
            np.searchsorted(valid_positions, piece_offsets.to_numpy()), pa.int32()
        )
        parts = pa.ListArray.from_arrays(
            offsets,
            token_strings.take(piece_indices.take(valid_positions)),
            mask=texts.is_null(),
        )
        return pc.binary_join(parts, " ")


def rewrite_pieces(text: Column, tokenize: Callable[[str], list[str]]) -> Column:
    """Apply `tokenize` to each whitespace-delimited piece of `text` and join the tokens with single spaces."""
    tokenizer = CachedPieceTokenizer(tokenize)

    def rewrite_batch(texts: pa.Array) -> pa.Array:
        return tokenizer.joined(texts)

    return arrow_udf(rewrite_batch, "string")(text)
