"""Word and character n-grams for a batch of texts. N-grams are integer-encoded, and only distinct ones are decoded."""

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from textlens.functions.sparse import (
    to_list_array,
    flatten_symbols,
    key_hashes,
    get_string_buffers,
)

IS_WORD_BYTE = bytes(bytes([byte]).isalnum() or byte == ord("_") for byte in range(256))
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
TERM_COUNTS_SCHEMA = "term string, occurrences bigint"
TERM_STATS_SCHEMA = f"{TERM_COUNTS_SCHEMA}, letters bigint, squares bigint"


def _find_word_boundaries(offsets: np.ndarray, content: np.ndarray) -> np.ndarray:
    """Return alternating start and end byte offsets of the words, followed by the end offset of `content`."""
    is_word_byte = np.frombuffer(
        b"".join([b" ", content, b" "]).translate(IS_WORD_BYTE), bool
    )
    word_before = is_word_byte[:-1]
    word_after = is_word_byte[1:]
    boundaries = np.flatnonzero(word_before != word_after).astype(np.int32)
    # Texts are concatenated without a delimiter, so split words that touch across a text boundary.
    split_offsets = np.unique(offsets[word_before[offsets] & word_after[offsets]])
    extra_boundaries = np.append(split_offsets.repeat(2), offsets[-1])
    return np.insert(
        boundaries, np.searchsorted(boundaries, extra_boundaries), extra_boundaries
    )


def extract_ascii_words(
    texts: pa.Array, min_length: int, stop_words: Sequence[str]
) -> pa.Array:
    """Extract each text's words of at least `min_length` ASCII letters, digits or underscores, excluding stop words."""
    offsets, content = get_string_buffers(texts)
    boundaries = _find_word_boundaries(offsets, content)
    words_and_gaps = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(content)
    )
    word_indices = 2 * np.flatnonzero(
        boundaries[1::2] - boundaries[:-1:2] >= min_length
    )
    words = words_and_gaps.take(word_indices)
    starts = boundaries.take(word_indices)
    if stop_words:
        keep_mask = ~pc.is_in(words, pa.array(stop_words, pa.string())).to_numpy(
            zero_copy_only=False
        )
        words = words.filter(keep_mask)
        starts = starts[keep_mask]
    return pa.ListArray.from_arrays(np.searchsorted(starts, offsets), words)


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's index into the distinct keys, and the distinct keys in ascending order."""
    if keys.max(initial=0) < len(keys):
        present = np.bincount(keys) > 0
        return (present.cumsum() - 1)[keys], np.flatnonzero(present)
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)) >= 2 ** (63 - index_bits):
        return np.unique(keys, return_inverse=True)[::-1]
    # Most word bigrams are distinct, so sorting packed (key, index) pairs is faster than using a hash table.
    packed = keys.astype(np.int64) << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    sorted_keys = packed >> index_bits
    codes = np.empty(len(keys), np.int64)
    is_first = np.diff(sorted_keys, prepend=-1) > 0
    codes[packed & 2**index_bits - 1] = is_first.cumsum() - 1
    return codes, sorted_keys[is_first]


class Ngrams:
    """Word n-grams of word arrays, or character n-grams of strings. N-grams never cross text boundaries."""

    def __init__(self, texts: pa.Array):
        self.text_count, (self.rows, symbols) = len(texts), flatten_symbols(texts)
        if pa.types.is_list(texts.type):
            encoded = symbols.dictionary_encode()
            self.separator = " "
            self.codes = encoded.indices.to_numpy()
            self.alphabet = encoded.dictionary.cast(pa.string())
        else:
            (self.codes, code_points), self.separator = (
                _factorize(symbols.to_numpy()),
                "",
            )
            self.alphabet = pa.array(list(map(chr, code_points)), pa.string())

    def starts(self, size: int) -> np.ndarray:
        end_rows = self.rows[size - 1 :]
        return np.flatnonzero(end_rows == self.rows[: len(end_rows)])

    def holders(self, term: Sequence[str]) -> np.ndarray:
        """Return a boolean mask of the texts that contain the symbols of `term` consecutively."""
        first_code, *other_codes = (
            self.alphabet.index(symbol).as_py() for symbol in term
        )
        starts = np.flatnonzero(
            self.codes[: max(len(self.codes) - len(other_codes), 0)] == first_code
        )
        for offset, code in enumerate(other_codes, 1):
            starts = starts[
                (self.codes[starts + offset] == code)
                & (self.rows[starts + offset] == self.rows[starts])
            ]
        return np.bincount(self.rows[starts], minlength=self.text_count) > 0

    @cached_property
    def _hashes(self) -> np.ndarray:
        return key_hashes(self.alphabet)[self.codes]

    def buckets(self, size: int, count: int) -> np.ndarray:
        """Hash the n-gram at each of `starts` into one of `count` buckets, based only on its content."""
        hashes = np.zeros(max(len(self.codes) - size + 1, 0), np.uint64)
        for offset in range(size):
            hashes += self._hashes[offset : offset + len(hashes)]
            hashes *= HASH_MULTIPLIER
        hashes >>= 32
        return (hashes.astype(np.uint32) % np.uint32(count))[self.starts(size)].astype(
            np.int64
        )

    def spelled(self, size: int, starts: np.ndarray) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the n-grams at `starts`, returning their term IDs and the distinct terms."""
        term_ids, first_codes = _factorize(self.codes[starts])
        terms = self.alphabet.take(first_codes)
        for offset in range(1, size):
            term_ids, pairs = _factorize(
                term_ids * len(self.alphabet) + self.codes[offset:][starts]
            )
            prefix_ids, last_codes = np.divmod(pairs, len(self.alphabet))
            terms = pc.binary_join_element_wise(
                terms.take(prefix_ids), self.alphabet.take(last_codes), self.separator
            )
        return term_ids, terms

    def listed(self, sizes: Sequence[int]) -> tuple[pa.Array, pa.Array]:
        """Return the term IDs of each text's n-grams, in unspecified order, and the distinct terms they index."""
        row_term_keys = []
        terms = pa.array([], pa.string())
        for size in set(sizes):
            term_ids, new_terms = self.spelled(size, starts := self.starts(size))
            row_term_keys += [
                self.rows[starts] << 32 | term_ids + len(terms)
            ] * sizes.count(size)
            terms = pa.concat_arrays([terms, new_terms])
        row_term_keys = np.concatenate(row_term_keys)
        row_term_keys.sort()
        return (
            to_list_array(
                row_term_keys >> 32, row_term_keys.astype(np.int32), self.text_count
            ),
            terms,
        )

    def counts(self, sizes: Sequence[int]) -> Iterator[pa.RecordBatch]:
        """Yield term counts as TERM_COUNTS_SCHEMA batches. Unlike `tallies`, this avoids sorting n-grams by text."""
        for size in set(sizes):
            term_ids, terms = self.spelled(size, self.starts(size))
            occurrences = np.bincount(term_ids, minlength=len(terms)) * sizes.count(
                size
            )
            yield pa.record_batch([terms, occurrences], ["term", "occurrences"])

    def tallies(
        self, sizes: Sequence[int], bucket_mask: np.ndarray | None = None
    ) -> Iterator[pa.RecordBatch]:
        """Yield each term's total count, document frequency and sum of squared per-text counts (TERM_STATS_SCHEMA)."""
        for size in set(sizes):
            starts = self.starts(size)
            if bucket_mask is not None:
                starts = starts[bucket_mask[self.buckets(size, len(bucket_mask))]]
            term_ids, terms = self.spelled(size, starts)
            term_bits = len(terms).bit_length()
            key_dtype = np.int32 if self.text_count << term_bits < 2**31 else np.int64
            row_term_keys = self.rows.astype(key_dtype)[
                starts
            ] << term_bits | term_ids.astype(key_dtype)
            row_term_keys, counts = np.unique(row_term_keys, return_counts=True)
            row_term_ids, counts = (row_term_keys & 2**term_bits - 1).astype(
                np.intp
            ), counts * sizes.count(size)
            sums = [
                np.bincount(row_term_ids, weights, len(terms)).astype(np.int64)
                for weights in (counts, None, counts**2)
            ]
            yield pa.record_batch(
                [terms, *sums], ["term", "occurrences", "letters", "squares"]
            )
