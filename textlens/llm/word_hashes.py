"""Rolling hashes of word n-grams in a batch of texts, and two sketches built on them: MinHash and minimizers."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from textlens.llm.batches import Spans, lengths_to_offsets, concat_ranges

IS_WHITE_SPACE_BYTE = np.array([bytes([byte]).isspace() for byte in range(256)])
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO = 0x9E3779B97F4A7C15
SPLITMIX_MULTIPLIERS = 0xBF58476D1CE4E5B9, 0x94D049BB133111EB


def mix64(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * np.uint64(SPLITMIX_MULTIPLIERS[0])
    values = (values ^ values >> 27) * np.uint64(SPLITMIX_MULTIPLIERS[1])
    return values ^ values >> 31


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def tune_bands(similarity: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Return the LSH bands and rows per band at which a pair at `similarity` collides with probability >= `recall`.

    Among all configurations within `max_hashes`, picks the one with the most rows per band to minimize false positives.
    """
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if 1 - math.pow(1 - similarity**rows, bands) >= recall:
                return bands, rows
    raise ValueError(
        f"{max_hashes} hashes can't give a recall of {recall} at a similarity of {similarity}"
    )


class HashedWords:
    """Hashed words, indexed consecutively across texts. Words are split on ASCII whitespace, with A-Z lowercased."""

    def __init__(self, texts: pa.Array):
        spans = Spans.cut(
            pc.ascii_lower(texts), IS_WHITE_SPACE_BYTE[:, None] != IS_WHITE_SPACE_BYTE
        )
        distinct = spans.distinct.to_numpy(zero_copy_only=False)
        is_word = ~np.fromiter(map(bytes.isspace, distinct), bool)[spans.codes]
        is_line_break = pc.match_substring(spans.distinct, "\n").to_numpy(
            zero_copy_only=False
        )[spans.codes]
        word_offsets = lengths_to_offsets(is_word)
        self.text_offsets = word_offsets[spans.offsets]
        self.line_offsets = np.union1d(
            self.text_offsets, word_offsets[:-1][is_line_break]
        )

        hashes = np.fromiter(map(xxh3_64_intdigest, distinct), np.uint64)[
            spans.codes[is_word]
        ]
        self._sums = np.concatenate(
            [
                np.zeros(1, np.uint64),
                np.cumsum(hashes * _powers(GOLDEN_RATIO, len(hashes))),
            ]
        )
        self._inverse_powers = _powers(pow(GOLDEN_RATIO, -1, 2**64), len(hashes))

    def of_run(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Return position-independent polynomial hashes of the word ranges [`start`, `stop`)."""
        return mix64(
            (self._sums[stop] - self._sums[start]) * self._inverse_powers[start]
        )

    def _of_every_run(self, length: int) -> np.ndarray:
        starts = np.arange(len(self._sums) - length)
        return self.of_run(starts, starts + length)

    def band_keys(
        self,
        start: np.ndarray,
        stop: np.ndarray,
        shingle_size: int,
        bands: int,
        rows: int,
    ) -> np.ndarray:
        """Return one LSH key per band of each word range's MinHash signature. Ranges must be in ascending order."""
        shingles = np.append(
            (self._of_every_run(shingle_size) >> 32).astype(np.uint32), np.uint32(0)
        )
        bounds = np.stack([start, stop - shingle_size + 1], axis=1).ravel()
        seeds = mix64(_powers(GOLDEN_RATIO, bands * rows)).reshape(bands, rows)
        keys = np.zeros((bands, len(start)), np.uint64)
        for band, row in np.ndindex(bands, rows):
            increment, multiplier = divmod(int(seeds[band, row]) | 1, 2**32)
            min_hashes = np.minimum.reduceat(
                shingles * np.uint32(multiplier) + np.uint32(increment), bounds
            )[::2]
            keys[band] = mix64(keys[band] + seeds[band, row] + min_hashes)
        return keys.T

    def stretches(
        self, window_size: int, ngram_size: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, stop and minimizer of each maximal run of `window_size`-word windows sharing a minimizer.

        A window's minimizer is the smallest hash of any `ngram_size` consecutive words in it. Every window belongs to
        exactly one run, and identical windows belong to runs with the same minimizer.
        """
        min_hashes = self._of_every_run(ngram_size)
        covered = ngram_size
        while covered < window_size:
            step = min(covered - ngram_size + 1, window_size - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        starts = concat_ranges(
            self.text_offsets[:-1],
            (np.diff(self.text_offsets) - window_size + 1).clip(0),
        )
        minimizers = min_hashes[starts]
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (minimizers[1:] != minimizers[:-1]) | (np.diff(starts) > 1)
        return (
            starts[is_boundary[:-1]],
            starts[is_boundary[1:]] + window_size,
            minimizers[is_boundary[:-1]],
        )
