"""Vectorized tokenization, sliding windows and shingling for batches of texts, using arrays of 64-bit hashes.

Words are delimited by ASCII whitespace.
"""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cohortloom.llm.batches import lengths_to_bounds, concat_ranges

# Odd multipliers of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
SCRAMBLE = np.uint64(0xBF58476D1CE4E5B9)
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
VECTORIZED_WORD_BYTES = 32


class TokenizedTexts(NamedTuple):
    """Word hashes for a batch of texts. The words of text ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    line_bounds: np.ndarray

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start position of every ``width``-word window that fits within a single text."""
        return concat_ranges(
            self.bounds[:-1], np.maximum(np.diff(self.bounds) - width + 1, 0)
        )

    def locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each word position to its text index and its offset within that text."""
        text_indices = np.searchsorted(self.bounds, positions, side="right") - 1
        return text_indices, positions - self.bounds[text_indices]


class HashSets(NamedTuple):
    """Sorted sets of hashes. Set ``i`` is ``items[bounds[i]:bounds[i + 1]]``."""

    items: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def digests(self) -> np.ndarray:
        """Return one hash per set. All sets must be non-empty."""
        return np.add.reduceat(self.items, self.bounds[:-1]).view(np.int64)

    def minima(self, n_permutations: int) -> np.ndarray:
        """Compute each set's MinHash signature using fixed permutations. All sets must be non-empty."""
        seeds = (
            mix64(np.arange(1, 2 * n_permutations + 1, dtype=np.uint64))
            .astype(np.uint32)
            .reshape(n_permutations, 2)
        )
        items = self.items.astype(np.uint32)
        permuted = np.empty_like(items)
        minhashes = np.empty((n_permutations, len(self.bounds) - 1), np.uint32)
        for row, (factor, shift) in zip(minhashes, seeds, strict=True):
            np.multiply(items, factor | np.uint32(1), out=permuted)
            permuted += shift
            np.minimum.reduceat(permuted, self.bounds[:-1], out=row)
        return mix64(minhashes.T.astype(np.uint64, order="C"))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to unsigned 64-bit integers."""
    values = values * GOLDEN
    values ^= values >> np.uint64(32)
    values *= SCRAMBLE
    values ^= values >> np.uint64(29)
    return values


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hashes into one order-dependent hash."""
    return mix64(first * SCRAMBLE + second)


def split_words(texts: pa.Array, fold_case: bool) -> TokenizedTexts:
    """Tokenize texts and hash each word, lowercasing ASCII letters if ``fold_case``. Null texts have no words."""
    texts = texts.fill_null("")
    texts = (pc.ascii_lower(texts) if fold_case else texts).cast(pa.large_binary())
    raw = b"\n".join([b"", *texts.to_numpy(zero_copy_only=False), b" " * 8])
    data = np.frombuffer(raw, np.uint8)
    is_word_byte = (data != 32) & (data - np.uint8(9) > 4)
    word_bounds = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts = word_bounds[0::2].copy()
    lengths = word_bounds[1::2] - word_bounds[0::2]

    uint64_view = np.ndarray(len(raw) - 7, "<u8", raw, strides=(1,))
    hashes = combine(
        lengths.astype(np.uint64),
        uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)],
    )
    for offset in range(8, VECTORIZED_WORD_BYTES, 8):
        long_words = np.flatnonzero(lengths > offset)
        chunks = (
            uint64_view[starts[long_words] + offset]
            & LOW_BYTE_MASKS[np.minimum(lengths[long_words] - offset, 8)]
        )
        hashes[long_words] = combine(hashes[long_words], chunks)
    for i in np.flatnonzero(lengths > VECTORIZED_WORD_BYTES):
        hashes[i] = xxhash.xxh3_64_intdigest(raw[starts[i] : starts[i] + lengths[i]])

    bounds = np.searchsorted(
        starts, lengths_to_bounds(pc.binary_length(texts).to_numpy() + 1)
    )
    return TokenizedTexts(
        hashes, bounds, np.unique(np.searchsorted(starts, np.flatnonzero(data == 10)))
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every complete sliding window of ``width`` words."""
    return _reduce_windows(combine, hashes, width)


def shingle_sets(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> HashSets:
    """Return the distinct ``width``-word shingles of each word range. A shorter, non-empty range yields one shingle."""
    padded_bounds = lengths_to_bounds(np.maximum(lengths, width))
    padded = np.zeros(padded_bounds[-1], np.uint64)
    padded[concat_ranges(padded_bounds[:-1], lengths)] = hashes[
        concat_ranges(starts, lengths)
    ]
    counts = np.maximum(lengths - width + 1, lengths > 0)
    shingles = window_hashes(padded, width)[concat_ranges(padded_bounds[:-1], counts)]
    bounds = lengths_to_bounds(counts)
    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = np.ones(len(shingles), bool)
    is_first_occurrence[1:] = shingles[1:] != shingles[:-1]
    is_first_occurrence[bounds[:-1][counts > 0]] = True
    return HashSets(
        shingles[is_first_occurrence], lengths_to_bounds(is_first_occurrence)[bounds]
    )


def select_minimisers(
    hashes: np.ndarray, window_starts: np.ndarray, window_words: int, key_words: int
) -> np.ndarray:
    """Select a minimiser position in each window, at least ``key_words`` words from the window's end.

    The selection depends only on a window's words, so identical windows select the same offset and adjacent windows
    usually share a position. These are mod-minimisers (Groot Koerkamp and Pibiri, 2024), which are sparser than
    standard minimisers for long keys.
    """
    n_positions = window_words - key_words + 1
    min_probe_words = min(key_words, 4)
    probe_words = min_probe_words + (key_words - min_probe_words) % n_positions
    probe_hashes = window_hashes(hashes, probe_words)
    sort_keys = (probe_hashes << np.uint64(32)) | np.arange(
        len(probe_hashes), dtype=np.uint64
    )
    min_positions = _reduce_windows(
        np.minimum, sort_keys, window_words - probe_words + 1
    )[window_starts].astype(np.uint32)
    return window_starts + (min_positions - window_starts) % n_positions


def _reduce_windows(merge, values: np.ndarray, width: int) -> np.ndarray:
    """Reduce every sliding window by repeated doubling. The last step merges two halves that may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = merge(values[:-step], values[step:])
        current_width = current_width + step
    return values
