"""Shingle sets and one-permutation MinHash LSH bands for batches of texts.

Each shingle is hashed once. The top bits select one of ``NUM_BINS`` bins, and each bin keeps its
minimum hash (Li et al., "One Permutation Hashing", 2012). An empty bin copies the first non-empty
bin in its own random probe sequence (Shrivastava, "Optimal Densification", 2017).
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartlens.llm.batches import (
    to_binary_array,
    to_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
    to_struct_array,
)
from cartlens.llm.hashing import hash_strings, splitmix64, sum_runs
from cartlens.llm.words import split_words

_BIN_BITS = 8
NUM_BINS = 2**_BIN_BITS


@dataclass(frozen=True)
class ShingleSets:
    """Each text's sorted, distinct 64-bit shingle hashes, stored as a flat array plus set sizes."""

    hashes: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build sets of ``width``-word shingles after ASCII lowercasing.

        A non-blank text with fewer than ``width`` words yields a single shingle.
        """
        words, word_counts = split_words(pc.ascii_lower(texts))
        padded_lengths = np.maximum(word_counts, width)
        word_offsets = lengths_to_offsets(padded_lengths)
        word_hashes = np.zeros(word_offsets[-1] + width, np.uint64)
        word_hashes[concat_ranges(word_offsets[:-1], word_counts)] = hash_strings(words)
        window_hashes = np.zeros(word_offsets[-1], np.uint64)
        for i in range(width):
            window_hashes = splitmix64(
                window_hashes + word_hashes[i : i + len(window_hashes)]
            )
        counts = np.where(word_counts > 0, padded_lengths - width + 1, 0)
        hashes = window_hashes[concat_ranges(word_offsets[:-1], counts)]
        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets):
            hashes[start:end].sort()
        is_first = np.ones(len(hashes) + 1, bool)
        is_first[1:-1] = hashes[1:] != hashes[:-1]
        is_first[offsets] = True
        return cls(hashes[is_first[:-1]], np.diff(np.cumsum(is_first)[offsets]))

    @classmethod
    def from_arrow(cls, serialized: pa.Array) -> "ShingleSets":
        """Deserialise sets produced by ``to_arrow``."""
        data, offsets = to_bytes_and_offsets(serialized)
        return cls(data.view(np.uint64), np.diff(offsets) // 8)

    def to_arrow(self) -> pa.Array:
        """Serialise each set as one binary value."""
        return to_binary_array(self.hashes, 8 * lengths_to_offsets(self.sizes)).cast(
            pa.binary()
        )

    def each(self) -> list[np.ndarray]:
        """Return one array of hashes per set."""
        return [
            self.hashes[start:end]
            for start, end in pairwise(lengths_to_offsets(self.sizes))
        ]

    def digests(self) -> pa.Array:
        """Return a 128-bit digest per set. Identical sets have identical digests."""
        high, low = (
            sum_runs(x, self.sizes) for x in (self.hashes, splitmix64(self.hashes))
        )
        return to_struct_array(high=high.view(np.int64), low=low.view(np.int64))

    def signatures(self) -> np.ndarray:
        """Return a MinHash signature of ``NUM_BINS`` hashes per set.

        Two sets match in a given bin with probability equal to their Jaccard similarity.
        """
        set_indices = np.repeat(np.arange(len(self.sizes)), self.sizes)
        bins = set_indices * NUM_BINS + (self.hashes >> np.uint64(64 - _BIN_BITS)).view(
            np.int64
        )
        min_indices = np.flatnonzero(np.diff(bins, prepend=-1))
        min_hashes = np.zeros(len(self.sizes) * NUM_BINS, np.uint64)
        is_filled = np.repeat(self.sizes == 0, NUM_BINS)
        min_hashes[bins[min_indices]], is_filled[bins[min_indices]] = (
            self.hashes[min_indices],
            True,
        )

        empty_bins = np.flatnonzero(~is_filled)
        # Column b is the probe sequence for bin b. It covers all bins and is the same for every text.
        probe_order = (
            splitmix64(np.arange(NUM_BINS * NUM_BINS))
            .reshape(NUM_BINS, NUM_BINS)
            .argsort(axis=0)
        )
        for probe_offsets in probe_order - np.arange(NUM_BINS):
            source_bins = empty_bins + probe_offsets[empty_bins % NUM_BINS]
            found = is_filled[source_bins]
            min_hashes[empty_bins[found]] = min_hashes[source_bins[found]]
            empty_bins = empty_bins[~found]
        return min_hashes.reshape(-1, NUM_BINS)

    def band_keys(self, rows_per_band: int) -> np.ndarray:
        """Return one LSH bucket key for each band of each set's signature."""
        used_bins = NUM_BINS - NUM_BINS % rows_per_band
        salted_hashes = splitmix64(
            self.signatures()[:, :used_bins] ^ splitmix64(np.arange(used_bins))
        )
        return (
            salted_hashes.reshape(len(self.sizes), -1, rows_per_band)
            .sum(axis=2)
            .view(np.int64)
        )


def rows_per_band(threshold: float, max_miss_rate: float) -> int:
    """Return the largest band size with a false negative rate within ``max_miss_rate``.

    The rate is evaluated for pairs exactly at ``threshold``. Falls back to 1 if no size qualifies.
    """
    band_sizes = range(1, NUM_BINS + 1)
    valid_sizes = (
        rows
        for rows in band_sizes
        if (1 - threshold**rows) ** (NUM_BINS // rows) <= max_miss_rate
    )
    return max(valid_sizes, default=1)
