"""Vectorized 64-bit hash functions that are deterministic across processes and task retries."""

import numpy as np
import pyarrow as pa

from cartlens.llm.batches import to_bytes_and_offsets, lengths_to_offsets, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64)
    mixed += _INCREMENT
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_to_uniform(values: np.ndarray) -> np.ndarray:
    """Map each integer to a deterministic, uniformly distributed value in [0, 1)."""
    return (splitmix64(values) >> np.uint64(11)).view(np.int64) * 2.0**-53


def sum_runs(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each consecutive run of hashes modulo 2**64. An empty run sums to 0."""
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes, out=prefix_sums[1:])
    return np.diff(prefix_sums[lengths_to_offsets(lengths)])


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash each string from its length and its eight-byte blocks, salted by position."""
    data, offsets = to_bytes_and_offsets(strings)
    lengths = np.diff(offsets)
    block_counts = (lengths + 7) // 8
    block_offsets = 8 * concat_ranges(0, block_counts)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    block_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    blocks = block_view[np.repeat(offsets[:-1], block_counts) + block_offsets]
    remaining_bytes = np.repeat(lengths, block_counts) - block_offsets
    blocks &= _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    return sum_runs(splitmix64(blocks ^ splitmix64(remaining_bytes)), block_counts)
