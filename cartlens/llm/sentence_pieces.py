"""Lossless SentencePiece encoding with sampled segmentations.

All possible segmentations of a text form a lattice. Forward filtering sums the weights of the
paths that reach each position. Backward sampling then draws the pieces from the end, which yields a
path with probability proportional to its weight (Kudo, "Subword Regularization", 2018).

Every path passes through the positions that no piece can span, so texts are split into segments at
those positions and the forward sums are computed once per distinct segment in a batch.
"""

from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.sampling import SEED
from cartlens.llm.batches import (
    to_binary_array,
    to_bytes_and_offsets,
    to_list_array,
    map_slices,
    lengths_to_offsets,
    concat_ranges,
)
from cartlens.llm.hashing import hash_to_uniform
from cartlens.llm.vocabulary import PieceVocabulary
from cartlens.llm.words import sanitize_text

_NO_PIECE = -1

# With at most this many active segments, a per-segment loop is faster than vectorising across them.
_FEW_SEGMENTS = 8


def encode_sampled(
    docs: DataFrame,
    vocabulary: PieceVocabulary,
    key: Sequence[str] = ("doc_id",),
    alpha: float = 0.2,
    seed: int = SEED,
    text: str = "text",
) -> DataFrame:
    """Add ``piece_ids``, a sampled segmentation of the full text, without a shuffle.

    A segmentation is sampled in proportion to its probability to the power ``alpha``: 0 samples
    uniformly, and large values approach the most likely segmentation. The result depends only on
    ``seed``, the ``key`` columns and the text, so it is the same across reruns, retries and
    duplicate rows. Null keys are valid. Texts are not normalised, and out-of-vocabulary characters
    use byte fallback. A null or empty text has no pieces, and empty input gives an empty result.
    Other columns pass through; an existing ``piece_ids`` column is overwritten.
    """
    row_seed = F.xxhash64(F.lit(seed), *key)
    sample = _Lattice(vocabulary, alpha).sample
    return docs.withColumn(
        "piece_ids", map_slices(sample, "array<int>", sanitize_text(text), row_seed)
    )


def decode(
    df: DataFrame,
    vocabulary: PieceVocabulary,
    ids: str = "piece_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Decode piece ids to text in ``output_col``, overwriting any existing column of that name.

    A null list decodes to null. Control pieces, null ids and out-of-vocabulary ids are skipped,
    and invalid UTF-8 bytes become U+FFFD.
    """
    piece_bytes = pa.array([*vocabulary.spellings, b""], pa.large_binary())
    empty_id = len(vocabulary.spellings)
    prefix = b" " * vocabulary.leading_space

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        piece_ids = id_lists.flatten().fill_null(empty_id).to_numpy()
        piece_ids = np.where(
            (piece_ids < 0) | (piece_ids > empty_id), empty_id, piece_ids
        )
        data, offsets = to_bytes_and_offsets(piece_bytes.take(piece_ids))
        text_offsets = offsets[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        raw_texts = to_binary_array(data, text_offsets).to_pylist()
        texts = [raw.removeprefix(prefix).decode(errors="replace") for raw in raw_texts]
        return pc.if_else(id_lists.is_valid(), pa.array(texts, pa.string()), None)

    return df.withColumn(output_col, map_slices(decode_batch, "string", ids))


def log_probabilities(vocabulary: PieceVocabulary) -> np.ndarray:
    """Return the natural log of each piece's probability.

    Unigram scores are already log probabilities. BPE scores are integers that only rank the merges,
    most frequent first like the ids, so ranks are converted to probabilities using Zipf's law.
    """
    scores = vocabulary.scores
    if not np.array_equal(scores, scores.round()):
        return scores
    frequencies = 1 / np.arange(1, len(scores) + 1)
    return np.log(frequencies / frequencies.sum())


class _Lattice:
    """Segmentation lattice whose edges are vocabulary pieces.

    A position's incoming edges are the longest piece that ends there and the chain of its
    ``_shorter`` suffixes, so one piece id per position represents the entire lattice.
    """

    def __init__(self, vocabulary: PieceVocabulary, alpha: float):
        if sum(vocabulary.is_byte) != 256:
            raise ValueError(
                "Lossless encoding needs a vocabulary with all 256 byte pieces"
            )
        piece_bytes = vocabulary.spellings
        # Sort byte pieces first so that a regular piece with the same bytes takes precedence.
        bytes_first = sorted(
            range(len(piece_bytes)), key=lambda i: not vocabulary.is_byte[i]
        )
        piece_to_id = {piece_bytes[i]: i for i in bytes_first if piece_bytes[i]}
        self._leading_space = vocabulary.leading_space
        self._weights = alpha * log_probabilities(vocabulary)
        self._lengths = np.array([len(piece) for piece in piece_bytes])
        self._shorter = np.array(
            [_longest_suffix(piece, piece_to_id) for piece in piece_bytes]
        )
        self._trie = _BackwardTrie(piece_to_id)
        self._spanned = np.zeros((256, 256), bool)
        for left, right in {
            pair for piece in piece_to_id for pair in zip(piece, piece[1:])
        }:
            self._spanned[left, right] = True

    def sample(self, texts: pa.Array, seeds: pa.Array) -> pa.Array:
        """Sample one list of piece ids per text."""
        if self._leading_space:
            prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        data, text_offsets = to_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._spanned[data[:-1], data[1:]]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = to_binary_array(data, boundaries).dictionary_encode()
        distinct_data, offsets = to_bytes_and_offsets(segments.dictionary)

        # A segment of n bytes has n + 1 positions; the extra one comes before its first byte.
        origins = offsets[:-1] + np.arange(len(offsets) - 1)
        lengths = np.diff(offsets)
        symbols = np.insert(
            distinct_data.astype(np.int16), offsets[:-1], _BackwardTrie.BOUNDARY
        )
        longest_ids = self._trie.longest_endings(symbols)
        forward = self._filter_forward(longest_ids, origins, lengths)

        # Each random draw is keyed by the row's seed and the byte offset within that row's text.
        segments_per_text = np.diff(np.searchsorted(boundaries, text_offsets))
        keys = np.repeat(seeds.to_numpy() - text_offsets[:-1], segments_per_text)
        starts, ends = boundaries[:-1], boundaries[1:]
        shifts = origins[segments.indices.to_numpy()] - starts
        sampled_ids = np.full(len(data), _NO_PIECE, np.int32)
        while len(ends) > _FEW_SEGMENTS:
            pieces = self._draw_edges(
                longest_ids, forward, ends + shifts, hash_to_uniform(keys + ends)
            )
            ends = ends - self._lengths[pieces]
            sampled_ids[ends] = pieces
            active = np.flatnonzero(ends > starts)
            starts, ends, shifts, keys = (
                x[active] for x in (starts, ends, shifts, keys)
            )
        # The remaining segments may be very long, so sample an edge into every position at once.
        for start, end, shift, key in zip(starts, ends, shifts, keys):
            pos = np.arange(start + 1, end + 1)
            pieces = self._draw_edges(
                longest_ids, forward, pos + shift, hash_to_uniform(key + pos)
            )
            path = _backtrack(self._lengths[pieces])
            sampled_ids[pos[path] - self._lengths[pieces[path]]] = pieces[path]
        piece_starts = np.flatnonzero(sampled_ids != _NO_PIECE)
        return to_list_array(
            sampled_ids[piece_starts],
            np.diff(np.searchsorted(piece_starts, text_offsets)),
        )

    def _filter_forward(
        self, longest_ids: np.ndarray, origins: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Compute the log total weight of all paths to each position from its segment's origin."""
        forward = np.zeros(len(longest_ids))
        positions, ends = origins + 1, origins + lengths
        while len(positions) > _FEW_SEGMENTS:
            pos, pieces = positions, longest_ids[positions]
            forward[pos] = self._arriving(forward, pos, pieces)
            while len(
                with_suffix := np.flatnonzero(self._shorter[pieces] != _NO_PIECE)
            ):
                pos = pos[with_suffix]
                pieces = self._shorter[pieces[with_suffix]]
                forward[pos] = np.logaddexp(
                    forward[pos], self._arriving(forward, pos, pieces)
                )
            active = positions < ends
            positions = positions[active] + 1
            ends = ends[active]
        incoming_edges = cache(self._edges_into)
        for pos in concat_ranges(positions, ends - positions + 1):
            edge_lengths, weights = incoming_edges(longest_ids[pos])
            forward[pos] = np.logaddexp.reduce(forward[pos - edge_lengths] + weights)
        return forward

    def _edges_into(self, longest_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the lengths and weights of a piece and all its in-vocabulary suffixes."""
        chain = [longest_id]
        while self._shorter[chain[-1]] != _NO_PIECE:
            chain.append(self._shorter[chain[-1]])
        return self._lengths[chain], self._weights[chain]

    def _draw_edges(
        self,
        longest_ids: np.ndarray,
        forward: np.ndarray,
        pos: np.ndarray,
        draws: np.ndarray,
    ) -> np.ndarray:
        """Sample one incoming edge per position, according to its share of the forward weight."""
        pieces = longest_ids[pos]
        sampled_ids, pending = pieces.copy(), np.arange(len(pos))
        while len(pos):
            draws = draws - np.exp(self._arriving(forward, pos, pieces) - forward[pos])
            pieces = self._shorter[pieces]
            active = np.flatnonzero((draws >= 0) & (pieces != _NO_PIECE))
            pending, pos, pieces, draws = (
                x[active] for x in (pending, pos, pieces, draws)
            )
            sampled_ids[pending] = pieces
        return sampled_ids

    def _arriving(
        self, forward: np.ndarray, pos: np.ndarray, pieces: np.ndarray
    ) -> np.ndarray:
        return forward[pos - self._lengths[pieces]] + self._weights[pieces]


def _backtrack(lengths: np.ndarray) -> np.ndarray:
    """Trace a path back from the last position, given each position's incoming edge length."""
    steps = lengths.tolist()
    pos = len(lengths) - 1
    path = []
    while pos >= 0:
        path.append(pos)
        pos -= steps[pos]
    return np.array(path, np.int64)


def _longest_suffix(piece: bytes, ids: dict[bytes, int]) -> int:
    """Return the id of the longest proper suffix. A single character is not split into bytes."""
    if len(piece.decode(errors="replace")) <= 1:
        return _NO_PIECE
    suffixes = (piece[start:] for start in range(1, len(piece)))
    return next(ids[suffix] for suffix in suffixes if suffix in ids)


class _BackwardTrie:
    """Trie of reversed pieces, stored in flat arrays for vectorised traversal.

    The transition from a node on a byte is in slot ``_base[node] + byte``, if the node owns it.
    """

    BOUNDARY = 256

    def __init__(self, ids: dict[bytes, int]):
        edges: list[dict[int, int]] = [{}]
        node_to_piece = {}
        for piece, piece_id in ids.items():
            node = 0
            for byte in reversed(piece):
                node = edges[node].setdefault(byte, len(edges))
                if node == len(edges):
                    edges.append({})
            node_to_piece[node] = piece_id
        self._piece = np.array(
            [node_to_piece.get(node, _NO_PIECE) for node in range(len(edges))]
        )

        min_bytes = np.array([min(children, default=0) for children in edges])
        max_bytes = np.array([max(children, default=-1) for children in edges])
        slot_offsets = self.BOUNDARY + lengths_to_offsets(max_bytes - min_bytes + 1)
        self._base = slot_offsets[:-1] - min_bytes
        self._owner, self._child = np.full(
            (2, slot_offsets[-1] + self.BOUNDARY + 1), -1, np.int32
        )
        for node, children in enumerate(edges):
            for byte, child in children.items():
                slot = self._base[node] + byte
                self._owner[slot], self._child[slot] = node, child

    def longest_endings(self, symbols: np.ndarray) -> np.ndarray:
        """Find the longest piece ending at each byte. ``symbols`` must start with a boundary."""
        longest_ids = np.full(len(symbols), _NO_PIECE)
        ends = np.arange(len(symbols))
        nodes = np.zeros(len(symbols), np.int64)
        depth = 0
        while len(ends):
            slots = self._base[nodes] + symbols[ends - depth]
            active = np.flatnonzero(self._owner[slots] == nodes)
            ends = ends[active]
            nodes = self._child[slots[active]].astype(np.int64)
            pieces = self._piece[nodes]
            matched = np.flatnonzero(pieces != _NO_PIECE)
            longest_ids[ends[matched]] = pieces[matched]
            depth += 1
        return longest_ids
