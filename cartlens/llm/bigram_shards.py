"""Partition a corpus's bigrams into bounded-size shards, with an inverted index to the documents.

Each task splits its documents into chunks and routes each distinct bigram in a chunk to a shard by
hashing both words, which spreads frequent words across all shards. A bigram is sent with its
postings: the documents in the chunk that contain it. A long posting list is replaced by a single
placeholder document, and the chunk's manifest (stored under ``rosters``) maps the placeholder back
to the real documents. A chunk therefore sends only a few postings per bigram, however frequent.

Words are compared by string value; hashes are used only for partitioning.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

from cartlens.llm.batches import lengths_to_offsets, concat_ranges, iter_slices
from cartlens.llm.hashing import hash_strings, splitmix64
from cartlens.llm.parcels import (
    Message,
    concat_field,
    unpack_messages,
    pack,
    messages_to_table,
    unpack,
)
from cartlens.llm.words import Words

SHARD_SCHEMA = "shard long, bigrams binary, postings binary, once long, twice long"

# Ends every text and is the context of its first word. Cannot collide with a lowercased word.
_BOUNDARY_TOKEN = "END"

_MAX_POSTINGS = 8


def iter_runs(keys: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Yield each distinct value of a sorted array with the slice it occupies."""
    values, starts, counts = np.unique(keys, return_index=True, return_counts=True)
    return (
        (int(key), slice(start, start + count))
        for key, start, count in zip(values, starts, counts)
    )


def sum_by_index(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum integer values grouped by index, row by row if ``values`` is multidimensional."""
    if values.ndim > 1:
        return np.stack([sum_by_index(indices, row, size) for row in values])
    return np.bincount(indices, values, size).astype(np.int64)


@dataclass(frozen=True)
class Bigrams:
    """Distinct bigrams with their ``counts`` in the training texts.

    ``contexts`` and ``dishes`` are the indices in ``words`` of each bigram's first and second word.
    ``homes`` holds the shard that aggregates each word's totals, in ascending order.
    """

    words: pa.Array
    homes: np.ndarray
    contexts: np.ndarray
    dishes: np.ndarray
    counts: np.ndarray

    @classmethod
    def unpack(cls, payload: bytes) -> "Bigrams":
        """Deserialize bigrams from their packed fields."""
        return cls(**vars(unpack(payload)))

    def with_counts(self, min_count: int, max_count: float = np.inf) -> "Bigrams":
        """Filter to bigrams with a count in the inclusive range, and drop unused words."""
        in_range = (self.counts >= min_count) & (self.counts <= max_count)
        word_ids = np.stack([self.contexts[in_range], self.dishes[in_range]])
        is_used = np.bincount(word_ids.ravel(), minlength=len(self.words)) > 0
        contexts, next_words = (np.cumsum(is_used) - 1)[word_ids]
        words = self.words.filter(is_used)
        return Bigrams(
            words, self.homes[is_used], contexts, next_words, self.counts[in_range]
        )

    def tallies(
        self, table_counts: np.ndarray, sender: int | None
    ) -> Iterator[Message]:
        """Yield each word's local count and its context and next-word table counts to its shard.

        ``table_counts`` has a row per Chinese restaurant process seating and a column per bigram.
        """
        n_words = len(self.words)
        counts = sum_by_index(self.dishes, self.counts, n_words)
        context_tables = sum_by_index(self.contexts, table_counts, n_words)
        word_tables = sum_by_index(self.dishes, table_counts, n_words)
        for shard_id, run in iter_runs(self.homes):
            totals = {
                "counts": counts[run],
                "hosted": context_tables[:, run],
                "served": word_tables[:, run],
            }
            yield shard_id, sender, pack(words=self.words[run], **totals)


def scatter(
    batches: Iterator[pa.RecordBatch], n_shards: int, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Convert a task's ``(doc_id, held_out, text)`` rows into messages for the shards."""
    chunks = (chunk for batch in batches for chunk in iter_slices(batch, chunk_bytes))
    for chunk_id, chunk in enumerate(chunks, TaskContext.get().partitionId() << 32):
        yield from messages_to_table(
            _build_chunk_messages(chunk, chunk_id, n_shards)
        ).to_batches()


def merge(parcels: pa.Table, n_shards: int) -> pa.Table:
    """Merge a shard's messages into one row holding its bigrams and postings with frequencies."""
    is_manifest = pc.is_null(parcels["sender"])
    manifests = parcels["content"].filter(is_manifest).to_pylist()
    payloads = unpack_messages(parcels.filter(pc.invert(is_manifest)))
    bigrams, bigram_ids = _merge_bigrams(payloads, n_shards)
    row = {
        "shard": parcels["to"][0].as_py(),
        "bigrams": pack(**vars(bigrams)),
        "postings": _pack_postings(payloads, bigram_ids, manifests),
        "once": np.sum(bigrams.counts == 1),
        "twice": np.sum(bigrams.counts == 2),
    }
    return pa.Table.from_pylist([row])


def build_chunk_replies(
    postings: bytes, values: dict[str, np.ndarray], sender: int
) -> Iterator[Message]:
    """Yield messages to each chunk with its manifest and per-document sums of the bigram values."""
    postings = unpack(postings)
    offsets = lengths_to_offsets(postings.readers_per_chunk)
    sums = {}
    for name, bigram_values in values.items():
        weights = np.repeat(bigram_values, postings.spread) * postings.times
        sums[name] = np.bincount(postings.readers, weights).astype(bigram_values.dtype)
    for chunk_id, run in zip(postings.chunks, map(slice, offsets, offsets[1:])):
        chunk_sums = {name: all_sums[run] for name, all_sums in sums.items()}
        yield chunk_id, sender, pack(doc_gaps=postings.doc_gaps[run], **chunk_sums)
    for manifest in postings.rosters:
        yield unpack(manifest).chunk, None, manifest


def gather(parcels: pa.Table) -> pa.Table:
    """Return a chunk's documents with totals of the values passed to ``build_chunk_replies``."""
    payloads = unpack_messages(parcels)
    manifest = payloads.pop(None)
    docs = np.concatenate(
        [np.cumsum(vars(payload).pop("doc_gaps")) for payload in payloads.values()]
    )
    result = manifest.documents
    n_docs = len(manifest.documents)
    for name in vars(next(iter(payloads.values()))):
        sums = np.bincount(docs, concat_field(payloads, name), n_docs)
        placeholder_weights = np.repeat(sums[n_docs:], manifest.spread) * manifest.times
        totals = sums[:n_docs] + np.bincount(manifest.docs, placeholder_weights, n_docs)
        result = result.append_column(name, pa.array(totals))
    return result


@dataclass(frozen=True)
class _Postings:
    """A chunk's inverted index. Each bigram has ``spread`` entries in ``docs`` and ``times``."""

    contexts: np.ndarray
    dishes: np.ndarray
    spread: np.ndarray
    docs: np.ndarray
    times: np.ndarray

    @classmethod
    def of(cls, words: Words) -> "_Postings":
        shape = len(words.distinct), len(words.distinct), len(words.per_text)
        posting_keys = np.ravel_multi_index(
            (np.roll(words.codes, 1), words.codes, words.owners), shape
        )
        posting_keys, term_freqs = np.unique(posting_keys, return_counts=True)
        bigram_keys, doc_freqs = np.unique(posting_keys // shape[2], return_counts=True)
        return cls(
            *divmod(bigram_keys, shape[1]),
            doc_freqs,
            posting_keys % shape[2],
            term_freqs
        )


def _build_chunk_messages(
    chunk: pa.RecordBatch, chunk_id: int, n_shards: int
) -> Iterator[Message]:
    vocab, documents, postings = _read_chunk(chunk)
    doc_freqs = postings.spread
    docs = postings.docs
    term_freqs = postings.times
    starts = lengths_to_offsets(doc_freqs)[:-1]
    counts = np.add.reduceat(
        term_freqs * ~chunk["held_out"].to_numpy(False)[docs], starts
    )

    frequent_ids = np.flatnonzero(doc_freqs > _MAX_POSTINGS)
    replaced_indices = concat_ranges(starts[frequent_ids], doc_freqs[frequent_ids])
    manifest = pack(
        chunk=chunk_id,
        documents=documents,
        spread=doc_freqs[frequent_ids],
        docs=docs[replaced_indices],
        times=term_freqs[replaced_indices],
    )
    docs[starts[frequent_ids]] = len(documents) + np.arange(len(frequent_ids))
    term_freqs[starts[frequent_ids]] = doc_freqs[frequent_ids] = 1

    hashes = hash_strings(vocab)
    shard_ids = (
        splitmix64(splitmix64(hashes)[postings.contexts] + hashes[postings.dishes])
        % n_shards
    )
    shard_ids = shard_ids.astype(np.min_scalar_type(n_shards))
    # The manifest can be stored on any shard that receives bigrams from this chunk.
    yield int(shard_ids[len(shard_ids) // 2]), None, manifest
    shard_order = np.argsort(shard_ids, kind="stable")
    for shard_id, run in iter_runs(shard_ids[shard_order]):
        bigram_ids = shard_order[run]
        posting_indices = concat_ranges(starts[bigram_ids], doc_freqs[bigram_ids])
        payload = pack(
            contexts=vocab.take(postings.contexts[bigram_ids]),
            dishes=vocab.take(postings.dishes[bigram_ids]),
            counts=counts[bigram_ids],
            spread=doc_freqs[bigram_ids],
            docs=docs[posting_indices],
            times=term_freqs[posting_indices],
        )
        yield shard_id, chunk_id, payload


def _read_chunk(chunk: pa.RecordBatch) -> tuple[pa.Array, pa.Table, _Postings]:
    """Return a chunk's vocabulary, its documents without the text column, and its postings."""
    texts = pc.ascii_lower(chunk["text"]).cast(pa.string())
    words = Words.of(pc.binary_join_element_wise(texts, _BOUNDARY_TOKEN, " "))
    # Copy the rows, because serializing a slice would include the buffers of its whole batch.
    documents = pa.table(chunk.drop_columns("text").take(np.arange(len(chunk))))
    documents = documents.append_column("n_tokens", [words.per_text])
    return words.distinct, documents, _Postings.of(words)


def _merge_bigrams(
    payloads: dict[int, SimpleNamespace], n_shards: int
) -> tuple[Bigrams, np.ndarray]:
    """Return the merged bigrams of all chunks and each input bigram's index in the result."""
    word_arrays = (
        vars(payload).pop(field)
        for field in ("contexts", "dishes")
        for payload in payloads.values()
    )
    encoded = pa.chunked_array(word_arrays).dictionary_encode().combine_chunks()
    word_shards = (hash_strings(encoded.dictionary) % n_shards).view(np.int64)
    sort_keys = [("home", "ascending"), ("word", "ascending")]
    order = pc.sort_indices(
        pa.table({"home": word_shards, "word": encoded.dictionary}), sort_keys
    ).to_numpy()
    shape = len(order), len(order)
    keys = np.ravel_multi_index(
        np.argsort(order)[encoded.indices.to_numpy()].reshape(2, -1), shape
    )
    keys, bigram_ids = np.unique(keys, return_inverse=True)
    counts = sum_by_index(bigram_ids, concat_field(payloads, "counts"), len(keys))
    words = encoded.dictionary.take(order)
    return (
        Bigrams(words, word_shards[order], *np.unravel_index(keys, shape), counts),
        bigram_ids,
    )


def _pack_postings(
    payloads: dict[int, SimpleNamespace], bigram_ids: np.ndarray, manifests: list[bytes]
) -> bytes:
    """Serialize the postings of all chunks in merged bigram order.

    Referenced documents are numbered consecutively across chunks in ``readers``. Their original
    indices within each chunk are delta-encoded in ``doc_gaps`` for better compression.
    """
    chunk_docs = [
        np.unique(vars(payload).pop("docs"), return_inverse=True)
        for payload in payloads.values()
    ]
    doc_counts = np.array([len(docs) for docs, _ in chunk_docs], np.int64)
    doc_numbers = [
        offset + inverse
        for offset, (_, inverse) in zip(lengths_to_offsets(doc_counts), chunk_docs)
    ]
    posting_bigram_ids = np.repeat(bigram_ids, concat_field(payloads, "spread"))
    bigram_order = np.argsort(posting_bigram_ids, kind="stable")
    return pack(
        spread=np.bincount(posting_bigram_ids),
        readers=np.concatenate(doc_numbers)[bigram_order],
        times=concat_field(payloads, "times")[bigram_order],
        chunks=list(payloads),
        readers_per_chunk=doc_counts,
        doc_gaps=np.concatenate([np.diff(docs, prepend=0) for docs, _ in chunk_docs]),
        rosters=manifests,
    )
