"""Document scoring with a hierarchical Pitman-Yor bigram model trained on the corpus.

Every context word has a Chinese restaurant whose dishes are the words that follow it. Each of their
tables is a customer of one parent restaurant, shared by all contexts, which in turn draws uniformly
from the vocabulary and one unknown word. The seating is sampled by blocked Gibbs, and a token's
probability is the average of its predictive probabilities under the last few seatings.

No count is pruned, and nothing that grows with the corpus is collected or broadcast. A sweep
alternates between two partitionings. Bigram shards resample their table counts. Word partitions
aggregate those counts, resample the parent, and sample the auxiliary variables for the next step. A
bigram that occurs once always has one table, so only repeated bigrams are resampled.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.sampling import SEED
from cartlens.llm import bigram_shards
from cartlens.llm.batches import lengths_to_offsets
from cartlens.llm.bigram_shards import SHARD_SCHEMA, Bigrams, sum_by_index
from cartlens.llm.parcels import (
    MESSAGE_SCHEMA,
    concat_field,
    unpack_messages,
    pack,
    messages_to_table,
    unpack,
)
from cartlens.llm.pitman_yor import STRENGTH_GRID, PitmanYorParams, estimate_discount
from cartlens.llm.words import sanitize_text
from cartlens.sources.scratch import materialize, release, replace_materialized

_SEATING_SCHEMA = "shard long, bigrams binary, tables binary"
_REPLY_SCHEMA = f"{MESSAGE_SCHEMA}, totals map<string, array<double>>"
_MIN_SHARDS = 8

# Shards are scored in this many waves, so that only some are duplicated on disk at any time.
_TASK_WAVES = 3


@dataclass(frozen=True)
class Sampling:
    """Gibbs settings: ``burn_in`` sweeps tune hyperparameters, then ``samples`` are averaged."""

    burn_in: int = 3
    samples: int = 3
    seed: int = SEED

    def __post_init__(self):
        if self.burn_in < 0 or self.samples < 1:
            raise ValueError(
                "Sampling needs a burn-in of 0 or more, and at least one sample"
            )


@dataclass(frozen=True)
class _SamplerState:
    """Small global sampler state that is sent to every task."""

    seed: int
    contexts: PitmanYorParams
    parent: PitmanYorParams = PitmanYorParams()
    sweep: int = 0
    tokens: int = 0
    vocabulary: int = 0
    parent_customers: np.ndarray | float = 0.0
    parent_tables: np.ndarray | float = 0.0

    def random(self, key: str) -> np.random.Generator:
        """Return a generator seeded for this sweep and ``key``, so retries are deterministic."""
        return np.random.default_rng([self.seed, self.sweep, *key.encode()])

    def in_parent(self, customers: np.ndarray, tables: np.ndarray | int) -> np.ndarray:
        """Return the parent restaurant's predictive probability for words with these counts."""
        totals = self.parent_customers, self.parent_tables
        return self.parent.predict(
            customers, tables, *totals, 1 / (self.vocabulary + 1)
        )


def score_documents(
    docs: DataFrame,
    held_out: Column,
    sampling: Sampling = Sampling(),
    shard_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Score every row of ``docs``, training on the rows where ``held_out`` is not true.

    Tokens are the words, with A-Z lower-cased, followed by one end token. The result has ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``score``
    (the text's log10 probability), ``perplexity`` per token, and the baseline ``base_score``, the
    log10 probability under an add-one unigram model. A task processes the bigrams of about
    ``shard_bytes`` of text at a time and needs roughly thirty times that in memory. The number of
    shuffled messages is inversely proportional to its square, so increase it for larger corpora.

    A null or blank text has only the end token, and long texts are never truncated. Ids may be
    null, duplicate rows are counted and scored separately, and other columns are ignored. Without
    any training text, both scores are 0. Empty input gives an empty result.
    """
    held_out = F.coalesce(held_out, F.lit(False)).alias("held_out")
    texts = docs.select("doc_id", held_out, sanitize_text().alias("text"))
    total_bytes = (
        texts.agg(F.sum(F.octet_length("text") + F.lit(8).cast("long"))).first()[0] or 0
    )
    n_shards = max(_MIN_SHARDS, total_bytes // shard_bytes)
    # Sort so that a retried task produces the same chunks.
    messages = texts.sortWithinPartitions(*texts.columns).mapInArrow(
        lambda batches: bigram_shards.scatter(batches, n_shards, shard_bytes),
        MESSAGE_SCHEMA,
    )
    merged = messages.groupBy("to").applyInArrow(
        lambda group: bigram_shards.merge(group, n_shards), SHARD_SCHEMA
    )
    shards = materialize(merged)

    seatings, state = _sample_seatings(shards, sampling)
    fitted_shards = shards.drop("once", "twice").join(
        seatings.drop("bigrams").hint("merge"), "shard"
    )
    partial_counts = _map_shards(
        fitted_shards.select(*seatings.columns), _count_sampled_seatings, MESSAGE_SCHEMA
    )
    replies, state = _exchange_word_counts(partial_counts, state, _get_seating_counts)
    partial_scores = []
    for wave in range(_TASK_WAVES):
        inputs = fitted_shards.filter(
            f"shard % {_TASK_WAVES} = {wave}"
        ), replies.filter(f"to % {_TASK_WAVES} = {wave}")
        partial_scores.append(
            materialize(
                _map_shards_with_replies(
                    *inputs, partial(_score_shard, state), MESSAGE_SCHEMA
                )
            )
        )
    release(shards, seatings, replies)

    id_type = texts.schema["doc_id"].dataType.simpleString()
    score_fields = "n_tokens long, n_known double, base_score double, score double"
    gather_schema = f"doc_id {id_type}, held_out boolean, {score_fields}"
    return (
        reduce(DataFrame.union, partial_scores)
        .groupBy("to")
        .applyInArrow(bigram_shards.gather, gather_schema)
        .selectExpr(
            "doc_id",
            "held_out",
            "n_tokens",
            "bigint(n_known) AS n_known",
            f"{state.tokens}L AS train_tokens",
            "base_score",
            "score",
            "pow(10, -score / n_tokens) AS perplexity",
        )
    )


def _sample_seatings(
    shards: DataFrame, sampling: Sampling
) -> tuple[DataFrame, _SamplerState]:
    """Return each shard's repeated bigrams with their sampled table counts, and the final state."""
    n_singletons, n_doubletons = shards.agg(F.sum("once"), F.sum("twice")).first()
    state = _SamplerState(
        sampling.seed,
        PitmanYorParams(
            discount=estimate_discount(n_singletons or 0, n_doubletons or 0)
        ),
    )
    bigrams = shards.select("shard", "bigrams")
    singletons = _map_shards(bigrams, _count_singletons, MESSAGE_SCHEMA).groupBy("to")
    singletons = materialize(
        singletons.applyInArrow(_combine_count_messages, MESSAGE_SCHEMA)
    )
    seatings = materialize(_map_shards(bigrams, _init_seating, _SEATING_SCHEMA))
    for sweep in range(sampling.burn_in + sampling.samples):
        partial_counts = _map_shards(
            seatings, _count_latest_seating, MESSAGE_SCHEMA
        ).union(singletons)
        replies, state = _exchange_word_counts(
            partial_counts, state, _sample_word_weights, tune=sweep < sampling.burn_in
        )
        resample = partial(_resample_seating, state, sampling.samples)
        seatings = replace_materialized(
            seatings,
            _map_shards_with_replies(seatings, replies, resample, _SEATING_SCHEMA),
        )
        release(replies)
    release(singletons)
    return seatings, state


def _map_shards(
    shards: DataFrame, func: Callable[..., pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each shard, passing the shard's columns as keyword arguments."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield from func(**batch.slice(row, 1).to_pylist()[0]).to_batches()

    return shards.mapInArrow(map_batches, schema)


def _map_shards_with_replies(
    shards: DataFrame, replies: DataFrame, func: Callable[..., pa.Table], schema: str
) -> DataFrame:
    """Like ``_map_shards``, but pass the shard's per-word replies as the first argument."""

    def map_shard(shard: pa.Table, parcels: pa.Table) -> pa.Table:
        payloads = unpack_messages(parcels)
        field_names = {name for payload in payloads.values() for name in vars(payload)}
        words = SimpleNamespace(
            **{name: concat_field(payloads, name) for name in field_names}
        )
        return func(words, **shard.to_pylist()[0])

    messages = replies.dropna(subset="to").select("to", "sender", "content")
    return (
        shards.groupBy("shard")
        .cogroup(messages.groupBy("to"))
        .applyInArrow(map_shard, schema)
    )


def _exchange_word_counts(
    partial_counts: DataFrame,
    state: _SamplerState,
    build_reply: Callable[..., dict],
    tune: bool = False,
) -> tuple[DataFrame, _SamplerState]:
    """Sum counts per word, resample the parent, and send ``build_reply``'s arrays to each sender.

    Each word partition also emits a row of totals, which is used to compute the next state.
    """

    def process_partition(parcels: pa.Table) -> pa.Table:
        partition_id, (words, sender_indices) = parcels["to"][
            0
        ].as_py(), _sum_word_counts(parcels)
        new_table_rate = state.parent.draw_openness(
            state.parent_tables, state.random("parent")
        )
        new_table_weights = np.full(
            words.served.shape, new_table_rate / (state.vocabulary + 1)
        )
        rng = state.random(f"home {partition_id}")
        tables = state.parent.draw_tables(
            words.served.ravel(), new_table_weights.ravel(), rng
        )
        words.parent_tables = tables.reshape(words.served.shape)
        reply_fields = build_reply(state, words, rng)
        replies = messages_to_table(
            (
                sender,
                partition_id,
                pack(
                    **{
                        name: values[..., indices]
                        for name, values in reply_fields.items()
                    }
                ),
            )
            for sender, indices in sender_indices.items()
            if sender is not None
        )
        return pa.concat_tables(
            [replies, _build_totals_table(state, words)], promote_options="default"
        )

    results = materialize(
        partial_counts.groupBy("to").applyInArrow(process_partition, _REPLY_SCHEMA)
    )
    exploded_totals = results.select(F.explode("totals")).select(
        "key", F.posexplode("value")
    )
    totals = defaultdict(list)
    for name, _, total in sorted(
        exploded_totals.groupBy("key", "pos").sum("col").collect()
    ):
        totals[name].append(total)
    return results, _advance_state(state, totals, tune) if totals else state


def _build_totals_table(state: _SamplerState, words: SimpleNamespace) -> pa.Table:
    totals = {
        "tokens_and_words": [words.counts.sum(), np.count_nonzero(words.counts)],
        "parent_customers": words.served.sum(axis=1),
        "parent_tables": words.parent_tables.sum(axis=1),
        "once_and_twice": [
            np.sum(words.served[-1] == 1),
            np.sum(words.served[-1] == 2),
        ],
        "strength_fit": state.contexts.strength_fit(words.counts, words.hosted[-1]),
    }
    entries = [(name, np.array(values, float)) for name, values in totals.items()]
    return pa.table(
        {"totals": pa.array([entries], pa.map_(pa.string(), pa.list_(pa.float64())))}
    )


def _advance_state(
    state: _SamplerState, totals: dict[str, list[float]], tune: bool
) -> _SamplerState:
    """Return the next sweep's state. If ``tune``, refit the context strength and parent discount."""
    if tune:
        context_params = replace(
            state.contexts, strength=STRENGTH_GRID[np.argmax(totals["strength_fit"])]
        )
        parent_params = replace(
            state.parent, discount=estimate_discount(*totals["once_and_twice"])
        )
        state = replace(state, contexts=context_params, parent=parent_params)
    n_tokens, vocab_size = map(int, totals["tokens_and_words"])
    return replace(
        state,
        sweep=state.sweep + 1,
        tokens=n_tokens,
        vocabulary=vocab_size,
        parent_customers=np.array(totals["parent_customers"])[:, None],
        parent_tables=np.array(totals["parent_tables"])[:, None],
    )


def _sum_word_counts(
    parcels: pa.Table,
) -> tuple[SimpleNamespace, dict[int | None, np.ndarray]]:
    """Return the totals per word, and the indices of each sender's words in those totals."""
    payloads = unpack_messages(parcels)
    encoded = pa.concat_arrays(
        [payload.words for payload in payloads.values()]
    ).dictionary_encode()
    indices = encoded.indices.to_numpy()
    totals = {"words": encoded.dictionary}
    for name in "counts", "hosted", "served":
        totals[name] = sum_by_index(
            indices, concat_field(payloads, name), len(encoded.dictionary)
        )
    split_offsets = lengths_to_offsets(
        [len(payload.words) for payload in payloads.values()]
    )[1:-1]
    return SimpleNamespace(**totals), dict(
        zip(payloads, np.split(indices, split_offsets))
    )


def _combine_count_messages(parcels: pa.Table) -> pa.Table:
    words, _ = _sum_word_counts(parcels)
    return messages_to_table([(parcels["to"][0].as_py(), None, pack(**vars(words)))])


def _sample_word_weights(
    state: _SamplerState, words: SimpleNamespace, random: np.random.Generator
) -> dict:
    """Sample each word's new-table rate as a context (``openness``) and its weight in the parent."""
    weights = random.gamma(words.served - state.parent.discount * words.parent_tables)
    new_table_rates = state.contexts.draw_openness(words.hosted, random)
    return {
        "weights": weights.astype(np.float32),
        "openness": new_table_rates.astype(np.float32),
    }


def _get_seating_counts(
    _state: _SamplerState, words: SimpleNamespace, _random: np.random.Generator
) -> dict:
    return {name: values for name, values in vars(words).items() if name != "words"}


def _count_singletons(shard: int, bigrams: bytes) -> pa.Table:
    singletons = Bigrams.unpack(bigrams).with_counts(1, 1)
    return messages_to_table(singletons.tallies(singletons.counts[None], shard))


def _init_seating(shard: int, bigrams: bytes) -> pa.Table:
    """Initialise the seating with one table per repeated bigram."""
    repeated = Bigrams.unpack(bigrams).with_counts(2)
    tables = pack(repeated=np.ones_like(repeated.counts)[None])
    return pa.table(
        {"shard": [shard], "bigrams": [pack(**vars(repeated))], "tables": [tables]}
    )


def _count_latest_seating(shard: int, bigrams: bytes, tables: bytes) -> pa.Table:
    return messages_to_table(
        Bigrams.unpack(bigrams).tallies(unpack(tables).repeated[-1:], shard)
    )


def _resample_seating(
    state: _SamplerState,
    keep: int,
    words: SimpleNamespace,
    shard: int,
    bigrams: bytes,
    tables: bytes,
) -> pa.Table:
    """Sample a new seating for the shard's repeated bigrams, retaining the last ``keep`` samples."""
    shard_bigrams = Bigrams.unpack(bigrams)
    new_table_weights = np.zeros(0)
    if len(shard_bigrams.counts):
        parent_probs = state.in_parent(words.weights, 0)
        new_table_weights = (
            words.openness[0, shard_bigrams.contexts]
            * parent_probs[0, shard_bigrams.dishes]
        )
    sampled_tables = state.contexts.draw_tables(
        shard_bigrams.counts, new_table_weights, state.random(f"shard {shard}")
    )
    tables = pack(repeated=np.vstack([unpack(tables).repeated, sampled_tables])[-keep:])
    return pa.table({"shard": [shard], "bigrams": [bigrams], "tables": [tables]})


def _all_table_counts(shard_bigrams: Bigrams, tables: bytes) -> np.ndarray:
    """Return the table count of every bigram, repeated or not, for each sampled seating."""
    repeated = unpack(tables).repeated
    seatings = np.tile(np.minimum(shard_bigrams.counts, 1), (len(repeated), 1))
    seatings[:, shard_bigrams.counts > 1] = repeated
    return seatings


def _count_sampled_seatings(shard: int, bigrams: bytes, tables: bytes) -> pa.Table:
    shard_bigrams = Bigrams.unpack(bigrams)
    return messages_to_table(
        shard_bigrams.tallies(_all_table_counts(shard_bigrams, tables), shard)
    )


def _score_shard(
    state: _SamplerState,
    words: SimpleNamespace,
    shard: int,
    bigrams: bytes,
    postings: bytes,
    tables: bytes,
) -> pa.Table:
    """Compute partial scores for the documents that contain this shard's bigrams."""
    shard_bigrams = Bigrams.unpack(bigrams)
    contexts = shard_bigrams.contexts
    targets = shard_bigrams.dishes
    seatings = _all_table_counts(shard_bigrams, tables)
    parent_probs = state.in_parent(words.served, words.parent_tables)
    context_counts = words.counts[contexts]
    prob_sums = sum(
        state.contexts.predict(
            shard_bigrams.counts,
            seating,
            context_counts,
            context_tables[contexts],
            probs[targets],
        )
        for seating, context_tables, probs in zip(seatings, words.hosted, parent_probs)
    )
    unigram_counts = words.counts[targets]
    scores = {
        "n_known": np.minimum(unigram_counts, 1),
        "base_score": np.log10(
            (unigram_counts + 1) / (state.tokens + state.vocabulary + 1)
        ),
        "score": np.log10(prob_sums / len(seatings)),
    }
    return messages_to_table(bigram_shards.build_chunk_replies(postings, scores, shard))
