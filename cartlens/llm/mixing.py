"""Mix data sources to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled on every pass. A document's virtual finish time is
its queue's cumulative word count, including that document, divided by the source's target. Sorting
by finish time interleaves the sources so that the target proportions hold throughout the mix, which
is then truncated at the word budget.

Running totals are range-partitioned, so a source can span any number of tasks and the sources are
never moved to a single partition. Scheduling uses only document sizes; the text is joined back once
the order is known.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.functions.sampling import SEED
from cartlens.llm.identity import content_key, with_documents
from cartlens.llm.words import word_count
from cartlens.operators.joins import lookup_join
from cartlens.operators.ordering import running_totals
from cartlens.sources.scratch import materialize


@dataclass(frozen=True)
class MixConfig:
    """The word budget as a fraction of the corpus, and the maximum occurrences per document."""

    budget_share: float = 1.0
    max_passes: int = 3
    seed: int = SEED

    def __post_init__(self):
        if self.budget_share < 0 or self.max_passes < 1:
            raise ValueError(
                "A mix needs a budget share of 0 or more, and at least one pass"
            )


def repeating_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, cycling ``pattern`` over sources in code point order, nulls last."""
    sources = materialize(docs.select("source").distinct())
    ranked = running_totals(sources, [F.asc_nulls_last("source")], {"rank": F.lit(1)})
    weight = F.lit([float(w) for w in pattern])[
        ((F.col("rank") - 1) % len(pattern)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def mix_documents(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return the sampled rows of ``docs`` in training order, one row per occurrence.

    All input columns are preserved, regardless of name. See ``mix_report`` for the sampling rules.
    """
    doc_sizes = _compute_document_sizes(docs)
    schedule = _build_schedule(
        doc_sizes, *_compute_source_targets(doc_sizes, weights, config), config
    )
    scheduled_docs = with_documents(schedule.select("content", "mixed_words"), docs)
    return scheduled_docs.orderBy("mixed_words").select("document.*")


def mix_report(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Return ``(doc_id, size, source_size, target, taken, source)`` for every row of ``docs``.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns cannot collide with the output.
    ``weights`` needs ``source`` and ``weight``. Sizes are word counts. The budget is allocated by
    weight, with each ``target`` capped at ``max_passes`` times the source size and any excess
    redistributed to the other sources. ``taken`` is the document's size times its number of
    occurrences. Documents are never truncated, each source ends within one document of its target,
    and the mix never exceeds the budget.

    Null sources and ids are treated as regular values. Null or blank texts have size 0 and are never
    sampled, nor are sources without a positive weight. Duplicate rows count as separate documents.
    The seeded shuffle breaks ties in finish time, so results are deterministic. Empty input produces
    an empty result.
    """
    doc_sizes = _compute_document_sizes(docs)
    targets, budget = _compute_source_targets(doc_sizes, weights, config)
    schedule = _build_schedule(doc_sizes, targets, budget, config)
    sampled_words = schedule.groupBy("row").agg(F.sum("size").alias("taken"))
    report = (
        lookup_join(doc_sizes, targets, ["queue"])
        .join(sampled_words, "row", "left")
        .fillna({"taken": 0})
    )
    return report.select(
        "doc_id", "size", "source_size", "target", "taken", "queue.source"
    )


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct("source").alias("queue")


def _compute_document_sizes(docs: DataFrame) -> DataFrame:
    row_id = F.monotonically_increasing_id().alias("row")
    size = word_count().alias("size")
    return materialize(
        docs.select(row_id, "doc_id", content_key(docs), _source_join_key(), size)
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> tuple[DataFrame, float]:
    """Return ``(queue, source_size, target)`` for every source, along with the word budget.

    Uses water-filling: each target is ``words_per_weight`` times the source's weight, capped at its
    capacity. Sources saturate in order of capacity per unit weight. Each possible number of saturated
    sources implies a rate, and the highest rate is the one at which the targets sum to the budget.
    """
    positive_weights = (
        weights.filter("weight > 0")
        .groupBy(_source_join_key())
        .agg(F.sum("weight").alias("weight"))
    )
    source_sizes = doc_sizes.groupBy("queue").agg(F.sum("size").alias("source_size"))
    sources = materialize(source_sizes.join(positive_weights, "queue", "left"))
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    budget = config.budget_share * (total_words or 0)

    weight = F.col("weight").cast("double")
    capacity = config.max_passes * F.col("source_size")
    cumulative_totals = running_totals(
        sources.dropna(subset="weight"),
        [capacity / weight, "queue"],
        {"limits": capacity, "weights": weight},
    )
    remaining_words = budget - (F.col("limits") - capacity)
    remaining_weight = F.greatest(
        F.lit(total_weight) - (F.col("weights") - weight), weight
    )
    words_per_weight = (
        cumulative_totals.agg(F.max(remaining_words / remaining_weight)).first()[0]
        or 0.0
    )
    target = F.least(capacity, words_per_weight * F.coalesce(weight, F.lit(0.0))).alias(
        "target"
    )
    return sources.select("queue", "source_size", target), budget


def _build_schedule(
    doc_sizes: DataFrame, targets: DataFrame, budget: float, config: MixConfig
) -> DataFrame:
    """Return one row per document occurrence, with the inclusive running total ``mixed_words``."""
    eligible = lookup_join(
        doc_sizes.filter("size > 0"), targets.filter("target > 0"), ["queue"]
    )
    num_passes = F.ceil(F.col("target") / F.col("source_size"))
    replicated = eligible.withColumn(
        "pass", F.explode(F.sequence(F.lit(1), num_passes))
    )
    shuffled = replicated.withColumn(
        "draw", F.xxhash64(F.lit(config.seed), "pass", "content")
    )
    size = F.col("size")
    cumulative_words = F.col("sent")
    queued = running_totals(
        shuffled, ["pass", "draw", "row"], {"sent": size}, by=["queue"]
    )
    # Stop each queue at its target so that no source compensates for another's long final document.
    with_finish_times = queued.filter(cumulative_words - size < F.col("target")).select(
        "row",
        "content",
        "size",
        "draw",
        (cumulative_words / F.col("target")).alias("finish_time"),
    )
    sort_keys = ["finish_time", "draw", "row"]
    schedule = running_totals(
        materialize(with_finish_times), sort_keys, {"mixed_words": size}
    )
    return schedule.filter(F.col("mixed_words") <= budget)
