"""SimHash fingerprinting and near-duplicate search, using only built-in Spark functions.

Each distinct word in a text contributes to 64 per-bit sums, adding its weight where its hash bit is
set and subtracting it elsewhere (Charikar, 2002). Fingerprints within Hamming distance k differ in
at most k blocks, so tables keyed by every combination of all but k blocks find every match (Manku
et al., "Detecting Near-Duplicates for Web Crawling", 2007).
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlens.llm.words import WORD_PATTERN, sanitize_text
from cartlens.operators.joins import lookup_join
from cartlens.session import shuffle_partitions
from cartlens.sources.scratch import materialize

FINGERPRINT_BITS = 64

# Word length is capped at this value and packed into the hash's low bits to survive the sort.
_LENGTH_MASK = 15


def compute_fingerprints(
    docs: DataFrame, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return ``keep_cols`` and the 64-bit ``fingerprint`` of ``text`` for every row of ``docs``.

    Words are lower-cased and weighted by length times ``1 + ln(count)``, which down-weights the
    short, frequent words common to all texts. A fingerprint depends only on its full text. A bit
    whose sum is zero stays unset; a null or blank text has fingerprint 0. Weights are aggregated
    map-side, so only one small row per document is shuffled.

    ``keep_cols`` may contain nulls or duplicates and have any name except ``fingerprint``. Other
    columns are ignored. Duplicate rows are preserved, and empty input gives an empty result.
    """
    text = sanitize_text()
    words = F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)
    terms = docs.select(
        F.struct(*keep_cols).alias("kept"),
        F.xxhash64(text).alias("text_hash"),
        F.sort_array(F.transform(words, _hash_term)).alias("terms"),
    )
    run_ends = (
        "filter(sequence(0, size(terms)), i -> NOT get(terms, i - 1) <=> get(terms, i))"
    )
    runs = terms.withColumn("bounds", F.expr(run_ends)).select(
        "*", F.posexplode_outer("bounds").alias("run", "end")
    )
    # The first boundary does not end a run. It has zero weight and is used to count input rows.
    term = F.get("terms", F.col("end") - 1)
    term_count = F.col("end") - F.get("bounds", F.col("run") - 1)
    # Integer weights make the sums independent of aggregation order.
    weight = (16 * term.bitwiseAND(_LENGTH_MASK) * (1 + F.log(term_count))).cast("long")
    weighted_terms = runs.select(
        "kept",
        "text_hash",
        term_count.isNull().alias("is_first"),
        F.xxhash64(term).alias("bits"),
        F.coalesce(weight, F.lit(0)).alias("weight"),
    )
    fingerprint_sql = " + ".join(
        f"if(sum((2 * (shiftright(bits, {bit}) & 1) - 1) * weight) > 0, shiftleft(1L, {bit}), 0L)"
        for bit in range(FINGERPRINT_BITS)
    )
    fingerprints = weighted_terms.groupBy("kept", "text_hash").agg(
        F.expr(fingerprint_sql).alias("fingerprint"),
        F.count_if("is_first").alias("rows"),
    )
    return _repeat_rows(fingerprints, F.col("rows")).select("kept.*", "fingerprint")


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for equal fingerprints, about 0.5 if unrelated."""
    return 1 - F.bit_count(left.bitwiseXOR(right)) / FINGERPRINT_BITS


def as_hex(fingerprint: Column) -> Column:
    """Format the fingerprint as 16 lower-case hexadecimal digits."""
    return F.lpad(F.lower(F.hex(fingerprint)), FINGERPRINT_BITS // 4, "0")


class HammingSearch:
    """Search ``(doc_id, fingerprint)`` rows for all fingerprints at most ``radius`` bits apart.

    Fingerprints are deduplicated first. Each table is keyed by ``key_blocks`` of ``radius +
    key_blocks`` blocks: the defaults give 20 tables with keys of about 32 bits. A bucket with more
    than ``tile_size`` fingerprints is split into tiles that are compared in separate tasks, so
    nothing is dropped and no task holds an entire skewed bucket. Null fingerprints never match,
    null ids are counted but never reported, duplicate rows each count, and other columns are
    ignored.
    """

    def __init__(
        self, df: DataFrame, radius: int = 3, key_blocks: int = 3, tile_size: int = 512
    ):
        if radius < 0 or key_blocks < 1 or radius + key_blocks > FINGERPRINT_BITS:
            raise ValueError(
                f"Cannot cut {FINGERPRINT_BITS} bits into {radius} + {key_blocks} blocks"
            )
        self._rows = df.select("doc_id", "fingerprint")
        self._radius = radius
        self._key_blocks = key_blocks
        self._tile_size = tile_size
        by_fingerprint = self._rows.dropna(subset="fingerprint").groupBy("fingerprint")
        self._classes = materialize(
            by_fingerprint.agg(
                F.count("*").alias("rows"), F.min("doc_id").alias("first_id")
            )
        )

    def pairs(self) -> DataFrame:
        """Return ``(fingerprint, other, distance)`` once per unequal pair within the radius."""
        matches = self._matches().select(
            "fingerprint", F.explode("near.fingerprint").alias("other")
        )
        distance = F.expr("bit_count(fingerprint ^ other)")
        return matches.filter("fingerprint < other").withColumn("distance", distance)

    def neighbourhoods(self) -> DataFrame:
        """Return ``(fingerprint, n_near, first_near_id)`` per fingerprint, without listing pairs.

        For any row with the fingerprint, ``n_near`` counts the other rows within the radius.
        ``first_near_id`` is the smallest id among those rows and the row itself.
        """
        neighbours = self._matches().selectExpr(
            "fingerprint",
            "aggregate(near.rows, 0L, (total, rows) -> total + rows) AS rows",
            "array_min(near.first_id) AS first_id",
        )
        by_fingerprint = self._classes.unionByName(neighbours).groupBy("fingerprint")
        return by_fingerprint.agg(
            (F.sum("rows") - 1).alias("n_near"),
            F.min("first_id").alias("first_near_id"),
        )

    def _matches(self) -> DataFrame:
        """Return ``(fingerprint, near)`` rows, listing each of a fingerprint's neighbours once."""
        masks = self._masks()

        def is_match(candidate: Column) -> Column:
            diff_bits = candidate["fingerprint"].bitwiseXOR(F.col("fingerprint"))
            matching_masks = F.filter(
                masks, lambda mask: diff_bits.bitwiseAND(mask) == 0
            )
            is_first_table = F.get(matching_masks, 0) == F.col("mask")
            return F.bit_count(diff_bits).between(1, self._radius) & is_first_table

        probes = self._tile_pairs().select(
            "mask", "members", F.explode("probes").alias("fingerprint")
        )
        # Explode a single-element array so that the filter does not re-evaluate the search.
        matches = F.filter(
            F.array(F.filter("members", is_match)), lambda near: F.size(near) > 0
        )
        return probes.select("fingerprint", F.explode(matches).alias("near"))

    def _tile_pairs(self) -> DataFrame:
        """Return ``(mask, probes, members)``, pairing each tile with every tile in its bucket."""
        bucket_cols = ["mask", "key"]
        entries = self._classes.withColumn("mask", F.explode(self._masks()))
        entries = entries.withColumn("key", F.expr("fingerprint & mask"))
        n_tiles = F.ceil(F.col("count") / self._tile_size).alias("tiles")
        buckets = (
            entries.groupBy(*bucket_cols)
            .count()
            .filter("count > 1")
            .select(*bucket_cols, n_tiles)
        )
        tile = F.pmod(F.xxhash64("fingerprint"), "tiles").alias("tile")
        members = F.collect_list(F.struct(*self._classes.columns)).alias("members")
        candidates = lookup_join(entries, materialize(buckets), bucket_cols)
        tiled = materialize(
            candidates.groupBy(*bucket_cols, "tiles", tile).agg(members)
        )

        probes = F.col("members.fingerprint").alias("probes")
        single_tile = tiled.filter("tiles = 1").select("mask", probes, "members")
        other_tile = F.expr("explode(sequence(0, tiles - 1))")
        replicated = tiled.filter("tiles > 1").withColumn("facing", other_tile)
        left = replicated.select(*bucket_cols, "tile", "facing", probes)
        right = replicated.selectExpr(
            *bucket_cols, "facing AS tile", "tile AS facing", "members"
        )
        # The comparison is compute-bound, so data size must not determine the partition count.
        n_partitions = shuffle_partitions(tiled.sparkSession)
        join_keys = [*bucket_cols, "tile", "facing"]
        multi_tile = left.repartition(n_partitions, *join_keys).join(
            right.repartition(n_partitions, *join_keys).hint("merge"), join_keys
        )
        return single_tile.unionByName(multi_tile.select(*single_tile.columns))

    def _masks(self) -> Column:
        """Return each table's key bitmask. Masking is equivalent to moving those blocks first."""
        n_blocks = self._radius + self._key_blocks
        bounds = [FINGERPRINT_BITS * block // n_blocks for block in range(n_blocks + 1)]
        block_masks = [2**end - 2**start for start, end in zip(bounds, bounds[1:])]
        masks = (sum(subset) for subset in combinations(block_masks, self._key_blocks))
        signed = (
            mask - 2**FINGERPRINT_BITS * (mask >> (FINGERPRINT_BITS - 1))
            for mask in masks
        )
        return F.array(*(F.lit(mask).cast("long") for mask in signed))


def _hash_term(word: Column) -> Column:
    length = F.least(F.length(word), F.lit(_LENGTH_MASK))
    return F.xxhash64(word).bitwiseAND(~_LENGTH_MASK).bitwiseOR(length)


def _repeat_rows(df: DataFrame, times: Column, batch_size: int = 2**16) -> DataFrame:
    """Repeat each row ``times`` times, exploding in two stages to keep arrays small."""
    batches = df.withColumn(
        "done", F.explode(F.sequence(F.lit(0), times - 1, F.lit(batch_size)))
    )
    batch = F.sequence(F.lit(1), F.least(times - F.col("done"), F.lit(batch_size)))
    return batches.withColumn("done", F.explode(batch))
