"""Format conversations as token sequences with a loss mask for supervised fine-tuning.

Each conversation is rendered in full and tokenized once, with character offsets. The spans included
in the loss are then mapped to tokens by binary search. Template markers are dedicated tokens, so no
token crosses a text boundary, and message text cannot inject a marker.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from cartlens.llm.batches import (
    to_list_array,
    map_slices,
    concat_ranges,
    iter_slices,
    to_struct_array,
    with_struct_fields,
)
from cartlens.llm.offset_tokenizer import OffsetTokenizer
from cartlens.llm.words import sanitize_text
from cartlens.operators.joins import lookup_join
from cartlens.operators.ordering import running_totals
from cartlens.sources.scratch import materialize

_FORMATTED_SCHEMA = "formatted string, token_ids array<int>, loss_mask array<boolean>"
_DECODED_SCHEMA = "turns array<struct<role: string, text: string>>, loss_text string"

# Use smaller slices: token ids become Python objects, which take far more memory than the text.
_SLICE_BYTES = 2**20


@dataclass(frozen=True)
class Template:
    """Chat template. A turn renders as ``turn_start``, role, ``text_start``, text, ``turn_end``."""

    turn_start: str = "[INST]"
    text_start: str = "[/INST]"
    turn_end: str = "</s>"


class ChatFormat:
    """A chat template paired with a lossless tokenizer, such as a byte-level BPE in a JSON file.

    Markers missing from the vocabulary get the next free ids. In roles and texts, every marker or
    special token is escaped with a backslash after its first character, and backslashes are doubled.
    The loss covers the texts of ``loss_roles``, plus their end marker if ``learn_turn_end`` is set.
    See `OffsetTokenizer` for ``ranks_path``, which only affects performance.
    """

    def __init__(
        self,
        tokenizer_path: str,
        template: Template = Template(),
        loss_roles: Sequence[str] = ("assistant",),
        learn_turn_end: bool = False,
        ranks_path: str | None = None,
    ):
        self._template = template
        self._learned_roles = frozenset(loss_roles)
        self._unlearned_tail = 0 if learn_turn_end else len(template.turn_end)
        self._tokenizer = OffsetTokenizer(tokenizer_path, astuple(template), ranks_path)
        control_tokens = self._tokenizer.controls
        _require_escapable(control_tokens)
        patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in control_tokens
        )
        self._needs_escape = re.compile("|".join([r"\\", *patterns]))
        self._turn = re.compile(
            "(.*?)".join(map(re.escape, astuple(template))), re.DOTALL
        )

    def encode(self, conversations: pa.Array) -> pa.Array:
        """Return the rendered text, token ids and loss mask for each list of turns."""
        texts, token_ids, masks = [], [], []
        for turns in conversations.to_pylist():
            text, loss_spans = self._render(turns)
            ids, token_spans = self._tokenizer.encode(text)
            texts.append(text)
            token_ids.append(ids)
            masks.append(_overlap_mask(token_spans, loss_spans))
        lengths = [len(ids) for ids in token_ids]
        return to_struct_array(
            formatted=pa.array(texts, pa.string()),
            token_ids=to_list_array(
                np.concatenate([np.empty(0, np.int32), *token_ids]), lengths
            ),
            loss_mask=to_list_array(
                np.concatenate([np.empty(0, bool), *masks]), lengths
            ),
        )

    def decode(self, token_ids: pa.Array, loss_masks: pa.Array) -> pa.Array:
        """Decode each list of ids into its turns and the text its mask selects, both unescaped."""
        conversations, loss_texts = [], []
        for ids, mask in zip(token_ids, loss_masks):
            turns = self._turn.findall(self._spell(ids.values))
            conversations.append(
                [(_unescape(role), _unescape(text)) for role, text in turns]
            )
            loss_texts.append(_unescape(self._spell(ids.values.filter(mask.values))))
        turn_type = pa.struct({"role": pa.string(), "text": pa.string()})
        return to_struct_array(
            turns=pa.array(conversations, pa.list_(turn_type)),
            loss_text=pa.array(loss_texts, pa.string()),
        )

    def _render(self, turns: Iterable[dict]) -> tuple[str, list[tuple[int, int]]]:
        """Return the rendered conversation and the ordered character spans included in the loss."""
        turn_start, text_start, turn_end = astuple(self._template)
        parts, spans, length = [], [], 0
        for turn in turns:
            header = turn_start + self._escape(turn["role"]) + text_start
            parts.append(header + self._escape(turn["text"]) + turn_end)
            start = length + len(header)
            length = length + len(parts[-1])
            if turn["role"] in self._learned_roles:
                spans.append((start, length - self._unlearned_tail))
        return "".join(parts), spans

    def _escape(self, text: str) -> str:
        return self._needs_escape.sub(r"\g<0>\\", text)

    def _spell(self, ids: pa.Array) -> str:
        return self._tokenizer.decode(ids.to_numpy())


def format_conversations(
    turns_df: DataFrame, chat_format: ChatFormat, part_bytes: int = 2**20
) -> DataFrame:
    """Map ``(conv_id, turn, role, text)`` to ``(conv_id, part, formatted, token_ids, loss_mask)``.

    Returns one row per conversation, with a null ``part``. A conversation larger than
    ``part_bytes`` is instead split across tasks into rows with ascending ``part``, which concatenate
    to exactly the unsplit row. Splits occur only at turn boundaries, never within a text.

    Turns are ordered by ``turn`` (nulls last), then by role and text. Duplicate rows are separate
    turns. A null role or text is treated as empty, and rows with a null ``conv_id`` form one
    conversation. Other columns are ignored, and empty input produces an empty result.
    """
    order = [F.col("turn").isNull().alias("unnumbered"), "turn"]
    message = F.struct(
        *order, sanitize_text("role").alias("role"), sanitize_text("text").alias("text")
    )
    messages_df = turns_df.select(
        F.struct("conv_id").alias("conversation"), message.alias("message")
    )
    grouped = _with_parts(messages_df, part_bytes).groupBy(
        "conversation.conv_id", "part"
    )
    conversations_df = grouped.agg(
        F.sort_array(F.collect_list("message")).alias("messages")
    )
    encoded = map_slices(
        chat_format.encode, _FORMATTED_SCHEMA, "messages", max_bytes=_SLICE_BYTES
    )
    return with_struct_fields(conversations_df, encoded).drop("messages")


def decode_conversations(formatted_df: DataFrame, chat_format: ChatFormat) -> DataFrame:
    """Add ``turns`` and ``loss_text`` columns decoded from the token ids and loss mask."""
    columns = "token_ids", "loss_mask"
    decoded = map_slices(
        chat_format.decode, _DECODED_SCHEMA, *columns, max_bytes=_SLICE_BYTES
    )
    return with_struct_fields(formatted_df, decoded)


def audit_conversations(formatted_df: DataFrame, chat_format: ChatFormat) -> DataFrame:
    """Compute sizes and SHA-256 digests for each conversation from its decoded tokens.

    ``turns_sha256`` covers each turn's role and text, each followed by a line feed. ``loss_chars``
    and ``loss_sha256`` cover the text selected by the loss mask. Compare them with the source to
    verify that formatting is lossless and the mask selects the right text.
    """
    decoded_df = decode_conversations(formatted_df, chat_format).selectExpr(
        "conv_id",
        "part",
        "bigint(size(turns)) AS n_turns",
        r"array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '') AS transcript",
        "loss_text",
        "bigint(length(loss_text)) AS loss_chars",
        "bigint(length(formatted)) AS formatted_chars",
    )
    unsplit_df = decoded_df.where("part IS NULL").selectExpr(
        "conv_id",
        "n_turns",
        "sha2(transcript, 256) AS turns_sha256",
        "loss_chars",
        "sha2(loss_text, 256) AS loss_sha256",
        "formatted_chars",
    )
    parts_df = decoded_df.where("part IS NOT NULL").repartition("conv_id")
    sorted_df = parts_df.sortWithinPartitions("conv_id", "part")
    compute_digests = partial(_digest_parts, schema=to_arrow_schema(unsplit_df.schema))
    return unsplit_df.unionByName(
        sorted_df.mapInArrow(compute_digests, unsplit_df.schema)
    )


def _with_parts(messages_df: DataFrame, part_bytes: int) -> DataFrame:
    """Add a ``part`` column, which is null unless the conversation exceeds ``part_bytes``."""
    # Add a fixed overhead per turn for its markers, regardless of text length.
    size = (
        F.octet_length("message.role").cast("long")
        + F.octet_length("message.text")
        + 32
    )
    sizes_df = messages_df.groupBy("conversation").agg(F.sum(size).alias("size"))
    oversized_df = materialize(
        sizes_df.where(F.col("size") > part_bytes).select("conversation")
    )
    null_part = F.lit(None).cast("long")
    if oversized_df.isEmpty():
        return messages_df.withColumn("part", null_part)
    unsplit_df = lookup_join(
        messages_df, oversized_df, ["conversation"], "left_anti"
    ).withColumn("part", null_part)
    to_split_df = lookup_join(messages_df, oversized_df, ["conversation"], "left_semi")
    # The row id is a tiebreaker, so even identical turns can fall into different slices.
    numbered_df = materialize(
        to_split_df.withColumn("row", F.monotonically_increasing_id())
    )
    offsets_df = running_totals(
        numbered_df, ["message", "row"], {"end": size}, by=["conversation"]
    )
    part = F.floor((F.col("end") - size) / part_bytes).alias("part")
    return unsplit_df.unionByName(offsets_df.select(*messages_df.columns, part))


def _digest_parts(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Incrementally hash each conversation's sorted parts and sum their sizes."""
    rows = (
        row
        for batch in batches
        for batch_slice in iter_slices(batch)
        for row in batch_slice.to_pylist()
    )
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        sizes = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
        for part in parts:
            turns_hash.update(part["transcript"].encode())
            loss_hash.update(part["loss_text"].encode())
            sizes = {name: size + part[name] for name, size in sizes.items()}
        digests = {
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }
        yield pa.RecordBatch.from_pylist(
            [{"conv_id": conv_id, **sizes, **digests}], schema
        )


def _overlap_mask(
    token_spans: np.ndarray, spans: Sequence[tuple[int, int]]
) -> np.ndarray:
    """Return a boolean mask of the tokens that overlap any span. Both inputs must be sorted."""
    spans = np.array(spans, np.int64).reshape(-1, 2)
    starts = np.searchsorted(token_spans[:, 1], spans[:, 0], "right")
    stops = np.searchsorted(token_spans[:, 0], spans[:, 1], "left")
    mask = np.zeros(len(token_spans), bool)
    mask[concat_ranges(starts, stops - starts)] = True
    return mask


def _unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def _require_escapable(control_tokens: Sequence[str]) -> None:
    """Reject control tokens that cannot be escaped or that an adjacent marker could complete."""
    for token in control_tokens:
        suffixes = tuple(token[start:] for start in range(1, len(token)))
        if (
            not suffixes
            or "\\" in token
            or any(other.startswith(suffixes) for other in control_tokens)
        ):
            raise ValueError(
                f"The control string {token!r} cannot be escaped reversibly"
            )
