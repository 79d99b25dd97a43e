"""Serialise named arrays into one compressed payload when a row per element would be too large.

Tasks exchange payloads as ``(to, sender, content)`` message rows, which Spark groups by recipient.
"""

import pickle
from collections.abc import Iterable
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

MESSAGE_SCHEMA = "to long, sender long, content binary"

Message = tuple[int, int | None, bytes]


def pack(**fields: object) -> bytes:
    """Serialise and compress the fields. Arrow arrays must contain words without spaces."""
    encoded = {name: _encode_value(value) for name, value in fields.items()}
    return zstandard.compress(pickle.dumps(encoded), level=1)


def unpack(payload: bytes) -> SimpleNamespace:
    """Restore the fields from a payload produced by ``pack``."""
    encoded = pickle.loads(zstandard.decompress(payload))
    return SimpleNamespace(
        **{name: _decode_value(*value) for name, value in encoded.items()}
    )


def messages_to_table(messages: Iterable[Message]) -> pa.Table:
    """Build an Arrow table with one row per message."""
    message_type = pa.struct(
        {"to": pa.int64(), "sender": pa.int64(), "content": pa.binary()}
    )
    return pa.Table.from_struct_array(pa.array(list(messages), message_type))


def unpack_messages(messages: pa.Table) -> dict[int | None, SimpleNamespace]:
    """Unpack one recipient's messages, keyed and sorted by sender for a deterministic order."""
    return {
        row["sender"]: unpack(row["content"])
        for row in messages.sort_by("sender").to_pylist()
    }


def concat_field(payloads: dict[int | None, SimpleNamespace], field: str) -> np.ndarray:
    """Concatenate one field across all payloads returned by ``unpack_messages``."""
    return np.concatenate(
        [vars(payload)[field] for payload in payloads.values()], axis=-1
    )


def _encode_value(value: object) -> tuple[str, object]:
    if isinstance(value, pa.Array):
        word_list = pa.ListArray.from_arrays([0, len(value)], value.cast(pa.string()))
        return "words", pc.binary_join(word_list, " ")[0].as_buffer().to_pybytes()
    if (
        isinstance(value, np.ndarray)
        and value.dtype == np.int64
        and value.min(initial=0) >= 0
    ):
        # Split into byte planes, since grouping bytes by significance compresses much better.
        shifts = range(0, int(value.max(initial=1)).bit_length(), 8)
        return "counts", [(value >> shift).astype(np.uint8) for shift in shifts]
    return "plain", value


def _decode_value(encoding: str, value: object) -> object:
    if encoding == "words":
        return pc.split_pattern(pa.array([value or None], pa.string()), " ").flatten()
    if encoding == "counts":
        return sum(
            plane.astype(np.int64) << 8 * byte_index
            for byte_index, plane in enumerate(value)
        )
    return value
