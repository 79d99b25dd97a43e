"""Helpers for running vectorized code over a task's Arrow batches, a few megabytes at a time."""

from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Intermediate arrays take roughly 20 times the size of the text slice.
SLICE_BYTES = 4 * 2**20

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to the size of one slice, unless the session already sets a limit.

    Each batch is held off-heap in the JVM and again in Python, and gets sliced anyway. Spark closes
    a batch one row past the limit, so the limit is set somewhat below the slice size.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, SLICE_BYTES * 3 // 4)


def iter_slices(rows: Rows, max_bytes: int = SLICE_BYTES) -> Iterator[Rows]:
    """Yield consecutive slices of at most ``max_bytes``. An oversized row gets its own slice."""
    if len(rows) > 1 and rows.nbytes > max_bytes:
        yield from iter_slices(rows[: len(rows) // 2], max_bytes)
        yield from iter_slices(rows[len(rows) // 2 :], max_bytes)
    elif len(rows):
        yield rows


def map_slices(
    function: Callable[..., pa.Array],
    result_type: str,
    *columns: Column | str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``function`` as an Arrow UDF mapping one array per column to one value per row."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_slices(batch, max_bytes):
                yield function(*batch_slice.flatten())

    return F.arrow_udf(apply, result_type)(F.struct(*columns))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name."""
    field_names = df.select(struct).schema[0].dataType.names
    return df.withColumns({name: struct[name] for name in field_names})


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from equal-length field arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split the values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the strings and their offsets into those bytes."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array from bytes and offsets. Inverse of ``to_bytes_and_offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
