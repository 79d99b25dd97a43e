"""Shared utilities for linear text models: sparse features, bounded sampling and an optimiser."""

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.functions.sampling import uniform
from cartlens.llm.batches import to_list_array, to_struct_array

SPARSE_ROW_TYPE = "array<struct<slot: int, value: float>>"


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix with ``height`` rows in coordinate (COO) format, sorted by row.

    ``owners`` holds the row indices and ``slots`` holds the column indices.
    """

    owners: np.ndarray
    slots: np.ndarray
    values: np.ndarray
    height: int

    @classmethod
    def counting(
        cls, row_indices: np.ndarray, col_indices: np.ndarray, num_rows: int
    ) -> "SparseRows":
        """Build a matrix that counts the occurrences of each (row, column) pair."""
        packed_indices, counts = np.unique(
            row_indices << 32 | col_indices, return_counts=True
        )
        return cls(packed_indices >> 32, packed_indices & (2**32 - 1), counts, num_rows)

    @classmethod
    def from_arrow(cls, column: pa.ChunkedArray) -> "SparseRows":
        """Build a matrix from a collected ``SPARSE_ROW_TYPE`` column."""
        rows = column.combine_chunks()
        col_indices, values = (field.to_numpy() for field in rows.flatten().flatten())
        return cls(
            rows.value_parent_indices().to_numpy(),
            col_indices.astype(int),
            values,
            len(rows),
        )

    def to_arrow(self) -> pa.Array:
        """Convert the matrix to a ``SPARSE_ROW_TYPE`` array."""
        entries = to_struct_array(
            slot=self.slots.astype(np.int32), value=self.values.astype(np.float32)
        )
        return to_list_array(entries, self.lengths())

    def lengths(self) -> np.ndarray:
        """Return the number of stored entries in each row."""
        return np.bincount(self.owners, minlength=self.height)

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        return np.bincount(self.owners, self.values * weights[self.slots], self.height)

    def gradient(self, output_grads: np.ndarray, num_features: int) -> np.ndarray:
        """Return the weight gradient, given the loss derivative for each row's dot product."""
        return np.bincount(
            self.slots, self.values * output_grads[self.owners], num_features
        )


def bounded_sample(
    df: DataFrame, keys: Sequence[str], max_rows: int, seed: int
) -> DataFrame:
    """Sample up to ``max_rows`` distinct keys, one row each, independently of partitioning."""
    with_draws = df.select(
        F.struct("*").alias("row"), uniform(keys, seed).alias("draw")
    )
    # Sort only the random draws to avoid moving wide rows to a single partition.
    lowest_draws = with_draws.select("draw").distinct().orderBy("draw").limit(max_rows)
    cutoff = lowest_draws.agg(F.max("draw")).first()[0]
    return (
        with_draws.filter(F.col("draw") <= cutoff)
        .dropDuplicates(["draw"])
        .select("row.*")
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a numerically stable way."""
    return np.exp(-np.logaddexp(0, -logits))


def minimize(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_params: np.ndarray,
    tolerance: float = 1e-6,
) -> np.ndarray:
    """Minimise a loss with L-BFGS until a step's relative improvement is within ``tolerance``.

    ``loss_fn`` returns the loss, which must be non-negative, and its gradient.
    """
    params, (loss, gradient) = initial_params, loss_fn(initial_params)
    history = deque(maxlen=10)
    while True:
        step = -_inverse_hessian_times(gradient, history)
        while not (trial := loss_fn(params + step))[0] <= loss + 1e-4 * (
            gradient @ step
        ):
            step /= 2
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        improvement = loss - trial[0]
        params, (loss, gradient) = params + step, trial
        if improvement <= tolerance * (1 + loss):
            return params


def _inverse_hessian_times(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion over recent (step, gradient difference) pairs."""
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ result / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        result += (alpha - grad_diff @ result / (step @ grad_diff)) * step
    return result
