"""Sparse multinomial logistic regression, trained with follow-the-regularized-leader (FTRL) on parallel shards.

The update rule is FTRL-Proximal (McMahan et al. 2013). Shards train in parallel and their states are averaged after
each epoch (iterative parameter mixing; McDonald, Hall and Mann 2010), so only the model is collected to the driver.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.functions.arrays import lengths_to_offsets, find_run_offsets
from strandline.llm.batches import BATCH_ROW_BITS

ROWS_PER_SHARD = 2500
FEATURE_BITS = 32 - BATCH_ROW_BITS


class SparseRows(NamedTuple):
    """A CSR matrix: row `i` has the features `indices[offsets[i]:offsets[i + 1]]` and the corresponding `values`."""

    indices: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def counting(
        cls, row_indices: np.ndarray, features: np.ndarray, n_rows: int
    ) -> "SparseRows":
        """Count feature occurrences in each row of a batch. Feature indices must fit in FEATURE_BITS bits."""
        keys = np.sort(
            row_indices.astype(np.uint32, copy=False) << FEATURE_BITS
            | features.astype(np.uint32, copy=False)
        )
        run_offsets = find_run_offsets(keys)
        keys = keys[run_offsets[:-1]]
        row_starts = np.searchsorted(
            keys, np.arange(n_rows, dtype=np.uint32) << FEATURE_BITS
        )
        indices = (keys & (1 << FEATURE_BITS) - 1).astype(np.int64)
        return cls(
            indices,
            np.diff(run_offsets).astype(np.float32),
            np.append(row_starts, len(keys)),
        )

    def row(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and values of one row."""
        row_slice = slice(self.offsets[index], self.offsets[index + 1])
        return self.indices[row_slice], self.values[row_slice]

    def keeping(self, mask: np.ndarray) -> "SparseRows":
        """Filter entries by a boolean mask, preserving the number of rows."""
        return SparseRows(
            self.indices[mask],
            self.values[mask],
            lengths_to_offsets(mask)[self.offsets],
        )

    def _row_sums(self, terms: np.ndarray) -> np.ndarray:
        is_nonempty = np.diff(self.offsets) > 0
        sums = np.zeros(len(is_nonempty))
        sums[is_nonempty] = np.add.reduceat(terms, self.offsets[:-1][is_nonempty])
        return sums

    def normalised(self) -> "SparseRows":
        """Return the rows scaled to unit L2 norm."""
        norms = np.sqrt(self._row_sums(self.values**2)).astype(np.float32)
        return self._replace(
            values=self.values / np.repeat(norms, np.diff(self.offsets))
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix with one row per feature."""
        return np.column_stack(
            [self._row_sums(column[self.indices] * self.values) for column in weights.T]
        )


Example = tuple[np.ndarray, np.ndarray, int]


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to log-probabilities along the last axis."""
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-Proximal with learning rate `alpha / (beta + sqrt(sum of squared gradients))` and elastic-net penalties.

    The state has shape (2, features, classes) and holds the adjusted gradient sums and the squared gradient sums.
    """

    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.02
    l2: float = 0.02

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Compute weights from `state`. A weight is exactly zero until its gradient sum exceeds `l1` in magnitude."""
        grad_sums, sq_grad_sums = state
        return (np.clip(grad_sums, -self.l1, self.l1) - grad_sums) / (
            (self.beta + np.sqrt(sq_grad_sums)) / self.alpha + self.l2
        )

    def learn(self, state: np.ndarray, examples: Iterable[Example]) -> None:
        """Update `state` in place for each (indices, values, label) example. An example's indices must be unique."""
        for indices, values, label in examples:
            active_state = state[:, indices]
            weights = self.weights(active_state)
            errors = np.exp(log_softmax(values @ weights))
            errors[label] -= 1
            gradients = values[:, None] * errors
            sq_grad_sums = active_state[1] + gradients**2
            active_state[0] += (
                gradients
                - (np.sqrt(sq_grad_sums) - np.sqrt(active_state[1]))
                / self.alpha
                * weights
            )
            active_state[1] = sq_grad_sums
            state[:, indices] = active_state

    def train(
        self,
        df: DataFrame,
        extract_examples: Callable[[pa.Table], Iterator[Example]],
        state: np.ndarray,
        epochs: int,
    ) -> np.ndarray:
        """Train from `state` on a materialized DataFrame. A hash of `doc_id` determines each row's shard and order."""
        n_shards = max(math.ceil(df.count() / ROWS_PER_SHARD), 1)
        for epoch in range(epochs):
            broadcast_state = df.sparkSession.sparkContext.broadcast(state)

            def train_shard(shard: pa.Table) -> pa.Table:
                local_state = broadcast_state.value.copy()
                self.learn(local_state, extract_examples(shard.sort_by("turn")))
                deltas = (local_state - broadcast_state.value).ravel()
                return pa.table(
                    {"cell": np.flatnonzero(deltas), "change": deltas[deltas != 0]}
                )

            shuffle_key = F.xxhash64("doc_id", F.lit(epoch))
            shards = df.withColumns(
                {"turn": shuffle_key, "shard": F.pmod(shuffle_key, F.lit(n_shards))}
            ).groupBy("shard")
            shard_deltas = shards.applyInArrow(train_shard, "cell long, change float")
            deltas = shard_deltas.groupBy("cell").sum("change").toArrow()
            broadcast_state.unpersist()
            state = state.copy()
            state.ravel()[deltas[0].to_numpy()] += deltas[1].to_numpy() / n_shards
        return state
