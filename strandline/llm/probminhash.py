"""Weighted word shingles, their ProbMinHash signatures and their exact probability Jaccard similarity.

See Ertl, "ProbMinHash: a class of locality-sensitive hash algorithms for the (probability) Jaccard similarity" (2020).
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from strandline.functions.arrays import lengths_to_offsets, find_run_offsets, splitmix64
from strandline.llm.batches import BATCH_ROW_BITS, Words, hash_runs, split_batch

ARRIVALS_PER_BATCH = 1 << 17
MATRIX_CELLS = 1 << 22
_HASH_BITS = 64 - BATCH_ROW_BITS
_STREAM_STEP = np.uint64(0x9E3779B97F4A7C15)


class Shingles(NamedTuple):
    """Each text's distinct shingle hashes in ascending order, weighted by their frequency in that text."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "Shingles":
        """Lower-case and shingle a non-empty array of texts. A text of fewer than `width` words yields one shingle."""
        hashes, weights, sizes = [], [], []
        for batch in split_batch(pa.record_batch({"text": texts})):
            words = Words.of(pc.utf8_lower(batch["text"]))
            widths = np.clip(words.counts, 1, width)
            text_ids, starts = words.windows(widths)
            shingles = (
                hash_runs(words.hashes(), starts, widths[text_ids]) >> BATCH_ROW_BITS
            )
            keys = np.sort(text_ids.astype(np.uint64) << _HASH_BITS | shingles)
            run_offsets = find_run_offsets(keys)
            keys = keys[run_offsets[:-1]]
            hashes.append(keys & np.uint64((1 << _HASH_BITS) - 1))
            weights.append(np.diff(run_offsets).astype(np.float64))
            sizes.append(
                np.bincount(
                    (keys >> _HASH_BITS).astype(np.int64), minlength=batch.num_rows
                )
            )
        return cls(
            np.concatenate(hashes),
            np.concatenate(weights),
            lengths_to_offsets(np.concatenate(sizes)),
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each shingle belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def shares(self) -> np.ndarray:
        """Return the shingle weights, normalised to sum to 1 within each text."""
        text_ids = self.owners()
        return self.weights / np.bincount(text_ids, self.weights)[text_ids]

    def of_text(self, text_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the shingle hashes and weights of one text."""
        span = slice(self.offsets[text_id], self.offsets[text_id + 1])
        return self.hashes[span], self.weights[span]


def compute_signatures(shingles: Shingles, n_registers: int) -> np.ndarray:
    """Compute one signature row per text. A register's collision probability is the probability Jaccard similarity.

    Each shingle seeds a Poisson process whose rate is its weight. Each arrival is assigned to a random register, which
    keeps the shingle with the earliest arrival. A process stops once it passes the largest register time of its text,
    so most shingles of a long text need only one arrival. All active processes advance together, in growing batches.
    """
    n_texts = len(shingles.sizes)
    text_ids = shingles.owners()
    min_arrivals = np.full(n_texts * n_registers, np.inf)
    signatures = np.zeros(n_texts * n_registers, np.uint64)
    active = np.arange(len(text_ids))
    elapsed = np.zeros(len(text_ids))
    n_drawn = 0
    while len(active):
        batch_size = max(1, min(n_drawn, ARRIVALS_PER_BATCH // len(active)))
        seeds = shingles.hashes[active]
        active_text_ids = text_ids[active]
        rate = shingles.weights[active]
        bits = splitmix64(
            np.arange(n_drawn, n_drawn + batch_size, dtype=np.uint64)[:, None]
            * _STREAM_STEP
            + seeds
        )
        intervals = -np.log(((bits >> 24) + 0.5) / (1 << 40))
        intervals[0] += elapsed
        times = np.cumsum(intervals, axis=0)
        arrivals = (times / rate).ravel()
        registers = (
            active_text_ids * n_registers
            + ((bits & 0xFFFFFF) * n_registers >> 24).view(np.int64)
        ).ravel()
        np.minimum.at(min_arrivals, registers, arrivals)
        min_indices = np.flatnonzero(arrivals == min_arrivals[registers])
        signatures[registers[min_indices]] = seeds[min_indices % len(active)]
        still_active = (
            times[-1] / rate
            < min_arrivals.reshape(n_texts, n_registers).max(axis=1)[active_text_ids]
        )
        active = active[still_active]
        elapsed = times[-1][still_active]
        n_drawn = n_drawn + batch_size
    return signatures.reshape(n_texts, n_registers)


def probability_jaccard(shingles: Shingles, left: int, right: int) -> float:
    """Compute the exact probability Jaccard similarity of two texts.

    This is the sum over shared shingles i of 1 / sum_j max(x_j / x_i, y_j / y_i). It equals the standard Jaccard
    similarity if no shingle repeats.
    """
    (hashes_x, weights_x), (hashes_y, weights_y) = shingles.of_text(
        left
    ), shingles.of_text(right)
    positions = np.minimum(np.searchsorted(hashes_y, hashes_x), len(hashes_y) - 1)
    is_shared = hashes_y[positions] == hashes_x
    x = weights_x[is_shared]
    y = weights_y[positions[is_shared]]
    # In ascending order of x / y, the maximum is the y term up to i and the x term after it.
    order = np.argsort(x / y, kind="stable")
    x, y = x[order], y[order]
    return float(
        np.sum(
            1
            / (
                (weights_x.sum() - np.cumsum(x)) / x
                + (weights_y.sum() - y.sum() + np.cumsum(y)) / y
            )
        )
    )


def similarity_upper_bounds(
    shingles: Shingles, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute upper bounds on the pairwise similarity of the `left` and `right` texts, up to float32 rounding.

    If shared shingles make up fractions a and b of two texts' weights, their similarity is at most 1 / (1/a + 1/b - 1).
    """
    n_texts = len(shingles.sizes)
    text_ids = shingles.owners()
    norm_weights = shingles.shares()
    order = np.argsort(shingles.hashes)
    doc_freq = np.diff(find_run_offsets(shingles.hashes[order]))
    order = order[np.repeat(doc_freq > 1, doc_freq)]
    bounds = lengths_to_offsets(doc_freq[doc_freq > 1])
    a, b = np.zeros((2, len(left), len(right)), np.float32)
    chunk_size = max(MATRIX_CELLS // n_texts, 1)
    for start in range(0, len(bounds) - 1, chunk_size):
        chunk = bounds[start : start + chunk_size + 1]
        entries = order[chunk[0] : chunk[-1]]
        matrix = np.zeros((n_texts, len(chunk) - 1), np.float32)
        matrix[
            text_ids[entries], np.repeat(np.arange(len(chunk) - 1), np.diff(chunk))
        ] = norm_weights[entries]
        a += matrix[left] @ np.sign(matrix[right]).T
        b += np.sign(matrix[left]) @ matrix[right].T
    return a * b / np.maximum(a + b - a * b, np.finfo(np.float32).tiny)
