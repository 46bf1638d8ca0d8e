"""Vectorised word splitting and hashing over Arrow batches of text."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from strandline.functions.arrays import lengths_to_offsets, concat_ranges, splitmix64

MAX_BATCH_BYTES = 1 << 20
BATCH_ROW_BITS = 12
MAX_BATCH_ROWS = 1 << BATCH_ROW_BITS
# The base of the rolling hash. It is odd, so that it has an inverse modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15


def split_batch(
    batch: pa.RecordBatch, target_bytes: int = MAX_BATCH_BYTES, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Yield slices of a batch, each ending at MAX_BATCH_ROWS rows or once `column` reaches `target_bytes`."""
    offsets = lengths_to_offsets(
        pc.binary_length(batch[column]).fill_null(0).to_numpy()
    )
    start = 0
    while start < batch.num_rows:
        stop = min(
            int(np.searchsorted(offsets, offsets[start] + target_bytes)),
            start + MAX_BATCH_ROWS,
        )
        yield batch[start:stop]
        start = stop


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = MAX_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Apply `split_batch` to a task's batches, then release unused memory to the OS because the worker is reused."""
    for batch in batches:
        yield from split_batch(batch, target_bytes)
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes. Nulls hash as empty strings."""
    values = (
        strings.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    )
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def hash_runs(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Return an order-sensitive, position-independent rolling hash of each run `hashes[start:start + length]`."""
    powers = np.cumprod(np.full(len(hashes), _HASH_BASE, np.uint64))
    inverse_powers = np.cumprod(
        np.full(len(hashes), pow(_HASH_BASE, -1, 1 << 64), np.uint64)
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    return splitmix64(
        (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverse_powers[starts]
    )


class Words(NamedTuple):
    """Dictionary-encoded words. Text `i` is `codes[offsets[i]:offsets[i + 1]]`, as indices into `vocabulary`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace (space and U+0009 to U+000D). Null texts have no words."""
        parts = pc.ascii_split_whitespace(texts.fill_null(""))
        flat_parts = parts.flatten()
        is_word = pc.binary_length(flat_parts).to_numpy() > 0
        encoded = flat_parts.filter(is_word).dictionary_encode()
        offsets = lengths_to_offsets(is_word)[
            lengths_to_offsets(parts.value_lengths().to_numpy())
        ]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return the hash of every word."""
        return hash_strings(self.vocabulary)[self.codes]

    def windows(self, width: int | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every sliding window of `width` words within a text."""
        n_windows = np.maximum(self.counts - width + 1, 0)
        return np.repeat(np.arange(len(n_windows)), n_windows), concat_ranges(
            self.offsets[:-1], n_windows
        )

    def joined(self, word_indices: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Join the words of each slice `word_indices[offsets[i]:offsets[i + 1]]` with single spaces."""
        word_lists = pa.LargeListArray.from_arrays(
            offsets, self.vocabulary.take(self.codes[word_indices])
        )
        return pc.binary_join(word_lists, pa.scalar(" ", self.vocabulary.type))
