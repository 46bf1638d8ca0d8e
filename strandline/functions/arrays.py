"""NumPy views of Arrow columns for vectorised operations on all characters in a batch."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# K-mer extraction and lookup use about 100 bytes of working memory per character.
CHARS_PER_BATCH = 1 << 18

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)


class CodePointArray(NamedTuple):
    """Concatenated code points of multiple texts; text `i` is `points[offsets[i]:offsets[i + 1]]`."""

    points: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def positions(self) -> np.ndarray:
        """Return each character's zero-based position within its text."""
        return np.arange(len(self.points)) - np.repeat(self.offsets[:-1], self.lengths)

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-character values within each text."""
        non_empty = self.lengths > 0
        sums = np.zeros(len(non_empty), np.int64)
        sums[non_empty] = np.add.reduceat(
            values, self.offsets[:-1][non_empty], dtype=np.int64
        )
        return sums

    def to_arrow(self) -> pa.Array:
        """Convert the texts to an Arrow string array."""
        if self.points.dtype == np.uint8:
            buffers = [
                None,
                pa.py_buffer(self.offsets),
                pa.py_buffer(np.ascontiguousarray(self.points)),
            ]
            return pa.Array.from_buffers(
                pa.large_string(), len(self.offsets) - 1, buffers
            ).cast(pa.string())
        text = self.points.tobytes().decode("utf-32-le")
        return pa.array(
            [text[start:end] for start, end in zip(self.offsets, self.offsets[1:])],
            pa.string(),
        )


def _get_bytes_and_offsets(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_code_points(texts: pa.Array | pa.ChunkedArray) -> CodePointArray:
    """Convert a string column to code points (zero-copy for ASCII). Nulls are treated as empty strings."""
    data, offsets = _get_bytes_and_offsets(texts)
    if data.max(initial=0) < 128:
        return CodePointArray(data, offsets)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    return CodePointArray(
        code_points, lengths_to_offsets(pc.utf8_length(texts).fill_null(0).to_numpy())
    )


def split_batches_by_size(
    batches: Iterable[Rows], max_bytes: int = CHARS_PER_BATCH
) -> Iterator[Rows]:
    """Split batches into zero-copy slices of at most `max_bytes` or a single row, preserving row order."""
    for batch in batches:
        if len(batch) <= 1 or batch.nbytes <= max_bytes:
            yield batch
        else:
            yield from split_batches_by_size(
                [batch[: len(batch) // 2], batch[len(batch) // 2 :]], max_bytes
            )


def map_distinct(func: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    """Apply `func` to the distinct texts in size-limited batches and return one result per input row.

    Nulls are treated as empty strings.
    """
    encoded = texts.fill_null("").dictionary_encode()
    return pa.concat_arrays(
        [func(batch) for batch in split_batches_by_size([encoded.dictionary])]
    ).take(encoded.indices)


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack numbers into binary values split at `offsets`, so each shuffled row can hold thousands of them."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_binary(packed: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack a column produced by `pack_binary` into a flat NumPy array."""
    return np.require(_get_bytes_and_offsets(packed)[0].view(dtype), requirements="A")


def translate(code_points: np.ndarray, table: bytes) -> np.ndarray:
    """Map code points through a 256-byte lookup table; code points above 255 use its last entry."""
    clipped = (
        code_points
        if code_points.dtype == np.uint8
        else np.minimum(code_points, 255).astype(np.uint8)
    )
    return np.frombuffer(clipped.tobytes().translate(table), np.uint8)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([np.zeros(1, np.int64), np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of consecutive equal values, followed by the array length."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def sum_by_key(
    keys: np.ndarray, weights: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in ascending order with their counts or summed weights. Keys must be non-negative."""
    if weights is None and keys.max(initial=0) < len(keys):
        counts = np.bincount(keys)
        return np.flatnonzero(counts), counts[counts > 0]
    if weights is None:
        keys = np.sort(keys)
        run_offsets = find_run_offsets(keys)
        return keys[run_offsets[:-1]], np.diff(run_offsets)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = find_run_offsets(keys)[:-1]
    return keys[starts], np.add.reduceat(weights[order], starts, dtype=np.int64)


def splitmix64(codes: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 function."""
    hashes = codes.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> shift
        hashes *= np.uint64(multiplier)
    hashes ^= hashes >> 31
    return hashes
