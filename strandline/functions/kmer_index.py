"""An inverted index of k-mer codes that fits in a single task, stored as plain arrays for portable pickling."""

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from strandline.functions.arrays import (
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    splitmix64,
    sum_by_key,
)

PAIRS_PER_STEP = 500_000
LOW_HALF = 0xFFFFFFFF


class Lists(NamedTuple):
    """Posting lists (`owners[start:start + size]`), one per distinct code in each query text, ordered by text."""

    texts: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    def take(self, selection: np.ndarray | slice) -> "Lists":
        return Lists(
            self.texts[selection], self.starts[selection], self.sizes[selection]
        )

    def votes(self, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scan all postings and return the sorted `text << 32 | owner` keys and the number of lists containing each."""
        return sum_by_key(
            np.repeat(self.texts, self.sizes) << 32
            | owners[concat_ranges(self.starts, self.sizes)]
        )

    def hold(self, owners: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Check whether each posting list contains its target owner, using binary search."""
        low, sizes = self.starts, self.sizes
        while sizes.max(initial=0) > 1:
            half = sizes >> 1
            low = np.where(owners[low + half] <= targets, low + half, low)
            sizes = sizes - half
        return owners[low] == targets


def build_index(owners: np.ndarray, codes: np.ndarray) -> dict:
    """Build an inverted index of sorted code hashes, a hash-prefix directory and a posting list of owners per hash."""
    hashes, slots = np.unique(splitmix64(codes), return_inverse=True)
    postings, _ = sum_by_key(slots << 32 | owners)
    n_bits = len(hashes).bit_length() + 1
    directory = lengths_to_offsets(
        np.bincount((hashes >> (64 - n_bits)).view(np.int64), minlength=1 << n_bits)
    )
    return {
        "shift": 64 - n_bits,
        "directory": directory.astype(np.int32),
        # Append a sentinel hash with an empty posting list to keep lookups in bounds.
        "hashes": np.append(hashes, ~np.uint64(0)),
        "starts": np.append(find_run_offsets(postings >> 32), len(postings)).astype(
            np.int32
        ),
        "owners": (postings & LOW_HALF).astype(np.int32),
    }


def _lookup_codes(index: dict, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the input positions of the codes found in the index, and their index slots."""
    hashes = splitmix64(codes)
    slots = index["directory"][(hashes >> index["shift"]).view(np.int64)]
    slot_hashes = index["hashes"][slots]
    pending = np.flatnonzero(slot_hashes < hashes)
    while len(pending):
        slots[pending] += 1
        slot_hashes[pending] = index["hashes"][slots[pending]]
        pending = pending[slot_hashes[pending] < hashes[pending]]
    matched = np.flatnonzero(slot_hashes == hashes)
    return matched, slots[matched]


def iter_posting_lists(
    index: dict, texts: np.ndarray, codes: np.ndarray
) -> Iterator[Lists]:
    """Yield the posting lists for the texts' codes, batching by text to bound memory use even for long lists."""
    matched, slots = _lookup_codes(index, codes)
    hits, _ = sum_by_key(texts[matched] << 32 | slots)
    slots = hits & LOW_HALF
    starts = index["starts"][slots]
    lists = Lists(hits >> 32, starts, index["starts"][slots + 1] - starts)
    text_offsets = find_run_offsets(lists.texts)
    batch_offsets = text_offsets[
        find_run_offsets(
            lengths_to_offsets(lists.sizes)[text_offsets[:-1]] // PAIRS_PER_STEP
        )
    ]
    return map(lists.take, itertools.starmap(slice, itertools.pairwise(batch_offsets)))
