"""MaxScore search for the entry that shares the most k-mers with a query text (Turtle and Flood 1995).

Pruning avoids scanning every posting list. To reach a score threshold, an entry can miss only a limited number of the
query's lists, so it must appear among the shortest ones, which are scanned in full. Long lists, from motifs shared by
many entries, are searched only for candidates that can still match or exceed the threshold. The threshold comes from
the top-scoring entry in the lists of the rarest k-mers, or from another part of the catalogue.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from strandline.functions.arrays import (
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
)
from strandline.functions.kmer_index import LOW_HALF, Lists, iter_posting_lists

# Number of shortest posting lists scanned per text to pick the candidate that sets the initial score threshold.
PROBED_LISTS = 16
# Hits an entry needs to become a candidate. Lists beyond the minimum are scanned to allow this stricter filter.
ENTRY_VOTES = 3
# Approximate cost of one binary search in a posting list, measured in scanned postings.
SEARCH_COST = 3
# If a text's average posting list length is below this, a full scan is cheaper than pruning.
MIN_PRUNED_LENGTH = 8


class BestMatches(NamedTuple):
    """Per-text results: the best owner (lowest ID on ties), its score, and the total and visited posting counts."""

    texts: np.ndarray
    owners: np.ndarray
    scores: np.ndarray
    n_postings: np.ndarray
    n_visited: np.ndarray


def _select_best_pairs(
    pairs: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top-scoring (text, owner) pair and its score for each text."""
    starts = find_run_offsets(pairs >> 32)[:-1]
    best = np.maximum.reduceat(scores << 32 | (~pairs & LOW_HALF), starts)
    return pairs[starts] & ~LOW_HALF | ~best & LOW_HALF, best >> 32


class _MaxScoreSearch:
    """MaxScore search over a batch of zero-indexed texts, tracking the postings scanned or searched for each."""

    def __init__(self, owners: np.ndarray, n_texts: int):
        self.owners = owners
        self.n_visited = np.zeros(n_texts, np.int64)

    def _per_text(
        self, texts: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(texts, weights, len(self.n_visited)).astype(np.int64)

    def read(self, lists: Lists) -> tuple[np.ndarray, np.ndarray]:
        self.n_visited += self._per_text(lists.texts, lists.sizes)
        return lists.votes(self.owners)

    def votes_for(self, pairs: np.ndarray, lists: Lists) -> np.ndarray:
        """Count the lists containing each candidate pair, using the cheaper of a scan or binary search per list."""
        n_candidates = self._per_text(pairs >> 32)
        is_short = lists.sizes <= SEARCH_COST * n_candidates[lists.texts]
        long_lists = lists.take(~is_short)
        pair_indices = concat_ranges(
            lengths_to_offsets(n_candidates)[long_lists.texts],
            n_candidates[long_lists.texts],
        )
        lookups = long_lists.take(
            np.repeat(np.arange(len(long_lists.texts)), n_candidates[long_lists.texts])
        )
        self.n_visited += self._per_text(lookups.texts)
        hits = np.bincount(
            pair_indices[lookups.hold(self.owners, pairs[pair_indices] & LOW_HALF)],
            minlength=len(pairs),
        )
        scanned_pairs, counts = self.read(lists.take(is_short))
        _, matched_indices, scan_indices = np.intersect1d(
            pairs, scanned_pairs, assume_unique=True, return_indices=True
        )
        hits[matched_indices] += counts[scan_indices]
        return hits

    def pruned(
        self, lists: Lists, min_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate pairs and exact scores, including every best match that meets its text's minimum score."""
        lists = lists.take(np.argsort(lists.texts << 32 | lists.sizes, kind="stable"))
        n_lists = self._per_text(lists.texts)
        rank = concat_ranges(np.zeros_like(n_lists), n_lists)
        seed_pairs, scores = _select_best_pairs(
            *self.read(lists.take(rank < PROBED_LISTS))
        )
        scores += self.votes_for(seed_pairs, lists.take(rank >= PROBED_LISTS))
        max_misses = n_lists - np.maximum(
            min_scores, self._per_text(seed_pairs >> 32, scores)
        )

        n_processed = np.minimum(max_misses + ENTRY_VOTES, n_lists)
        batch_size = PROBED_LISTS
        pairs, scores = self.read(lists.take(rank < n_processed[lists.texts]))
        while True:
            can_reach_threshold = scores >= (n_processed - max_misses)[pairs >> 32]
            pairs = pairs[can_reach_threshold]
            scores = scores[can_reach_threshold]
            if (n_processed == n_lists).all():
                return pairs, scores
            relative_rank = rank - n_processed[lists.texts]
            scores += self.votes_for(
                pairs, lists.take((relative_rank >= 0) & (relative_rank < batch_size))
            )
            n_processed = np.minimum(n_processed + batch_size, n_lists)
            batch_size = 4 * batch_size


def find_best_matches(
    index: dict, texts: np.ndarray, codes: np.ndarray, min_scores: np.ndarray
) -> Iterator[BestMatches]:
    """Find the owner sharing the most distinct codes with each text. The score is 0 if none meets the text's minimum."""
    for lists in iter_posting_lists(index, texts, codes):
        offsets = find_run_offsets(lists.texts)
        text_ids, n_lists = lists.texts[offsets[:-1]], np.diff(offsets)
        lists = lists._replace(texts=np.repeat(np.arange(len(text_ids)), n_lists))
        n_postings = np.add.reduceat(lists.sizes, offsets[:-1], dtype=np.int64)
        thresholds = min_scores[text_ids]
        is_eligible, is_long = (
            n_lists >= thresholds,
            n_postings >= MIN_PRUNED_LENGTH * n_lists,
        )
        search, (owners, scores) = _MaxScoreSearch(
            index["owners"], len(text_ids)
        ), np.zeros((2, len(text_ids)), np.int64)
        short_lists, long_lists = (
            lists.take(np.repeat(is_eligible & mask, n_lists))
            for mask in (~is_long, is_long)
        )
        for pairs, counts in (
            _select_best_pairs(*search.read(short_lists)),
            _select_best_pairs(*search.pruned(long_lists, thresholds)),
        ):
            owners[pairs >> 32], scores[pairs >> 32] = pairs & LOW_HALF, counts
        yield BestMatches(
            text_ids,
            owners,
            scores * (scores >= thresholds),
            n_postings,
            search.n_visited,
        )
