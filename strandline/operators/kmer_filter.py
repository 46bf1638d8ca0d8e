"""A bounded-size Bloom filter for testing k-mer membership in a catalogue, with no false negatives.

With a million marker genes, even the largest filter has under four bits per k-mer, giving a false positive rate of
about 20%. It therefore indexes slightly shorter substrings (s-mers, or `stretches`), and a k-mer passes only if all
of its s-mers do (Robidou and Peterlongo 2021). This reduces the rate to under 1% with no extra bits or lookups.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strandline.functions.arrays import (
    CodePointArray,
    split_batches_by_size,
    to_code_points,
    map_distinct,
    pack_binary,
    find_run_offsets,
    splitmix64,
    unpack_binary,
)
from strandline.functions.kmers import Kmers, any_in_window, reverse_complement_codes
from strandline.operators.partials import fold_groups

MAX_WORDS = 1 << 25
SEGMENTS = 256
STRETCHES_PER_TASK = 8_000_000
STRETCHES_PER_KMER = 4
# Below this many bits, a large catalogue would contain most s-mers by chance, so short k-mers are indexed whole.
MIN_STRETCH_BITS = 36


def _hash_to_filter_bits(
    codes: np.ndarray, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each code to a word index and a mask of two bits in that word. `n_words` must be a power of two."""
    hashes = splitmix64(codes).view(np.int64)
    return (hashes >> 12) & (n_words - 1), 1 << (hashes & 63) | 1 << (
        (hashes >> 6) & 63
    )


def _choose_filter_params(kmers: Kmers, n_kmers: int) -> tuple[Kmers, int]:
    """Choose the s-mer encoding and word count for a filter of `n_kmers` k-mers."""
    smer_length = kmers.k - STRETCHES_PER_KMER + 1
    smers = (
        replace(kmers, k=smer_length)
        if smer_length * kmers.bits >= MIN_STRETCH_BITS
        else kmers
    )
    return smers, min(max(1 << (n_kmers // 4).bit_length(), SEGMENTS), MAX_WORDS)


@dataclass(frozen=True)
class KmerFilter:
    """A Bloom filter that indexes `kmers` by their s-mers (`stretches`), broadcast as an array of 64-bit `words`."""

    kmers: Kmers
    stretches: Kmers
    words: Broadcast

    @staticmethod
    def is_useful(kmers: Kmers, n_kmers: int) -> bool:
        """Return whether the catalogue covers under 1% of all possible k-mers.

        A denser catalogue, such as one of peptides, is not selective enough to filter on.
        """
        return 100 * n_kmers < len(kmers.alphabet) ** kmers.k

    @staticmethod
    def filled_words(sequences_df: DataFrame, kmers: Kmers, n_kmers: int) -> DataFrame:
        """Build the filter's `words` per `segment` from the k-mers in `seq`, with at most MAX_WORDS words in total."""
        smers, n_words = _choose_filter_params(kmers, n_kmers)
        words_per_segment = n_words // SEGMENTS

        def partition_by_segment(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches_by_size(batches):
                codes = smers.codes(to_code_points(batch["seq"]))
                segments = (
                    _hash_to_filter_bits(codes, n_words)[0] // words_per_segment
                ).astype(np.int16)
                order = np.argsort(segments, kind="stable")
                offsets = find_run_offsets(segments[order])
                yield pa.record_batch(
                    {
                        "segment": segments[order[offsets[:-1]]],
                        "codes": pack_binary(codes[order], offsets),
                    }
                )

        def build_segment(_: dict, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            words = np.zeros(words_per_segment, np.int64)
            for batch in batches:
                word_indices, bit_masks = _hash_to_filter_bits(
                    unpack_binary(batch["codes"], np.int64), n_words
                )
                np.bitwise_or.at(words, word_indices % words_per_segment, bit_masks)
            yield {"words": [words.tobytes()]}

        packets_df = sequences_df.select("seq").mapInArrow(
            partition_by_segment, "segment short, codes binary"
        )
        n_tasks = min(n_kmers // STRETCHES_PER_TASK + 1, SEGMENTS)
        return fold_groups(
            packets_df,
            ["segment"],
            build_segment,
            "words binary",
            min_tasks=n_tasks,
            number=F.col("segment"),
        )

    @classmethod
    def from_words(
        cls, words_df: DataFrame, kmers: Kmers, n_kmers: int
    ) -> "KmerFilter":
        """Collect and broadcast the output of `filled_words`, which must use the same `kmers` and `n_kmers`."""
        (smers, n_words), table = (
            _choose_filter_params(kmers, n_kmers),
            words_df.toArrow(),
        )
        words = np.zeros((SEGMENTS, n_words // SEGMENTS), np.int64)
        words[table["segment"].to_numpy()] = unpack_binary(
            table["words"], np.int64
        ).reshape(-1, words.shape[1])
        return cls(
            kmers, smers, words_df.sparkSession.sparkContext.broadcast(words.ravel())
        )

    def _has_stretch(self, codes: np.ndarray) -> np.ndarray:
        word_indices, bit_masks = _hash_to_filter_bits(codes, len(self.words.value))
        return (self.words.value[word_indices] & bit_masks) == bit_masks

    def may_hold(self, code_points: CodePointArray) -> np.ndarray:
        """Return, for each position, whether the filter may contain the k-mer starting there."""
        is_absent = ~self._has_stretch(self.stretches.windows(code_points)[0])
        return ~any_in_window(is_absent, self.kmers.k - self.stretches.k + 1)

    def passing_codes(self, codes: np.ndarray) -> np.ndarray:
        """Return the indices of the k-mer codes the filter may contain. Bits above the encoded k-mer are ignored."""
        candidate_indices = np.arange(len(codes))
        smer_length = self.stretches.k
        bits_per_symbol = self.kmers.bits
        for offset in range(self.kmers.k - smer_length + 1):
            smer_codes = (
                codes[candidate_indices] >> offset * bits_per_symbol
                & (1 << smer_length * bits_per_symbol) - 1
            )
            if self.kmers.both_strands:
                smer_codes = np.minimum(
                    smer_codes, reverse_complement_codes(smer_codes, smer_length)
                )
            candidate_indices = candidate_indices[self._has_stretch(smer_codes)]
        return candidate_indices

    def _may_share(self, seqs: pa.Array) -> pa.Array:
        code_points = to_code_points(seqs)
        seq_indices, _ = self.kmers.codes_by_text(
            code_points, self.may_hold(code_points)
        )
        return pa.array(np.bincount(seq_indices, minlength=len(seqs)) > 0)

    def may_share_kmer(self) -> Column:
        """Return a boolean column indicating whether the filter may contain any k-mer of `seq`."""

        @F.arrow_udf("boolean")
        def passes_filter(seqs: pa.Array) -> pa.Array:
            return map_distinct(self._may_share, seqs)

        # Mark as nondeterministic so Catalyst cannot push the predicate below a repartition meant to parallelize it.
        return passes_filter.asNondeterministic()("seq")
