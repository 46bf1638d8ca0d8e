"""Detect each sample's adapter de novo from its reads.

The adapter starts wherever the insert ends, so its first bases are preceded by many different sequences and occur
on only one strand. A genomic sequence, however common, has one or a few contexts and is sequenced on both strands.
This difference identifies the seed, which is then extended using the consensus of the reads that contain it.
"""

import zlib

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strandline.functions.arrays import CodePointArray, find_run_offsets, splitmix64
from strandline.functions.kmers import (
    BASES,
    Kmers,
    reverse_complement_codes,
    decode_kmers,
)
from strandline.functions.sequences import count_letters
from strandline.functions.values import floor_divide
from strandline.operators.joins import skew_safe_join
from strandline.operators.kmer_counts import (
    count_codes,
    compute_sample_sizes,
    prepare_sized_reads,
)
from strandline.operators.read_quality import base_counts

SEED_LENGTH = 12
# Number of bases immediately before a seed that form its context.
CONTEXT_LENGTH = 4
MIN_CONTEXTS = 4
# On top of MIN_CONTEXTS, a seed needs one occurrence per this many sample bases, about 60 times the chance rate.
BASES_PER_OCCURRENCE = 250_000
MAX_ONE_CONTEXT_SHARE = 0.6
MAX_ONE_PREDECESSOR_SHARE = 0.85
MIN_ONE_STRAND_SHARE = 0.9
MAX_ONE_BASE_SHARE = 0.6
MIN_CONSENSUS_READS = 3
MIN_CONSENSUS_SHARE = 0.7
FILTER_BITS = 27
# Past the end of the adapter, the sequencer reports a homopolymer run.
_HOMOPOLYMER_PATTERN = r"(.)\1{7}.*|(.)\2{4,}$"
_CONTEXT_BITS = 2 * CONTEXT_LENGTH


def _encode_seeds_with_context(letters: CodePointArray) -> np.ndarray:
    """Pack each canonical seed, its strand bit and its context into one integer code, from high to low bits."""
    codes = Kmers(CONTEXT_LENGTH + SEED_LENGTH, BASES, both_strands=False).codes(
        letters
    )
    seed = codes & (4**SEED_LENGTH - 1)
    context = codes >> (2 * SEED_LENGTH)
    reverse_complement = reverse_complement_codes(seed, SEED_LENGTH)
    return (
        2 * np.minimum(seed, reverse_complement) + (reverse_complement < seed)
    ) << _CONTEXT_BITS | context


def _sum_counts_by_key(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    run_offsets = find_run_offsets(keys)
    return np.repeat(np.add.reduceat(counts, run_offsets[:-1]), np.diff(run_offsets))


def _hash_to_filter_slots(key: dict, seeds: np.ndarray) -> np.ndarray:
    """Hash a sample's seeds to bit positions in the candidate filter."""
    return (
        splitmix64(seeds ^ zlib.crc32(key["sample_id"].encode()) << 24)
        >> (64 - FILTER_BITS)
    ).view(np.int64)


def _is_frequent_in_batch(_: dict, seeds: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return counts >= counts.sum() / (2 * BASES_PER_OCCURRENCE)


def _build_candidate_filter(
    sized_reads: DataFrame, sample_sizes: DataFrame
) -> np.ndarray:
    """Build a fixed-size bitmap of all seeds that can reach their sample's minimum count, allowing false positives.

    Each batch of reads shuffles only the seeds that reach half the required rate within it, which is very few in a
    deeply sequenced sample. Totals are undercounted by less than that half, so the threshold is lowered to match.
    """

    def get_frequent_slots(key: dict, seeds: np.ndarray, counts: np.ndarray) -> dict:
        return {
            "slot": _hash_to_filter_slots(key, seeds[counts >= MIN_CONTEXTS]),
            "n": counts[counts >= MIN_CONTEXTS],
        }

    seed_counts = count_codes(
        sized_reads,
        Kmers.of_dna(SEED_LENGTH).codes,
        get_frequent_slots,
        "slot long, n long",
        keep=_is_frequent_in_batch,
    )
    max_undercount = F.col("n_bases") / (2 * BASES_PER_OCCURRENCE)
    candidates = skew_safe_join(
        seed_counts, sample_sizes, ["sample_id"], is_stored=True
    ).filter(F.col("n") >= _min_seed_count() - max_undercount)
    nonzero_words = (
        candidates.groupBy(F.shiftright("slot", 6))
        .agg(F.expr("bit_or(shiftleft(1L, int(slot & 63)))"))
        .toArrow()
    )
    bitmap = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    bitmap[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
    return bitmap


def _min_seed_count() -> Column:
    return MIN_CONTEXTS + floor_divide(F.col("n_bases"), BASES_PER_OCCURRENCE)


def _find_strand_biased_seeds(_: dict, codes: np.ndarray, counts: np.ndarray) -> dict:
    """Return one row per context for strand-biased seeds with at least MIN_CONTEXTS contexts. Expects sorted codes."""
    stranded = codes >> _CONTEXT_BITS
    is_strand_biased = _sum_counts_by_key(
        stranded, counts
    ) >= MIN_ONE_STRAND_SHARE * _sum_counts_by_key(stranded >> 1, counts)
    mask = is_strand_biased & (
        _sum_counts_by_key(stranded, np.ones_like(counts)) >= MIN_CONTEXTS
    )
    canonical = stranded[mask] >> 1
    seeds = np.where(
        stranded[mask] & 1, reverse_complement_codes(canonical, SEED_LENGTH), canonical
    )
    return {
        "seed": decode_kmers(seeds, SEED_LENGTH).to_arrow(),
        "base_before": codes[mask] & 3,
        "n": counts[mask],
    }


def detect_adapter_seeds(reads: DataFrame) -> DataFrame:
    """Return the adapter's first SEED_LENGTH bases as `seed` for each sample with a detectable adapter.

    The candidate with the most diverse contexts is selected. One that starts too early matches a quarter of the reads,
    and one that starts too late is always preceded by the same base. The first pass only generates candidates; all
    checks use exact counts over all reads, so the result does not depend on file layout or partitioning.
    """
    sample_sizes = compute_sample_sizes(reads)
    sized_reads = prepare_sized_reads(reads, sample_sizes)
    candidate_filter = reads.sparkSession.sparkContext.broadcast(
        _build_candidate_filter(sized_reads, sample_sizes)
    )

    def is_candidate(key: dict, codes: np.ndarray, _: np.ndarray) -> np.ndarray:
        slots = _hash_to_filter_slots(key, codes >> (_CONTEXT_BITS + 1))
        return (candidate_filter.value[slots >> 6] >> (slots & 63)) & 1 == 1

    schema = "seed string, base_before int, n long"
    n = F.col("n")
    contexts = count_codes(
        sized_reads,
        _encode_seeds_with_context,
        _find_strand_biased_seeds,
        schema,
        _CONTEXT_BITS + 1,
        is_candidate,
    )
    max_predecessor_count = F.greatest(
        *[F.sum(F.when(F.col("base_before") == base, n)) for base in range(len(BASES))]
    )
    seeds = contexts.groupBy("sample_id", "seed").agg(
        F.sum(n).alias("n"),
        (F.count(n) + F.sum(n) - max_predecessor_count).alias("variety"),
        (F.max(n) / F.sum(n)).alias("one_context_share"),
        (max_predecessor_count / F.sum(n)).alias("one_predecessor_share"),
    )
    seeds = skew_safe_join(seeds, sample_sizes, ["sample_id"], is_stored=True).filter(
        n >= _min_seed_count()
    )

    dominant_base_share = (
        F.greatest(*[count_letters(F.col("seed"), base) for base in BASES])
        / SEED_LENGTH
    )
    is_plausible = (F.col("one_context_share") <= MAX_ONE_CONTEXT_SHARE) & (
        dominant_base_share <= MAX_ONE_BASE_SHARE
    )
    is_plausible &= F.col("one_predecessor_share") <= MAX_ONE_PREDECESSOR_SHARE
    return (
        seeds.filter(is_plausible)
        .groupBy("sample_id")
        .agg(F.max(F.struct("variety", "seed"))["seed"].alias("seed"))
    )


def with_detected_adapter(reads: DataFrame) -> DataFrame:
    """Add the `adapter` column that `screen_reads` uses for trimming; it is null if no adapter is detected."""
    return skew_safe_join(
        reads,
        detect_adapter_seeds(reads).withColumnRenamed("seed", "adapter"),
        ["sample_id"],
        "left",
    )


def _build_consensus(suffixes: DataFrame) -> DataFrame:
    """Build each sample's consensus from the most frequent base per position, stopping where too few reads agree."""
    has_consensus = (F.sum("n") >= MIN_CONSENSUS_READS) & (
        F.max("n") >= MIN_CONSENSUS_SHARE * F.sum("n")
    )
    positions = (
        base_counts(suffixes)
        .groupBy("sample_id", "pos")
        .agg(F.when(has_consensus, F.max_by("base", "n")).alias("base"))
    )
    sequence = F.array_join(
        F.sort_array(F.collect_list(F.struct("pos", "base")))["base"], "", "N"
    )
    return positions.groupBy("sample_id").agg(
        F.substring_index(sequence, "N", 1).alias("consensus")
    )


def detect_adapters(reads: DataFrame) -> DataFrame:
    """Return each sample's `adapter_seed`, full `adapter`, and the count and share of reads containing the seed."""
    with_start = with_detected_adapter(reads).withColumn(
        "start", F.instr(F.upper("seq"), F.col("adapter"))
    )
    has_seed = F.col("start") > 0
    suffixes = with_start.filter(has_seed).select(
        "sample_id", F.substr("seq", "start").alias("seq")
    )
    sample_stats = with_start.groupBy(
        "sample_id", F.col("adapter").alias("adapter_seed")
    ).agg(
        F.count_if(has_seed).alias("n_reads"),
        (F.count_if(has_seed) / F.count("*")).alias("read_share"),
    )
    extension = F.regexp_replace(
        F.substr("consensus", F.lit(SEED_LENGTH + 1)), _HOMOPOLYMER_PATTERN, ""
    )
    return sample_stats.join(_build_consensus(suffixes), "sample_id", "left").select(
        "sample_id",
        "adapter_seed",
        F.concat("adapter_seed", extension).alias("adapter"),
        "n_reads",
        "read_share",
    )
