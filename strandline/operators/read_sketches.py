"""Single-pass estimates for very deep runs. Each task builds a small sketch, and only the sketches are shuffled."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.functions.arrays import to_code_points, splitmix64
from strandline.functions.kmers import Kmers
from strandline.functions.sequences import is_usable_read
from strandline.functions.values import SKETCH_BITS, estimate_distinct
from strandline.operators.joins import with_totals
from strandline.operators.kmer_counts import K
from strandline.operators.partials import fold_within_partitions
from strandline.operators.read_quality import (
    PERCENTILES,
    with_read_metrics,
    filter_usable_reads,
)
from strandline.runtime import materialize

RANK_ERROR = 0.001


def estimate_distinct_kmers(reads: DataFrame, k: int = K) -> DataFrame:
    """Return the exact k-mer count and a HyperLogLog estimate of the distinct k-mer count per sample.

    Registers are filled from arrays of k-mer codes, since Spark's built-in sketches would need a row per k-mer. Spark
    merges the registers and applies the estimator of Ertl (2017), which needs no correction for small cardinalities.
    """
    kmers = Kmers.of_dna(k)
    n_registers = 1 << SKETCH_BITS

    def build_sketch(_: dict, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        min_hashes = np.full(n_registers, 1 << 64 - SKETCH_BITS)
        counts = np.zeros(n_registers, np.int64)
        for batch in batches:
            hashes = splitmix64(kmers.codes(to_code_points(batch["seq"])))
            registers = hashes.view(np.int64) & n_registers - 1
            np.minimum.at(min_hashes, registers, (hashes >> SKETCH_BITS).view(np.int64))
            counts += np.bincount(registers, minlength=n_registers)
        non_empty = np.flatnonzero(counts)
        yield {
            "register": non_empty,
            "rank": 65 - SKETCH_BITS - np.frexp(min_hashes[non_empty])[1],
            "n": counts[non_empty],
        }

    seqs = reads.select("sample_id", "seq")
    partials = fold_within_partitions(
        seqs, ["sample_id"], build_sketch, "register int, rank int, n long"
    )
    registers = partials.groupBy("sample_id", "register").agg(
        F.max("rank").alias("rank"), F.sum("n").alias("n")
    )
    sample_stats = registers.groupBy("sample_id").agg(
        F.sum("n").alias("n_kmers"),
        (1 - F.count("*") / n_registers).alias("empty"),
        F.sum(F.pow(0.5, "rank")).alias("weight"),
    )
    empty_fraction = F.col("empty")
    empty_weight = F.aggregate(
        F.sequence(F.lit(1), F.lit(2 * SKETCH_BITS)),
        empty_fraction,
        lambda acc, i: acc + F.pow(empty_fraction, 2**i) * 2 ** (i - 1),
    )
    estimate = (
        n_registers**2
        / (2 * math.log(2))
        / (n_registers * empty_weight + F.col("weight"))
    )
    capped_estimate = F.least(F.round(estimate).cast("long"), "n_kmers")
    return sample_stats.select(
        "sample_id", "n_kmers", capped_estimate.alias("distinct_estimate")
    )


def estimate_duplication_rate(reads: DataFrame) -> DataFrame:
    """Estimate the number of distinct sequences and the fraction of duplicate reads per sample."""
    by_sample = filter_usable_reads(reads).groupBy("sample_id")
    counts = by_sample.agg(
        F.count("*").alias("n_reads"),
        estimate_distinct(F.col("seq")).alias("distinct_estimate"),
    )
    return counts.withColumn(
        "duplicate_share", 1 - F.col("distinct_estimate") / F.col("n_reads")
    )


def find_frequent_sequences(reads: DataFrame, min_fraction: float = 0.001) -> DataFrame:
    """Find heavy hitters: every sequence above `min_fraction` of all usable reads, and none below half that fraction.

    Each batch emits only the sequences that exceed `min_fraction` / 2 of its reads. Counts are therefore underestimated
    by at most that fraction of all reads, and never overestimated.
    """
    max_error = min_fraction / 2

    def summarise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seqs, counts = pc.value_counts(batch["seq"]).flatten()
            yield pa.record_batch({"seq": seqs, "n": counts}).filter(
                pc.greater(counts, max_error * len(batch))
            )
            yield pa.record_batch(
                {"seq": pa.nulls(1, seqs.type), "n": pa.array([len(batch)])}
            )

    partials = (
        filter_usable_reads(reads)
        .select("seq")
        .mapInArrow(summarise_batches, "seq string, n long")
    )
    counts = materialize(
        partials.groupBy("seq").agg(F.sum("n").alias("count_estimate"))
    )
    total = counts.filter(F.isnull("seq")).agg(F.max("count_estimate").alias("n_total"))
    return with_totals(counts.dropna(), total).filter(
        F.col("count_estimate") > max_error * F.col("n_total")
    )


def estimate_quality_quantiles(
    reads: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of mean read quality per sample, with a relative rank error of at most RANK_ERROR."""
    quality = F.col("quality_sum") / F.col("length")
    estimates = F.percentile_approx(
        quality, [percent / 100 for percent in percentiles], round(1 / RANK_ERROR)
    )
    by_sample = with_read_metrics(reads.filter(is_usable_read())).groupBy("sample_id")
    summary = by_sample.agg(F.count("*").alias("n_reads"), estimates.alias("estimates"))
    exploded = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    ).alias("pct", "quality_estimate")
    return summary.select("sample_id", "n_reads", exploded).select(
        "sample_id", "pct", "n_reads", "quality_estimate"
    )
