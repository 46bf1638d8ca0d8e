"""Exact k-mer counts per sample.

A read yields almost as many k-mers as it has bases, so k-mers are never shuffled as individual rows. Each task
pre-aggregates its reads and hash-partitions the distinct codes into packets: one binary-packed row per bucket
of the sample. Spark shuffles the packets, and each bucket is merged independently. The bucket count scales with
sample size, so a deeply sequenced sample is distributed across the cluster, and a high-frequency k-mer costs
only one entry per packet.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strandline.functions.arrays import (
    CodePointArray,
    split_batches_by_size,
    to_code_points,
    pack_binary,
    find_run_offsets,
    splitmix64,
    sum_by_key,
    unpack_binary,
)
from strandline.functions.kmers import Kmers, decode_kmers
from strandline.operators.joins import skew_safe_join
from strandline.operators.partials import fold_groups, fold_within_partitions
from strandline.runtime import materialize

K = 21
MIN_COUNT = 2
BASES_PER_BUCKET = 4_000_000
BASES_PER_TASK = 32_000_000
# Graph construction benefits from large buckets, but counting does not, and it uses about 100 bytes per code in memory.
COUNTS_PER_BUCKET = 4
PACKET = "bucket long, codes binary, counts binary"

BucketFinalizer = Callable[[dict, np.ndarray, np.ndarray], dict]


class SizedReads(NamedTuple):
    """Reads prepared for counting, and the number of tasks needed to process all of their k-mers."""

    rows: DataFrame
    n_tasks: int


def with_bucket_count(df: DataFrame, size: Column, bucket_size: int) -> DataFrame:
    """Add `n_buckets`, the number of buckets the row's sample needs for a target size of `bucket_size` each."""
    n_buckets = F.greatest(F.ceil(F.sum(size) / bucket_size), F.lit(1))
    return skew_safe_join(
        df, df.groupBy("sample_id").agg(n_buckets.alias("n_buckets")), ["sample_id"]
    )


def compute_sample_sizes(reads: DataFrame) -> DataFrame:
    """Compute and materialize the total `n_bases` per sample."""
    return materialize(
        reads.groupBy("sample_id").agg(F.sum(F.octet_length("seq")).alias("n_bases"))
    )


def prepare_sized_reads(reads: DataFrame, sizes_df: DataFrame) -> SizedReads:
    """Join each read's `sample_id` and `seq` with its sample's `n_buckets`, and compute the task count."""
    n_buckets = F.greatest(F.ceil(F.col("n_bases") / BASES_PER_BUCKET), F.lit(1)).alias(
        "n_buckets"
    )
    reads_df = skew_safe_join(
        reads.select("sample_id", "seq"),
        sizes_df.select("sample_id", n_buckets),
        ["sample_id"],
        is_stored=True,
    )
    n_bases = sizes_df.agg(F.sum("n_bases")).first()[0] or 0
    return SizedReads(reads_df, n_bases // BASES_PER_TASK + 1)


def hash_to_bucket(codes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Hash each code to a bucket ID, using the smallest dtype because it sorts fastest."""
    return (splitmix64(codes) % np.uint64(n_buckets)).astype(
        np.min_scalar_type(n_buckets)
    )


def packets(bucket_ids: np.ndarray, codes: np.ndarray, counts: np.ndarray) -> dict:
    """Pack codes and counts into one row per bucket, following the PACKET schema."""
    order = np.argsort(bucket_ids, kind="stable")
    offsets = find_run_offsets(bucket_ids[order])
    return {
        "bucket": bucket_ids[order[offsets[:-1]]],
        "codes": pack_binary(codes[order], offsets),
        "counts": pack_binary(counts[order], offsets),
    }


def merge_bucket_counts(
    packets_df: DataFrame, finalize: BucketFinalizer, columns: str, min_tasks: int = 0
) -> DataFrame:
    """Shuffle packets by bucket and call `finalize(key, codes, counts)` on each bucket's summed counts."""

    def merge_bucket(key: dict, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        packet_table = pa.Table.from_batches(list(batches))
        codes = unpack_binary(packet_table["codes"], np.int64)
        counts = unpack_binary(packet_table["counts"], np.int64)
        yield finalize(
            key,
            *(sum_by_key(codes, counts) if len(packet_table) > 1 else (codes, counts)),
        )

    sample_keys = ["sample_id", "n_buckets"]
    return fold_groups(
        packets_df,
        [*sample_keys, "bucket"],
        merge_bucket,
        columns,
        keep=sample_keys,
        min_tasks=min_tasks,
    )


def count_codes(
    reads: DataFrame | SizedReads,
    extract_codes: Callable[[CodePointArray], np.ndarray],
    finalize: BucketFinalizer,
    columns: str,
    detail_bits: int = 0,
    keep: Callable[[dict, np.ndarray, np.ndarray], np.ndarray] | None = None,
) -> DataFrame:
    """Count the codes that `extract_codes` returns for each sample's reads, and call `finalize` on every bucket.

    Each sample uses COUNTS_PER_BUCKET * `n_buckets` buckets, and reads are pre-aggregated in chunks the size of one
    such bucket. Codes that differ only in their lowest `detail_bits` share a bucket. The optional
    `keep(key, codes, counts)` filters each chunk's codes before the shuffle. To count the same reads repeatedly, pass
    the result of `prepare_sized_reads`.
    """
    chunk_size = BASES_PER_BUCKET // COUNTS_PER_BUCKET

    def pre_aggregate(key: dict, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for chunk in _rebatch_arrays(
            (
                extract_codes(to_code_points(batch["seq"]))
                for batch in split_batches_by_size(batches)
            ),
            chunk_size,
        ):
            codes, counts = sum_by_key(chunk)
            if keep:
                selection = keep(key, codes, counts)
                codes = codes[selection]
                counts = counts[selection]
            yield packets(
                hash_to_bucket(
                    codes >> detail_bits, COUNTS_PER_BUCKET * key["n_buckets"]
                ),
                codes,
                counts,
            )

    reads_df, n_tasks = (
        reads
        if isinstance(reads, SizedReads)
        else prepare_sized_reads(reads, compute_sample_sizes(reads))
    )
    return merge_bucket_counts(
        fold_within_partitions(
            reads_df, ["sample_id", "n_buckets"], pre_aggregate, PACKET
        ),
        finalize,
        columns,
        n_tasks,
    )


def _rebatch_arrays(arrays: Iterator[np.ndarray], size: int) -> Iterator[np.ndarray]:
    buffer = []
    for array in arrays:
        buffer.append(array)
        if sum(map(len, buffer)) >= size:
            chunk, buffer = np.concatenate(buffer), []
            yield chunk
    if buffer:
        yield np.concatenate(buffer)


def count_solid_kmers(
    reads: DataFrame, k: int = K, min_count: int = MIN_COUNT
) -> DataFrame:
    """Count each sample's canonical k-mers (both strands combined), keeping those seen at least `min_count` times."""

    def filter_solid_kmers(_: dict, codes: np.ndarray, counts: np.ndarray) -> dict:
        is_solid = counts >= min_count
        return {
            "kmer": decode_kmers(codes[is_solid], k).to_arrow(),
            "n": counts[is_solid],
        }

    return count_codes(
        reads, Kmers.of_dna(k).codes, filter_solid_kmers, "kmer string, n long"
    ).drop("n_buckets")


def kmer_spectrum(reads: DataFrame, k: int = K) -> DataFrame:
    """Count the distinct k-mers at each multiplicity for each sample."""

    def compute_bucket_spectrum(_: dict, __: np.ndarray, counts: np.ndarray) -> dict:
        multiplicity, n_kmers = sum_by_key(counts)
        return {"multiplicity": multiplicity, "n_kmers": n_kmers}

    partial_spectra_df = count_codes(
        reads,
        Kmers.of_dna(k).codes,
        compute_bucket_spectrum,
        "multiplicity long, n_kmers long",
    )
    return partial_spectra_df.groupBy("sample_id", "multiplicity").agg(
        F.sum("n_kmers").alias("n_kmers")
    )
