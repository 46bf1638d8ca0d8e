"""A persisted index for a catalogue of any size, such as a million marker genes or all contigs of a study.

The catalogue is partitioned into task-sized shards, with similar entries co-located. An inverted index (the directory),
hash-partitioned into task-sized buckets, maps each k-mer to the shards that contain it. Looking up a sequence's k-mers
gives a match count per shard, which is an upper bound on the k-mers shared with any entry in that shard.

A k-mer that occurs in too many shards maps to the EVERYWHERE sentinel instead. This caps the lookup cost and only
loosens the bounds: no k-mer is ignored. If the entries have a `scope`, such as a sample number, a sequence is matched
only against entries in the same scope.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.functions.arrays import (
    split_batches_by_size,
    to_code_points,
    map_distinct,
    lengths_to_offsets,
    pack_binary,
    find_run_offsets,
    splitmix64,
    unpack_binary,
)
from strandline.functions.kmer_index import LOW_HALF, build_index, iter_posting_lists
from strandline.functions.kmers import Kmers
from strandline.functions.values import floor_divide
from strandline.operators.kmer_filter import KmerFilter
from strandline.operators.ordering import Ordering
from strandline.operators.partials import fold_groups, fold_cogroups
from strandline.runtime import run_concurrently, materialize, get_shuffle_partitions

LETTERS_PER_SHARD = 2_000_000
KMERS_PER_BUCKET = 1_000_000
# Each bucket is replicated across enough tasks to keep the lookups per task below this limit.
LOOKUPS_PER_TASK = 8_000_000
# Batch size, in letters, for bucketing k-mers: enough to fill the packed rows of many buckets in bounded memory.
LETTERS_PER_DEAL = 1 << 19
MAX_LISTED_SHARDS = 16
EVERYWHERE = (1 << 31) - 1

_ENTRIES = "shard int, match_id long, scope long, seq string"
_DIRECTORY = "bucket int, codes binary, shards binary"
_LAYOUT = "k int, alphabet string, both_strands boolean, n_letters long, n_shards int, n_buckets int"


def total_sequence_length(df: DataFrame) -> int:
    """Return the total length of all `seq` values."""
    return df.agg(F.sum(F.octet_length("seq"))).first()[0] or 0


def encode_scoped_kmers(
    batch: pa.RecordBatch | pa.Table, kmers: Kmers
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and code of every k-mer in `seq`. If present, `scope` is packed into the code's high bits."""
    row_indices, codes = kmers.codes_by_text(to_code_points(batch["seq"]))
    if "scope" not in batch.schema.names:
        return row_indices, codes
    scopes = batch["scope"].to_numpy()
    n_bits = kmers.k * kmers.bits
    if (scopes >> (64 - n_bits)).any():
        raise ValueError(
            f"with k = {kmers.k}, scopes must be numbered from 0 to below {1 << (64 - n_bits)}"
        )
    return row_indices, codes | scopes[row_indices] << n_bits


def _pack_by_bucket(
    codes: np.ndarray, tags: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Pack codes and their tags into one row per hash bucket, so that each shuffled row carries many k-mers."""
    buckets = (splitmix64(codes) % np.uint64(n_buckets)).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(buckets, kind="stable")
    offsets = find_run_offsets(buckets[order])
    columns = [
        buckets[order[offsets[:-1]]].astype(np.int32),
        pack_binary(codes[order], offsets),
        pack_binary(tags[order], offsets),
    ]
    return pa.record_batch(columns, ["bucket", "codes", "tags"])


def _bucket_kmers(df: DataFrame, tag: str, kmers: Kmers, n_buckets: int) -> DataFrame:
    """Extract (k-mer, `tag`) pairs, deduplicate them within each batch and pack them by bucket."""

    def bucket_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, LETTERS_PER_DEAL):
            row_indices, codes = encode_scoped_kmers(batch, kmers)
            pairs = pa.table({"code": codes, "tag": batch[tag].to_numpy()[row_indices]})
            distinct = pairs.group_by(["code", "tag"], use_threads=False).aggregate([])
            yield _pack_by_bucket(
                distinct["code"].to_numpy(), distinct["tag"].to_numpy(), n_buckets
            )

    return df.select(tag, "scope", "seq").mapInArrow(
        bucket_batches, "bucket int, codes binary, tags binary"
    )


def _list_shards(
    _: dict, batches: Iterator[pa.RecordBatch], max_listed: int
) -> Iterator[dict]:
    packed_kmers = pa.Table.from_batches(batches)
    codes = unpack_binary(packed_kmers["codes"], np.int64)
    shards = unpack_binary(packed_kmers["tags"], np.int32)
    unique_codes, code_indices = np.unique(codes, return_inverse=True)
    pairs = np.sort(code_indices << 32 | shards)
    pairs = pairs[find_run_offsets(pairs)[:-1]]
    pairs = np.where(
        np.bincount(pairs >> 32)[pairs >> 32] > max_listed, pairs | EVERYWHERE, pairs
    )
    pairs = pairs[find_run_offsets(pairs)[:-1]]
    row_offsets = np.append(np.arange(0, len(pairs), 1 << 10), len(pairs))
    yield {
        "codes": pack_binary(unique_codes[pairs >> 32], row_offsets),
        "shards": pack_binary(pairs.astype(np.int32), row_offsets),
    }


def _assign_shards(catalogue: DataFrame, kmers: Kmers) -> tuple[DataFrame, int, int]:
    """Return the deduplicated entries with a `shard` column, their total sequence length and the shard count."""

    def compute_min_hashes(seqs: pa.Array) -> pa.Array:
        seq_indices, codes = kmers.codes_by_text(to_code_points(seqs))
        min_hashes = np.full(len(seqs), np.iinfo(np.int64).max)
        np.minimum.at(min_hashes, seq_indices, splitmix64(codes).view(np.int64))
        return pa.array(min_hashes)

    @F.arrow_udf("long")
    def min_hash_udf(seqs: pa.Array) -> pa.Array:
        """Return the MinHash of each sequence's k-mers, which similar sequences are likely to share."""
        return map_distinct(compute_min_hashes, seqs)

    distinct = catalogue.groupBy("scope", F.upper("seq").alias("seq")).agg(
        F.min("match_id").alias("match_id")
    )
    entries = materialize(distinct.withColumn("family", min_hash_udf("seq")))
    n_letters = total_sequence_length(entries)
    length = F.octet_length("seq")
    shard_size = min(
        LETTERS_PER_SHARD,
        n_letters // get_shuffle_partitions(catalogue.sparkSession) + 1,
    )
    with_offsets = Ordering.of(entries, [], ["scope", "family", "match_id"]).scan(
        entries, running={"end": length}
    )
    shard = floor_divide(F.col("end") - length, shard_size).cast("int").alias("shard")
    return (
        with_offsets.select(shard, "match_id", "scope", "seq"),
        n_letters,
        n_letters // shard_size + 1,
    )


@dataclass(frozen=True)
class CatalogueIndex:
    """Sharded `entries`, their inverted k-mer index (`directory`), and a k-mer filter if one would be selective."""

    kmers: Kmers
    entries: DataFrame
    directory: DataFrame
    known: KmerFilter | None
    n_letters: int
    n_shards: int
    n_buckets: int

    @classmethod
    def build(cls, catalogue: DataFrame, kmers: Kmers, folder: str) -> "CatalogueIndex":
        """Index rows of `match_id`, `scope` and `seq` in a new folder. Duplicate sequences keep the lowest id."""
        spark = catalogue.sparkSession
        sharded, n_letters, n_shards = _assign_shards(catalogue, kmers)
        sharded.repartition(get_shuffle_partitions(spark), "shard").write.parquet(
            f"{folder}/entries"
        )
        entries = spark.read.schema(_ENTRIES).parquet(f"{folder}/entries")
        n_buckets = max(
            get_shuffle_partitions(spark), math.ceil(n_letters / KMERS_PER_BUCKET)
        )
        packed_kmers = _bucket_kmers(
            entries.sortWithinPartitions("shard"), "shard", kmers, n_buckets
        )
        list_shards = partial(_list_shards, max_listed=MAX_LISTED_SHARDS)
        layout_values = (
            kmers.k,
            kmers.alphabet,
            kmers.both_strands,
            n_letters,
            n_shards,
            n_buckets,
        )
        layout = (
            F.struct(*map(F.lit, layout_values))
            .cast(f"struct<{_LAYOUT}>")
            .alias("layout")
        )
        partitioning = {"min_tasks": n_buckets, "number": F.col("bucket")}
        tables = {
            "directory": fold_groups(
                packed_kmers,
                ["bucket"],
                list_shards,
                "codes binary, shards binary",
                **partitioning,
            ),
            "layout": spark.range(1, numPartitions=1).select(layout).select("layout.*"),
        }
        if KmerFilter.is_useful(kmers, n_letters):
            tables["filter"] = KmerFilter.filled_words(entries, kmers, n_letters)
        run_concurrently(
            spark,
            *[
                partial(table.write.parquet, f"{folder}/{name}")
                for name, table in tables.items()
            ],
        )
        return cls.open(spark, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "CatalogueIndex":
        """Load the index that `build` wrote to `folder`."""
        *kmer_params, n_letters, n_shards, n_buckets = (
            spark.read.schema(_LAYOUT).parquet(f"{folder}/layout").first()
        )
        kmers, kmer_filter = Kmers(*kmer_params), None
        if KmerFilter.is_useful(kmers, n_letters):
            kmer_filter = KmerFilter.from_words(
                spark.read.parquet(f"{folder}/filter"), kmers, n_letters
            )
        entries = spark.read.schema(_ENTRIES).parquet(f"{folder}/entries")
        directory = spark.read.schema(_DIRECTORY).parquet(f"{folder}/directory")
        return cls(
            kmers, entries, directory, kmer_filter, n_letters, n_shards, n_buckets
        )

    def narrowed_to(self, queries: DataFrame) -> "CatalogueIndex":
        """Prune index data that shares no k-mer with a smaller query table, to avoid shuffling it."""
        n_letters = total_sequence_length(queries)
        if n_letters > self.n_letters or not KmerFilter.is_useful(
            self.kmers, n_letters
        ):
            return self
        query_filter = KmerFilter.from_words(
            KmerFilter.filled_words(queries, self.kmers, n_letters),
            self.kmers,
            n_letters,
        )

        def prune_directory(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                codes = unpack_binary(batch["codes"], np.int64)
                shards = unpack_binary(batch["shards"], np.int32)
                match_indices = query_filter.passing_codes(codes)
                offsets = np.searchsorted(
                    match_indices,
                    lengths_to_offsets(pc.binary_length(batch["codes"]).to_numpy())
                    // codes.itemsize,
                )
                columns = [
                    batch["bucket"],
                    pack_binary(codes[match_indices], offsets),
                    pack_binary(shards[match_indices], offsets),
                ]
                yield pa.record_batch(columns, batch.schema.names).filter(
                    np.diff(offsets) > 0
                )

        entries = materialize(self.entries.filter(query_filter.may_share_kmer()))
        return replace(
            self,
            entries=entries,
            directory=self.directory.mapInArrow(prune_directory, _DIRECTORY),
        )

    def bounds(self, queries: DataFrame) -> DataFrame:
        """Count distinct k-mer matches per shard for each `key` of a materialized table with `scope` and `seq`.

        `n_common` counts the k-mers marked EVERYWHERE, and `listed` holds the count `n` of the rest per matching `shard`.
        Sequences with no indexed k-mer are omitted. Each k-mer is shuffled once, regardless of catalogue size.
        """

        def count_shard_hits(
            bucket: pa.Table, query_batches: Iterator[pa.RecordBatch]
        ) -> Iterator[dict]:
            index = build_index(
                unpack_binary(bucket["shards"], np.int32),
                unpack_binary(bucket["codes"], np.int64),
            )
            for batch in query_batches:
                keys, key_indices = np.unique(
                    unpack_binary(batch["tags"], np.int64), return_inverse=True
                )
                for postings in iter_posting_lists(
                    index, key_indices, unpack_binary(batch["codes"], np.int64)
                ):
                    pairs, counts = postings.votes(index["owners"])
                    yield {
                        "key": keys[pairs >> 32],
                        "shard": (pairs & LOW_HALF).astype(np.int32),
                        "n": counts,
                    }

        n_replicas = (
            total_sequence_length(queries) // (self.n_buckets * LOOKUPS_PER_TASK) + 1
        )
        packed_kmers = _bucket_kmers(queries, "key", self.kmers, self.n_buckets)
        packed_kmers = packed_kmers.withColumn(
            "copy", F.pmod(F.hash("tags"), F.lit(n_replicas))
        )
        buckets = self.directory.withColumn(
            "copy", F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )
        n_tasks = self.n_buckets * n_replicas
        task_id = F.col("bucket") * n_replicas + F.col("copy")
        hit_counts = fold_cogroups(
            buckets,
            packed_kmers,
            ["bucket", "copy"],
            count_shard_hits,
            "key long, shard int, n long",
            n_tasks,
            task_id,
        )
        is_common = F.col("shard") == EVERYWHERE
        return (
            hit_counts.groupBy("key", "shard")
            .agg(F.sum("n").alias("n"))
            .groupBy("key")
            .agg(
                F.zeroifnull(F.sum(F.when(is_common, F.col("n")))).alias("n_common"),
                F.collect_list(F.when(~is_common, F.struct("n", "shard"))).alias(
                    "listed"
                ),
            )
        )
