"""Near-duplicate document grouping using banded ProbMinHash signatures (LSH) and exact verification.

Exact duplicates are collapsed first. Each text is then verified against one pivot from its buckets, which connects most
groups in linear time. Buckets that still span several components are resolved exactly in bounded tiles, so every pair
that shares a band and meets the threshold is connected without materializing all pairs.

Boilerplate fills buckets with dissimilar texts. If fractions a and b of two texts' weights fall on shingles shared with
any other text, their similarity is at most 1 / (1/a + 1/b - 1). In oversized buckets, this bound prunes texts whose
fraction is below the threshold, and pairs with no strong text. A text is strong if the bound meets the threshold when
both a and b equal its fraction.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strandline.functions.arrays import splitmix64
from strandline.llm.batches import split_batches
from strandline.llm.components import LINKS, connected_components, build_star_edges
from strandline.llm.groups import deal_tiles, filter_by_id, join_groups
from strandline.llm.probminhash import (
    Shingles,
    probability_jaccard,
    compute_signatures,
    similarity_upper_bounds,
)
from strandline.runtime import (
    Materializer,
    limit_arrow_batches,
    materialize,
    working_tables,
)

TEXTS_PER_BLOCK = 1024
SHINGLES_PER_BLOCK = 500_000
CROWDED_BUCKET = 128
# Resample pivots, up to MAX_PIVOT_DRAWS rounds, while any bucket needs at least this many probes to resolve.
MANY_PROBES = 20_000
MAX_PIVOT_DRAWS = 4

_ROUNDING = 1e-9
_BOUND_SLACK = 0.02
_MEMBER = ("id", "component", "load")
_SKETCHES = "id long, digest binary, n_shingles long, bands array<long>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate matching settings. By default, a pair at the threshold shares a band 99.99% of the time."""

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_registers: int = 6

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a 128-bit digest of the weighted shingles and the LSH band keys for each text that contains words."""
        for batch in split_batches(batches):
            shingles = Shingles.of(batch["text"], self.shingle_words)
            signatures = compute_signatures(
                shingles, self.n_bands * self.band_registers
            )
            band_keys = np.arange(self.n_bands, dtype=np.uint64)
            for registers in np.hsplit(signatures, self.band_registers):
                band_keys = splitmix64(band_keys) ^ registers
            offsets = np.arange(batch.num_rows + 1, dtype=np.int32) * self.n_bands
            bands = pa.ListArray.from_arrays(offsets, band_keys.ravel().view(np.int64))
            digests = [
                xxhash.xxh3_128_digest(b"".join(shingles.of_text(row)))
                for row in range(batch.num_rows)
            ]
            columns = {
                "id": batch["doc_id"],
                "digest": digests,
                "n_shingles": shingles.sizes,
                "bands": bands,
            }
            yield pa.record_batch(columns).filter(shingles.sizes > 0)

    def shingle_shares(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield one row per text and shingle, with the shingle's fraction of the text's total weight."""
        for batch in split_batches(batches):
            shingles = Shingles.of(batch["text"], self.shingle_words)
            ids = batch["id"].take(shingles.owners())
            hashes = shingles.hashes.view(np.int64)
            yield pa.record_batch(
                {"id": ids, "shingle": hashes, "share": shingles.shares()}
            )

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Return edges connecting all similar pairs in a tile. Pairs that are already connected skip verification."""
        shingles = Shingles.of(tile["text"].combine_chunks(), self.shingle_words)
        block = tile["block"].to_numpy()
        initial_labels = tile["component"].to_numpy()
        left = np.flatnonzero(
            (block == tile["left"][0].as_py()) & tile["probe"].to_numpy()
        )
        right = np.flatnonzero(block == tile["right"][0].as_py())
        candidate_mask = (
            similarity_upper_bounds(shingles, left, right)
            >= self.threshold - _BOUND_SLACK
        )
        labels = initial_labels.copy()
        for probe, row_mask in zip(left, candidate_mask):
            candidates = right[row_mask]
            while len(candidates := candidates[labels[candidates] != labels[probe]]):
                if (
                    probability_jaccard(shingles, probe, candidates[0])
                    >= self.threshold - _ROUNDING
                ):
                    labels[labels == labels[candidates[0]]] = labels[probe]
                candidates = candidates[1:]
        return pa.Table.from_batches([build_star_edges(initial_labels, labels)])


def _with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    return (
        df.drop("component")
        .join(components, "id", "left")
        .withColumn("component", F.coalesce("component", "id"))
    )


def _find_candidates(unique_sketches: DataFrame, store: Materializer) -> DataFrame:
    """Return texts that share a bucket with another text, with those `buckets`, their total size and block `load`."""
    banded = unique_sketches.select(
        "id", "n_shingles", F.explode("bands").alias("band")
    )
    bucket_sizes = store(
        banded.groupBy("band").agg(F.count("*").alias("n_rows")).filter("n_rows > 1")
    )
    members = join_groups(
        banded, bucket_sizes.withColumn("size", F.col("n_rows")), "band", "id"
    )
    return members.groupBy("id").agg(
        F.collect_set(F.struct("band", "size")).alias("buckets"),
        F.sum("size").alias("company"),
        F.greatest(
            F.max("n_shingles") / SHINGLES_PER_BLOCK, F.lit(1 / TEXTS_PER_BLOCK)
        ).alias("load"),
    )


def _compute_shared_weights(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute the fraction of each text's weight on shingles shared with other texts. Duplicated IDs are skipped."""
    unique_id = F.when(F.count("*").over(Window.partitionBy("id")) == 1, F.col("id"))
    weights = texts.withColumn("id", unique_id).mapInArrow(
        config.shingle_shares, "id long, shingle long, share double"
    )
    stats = (
        weights.groupBy("shingle")
        .agg(F.count("*"), F.max("id"), F.max("share"))
        .toDF("shingle", "n", "id", "own")
    )
    return stats.filter("n = 1").groupBy("id").agg((1 - F.sum("own")).alias("shared"))


def _build_bucket_members(
    candidates: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return one row per candidate and bucket where it could have a match, with its `is_strong` flag in that bucket."""
    in_large_bucket = candidates.filter(F.array_max("buckets.size") > CROWDED_BUCKET)
    scored = candidates.join(
        _compute_shared_weights(texts.join(in_large_bucket, "id", "semi"), config),
        "id",
        "left",
    )
    overlap = (
        F.coalesce(F.when(F.col("size") > CROWDED_BUCKET, F.col("shared")), F.lit(1.0))
        + _ROUNDING
    )
    is_strong = (overlap >= 2 / (1 / config.threshold + 1)).alias("is_strong")
    members = scored.select(
        "id", "company", "load", "shared", F.inline("buckets")
    ).filter(overlap >= config.threshold)
    return members.select(
        "band", "id", F.col("id").alias("component"), "company", "load", is_strong
    )


def _group_by_pivot(members: DataFrame, attempt: int, store: Materializer) -> DataFrame:
    """Select a pivot per bucket and group each text with its highest-priority pivot, the group's only probe.

    The first attempt prefers the text with the largest total bucket size (`company`), which tends to be the original
    among edited copies. Later attempts select pivots pseudorandomly by hash.
    """
    priority = (
        F.xxhash64("id", F.lit(attempt)) if attempt else F.col("company")
    ).alias("merit")
    pivot = F.max(F.struct(priority, *_MEMBER)).alias("pivot")
    buckets = store(members.groupBy("band").agg(F.count("*").alias("n_rows"), pivot))
    non_pivots = join_groups(members, buckets, "band", "id").filter(
        F.col("id") != F.col("pivot.id")
    )
    pairs = (
        non_pivots.groupBy(*_MEMBER)
        .agg(F.max("pivot").alias("pivot"))
        .withColumn("group", F.col("pivot.id"))
    )
    pivots = (
        pairs.select("group", "pivot.*", F.lit(True).alias("probe"))
        .drop("merit")
        .distinct()
    )
    return pairs.select("group", *_MEMBER, F.lit(False).alias("probe")).unionByName(
        pivots
    )


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return buckets that may contain undiscovered edges, with their `largest` component.

    Every such edge involves a strong text and a text outside that component. The smaller set is used as probes.
    """
    counts = members.groupBy("band", "component").agg(
        F.count("*").alias("n"), F.count_if("is_strong").alias("strong")
    )
    n_outside = F.sum("n") - F.max("n")
    n_strong = F.sum("strong")
    buckets = counts.groupBy("band").agg(
        F.sum("n").alias("n_rows"),
        F.max(F.struct("n", "component"))["component"].alias("largest"),
        (n_strong < n_outside).alias("by_strength"),
        F.least(n_strong, n_outside).alias("n_probes"),
    )
    return buckets.filter("n_probes > 0")


def _group_by_largest_component(members: DataFrame) -> DataFrame:
    """Group buckets with the same largest component, so that the component is shuffled only once."""
    is_probe = F.when(F.col("by_strength"), F.col("is_strong")).otherwise(
        F.col("component") != F.col("largest")
    )
    group_key = F.xxhash64("largest", "by_strength")
    return members.select(
        group_key.alias("group"), *_MEMBER, is_probe.alias("probe")
    ).distinct()


def _find_components(
    docs: DataFrame,
    unique_sketches: DataFrame,
    config: SimilarityConfig,
    store: Materializer,
) -> DataFrame:
    """Find connected components of distinct texts that share a band and meet the similarity threshold."""
    candidates = store(_find_candidates(unique_sketches, store))
    texts = filter_by_id(docs, candidates.withColumnRenamed("id", "doc_id"), "semi")
    texts = store(texts.withColumnRenamed("doc_id", "id"))

    def merge_components(known_edges: DataFrame, grouped: DataFrame) -> DataFrame:
        tiles = (
            deal_tiles(store(grouped), store)
            .join(texts, "id")
            .groupBy("group", "left", "right")
        )
        new_edges = tiles.applyInArrow(lambda tile: config.link_tile(tile), LINKS)
        return connected_components(known_edges.unionByName(new_edges), store)

    members = store(_build_bucket_members(candidates, texts, config))
    columns = members.columns
    components = members.select("id", "component").limit(0)
    for attempt in range(MAX_PIVOT_DRAWS):
        components = merge_components(
            components, _group_by_pivot(members, attempt, store)
        )
        members = store(_with_components(members.select(columns), components))
        unresolved_buckets = store(_find_unresolved_buckets(members))
        max_probes = unresolved_buckets.agg(F.max("n_probes")).first()[0]
        if max_probes is None:
            return components
        members = join_groups(members, unresolved_buckets, "band", "id")
        if max_probes < MANY_PROBES:
            break
    return merge_components(components, _group_by_largest_component(members))


def group_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group documents connected by a probability Jaccard similarity at or above the threshold.

    Shingles are lowercase word n-grams, weighted by count. Returns one row per input row: `doc_id`,
    `group_id` (the smallest ID in its group) and `kept` (whether `doc_id` equals `group_id`).

    Texts shorter than a shingle match only exact duplicates. Null and blank texts match nothing and are kept, as are
    rows with a null ID, whose `group_id` is null. Rows with the same ID count as one document and get the same result.
    Other columns are ignored, and empty input returns no rows.
    """
    limit_arrow_batches(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    with working_tables(docs.sparkSession) as store:
        sketches = store(docs_with_id.mapInArrow(config.sketch, _SKETCHES))
        sketch_aggs = [
            F.any_value(name).alias(name) for name in ("n_shingles", "bands")
        ]
        unique_sketches = store(
            sketches.groupBy("digest").agg(
                F.count("*").alias("n_rows"), F.min("id").alias("id"), *sketch_aggs
            )
        )
        exact_groups = unique_sketches.filter("n_rows > 1").select(
            "digest", "n_rows", F.col("id").alias("component")
        )
        exact_edges = join_groups(
            sketches.select("id", "digest"), exact_groups, "digest", "id"
        ).drop("digest")
        edges = _find_components(
            docs_with_id, unique_sketches, config, store
        ).unionByName(exact_edges)
        components = materialize(connected_components(edges, store))
    grouped = _with_components(docs.select(F.col("doc_id").alias("id")), components)
    is_canonical = F.col("id").eqNullSafe(F.col("component"))
    return grouped.select(
        F.col("id").alias("doc_id"),
        F.col("component").alias("group_id"),
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows of `docs` that `group_near_duplicates` marks as `kept`, preserving all columns.

    Rows with the same text and the same non-null ID are deduplicated to one row.
    """
    id_counts = (
        group_near_duplicates(docs, config)
        .dropna(subset=["doc_id"])
        .groupBy("doc_id", "kept")
        .count()
    )
    flagged_ids = materialize(id_counts.filter("NOT kept OR count > 1"))
    unique_docs = filter_by_id(docs, flagged_ids, "anti")
    repeated_ids = flagged_ids.filter("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.unionByName(
        filter_by_id(docs, repeated_ids, "semi").dropDuplicates(["doc_id", "text"])
    )
