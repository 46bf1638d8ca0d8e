"""Match each sequence to the catalogue entry that shares the most distinct k-mers, breaking ties by lowest id.

A catalogue within the size threshold is indexed and broadcast, so sequences are matched without a shuffle. A larger
one is searched through a stored index, which routes a sequence only to the shards that could hold its best match. Both
strategies are exact, and neither shuffles per-entry scores.
"""

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strandline.functions.arrays import split_batches_by_size, map_distinct
from strandline.functions.kmer_index import build_index
from strandline.functions.kmers import Kmers
from strandline.functions.max_score import find_best_matches
from strandline.functions.values import content_digest, digest
from strandline.operators.catalogue_index import (
    CatalogueIndex,
    total_sequence_length,
    encode_scoped_kmers,
)
from strandline.operators.joins import skew_safe_join
from strandline.operators.partials import fold_cogroups
from strandline.runtime import new_scratch_path, materialize, get_shuffle_partitions
from strandline.sources.versions import new_version, get_latest_version

log = logging.getLogger(__name__)

MAX_BROADCAST_LETTERS = 8_000_000
# A shard's queries are split into blocks and streamed, so that a hot shard is spread across many tasks.
LETTERS_PER_BLOCK = 32_000_000

_DIGEST_COLUMNS = ["digest_1", "digest_2"]
_MATCH_SCHEMA = (
    "key long, match_id long, n_shared long, n_postings long, n_visited long"
)


def _index_entries(entries: pa.Table, kmers: Kmers) -> tuple[dict, np.ndarray]:
    entries = entries.sort_by("match_id")
    return (
        build_index(*encode_scoped_kmers(entries, kmers)),
        entries["match_id"].to_numpy(),
    )


def _find_best_matches(
    index: dict,
    ids: np.ndarray,
    kmers: Kmers,
    seqs: pa.RecordBatch,
    min_scores: np.ndarray,
) -> dict:
    match_ids, n_shared, n_postings, n_visited = columns = np.zeros(
        (4, len(seqs)), np.int64
    )
    for seq_indices, entry_indices, *counts in find_best_matches(
        index, *encode_scoped_kmers(seqs, kmers), min_scores
    ):
        columns[:, seq_indices] = ids[entry_indices], *counts
    metrics = {"n_postings": n_postings, "n_visited": n_visited}
    return {
        "match_id": pa.array(match_ids, mask=n_shared == 0),
        "n_shared": n_shared,
    } | metrics


class BroadcastMatcher:
    """Matches against a broadcast index of the whole catalogue, without a shuffle."""

    def __init__(self, catalogue: DataFrame, kmers: Kmers, min_shared: int = 1):
        entries = catalogue.select("match_id", "seq").toArrow()
        self._min_shared = min_shared
        self._kmers = kmers
        self._shipped = catalogue.sparkSession.sparkContext.broadcast(
            _index_entries(entries, kmers)
        )

    def match(self, df: DataFrame) -> DataFrame:
        """Add `match_id` and `n_shared`, as described in `build_matcher`."""
        broadcast_index = self._shipped
        kmers = self._kmers
        min_score = self._min_shared

        def match_batch(seqs: pa.Array) -> pa.Array:
            batch = pa.record_batch({"seq": seqs})
            matches = pa.record_batch(
                _find_best_matches(
                    *broadcast_index.value, kmers, batch, np.full(len(batch), min_score)
                )
            )
            return matches.select(["match_id", "n_shared"]).to_struct_array()

        @F.arrow_udf("match_id long, n_shared long")
        def best_match_udf(seqs: pa.Array) -> pa.Array:
            return map_distinct(match_batch, seqs)

        # Mark the UDF nondeterministic so that Catalyst does not evaluate it again for a filter on the result.
        return df.withColumn(
            "_best", best_match_udf.asNondeterministic()("seq")
        ).select(*df.columns, "_best.*")

    def hits(self, df: DataFrame) -> DataFrame:
        """Like `match`, but drop unmatched rows."""
        return self.match(df).filter("n_shared > 0")


class IndexedMatcher:
    """Matches against a stored index, for catalogues of any size.

    A bounded-size Bloom filter first drops the sequences that cannot match, which is most of them in a metagenome. The
    rest are deduplicated so that each is matched once. A sequence first probes the shard that holds most of its k-mers.
    A second pass probes only the shards whose upper bound is at least the first-pass score.
    """

    def __init__(
        self, index: CatalogueIndex, scope: str | None = None, min_shared: int = 1
    ):
        self._index = index
        self._scope = _scope(scope)
        self._min_shared = F.lit(min_shared).cast("long")
        self._may_match = (
            index.known.may_share_kmer() if index.known else F.isnotnull("seq")
        )

    def match(self, df: DataFrame) -> DataFrame:
        """Add `match_id` and `n_shared`, as described in `build_matcher`."""
        return self._with_winners(df, df.filter(self._may_match), "left").fillna(
            0, ["n_shared"]
        )

    def hits(self, df: DataFrame) -> DataFrame:
        """Like `match`, but drop unmatched rows. `df` is scanned once, and only candidate rows are materialized."""
        candidates = materialize(df.filter(self._may_match))
        return self._with_winners(candidates, candidates, "inner")

    def effort(self, df: DataFrame) -> DataFrame:
        """Return a single row of cost metrics for matching `df`.

        `n_matched` counts the distinct sequences searched, and `n_shard_visits` their probes across `n_shards` shards.
        `n_postings` counts the postings of their k-mers in the probed shards, and `n_visited` those read or looked up.
        """
        return self._winners(df.filter(self._may_match)).agg(
            F.lit(self._index.n_shards).alias("n_shards"),
            F.count("*").alias("n_matched"),
            *[
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("n_shard_visits", "n_postings", "n_visited")
            ],
        )

    def _with_winners(
        self, df: DataFrame, candidates: DataFrame, how: str
    ) -> DataFrame:
        best_matches = (
            self._winners(candidates)
            .filter("n_shared > 0")
            .select(*_DIGEST_COLUMNS, "match_id", "n_shared")
        )
        matched = skew_safe_join(
            df.select("*", *digest(F.struct(self._scope, "seq"))),
            best_matches,
            _DIGEST_COLUMNS,
            how,
        )
        return matched.select(*df.columns, "match_id", "n_shared")

    def _winners(self, candidates: DataFrame) -> DataFrame:
        distinct = candidates.select(self._scope, "seq").distinct()
        repartitioned = distinct.repartition(
            get_shuffle_partitions(candidates.sparkSession), "scope", "seq"
        )
        seqs = materialize(
            repartitioned.withColumn("key", F.monotonically_increasing_id())
        )
        index = self._index.narrowed_to(seqs)
        n_shards = index.n_shards
        n_common = F.col("n_common")
        min_score = F.col("floor")
        first_shard = F.coalesce(
            F.array_max("listed")["shard"], F.pmod(F.hash("seq"), F.lit(n_shards))
        )
        eligible_bounds = index.bounds(seqs).filter(
            F.zeroifnull(F.array_max("listed")["n"]) + n_common >= self._min_shared
        )
        routes = materialize(
            seqs.join(eligible_bounds.hint("merge"), "key").withColumn(
                "shard", first_shard
            )
        )
        first_pass = materialize(
            _probe_shards(index, routes.withColumn("floor", self._min_shared))
        )

        candidate_shards = F.filter(
            "listed", lambda shard: shard["n"] + n_common >= min_score
        )["shard"]
        candidate_shards = F.when(
            n_common >= min_score, F.sequence(F.lit(0), F.lit(n_shards - 1))
        ).otherwise(candidate_shards)
        scored = routes.join(
            first_pass.select("key", "n_shared").hint("merge"), "key", "left"
        )
        scored = scored.withColumn("floor", F.greatest("n_shared", self._min_shared))
        pending = scored.select(
            "key",
            "scope",
            "seq",
            min_score,
            F.array_remove(candidate_shards, F.col("shard")).alias("shard"),
        )
        pending = materialize(pending.filter(F.size("shard") > 0))
        second_pass = _probe_shards(
            index, pending.withColumn("shard", F.explode("shard"))
        )

        best_matches = (
            first_pass.unionByName(second_pass)
            .groupBy("key")
            .agg(
                F.min(F.struct(-F.col("n_shared"), "match_id"))["match_id"].alias(
                    "match_id"
                ),
                F.max("n_shared").alias("n_shared"),
                F.count("*").alias("n_shard_visits"),
                *[F.sum(name).alias(name) for name in ("n_postings", "n_visited")],
            )
        )
        return best_matches.join(
            routes.select("key", *digest(F.struct("scope", "seq"))).hint("merge"), "key"
        )


Matcher = BroadcastMatcher | IndexedMatcher


def _probe_shards(catalogue: CatalogueIndex, queries: DataFrame) -> DataFrame:
    """Find each query's best match in its `shard` that scores at least `floor`. Shards with no queries are skipped."""
    kmers = catalogue.kmers

    def match_block(
        shard: pa.Table, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[dict]:
        index = _index_entries(shard, kmers)
        for batch in split_batches_by_size(batches):
            yield {"key": batch["key"]} | _find_best_matches(
                *index, kmers, batch, batch["floor"].to_numpy()
            )

    def with_block_id(df: DataFrame, block: Column) -> DataFrame:
        return skew_safe_join(df, block_counts, ["shard"], is_stored=True).select(
            *df.columns, block.alias("block")
        )

    n_blocks = F.ceil(F.sum(F.octet_length("seq")) / LETTERS_PER_BLOCK).alias(
        "n_blocks"
    )
    block_counts = materialize(queries.groupBy("shard").agg(n_blocks))
    query_blocks = with_block_id(
        queries.select("shard", "key", "scope", "seq", "floor"),
        F.pmod(F.xxhash64("key"), "n_blocks"),
    )
    shard_replicas = with_block_id(
        catalogue.entries, F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    )
    n_tasks = block_counts.agg(F.sum("n_blocks")).first()[0] or 0
    return fold_cogroups(
        shard_replicas,
        query_blocks,
        ["shard", "block"],
        match_block,
        _MATCH_SCHEMA,
        n_tasks,
    )


def _scope(column: str | None) -> Column:
    return (F.col(column) if column else F.lit(0)).cast("long").alias("scope")


def _get_or_build_index(
    entries: DataFrame, kmers: Kmers, folder: str
) -> CatalogueIndex:
    """Reuse the latest index in `folder` if its entries and k-mer settings match, otherwise build a new version."""
    spark = entries.sparkSession
    label = f"{kmers.k}-{kmers.alphabet}-{entries.agg(content_digest(*entries.columns)).first()[0]:x}"
    if (latest := get_latest_version(spark, folder)) and latest.label == label:
        log.info("reusing the index %s", latest.path)
        return CatalogueIndex.open(spark, latest.path)
    with new_version(spark, folder, label) as path:
        return CatalogueIndex.build(entries, kmers, path)


def build_matcher(
    catalogue: DataFrame,
    id_column: str,
    kmers: Kmers,
    index_folder: str = "",
    scope: str | None = None,
    min_shared: int = 1,
) -> Matcher:
    """Build a matcher for the catalogue that can be reused across calls to `match(df)` or `hits(df)`.

    Both add `match_id` and `n_shared` to a DataFrame with a `seq` column. Unmatched rows get null and 0. If `scope`
    names a small-integer column in both tables, a row is matched only against entries with the same value.
    An index in `index_folder` is persisted for later runs and rebuilt when the catalogue changes.
    A match requires at least `min_shared` shared k-mers; shards and entries that cannot reach that are pruned.
    """
    if min_shared < 1:
        raise ValueError(f"a match takes at least one shared k-mer, not {min_shared}")
    entries = catalogue.select(
        F.col(id_column).cast("long").alias("match_id"), _scope(scope), "seq"
    )
    entries = entries.filter(F.length("seq") >= kmers.k).dropna()
    if (
        not index_folder
        and not scope
        and total_sequence_length(entries) <= MAX_BROADCAST_LETTERS
    ):
        return BroadcastMatcher(entries, kmers, min_shared)
    if index_folder:
        return IndexedMatcher(
            _get_or_build_index(entries, kmers, index_folder), scope, min_shared
        )
    index = CatalogueIndex.build(
        entries, kmers, new_scratch_path(entries.sparkSession, "index")
    )
    return IndexedMatcher(index, scope, min_shared)
