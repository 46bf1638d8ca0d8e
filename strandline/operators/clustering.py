"""Average-linkage clustering from a table of pairwise distances.

Under average linkage, mutual nearest neighbours can be merged independently of all other merges (Murtagh 1983).
Clusters are therefore partitioned into groups of bounded size, and each task merges within its group for as long as
no external cluster can be nearer. Spark then aggregates the distances and regroups, until the remaining clusters fit
into one group. A cluster takes the smallest name among its members, and ties are broken by smallest name.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.functions.values import floor_divide
from strandline.operators.joins import skew_safe_join
from strandline.operators.ordering import with_row_number
from strandline.operators.partials import fold_groups
from strandline.runtime import Materializer, materialize, working_tables

CLUSTERS_PER_GROUP = 2000
_PAIR = ("a", "b", "distance", "size_a", "size_b")
_MERGE = "cluster_a string, cluster_b string, height double, size long, ends_in string, end_size long"


def _find_nn_chain_merges(
    distances: np.ndarray, sizes: np.ndarray, external_bounds: list[tuple]
) -> list[tuple]:
    """Run the nearest-neighbour chain algorithm within one group and return its merges.

    `external_bounds` holds, for each cluster, a lower bound on the (distance, index) of its nearest neighbour in other
    groups. A chain that may leave the group is deferred to a later pass. The arguments are updated in place.
    """
    merges, chain, is_active = [], [], sizes > 0
    while is_active.any():
        chain = chain or [int(is_active.argmax())]
        nearest = int(distances[chain[-1]].argmin())
        if (
            not is_active[nearest]
            or (distances[chain[-1], nearest], nearest) >= external_bounds[chain[-1]]
        ):
            is_active[chain], chain = False, []
        elif chain[-2:-1] != [nearest]:
            chain.append(nearest)
        else:
            a, b = sorted((chain.pop(), chain.pop()))
            sizes[a] += sizes[b]
            merges.append((a, b, distances[a, b], sizes[a]))
            weight = sizes[b] / sizes[a]
            others = np.flatnonzero(np.isfinite(distances[a] + distances[b]))
            distances[a, others] += (
                distances[b, others] - distances[a, others]
            ) * weight
            distances[others, a] = distances[a, others]
            distances[b], distances[:, b], is_active[b] = np.inf, np.inf, False
            (dist_a, neighbour_a), (dist_b, neighbour_b) = (
                external_bounds[a],
                external_bounds[b],
            )
            external_bounds[a] = (
                dist_a if dist_a == dist_b else dist_a + (dist_b - dist_a) * weight
            ), min(neighbour_a, neighbour_b)
    return merges


def _merge_group(_: dict, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield the merges within one group. In rows with null sizes, `b` is the nearest cluster outside the group."""
    pairs = pa.Table.from_batches(list(batches))
    names = pc.unique(pa.chunked_array(pairs["a"].chunks + pairs["b"].chunks)).sort()
    a, b = (pc.index_in(pairs[side], names).to_numpy() for side in "ab")
    pair_distances = pairs["distance"].to_numpy()
    is_internal = pairs["size_b"].is_valid().to_numpy()
    distances = np.full((len(names), len(names)), np.inf)
    sizes = np.zeros(len(names), np.int64)
    distances[a[is_internal], b[is_internal]] = distances[
        b[is_internal], a[is_internal]
    ] = pair_distances[is_internal]
    sizes[a[is_internal]], sizes[b[is_internal]] = (
        pairs[size_col].drop_null().to_numpy() for size_col in ("size_a", "size_b")
    )
    external_bounds = [(np.inf, 0)] * len(names)
    for cluster, distance, neighbour in zip(
        a[~is_internal], pair_distances[~is_internal], b[~is_internal]
    ):
        external_bounds[cluster] = distance, neighbour

    if merges := _find_nn_chain_merges(distances, sizes, external_bounds):
        roots = np.arange(len(names))
        for target, source, *_ in reversed(merges):
            roots[source] = roots[target]
        target, source, heights, new_sizes = map(np.array, zip(*merges))
        yield {
            "cluster_a": names.take(target),
            "cluster_b": names.take(source),
            "height": heights,
            "size": new_sizes,
            "ends_in": names.take(roots[target]),
            "end_size": sizes[roots[target]],
        }


def _group_clusters(pairs: DataFrame, store: Materializer) -> DataFrame:
    """Group clusters in order of their closest pair, to co-locate mutual nearest neighbours and chain members."""
    endpoints = pairs.select(
        F.explode(F.array("a", "b")).alias("cluster"),
        F.struct("distance", "a", "b").alias("pair"),
    )
    closest_pairs = store(endpoints.groupBy("cluster").agg(F.min("pair").alias("pair")))
    ranked = with_row_number(closest_pairs, "rank", [], ["pair", "cluster"])
    groups = ranked.select(
        "cluster", floor_divide(F.col("rank") - 1, CLUSTERS_PER_GROUP)
    )
    grouped_pairs = skew_safe_join(
        skew_safe_join(pairs, groups.toDF("a", "group"), ["a"]),
        groups.toDF("b", "group_b"),
        ["b"],
    )
    is_internal = F.col("group") == F.col("group_b")
    external_pairs = grouped_pairs.filter(~is_internal)
    symmetric_pairs = external_pairs.select("group", "a", "distance", "b").union(
        external_pairs.select("group_b", "b", "distance", "a")
    )
    nearest = symmetric_pairs.groupBy("group", "a").agg(
        F.min(F.struct("distance", "b")).alias("other")
    )
    return grouped_pairs.filter(is_internal).unionByName(
        nearest.select("group", "a", "other.*"), allowMissingColumns=True
    )


def _apply_merges(pairs: DataFrame, merges: DataFrame) -> DataFrame:
    merged_cluster = F.struct(
        F.col("ends_in").alias("name"), F.col("end_size").alias("size")
    )
    cluster_mapping = merges.select(
        F.explode(F.array("cluster_a", "cluster_b")), merged_cluster
    ).distinct()
    pairs = pairs.withColumn("weight", F.col("size_a") * F.col("size_b"))
    for side in "ab":
        original_cluster = F.struct(
            F.col(side).alias("name"), F.col(f"size_{side}").alias("size")
        )
        pairs = skew_safe_join(
            pairs, cluster_mapping.toDF(side, "grown"), [side], "left"
        )
        pairs = pairs.withColumn(side, F.coalesce("grown", original_cluster)).drop(
            "grown"
        )
    pair_key = F.least("a", "b").alias("one"), F.greatest("a", "b").alias("other")
    by_pair = pairs.filter(F.col("a") != F.col("b")).groupBy(*pair_key)
    # Clamp the mean so that averaging equal distances is exact, which preserves ties.
    weighted_mean = F.sum(F.col("distance") * F.col("weight")) / F.sum("weight")
    averaged = by_pair.agg(
        F.least(F.greatest(weighted_mean, F.min("distance")), F.max("distance")).alias(
            "distance"
        )
    )
    return averaged.select(
        "one.name", "other.name", "distance", "one.size", "other.size"
    ).toDF(*_PAIR)


def average_linkage(distances: DataFrame) -> DataFrame:
    """Return one row per merge. `distances` must list every pair once, as (lower name, higher name, distance)."""

    def merge_within_groups(grouped_pairs: DataFrame) -> DataFrame:
        return fold_groups(grouped_pairs, ["group"], _merge_group, _MERGE, keep=[])

    initial_size = F.lit(1).cast("long")
    with working_tables(distances.sparkSession) as store:
        pairs, merges = (
            store(distances.select("*", initial_size, initial_size).toDF(*_PAIR)),
            [],
        )
        while pairs.count() > math.comb(CLUSTERS_PER_GROUP, 2):
            merges.append(store(merge_within_groups(_group_clusters(pairs, store))))
            pairs = store(_apply_merges(pairs, merges[-1]))
        merges.append(merge_within_groups(pairs.withColumn("group", F.lit(0))))
        return materialize(
            reduce(DataFrame.unionByName, merges).drop("ends_in", "end_size")
        )


def compute_leaf_order(merges: DataFrame, leaves: DataFrame) -> DataFrame:
    """Return the `name` and 1-based dendrogram `position` of each leaf in the single-column `leaves`.

    The smaller name comes first at each merge, so a cluster is offset from the one it was merged into by that
    cluster's size before the merge. Offsets are accumulated towards the root by pointer doubling.
    """
    sizes = merges.groupBy(F.col("cluster_a").alias("cluster_b")).agg(
        F.max("size").alias("own_size")
    )
    offset = F.col("size") - F.coalesce("own_size", F.lit(1))
    merges_with_sizes = merges.join(sizes, "cluster_b", "left")
    pointers = merges_with_sizes.select("cluster_b", "cluster_a", offset).toDF(
        "name", "anchor", "position"
    )
    root = (
        leaves.toDF("name")
        .agg(F.min("name").alias("name"), F.lit(1).alias("position"))
        .dropna()
    )
    with working_tables(merges.sparkSession) as store:
        pointers = store(pointers.unionByName(root, allowMissingColumns=True))
        while not pointers.dropna().isEmpty():
            with_ancestors = pointers.join(
                pointers.toDF("anchor", "next", "shift"), "anchor", "left"
            )
            position = F.col("position") + F.zeroifnull("shift")
            pointers = store(
                with_ancestors.select(
                    "name", F.col("next").alias("anchor"), position.alias("position")
                )
            )
        return materialize(pointers.drop("anchor"))
