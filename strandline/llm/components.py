"""Distributed connected components for graphs of any size."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.llm.groups import join_groups
from strandline.runtime import Materializer

LINKS = "id long, component long"
LINKS_PER_TASK = 1_000_000


def build_star_edges(one: np.ndarray, other: np.ndarray) -> pa.RecordBatch:
    """Contract an edge list to stars, with one edge from each non-root id to the smallest id in its component."""
    ids, endpoints = np.unique(
        np.concatenate([one, other]).astype(np.int64), return_inverse=True
    )
    one, other, parent = (
        endpoints[: len(one)],
        endpoints[len(one) :],
        np.arange(len(ids)),
    )
    while len(one):
        np.minimum.at(parent, np.maximum(one, other), np.minimum(one, other))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[one] != parent[other]
        one = parent[one[roots_differ]]
        other = parent[other[roots_differ]]
    is_child = parent != np.arange(len(ids))
    return pa.record_batch({"id": ids[is_child], "component": ids[parent[is_child]]})


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if buffered := list(batches):
        edges = pa.Table.from_batches(buffered)
        yield build_star_edges(edges["id"].to_numpy(), edges["component"].to_numpy())


def connected_components(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Given edges (`id`, `component`), map each id to the smallest id in its component. Root ids are omitted.

    Each iteration contracts every partition's edges to stars and then applies pointer jumping, until no id has multiple
    parents or a grandparent. The task count scales with the edge count. To avoid skew from a huge component, edges are
    partitioned by child, which has at most one parent per task, and the join on parents is salted.
    """
    edges = materialize(edges.select("id", "component"))
    while (n_tasks := math.ceil(edges.count() / LINKS_PER_TASK)) > 1:
        partitioned = edges.mapInArrow(_contract_edges, LINKS).repartition(
            n_tasks, "id"
        )
        stars = materialize(partitioned.mapInArrow(_contract_edges, LINKS).distinct())
        by_child = stars.groupBy(F.col("id").alias("node"))
        parents = by_child.agg(
            F.min("component").alias("above"), F.count("*").alias("n")
        )
        child_counts = stars.groupBy(F.col("component").alias("node")).agg(
            F.count("*").alias("n_rows")
        )
        internal_nodes = materialize(
            child_counts.join(parents, "node").select(
                F.col("node").alias("component"), "n_rows", "above"
            )
        )
        if internal_nodes.isEmpty() and parents.filter("n > 1").isEmpty():
            return stars
        with_grandparents = join_groups(
            stars, internal_nodes, "component", "id", "left"
        )
        edges = materialize(
            with_grandparents.select(
                "id", F.coalesce("above", "component").alias("component")
            )
        )
    return materialize(edges.coalesce(1).mapInArrow(_contract_edges, LINKS))
