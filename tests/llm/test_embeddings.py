"""Tests for embedding groups and link counts against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pyarrow as pa

from strandline.llm import embeddings, plans
from strandline.llm.embeddings import SimilaritySearch, group_similar_vectors
from tests.llm.corpus import connected_components, with_clashing_columns
from tests.support import assert_same_rows, read_table_rows, to_tuples


def table(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")
    )


def brute_force_duplicates(ids: list[int], vectors: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(len(ids), dtype=bool)
    roots = connected_components(
        ids, [(ids[i], ids[j]) for i, j in np.argwhere(adjacency)]
    )
    return [
        (vec_id, int(n), roots[vec_id], roots[vec_id] == vec_id)
        for vec_id, n in zip(ids, adjacency.sum(axis=1))
    ]


def test_recall_of_isolated_pairs_at_the_threshold(spark):
    planes = np.linalg.qr(np.random.default_rng(1).normal(size=(3000, 64, 2)))[0]
    cosines = np.where(np.arange(3000) < 2500, 0.9001, 0.8999)[:, None]
    vectors = np.vstack(
        [
            planes[..., 0],
            cosines * planes[..., 0] + np.sqrt(1 - cosines**2) * planes[..., 1],
        ]
    )
    duplicates = (
        group_similar_vectors(table(spark, enumerate(vectors.tolist())))
        .filter("NOT kept")
        .collect()
    )
    assert all(
        row.component_id == row.vec_id - 3000 < 2500 and row.n_links == 1
        for row in duplicates
    )
    assert len(duplicates) >= 0.99 * 2500


def test_recall_in_dense_region_spanning_many_windows(spark):
    # Cosine similarity is about 0.7 for unrelated vectors and just over 0.9 for duplicates. Each window covers under 1% of the region.
    planes = np.linalg.qr(np.random.default_rng(5).normal(size=(1500, 127, 2)))[0]
    residuals = np.vstack(
        [
            planes[..., 0],
            0.668 * planes[..., 0] + math.sqrt(1 - 0.668**2) * planes[..., 1],
        ]
    )
    vectors = np.column_stack(
        [np.full(len(residuals), math.sqrt(0.7)), math.sqrt(0.3) * residuals]
    )
    expected = {
        row for row in brute_force_duplicates(list(range(3000)), vectors) if row[1]
    }
    groups_df = group_similar_vectors(
        table(spark, enumerate(vectors.tolist())),
        SimilaritySearch(window=4, crowd_window=8),
    )
    actual = set(to_tuples(groups_df.filter("n_links > 0")))
    assert actual <= expected and len(actual) >= 0.95 * len(expected)


def test_hyperplanes_through_centroid_split_dense_region_evenly():
    vectors = 1 + 0.2 * np.random.default_rng(6).normal(size=(2000, 32))
    (quantized,) = embeddings._quantize(
        [pa.record_batch({"id": np.arange(2000), "vector": vectors.tolist()})]
    )
    centroid = embeddings._compute_centroids(
        pa.ListArray.from_arrays([0, 2000], quantized["code"])
    )[0]
    run_columns = {
        "pass": np.zeros(2000, int),
        "length": np.full(2000, 32, np.int32),
        "run": np.full(2000, 77),
    }
    members = pa.record_batch(
        {
            "id": quantized["id"],
            "code": quantized["code"],
            "centre": pa.repeat(centroid, 2000),
            **run_columns,
        }
    )
    first_pass, second_pass = SimilaritySearch().centred_keys([members], range(2, 4))
    bit_frequencies = (
        first_pass["key"].to_numpy()[:, None] >> np.arange(embeddings.KEY_BITS) & 1
    ).mean(axis=0)
    assert np.abs(bit_frequencies - 0.5).max() < 0.05
    assert (
        first_pass["pass"][0] != second_pass["pass"][0]
        and first_pass["key"] != second_pass["key"]
    )


def test_quantization_error_does_not_affect_links(spark):
    # Sparse vectors with one dominant component have the largest quantization error. Each pair has a distinct dimension.
    rng = np.random.default_rng(3)
    rows = []
    expected = []
    for pair in range(40):
        plane = np.linalg.qr(rng.normal(size=(pair + 2, 2)) ** 7)[0]
        cosine = 0.9 + (1e-12 if pair % 2 else -1e-12)
        rows += [
            (pair, plane[:, 0].tolist()),
            (100 + pair, (plane @ [cosine, math.sqrt(1 - cosine**2)]).tolist()),
        ]
        expected += [(pair, pair % 2), (100 + pair, pair % 2)]
    assert_same_rows(
        group_similar_vectors(table(spark, rows)).select("vec_id", "n_links"), expected
    )


def test_large_duplicate_groups_merge_transitively(spark):
    # Adjacent groups are 0.4 radians apart and linked. The outer two are not directly linked and are far from the centroid.
    vectors_df = spark.range(300_000).selectExpr(
        "id AS vec_id", "array(cos(id % 3 * 0.4), sin(id % 3 * 0.4)) AS embedding"
    )
    result_df = group_similar_vectors(vectors_df).selectExpr(
        "vec_id % 3 AS pool", "n_links", "component_id"
    )
    expected = [
        (0, 199_999, 0, 100_000),
        (1, 299_999, 0, 100_000),
        (2, 199_999, 0, 100_000),
    ]
    assert_same_rows(result_df.groupBy(*result_df.columns).count(), expected)


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    unlinked_rows = [
        *enumerate(invalid_vectors * 2),
        (None, [1.0, 1.0]),
        (30, [1.0, 1.0, 0.0]),
    ]
    linked_rows = [
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (22, [1e-300, 1e-300]),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _ in unlinked_rows] + [
        (i, 2, 20, i == 20) for i, _ in linked_rows
    ]
    assert_same_rows(
        group_similar_vectors(table(spark, unlinked_rows + linked_rows)), expected
    )


def test_handles_empty_table(spark):
    assert to_tuples(group_similar_vectors(table(spark, []))) == []


def test_plan_matches_brute_force(spark, study):
    rows = read_table_rows(study, "embeddings")
    expected = brute_force_duplicates(
        [row["vec_id"] for row in rows], np.array([row["embedding"] for row in rows])
    )
    assert_same_rows(plans.embedding_dedup(spark, study), expected)
