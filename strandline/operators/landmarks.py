"""Approximate principal coordinates analysis in time linear in the cohort size (de Silva and Tenenbaum 2004).

A bounded number of samples are selected by hash as landmarks and ordinated exactly. Any sample's coordinates are then
a weighted sum of its squared distances to the landmarks. The landmark embedding has more axes than requested, and the
output axes are the directions of greatest variance of the full cohort within that embedding.

A projection is a table of the landmarks and their weights. A sample's coordinates depend only on the projection and
its own abundances, so samples can be added incrementally without changing existing coordinates.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.operators.distances import double_centre
from strandline.operators.ordination import MIN_EIGENVALUE
from strandline.operators.partials import sum_matrices
from strandline.runtime import get_shuffle_partitions

DEFAULT_LANDMARKS = 1024
MIN_LANDMARKS = 3
EXTRA_AXES = 30
PROJECTION_SCHEMA = "sample_id string, features array<long>, values array<double>, weights array<double>, origin array<double>"


class _Landmarks(NamedTuple):
    """The landmark abundance matrix, with one row for each of the sorted `features` present in any landmark."""

    features: np.ndarray
    abundances: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "_Landmarks":
        features, row_indices = np.unique(
            pc.list_flatten(table["features"]).to_numpy(), return_inverse=True
        )
        abundances = np.zeros((len(features), len(table)))
        abundances[
            row_indices, pc.list_parent_indices(table["features"]).to_numpy()
        ] = pc.list_flatten(table["values"])
        return cls(features, abundances)

    def squared_distances(
        self, samples: pa.Table | pa.RecordBatch
    ) -> Iterator[np.ndarray]:
        """Yield each sample's squared Bray-Curtis distances to the landmarks.

        The sums are independent of the other samples in the batch and of the order of the sample's species.
        """
        totals = self.abundances.sum(axis=0)
        for features, values in zip(samples["features"], samples["values"]):
            order = np.argsort(features.values)
            features = features.values.to_numpy()[order]
            values = values.values.to_numpy()[order]
            row_indices = np.searchsorted(self.features, features) % len(self.features)
            is_shared = self.features[row_indices] == features
            shared_abundance = np.minimum(
                self.abundances[row_indices[is_shared]], values[is_shared, None]
            ).sum(axis=0)
            yield (1 - 2 * shared_abundance / (values.sum() + totals)) ** 2


def _repartition_samples(samples_df: DataFrame) -> DataFrame:
    """Repartition to a fixed partition count, since computing distances costs far more than the data size suggests."""
    return samples_df.select("sample_id", "features", "values").repartition(
        get_shuffle_partitions(samples_df.sparkSession), "sample_id"
    )


def _compute_cohort_axes(
    samples_df: DataFrame, landmarks: _Landmarks, weights: np.ndarray, n_axes: int
) -> tuple[np.ndarray, ...]:
    """Return the projection weights for the cohort's principal axes, and the cohort centroid along those axes."""
    landmarks_broadcast = samples_df.sparkSession.sparkContext.broadcast(
        tuple(landmarks)
    )

    def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
        augmented_coords = np.array(
            [
                [1, *row @ weights]
                for row in _Landmarks(*landmarks_broadcast.value).squared_distances(
                    batch
                )
            ]
        )
        return augmented_coords.T @ augmented_coords

    moment_sums = sum_matrices(
        _repartition_samples(samples_df), compute_moments, (weights.shape[1] + 1,) * 2
    )
    landmarks_broadcast.unpersist()
    mean = moment_sums[0, 1:] / moment_sums[0, 0]
    rotation = np.linalg.eigh(
        moment_sums[1:, 1:] / moment_sums[0, 0] - np.outer(mean, mean)
    )[1][:, ::-1]
    rotation = np.pad(rotation, ((0, 0), (0, n_axes)))[:, :n_axes]
    return weights @ rotation, mean @ rotation


def fit_landmark_projection(
    samples_df: DataFrame,
    n_axes: int = 2,
    n_landmarks: int = DEFAULT_LANDMARKS,
    seed: int = 0,
) -> DataFrame:
    """Fit a landmark projection with PROJECTION_SCHEMA. It is empty if there are fewer than MIN_LANDMARKS landmarks.

    Coordinates are exact for cohorts of up to `n_landmarks` samples. An axis with no remaining variance is 0 for
    every sample, and each other axis is oriented so that its farthest landmark has a positive coordinate.
    """
    spark = samples_df.sparkSession
    sampling_hash = F.xxhash64(F.lit(seed), "sample_id")
    landmark_table = (
        samples_df.select("sample_id", "features", "values")
        .orderBy(sampling_hash, "sample_id")
        .limit(n_landmarks)
        .toArrow()
    )
    if len(landmark_table) < MIN_LANDMARKS:
        return spark.createDataFrame([], PROJECTION_SCHEMA)
    landmarks = _Landmarks.of(landmark_table)
    squared_distances = np.array(list(landmarks.squared_distances(landmark_table)))
    eigenvalues, eigenvectors = np.linalg.eigh(double_centre(squared_distances / -2))
    top_axes = np.flatnonzero(eigenvalues > MIN_EIGENVALUE)[-n_axes - EXTRA_AXES :]
    weights, origin = _compute_cohort_axes(
        samples_df,
        landmarks,
        eigenvectors[:, top_axes] / -2 / np.sqrt(eigenvalues[top_axes]),
        n_axes,
    )
    coords = squared_distances @ weights - origin
    signs = np.where(
        coords[np.abs(coords).argmax(axis=0), np.arange(n_axes)] < 0, -1, 1
    )
    landmark_table = landmark_table.append_column(
        "weights", pa.array(list(weights * signs))
    )
    return spark.createDataFrame(
        landmark_table.append_column(
            "origin", pa.array([origin * signs] * len(landmark_table))
        )
    )


def project_samples(
    samples_df: DataFrame, projection_df: DataFrame, n_axes: int = 2
) -> DataFrame:
    """Return each `sample_id` with coordinates `pc1`, `pc2` and so on, which are null if the projection is empty."""
    axis_cols = [f"pc{axis}" for axis in range(1, n_axes + 1)]
    landmark_table = projection_df.toArrow().sort_by("sample_id")
    if not len(landmark_table):
        return samples_df.select(
            "sample_id", *[F.lit(None).cast("double").alias(name) for name in axis_cols]
        )
    weights = np.array(landmark_table["weights"].to_pylist())
    origin = np.array(landmark_table["origin"][0].as_py())
    landmarks_broadcast = samples_df.sparkSession.sparkContext.broadcast(
        tuple(_Landmarks.of(landmark_table))
    )

    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coords = np.array(
                [
                    row @ weights - origin
                    for row in _Landmarks(*landmarks_broadcast.value).squared_distances(
                        batch
                    )
                ]
            )
            yield pa.record_batch(
                {"sample_id": batch["sample_id"]} | dict(zip(axis_cols, coords.T))
            )

    return _repartition_samples(samples_df).mapInArrow(
        project_batches,
        ", ".join(["sample_id string", *(f"{name} double" for name in axis_cols)]),
    )
