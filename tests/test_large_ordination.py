"""Test estimated eigenvalues and landmark projections against a full eigendecomposition."""

from pathlib import Path

import numpy as np
import pytest

from strandline.jobs.maps import MapStore
from strandline.operators.landmarks import fit_landmark_projection, project_samples
from strandline.plans import statistics
from tests import brute_force
from tests.cohorts import EXAMPLE_MATRIX, make_communities, dense, gradient_cohort
from tests.support import assert_same_rows, run_sql, to_tuples


def exact_explained_variance(matrix: np.ndarray) -> np.ndarray:
    eigenvalues = np.linalg.eigvalsh(
        brute_force.double_centre(brute_force.bray_curtis(matrix))
    )
    total = eigenvalues[eigenvalues > 0].sum()
    return np.array(
        [
            (axis, eigenvalues[-axis], total, eigenvalues[-axis] / total)
            for axis in (1, 2)
        ]
    )


def relative_explained_variance(matrix: np.ndarray, coords: np.ndarray) -> float:
    """Return the centred matrix's sum of squares explained by the coordinates, relative to exact PCoA."""
    centred = brute_force.double_centre(brute_force.bray_curtis(matrix))
    coords = coords - coords.mean(axis=0)
    explained = np.square(centred).sum() - np.square(centred - coords @ coords.T).sum()
    return explained / np.square(np.linalg.eigvalsh(centred)[-2:]).sum()


def collect_sorted_coordinates(df) -> np.ndarray:
    return np.array(
        [
            (row.pc1, row.pc2)
            for row in sorted(df.collect(), key=lambda row: int(row.sample_id[1:]))
        ]
    )


def test_projection_is_exact_when_all_samples_are_landmarks(spark):
    samples = make_communities(spark, EXAMPLE_MATRIX)
    expected = brute_force.principal_coordinates(
        brute_force.bray_curtis(EXAMPLE_MATRIX)
    )[1]
    assert collect_sorted_coordinates(
        project_samples(samples, fit_landmark_projection(samples))
    ) == pytest.approx(expected, abs=1e-9)


def test_projection_is_accurate_with_ten_percent_landmarks(spark):
    matrix = gradient_cohort(1000, 30)
    samples = make_communities(spark, matrix)
    assert (
        relative_explained_variance(
            matrix,
            collect_sorted_coordinates(
                project_samples(
                    samples, fit_landmark_projection(samples, n_landmarks=100)
                )
            ),
        )
        > 0.99
    )


def test_extend_preserves_coordinates_and_projects_duplicates_identically(
    spark, tmp_path
):
    store = MapStore(spark, str(tmp_path))
    with pytest.raises(ValueError, match="holds no map"):
        store.read()
    store.draw(make_communities(spark, EXAMPLE_MATRIX))
    before = collect_sorted_coordinates(store.read())
    # The first sample has changed, the seventh is a copy of the second, and the last has only an unknown species.
    updated_samples = make_communities(
        spark,
        np.vstack(
            [
                np.pad(EXAMPLE_MATRIX[[5, 1, 2, 3, 4, 5, 1]], ((0, 0), (0, 1))),
                np.eye(5)[4],
            ]
        ),
    )
    for _ in range(2):
        store.extend(updated_samples)
    after = collect_sorted_coordinates(store.read())
    assert (
        after[:7].tolist() == before[[0, 1, 2, 3, 4, 5, 1]].tolist()
        and np.isfinite(after[7:]).sum() == 2
    )
    assert sorted(to_tuples(store.read().where("is_new").select("sample_id"))) == [
        ("S006",),
        ("S007",),
    ]


def test_projection_with_too_few_or_identical_landmarks(spark):
    samples = make_communities(spark, EXAMPLE_MATRIX[:2])
    for matrix, expected in ((EXAMPLE_MATRIX[:2], None), (np.ones((3, 2)), 0.0)):
        projected_df = project_samples(
            samples, fit_landmark_projection(make_communities(spark, matrix))
        )
        assert_same_rows(
            projected_df, [("S000", expected, expected), ("S001", expected, expected)]
        )


def test_late_arriving_samples_are_projected_accurately(spark, study):
    study = str(Path(study).with_name("sf0.1"))
    matrix, titles = dense(study, titled=False, with_species=True)
    result_pdf = statistics.place_new_samples(spark, study).toPandas()
    result_pdf = result_pdf.set_index("sample_id").sort_index()
    late_ids = run_sql(
        study, "SELECT sample_id FROM chunk_profiles WHERE written_at >= '2025-03-01'"
    )[0].to_pylist()
    assert result_pdf.sample_title.fillna("").to_dict() == titles.fillna("").to_dict()
    assert result_pdf.is_new.tolist() == result_pdf.index.isin(late_ids).tolist()
    assert (
        relative_explained_variance(
            matrix.to_numpy(), result_pdf[["pc1", "pc2"]].to_numpy()
        )
        >= 0.95
    )
