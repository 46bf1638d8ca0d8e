"""Test operators against values computed by hand or with dense linear algebra, independently of the reference SQL."""

import math

import numpy as np

from strandline.operators import abundance, distances, exploration, linear_model
from strandline.sources.tables import TABLE_SCHEMAS
from tests import brute_force
from tests.cohorts import (
    EXAMPLE_MATRIX,
    EXAMPLE_TITLES,
    make_communities,
    make_cohort_dfs,
)
from tests.support import assert_same_rows, profile_row

RESPONSES = {
    "abundance": EXAMPLE_MATRIX.ravel(),
    "log_abundance": np.log1p(EXAMPLE_MATRIX.ravel()),
}


def residuals(values: np.ndarray) -> np.ndarray:
    """Return the OLS residuals for the example cohort, ordered by sample and species."""
    title_dummies = np.equal.outer(EXAMPLE_TITLES, np.unique(EXAMPLE_TITLES)).repeat(
        4, axis=0
    )
    design = np.hstack([title_dummies, np.tile(np.eye(4), (6, 1))])
    return values - design @ np.linalg.lstsq(design, values)[0]


def test_align_chunks(spark):
    cells = [
        ("A", 0, "x", 1.0),
        ("A", 0, "x", 3.0),
        ("A", 2, "y", 5.0),
        ("A", 2, "x", -1.0),
        ("B", 1, "z", 0.0),
    ]
    profiles_df = spark.createDataFrame(
        [profile_row(*cell) for cell in cells], TABLE_SCHEMAS["chunk_profiles"]
    )
    expected = [
        ("A", "x", 0, 2.0),
        ("A", "x", 2, None),
        ("A", "y", 0, None),
        ("A", "y", 2, 5.0),
        ("B", "z", 1, 0.0),
    ]
    assert_same_rows(abundance.align_chunks(profiles_df), expected)


def test_value_counts_and_record_occurrences(spark):
    df = spark.createDataFrame(
        [("b", 1), ("b", 1), ("a", 2), ("c", 2), *[(None, 2)] * 3],
        "kind string, size int",
    )
    kind_counts = [
        ("kind", 1, "b", 2),
        ("kind", 2, "a", 1),
        ("kind", 3, "c", 1),
        ("kind", 4, None, 3),
    ]
    assert_same_rows(
        exploration.value_counts(df, df.columns),
        [*kind_counts, ("size", 1, "2", 5), ("size", 2, "1", 2)],
    )
    assert_same_rows(
        exploration.count_record_occurrences(df),
        [("b", 1, 2), ("a", 2, 1), ("c", 2, 1)],
    )


def test_fit_summary(spark):
    expected = []
    for response, values in RESPONSES.items():
        rss = np.square(residuals(values)).sum()
        tss = 24 * values.var()
        log_likelihood = -12 * (math.log(2 * math.pi * rss / 24) + 1)
        fit_stats = (
            1 - rss / tss,
            1 - (rss / 18) / (tss / 23),
            (tss - rss) / 5 / (rss / 18),
        )
        information_criteria = (
            12 - 2 * log_likelihood,
            6 * math.log(24) - 2 * log_likelihood,
        )
        expected.append(
            (response, 24, 5, 18, *fit_stats, log_likelihood, *information_criteria)
        )
    assert_same_rows(
        linear_model.fit_summary(
            linear_model.fit(*make_cohort_dfs(spark, EXAMPLE_MATRIX, EXAMPLE_TITLES))
        ),
        expected,
    )


def test_residual_diagnostics(spark):
    expected = []
    for response, values in RESPONSES.items():
        scaled_residuals = residuals(values) / residuals(values).std()
        skew = np.mean(scaled_residuals**3)
        kurtosis = np.mean(scaled_residuals**4)
        durbin_watson = np.square(np.diff(scaled_residuals)).sum() / 24
        expected.append(
            (response, skew, kurtosis, 4 * skew**2 + (kurtosis - 3) ** 2, durbin_watson)
        )
    assert_same_rows(
        linear_model.residual_diagnostics(
            *make_cohort_dfs(spark, EXAMPLE_MATRIX, EXAMPLE_TITLES)
        ),
        expected,
    )


def test_gower_centred_distances(spark):
    matrix = brute_force.double_centre(brute_force.bray_curtis(EXAMPLE_MATRIX))
    expected = [
        (f"S{i:03d}", f"S{j:03d}", value)
        for (i, j), value in np.ndenumerate(matrix)
        if i <= j
    ]
    assert_same_rows(
        distances.gower_centre(make_communities(spark, EXAMPLE_MATRIX)), expected
    )


def test_heatmap_cells(spark):
    cells_df = abundance.build_heatmap_cells(
        *make_cohort_dfs(
            spark, np.array([[0.9, 0], [0.01, 0.001], [0, 0.05]]), [None, "b", "a"]
        )
    )
    by_sample = {
        ("S000", None, 3): (0.05, 0.003),
        ("S001", "b", 2): (0.01, 0.003),
        ("S002", "a", 1): (0.003, 0.05),
    }
    assert_same_rows(
        cells_df,
        [
            (f"s__{j}", *key, value)
            for key, row in by_sample.items()
            for j, value in enumerate(row)
        ],
    )
