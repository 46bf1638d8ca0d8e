"""Test study-stratified PERMANOVA against hat matrices and exhaustive permutations, and PERMANOVA with many groups."""

import itertools
import math

import numpy as np
import pytest

from strandline.operators import permanova
from strandline.operators.pooled_permanova import pooled_permanova, with_study
from strandline.plans import statistics
from tests import brute_force
from tests.cohorts import (
    EXAMPLE_MATRIX,
    EXAMPLE_TITLES,
    make_communities,
    dense,
    gradient_cohort,
    make_titled_communities,
)
from tests.support import assert_same_rows, read_table_rows


def run_pooled_permanova(spark, matrix, studies, titles):
    runs = [(f"S{i:03d}", *run) for i, run in enumerate(zip(studies, titles))]
    manifest_df = spark.createDataFrame(
        runs, "run_accession string, study_accession string, sample_title string"
    )
    return pooled_permanova(
        with_study(make_communities(spark, matrix), manifest_df)
    ).first()


def approx_p_value(exact_p: float):
    """Return a matcher for the exact p-value that allows for the sampling error of 999 random permutations."""
    return pytest.approx(
        exact_p, abs=0.005 + 4 * math.sqrt(exact_p * (1 - exact_p) / 999)
    )


def test_study_effect_is_not_attributed_to_condition(spark):
    matrix = gradient_cohort(120, 15)
    studies = ["p"] * 60 + [None] * 60
    titles = np.array(["ill"] * 48 + ["well"] * 12 + ["ill"] * 12 + ["well"] * 48)
    matrix[:60, 0] += 1
    assert (
        permanova.permanova(make_titled_communities(spark, matrix, titles.tolist()))
        .first()
        .p_value
        == 0.001
    )
    assert run_pooled_permanova(spark, matrix, studies, titles.tolist()).p_value > 0.05
    matrix[titles == "ill", 1] += 0.5
    assert (
        run_pooled_permanova(spark, matrix, studies, titles.tolist()).p_value == 0.001
    )


def test_p_value_is_null_when_condition_is_fully_confounded_with_study(spark):
    expected = brute_force.adjusted_sums_of_squares(
        brute_force.bray_curtis(EXAMPLE_MATRIX), "ppqqrr", EXAMPLE_TITLES
    )
    assert_same_rows(
        [run_pooled_permanova(spark, EXAMPLE_MATRIX, "ppqqrr", EXAMPLE_TITLES)],
        [(6, 3, 3, *expected, None)],
    )


def test_plan_matches_hat_matrices(spark, study):
    matrix, titles = dense(study, with_species=True)
    study_by_run = {
        run["run_accession"]: run["study_accession"]
        for run in read_table_rows(study, "run_manifest")
    }
    studies = [study_by_run[sample] for sample in matrix.index]
    expected = brute_force.adjusted_sums_of_squares(
        brute_force.bray_curtis(matrix.to_numpy()), studies, titles
    )
    result_df = statistics.pooled_study_permanova(spark, study).drop("p_value")
    assert_same_rows(
        result_df,
        [(len(matrix), len(set(studies)), len(set(titles)), *expected)],
        1e-10,
    )


def test_permanova_handles_hundreds_of_groups(spark):
    matrix = gradient_cohort(400, 10)
    titles = [f"title {i % 250}" for i in range(400)]
    result = permanova.permanova(make_titled_communities(spark, matrix, titles)).first()
    assert result[2:5] == (
        400,
        250,
        pytest.approx(brute_force.pseudo_f(brute_force.bray_curtis(matrix), titles)),
    )
    assert 0.01 < result.p_value < 0.99
