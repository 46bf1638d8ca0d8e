"""Test exact train/test split sizes and random forest performance on held-out rows."""

import math
from pathlib import Path

import numpy as np
import pytest
from strandline.operators.variants import FEATURE_SETS
from strandline.plans import variants
from tests.support import (
    CARCINOMA,
    profile_row,
    to_tuples,
    write_study,
    write_table,
)


def brute_force_auc(rows) -> float:
    positives, negatives = (
        np.array([row.score for row in rows if row.label == label]) for label in (1, 0)
    )
    return float((np.sign(positives[:, None] - negatives).mean() + 1) / 2)


@pytest.mark.parametrize(
    ("plan", "lowest", "highest"),
    [
        (variants.forest_alleles, 0.55, 0.85),
        (variants.forest_locus, 0.65, 1),
        (variants.forest_alleles_locus, 0.65, 1),
        (variants.forest_locus_onco, 0.65, 1),
    ],
)
def test_forest_holdout_auc_is_in_expected_range(spark, study, plan, lowest, highest):
    rows = plan(spark, study).collect()
    holdout_rows = [row for row in rows if row.is_test]
    assert len(holdout_rows) == math.ceil(len(rows) / 5)
    assert all(
        0 <= row.score <= 1 and row.prediction == (row.score > 0.5) for row in rows
    )
    assert lowest <= brute_force_auc(holdout_rows) <= highest


def test_feature_importances_sum_to_one_and_rank_position_above_phenotype(spark, study):
    importances = {
        row[:2]: row[2]
        for row in to_tuples(variants.forest_feature_importance(spark, study))
    }
    for feature_set in ("alleles", "locus"):
        assert sum(
            importances[feature_set, feature] for feature in FEATURE_SETS[feature_set]
        ) == pytest.approx(1)
    assert (
        importances["locus", "position_vcf"] > importances["locus", "kabuki_pheno"] >= 0
    )


@pytest.mark.parametrize(("n_samples", "predicted"), [(1, None), (2, CARCINOMA)])
def test_stage_prediction_handles_tiny_cohort(spark, tmp_path, n_samples, predicted):
    profiles = [profile_row(f"S{i}", 0, "UNKNOWN", 100.0) for i in range(n_samples)]
    study_dir = write_study(
        tmp_path,
        chunk_profiles=profiles,
        run_manifest=[("S0", CARCINOMA), ("S1", CARCINOMA)],
    )
    assert [
        row.predicted_title
        for row in variants.stage_forest_from_species(spark, study_dir).collect()
    ] == [predicted] * n_samples
