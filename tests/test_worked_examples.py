"""Check plan outputs against hand-calculated values."""

import math

import numpy as np
import pytest

from strandline.plans import functional, reads, statistics, variants
from tests.support import (
    CONTROLS,
    assert_same_rows,
    lineage,
    profile_row,
    make_read_rows,
    write_study,
)

ADAPTER = "GTCAGTTCGACC"
# The quality characters +, 5, ? and I encode Phred scores 10, 20, 30 and 40.
READS = [("ACG", "I5+"), ("acg", "?5?"), ("NT", "+I"), ("G", "I"), ("ACGT", "II")]
SCORES = [
    (1, 0.9),
    (1, 0.8),
    (0, 0.8),
    (1, 0.6),
    (1, 0.5),
    (0, 0.5),
    (0, 0.3),
    (0, 0.1),
]
CONTIGS = ["G" * 1500, "c" * 500 + "N" * 500, "A" * 500, "G" * 499, None]
COMMUNITIES = {
    "A": {"x": 50, "y": 50},
    "B": {"x": 100},
    "C": {"x": 20, "y": 60, "z": 20},
}
ORTHOLOGS = [
    (1, "MKVLA", "f", ["p", "q", "p"]),
    (2, "WWYYH", "g", ["q"]),
    (3, "CCDDE", "h", ["p", None]),
]
PROTEINS = ["MKVLA", "mkvla*", "WWYYH", "AAAAA"]

EXPECTED = {
    reads.qc_basic_stats: [("S", 4, 1, 9, 1, 3, 5 / 9, 240 / 9)],
    reads.qc_position_quality: [
        ("S", 1, 4, 30.0, 10, 10, 30, 40, 40),
        ("S", 2, 3, 80 / 3, 20, 20, 20, 40, 40),
        ("S", 3, 2, 20.0, 10, 10, 10, 30, 30),
    ],
    reads.qc_position_content: [
        ("S", 1, 4, 0.5, 0.0, 0.25, 0.0, 0.25),
        ("S", 2, 3, 0.0, 2 / 3, 0.0, 1 / 3, 0.0),
        ("S", 3, 2, 0.0, 0.0, 1.0, 0.0, 0.0),
    ],
    reads.qc_read_histograms: [
        *[("S", "length", *bin_count) for bin_count in [(1, 1), (2, 1), (3, 2)]],
        *[("S", "gc", *bin_count) for bin_count in [(0, 1), (66, 2), (100, 1)]],
        *[("S", "quality", mean, 1) for mean in (23, 25, 26, 40)],
    ],
    reads.qc_duplication: [("S", 1, 2, 0.5), ("S", 2, 1, 0.5)],
    reads.qc_overrepresented: [("S", "ACG", 2, 0.5)],
    functional.assembly_stats: [("S", 3, 3000, 1500, 1500, 1, 2 / 3)],
    functional.pathway_counts: [("S", "p", 2, 1, 0.5), ("S", "q", 3, 2, 1.0)],
    functional.pathway_network: [(CONTROLS, "p", "q", 2, 1, 1, 2, 3, 2 / 3)],
    statistics.nearest_samples: [
        ("A", 1, "C", 0.3),
        ("A", 2, "B", 0.5),
        ("B", 1, "A", 0.5),
        ("B", 2, "C", 0.8),
        ("C", 1, "A", 0.3),
        ("C", 2, "B", 0.8),
    ],
    variants.roc_curve: [
        ("m", point, threshold, tp, fp, tp / 4, fp / 4)
        for point, (threshold, tp, fp) in enumerate(
            [
                (None, 0, 0),
                (0.9, 1, 0),
                (0.8, 2, 1),
                (0.6, 3, 1),
                (0.5, 4, 2),
                (0.1, 4, 4),
            ]
        )
    ],
    variants.roc_auc: [("m", 4, 4, 0.8125, 0.8125)],
    variants.classification_report: [
        *[("m", entry, 0.75, 0.75, 0.75, 4) for entry in ("Benign", "Pathogenic")],
        *[
            ("m", entry, 0.75, 0.75, 0.75, 8)
            for entry in ("accuracy", "macro avg", "weighted avg")
        ],
    ],
}


@pytest.fixture(scope="module")
def worked_study(spark, tmp_path_factory) -> str:
    return write_study(
        tmp_path_factory.mktemp("worked"),
        run_manifest=[("S", CONTROLS)],
        seq_reads=make_read_rows({"S": READS}),
        contigs=[(i, "S", i % 2, "c", seq) for i, seq in enumerate(CONTIGS)],
        proteins=[(i, "S", 0, "p", seq) for i, seq in enumerate(PROTEINS)],
        orthologs=ORTHOLOGS,
        holdout_scores=[(i, "m", *prediction) for i, prediction in enumerate(SCORES)],
        chunk_profiles=[
            profile_row(sample, 0, lineage(species), percent)
            for sample, community in COMMUNITIES.items()
            for species, percent in community.items()
        ],
    )


@pytest.mark.parametrize("plan", EXPECTED)
def test_plan_returns_expected_rows(spark, worked_study, plan):
    assert_same_rows(plan(spark, worked_study), EXPECTED[plan])


def test_classification_report_averages_with_imbalanced_classes(spark, tmp_path):
    predictions = [(1, 0.9), (0, 0.7), (0, 0.5), (0, 0.1)]
    study = write_study(
        tmp_path,
        holdout_scores=[
            (i, "m", *prediction) for i, prediction in enumerate(predictions)
        ],
    )
    expected = [
        ("Benign", 1.0, 2 / 3, 0.8, 3),
        ("Pathogenic", 0.5, 1.0, 2 / 3, 1),
        ("accuracy", 0.75, 0.75, 0.75, 4),
        ("macro avg", 0.75, 5 / 6, 11 / 15, 4),
        ("weighted avg", 0.875, 0.75, 23 / 30, 4),
    ]
    assert_same_rows(
        variants.classification_report(spark, study).drop("model_name"), expected
    )


def test_adapter_content_is_cumulative_from_first_match_per_read(spark, tmp_path):
    study = write_study(
        tmp_path,
        seq_reads=make_read_rows(
            {"S": [ADAPTER * 2, "aa" + ADAPTER.lower(), ADAPTER[:-1], "A"]}
        ),
    )
    adapter_df = reads.qc_adapter_content(spark, study)
    assert adapter_df.count() == 3 * 24
    expected = [("S", ADAPTER, pos, 0.25 + 0.25 * (pos > 2)) for pos in range(1, 25)]
    assert_same_rows(adapter_df.filter("read_share > 0"), expected)


def test_qc_thresholds_are_exclusive(spark, tmp_path):
    unique_seqs = ["A" * n for n in range(1, 21)]
    # Four samples per check: at the warn threshold, just past it, at the fail threshold, and just past it.
    cases = {
        "quality": [[("AC", qual)] for qual in ("<<", "<;", "55", "54")],
        "n": [["N" * n + "A" * (20 - n)] for n in (1, 2, 4, 5)],
        "duplicate": [unique_seqs[: 20 - n] + ["A"] * n for n in (4, 5, 10, 11)],
        "adapter": [
            [ADAPTER + seq for seq in unique_seqs[:n]] + unique_seqs[n:m]
            for n in (1, 2)
            for m in (20, 19)
        ],
    }
    samples = {
        f"{check} {i}": seqs
        for check, group in cases.items()
        for i, seqs in enumerate(group)
    }
    report = reads.read_qc_report(
        spark, write_study(tmp_path, seq_reads=make_read_rows(samples))
    ).collect()
    assert len(report) == len(samples)
    for row in report:
        check, i = row.sample_id.split()
        assert (
            row[f"{check}_status"]
            == row.status
            == ["pass", "warn", "warn", "fail"][int(i)]
        ), row


def test_auc_comparison_uses_only_cases_scored_by_both_models(spark, tmp_path):
    scores = {
        "a": [0.9, 0.8, 0.2, 0.1],
        "b": [0.9, 0.3, 0.5, 0.1],
        "c": [9.0, 8.0, 2.0, 1.0],
        "d": [0.5],
    }
    rows = [
        (i, model, int(i < 2), score)
        for model, values in scores.items()
        for i, score in enumerate(values)
    ]
    comparison_df = variants.compare_model_auc(
        spark, write_study(tmp_path, holdout_scores=[*rows, (1, "b", 1, 0.0)])
    )
    # Under model b, the DeLong placement values of one positive and one negative drop by 0.5, so both variances are 1/8.
    expected = [
        ("a", "b", 2, 2, 1.0, 0.75, math.sqrt(1 / 8), math.erfc(0.5)),
        ("a", "c", 2, 2, 1.0, 1.0, 0.0, None),
        ("a", "d", 1, 0, None, None, None, None),
    ]
    assert_same_rows(comparison_df.filter("model_a = 'a'"), expected)
