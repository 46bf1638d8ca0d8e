"""Test marker specificity against k-mer sets, and evidence-based profiles against hand-computed values."""

import random

import pytest

from strandline.cli import main
from strandline.operators.marker_evidence import EvidenceThresholds
from strandline.plans.profiling import profile_taxa
from tests.awkward_study import lineage
from tests.support import (
    NOON,
    assert_same_rows,
    read_latest_table,
    random_text,
    to_tuples,
    write_study,
)


def test_rejects_trim_percent_that_removes_all_markers():
    with pytest.raises(ValueError):
        EvidenceThresholds(trim_percent=50)


def test_horizontal_gene_transfer_biases_only_baseline_profile(spark, tmp_path):
    rng = random.Random(1)
    markers = [
        (key, lineage("abc"[key // 5]), random_text(rng, 300)) for key in range(15)
    ]
    n_reads = [30] * 5 + [10] * 5 + [200, 0, 0, 0, 0]
    seqs = [
        gene[rng.randrange(200) :][:100]
        for (*_, gene), n in zip(markers, n_reads)
        for _ in range(n)
    ]
    reads = [(i, "S", f"r{i}", seq, "I" * 100, NOON) for i, seq in enumerate(seqs)]
    study = write_study(tmp_path / "study", markers=markers, seq_reads=reads)
    baseline_profile = dict(
        to_tuples(profile_taxa(spark, study).select("clade_name", "relative_abundance"))
    )
    assert baseline_profile[lineage("c")] == pytest.approx(50)

    input_args = [
        "--reads",
        f"{study}/seq_reads.parquet",
        "--markers",
        f"{study}/markers.parquet",
    ]
    main(
        [
            "profile-species",
            *input_args,
            "--index-folder",
            f"{tmp_path}/index",
            "--out",
            f"{tmp_path}/out",
        ]
    )
    species_df = read_latest_table(spark, tmp_path / "out", "species").select(
        "clade_name", "relative_abundance"
    )
    assert_same_rows(
        species_df, [(lineage("a"), 75.0), (lineage("b"), 25.0), (lineage("c"), 0.0)]
    )
