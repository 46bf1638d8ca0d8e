"""Test protein domain detection against a brute-force search that iteratively masks the best ortholog match."""

import random

from strandline.cli import main
from strandline.functions.kmers import RESIDUES
from strandline.operators.domains import count_function_fusions, find_protein_domains
from tests import brute_force
from tests.support import assert_same_rows, read_latest_table, random_text, write_study


def expected_domains(
    seq: str | None, peptides: dict[int, set], min_shared: int
) -> list[tuple]:
    domains = []
    while (best_hit := brute_force.best_ortholog(seq, peptides))[1] >= min_shared:
        starts = [
            start
            for start in range(len(seq))
            if seq[start : start + 5].upper() in peptides[best_hit[0]]
        ]
        covered_positions = {start + offset for start in starts for offset in range(5)}
        domains.append(
            (
                len(domains) + 1,
                *best_hit,
                min(covered_positions) + 1,
                max(covered_positions) + 1,
            )
        )
        seq = "".join(
            "X" if position in covered_positions else residue
            for position, residue in enumerate(seq)
        )
    return domains


def test_fusions_count_only_adjacent_domains_with_different_functions(spark):
    functions_by_protein = {1: "abab", 2: "ab", 3: "aa", 4: ["a", None, "b"], 5: "ab"}
    rows = [
        (
            protein_id,
            "S" if protein_id < 5 else "T",
            -position,
            function_name,
            10 * position + 1,
            10 * position + 9,
        )
        for protein_id, function_names in functions_by_protein.items()
        for position, function_name in enumerate(function_names)
    ]
    schema = "protein_id long, sample_id string, domain_no int, function_name string, start_pos long, end_pos long"
    assert_same_rows(
        count_function_fusions(spark.createDataFrame(rows, schema)),
        [("a", "b", 3, 2), ("b", "a", 1, 1)],
    )


def test_cli_finds_all_domains_of_synthetic_fusion_protein(spark, tmp_path):
    rng = random.Random(1)
    seqs = [random_text(rng, length, RESIDUES) for length in (60, 100, 40)]
    orthologs = [
        (ortholog_id, seq, name, [])
        for ortholog_id, (seq, name) in enumerate(zip(seqs, "abc"))
    ]
    study_dir = write_study(
        tmp_path / "study",
        orthologs=orthologs,
        proteins=[(7, "S", 0, "fused", "".join(seqs) + "*")],
    )
    input_args = [
        "--proteins",
        f"{study_dir}/proteins.parquet",
        "--orthologs",
        f"{study_dir}/orthologs.parquet",
    ]
    main(["find-domains", *input_args, "--out", f"{tmp_path}/out"])
    expected = [
        (1, 1, "b", 96, 61, 160),
        (2, 0, "a", 56, 1, 60),
        (3, 2, "c", 36, 161, 200),
    ]
    assert_same_rows(
        read_latest_table(spark, tmp_path / "out", "domains"),
        [(7, "S", *domain) for domain in expected],
    )
    assert_same_rows(
        read_latest_table(spark, tmp_path / "out", "fusions"),
        [("a", "b", 1, 1), ("b", "c", 1, 1)],
    )
