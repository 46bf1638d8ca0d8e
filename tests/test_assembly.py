"""Test assembly against a brute-force de Bruijn graph, and error removal against known genomes."""

import random
from collections import defaultdict

import pytest
from strandline.operators import kmer_counts
from strandline.plans import functional
from strandline.plans.reads import CLEAN_FASTQ_SQL
from tests import brute_force
from tests.brute_force import reverse_complement
from tests.support import assert_same_rows, read_table_rows


def expected_contigs(
    seqs_by_sample: dict[str, list], k: int = 21, min_length: int = 500
) -> list[tuple]:
    return [
        (sample, seq, len(seq))
        for sample, seqs in seqs_by_sample.items()
        for seq in brute_force.contigs(seqs, k, min_length)
    ]


def group_by_sample(reads: list[dict]) -> dict[str, list]:
    seqs_by_sample = defaultdict(list)
    for read in reads:
        seqs_by_sample[read["sample_id"]].append(read["seq"])
    return seqs_by_sample


def simulate_shotgun_reads(
    rng: random.Random, genome: str, depth: int, error_rate: float = 0.0
) -> list[str]:
    reads = []
    for _ in range(depth * len(genome) // 100):
        start = rng.randrange(-60, len(genome) - 40)
        bases = genome[max(start, 0) : start + 100]
        read = "".join(
            rng.choice("ACGT") if rng.random() < error_rate else base for base in bases
        )
        reads.append(rng.choice([read, reverse_complement(read)]))
    return reads


def test_study_contigs_match_brute_force(spark, study):
    expected = expected_contigs(group_by_sample(read_table_rows(study, "seq_reads")))
    assert_same_rows(functional.assemble_contigs(spark, study), expected)
    cleaned_contigs = functional.assemble_with_error_removal(spark, study).collect()
    assert sum(row.n_bases for row in cleaned_contigs) >= sum(
        n_bases for *_, n_bases in expected
    )


def test_error_removal_increases_assembled_bases_for_high_coverage_samples(
    spark, study
):
    stats = functional.deep_assembly_stats(spark, study).collect()
    raw_bases, cleaned_bases = (
        sum(row.n_bases for row in stats if row.cleaning_passes == n_passes)
        for n_passes in (0, 3)
    )
    assert cleaned_bases > 2 * raw_bases
