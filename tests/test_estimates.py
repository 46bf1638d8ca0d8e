"""Test approximate aggregations against exact results, and adapter detection on reads with injected adapters."""

import math
import random
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from strandline.operators import adapters, read_sketches
from strandline.operators.read_quality import ADAPTERS
from strandline.plans import profiling, reads, variants
from tests import brute_force
from tests.support import (
    random_text,
    make_read_rows,
    make_reads_df,
    run_sql,
    read_table_rows,
    to_tuples,
    write_table,
)


def reads_by_sample(study_dir: str, usable_only: bool = True) -> dict[str, list[dict]]:
    sample_reads = defaultdict(list)
    for read in read_table_rows(study_dir, "seq_reads"):
        if (
            not usable_only
            or read["seq"]
            and len(read["seq"]) == len(read["qual"] or "")
        ):
            sample_reads[read["sample_id"]].append(read)
    return sample_reads


def approx_cardinality(n_distinct: int):
    return pytest.approx(n_distinct, rel=0.05, abs=2)


def test_approx_distinct_kmers_within_tolerance(spark, any_study):
    counts = {
        s: brute_force.kmer_counts((r["seq"] for r in rows), 21)
        for s, rows in reads_by_sample(any_study, False).items()
    }
    expected = {
        sample: (kmers.total(), approx_cardinality(len(kmers)))
        for sample, kmers in counts.items()
        if kmers
    }
    assert {
        row[0]: row[1:]
        for row in to_tuples(profiling.approx_distinct_kmers(spark, any_study))
    } == expected


def test_kmer_sketch_is_accurate_across_cardinalities(spark):
    rng = random.Random(0)
    seqs_by_sample = {
        str(n): [random_text(rng, n + 20)] * 2
        for n in (1, 30, 3000, 40_000, 80_000, 900_000)
    }
    for row in read_sketches.estimate_distinct_kmers(
        make_reads_df(spark, seqs_by_sample)
    ).collect():
        assert row.distinct_estimate == pytest.approx(int(row.sample_id), rel=0.025)


def test_approx_duplication_rate_within_tolerance(spark, any_study):
    sample_reads = reads_by_sample(any_study)
    result = {
        row.sample_id: row
        for row in reads.approx_duplication_rate(spark, any_study).collect()
    }
    assert result.keys() == sample_reads.keys()
    for sample, (_, n_reads, estimate, duplication_rate) in result.items():
        assert (n_reads, estimate) == (
            len(sample_reads[sample]),
            approx_cardinality(len({r["seq"].upper() for r in sample_reads[sample]})),
        )
        assert 0 <= duplication_rate == 1 - estimate / n_reads


def test_approx_overrepresented_counts_within_tolerance(spark, any_study):
    exact_counts = Counter(
        read["seq"].upper()
        for rows in reads_by_sample(any_study).values()
        for read in rows
    )
    result = reads.approx_overrepresented(spark, any_study).collect()
    assert {
        seq for seq, n in exact_counts.items() if n > 0.001 * exact_counts.total()
    } <= {row.seq for row in result}
    for seq, estimate, n_total in result:
        assert n_total == exact_counts.total() and exact_counts[seq] >= 0.0005 * n_total
        assert abs(estimate - exact_counts[seq]) <= 0.0005 * n_total


def test_approx_quality_quantiles_within_tolerance(spark, any_study):
    mean_qualities = {
        sample: sorted(
            sum(map(ord, read["qual"])) / len(read["qual"]) - 33 for read in rows
        )
        for sample, rows in reads_by_sample(any_study).items()
    }
    result = reads.approx_read_quality_quantiles(spark, any_study).collect()
    assert len(result) == 5 * len(mean_qualities)
    for sample, percentile, n_reads, estimate in result:
        low, high = (
            mean_qualities[sample][math.ceil(p * n_reads / 100) - 1]
            for p in (percentile - 1, percentile + 1)
        )
        assert (
            n_reads == len(mean_qualities[sample])
            and low - 1e-9 <= estimate <= high + 1e-9
        )


def test_approx_variant_cardinality_within_tolerance(spark, any_study):
    rows = read_table_rows(any_study, "variant_summary")
    non_null_values = {
        column: [row[column] for row in rows if row[column] is not None]
        for column in rows[0]
    }
    expected = {
        column: (len(values), approx_cardinality(len(set(values))))
        for column, values in non_null_values.items()
    }
    assert {
        row[0]: row[1:]
        for row in to_tuples(variants.approx_variant_cardinality(spark, any_study))
    } == expected


def test_approx_roc_auc_within_tolerance(spark, any_study):
    exact_rows = to_tuples(run_sql(any_study, variants.ROC_AUC_SQL))
    expected = {
        model: (n_positive, n_negative, pytest.approx(auc, abs=0.002))
        for model, n_positive, n_negative, auc, _ in exact_rows
    }
    assert {
        row[0]: row[1:] for row in to_tuples(variants.approx_roc_auc(spark, any_study))
    } == expected


def test_detects_rare_adapter_without_false_positives_in_large_samples(spark):
    rng = random.Random(3)
    random_seqs = [random_text(rng, 100) for _ in range(50_000)]
    adapter_reads = [
        (random_text(rng, rng.randrange(10, 80)) + ADAPTERS[1] + "G" * 80)[:100]
        for _ in range(50)
    ]
    seqs_by_sample = {
        "deep": random_seqs,
        "middling": random_seqs[:12_000],
        "rare": rng.sample(random_seqs + adapter_reads, 50_050),
    }
    seeds_df = adapters.detect_adapter_seeds(
        make_reads_df(spark, seqs_by_sample).coalesce(2)
    )
    assert to_tuples(seeds_df) == [("rare", ADAPTERS[1])]


@pytest.mark.parametrize(
    ("shares", "is_found"), [((15, 14), True), ((25, 4), True), ((27, 0), False)]
)
def test_adapter_detection_at_threshold_is_independent_of_partitioning(
    spark, tmp_path, shares, is_found
):
    rng = random.Random(4)
    for partition_id, n_adapter_reads in enumerate(shares):
        adapter_reads = [
            random_text(rng, 60) + ADAPTERS[1] + "G" * 28
            for _ in range(n_adapter_reads)
        ]
        seqs = [
            random_text(rng, 100).replace(ADAPTERS[1], "A" * 12) for _ in range(30_000)
        ] + adapter_reads
        write_table(
            tmp_path / f"{partition_id}.parquet",
            "seq_reads",
            make_read_rows({"S": seqs}),
        )
    assert (
        to_tuples(adapters.detect_adapter_seeds(spark.read.parquet(str(tmp_path))))
        == [("S", ADAPTERS[1])] * is_found
    )


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_detects_and_trims_study_adapters(spark, study, size):
    study = str(Path(study).with_name(size))
    sample_reads = reads_by_sample(study)
    seed_by_sample = {
        row.sample_id: row.adapter_seed
        for row in reads.detect_adapters(spark, study).collect()
    }
    for sample, rows in sample_reads.items():
        n_reads, adapter = max(
            (sum(a in read["seq"].upper()[1:] for read in rows), a) for a in ADAPTERS
        )
        assert seed_by_sample[sample] == adapter or (
            n_reads < 10 and seed_by_sample[sample] is None
        )
    expected = {}
    for sample, rows in sample_reads.items():
        for read in rows:
            seq = (
                read["seq"].upper().partition(seed_by_sample[sample] or ADAPTERS[0])[0]
            )
            n_low_quality = sum(char < "0" for char in read["qual"][: len(seq)])
            if (
                len(seq) >= 15
                and seq.count("N") <= 5
                and 10 * n_low_quality <= 4 * len(seq)
            ):
                expected[read["read_idx"]] = seq
    assert (
        dict(
            to_tuples(
                reads.clean_with_detected_adapters(spark, study).select(
                    "read_idx", "seq"
                )
            )
        )
        == expected
        != {}
    )
