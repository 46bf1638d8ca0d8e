"""Test trimming of partial and mismatched adapters against a brute-force scan."""

import random

import pytest

from strandline import cli
from strandline.operators.adapter_trimming import AdapterSearchConfig, trim_adapters
from strandline.operators.read_quality import ADAPTERS
from tests.support import (
    assert_same_rows,
    latest_output_path,
    read_latest_table,
    random_text,
    make_read_rows,
    make_reads_df,
    write_table,
    read_output_files,
)


def brute_force_trim(seq: str, config: AdapterSearchConfig) -> tuple:
    for start in range(len(seq)):
        matches = []
        for adapter_idx, adapter in enumerate(config.adapters):
            pairs = list(zip(seq[start:], adapter))
            n_mismatches = sum(
                read_base != adapter_base for read_base, adapter_base in pairs
            )
            max_mismatches = (
                config.max_mismatches if len(pairs) >= config.min_inexact_overlap else 0
            )
            if len(pairs) >= config.min_overlap and n_mismatches <= max_mismatches:
                matches.append((n_mismatches, adapter_idx, len(pairs)))
        if matches:
            n_mismatches, adapter_idx, n_overlap = min(matches)
            return config.adapters[adapter_idx], n_overlap, n_mismatches, seq[:start]
    return None, None, None, seq


@pytest.mark.parametrize(
    "search",
    [
        AdapterSearchConfig(),
        AdapterSearchConfig(["ACGTACGTTT", "ACGTACGAT", "ACGTA"], 3, 6, 2),
    ],
)
def test_trimming_matches_brute_force_scan(spark, search):
    rng, seqs = random.Random(0), []
    for _ in range(3000):
        adapter = "".join(
            rng.choice("ACGTN") if rng.random() < 0.1 else base
            for base in rng.choice(search.adapters)
        )
        insert = random_text(rng, rng.randrange(20), "ACGTacgt")
        seqs.append(
            (insert + adapter + random_text(rng, 5))[
                : len(insert) + rng.randrange(1, 17)
            ]
        )
    seqs += [search.adapters[0][:2], search.adapters[0][2:], "é" + search.adapters[0]]
    rows = (
        trim_adapters(make_reads_df(spark, {"A": seqs}), search)
        .orderBy("read_idx")
        .collect()
    )
    expected = [brute_force_trim(seq.upper(), search) for seq in seqs]
    assert [
        (row.adapter, row.n_overlap, row.n_mismatches, row.seq) for row in rows
    ] == expected
    assert {match[1:3] for match in expected} >= {(None, None), (4, 0), (8, 1), (9, 0)}
    assert all(
        len(row.qual) == len(row.seq) == len(seq) - row.n_removed
        for row, seq in zip(rows, seqs)
    )


def test_cli_writes_passing_reads_and_report(spark, tmp_path):
    insert, adapter = "A" * 10, ADAPTERS[1]
    seqs = [
        insert + adapter[:4],
        insert + adapter[:3],
        f"{insert}N{adapter[1:]}CC",
        "AAA" + adapter,
        None,
    ]
    reads_path = write_table(
        tmp_path / "reads.parquet", "seq_reads", make_read_rows({"S": seqs})
    )
    cli.main(
        [
            "trim-reads",
            "--reads",
            reads_path,
            "--out",
            str(tmp_path),
            "--adapters",
            adapter,
            "--min-read-length",
            "10",
        ]
    )
    expected_seqs = [insert, insert + adapter[:3], insert]
    expected_fastq = "".join(
        f"@read {i}\n{seq}\n+\n{'I' * len(seq)}\n"
        for i, seq in enumerate(expected_seqs)
    )
    assert read_output_files(latest_output_path(spark, tmp_path, "fastq")) == {
        "S.fastq.gz": expected_fastq
    }
    assert_same_rows(
        read_latest_table(spark, tmp_path, "report"), [("S", 4, 3, 1, 1, 3, 30, 33)]
    )


def test_rejects_min_overlap_longer_than_adapter():
    with pytest.raises(ValueError, match="min_overlap"):
        AdapterSearchConfig(["ACG"])
