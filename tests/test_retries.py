"""Test that jobs produce the same rows and files when tasks fail midway and are retried."""

from collections import defaultdict

import pytest
from pyspark import TaskContext

from strandline.jobs import reads
from strandline.operators import partials
from strandline.operators.read_quality import filter_usable_reads
from strandline.plans import functional
from strandline.plans.reads import (
    BLOCKED_FASTQ_ARCHIVE_SQL,
    CLEAN_FASTQ_SQL,
    blocked_fastq_archive,
)
from strandline.sources import fastq
from strandline.sources.tables import load
from tests import brute_force
from tests.support import (
    assert_same_rows,
    latest_output_path,
    run_sql,
    read_table_rows,
    to_tuples,
    read_output_files,
)


@pytest.fixture
def dying_tasks(monkeypatch, tmp_path_factory):
    """Fail the first attempt of every grouped-kernel task after it has consumed all its input rows."""
    original_runs = partials._runs
    failures_dir = tmp_path_factory.mktemp("failures")

    def fail_first_attempt(batches, keys):
        yield from original_runs(batches, keys)
        task_context = TaskContext.get()
        if task_context.attemptNumber() == 0:
            (failures_dir / str(task_context.taskAttemptId())).touch()
            raise OSError("made-up failure for the test")

    monkeypatch.setattr(partials, "_runs", fail_first_attempt)
    yield
    assert any(failures_dir.iterdir()), "no task was made to fail"


def test_fastq_reads_are_written_exactly_once_and_in_order(
    spark, study, tmp_path, dying_tasks
):
    fastq.write_fastq(
        filter_usable_reads(load(spark, study, "seq_reads")), f"{tmp_path}/raw"
    )
    reads.clean_reads(spark, f"fastq:{tmp_path}/raw", str(tmp_path))
    expected = defaultdict(str)
    for _, sample, read_id, seq, qual in sorted(
        to_tuples(run_sql(study, CLEAN_FASTQ_SQL))
    ):
        expected[f"{sample}.fastq.gz"] += f"@{read_id}\n{seq}\n+\n{qual}\n"
    assert read_output_files(latest_output_path(spark, tmp_path, "fastq")) == expected


def test_contigs_are_unchanged_by_task_retries(spark, study, dying_tasks):
    sample_seqs = defaultdict(list)
    for read in read_table_rows(study, "seq_reads"):
        sample_seqs[read["sample_id"]].append(read["seq"])
    expected = [
        (sample, seq, len(seq))
        for sample in sample_seqs
        for seq in brute_force.contigs(sample_seqs[sample])
    ]
    assert_same_rows(functional.assemble_contigs(spark, study), expected)
