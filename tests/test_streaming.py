"""Test each streaming job over several micro-batches, simulating a crash between a batch's write and its commit."""

import gzip
import random

import pytest
from strandline.plans import abundance, profiling, reads
from strandline.sources.keyed_table import KeyedTable
from strandline.sources.tables import load, read_table, table_path
from strandline.streaming.plumbing import TriggerConfig
from strandline.streaming.profiles import stream_profiles
from strandline.streaming.reads import (
    ingest_fastq,
    stream_cleaning,
    stream_quality,
    stream_species,
)
from strandline.streaming.variants import stream_scores
from tests.support import assert_same_rows, read_table_rows, to_tuples, write_table

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


@pytest.fixture
def interrupted(awkward_study, tmp_path):
    """Run a job on two files, delete the last commit from its checkpoint, add a third file, and restart the job."""

    def run_with_restart(table_name: str, job):
        rows = read_table_rows(awkward_study, table_name)
        random.Random(0).shuffle(rows)
        source, out = tmp_path / "inbox", tmp_path / "out"
        for part in (0, 1):
            write_table(source / f"{part}.parquet", table_name, rows[part::3])
        assert job(str(source), str(out)).count() > 0
        for name in ("1", ".1.crc"):
            (out / "checkpoint/commits" / name).unlink()
        write_table(source / "2.parquet", table_name, rows[2::3])
        return job(str(source), str(out))

    return run_with_restart


def test_quality_stream_matches_batch_after_restart(
    spark, awkward_study, interrupted, tmp_path
):
    totals = interrupted(
        "seq_reads",
        lambda source, out: stream_quality(spark, source, out, ONE_FILE_PER_BATCH),
    )
    assert_same_rows(totals, reads.stream_read_qc(spark, awkward_study))
    assert_same_rows(
        KeyedTable.open(
            spark, f"{tmp_path}/out/table", ["sample_id", "run_day"]
        ).read(),
        totals,
    )


def test_cleaning_stream_matches_batch_after_restart(spark, awkward_study, interrupted):
    table = interrupted(
        "seq_reads",
        lambda source, out: stream_cleaning(
            spark, source, out, pace=ONE_FILE_PER_BATCH
        ),
    )
    clean_df = reads.clean_fastq(spark, awkward_study)
    assert_same_rows(table.filter("area = 'reads'").select(clean_df.columns), clean_df)
    rejected_df = load(spark, awkward_study, "seq_reads").join(
        clean_df, "read_idx", "anti"
    )
    assert_same_rows(
        table.filter("area = 'quarantine' AND status != 'kept'").select(
            rejected_df.columns
        ),
        rejected_df,
    )


def test_species_stream_matches_batch_after_restart(spark, awkward_study, interrupted):
    markers = table_path(awkward_study, "markers")
    profile = interrupted(
        "seq_reads",
        lambda source, out: stream_species(
            spark, source, markers, out, ONE_FILE_PER_BATCH
        ),
    )
    assert_same_rows(profile, profiling.stream_species_hits(spark, awkward_study))


def test_profiles_stream_matches_batch_after_restart(spark, awkward_study, interrupted):
    means = interrupted(
        "chunk_profiles",
        lambda source, out: stream_profiles(spark, source, out, ONE_FILE_PER_BATCH),
    )
    assert_same_rows(means, abundance.stream_sample_profiles(spark, awkward_study))


def test_ingests_each_file_exactly_once(spark, tmp_path):
    source = tmp_path / "inbox"
    out = str(tmp_path / "out")
    source.mkdir()
    # The second record is intentionally truncated.
    (source / "007.fastq.gz").write_bytes(gzip.compress(b"@a\nAC\n+\nII\n@b\nA"))
    ingest_fastq(spark, str(source), out)
    (source / "007.late.fastq.gz").write_bytes(gzip.compress(b"@c\nG\n+\nI\n"))
    ingest_fastq(spark, str(source), out)
    table = ingest_fastq(spark, str(source), out)
    assert to_tuples(table.filter("area = 'quarantine'").select("status", "lines")) == [
        ("truncated", "@b\nA")
    ]
    ingested_df = (
        read_table(spark, "seq_reads", f"records:{out}/table")
        .orderBy("read_idx")
        .drop("read_idx")
    )
    assert to_tuples(ingested_df) == [("007", "a", "AC", "II"), ("007", "c", "G", "I")]
