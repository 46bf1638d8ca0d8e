"""Test BGZF-compressed FASTQ against standard gzip and the sequential reader. The corrupt files are synthetic."""

import gzip
import random
import struct

import pytest
from pyspark.errors import PythonException

from strandline.jobs.reads import archive_reads
from strandline.plans.reads import BLOCKED_FASTQ_ARCHIVE_SQL
from strandline.sources import bgzf
from strandline.sources.blocked_fastq import read_blocked_records
from strandline.sources.fastq import read_fastq_records
from strandline.sources.tables import read_table, table_path
from tests.support import (
    assert_same_rows,
    latest_output_path,
    read_latest_table,
    random_text,
    make_read_rows,
    run_sql,
    to_tuples,
    write_study,
)

SPLIT_SIZE_KEY = "spark.sql.files.maxPartitionBytes"
# The empty gzip member that ends every file, as defined by the BGZF specification.
BGZF_EOF_MARKER = bytes.fromhex(
    "1f8b08040000000000ff0600424302001b0003000000000000000000"
)


@pytest.fixture
def small_splits(spark):
    spark.conf.set(SPLIT_SIZE_KEY, 4001)
    yield
    spark.conf.unset(SPLIT_SIZE_KEY)


def bgzf_compress(data: bytes, block_bytes: int) -> bytes:
    return (
        b"".join(
            bgzf.deflate_block(data[start : start + block_bytes])
            for start in range(0, len(data), block_bytes)
        )
        + BGZF_EOF_MARKER
    )


def make_ambiguous_reads(n_reads: int) -> list[tuple[str, str]]:
    """Generate reads whose lines resemble FASTQ headers and separators, ranging from empty to many blocks long."""
    rng = random.Random(n_reads)
    lengths = rng.choices([0, 1, 30, 700], k=n_reads)
    return [
        (random_text(rng, length, "ACgt@+"), random_text(rng, length, "@+"))
        for length in lengths
    ]


@pytest.mark.parametrize("block_bytes", [37, bgzf.BLOCK_BYTES])
def test_output_is_valid_gzip_and_round_trips_for_any_block_size(
    spark, tmp_path, small_splits, block_bytes
):
    rows = make_read_rows(
        {
            "deep": make_ambiguous_reads(150),
            "_a b.c": [("AC", "I"), ("A C", "III"), None, "ACGT"],
        }
    )
    rows += [
        (-1, "deep", "é ∑" * 30, "A", "I", None),
        (-2, "deep", "a\nb", "A", "I", None),
    ]
    study_dir = write_study(tmp_path, seq_reads=rows[::-1])
    expected = run_sql(study_dir, f"{BLOCKED_FASTQ_ARCHIVE_SQL} ORDER BY ALL")
    records_df = archive_reads(
        spark, table_path(study_dir, "seq_reads"), f"{tmp_path}/out", block_bytes
    )
    assert_same_rows(records_df.select(expected.column_names), expected)
    assert read_latest_table(spark, tmp_path / "out", "skipped_reads").count() == 4

    (part_file,) = latest_output_path(spark, tmp_path / "out", "fastq").glob(
        "file=deep.fastq.bgz/part-*"
    )
    data, offset = part_file.read_bytes(), 0
    expected_fastq = "".join(
        "@{}\n{}\n+\n{}\n".format(*row[3:])
        for row in to_tuples(expected)
        if row[0] == "deep"
    )
    assert gzip.decompress(data).decode() == expected_fastq
    while data[offset:] != BGZF_EOF_MARKER:
        assert data.startswith(bgzf.HEADER, offset)
        offset += struct.unpack_from("<H", data, offset + len(bgzf.HEADER))[0] + 1


def test_read_table_supports_blocked_fastq_source(spark, tmp_path):
    (tmp_path / "B.fastq.bgz").write_bytes(
        bgzf_compress(b"@x\nAC\n+\nII\n", 5) + bgzf_compress(b"@y\nG\n+\n@", 5)
    )
    (tmp_path / "A.fastq.bgz").write_bytes(BGZF_EOF_MARKER)
    reads_df = (
        read_table(spark, "seq_reads", f"blocked-fastq:{tmp_path}")
        .orderBy("read_idx")
        .drop("read_idx")
    )
    assert to_tuples(reads_df) == [("B", "x", "AC", "II"), ("B", "y", "G", "@")]


VALID_BGZF = bgzf_compress(b"@x\nACGT\n+\nIIII\n" * 20, 100)


@pytest.mark.parametrize(
    ("data", "message"),
    [
        (VALID_BGZF.removesuffix(BGZF_EOF_MARKER), "is cut off"),
        (VALID_BGZF[:25] + b"\xff" + VALID_BGZF[26:], "not sound blocked gzip"),
        (gzip.compress(b"@x\nA\n+\nI\n"), "not sound blocked gzip"),
    ],
    ids=["without its end", "with a wrong byte", "not in blocks"],
)
def test_invalid_bgzf_file_raises_error(spark, tmp_path, data, message):
    (tmp_path / "S.fastq.bgz").write_bytes(data)
    with pytest.raises((ValueError, PythonException), match=message):
        read_blocked_records(spark, str(tmp_path))
