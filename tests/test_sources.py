"""Round-trip tests for file formats and tests for versioned outputs. All malformed files are synthetic."""

import gzip
import random

import pytest

from strandline.runtime import get_shared_folder, working_tables
from strandline.sources import fasta, fastq, filesystem, matrices, profiles, text_files
from strandline.sources.delimited import read_delimited, write_delimited
from strandline.sources.keyed_table import KeyedTable
from strandline.sources.tables import CLINVAR_HEADINGS, load, read_table
from strandline.sources.versions import list_finished_versions, new_version, resolve
from tests.awkward_study import SPECIAL_CHARS_SAMPLE
from tests.support import assert_same_rows, to_tuples, read_output_files


@pytest.fixture
def tiny_splits(spark):
    settings = {
        "spark.sql.files.maxPartitionBytes": "300",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.mark.parametrize(("suffix", "encode"), [(".gz", gzip.compress), ("", bytes)])
def test_fastq_records_are_validated_by_line_position(
    spark, tmp_path, tiny_splits, suffix, encode
):
    text = "@a\r\nAC\r\n+a\r\n@+\r\nb\nA\n+\nI\n@c\nA\n-\nI\n@d\nAC\n+\nI\n@e\nAC\n+\nI\r\r\n@f\n\n+\n\n@g\nA"
    (tmp_path / f"S1.clean.fastq{suffix}").write_bytes(encode(text.encode()))
    (tmp_path / "S2.fastq.gz").write_bytes(gzip.compress(b"@h\nA\n+\n\xff\n"))
    (tmp_path / "S1.fastq.gz.html").write_text("<p>")
    records = fastq.read_fastq_records(spark, str(tmp_path), with_plain=True).drop(
        "file_name"
    )
    assert_same_rows(
        records,
        [
            (1, "S1", "ok", "a", "AC", "@+", None),
            (2, "S1", "bad_header", None, None, None, "b\nA\n+\nI"),
            (3, "S1", "bad_separator", None, None, None, "@c\nA\n-\nI"),
            (4, "S1", "length_mismatch", None, None, None, "@d\nAC\n+\nI"),
            (5, "S1", "bad_quality", None, None, None, "@e\nAC\n+\nI\r"),
            (6, "S1", "ok", "f", "", "", None),
            (7, "S1", "truncated", None, None, None, "@g\nA"),
            (1, "S2", "bad_quality", None, None, None, "@h\nA\n+\n�"),
        ],
    )


def test_uncompressed_fastq_is_opt_in_and_read_across_splits(
    spark, tmp_path, tiny_splits
):
    (tmp_path / "S.fastq").write_text(
        "".join(f"@{i}\nACGT\n+\n@@@@\n" for i in range(200))
    )
    reads = read_table(spark, "seq_reads", f"any-fastq:{tmp_path}").orderBy("read_idx")
    assert to_tuples(reads.select("read_id", "qual")) == [
        (str(i), "@@@@") for i in range(200)
    ]
    assert read_table(spark, "seq_reads", f"fastq:{tmp_path}").isEmpty()


def test_hidden_files_are_logged_and_prefixed_files_are_read(spark, tmp_path, caplog):
    (tmp_path / "old").mkdir()
    for name in ("_A.fastq.gz", "file=_B.fastq.gz", "old/C.fastq.gz"):
        (tmp_path / name).write_bytes(gzip.compress(b"@a\nA\n+\nI\n"))
    (tmp_path / "notes.gz").write_text("not gzip")
    assert to_tuples(
        fastq.read_fastq_records(spark, str(tmp_path)).select("file_name")
    ) == [("_B.fastq.gz",)]
    assert "_A.fastq.gz" in caplog.text


def test_uncompressed_file_with_gzip_extension_is_rejected(spark, tmp_path):
    (tmp_path / "S_chunk_1.fastq.gz").write_text("@a\nA\n+\nI\n")
    with pytest.raises(ValueError, match="S_chunk_1"):
        fastq.require_compressed(spark, str(tmp_path))


def test_fasta_round_trip(spark, awkward_study, tmp_path, tiny_splits):
    contigs = load(spark, awkward_study, "contigs")
    header = fasta.build_header_with_id("contig_id", "contig_name")
    fasta.write_fasta(
        contigs, f"{tmp_path}/out", fasta.CONTIG_SUFFIX, header, ["contig_id"]
    )
    (tmp_path / "out/notes.txt").write_text(">not a contig\n")
    assert (
        max(
            len(line)
            for text in read_output_files(tmp_path / "out").values()
            for line in text.splitlines()
        )
        == 60
    )
    assert_same_rows(
        fasta.read_contigs(spark, f"{tmp_path}/out"), contigs.replace("", None, ["seq"])
    )


def test_fasta_from_other_tools_gets_distinct_ids(spark, tmp_path):
    (tmp_path / "S1.faa").write_bytes(
        b"\n>k_1 # 2\r\nMK\r\nV*\r\n\r\n>k_1 # 2\nMA\n>k_2\n"
    )
    proteins = fasta.read_proteins(spark, str(tmp_path))
    expected = [
        ("S1", 0, "k_1 # 2", "MKV*"),
        ("S1", 0, "k_1 # 2", "MA"),
        ("S1", 0, "k_2", None),
    ]
    assert_same_rows(proteins.drop("protein_id"), expected)
    (tmp_path / "S2.faa").write_text(">id=0 a\nM\n>id=1 b\nM\n")
    assert (
        fasta.read_proteins(spark, str(tmp_path))
        .select("protein_id")
        .distinct()
        .count()
        == 5
    )


@pytest.mark.parametrize("path", ["", "/*", "/*/final.contigs.fa"])
def test_reads_contigs_from_assembler_output_directories(spark, tmp_path, path):
    (tmp_path / "S.1_chunk_3/drafts").mkdir(parents=True)
    for name in ("final.contigs.fa", "drafts/k21.contigs.fa"):
        (tmp_path / "S.1_chunk_3" / name).write_text(">k1 len=2\nAC\n")
    assert to_tuples(
        fasta.read_contigs(spark, f"{tmp_path}{path}").drop("contig_id")
    ) == [("S.1", 3, "k1 len=2", "AC")]


def test_chunk_profiles_keep_first_data_row(spark, tmp_path):
    (tmp_path / "S_1_chunk_12_profile.txt").write_text(
        "#v\n#clade\tid\nk__B\t2\t1e2\t\n\nk__#\t7\t1,5\nshort\n"
    )
    (tmp_path / "S_1_profile.txt").write_text("k__B\t0\t1\n")
    expected = [
        ("S_1", 12, "k__B", 100.0),
        ("S_1", 12, "k__#", None),
        ("S_1", 12, "short", None),
    ]
    assert_same_rows(profiles.read_chunk_profiles(spark, str(tmp_path)), expected)


def test_sample_profiles_round_trip_exactly(spark, tmp_path):
    rows = [
        ("S1", "k__B", 1 / 3),
        ("S1", "k__A", 1e-9),
        (SPECIAL_CHARS_SAMPLE, "k__é", 0.0),
    ]
    df = spark.createDataFrame(
        rows, "sample_id string, clade_name string, relative_abundance double"
    )
    profiles.write_sample_profiles(df, f"{tmp_path}/out")
    lines = read_output_files(tmp_path / "out")["S1_profile.txt"].splitlines()
    assert [line[0] for line in lines] == list("####kk") and lines[4].split("\t")[
        :2
    ] == ["k__A", "0"]
    assert sorted(
        to_tuples(profiles.read_sample_profiles(spark, f"{tmp_path}/out"))
    ) == sorted(rows)


def test_matrix_rows_include_all_samples_of_large_cohort(spark, tmp_path):
    cells = spark.range(25_000).selectExpr(
        "'S' || id sample_id", "'k__' || id % 3 clade_name", "1d relative_abundance"
    )
    matrices.write_abundance_matrix(cells, f"{tmp_path}/out")
    (text,) = read_output_files(tmp_path / "out").values()
    lines = [line.split("\t") for line in text.splitlines()]
    assert [line[0] for line in lines] == ["clade_name", "k__0", "k__1", "k__2"]
    assert set(map(len, lines)) == {25_002}


@pytest.mark.parametrize("split_sizes", [(300, 5000), (5000, 300)])
def test_row_numbers_are_stable_when_split_size_changes(
    spark, tmp_path, tiny_splits, split_sizes
):
    (tmp_path / "a.txt").write_text("".join(f"{i}\n" for i in range(1, 2001)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_sizes[0])
    numbered_df = text_files.with_row_position(
        text_files.scan_text(spark, str(tmp_path)), "line_no"
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_sizes[1])
    assert_same_rows(numbered_df, [(str(i), "a.txt", i) for i in range(1, 2001)])


def test_matrix_lines_are_numbered_across_splits(spark, tmp_path, tiny_splits):
    body = [f"k__{i}\tnote\t {i}.5 \tNA\textra" for i in range(4, 90)]
    (tmp_path / "a.txt").write_text(
        "\n".join(["#x\ty", "", "profile\tnotes\tS_1_profile\tprofile", *body, "short"])
    )
    expected = [(i, 3, "S", f"k__{i}", i + 0.5) for i in range(4, 90)] + [
        (i, 4, "profile", f"k__{i}", None) for i in range(4, 90)
    ]
    expected += [(90, 3, "S", "short", None), (90, 4, "profile", "short", None)]
    assert_same_rows(
        matrices.read_abundance_matrices(spark, str(tmp_path)).drop("file_name"),
        expected,
    )


@pytest.mark.parametrize("separator", [",", "\t"])
def test_delimited_text_round_trip(spark, tmp_path, separator):
    texts = [
        None,
        "",
        " ",
        "na",
        ' "a", b\\\t',
        '"',
        '""',
        "é€",
        "#x",
        "\\N",
        "two\nlines",
        "text",
    ]
    df = spark.createDataFrame(
        [(text, i or None) for i, text in enumerate(texts)], "text string, n long"
    )
    write_delimited(df, str(tmp_path / "t"), separator)
    assert_same_rows(
        read_delimited(
            spark, str(tmp_path / "t"), "text string, n long", separator, multiline=True
        ),
        df,
    )


def test_clinvar_columns_follow_file_header_order(spark, tmp_path, tiny_splits):
    lines = ["\t".join(["Unused", *CLINVAR_HEADINGS][::-1])] + [
        "\t".join([f"{i:02d}"] * 19) for i in range(1, 40)
    ]
    (tmp_path / "v.txt").write_text("\n".join(lines))
    variants = read_table(spark, "variant_summary", f"tsv:{tmp_path}/v.txt")
    assert_same_rows(
        variants.select("row_id", "allele_id", "chromosome"),
        [(i, i, f"{i:02d}") for i in range(1, 40)],
    )


def test_missing_column_error_includes_column_name(spark, tmp_path):
    (tmp_path / "m.tsv").write_text("run_accession\tsample_title\tfastq_ftp\n")
    with pytest.raises(ValueError, match="submitted_ftp"):
        read_table(spark, "run_manifest", f"tsv:{tmp_path}/m.tsv")


def test_latest_skips_failed_versions(spark, tmp_path):
    with new_version(spark, str(tmp_path), "a/b") as committed_path:
        pass
    with pytest.raises(RuntimeError), new_version(spark, str(tmp_path)) as failed_path:
        spark.range(1).write.parquet(f"{failed_path}/rows")
        raise RuntimeError
    assert resolve(spark, f"{tmp_path}/latest/rows") == f"file:{committed_path}/rows"
    assert [
        version.label for version in list_finished_versions(spark, str(tmp_path))
    ] == ["a/b"]


def test_upsert_replaces_all_rows_for_key_across_snapshots(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "key string, value int", ["key"], snapshot_every=2
    )
    expected = {}
    for updates in ({"a": [1, 2], "b": [3]}, {"a": [4]}, {"c": [5]}, {"b": [6, 7]}, {}):
        table.upsert(
            spark.createDataFrame(
                [(k, v) for k, values in updates.items() for v in values], table.columns
            )
        )
        expected |= updates
        assert_same_rows(
            table.read(),
            [(key, value) for key, values in expected.items() for value in values],
        )
    assert_same_rows(
        KeyedTable.open(spark, str(tmp_path), ["key"]).read(), table.read()
    )


def test_keyed_table_writer_lists_versions_only_once(spark, tmp_path, monkeypatch):
    table = KeyedTable(spark, str(tmp_path), "id long", ["id"], snapshot_every=2)
    table.upsert(spark.range(1))
    monkeypatch.setattr(filesystem, "matching", lambda *_: pytest.fail("listed again"))
    for n in (2, 3, 4):
        table.upsert(spark.range(n))
    assert table.read().count() == 4


def test_working_tables_are_deleted_on_context_exit(spark):
    with working_tables(spark) as materialize:
        files = materialize(spark.range(3)).inputFiles()
        assert all(filesystem.is_file(spark, path) for path in files)
    assert not any(filesystem.is_file(spark, path) for path in files)
    assert filesystem.matching(spark, get_shared_folder(spark))


def test_generated_fasta_ids_are_independent_of_split_size(spark, tmp_path):
    for sample in "BA":
        (tmp_path / f"{sample}.fa").write_text(
            "".join(f">c{i}\n{'ACGT' * 20}\n" for i in range(100))
        )
    contig_keys = [(sample, f"c{i}") for sample in "AB" for i in range(100)]
    expected = [
        (contig_id, *key)
        for contig_id, key in enumerate(contig_keys, fasta.FIRST_GENERATED_ID + 1)
    ]
    for split_bytes in (1 << 27, 1000):
        spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
        try:
            contigs = fasta.read_contigs(spark, str(tmp_path))
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        assert_same_rows(
            contigs.select("contig_id", "sample_id", "contig_name"), expected
        )
