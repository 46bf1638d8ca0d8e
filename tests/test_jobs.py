"""Test batch job outputs, failure recovery and reruns."""

import csv
import gzip
import random
from collections import Counter
from datetime import datetime

import pytest

from strandline import cli
from strandline.jobs import cohort, community, profiles, reads, updates, variants
from strandline.operators.variants import clean_variants
from strandline.plans.abundance import UPSERT_SAMPLE_PROFILES_SQL
from strandline.plans.export import available_plans
from strandline.plans.profiling import COMMUNITY_ANALYSIS_SQL
from strandline.plans.statistics import EXTEND_DISTANCE_MATRIX_SQL
from strandline.sources.keyed_table import KeyedTable
from strandline.sources.tables import TABLE_SCHEMAS, read_table, table_path
from strandline.sources.versions import list_finished_versions
from tests.support import (
    ADENOMA,
    CONTROLS,
    assert_same_rows,
    latest_output_path,
    read_latest_table,
    lineage,
    profile_row,
    make_read_rows,
    run_sql,
    read_table_rows,
    to_tuples,
    write_table,
    read_output_files,
)


def read_csv_rows(directory) -> list[dict]:
    return [
        row
        for path in sorted(directory.glob("*.csv"))
        for row in csv.DictReader(path.read_text().splitlines())
    ]


def stop(*_, **__):
    raise RuntimeError("stopped")


def test_select_cohort_samples_deterministically_and_writes_outputs(spark, tmp_path):
    titles = [CONTROLS] * 40 + [ADENOMA] * 2 + ["other", None]
    runs = [
        (f"R{i}", title, "x.clean.single.fq", f"host/R{i}.gz")
        for i, title in enumerate(titles)
    ]
    runs += [
        ("paired", ADENOMA, "x.clean.pair.fq", "host/p.gz"),
        ("no_file", ADENOMA, "clean.single", ""),
    ]

    def sample_cohort(rows: list, seed: int) -> list[tuple]:
        manifest_path = write_table(tmp_path / "manifest.parquet", "run_manifest", rows)
        return sorted(
            to_tuples(
                cohort.select_cohort(
                    spark, manifest_path, str(tmp_path / "out"), seed=seed
                )
            )
        )

    reseeded = sample_cohort(runs, 2)
    reordered = sample_cohort(runs[::-1], 1)
    selected = sample_cohort(runs, 1)
    assert reordered == selected != reseeded
    assert [row[:3] for row in selected] == [
        (ADENOMA, i, "Advanced Adenoma") for i in (1, 2)
    ] + [(CONTROLS, i, "Controls") for i in range(1, 6)]
    run = selected[0][3]
    assert read_csv_rows(latest_output_path(spark, tmp_path / "out", "downloads"))[
        0
    ] == {
        "url": f"https://host/{run}.gz",
        "file_name": f"{run}.gz",
        "target_path": f"ena_fastq/{run}.gz",
    }
    sheet_rows = read_csv_rows(
        latest_output_path(spark, tmp_path / "out", "sample_sheet")
    )
    assert [tuple(row.values()) for row in sheet_rows] == [
        (run, title, group) for title, _, group, run, _ in selected
    ]


def test_cli_clean_reads(spark, tmp_path):
    seqs = ["acgtacgtTTGGCCAA", "ACGTTGGCC", ("ACGTACGT", "########"), None, "CCCCCCCC"]
    reads_path = write_table(
        tmp_path / "reads.parquet", "seq_reads", make_read_rows({"S": seqs})[::-1]
    )
    options = ["--adapter", "TTGGCC", "--min-read-length", "8"]
    cli.main(
        ["clean-reads", "--reads", reads_path, "--out", f"{tmp_path}/once", *options]
    )
    cli.main(
        [
            "clean-reads",
            "--reads",
            f"fastq:{tmp_path}/once/latest/fastq",
            "--out",
            f"{tmp_path}/twice",
            *options,
        ]
    )
    for output_dir in ("once", "twice"):
        fastq_text = read_output_files(
            latest_output_path(spark, tmp_path / output_dir, "fastq")
        )["S.fastq.gz"]
        assert (
            fastq_text
            == "@read 0\nACGTACGT\n+\nIIIIIIII\n@read 4\nCCCCCCCC\n+\nIIIIIIII\n"
        )
    report = read_latest_table(spark, tmp_path / "once", "report").first()
    assert (
        report.n_unusable,
        report.n_cut,
        report.n_low_quality,
        report.n_too_short,
        report.reads_after,
    ) == (1, 2, 1, 1, 2)


def test_cli_export_plan_writes_result(spark, awkward_study, tmp_path):
    cli.main(
        [
            "export-plan",
            "--plan",
            "roc_auc",
            "--study",
            awkward_study,
            "--out",
            str(tmp_path),
        ]
    )
    assert read_latest_table(spark, tmp_path, "result").count() == 4


def test_cli_help_describes_every_plan(capsys):
    with pytest.raises(SystemExit):
        cli.main(["export-plan", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        f"  {name}\n      {plan.__doc__}" in help_text
        for name, plan in available_plans().items()
    )


def test_cli_conf_sets_spark_session_config(spark, awkward_study, tmp_path):
    args = [
        "export-plan",
        "--plan",
        "variant_overview",
        "--study",
        awkward_study,
        "--out",
        str(tmp_path),
    ]
    cli.main([*args, "--conf", "strandline.note=a=b"])
    assert spark.conf.get("strandline.note") == "a=b"
    with pytest.raises(SystemExit):
        cli.main([*args, "--conf", "strandline.note"])


def test_quality_report_includes_samples_without_usable_reads(
    spark, awkward_study, tmp_path
):
    report_df = reads.report_quality(
        spark, table_path(awkward_study, "seq_reads"), str(tmp_path)
    )
    assert to_tuples(
        report_df.filter("n_reads = 0").select("sample_id", "n_unusable", "status")
    ) == [("ruined", 5, None)]


def test_profiling_rerun_recomputes_only_changed_chunks(
    spark, awkward_study, tmp_path, monkeypatch
):
    markers, rows = (
        read_table_rows(awkward_study, table) for table in ("markers", "seq_reads")
    )
    profile_chunks = profiles.profile_chunks
    recomputed = []

    def profile_chunks_spy(chunked_df, markers_df, **options):
        recomputed.append(set(to_tuples(chunked_df.select("sample_id", "chunk"))))
        return profile_chunks(chunked_df, markers_df, **options)

    def check_rerun(read_rows: list, marker_rows: list, chunk_size: int) -> set:
        tables = {"seq_reads": read_rows, "markers": marker_rows}
        paths = [
            write_table(tmp_path / f"{name}{len(recomputed)}.parquet", name, table)
            for name, table in tables.items()
        ]
        reads_df, markers_df = (
            read_table(spark, name, path) for name, path in zip(tables, paths)
        )
        expected_df = profile_chunks(
            profiles.assign_chunks(reads_df, chunk_size), markers_df
        )
        assert_same_rows(
            profiles.profile_taxa(spark, *paths, f"{tmp_path}/out", chunk_size),
            expected_df,
        )
        assert_same_rows(
            read_table(
                spark, "chunk_profiles", f"profiles:{tmp_path}/out/latest/files"
            ),
            expected_df,
        )
        return recomputed[-1]

    monkeypatch.setattr(profiles, "profile_chunks", profile_chunks_spy)
    assert check_rerun(rows[:45], markers, 30) == {("deep", 0), ("deep", 1)}
    changed_chunks = check_rerun(rows, markers, 30)
    assert ("deep", 1) in changed_chunks and ("deep", 0) not in changed_chunks
    assert check_rerun(rows, markers, 30) == set()
    assert check_rerun(rows, markers[1:], 30) == changed_chunks | {("deep", 0)}
    assert ("deep", 0) in check_rerun(rows, markers[1:], 50)
    empty_profile = read_output_files(
        latest_output_path(spark, tmp_path / "out", "files")
    )["ruined_chunk_0_profile.txt"]
    assert [line[0] for line in empty_profile.splitlines()] == ["#"] * 4


def test_uploads_are_validated_trimmed_and_reported(spark, tmp_path):
    # The last record of the second file is intentionally truncated.
    insert = "acgt" * 5
    (tmp_path / "in").mkdir()
    valid_record = f"@a\n{insert}GTCAGTTCGACC\n+\n{'I' * 17}544{'I' * 12}\n"
    (tmp_path / "in/S.fastq.gz").write_bytes(gzip.compress(valid_record.encode()))
    (tmp_path / "in/S.fastq").write_text(
        f"@b\n{insert}\n+\n{'#' * 20}\n@c\n\n+\n\n@d\nA\n"
    )
    records_df = reads.preprocess_uploads(spark, f"{tmp_path}/in", str(tmp_path)).drop(
        "file_name", "sample_id"
    )
    too_short_rows = [
        (1, "too_short", 0, 20, None, None),
        (2, "too_short", 0, 0, None, None),
    ]
    valid_row = (1, "kept", 12, 2, insert.upper()[:18], "I" * 17 + "5")
    assert_same_rows(
        records_df,
        [valid_row, *too_short_rows, (3, "truncated", None, None, None, None)],
    )
    cleaned_files = read_output_files(latest_output_path(spark, tmp_path, "fastq"))
    assert cleaned_files == {
        "S.fastq.gz.clean.fastq.gz": f"@a\n{valid_row[4]}\n+\n{valid_row[5]}\n"
    }
    assert to_tuples(read_latest_table(spark, tmp_path, "quarantine")) == [
        ("S.fastq", 3, "S", "truncated", "@d\nA")
    ]
    assert ("S.fastq", "too_short", 2, 0, 20) in to_tuples(
        read_latest_table(spark, tmp_path, "report")
    )


def test_species_exports(spark, awkward_study, tmp_path):
    chunks_path = table_path(awkward_study, "chunk_profiles")
    manifest_path = table_path(awkward_study, "run_manifest")
    community.export_observations(spark, chunks_path, manifest_path, str(tmp_path))
    missing_condition_df = read_latest_table(
        spark, tmp_path, "samples_without_condition"
    )
    assert_same_rows(
        missing_condition_df, [("untitled",), ("unlisted",), ("unlisted_empty",), ("",)]
    )

    vectors_df = community.export_species_table(spark, chunks_path, str(tmp_path))
    text = read_output_files(latest_output_path(spark, tmp_path, "wide"))[
        "species.abundance.tsv"
    ]
    header, *lines = (line.split("\t") for line in text.splitlines())
    assert (
        header[0] == "sample_id"
        and "s__sp._1" in header
        and header[1:] == sorted(header[1:])
    )
    assert_same_rows(
        [(line[0], list(map(float, line[1:]))) for line in lines],
        vectors_df.drop("n_present"),
    )


def test_community_workflow_resumes_after_failed_stage(
    spark, awkward_study, tmp_path, monkeypatch
):
    inputs = [
        table_path(awkward_study, table)
        for table in ("seq_reads", "markers", "run_manifest")
    ]

    def count_runs_per_stage() -> list[int]:
        return [
            len(list_finished_versions(spark, f"{tmp_path}/{stage}"))
            for stage in community.STAGES
        ]

    with pytest.raises(ValueError, match="needs clean"):
        community.community_workflow(spark, *inputs, str(tmp_path), stages=["profile"])
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(community.matrices, "write_abundance_matrix", stop)
        community.community_workflow(spark, *inputs, str(tmp_path))
    assert count_runs_per_stage() == [1, 1, 1, 0, 0, 0]
    resumed_df = community.community_workflow(spark, *inputs, str(tmp_path))
    assert_same_rows(resumed_df, run_sql(awkward_study, COMMUNITY_ANALYSIS_SQL))
    assert count_runs_per_stage() == [1] * 6
    community.community_workflow(spark, *inputs, str(tmp_path), seed=7)
    assert count_runs_per_stage() == [1, 1, 1, 1, 1, 2]
    assert read_latest_table(spark, tmp_path / "compare", "coordinates").columns == [
        "sample_id",
        "pc1",
        "pc2",
        "sample_title",
    ]


def test_merged_matrix_statistics_match_source_profiles(spark, study, tmp_path):
    chunks_path = table_path(study, "chunk_profiles")
    manifest_path = table_path(study, "run_manifest")
    profiles.build_matrix(spark, chunks_path, f"{tmp_path}/built")
    summary_df = community.analyze_matrices(
        spark, f"{tmp_path}/built/latest/matrix", manifest_path, f"{tmp_path}/out"
    )
    direct_df = community.find_differential_species(
        spark, chunks_path, manifest_path, f"{tmp_path}/direct"
    )
    direct_df = direct_df.drop("std_err", "t_value")
    assert_same_rows(
        summary_df.filter("is_significant").select(direct_df.columns), direct_df
    )
    assert (
        0
        < direct_df.count()
        < summary_df.count()
        < read_latest_table(spark, tmp_path / "out", "observations").count()
    )


@pytest.mark.parametrize("per_class", [3, 1000])
def test_variant_subset_round_trip_preserves_order(
    spark, awkward_study, tmp_path, per_class
):
    cleaned_df = variants.prepare_variants(
        spark, table_path(awkward_study, "variant_summary"), str(tmp_path), per_class
    )
    rows = cleaned_df.orderBy("row_id").collect()
    class_subsets = [
        [row for row in rows if row.clinical_significance == label][:per_class]
        for label in ("Pathogenic", "Benign")
    ]
    subset = class_subsets[0] + class_subsets[1]
    subset_dir = latest_output_path(spark, tmp_path, "subset")
    assert [row.subset_pos for row in subset] == list(range(1, len(subset) + 1))
    assert [int(row["row_id"]) for row in read_csv_rows(subset_dir)] == [
        row.row_id for row in subset
    ]
    assert_same_rows(
        clean_variants(read_table(spark, "variant_summary", f"csv:{subset_dir}")),
        [row[:-1] for row in subset],
    )
    assert read_latest_table(spark, tmp_path, "subset_profile").count() == 17
    expected_counts = Counter(
        part
        for row in subset
        for part in set((row.phenotype_list or "").split("|"))
        if part
    )
    ranked_df = variants.rank_phenotypes(
        spark, str(subset_dir), f"{tmp_path}/phenotypes"
    )
    assert {
        row.phenotype: row.n_pathogenic + row.n_benign for row in ranked_df.collect()
    } == expected_counts


def test_profile_upsert_is_independent_of_batching_and_order(
    spark, awkward_study, tmp_path
):
    rows = read_table_rows(awkward_study, "chunk_profiles")
    random.Random(0).shuffle(rows)
    batch_paths = [
        write_table(tmp_path / f"load{i}.parquet", "chunk_profiles", rows[i::3])
        for i in range(3)
    ]
    results = [
        updates.update_profiles(spark, path, str(tmp_path / "out"))
        for path in [*batch_paths, batch_paths[0]]
    ]
    assert_same_rows(results[-1], run_sql(awkward_study, UPSERT_SAMPLE_PROFILES_SQL))


def test_failed_profile_upsert_can_be_retried(spark, tmp_path, monkeypatch):
    def make_batch(*rows):
        return spark.createDataFrame(list(rows), TABLE_SCHEMAS["chunk_profiles"])

    store = updates.ProfileStore(spark, str(tmp_path))
    store.apply(
        make_batch(
            profile_row("S", 0, "old", 1.0), profile_row("untouched", 0, "old", 2.0)
        )
    )
    before = store.read().collect()
    null_batch_df = make_batch(profile_row("S", 0, "new", None, datetime(2025, 3, 1)))
    upsert = KeyedTable.upsert
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(
            KeyedTable,
            "upsert",
            lambda table, df: (stop if "n_chunks" in df.columns else upsert)(table, df),
        )
        store.apply(null_batch_df)
    assert_same_rows(store.read(), before)
    store.apply(null_batch_df)
    assert to_tuples(store.read()) == [("untouched", "old", 1, 2.0)]
    assert {
        row.sample_id
        for row in read_latest_table(spark, tmp_path / "profiles", "rows").collect()
    } == {"S"}


def test_distances_are_recomputed_only_for_updated_samples(
    spark, awkward_study, tmp_path
):
    rows = read_table_rows(awkward_study, "chunk_profiles")
    output_dir = str(tmp_path / "out")
    late_rows = [
        row
        for row in rows
        if row["sample_id"] == "deep" and row["clade_name"] == lineage("z")
    ]
    first_path = write_table(
        tmp_path / "first.parquet",
        "chunk_profiles",
        [row for row in rows if row not in late_rows],
    )
    second_path = write_table(tmp_path / "second.parquet", "chunk_profiles", late_rows)
    updates.update_distances(spark, first_path, "first", output_dir)
    for _ in range(2):
        pairs_df = updates.update_distances(spark, second_path, "second", output_dir)
        expected = [
            (a, b, distance, "deep" in (a, b))
            for a, b, distance, _ in to_tuples(
                run_sql(awkward_study, EXTEND_DISTANCE_MATRIX_SQL)
            )
        ]
        assert_same_rows(pairs_df, expected)
    assert_same_rows(
        read_latest_table(spark, output_dir, "pairs"),
        [row[:3] for row in expected if row[3]],
    )
