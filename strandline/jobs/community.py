"""Community statistics jobs for chunk profiles, and the end-to-end workflow from raw reads."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.jobs.stages import StageRunner
from strandline.operators import gapped_model, linear_model
from strandline.operators.abundance import (
    build_heatmap_cells,
    build_observations,
    build_sample_profiles,
    compute_species_abundance,
    compute_species_summary,
    build_species_vectors,
)
from strandline.operators.chunks import READS_PER_CHUNK, assign_chunks
from strandline.operators.cleaning import (
    CleaningRules,
    cleaning_report,
    kept_reads,
    screen_reads,
    store_screened,
)
from strandline.operators.cohort import inner_join_titles, with_sample_title
from strandline.operators.distances import bray_curtis, build_community_vectors
from strandline.operators.ordination import (
    coordinates,
    explained_variance,
    compute_principal_axes,
)
from strandline.operators.permanova import DEFAULT_PERMUTATIONS, permanova
from strandline.operators.pooled_permanova import pooled_permanova, with_study
from strandline.operators.read_quality import quality_report
from strandline.operators.taxonomy import profile_chunks
from strandline.runtime import run_concurrently, materialize, working_tables
from strandline.sources import matrices, profiles
from strandline.sources.tables import read_table, source_digest, store, store_all
from strandline.sources.versions import new_version

STAGES = ("quality", "clean", "profile", "merge", "model", "compare")


def read_abundance(spark: SparkSession, chunk_profiles: str) -> DataFrame:
    """Read chunk profiles and return their normalised species abundances."""
    return compute_species_abundance(
        build_sample_profiles(read_table(spark, "chunk_profiles", chunk_profiles))
    )


def _find_samples_without_condition(
    profiles_df: DataFrame, runs: DataFrame
) -> DataFrame:
    return (
        with_sample_title(profiles_df.select("sample_id").distinct(), runs)
        .filter(F.isnull("sample_title"))
        .select("sample_id")
    )


def export_observations(
    spark: SparkSession, chunk_profiles: str, manifest: str, out: str
) -> DataFrame:
    """Export a long-format table of every species in every sample that has a condition.

    Writes `observations` and `samples_without_condition`.
    """
    runs = read_table(spark, "run_manifest", manifest)
    profiles_df = read_table(spark, "chunk_profiles", chunk_profiles)
    with new_version(spark, out) as folder:
        return store_all(
            folder,
            observations=build_observations(
                read_abundance(spark, chunk_profiles), runs
            ),
            samples_without_condition=_find_samples_without_condition(
                profiles_df, runs
            ),
        )["observations"]


def export_heatmap(
    spark: SparkSession, chunk_profiles: str, manifest: str, out: str
) -> DataFrame:
    """Export the data for the species heatmap without rendering a plot.

    Writes `cells`.
    """
    cells = build_heatmap_cells(
        read_abundance(spark, chunk_profiles),
        read_table(spark, "run_manifest", manifest),
    )
    with new_version(spark, out) as folder:
        return store(cells, f"{folder}/cells")


def export_species_table(
    spark: SparkSession, chunk_profiles: str, out: str
) -> DataFrame:
    """Pivot species abundance to one row per sample.

    Writes `wide`, a tab-separated table with one column per species.
    """
    vectors = build_species_vectors(read_abundance(spark, chunk_profiles))
    with new_version(spark, out) as folder:
        matrices.write_species_table(vectors, f"{folder}/wide")
    return vectors.drop("species")


def _write_models(
    abundance: DataFrame, runs: DataFrame, folder: str, alpha: float
) -> DataFrame:
    model = materialize(linear_model.fit(abundance, runs))
    coefficients = store(linear_model.coefficients(model), f"{folder}/coefficients")
    significant = linear_model.significant_species(coefficients, model, alpha)
    outputs = store_all(
        folder, significant_species=significant, fit=linear_model.fit_summary(model)
    )
    return outputs["significant_species"]


def find_differential_species(
    spark: SparkSession,
    chunk_profiles: str,
    manifest: str,
    out: str,
    alpha: float = linear_model.SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Fit the untransformed and log abundance models, and select species that differ from the baseline species.

    Writes `coefficients` and `fit` for both models, and `significant_species`.
    """
    abundance = read_abundance(spark, chunk_profiles)
    runs = read_table(spark, "run_manifest", manifest)
    with new_version(spark, out) as folder:
        return _write_models(abundance, runs, folder, alpha)


def analyze_matrices(
    spark: SparkSession,
    matrix_folder: str,
    manifest: str,
    out: str,
    alpha: float = linear_model.SIGNIFICANCE_LEVEL,
) -> DataFrame:
    """Run the species analysis on a folder of merged abundance tables, treated as a single study.

    Writes `samples_without_condition`, `observations`, the `heatmap` cells, both models' `coefficients` and `fit`,
    `significant_species`, and a `summary` of every species per condition with its log-model coefficient.
    """
    runs = read_table(spark, "run_manifest", manifest)
    cells = read_table(spark, "chunk_profiles", f"matrices:{matrix_folder}")
    abundance = compute_species_abundance(build_sample_profiles(cells))
    with new_version(spark, out) as folder:
        run_concurrently(
            spark,
            lambda: _write_models(abundance, runs, folder, alpha),
            lambda: store(
                _find_samples_without_condition(cells, runs),
                f"{folder}/samples_without_condition",
            ),
            lambda: store(
                build_observations(abundance, runs), f"{folder}/observations"
            ),
            lambda: store(build_heatmap_cells(abundance, runs), f"{folder}/heatmap"),
        )
        coefficients = spark.read.parquet(f"{folder}/coefficients").filter(
            F.col("response") == linear_model.LOGGED
        )
        coefficients = coefficients.select("species", "estimate", "p_value")
        summary = compute_species_summary(abundance, runs).join(
            coefficients, "species", "left"
        )
        is_significant = F.coalesce(F.col("p_value") <= alpha, F.lit(False))
        return store(
            summary.withColumn("is_significant", is_significant), f"{folder}/summary"
        )


def fit_gapped_matrices(
    spark: SparkSession, matrix_folder: str, manifest: str, out: str
) -> DataFrame:
    """Fit the untransformed and log abundance models to merged tables, treating values such as `NA` as missing.

    Writes `moments` (statistics on observed and unmeasured samples per species and condition) and `coefficients`.
    """
    cells = read_table(spark, "chunk_profiles", f"matrices:{matrix_folder}")
    abundance = gapped_model.measured_abundance(
        cells, read_table(spark, "run_manifest", manifest)
    )
    with new_version(spark, out) as folder:
        moments = store(gapped_model.observed_moments(abundance), f"{folder}/moments")
        return store(gapped_model.fit_coefficients(moments), f"{folder}/coefficients")


def _write_comparison(
    abundance: DataFrame, runs: DataFrame, folder: str, permutations: int, seed: int
) -> DataFrame:
    samples = materialize(inner_join_titles(build_community_vectors(abundance), runs))

    def write_ordination() -> DataFrame:
        axes = compute_principal_axes(samples)
        return store_all(
            folder,
            coordinates=with_sample_title(coordinates(axes), runs),
            axes=explained_variance(axes),
        )["axes"]

    _, permanova_result, axes = run_concurrently(
        samples.sparkSession,
        lambda: store(bray_curtis(samples), f"{folder}/distances"),
        lambda: store(permanova(samples, permutations, seed), f"{folder}/permanova"),
        write_ordination,
    )
    variance_cols = {
        f"explained_{axis}": axes.filter(F.col("axis") == axis)
        .select("proportion")
        .scalar()
        for axis in (1, 2)
    }
    return permanova_result.select(
        "n_samples", "n_groups", "pseudo_f", "p_value"
    ).withColumns(variance_cols)


def compare_communities(
    spark: SparkSession,
    chunk_profiles: str,
    manifest: str,
    out: str,
    permutations: int = DEFAULT_PERMUTATIONS,
    seed: int = 0,
) -> DataFrame:
    """Compare community composition between conditions and return a one-row summary.

    Writes `distances`, the `permanova` result, per-sample `coordinates`, and the ordination `axes`.
    """
    abundance = read_abundance(spark, chunk_profiles)
    runs = read_table(spark, "run_manifest", manifest)
    with new_version(spark, out) as folder:
        return _write_comparison(abundance, runs, folder, permutations, seed)


def compare_pooled_studies(
    spark: SparkSession,
    chunk_profiles: str,
    manifest: str,
    out: str,
    permutations: int = DEFAULT_PERMUTATIONS,
    seed: int = 0,
) -> DataFrame:
    """Test whether communities differ between conditions after controlling for study effects.

    Writes the `permanova` result.
    """
    runs = read_table(spark, "run_manifest", manifest)
    samples = with_study(
        build_community_vectors(read_abundance(spark, chunk_profiles)), runs
    )
    with new_version(spark, out) as folder:
        return store(
            pooled_permanova(samples, permutations, seed), f"{folder}/permanova"
        )


def community_workflow(
    spark: SparkSession,
    reads: str,
    markers: str,
    manifest: str,
    out: str,
    stages: Sequence[str] = STAGES,
    rules: CleaningRules = CleaningRules(),
    reads_per_chunk: int = READS_PER_CHUNK,
    seed: int = 0,
) -> DataFrame | None:
    """Compute species abundance per condition from raw reads, resuming at the first incomplete stage.

    The stages are quality, clean, profile, merge, model and compare. Each writes to its own folder under `out`.
    Returns the model stage's `species_summary`, or None if that stage has not been run.
    """
    raw_reads = read_table(spark, "seq_reads", reads)
    marker_genes = read_table(spark, "markers", markers)
    runs = read_table(spark, "run_manifest", manifest)
    runner = StageRunner(spark, out, STAGES, stages)

    def run_quality_stage(folder: str) -> None:
        store(quality_report(raw_reads), f"{folder}/report")

    def run_clean_stage(folder: str) -> None:
        with working_tables(spark) as store_temp:
            screened = store_screened(screen_reads(raw_reads, rules), store_temp)
            chunked_reads = assign_chunks(kept_reads(screened), reads_per_chunk)
            store_all(folder, reads=chunked_reads, report=cleaning_report(screened))

    def run_profile_stage(folder: str) -> None:
        profiles_df = store(
            profile_chunks(runner.table("clean", "reads"), marker_genes),
            f"{folder}/chunk_profiles",
        )
        profiles.write_chunk_profiles(profiles_df, f"{folder}/files")

    def run_merge_stage(folder: str) -> None:
        sample_profiles = store(
            build_sample_profiles(runner.table("profile", "chunk_profiles")),
            f"{folder}/sample_profiles",
        )
        run_concurrently(
            spark,
            lambda: profiles.write_sample_profiles(sample_profiles, f"{folder}/files"),
            lambda: matrices.write_abundance_matrix(
                sample_profiles, f"{folder}/matrix"
            ),
            lambda: store(
                compute_species_abundance(sample_profiles),
                f"{folder}/species_abundance",
            ),
        )

    def run_model_stage(folder: str) -> None:
        abundance = runner.table("merge", "species_abundance")
        run_concurrently(
            spark,
            lambda: _write_models(
                abundance, runs, folder, linear_model.SIGNIFICANCE_LEVEL
            ),
            lambda: store(
                compute_species_summary(abundance, runs), f"{folder}/species_summary"
            ),
        )

    def run_compare_stage(folder: str) -> None:
        _write_comparison(
            runner.table("merge", "species_abundance"),
            runs,
            folder,
            DEFAULT_PERMUTATIONS,
            seed,
        )

    reads_digest, markers_digest, runs_digest = (
        source_digest(spark, path) for path in (reads, markers, manifest)
    )
    run_concurrently(
        spark,
        lambda: runner.run("quality", run_quality_stage, uses=[reads_digest]),
        lambda: runner.run(
            "clean", run_clean_stage, uses=[reads_digest, rules, reads_per_chunk]
        ),
    )
    runner.run("profile", run_profile_stage, needs=["clean"], uses=[markers_digest])
    runner.run("merge", run_merge_stage, needs=["profile"])
    run_concurrently(
        spark,
        lambda: runner.run(
            "model", run_model_stage, needs=["merge"], uses=[runs_digest]
        ),
        lambda: runner.run(
            "compare", run_compare_stage, needs=["merge"], uses=[runs_digest, seed]
        ),
    )
    return runner.table("model", "species_summary")
