"""Jobs that build, merge, export and import taxonomic profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.functions.values import content_digest
from strandline.operators.abundance import build_abundance_matrix, build_sample_profiles
from strandline.operators.chunks import CHUNK_KEYS, READS_PER_CHUNK, assign_chunks
from strandline.operators.joins import skew_safe_join
from strandline.operators.marker_evidence import (
    EvidenceThresholds,
    compute_marker_specificity,
    build_supported_profile,
)
from strandline.operators.taxonomy import marker_matcher, profile_chunks
from strandline.runtime import materialize
from strandline.sources import matrices, profiles
from strandline.sources.tables import read_table, store
from strandline.sources.versions import new_version, get_latest_version, resolve


def _refresh_chunk_profiles(
    chunked_reads: DataFrame, markers: DataFrame, previous: DataFrame | None, index: str
) -> DataFrame:
    """Return each chunk's profile and input fingerprint (`basis`), reusing `previous` profiles where it is unchanged."""
    markers_digest = markers.agg(
        content_digest("marker_id", "clade_name", "seq")
    ).scalar()
    chunks = chunked_reads.groupBy(*CHUNK_KEYS).agg(
        content_digest("seq").alias("reads_digest")
    )
    chunks = materialize(
        chunks.select(
            *CHUNK_KEYS, F.xxhash64("reads_digest", markers_digest).alias("basis")
        )
    )
    # A placeholder row with a null clade marks each chunk as processed, even if it has no hits.
    base_rows = chunks
    if previous is not None:
        changed_chunks = chunks.join(previous, chunks.columns, "anti")
        chunked_reads = skew_safe_join(
            chunked_reads, changed_chunks.drop("basis"), CHUNK_KEYS
        )
        base_rows = previous.join(chunks, chunks.columns, "semi").unionByName(
            changed_chunks, allowMissingColumns=True
        )
    new_profiles = profile_chunks(chunked_reads, markers, index_folder=index)
    return new_profiles.join(chunks, CHUNK_KEYS).unionByName(
        base_rows, allowMissingColumns=True
    )


def profile_taxa(
    spark: SparkSession,
    reads: str,
    markers: str,
    out: str,
    reads_per_chunk: int = READS_PER_CHUNK,
    index_folder: str = "",
) -> DataFrame:
    """Profile every chunk of reads against the marker genes.

    Writes `<sample>_chunk_<n>_profile.txt` to `files`. Profiles are cached in `<out>/matched`, so a rerun processes
    only new chunks and those whose reads or markers have changed. If `index_folder` is set, the marker index is
    built there once and reused by all runs with the same folder.
    """
    chunked_reads = assign_chunks(
        read_table(spark, "seq_reads", reads), reads_per_chunk
    )
    latest_version = get_latest_version(spark, f"{out}/matched")
    previous = (
        spark.read.parquet(f"{latest_version.path}/profiles")
        if latest_version
        else None
    )
    with new_version(spark, f"{out}/matched") as folder:
        marker_genes = read_table(spark, "markers", markers)
        profiles_df = store(
            _refresh_chunk_profiles(
                chunked_reads, marker_genes, previous, index_folder
            ),
            f"{folder}/profiles",
        )
    with new_version(spark, out) as folder:
        profiles.write_chunk_profiles(profiles_df, f"{folder}/files")
    return profiles_df.dropna(subset=["clade_name"]).drop("basis")


def profile_species(
    spark: SparkSession,
    reads: str,
    markers: str,
    out: str,
    evidence: EvidenceThresholds = EvidenceThresholds(),
    index_folder: str = "",
) -> DataFrame:
    """Profile each sample using the species supported by multiple species-specific markers.

    Writes per-marker `specificity`, and per-sample `species` with their supporting evidence. If `index_folder` is
    set, the marker index is built there once and reused by all runs with the same folder.
    """
    marker_genes = read_table(spark, "markers", markers)
    reads_df = read_table(spark, "seq_reads", reads)
    hits = marker_matcher(marker_genes, index_folder=index_folder).hits(
        reads_df.select("sample_id", "seq")
    )
    with new_version(spark, out) as folder:
        specificity = store(
            compute_marker_specificity(marker_genes), f"{folder}/specificity"
        )
        return store(
            build_supported_profile(hits, specificity, ["sample_id"], evidence),
            f"{folder}/species",
        )


def merge_profiles(spark: SparkSession, chunk_profiles: str, out: str) -> DataFrame:
    """Average each sample's chunk profiles.

    Writes the `sample_profiles` table, and exports it to `files` as one `<sample>_profile.txt` per sample.
    """
    profiles_df = read_table(spark, "chunk_profiles", chunk_profiles)
    with new_version(spark, out) as folder:
        sample_profiles = store(
            build_sample_profiles(profiles_df), f"{folder}/sample_profiles"
        )
        profiles.write_sample_profiles(sample_profiles, f"{folder}/files")
    return sample_profiles.select(
        "sample_id",
        "clade_name",
        F.lit(0).alias("ncbi_tax_id"),
        "relative_abundance",
        "n_values",
    )


def build_matrix(spark: SparkSession, chunk_profiles: str, out: str) -> DataFrame:
    """Merge all samples into one clade-by-sample matrix.

    Writes `sample_profiles` and the wide, tab-separated `matrix`, and returns the matrix in long format.
    """
    profiles_df = read_table(spark, "chunk_profiles", chunk_profiles)
    with new_version(spark, out) as folder:
        sample_profiles = store(
            build_sample_profiles(profiles_df), f"{folder}/sample_profiles"
        )
        matrices.write_abundance_matrix(sample_profiles, f"{folder}/matrix")
    column_name = F.concat("sample_id", F.lit(matrices.COLUMN_SUFFIX)).alias(
        "column_name"
    )
    return build_abundance_matrix(sample_profiles).select(
        "clade_name", "sample_id", column_name, "relative_abundance"
    )


def import_matrices(spark: SparkSession, matrix_folder: str, out: str) -> DataFrame:
    """Import a folder of wide abundance tables, whose sample columns may differ.

    Writes `cells`, a single long-format table.
    """
    with new_version(spark, out) as folder:
        return store(
            matrices.read_abundance_matrices(spark, resolve(spark, matrix_folder)),
            f"{folder}/cells",
        )
