"""Taxonomic profiling: match reads to marker genes and convert marker hits to relative abundance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strandline.functions.kmers import Kmers
from strandline.functions.lineages import rank_columns, rank_count, expand_ancestors
from strandline.operators.chunks import CHUNK_KEYS
from strandline.operators.joins import skew_safe_join
from strandline.operators.kmer_counts import K
from strandline.operators.matching import Matcher, build_matcher

UNKNOWN = "UNKNOWN"
# Contigs are long enough to share a few k-mers with a marker by chance, so require a minimum.
MIN_CONTIG_KMERS = 20


def marker_matcher(markers: DataFrame, k: int = K, index_folder: str = "") -> Matcher:
    """Build a reusable k-mer matcher for the marker genes."""
    return build_matcher(markers, "marker_id", Kmers.of_dna(k), index_folder)


def _marker_clades(markers: DataFrame) -> DataFrame:
    return markers.select(F.col("marker_id").alias("match_id"), "clade_name")


def find_marker_hits(
    reads: DataFrame, markers: DataFrame, k: int = K, index_folder: str = ""
) -> DataFrame:
    """Return the best-matching marker for each read that shares a k-mer with any marker."""
    matched = marker_matcher(markers, k, index_folder).hits(
        reads.select("read_idx", "sample_id", "seq")
    )
    return skew_safe_join(
        matched.drop("seq"), _marker_clades(markers), ["match_id"], is_stored=True
    ).select(
        "read_idx",
        "sample_id",
        F.col("match_id").alias("marker_id"),
        "clade_name",
        "n_shared",
    )


def assign_contig_lineages(
    contigs: DataFrame, markers: DataFrame, min_shared: int = MIN_CONTIG_KMERS
) -> DataFrame:
    """Add the `clade_name` of each contig's best marker, or UNKNOWN if they share fewer than `min_shared` k-mers."""
    matched = marker_matcher(markers).match(contigs)
    matched = skew_safe_join(
        matched, _marker_clades(markers), ["match_id"], "left", is_stored=True
    )
    lineage = F.when(F.col("n_shared") >= min_shared, F.col("clade_name"))
    return matched.select(
        *contigs.columns, F.coalesce(lineage, F.lit(UNKNOWN)).alias("clade_name")
    )


def count_clade_hits(
    hits: DataFrame, markers: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Count hits as `n_reads` per group and marker lineage."""
    per_marker = hits.groupBy(*group_cols, "match_id").agg(
        F.count("*").alias("n_reads")
    )
    with_clades = per_marker.join(_marker_clades(markers), "match_id")
    return with_clades.groupBy(*group_cols, "clade_name").agg(
        F.sum("n_reads").alias("n_reads")
    )


def with_abundance(
    hits: DataFrame, markers: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add `relative_abundance`: reads per base of all the lineage's markers, scaled to 100 per unit."""
    marker_lengths = markers.groupBy("clade_name").agg(
        F.sum(F.length("seq")).alias("marker_bases")
    )
    density = F.col("n_reads") / F.col("marker_bases")
    percent = 100 * density / F.sum(density).over(Window.partitionBy(*group_cols))
    return hits.join(marker_lengths, "clade_name", "left").select(
        *hits.columns, percent.alias("relative_abundance")
    )


def profile_chunks(
    chunked: DataFrame, markers: DataFrame, k: int = K, index_folder: str = ""
) -> DataFrame:
    """Compute percent abundance per `chunk` at every taxonomic rank. Chunks without hits produce no rows."""
    hits = marker_matcher(markers, k, index_folder).hits(
        chunked.select(*CHUNK_KEYS, "seq")
    )
    species = with_abundance(
        count_clade_hits(hits, markers, CHUNK_KEYS), markers, CHUNK_KEYS
    )
    with_ancestors = species.withColumn(
        "clade_name", F.explode_outer(expand_ancestors(F.col("clade_name")))
    )
    return with_ancestors.groupBy(*CHUNK_KEYS, "clade_name").agg(
        F.sum("relative_abundance").alias("relative_abundance")
    )


def build_taxonomy_table(chunk_profiles: DataFrame) -> DataFrame:
    """Return each distinct lineage, split into ranks, with the number of samples it occurs in."""
    clade = F.col("clade_name")
    sample_counts = chunk_profiles.groupBy(clade).agg(
        F.count_distinct("sample_id").alias("n_samples")
    )
    return sample_counts.select(
        clade, rank_count(clade).alias("n_ranks"), *rank_columns(clade), "n_samples"
    )
