"""Species abundance profiles that require support from multiple species-specific markers.

A naive profile assigns a species every read that matches any of its markers. A single gene transferred to an unknown
organism, or a marker nearly identical to a relative's, can then make an absent species look abundant. Here a species
must be detected on a minimum fraction of its specific markers, and its depth is a trimmed mean over all of them.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strandline.functions.arrays import to_code_points
from strandline.functions.kmers import Kmers
from strandline.functions.values import floor_divide
from strandline.operators.joins import skew_safe_join
from strandline.operators.kmer_counts import K
from strandline.runtime import materialize


@dataclass(frozen=True)
class EvidenceThresholds:
    """Thresholds for calling a species present.

    A marker is specific if at least `specific_percent` of its k-mers occur in no other species. A species is supported
    if reads hit at least `hit_percent` of its specific markers. The top and bottom `trim_percent` of those markers by
    depth, rounded down, are excluded from the species depth.
    """

    specific_percent: int = 80
    hit_percent: int = 50
    trim_percent: int = 20

    def __post_init__(self):
        if not 0 <= self.trim_percent < 50:
            raise ValueError(
                "trimming must leave a marker, so trim_percent must lie between 0 and 49"
            )


def compute_marker_specificity(markers: DataFrame, k: int = K) -> DataFrame:
    """Compute each marker's `n_bases`, distinct `n_kmers`, and `n_foreign` k-mers shared with another lineage.

    `specificity` is the fraction of unshared k-mers, or null for a marker with no k-mers. To avoid comparing markers
    pairwise, each k-mer is reduced to its min and max lineage, which are partially aggregated before the shuffle.
    """
    kmers = Kmers.of_dna(k)

    @F.arrow_udf("array<long>")
    def encode_kmers(seqs: pa.Array) -> pa.Array:
        seq_indices, codes = kmers.codes_by_text(to_code_points(seqs))
        return pa.ListArray.from_arrays(
            np.searchsorted(seq_indices, np.arange(len(seqs) + 1)), codes
        )

    with_lineage = skew_safe_join(
        markers,
        markers.groupBy("clade_name").agg(F.min("marker_id").alias("lineage")),
        ["clade_name"],
    )
    derived_columns = {
        "n_bases": F.length("seq").cast("long"),
        "codes": F.array_distinct(encode_kmers("seq")),
    }
    encoded = materialize(with_lineage.withColumns(derived_columns).drop("seq"))
    marker_kmers = encoded.select(
        "marker_id", "lineage", F.explode("codes").alias("code")
    )
    shared_kmers = (
        marker_kmers.groupBy("code")
        .agg((F.min("lineage") < F.max("lineage")).alias("is_shared"))
        .filter("is_shared")
    )
    foreign_counts = (
        skew_safe_join(marker_kmers, shared_kmers.select("code"), ["code"])
        .groupBy("marker_id")
        .count()
    )
    n_kmers = F.size("codes").cast("long")
    n_foreign = F.zeroifnull("count")
    return encoded.join(foreign_counts, "marker_id", "left").select(
        "marker_id",
        "clade_name",
        "n_bases",
        n_kmers.alias("n_kmers"),
        n_foreign.alias("n_foreign"),
        (1 - F.try_divide(n_foreign, n_kmers)).alias("specificity"),
    )


def build_supported_profile(
    hits: DataFrame,
    specificity: DataFrame,
    group_keys: Sequence[str],
    thresholds: EvidenceThresholds = EvidenceThresholds(),
) -> DataFrame:
    """Return one row per group and species in `hits`, given the stored output of `compute_marker_specificity`.

    `n_markers` counts the species' specific markers, `n_markers_hit` those with reads, and `n_reads` their reads.
    `n_ambiguous` counts reads on its non-specific markers. `depth` is the trimmed mean of reads per base, where a
    marker without reads counts as zero. `relative_abundance` normalizes the depths of supported species to sum to 100,
    and is zero for unsupported species.
    """
    n_specific = F.col("n_kmers") - F.col("n_foreign")
    is_specific = (F.col("n_kmers") > 0) & (
        100 * n_specific >= thresholds.specific_percent * F.col("n_kmers")
    )
    markers = specificity.select(
        "marker_id", "clade_name", "n_bases", is_specific.alias("is_specific")
    )
    marker_counts = markers.groupBy("clade_name").agg(
        F.count_if("is_specific").alias("n_markers")
    )
    hit_counts = hits.groupBy(*group_keys, F.col("match_id").alias("marker_id")).agg(
        F.count("*").alias("n")
    )
    marker_hits = skew_safe_join(
        materialize(hit_counts),
        skew_safe_join(markers, marker_counts, ["clade_name"]),
        ["marker_id"],
    )

    # Markers without reads would rank last and contribute zero, so their rows can be omitted.
    n_reads = F.when(F.col("is_specific"), F.col("n")).otherwise(0)
    n_markers = F.col("n_markers")
    depth = n_reads / F.col("n_bases")
    n_trimmed = floor_divide(n_markers * thresholds.trim_percent, 100)
    depth_window = Window.partitionBy(*group_keys, "clade_name").orderBy(depth.desc())
    is_retained = F.col("place").between(n_trimmed + 1, n_markers - n_trimmed)
    n_retained = F.greatest(n_markers - 2 * n_trimmed, F.lit(1))
    by_species = marker_hits.withColumn(
        "place", F.row_number().over(depth_window)
    ).groupBy(*group_keys, "clade_name", n_markers)
    species_stats = by_species.agg(
        F.count_if("is_specific").alias("n_markers_hit"),
        F.sum(n_reads).alias("n_reads"),
        F.sum(F.col("n") - n_reads).alias("n_ambiguous"),
        (F.sum(F.when(is_retained, depth).otherwise(0)) / n_retained).alias("depth"),
    )
    is_supported = (F.col("depth") > 0) & (
        100 * F.col("n_markers_hit") >= thresholds.hit_percent * n_markers
    )
    supported_depth = F.when(is_supported, F.col("depth"))
    abundance = F.zeroifnull(
        100
        * supported_depth
        / F.sum(supported_depth).over(Window.partitionBy(*group_keys))
    )
    return species_stats.withColumns(
        {"is_supported": is_supported, "relative_abundance": abundance}
    )
