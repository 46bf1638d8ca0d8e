"""Aggregate chunk profiles into sample profiles and species abundances.

Profiles use a sparse long format: an undetected clade has no row. Chunks are averaged first, which reduces a deeply
sequenced sample to one row per clade, so every later per-sample window is bounded by the size of the taxonomy.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strandline.functions.lineages import rank_count, extract_species
from strandline.functions.values import is_finite
from strandline.operators.cohort import inner_join_titles, with_sample_title
from strandline.operators.group_stats import (
    group_moments,
    group_sizes,
    standard_deviation,
)
from strandline.operators.joins import to_dense_cells, to_dense_rows
from strandline.operators.ordering import with_row_number
from strandline.runtime import materialize

# Minimum and maximum abundance of the heatmap's colour scale.
HEATMAP_RANGE = (0.003, 0.05)


def has_valid_abundance() -> Column:
    """Whether `relative_abundance` is a finite number and not negative."""
    return is_finite(F.col("relative_abundance")) & (F.col("relative_abundance") >= 0)


def build_sample_profiles(chunk_profiles: DataFrame, *aggregates: Column) -> DataFrame:
    """Return the mean abundance and row count per sample and clade, ignoring chunks that lack the clade."""
    by_clade = chunk_profiles.filter(has_valid_abundance()).groupBy(
        "sample_id", "clade_name"
    )
    mean = F.avg("relative_abundance").alias("relative_abundance")
    return by_clade.agg(mean, F.count("*").alias("n_values"), *aggregates)


def _aggregate_by_chunk(chunk_profiles: DataFrame) -> DataFrame:
    mean = F.avg(F.when(has_valid_abundance(), F.col("relative_abundance")))
    return chunk_profiles.groupBy("sample_id", "chunk", "clade_name").agg(
        mean.alias("relative_abundance")
    )


def build_sample_profiles_with_zeros(chunk_profiles: DataFrame) -> DataFrame:
    """Average each clade over all of a sample's chunks, counting absences as zero so rare taxa are not inflated."""
    chunk_abundances = _aggregate_by_chunk(chunk_profiles.filter(has_valid_abundance()))
    chunk_counts = chunk_abundances.groupBy("sample_id").agg(
        F.count_distinct("chunk").alias("n_chunks")
    )
    clade_totals = chunk_abundances.groupBy("sample_id", "clade_name").agg(
        F.count("*").alias("n_present"), F.sum("relative_abundance").alias("total")
    )
    mean = (F.col("total") / F.col("n_chunks")).alias("relative_abundance")
    return clade_totals.join(chunk_counts, "sample_id").select(
        "sample_id", "clade_name", "n_chunks", "n_present", mean
    )


def align_chunks(chunk_profiles: DataFrame) -> DataFrame:
    """Return a row for every clade and chunk within each sample, with null where the chunk has no value."""
    clades = chunk_profiles.select("sample_id", "clade_name").distinct()
    sparse_cells = _aggregate_by_chunk(chunk_profiles)
    dense_cells = to_dense_cells(
        sparse_cells, clades, ["sample_id", "chunk"], "clade_name", within=["sample_id"]
    )
    return dense_cells.select("sample_id", "clade_name", "chunk", "relative_abundance")


def build_abundance_matrix(profiles: DataFrame) -> DataFrame:
    """Return a row for every sample and clade, filling missing abundances with 0."""
    sparse_cells = profiles.select("sample_id", "clade_name", "relative_abundance")
    return to_dense_cells(
        sparse_cells,
        profiles.select("clade_name").distinct(),
        ["sample_id"],
        "clade_name",
    ).fillna(0.0)


def with_shares(profiles: DataFrame) -> DataFrame:
    """Add `rank_no` and each clade's share of its sample total and rank total. A share is null if the total is zero."""
    abundance = F.col("relative_abundance")
    with_rank = profiles.withColumn("rank_no", rank_count(F.col("clade_name")))
    normalized = with_rank.withColumn(
        "share_all",
        F.try_divide(abundance, F.sum(abundance).over(Window.partitionBy("sample_id"))),
    )
    rank_share = F.try_divide(
        abundance, F.sum(abundance).over(Window.partitionBy("sample_id", "rank_no"))
    )
    return normalized.withColumn("share_rank", rank_share)


def compute_rank_composition(profiles: DataFrame, manifest: DataFrame) -> DataFrame:
    """Compute each clade's mean within-rank share and prevalence (fraction of samples containing it) per condition."""
    shares = materialize(
        inner_join_titles(with_shares(profiles), manifest).drop("n_values", "share_all")
    )
    by_clade = shares.filter(F.col("share_rank") > 0).groupBy(
        "sample_title", "clade_name", "rank_no"
    )
    totals = by_clade.agg(
        F.count("*").alias("n_found"), F.sum("share_rank").alias("total")
    )
    return totals.join(group_sizes(shares), "sample_title").select(
        "sample_title",
        "clade_name",
        "rank_no",
        "n_samples",
        (F.col("n_found") / F.col("n_samples")).alias("prevalence"),
        (F.col("total") / F.col("n_samples")).alias("mean_share"),
    )


def compute_species_abundance(profiles: DataFrame) -> DataFrame:
    """Return each species' share of its sample's total over all clades, as `sample_id`, `species`, `abundance`.

    The denominator spans all seven ranks, so a sample's species sum to about 1/7. The remainder goes in a row
    with a null species, which preserves samples that have no species. Samples whose values sum to zero are
    dropped. The result is materialized because every analysis reads it more than once.
    """
    species = extract_species(F.col("clade_name")).alias("species")
    by_sample = profiles.repartition("sample_id")
    sums = by_sample.groupBy("sample_id", species).agg(
        F.sum("relative_abundance").alias("value")
    )
    totals = sums.withColumn(
        "total", F.sum("value").over(Window.partitionBy("sample_id"))
    ).filter(F.col("total") > 0)
    return materialize(
        totals.select(
            "sample_id", "species", (F.col("value") / F.col("total")).alias("abundance")
        )
    )


def get_distinct_species(abundance: DataFrame) -> DataFrame:
    """Return the distinct non-null `species` values across all samples."""
    return abundance.select("species").dropna().distinct()


def build_observations(abundance: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return raw and ln(1 + x) abundance for every species in every sample with a condition, including zeros."""
    sparse_cells = inner_join_titles(abundance, manifest)
    dense_cells = to_dense_cells(
        sparse_cells,
        get_distinct_species(abundance),
        ["sample_id", "sample_title"],
        "species",
    )
    return dense_cells.fillna(0.0).select(
        "sample_id",
        "species",
        "sample_title",
        "abundance",
        F.log1p("abundance").alias("log_abundance"),
    )


def build_species_vectors(abundance: DataFrame) -> DataFrame:
    """Return one row per sample with parallel `species` and `abundances` arrays, sorted by species name."""
    abundances = F.transform("cells.abundance", lambda value: F.zeroifnull(value))
    vectors = to_dense_rows(
        abundance, get_distinct_species(abundance), ["sample_id"], "species"
    )
    return vectors.select(
        "sample_id", "cells.species", abundances.alias("abundances")
    ).withColumn("n_present", F.size(F.array_remove("abundances", 0.0)))


def compute_species_summary(abundance: DataFrame, manifest: DataFrame) -> DataFrame:
    """Compute the mean and standard deviation of abundance per species and condition, including zeros."""
    return group_moments(
        with_sample_title(abundance, manifest), ["species"], "abundance"
    ).select(
        "species",
        "sample_title",
        "n_samples",
        F.col("mean").alias("mean_abundance"),
        standard_deviation().alias("sd_abundance"),
    )


def build_heatmap_cells(
    abundance: DataFrame,
    manifest: DataFrame,
    scale: tuple[float, float] = HEATMAP_RANGE,
) -> DataFrame:
    """Return a cell per species and sample, clipped to the colour scale, with samples numbered by condition and id."""
    samples = materialize(
        with_sample_title(abundance.select("sample_id").distinct(), manifest)
    )
    positions = with_row_number(
        samples,
        "sample_pos",
        [],
        [F.isnull("sample_title"), "sample_title", "sample_id"],
    )
    dense_cells = to_dense_cells(
        abundance.join(positions, "sample_id"),
        get_distinct_species(abundance),
        positions.columns,
        "species",
    )
    clipped = F.least(
        F.greatest(F.zeroifnull("abundance"), F.lit(scale[0])), F.lit(scale[1])
    )
    return dense_cells.select(
        "species", *positions.columns, clipped.alias("cell_value")
    )
