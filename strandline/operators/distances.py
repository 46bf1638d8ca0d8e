"""Bray-Curtis dissimilarity between samples, Euclidean distance between species, and their summary statistics."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strandline.operators import tiles
from strandline.operators.joins import skew_safe_join, with_totals
from strandline.operators.tiles import (
    Tile,
    choose_block_count,
    hash_to_block,
    map_tiles,
    sparse_vector,
    replicate_to_tiles,
)
from strandline.runtime import materialize

_ENTRY_SCHEMA = "a string, b string, value double"
# Differences in summation order cause floating-point error of this size between identical samples.
_ROUNDOFF_TOLERANCE = 1e-14
# Neighbours whose distances are equal to this many decimal places are ordered by id.
_TIE_DECIMALS = 9


def build_community_vectors(
    abundance: DataFrame, keep_empty: bool = False
) -> DataFrame:
    """Build a sparse species vector per `sample_id`. Samples with no species are dropped unless `keep_empty` is set."""
    vectors = abundance.groupBy("sample_id").agg(*sparse_vector("species", "abundance"))
    return vectors if keep_empty else vectors.filter(F.size("values") > 0)


def assign_blocks(samples: DataFrame, n_blocks: Column | int) -> DataFrame:
    """Prepare community vectors for tiling: hash each to a `block` and rename `sample_id` to `id`."""
    return samples.withColumn(
        "block", hash_to_block("sample_id", n_blocks)
    ).withColumnRenamed("sample_id", "id")


def build_sample_tiles(samples: DataFrame) -> DataFrame:
    """Replicate community vectors to the tiles of their distance matrix, as input for `map_tiles`."""
    n_blocks = choose_block_count(samples.count())
    return replicate_to_tiles(assign_blocks(samples, n_blocks), n_blocks)


def bray_curtis_tile(tile: Tile) -> np.ndarray:
    """Compute 1 - 2 * sum(min(u, v)) / sum(u + v), taking minima only over species in u. Two empty samples give NaN."""
    rows, columns = tile.dense()
    by_species = np.ascontiguousarray(columns.T)
    shared_abundance = np.empty((len(rows), len(columns)))
    for sample, sums in zip(rows, shared_abundance):
        present_species = np.flatnonzero(sample)
        minima = by_species[present_species]
        np.minimum(minima, sample[present_species, None], out=minima).sum(
            axis=0, out=sums
        )
    with np.errstate(invalid="ignore"):
        distances = 1 - 2 * shared_abundance / (
            rows.sum(axis=1)[:, None] + columns.sum(axis=1)
        )
    distances[distances < _ROUNDOFF_TOLERANCE] = 0
    return distances


def _compute_pair_distances(replicated: DataFrame) -> DataFrame:
    pairs = map_tiles(
        replicated, lambda tile: [tile.entries(bray_curtis_tile(tile))], _ENTRY_SCHEMA
    )
    return pairs.toDF("sample_a", "sample_b", "distance")


def bray_curtis(samples: DataFrame) -> DataFrame:
    """Compute the Bray-Curtis dissimilarity for every pair of samples, with the lower id first."""
    return _compute_pair_distances(build_sample_tiles(samples))


def incremental_bray_curtis(samples: DataFrame) -> DataFrame:
    """Compute `bray_curtis` only for pairs in which at least one sample has `changed` set."""
    n_changed, n_total = samples.agg(F.count_if("changed"), F.count("*")).first()
    n_changed_blocks = choose_block_count(n_changed)
    n_unchanged_blocks = choose_block_count(n_total - n_changed)
    block = F.when(F.col("changed"), hash_to_block("id", n_changed_blocks)).otherwise(
        n_changed_blocks + hash_to_block("id", n_unchanged_blocks)
    )
    replicated = replicate_to_tiles(
        samples.withColumnRenamed("sample_id", "id").withColumn("block", block),
        n_changed_blocks + n_unchanged_blocks,
    )
    return _compute_pair_distances(
        replicated.filter(F.col("row_block") < n_changed_blocks)
    )


def double_centre(matrix: np.ndarray) -> np.ndarray:
    """Double-centre a full symmetric matrix: subtract the row and column means and add the grand mean."""
    return matrix + (
        matrix.mean() - matrix.mean(axis=0) - matrix.mean(axis=1, keepdims=True)
    )


def with_centring_shift(samples: DataFrame) -> DataFrame:
    """Add `shift`: the sample's row mean of -d^2/2 minus half the grand mean.

    Computing the tiles once for these means and again to apply them is cheaper than shuffling all pairs.
    """

    def compute_row_sums(tile: Tile) -> Iterator[dict]:
        for rows, _, matrix in tile.both_ways(bray_curtis_tile(tile) ** 2 / -2):
            yield {
                "sample_id": rows["id"].combine_chunks(),
                "total": matrix.sum(axis=1),
            }

    partial_sums = map_tiles(
        build_sample_tiles(samples), compute_row_sums, "sample_id string, total double"
    )
    sums = materialize(
        partial_sums.groupBy("sample_id").agg(F.sum("total").alias("total"))
    )
    sums = with_totals(
        sums, sums.agg(F.avg("total").alias("mean_total"), F.count("*").alias("n"))
    )
    shift = (F.col("total") - F.col("mean_total") / 2) / F.col("n")
    return materialize(
        samples.join(sums.select("sample_id", shift.alias("shift")), "sample_id")
    )


def compute_centred_tile(tile: Tile) -> np.ndarray:
    """Compute one tile of the double-centred -d^2/2 matrix. Requires the `shift` column from `with_centring_shift`."""
    return (
        bray_curtis_tile(tile) ** 2 / -2
        - tile.rows["shift"].to_numpy()[:, None]
        - tile.columns["shift"].to_numpy()
    )


def gower_centre(samples: DataFrame) -> DataFrame:
    """Return the upper triangle of the double-centred matrix, including the diagonal."""
    replicated = build_sample_tiles(with_centring_shift(samples))
    entries = map_tiles(
        replicated,
        lambda tile: [tile.entries(compute_centred_tile(tile), with_self=True)],
        _ENTRY_SCHEMA,
    )
    return entries.toDF("sample_a", "sample_b", "centered")


def summarize_group_distances(samples: DataFrame) -> DataFrame:
    """Compute the count, mean and standard deviation of the distances within and between conditions."""

    def compute_moments(tile: Tile) -> Iterator[dict]:
        encoded_titles = (
            pa.concat_tables([tile.rows, tile.columns])["sample_title"]
            .combine_chunks()
            .dictionary_encode()
        )
        titles = encoded_titles.dictionary
        title_ids = encoded_titles.indices.to_numpy()
        row_idx, col_idx = tile.pairs()
        distances = bray_curtis_tile(tile)[row_idx, col_idx]
        group_ids = (
            title_ids[row_idx] * len(titles) + title_ids[col_idx + len(tile.rows)]
        )
        n = np.bincount(group_ids)
        mean = np.bincount(group_ids, distances) / np.maximum(n, 1)
        nonempty_groups = np.flatnonzero(n)
        yield {
            "one": titles.take(nonempty_groups // len(titles)),
            "other": titles.take(nonempty_groups % len(titles)),
            "n": n[nonempty_groups],
            "mean": mean[nonempty_groups],
            "deviations": np.bincount(group_ids, (distances - mean[group_ids]) ** 2)[
                nonempty_groups
            ],
        }

    schema = "one string, other string, n long, mean double, deviations double"
    partial_moments = map_tiles(build_sample_tiles(samples), compute_moments, schema)
    keyed_moments = partial_moments.withColumns(
        {"title_a": F.least("one", "other"), "title_b": F.greatest("one", "other")}
    )
    n, mean = F.col("n"), F.col("mean")
    pair_window = Window.partitionBy("title_a", "title_b")
    pooled = keyed_moments.withColumn(
        "overall", F.sum(n * mean).over(pair_window) / F.sum(n).over(pair_window)
    )
    sum_of_squares = F.sum(F.col("deviations") + n * (mean - F.col("overall")) ** 2)
    return pooled.groupBy("title_a", "title_b").agg(
        F.sum(n).alias("n_pairs"),
        F.max("overall").alias("mean_distance"),
        F.sqrt(F.try_divide(sum_of_squares, F.sum(n) - 1)).alias("sd_distance"),
    )


def centroid_distances(samples: DataFrame) -> DataFrame:
    """Compute each sample's `distance` to the centroid of its condition, given by `sample_title` (Anderson 2006).

    The result is derived from the squared distances within the condition, without an ordination. Bray-Curtis is not
    Euclidean, so the squared distance to the centroid can be negative, in which case it is clamped to zero.
    """

    def sum_within_condition(tile: Tile) -> Iterator[dict]:
        same_title = np.equal.outer(
            tile.rows["sample_title"].to_numpy(),
            tile.columns["sample_title"].to_numpy(),
        )
        for rows, _, matrix in tile.both_ways(bray_curtis_tile(tile) ** 2 * same_title):
            ids = rows["id"].combine_chunks()
            titles = rows["sample_title"].combine_chunks()
            yield {
                "sample_id": ids,
                "sample_title": titles,
                "total": matrix.sum(axis=1),
            }

    partial_sums = map_tiles(
        build_sample_tiles(samples),
        sum_within_condition,
        "sample_id string, sample_title string, total double",
    )
    sums = materialize(
        partial_sums.groupBy("sample_id", "sample_title").agg(
            F.sum("total").alias("total")
        )
    )
    condition_stats = sums.groupBy("sample_title").agg(
        F.avg("total").alias("mean_total"), F.count("*").alias("n")
    )
    squared_distance = (F.col("total") - F.col("mean_total") / 2) / F.col("n")
    distance = F.sqrt(F.greatest(squared_distance, F.lit(0.0))).alias("distance")
    return skew_safe_join(sums, condition_stats, ["sample_title"]).select(
        "sample_id", "sample_title", distance
    )


def find_nearest_samples(samples: DataFrame, n: int = 5) -> DataFrame:
    """Find each sample's exact `n` nearest neighbours. Each tile emits only its local top `n` per sample."""

    def find_tile_neighbours(tile: Tile) -> Iterator[dict]:
        distances = bray_curtis_tile(tile)
        if tile.on_diagonal:
            np.fill_diagonal(distances, np.inf)
        for rows, columns, matrix in tile.both_ways(distances):
            remaining = np.ascontiguousarray(matrix).round(_TIE_DECIMALS)
            row_idx = np.arange(len(rows))
            for _ in range(min(n, len(columns) - tile.on_diagonal)):
                col_idx = remaining.argmin(axis=1)
                yield {
                    "sample_id": rows["id"].combine_chunks(),
                    "neighbour_id": columns["id"].take(col_idx).combine_chunks(),
                    "distance": matrix[row_idx, col_idx],
                    "rounded": remaining[row_idx, col_idx],
                }
                remaining[row_idx, col_idx] = np.inf

    schema = "sample_id string, neighbour_id string, distance double, rounded double"
    rank = F.row_number().over(
        Window.partitionBy("sample_id").orderBy("rounded", "neighbour_id")
    )
    ranked = map_tiles(
        build_sample_tiles(samples), find_tile_neighbours, schema
    ).withColumn("neighbour_no", rank)
    return ranked.filter(F.col("neighbour_no") <= n).select(
        "sample_id", "neighbour_no", "neighbour_id", "distance"
    )


def species_distances(abundance: DataFrame) -> DataFrame:
    """Compute the Euclidean distance across all samples for every pair of species, with the lower name first.

    Samples are also partitioned into slices so that vectors do not grow with the cohort. Spark then sums over slices.
    """

    def compute_squared_distances(tile: Tile) -> Iterator[dict]:
        rows, columns = tile.dense()
        diffs = (columns - species for species in rows)
        yield tile.entries(
            np.stack([np.einsum("ij,ij->i", diff, diff) for diff in diffs])
        )

    entries = abundance.dropna().withColumnRenamed("species", "id")
    n_species, n_samples = entries.agg(
        F.count_distinct("id"), F.approx_count_distinct("sample_id")
    ).first()
    n_blocks = choose_block_count(n_species)
    n_slices = max(1, math.ceil(n_samples / tiles.ITEMS_PER_BLOCK))
    all_slices = F.explode(F.sequence(F.lit(0), F.lit(n_slices - 1)))
    placeholders = entries.select("id").distinct().withColumn("slice", all_slices)
    sliced = entries.withColumn("slice", hash_to_block("sample_id", n_slices))
    padded = sliced.unionByName(placeholders, allowMissingColumns=True)
    vectors = padded.groupBy("id", "slice").agg(
        *sparse_vector("sample_id", "abundance")
    )
    replicated = replicate_to_tiles(
        vectors.withColumn("block", hash_to_block("id", n_blocks)), n_blocks
    )
    pairs = (
        map_tiles(replicated, compute_squared_distances, _ENTRY_SCHEMA, by=["slice"])
        .groupBy("a", "b")
        .agg(F.sqrt(F.sum("value")))
    )
    return pairs.toDF("species_a", "species_b", "distance")
