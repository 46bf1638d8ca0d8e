"""Permutational analysis of variance (PERMANOVA) on Bray-Curtis distances (Anderson 2001).

Neither the distances nor the permuted labels need to be stored. A uniform permutation is equivalent to drawing each
block's label counts from a hypergeometric distribution and then permuting within blocks, so every tile can generate
the labels of its two blocks from the seed alone. It then sums its distances for all permutations in one matrix product
per group, and Spark aggregates one value per tile and permutation.

Titles are free text, so a cohort may have nearly as many groups as samples. In that case the groups, group pairs and
permuted labels are all kept in DataFrames, and a tile compares the labels of each pair of samples.
"""

import itertools
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strandline.operators import tiles
from strandline.operators.distances import bray_curtis_tile, assign_blocks
from strandline.operators.joins import skew_safe_join
from strandline.operators.ordering import with_row_number
from strandline.operators.shuffles import to_label_matrix, with_permuted_labels
from strandline.operators.tiles import (
    Tile,
    choose_block_count,
    map_tiles,
    replicate_to_tiles,
)
from strandline.runtime import materialize

METHOD = "PERMANOVA"
DEFAULT_PERMUTATIONS = 999
# With at most this many conditions, their per-block counts are collected to the driver and sent to every tile.
FEW_CONDITIONS_THRESHOLD = 32
# A permutation that only swaps whole groups ties with the observed labels, up to rounding from the summation order.
TIE_TOLERANCE = 1e-9
_SUMS = "shuffle int, within double, total double, n_samples long, n_groups long"


def _permute_block_labels(
    counts: np.ndarray, block: int, permutations: int, seed: int
) -> np.ndarray:
    """Return a block's group labels, one row per permutation. `counts` holds the sample count per block and group."""
    rng = np.random.default_rng([seed, 0])
    remaining = np.tile(counts.sum(axis=0), (permutations, 1))
    for size in counts[: block + 1].sum(axis=1):
        drawn = np.zeros_like(remaining)
        n_to_draw = np.full(permutations, size)
        for group in range(counts.shape[1]):
            drawn[:, group] = rng.hypergeometric(
                remaining[:, group], remaining[:, group + 1 :].sum(axis=1), n_to_draw
            )
            n_to_draw -= drawn[:, group]
        remaining -= drawn
    labels = np.repeat(
        np.tile(np.arange(counts.shape[1]), permutations), drawn.ravel()
    ).reshape(permutations, -1)
    return np.random.default_rng([seed, 1, block]).permuted(labels, axis=1)


def _tile_sums(
    sq_distances: np.ndarray, ss_within: np.ndarray, n_samples: int, n_groups: int
) -> dict:
    """Return a tile's partial total and within-group sums of squares. Permutation 0 is the observed labelling."""
    constants = {
        "total": sq_distances.sum() / n_samples,
        "n_samples": n_samples,
        "n_groups": n_groups,
    }
    repeated = {
        name: np.full(len(ss_within), value) for name, value in constants.items()
    }
    return {"shuffle": np.arange(len(ss_within)), "within": ss_within} | repeated


def _sums_by_group(
    tile: Tile, titles: Sequence[str], counts: np.ndarray, permutations: int, seed: int
) -> dict:
    def build_labels(items: pa.Table, block: int) -> np.ndarray:
        observed = pc.index_in(items["sample_title"], pa.array(titles)).to_numpy()
        return np.vstack(
            [observed, _permute_block_labels(counts, block, permutations, seed)]
        )

    row_labels = build_labels(tile.rows, tile.key["row_block"])
    col_labels = build_labels(tile.columns, tile.key["column_block"])
    sq_distances = bray_curtis_tile(tile) ** 2 / (2 if tile.on_diagonal else 1)
    ss_within = sum(
        np.einsum("ij,ij->i", (row_labels == group) @ sq_distances, col_labels == group)
        / size
        for group, size in enumerate(counts.sum(axis=0))
    )
    return _tile_sums(sq_distances, ss_within, counts.sum(), len(titles))


def _sums_by_pair(tile: Tile, n_groups: int) -> dict:
    """Compute a tile's sums by sample pair. `labels` pack the group id (high 32 bits) and group size (low 32 bits)."""
    row_labels = to_label_matrix(tile.rows)
    col_labels = to_label_matrix(tile.columns)
    sq_distances = bray_curtis_tile(tile) ** 2 / (2 if tile.on_diagonal else 1)
    col_groups = np.ascontiguousarray(col_labels >> 32, np.int32)
    ss_within = sum(
        (col_groups == (labels[:, None] >> 32).astype(np.int32))
        @ distances
        / (labels & 0xFFFFFFFF)
        for labels, distances in zip(row_labels.T, sq_distances)
    )
    return _tile_sums(
        sq_distances, ss_within, tile.rows["n_samples"][0].as_py(), n_groups
    )


def _permanova_few_conditions(
    samples: DataFrame, n_samples: int, pairwise: bool, permutations: int, seed: int
) -> DataFrame:
    n_blocks = choose_block_count(n_samples)
    blocks = assign_blocks(samples, n_blocks)
    sizes = Counter(
        {
            row[:2]: row[2]
            for row in blocks.groupBy("block", "sample_title").count().collect()
        }
    )
    conditions = sorted({title for _, title in sizes})
    tests = (
        list(map(list, itertools.combinations(conditions, 2)))
        if pairwise
        else [conditions]
    )

    def compute_sums(tile: Tile) -> Iterator[dict]:
        test_titles = tests[tile.key["test"]]
        counts = np.array(
            [
                [sizes[block, title] for title in test_titles]
                for block in range(n_blocks)
            ]
        )
        yield _sums_by_group(tile, test_titles, counts, permutations, seed)

    titles = F.lit(tests).cast("array<array<string>>")
    members = blocks.select("*", F.posexplode(titles).alias("test", "titles"))
    replicated = replicate_to_tiles(
        members.filter(F.array_contains("titles", F.col("sample_title"))).drop(
            "titles"
        ),
        n_blocks,
    )
    results = _aggregate_test_results(
        map_tiles(replicated, compute_sums, _SUMS, by=["test"], keep=["test"]), ["test"]
    )
    return results.withColumns(
        {
            f"title_{suffix}": F.get(F.get(titles, "test"), i)
            for i, suffix in enumerate("ab")
        }
    )


def _permanova_many_conditions(
    samples: DataFrame, n_samples: int, pairwise: bool, permutations: int, seed: int
) -> DataFrame:
    sizes = materialize(samples.groupBy("sample_title").agg(F.count("*").alias("size")))
    groups = materialize(with_row_number(sizes, "group", [], ["sample_title"]))
    n_groups = groups.count()
    test_keys = ["group_a", "group_b"]
    members = skew_safe_join(samples, groups, ["sample_title"], is_stored=True)
    if pairwise:
        partners = F.explode(
            F.array_remove(
                F.sequence(F.lit(1), F.lit(n_groups)).cast("array<long>"),
                F.col("group"),
            )
        )
        partner_sizes = groups.selectExpr("group AS partner", "size AS partner_size")
        members = skew_safe_join(
            members.withColumn("partner", partners),
            partner_sizes,
            ["partner"],
            is_stored=True,
        )
        key_values = [F.least("group", "partner"), F.greatest("group", "partner")]
        size = F.expr("size + partner_size")
    else:
        key_values = [F.lit(1), F.lit(n_groups)]
        size = F.lit(n_samples)
    test_columns = dict(zip(test_keys, key_values)) | {
        "n_samples": size,
        "label": F.shiftleft("group", 32) + F.col("size"),
    }
    members = materialize(
        members.withColumns(test_columns).select(
            "sample_id", "features", "values", *test_columns
        )
    )
    n_blocks = (
        F.ceil(F.col("n_samples") / tiles.ITEMS_PER_BLOCK).cast("int")
        if pairwise
        else choose_block_count(n_samples)
    )
    replicated = replicate_to_tiles(
        assign_blocks(
            with_permuted_labels(members, test_keys, permutations, seed), n_blocks
        ),
        n_blocks,
    )
    sums = map_tiles(
        replicated,
        lambda tile: [_sums_by_pair(tile, 2 if pairwise else n_groups)],
        _SUMS,
        test_keys,
        test_keys,
    )
    results = _aggregate_test_results(sums, test_keys)
    for suffix in "ab":
        titles = groups.selectExpr(
            f"group AS group_{suffix}", f"sample_title AS title_{suffix}"
        )
        results = results.join(titles, f"group_{suffix}")
    return results


def _aggregate_test_results(sums: DataFrame, test_keys: Sequence[str]) -> DataFrame:
    """Aggregate tile sums per test. The p-value counts permutations with a within-group sum at most the observed one."""
    permutation_sums = sums.groupBy(*test_keys, "n_samples", "n_groups", "shuffle").agg(
        F.sum("within").alias("within"), F.sum("total").alias("total")
    )
    observed = F.nullifzero(
        F.min_by("within", "shuffle").over(Window.partitionBy(*test_keys))
    )
    is_as_extreme = F.col("within") <= F.col("observed") * (1 + TIE_TOLERANCE)
    ms_between = F.try_divide(F.col("total") - F.col("observed"), F.col("n_groups") - 1)
    return (
        permutation_sums.withColumn("observed", observed)
        .groupBy(*test_keys, "n_samples", "n_groups", "observed")
        .agg(
            F.max("total").alias("total"),
            F.avg(is_as_extreme.cast("double")).alias("reached"),
        )
        .withColumn(
            "pseudo_f",
            ms_between * (F.col("n_samples") - F.col("n_groups")) / F.col("observed"),
        )
        .withColumn("p_value", F.when(F.isnotnull("pseudo_f"), F.col("reached")))
    )


def _run_tests(
    samples: DataFrame, pairwise: bool, permutations: int, seed: int
) -> DataFrame:
    """Return one row per test. For a pairwise test, `title_a` and `title_b` identify the two conditions."""
    samples = materialize(samples)
    n_samples, n_conditions = samples.agg(
        F.count("*"), F.count_distinct("sample_title")
    ).first()
    run = (
        _permanova_few_conditions
        if n_conditions <= FEW_CONDITIONS_THRESHOLD
        else _permanova_many_conditions
    )
    return run(samples, n_samples, pairwise, permutations, seed)


def permanova(
    samples: DataFrame, permutations: int = DEFAULT_PERMUTATIONS, seed: int = 0
) -> DataFrame:
    """Run a global PERMANOVA across all conditions (`sample_title` values) and return a single row.

    `pseudo_f` and `p_value` are null if there are fewer than two conditions or the within-group sum of squares is zero.
    """
    return _run_tests(samples, False, permutations, seed).agg(
        F.lit(METHOD).alias("method_name"),
        F.lit(permutations).alias("n_permutations"),
        *[F.zeroifnull(F.max(name)).alias(name) for name in ("n_samples", "n_groups")],
        *[F.max(name).alias(name) for name in ("pseudo_f", "p_value")],
    )


def pairwise_permanova(
    samples: DataFrame, permutations: int = DEFAULT_PERMUTATIONS, seed: int = 0
) -> DataFrame:
    """Run a PERMANOVA for each pair of conditions, using only the samples in that pair."""
    results = _run_tests(samples, True, permutations, seed)
    return results.select("title_a", "title_b", "n_samples", "pseudo_f", "p_value")
