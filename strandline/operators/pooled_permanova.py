"""PERMANOVA for a cohort pooled from several studies (McArdle and Anderson 2001).

Studies differ in their methods and populations, and also in which conditions they sample, so study can confound the
effect of the condition. The test therefore measures the condition effect after adjusting for study, and permutes labels
only within a study.

Study is an absorbed factor, so the number of studies is not limited. The adjusted condition effect is encoded as
orthonormal contrasts: a sample's value in each is that of its label minus the study mean. Within-study permutations
change neither, so a tile sums its distances for all permutations in one matrix product per contrast.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.operators.distances import bray_curtis_tile, build_sample_tiles
from strandline.operators.joins import skew_safe_join, with_totals
from strandline.operators.permanova import DEFAULT_PERMUTATIONS, TIE_TOLERANCE
from strandline.operators.shuffles import to_label_matrix, with_permuted_labels
from strandline.operators.tiles import Tile, map_tiles
from strandline.operators.two_way import Measures, TwoWayTable, compute_system_rank
from strandline.runtime import materialize

# A residual sum of squares below this is rounding error, so the test is undefined.
MIN_RESIDUAL = 1e-9


def with_study(samples: DataFrame, manifest: DataFrame) -> DataFrame:
    """Add `sample_title` and `study`, dropping samples without a title. Runs with no study are grouped as one study."""
    study = F.coalesce(F.concat(F.lit("="), "study_accession"), F.lit("")).alias(
        "study"
    )
    runs = manifest.select(
        F.col("run_accession").alias("sample_id"), "sample_title", study
    ).dropna()
    return samples.join(runs, "sample_id")


def _build_contrasts(design: TwoWayTable) -> np.ndarray:
    """Build the contrast matrix, with one row per study-adjusted degree of freedom and one column per condition."""
    normal_matrix, _ = design.normal_equations()
    eigenvalues, eigenvectors = np.linalg.eigh(normal_matrix)
    nullity = len(normal_matrix) - compute_system_rank(normal_matrix)
    return (eigenvectors[:, nullity:] / np.sqrt(eigenvalues[nullity:])).T


def _tile_sums(tile: Tile, contrasts: np.ndarray) -> dict:
    """Compute the tile's contribution to the total, within-study and explained sums of squares per permutation."""

    def iter_centred_contrasts(items: pa.Table) -> Iterator[np.ndarray]:
        labels = to_label_matrix(items)
        centres = pc.list_flatten(items["centre"]).to_numpy().reshape(len(items), -1)
        return (
            contrast[labels] - centre for contrast, centre in zip(contrasts, centres.T)
        )

    sq_distances = bray_curtis_tile(tile) ** 2 / (2 if tile.on_diagonal else 1)
    ss_explained = np.zeros(len(tile.rows["labels"][0]))
    for row_values, column_values in zip(
        iter_centred_contrasts(tile.rows), iter_centred_contrasts(tile.columns)
    ):
        ss_explained -= np.einsum("ij,ij->i", row_values @ sq_distances, column_values)
    same_study = np.equal.outer(
        tile.rows["study"].to_numpy(), tile.columns["study"].to_numpy()
    )
    ss_within = (
        (sq_distances * same_study).sum(axis=1) / tile.rows["study_size"].to_numpy()
    ).sum()
    sums = {
        "squares": np.full_like(ss_explained, sq_distances.sum()),
        "within": np.full_like(ss_explained, ss_within),
    }
    return {"shuffle": np.arange(len(ss_explained)), "explained": ss_explained} | sums


def pooled_permanova(
    samples: DataFrame, permutations: int = DEFAULT_PERMUTATIONS, seed: int = 0
) -> DataFrame:
    """Test for a condition effect on the output of `with_study`. Returns one row, or none if there are no samples.

    `ss_study` is the variation explained by study, `ss_group` the additional variation explained by condition, and
    `ss_residual` the remainder. `pseudo_f` and `p_value` are null if no study has two conditions or the residual is zero.
    """
    samples = materialize(samples)
    cell_counts = materialize(
        samples.groupBy("study", "sample_title").agg(F.count("*").alias("n"))
    )
    design = TwoWayTable.of(cell_counts, "study", "sample_title")
    contrasts = samples.sparkSession.sparkContext.broadcast(_build_contrasts(design))

    def summarise_studies(studies: pa.Array, measures: Measures) -> Iterator[dict]:
        sizes = measures["n"].sum(axis=1)
        centres = pa.array(
            list(measures["n"] @ contrasts.value.T / sizes[:, None]),
            pa.list_(pa.float64()),
        )
        yield {"study": studies, "study_size": sizes, "centre": centres}

    labelled = skew_safe_join(
        samples,
        design.columns.toDF("sample_title", "label"),
        ["sample_title"],
        is_stored=True,
    )
    joined = skew_safe_join(
        labelled,
        design.map(
            summarise_studies, "study string, study_size double, centre array<double>"
        ),
        ["study"],
    )
    permuted = with_permuted_labels(
        materialize(joined.drop("sample_title")), ["study"], permutations, seed
    )
    schema = "shuffle int, explained double, squares double, within double"
    tile_sums = map_tiles(
        build_sample_tiles(permuted),
        lambda tile: [_tile_sums(tile, contrasts.value)],
        schema,
    )
    permutation_sums = materialize(
        tile_sums.groupBy("shuffle").agg(
            *[F.sum(name).alias(name) for name in tile_sums.columns[1:]]
        )
    )

    n_samples = samples.count()
    n_studies = design.rows.count()
    df_group = len(contrasts.value)
    counts = {
        "n_samples": n_samples,
        "n_studies": n_studies,
        "n_groups": design.n_columns,
    }
    degrees_of_freedom = {
        "df_group": df_group,
        "df_residual": n_samples - n_studies - df_group,
    }
    observed = permutation_sums.filter("shuffle = 0")
    ss_residual = F.col("within") - F.col("explained")
    threshold = observed.select(
        F.col("explained") - TIE_TOLERANCE * F.col("within")
    ).scalar()
    p_value = permutation_sums.agg(
        F.avg((F.col("explained") >= threshold).cast("double")).alias("reached")
    )
    is_testable = (ss_residual > MIN_RESIDUAL) & F.lit(all(degrees_of_freedom.values()))
    pseudo_f = F.try_divide(
        F.col("explained") * degrees_of_freedom["df_residual"], ss_residual * df_group
    )
    return with_totals(observed, p_value).select(
        *[F.lit(value).cast("long").alias(name) for name, value in counts.items()],
        (F.try_divide("squares", F.lit(n_samples)) - F.col("within")).alias("ss_study"),
        F.col("explained").alias("ss_group"),
        ss_residual.alias("ss_residual"),
        *[
            F.lit(value).cast("long").alias(name)
            for name, value in degrees_of_freedom.items()
        ],
        F.when(is_testable, pseudo_f).alias("pseudo_f"),
        F.when(is_testable, F.col("reached")).alias("p_value"),
    )
