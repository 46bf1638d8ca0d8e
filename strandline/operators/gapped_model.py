"""Linear model of abundance on condition plus species, for tables with missing measurements.

A value such as `NA` is treated as missing, while a species absent from a sample's table was not detected and counts
as zero. With missing values the two factors are no longer orthogonal, so the closed form in `linear_model` does not
apply. Neither the zeros nor a design matrix are materialized: the fit needs only the count, mean and scatter (sum of
squared deviations) of each species in each condition.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strandline.functions.distributions import t_two_sided, null_if_zero_variance
from strandline.functions.lineages import extract_species
from strandline.operators.abundance import has_valid_abundance
from strandline.operators.cohort import inner_join_titles
from strandline.operators.group_stats import group_sizes
from strandline.operators.joins import to_dense_cells
from strandline.operators.two_way import Measures, TwoWayTable, compute_system_rank
from strandline.runtime import materialize

MODELS = ("plain", "log")
COEFFICIENTS_SCHEMA = (
    "model_name string, term string, estimate double, std_err double, t_value double, p_value double, "
    "n_observations long"
)
_TERM_NAMES = {"sample_title": "sample_title[T.%s]", "species": "Species[T.%s]"}
_ROW_TERMS_SCHEMA = "model_name string, level string, estimate double, spread double, n long, residual_ss double, value_ss double"


class _Solution(NamedTuple):
    """Column `effects` per model, and their covariance matrix `spreads` in units of the residual variance."""

    effects: np.ndarray
    spreads: np.ndarray


def measured_abundance(cells_df: DataFrame, manifest_df: DataFrame) -> DataFrame:
    """Return `sample_id`, `sample_title`, `species` and `abundance`, which is null if the species has no valid value.

    Each clade's valid values are averaged and normalized by the sum over all of the sample's clades. Samples without
    a condition or a positive sum are dropped. Higher taxonomic ranks are aggregated into a row with a null species.
    """
    valid_mean = F.avg(
        F.when(has_valid_abundance(), F.col("relative_abundance"))
    ).alias("value")
    clades_df = (
        cells_df.groupBy("sample_id", "clade_name")
        .agg(valid_mean)
        .repartition("sample_id")
    )
    species = extract_species(F.col("clade_name")).alias("species")
    sums_df = clades_df.groupBy("sample_id", species).agg(F.sum("value").alias("value"))
    totals_df = sums_df.withColumn(
        "total", F.sum("value").over(Window.partitionBy("sample_id"))
    ).filter(F.col("total") > 0)
    normalized_df = totals_df.select(
        "sample_id", "species", (F.col("value") / F.col("total")).alias("abundance")
    )
    return materialize(inner_join_titles(normalized_df, manifest_df))


def observed_moments(abundance_df: DataFrame) -> DataFrame:
    """Return `n` observations, `n_unmeasured` samples and each model's mean and scatter per species and condition."""
    responses = dict(zip(MODELS, (F.col("abundance"), F.log1p("abundance"))))
    sparse_stats_df = (
        abundance_df.dropna(subset=["species"])
        .groupBy("species", "sample_title")
        .agg(
            F.count("abundance").alias("n_filled"),
            F.count_if(F.isnull("abundance")).alias("n_unmeasured"),
            *[
                F.avg(value).alias(f"{model}_mean")
                for model, value in responses.items()
            ],
            *[
                F.var_pop(value).alias(f"{model}_variance")
                for model, value in responses.items()
            ],
        )
    )
    n = F.col("n_samples") - F.col("n_unmeasured")
    n_filled = F.col("n_filled")
    filled_fraction = F.try_divide(n_filled, n)

    def adjust_for_implicit_zeros(model: str) -> list[Column]:
        mean = F.col(f"{model}_mean")
        variance = F.col(f"{model}_variance")
        scatter = n_filled * (variance + mean**2 * (1 - filled_fraction))
        return [
            (mean * filled_fraction).alias(f"{model}_mean"),
            scatter.alias(f"{model}_scatter"),
        ]

    dense_df = to_dense_cells(
        sparse_stats_df, group_sizes(abundance_df), ["species"], "sample_title"
    ).fillna(0)
    measures = [
        measure for model in MODELS for measure in adjust_for_implicit_zeros(model)
    ]
    return dense_df.select(
        "species", "sample_title", n.alias("n"), "n_unmeasured", *measures
    )


def _solve(table: TwoWayTable) -> _Solution | None:
    """Solve for column effects relative to the first column. Return None if missing values disconnect the design."""
    normal_matrix, rhs = table.normal_equations([f"{model}_mean" for model in MODELS])
    if compute_system_rank(normal_matrix) < table.n_columns - 1:
        return None
    effects = np.pad(np.linalg.solve(normal_matrix[1:, 1:], rhs[1:]), ((1, 0), (0, 0)))
    return _Solution(effects.T, np.pad(np.linalg.inv(normal_matrix[1:, 1:]), (1, 0)))


def _build_row_terms(
    table: TwoWayTable, solution: _Solution, term_format: str
) -> DataFrame:
    """Build one term per model and absorbed level, with its sums of squares. The first level is the intercept."""
    baseline, base_cells = table.rows.orderBy("level").first()
    base_n = np.zeros(table.n_columns)
    base_means = np.zeros((len(MODELS), table.n_columns))
    for cell in base_cells:
        base_n[cell.column], base_means[:, cell.column] = cell.n, [
            cell[f"{model}_mean"] for model in MODELS
        ]
    intercepts = (base_means - solution.effects) @ base_n / base_n.sum()
    solution_broadcast = table.rows.sparkSession.sparkContext.broadcast(tuple(solution))

    def compute_terms(levels: pa.Array, measures: Measures) -> Iterator[dict]:
        (effects, unscaled_covariance), n = solution_broadcast.value, measures["n"]
        level_counts = n.sum(axis=1)
        is_contrast = levels.to_numpy(zero_copy_only=False) != baseline
        weights = n / level_counts[:, None]
        weight_diffs = weights - np.outer(is_contrast, base_n / base_n.sum())
        unscaled_variance = (
            1 / level_counts
            + is_contrast / base_n.sum()
            + (weight_diffs @ unscaled_covariance * weight_diffs).sum(axis=1)
        )
        for model, effect, intercept in zip(MODELS, effects, intercepts):
            means = measures[f"{model}_mean"]
            scatter = measures[f"{model}_scatter"]
            row_effects = (weights * (means - effect)).sum(axis=1)
            yield {
                "model_name": pa.repeat(model, len(levels)),
                "level": levels,
                "estimate": row_effects - is_contrast * intercept,
                "spread": unscaled_variance,
                "n": level_counts.astype(np.int64),
                "residual_ss": (
                    scatter + n * (means - effect - row_effects[:, None]) ** 2
                ).sum(axis=1),
                "value_ss": (scatter + n * means**2).sum(axis=1),
            }

    term = F.when(F.col("level") == baseline, "Intercept").otherwise(
        F.format_string(term_format, "level")
    )
    return materialize(
        table.map(compute_terms, _ROW_TERMS_SCHEMA).withColumn("term", term)
    )


def _build_column_terms(
    table: TwoWayTable, solution: _Solution, term_format: str
) -> DataFrame:
    estimates = {
        "model_name": np.repeat(MODELS, table.n_columns),
        "column": np.tile(np.arange(table.n_columns), len(MODELS)),
        "estimate": solution.effects.ravel(),
        "spread": np.tile(solution.spreads.diagonal(), len(MODELS)),
    }
    levels_df = table.columns.toDF("level", "column").filter("column > 0")
    levels_df = levels_df.withColumn("term", F.format_string(term_format, "level"))
    return levels_df.join(
        levels_df.sparkSession.createDataFrame(pa.table(estimates)), "column"
    )


def fit_coefficients(moments_df: DataFrame) -> DataFrame:
    """Fit both models from `observed_moments`, with the same terms and tests as `linear_model.coefficients`.

    The result follows COEFFICIENTS_SCHEMA and is empty unless every coefficient is identifiable. Levels with no
    observations have no term.
    """
    cells_df = materialize(moments_df.filter("n > 0").drop("n_unmeasured"))
    cardinalities = cells_df.agg(
        *[F.count_distinct(factor).alias(factor) for factor in _TERM_NAMES]
    ).first()
    column_factor, absorbed_factor = sorted(_TERM_NAMES, key=cardinalities.__getitem__)
    table = TwoWayTable.of(cells_df, absorbed_factor, column_factor)
    if not table.n_columns or not (solution := _solve(table)):
        return cells_df.sparkSession.createDataFrame([], COEFFICIENTS_SCHEMA)
    row_terms_df = _build_row_terms(table, solution, _TERM_NAMES[absorbed_factor])
    column_terms_df = _build_column_terms(
        table, solution, _TERM_NAMES[column_factor]
    ).select("model_name", "term", "estimate", "spread")
    fit_stats_df = row_terms_df.groupBy("model_name").agg(
        F.sum("n").alias("n_observations"),
        null_if_zero_variance(F.sum("residual_ss"), F.sum("value_ss")).alias(
            "residual_ss"
        ),
    )
    terms_df = row_terms_df.select(column_terms_df.columns).union(column_terms_df)
    residual_dof = F.col("n_observations") - sum(cardinalities) + 1
    return (
        terms_df.join(F.broadcast(fit_stats_df), "model_name")
        .withColumn(
            "std_err",
            F.sqrt(F.col("spread") * F.try_divide("residual_ss", residual_dof)),
        )
        .withColumn("t_value", F.col("estimate") / F.col("std_err"))
        .withColumn("p_value", t_two_sided(F.col("t_value"), residual_dof))
        .select(
            "model_name",
            "term",
            "estimate",
            "std_err",
            "t_value",
            "p_value",
            "n_observations",
        )
    )
