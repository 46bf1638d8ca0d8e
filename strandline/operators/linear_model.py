"""Ordinary least squares regression of abundance on condition plus species, without interaction.

Every sample has a value for every species, so the two factors are orthogonal even when conditions differ in
size. The fit is computed from the moments of each species in each condition: it needs no design matrix, supports
any number of species, and takes one pass over the populated cells. Each factor's baseline is its first level.

A species term compares that species with the baseline species. It does not test for a change between
conditions; use `group_stats.with_anova` for that.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strandline.functions.distributions import t_two_sided, null_if_zero_variance
from strandline.operators.cohort import inner_join_titles, with_sample_title
from strandline.operators.group_stats import (
    group_moments,
    standard_deviation,
    sum_of_squares,
)
from strandline.operators.joins import to_dense_rows
from strandline.operators.ordering import Ordering
from strandline.runtime import materialize

PLAIN, LOGGED = RESPONSES = ("abundance", "log_abundance")
SIGNIFICANCE_LEVEL = 0.05


def _unpivot_responses(cells_df: DataFrame, responses: Sequence[str]) -> DataFrame:
    responses_df = cells_df.withColumn(LOGGED, F.log1p(PLAIN))
    return responses_df.unpivot(
        ["sample_id", "sample_title", "species"], list(responses), "response", "value"
    )


def fit(
    abundance_df: DataFrame,
    manifest_df: DataFrame,
    responses: Sequence[str] = RESPONSES,
) -> DataFrame:
    """Fit the models and return one row per `response`, species and condition, with its moments and model totals."""
    moments_df = group_moments(
        _unpivot_responses(with_sample_title(abundance_df, manifest_df), responses),
        ["response", "species"],
        "value",
    )
    species_window = Window.partitionBy("response", "species")
    condition_window = Window.partitionBy("response", "sample_title")
    n, mean = F.col("n_samples"), F.col("mean")
    fitted = F.col("title_mean") + F.col("species_mean") - F.col("grand_mean")
    sums_of_squares = {
        "residual_ss": F.col("deviations") + n * (mean - fitted) ** 2,
        "model_ss": n * (fitted - F.col("grand_mean")) ** 2,
        "value_ss": sum_of_squares(),
    }
    return (
        moments_df.withColumns(
            {
                "species_mean": F.sum(n * mean).over(species_window)
                / F.sum(n).over(species_window),
                "n_all_samples": F.sum(n).over(species_window),
                "n_titles": F.count("*").over(species_window),
            }
        )
        .withColumns(
            {
                "title_mean": F.avg(mean).over(condition_window),
                "grand_mean": F.avg("species_mean").over(condition_window),
                "n_species": F.count("*").over(condition_window),
                "base_species": F.min(F.struct("species", "species_mean")).over(
                    condition_window
                ),
            }
        )
        .withColumns(
            {
                name: F.sum(expr).over(condition_window)
                for name, expr in sums_of_squares.items()
            }
        )
        .withColumns(
            {name: F.sum(name).over(species_window) for name in sums_of_squares}
        )
        .withColumns(
            {
                "base_title": F.min(
                    F.struct("sample_title", "title_mean", "n_samples")
                ).over(species_window),
                "fitted": fitted,
                "residual_ss": null_if_zero_variance(
                    F.col("residual_ss"), F.col("value_ss")
                ),
                "n": F.col("n_all_samples") * F.col("n_species"),
                "df_model": F.col("n_titles") + F.col("n_species") - 2,
            }
        )
        .withColumn("df_resid", F.col("n") - F.col("df_model") - 1)
    )


def _baseline_flags() -> tuple[Column, Column]:
    """Return predicates matching a fitted model's baseline-condition rows and baseline-species rows."""
    return F.col("sample_title") == F.col("base_title.sample_title"), F.col(
        "species"
    ) == F.col("base_species.species")


def coefficients(model: DataFrame) -> DataFrame:
    """Return each term's estimate and two-sided t-test. `species` is the level for species terms, otherwise null."""

    def build_term(
        predicate: Column,
        name: Column,
        estimate: Column,
        unscaled_variance: Column,
        species: Column | None = None,
    ) -> Column:
        fields = {
            "term": name,
            "species": F.lit(species).cast("string"),
            "estimate": estimate,
            "spread": unscaled_variance,
        }
        return F.when(
            predicate,
            F.struct(*[value.alias(field) for field, value in fields.items()]),
        )

    base_title = F.col("base_title")
    base_species = F.col("base_species")
    is_base_title, is_base_species = _baseline_flags()
    n_samples = F.col("n_all_samples")
    n_species = F.col("n_species")
    n_base = base_title["n_samples"]
    term_struct = F.coalesce(
        build_term(
            is_base_title & is_base_species,
            F.lit("Intercept"),
            F.col("fitted"),
            1 / (n_species * n_base) + 1 / n_samples - 1 / F.col("n"),
        ),
        build_term(
            is_base_species,
            F.format_string("sample_title[T.%s]", "sample_title"),
            F.col("title_mean") - base_title["title_mean"],
            (1 / F.col("n_samples") + 1 / n_base) / n_species,
        ),
        build_term(
            is_base_title,
            F.format_string("Species[T.%s]", "species"),
            F.col("species_mean") - base_species["species_mean"],
            2 / n_samples,
            F.col("species"),
        ),
    )
    terms_df = model.filter(is_base_title | is_base_species).select(
        "response", "residual_ss", "df_resid", term_struct.alias("of")
    )
    return (
        terms_df.select("*", "of.*")
        .withColumn(
            "std_err", F.sqrt(F.col("spread") * F.try_divide("residual_ss", "df_resid"))
        )
        .withColumn("t_value", F.col("estimate") / F.col("std_err"))
        .withColumn("p_value", t_two_sided(F.col("t_value"), F.col("df_resid")))
        .select(
            "response", "term", "species", "estimate", "std_err", "t_value", "p_value"
        )
    )


def significant_species(
    terms_df: DataFrame, model: DataFrame, alpha: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Return the log model's species terms with an unadjusted p-value <= `alpha`, and their abundance per condition."""
    significant_df = terms_df.filter(
        (F.col("response") == LOGGED) & (F.col("p_value") <= alpha)
    )
    return significant_df.join(
        model.filter(F.col("response") == PLAIN), "species"
    ).select(
        "species",
        "sample_title",
        "estimate",
        "std_err",
        "t_value",
        "p_value",
        F.col("mean").alias("mean_abundance"),
        standard_deviation().alias("sd_abundance"),
    )


def fit_summary(model: DataFrame) -> DataFrame:
    """Return R-squared, the F statistic against the intercept-only model, log-likelihood, AIC and BIC per response."""
    n, model_dof, residual_dof, residual_ss = map(
        F.col, ("n", "df_model", "df_resid", "residual_ss")
    )
    r_squared = F.col("model_ss") / (F.col("model_ss") + residual_ss)
    log_likelihood = -n / 2 * (F.log(2 * math.pi * residual_ss / n) + 1)
    is_base_title, is_base_species = _baseline_flags()
    return model.filter(is_base_title & is_base_species).select(
        "response",
        n,
        model_dof,
        residual_dof,
        r_squared.alias("r_squared"),
        (1 - (1 - r_squared) * F.try_divide(n - 1, residual_dof)).alias(
            "adj_r_squared"
        ),
        F.try_divide(F.col("model_ss") * residual_dof, residual_ss * model_dof).alias(
            "f_value"
        ),
        log_likelihood.alias("log_likelihood"),
        (2 * (model_dof + 1) - 2 * log_likelihood).alias("aic"),
        ((model_dof + 1) * F.log(n) - 2 * log_likelihood).alias("bic"),
    )


def residual_diagnostics(abundance_df: DataFrame, manifest_df: DataFrame) -> DataFrame:
    """Compute skewness, kurtosis, Jarque-Bera and Durbin-Watson for the residuals, ordered by sample and species.

    Each sample's residuals exist only as an array within a task. The first and last are retained to compute
    differences across adjacent samples.
    """
    model = fit(abundance_df, manifest_df).select(
        "response", "sample_title", "species", "fitted"
    )
    cells_df = _unpivot_responses(
        inner_join_titles(abundance_df, manifest_df), RESPONSES
    )
    condition_keys = ["response", "sample_title"]
    dense_df = to_dense_rows(
        cells_df,
        model,
        [*condition_keys, "sample_id"],
        "species",
        within=condition_keys,
    )
    residuals = F.transform(
        "cells", lambda cell: F.zeroifnull(cell["value"]) - cell["fitted"]
    )
    residuals_df = dense_df.select(
        "response",
        "sample_id",
        residuals.alias("errors"),
        F.col("cells.fitted").alias("fitted"),
    )

    def sum_powers(values: Column | str, power: int) -> Column:
        return F.aggregate(
            values, F.lit(0.0), lambda acc, x: acc + math.prod([x] * power)
        )

    residual_diffs = F.transform(
        "errors",
        lambda residual, index: F.zeroifnull(residual - F.get("errors", index - 1)),
    )
    sample_stats_df = materialize(
        residuals_df.select(
            "response",
            "sample_id",
            F.size("errors").alias("n"),
            *[
                sum_powers("errors", power).alias(f"power_{power}")
                for power in (2, 3, 4)
            ],
            sum_powers("fitted", 2).alias("fitted_ss"),
            sum_powers(residual_diffs, 2).alias("step_ss"),
            F.element_at("errors", 1).alias("first"),
            F.element_at("errors", -1).alias("last"),
        )
    )
    with_next_df = Ordering.of(sample_stats_df, ["response"], ["sample_id"]).scan(
        sample_stats_df, following={"next": F.col("first")}
    )
    n = F.sum("n")
    residual_ss = null_if_zero_variance(F.sum("power_2"), F.sum("fitted_ss"))
    skew = F.sum("power_3") / n / (residual_ss / n) ** 1.5
    kurtosis = F.sum("power_4") / n / (residual_ss / n) ** 2
    diff_ss = F.sum(F.col("step_ss") + F.zeroifnull(F.col("next") - F.col("last")) ** 2)
    return with_next_df.groupBy("response").agg(
        skew.alias("resid_skew"),
        kurtosis.alias("resid_kurtosis"),
        (n / 6 * (skew**2 + (kurtosis - 3) ** 2 / 4)).alias("jarque_bera"),
        (diff_ss / residual_ss).alias("durbin_watson"),
    )
