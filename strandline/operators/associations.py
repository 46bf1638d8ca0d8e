"""Species-disease associations: abundance trends across disease stages and correlations with ordination axes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strandline.functions.distributions import t_two_sided, null_if_zero_variance
from strandline.operators.cohort import stage_number, with_sample_title
from strandline.operators.group_stats import group_moments, sum_of_squares
from strandline.operators.joins import with_totals
from strandline.operators.ordering import with_row_number
from strandline.runtime import materialize

FALSE_DISCOVERY_RATE = 0.05


def with_fdr_significance(
    tests: DataFrame, key: str, rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Add `is_discovery`, controlling the false discovery rate at `rate`.

    If the i-th smallest of m `p_value` values is at most `rate` * i / m, it and all smaller values are significant
    (Benjamini and Hochberg 1995). Rows with a null p-value do not count as tests.
    """
    tests = materialize(tests)
    p_value = F.col("p_value")
    ranked = with_row_number(
        tests.filter(p_value.isNotNull()), "rank", [], [p_value, key]
    )
    with_test_count = with_totals(ranked, tests.agg(F.count(p_value).alias("n_tests")))
    cutoff = with_test_count.filter(
        p_value <= rate * F.col("rank") / F.col("n_tests")
    ).agg(F.max(p_value))
    return tests.withColumn(
        "is_discovery", F.coalesce(p_value <= cutoff.scalar(), F.lit(False))
    )


def fit_stage_trends(
    abundance: DataFrame, manifest: DataFrame, rate: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Fit and t-test each species' least-squares `slope` of abundance against disease stage, including zeros.

    Samples without a known stage are excluded. The slope is null if there is only one stage, and the test statistics
    are null if the residual variance is zero.
    """
    n = F.col("n_samples")
    species_window = Window.partitionBy("species")

    def weighted_mean(value: Column) -> Column:
        return F.sum(n * value).over(species_window) / F.sum(n).over(species_window)

    moments = group_moments(
        with_sample_title(abundance, manifest), ["species"], "abundance"
    )
    stage = stage_number(F.col("sample_title"))
    mean = F.col("mean")
    x = F.col("x")
    y = F.col("y")
    centred = moments.filter(stage.isNotNull()).withColumns(
        {"x": stage - weighted_mean(stage), "y": mean - weighted_mean(mean)}
    )
    with_slope = centred.withColumn(
        "slope", F.try_divide(weighted_mean(x * y), weighted_mean(x * x))
    )

    residual_ss = null_if_zero_variance(
        F.sum(F.col("deviations") + n * (y - F.col("slope") * x) ** 2),
        F.sum(sum_of_squares()),
    )
    std_err = F.sqrt(F.try_divide(residual_ss, (F.sum(n) - 2) * F.sum(n * x * x)))
    fits = with_slope.groupBy("species").agg(
        F.sum(n).alias("n_samples"),
        F.max("slope").alias("slope"),
        std_err.alias("std_err"),
    )
    t_value = F.col("slope") / F.col("std_err")
    test_results = fits.withColumns(
        {"t_value": t_value, "p_value": t_two_sided(t_value, n - 2)}
    )
    return with_fdr_significance(test_results, "species", rate)


def compute_axis_correlations(
    abundance: DataFrame, coordinates: DataFrame
) -> DataFrame:
    """Compute each species' Pearson correlation with every ordination axis, over the samples in `coordinates`.

    The axes are centred and orthogonal, so only non-zero abundances contribute to a covariance, and the squared
    correlations sum to `r_squared`, the fraction of the species' variance explained by the ordination. A correlation
    is null if the species or the axis has zero variance.
    """
    axes = [name for name in coordinates.columns if name != "sample_id"]
    coordinates = materialize(coordinates)
    products = abundance.join(coordinates, "sample_id").withColumns(
        {pc: F.col(pc) * F.col("abundance") for pc in axes}
    )
    moments = group_moments(
        products.withColumn("sample_title", F.lit("all")),
        ["species"],
        "abundance",
        sums=axes,
    )
    with_axis_ss = with_totals(
        moments,
        coordinates.agg(*[F.sum(F.col(pc) ** 2).alias(f"{pc}_squares") for pc in axes]),
    )

    deviations = null_if_zero_variance(F.col("deviations"), sum_of_squares())
    correlations = {
        pc: F.try_divide(pc, F.sqrt(deviations * F.col(f"{pc}_squares"))) for pc in axes
    }
    r_squared = F.when(
        deviations.isNotNull(), sum(F.zeroifnull(r**2) for r in correlations.values())
    )
    correlation_cols = [r.alias(f"{pc}_correlation") for pc, r in correlations.items()]
    return with_axis_ss.select(
        "species", *correlation_cols, r_squared.alias("r_squared")
    )
