"""Column expressions for tail probabilities, computed in the JVM using Spark's bundled Commons Math."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A sum of squared deviations below this fraction of the sum of squares is treated as floating-point noise.
VARIANCE_TOLERANCE = 1e-24


def _regularized_beta(x: Column, a: Column, b: Column) -> Column:
    method = F.lit("org.apache.commons.math3.special.Beta"), F.lit("regularizedBeta")
    return F.reflect(
        *method, x.cast("double"), a.cast("double"), b.cast("double")
    ).cast("double")


def f_upper_tail(f: Column, df1: Column, df2: Column) -> Column:
    """Return P(F >= f) with `df1` and `df2` degrees of freedom, or null if `f` is null."""
    denominator = df2 + df1 * f
    # Use the complement for small statistics, since df2 / denominator loses precision near 1.
    complement = 1 - _regularized_beta(df1 * f / denominator, df1 / 2, df2 / 2)
    return F.when(f < 1, complement).when(
        f >= 1, _regularized_beta(df2 / denominator, df2 / 2, df1 / 2)
    )


def t_two_sided(t: Column, df: Column) -> Column:
    """Return P(|T| >= |t|) under Student's t-distribution, or null if `t` is null."""
    return f_upper_tail(t * t, F.lit(1.0), df)


def normal_two_sided(z: Column) -> Column:
    """Return P(|Z| >= |z|) under the standard normal distribution, or null if `z` is null."""
    p_value = F.reflect(
        F.lit("org.apache.commons.math3.special.Erf"), F.lit("erfc"), F.abs(z) / 2**0.5
    )
    return F.when(z.isNotNull(), p_value.cast("double"))


def null_if_zero_variance(
    sum_squared_deviations: Column, sum_of_squares: Column
) -> Column:
    """Return the sum of squared deviations, or null if the variance is zero within tolerance."""
    return F.when(
        sum_squared_deviations > VARIANCE_TOLERANCE * sum_of_squares,
        sum_squared_deviations,
    )
