"""Per-condition statistics over sparse sample tables, where an absent row means zero.

The zeros are never materialized. They are accounted for through the group sizes, so the cost scales with the number
of populated cells, and the result has one row per item and condition regardless of the sample count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strandline.functions.distributions import f_upper_tail, null_if_zero_variance
from strandline.operators.joins import to_dense_cells


def group_sizes(cells_df: DataFrame) -> DataFrame:
    """Count the distinct samples in each condition."""
    return cells_df.groupBy("sample_title").agg(
        F.count_distinct("sample_id").alias("n_samples")
    )


def group_moments(
    cells_df: DataFrame,
    item_keys: Sequence[str],
    value_col: str,
    sums: Sequence[str] = (),
) -> DataFrame:
    """Compute `n_samples`, `mean` and `deviations` (sum of squared deviations) for every item in every condition.

    `cells_df` has one row per `sample_id` and item, with `sample_title`. A row with a null item only registers its
    sample, and a row with a null title only registers its item. Columns named in `sums` are also summed.
    """
    grouped = cells_df.dropna(subset=list(item_keys)).groupBy(
        *item_keys, "sample_title"
    )
    sparse_stats_df = grouped.agg(
        F.count(value_col).alias("n_filled"),
        F.avg(value_col).alias("filled_mean"),
        F.var_pop(value_col).alias("filled_variance"),
        *[F.sum(name).alias(name) for name in sums],
    )
    n_filled = F.zeroifnull("n_filled")
    filled_mean = F.zeroifnull("filled_mean")
    filled_fraction = n_filled / F.col("n_samples")
    return to_dense_cells(
        sparse_stats_df, group_sizes(cells_df), item_keys, "sample_title"
    ).select(
        *item_keys,
        "sample_title",
        "n_samples",
        (filled_mean * filled_fraction).alias("mean"),
        (
            n_filled
            * (F.zeroifnull("filled_variance") + filled_mean**2 * (1 - filled_fraction))
        ).alias("deviations"),
        *[F.zeroifnull(name).alias(name) for name in sums],
    )


def standard_deviation() -> Column:
    """Return the sample standard deviation for a `group_moments` row, or null for a single sample."""
    return F.sqrt(F.try_divide("deviations", F.col("n_samples") - 1))


def sum_of_squares() -> Column:
    """Return the uncentred sum of squares for a `group_moments` row."""
    return F.col("deviations") + F.col("n_samples") * F.col("mean") ** 2


def with_anova(moments_df: DataFrame, item_keys: Sequence[str]) -> DataFrame:
    """Add each item's one-way ANOVA across conditions: `df1`, `df2`, `f_value` and `p_value`.

    `f_value` and `p_value` are null if there is only one condition or the within-condition variance is zero.
    """
    item_window = Window.partitionBy(*item_keys)
    n, mean = F.col("n_samples"), F.col("mean")
    stats_df = moments_df.withColumns(
        {
            "_overall": F.sum(n * mean).over(item_window) / F.sum(n).over(item_window),
            "df1": F.count("*").over(item_window) - 1,
            "df2": F.sum(n - 1).over(item_window),
        }
    )
    between_ss = F.sum(n * (mean - F.col("_overall")) ** 2).over(item_window)
    within_ss = null_if_zero_variance(
        F.sum("deviations").over(item_window), F.sum(sum_of_squares()).over(item_window)
    )
    anova_df = stats_df.withColumn(
        "f_value", F.try_divide(between_ss * F.col("df2"), within_ss * F.col("df1"))
    )
    return anova_df.withColumn(
        "p_value", f_upper_tail(F.col("f_value"), F.col("df1"), F.col("df2"))
    ).drop("_overall")


def anova(moments_df: DataFrame, item_keys: Sequence[str]) -> DataFrame:
    """Return the `with_anova` statistics as one row per item."""
    return (
        with_anova(moments_df, item_keys)
        .select(*item_keys, "df1", "df2", "f_value", "p_value")
        .distinct()
    )
