"""Exploratory profiling for any DataFrame: column statistics, value frequencies and duplicate record counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.functions.values import estimate_distinct
from strandline.operators.ordering import with_row_number
from strandline.runtime import materialize

MISSING_TEXT = "na"


def _count_column_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count `n` per `column_name` and `value_text`, using one scan and one shuffle for all columns."""
    string_df = df.select(*[F.col(name).cast("string") for name in columns])
    unpivoted_df = string_df.unpivot([], list(columns), "column_name", "value_text")
    return unpivoted_df.groupBy("column_name", "value_text").agg(
        F.count("*").alias("n")
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Count the rows, distinct values, `na` strings and nulls in each column. Null counts as one distinct value."""
    column_names_df = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(df.columns)).alias("column_name")
    )
    counts_df = _count_column_values(df, df.columns).unionByName(
        column_names_df, allowMissingColumns=True
    )
    n, value = F.col("n"), F.col("value_text")
    profile_df = counts_df.groupBy("column_name").agg(
        F.sum(n).alias("n_rows"),
        F.count(n).alias("n_unique"),
        F.sum(F.when(value == MISSING_TEXT, n)).alias("n_na"),
        F.sum(F.when(value.isNull(), n)).alias("n_null"),
    )
    return profile_df.fillna(0)


def estimate_cardinality(df: DataFrame) -> DataFrame:
    """Return each column's non-null count and approximate distinct count. Only sketches are shuffled."""
    summaries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("n_filled"),
            estimate_distinct(F.col(name)).alias("distinct_estimate"),
        )
        for name in df.columns
    ]
    return df.agg(F.array(*summaries).alias("columns")).select(F.inline("columns"))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each column's values and rank them by descending frequency, with nulls last."""
    sort_keys = [F.isnull("value_text"), -F.col("n"), "value_text"]
    ranked_df = with_row_number(
        materialize(_count_column_values(df, columns)),
        "value_pos",
        ["column_name"],
        sort_keys,
    )
    return ranked_df.select(
        "column_name", F.col("value_pos").cast("int"), "value_text", "n"
    )


def count_record_occurrences(df: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct record, excluding records that contain a null."""
    return df.dropna().groupBy(*df.columns).agg(F.count("*").alias("n"))
