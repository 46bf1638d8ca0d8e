"""Joins that handle skewed keys and lookup tables too large to broadcast."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, NumericType, StringType, StructField

from strandline.runtime import materialize, get_shuffle_partitions

MAX_BROADCAST_BYTES = 64 << 20


def with_totals(df: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row."""
    return df.withColumn("_totals", totals_df.select(F.struct("*")).scalar()).select(
        *df.columns, "_totals.*"
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    """Estimate in-memory size as 8 bytes per field and per row, plus the byte length of non-numeric values."""

    def get_byte_length(field: StructField) -> Column:
        value = F.col(field.name)
        is_string_or_binary = isinstance(field.dataType, (StringType, BinaryType))
        return F.zeroifnull(
            F.octet_length(value if is_string_or_binary else F.to_json(F.struct(value)))
        )

    byte_lengths = [
        get_byte_length(field)
        for field in df.schema
        if not isinstance(field.dataType, NumericType)
    ]
    return (
        df.agg(
            F.sum(sum(byte_lengths, F.lit(8 * len(df.columns) + 8).cast("long")))
        ).first()[0]
        or 0
    )


def skew_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    is_stored: bool = False,
) -> DataFrame:
    """Inner- or left-join a potentially skewed DataFrame to a smaller lookup table.

    `lookup_df` is materialized, unless `is_stored` says it already is, and its size is estimated. A small table is
    broadcast to avoid shuffling `df`. Otherwise the join is salted to distribute hot keys across tasks. With no join
    keys, `lookup_df` must be a one-row aggregate; every row needs all of it, so the size check is skipped.
    """
    lookup_df = lookup_df if is_stored else materialize(lookup_df)
    if not join_keys:
        return with_totals(df, lookup_df)
    if _estimate_size_bytes(lookup_df) <= MAX_BROADCAST_BYTES:
        return df.join(F.broadcast(lookup_df), list(join_keys), how)
    return _salted_join(df, lookup_df, list(join_keys), how)


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: list[str], how: str
) -> DataFrame:
    """Join by salting keys that exceed the average partition size, replicating lookup rows for only those keys."""
    n_partitions = get_shuffle_partitions(df.sparkSession)
    key_counts_df = materialize(df.groupBy(*join_keys).count())
    key_counts_df = with_totals(
        key_counts_df, key_counts_df.agg(F.sum("count").alias("total"))
    )
    # There are always fewer hot keys than partitions, which bounds the broadcast size.
    hot_keys_df = key_counts_df.select(
        *join_keys,
        F.ceil(F.try_divide(n_partitions * F.col("count"), "total")).alias("_salts")
    ).filter("_salts > 1")

    def with_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        return side_df.join(F.broadcast(hot_keys_df), join_keys, "left").select(
            *side_df.columns, salt.alias("_salt")
        )

    # The salt must be deterministic across task retries, which floating-point sums and collected arrays may not be.
    deterministic_cols = [
        name for name, dtype in df.dtypes if dtype in ("string", "int", "bigint")
    ]
    n_salts = F.coalesce("_salts", F.lit(1))
    replicated_df = with_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), n_salts - 1))
    ).hint("merge")
    return (
        with_salt(df, F.pmod(F.xxhash64(*deterministic_cols), n_salts))
        .join(replicated_df, [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def to_dense_rows(
    cells_df: DataFrame,
    labels: DataFrame,
    row_keys: Sequence[str],
    label: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Convert sparse cells to one row per row key, with a `cells` array containing every label in sorted order.

    `labels` lists each label once, per `within` group if given; its other columns are passed through. Values
    are null where a row lacks the label, and a cell with a null label only registers its row key. Labels must
    come from a bounded vocabulary, such as the clades of a taxonomy or the conditions of a study, while the
    number of rows is unbounded. Only the sparse cells are shuffled.
    """

    def collect_entries(columns: Sequence[str]) -> Column:
        return F.collect_list(
            F.when(F.col(label).isNotNull(), F.struct(label, F.struct(*columns)))
        )

    value_cols = [name for name in cells_df.columns if name not in (*row_keys, label)]
    label_cols = [name for name in labels.columns if name not in within]
    sparse_rows_df = cells_df.groupBy(*row_keys).agg(
        collect_entries(value_cols).alias("_present")
    )
    vocabulary_df = labels.groupBy(*within).agg(
        F.sort_array(collect_entries(label_cols)).alias("_labels")
    )
    dense_map = F.map_zip_with(
        F.map_from_entries("_labels"),
        F.map_from_entries("_present"),
        lambda _, label_attrs, cell: F.struct(
            *[label_attrs[name].alias(name) for name in label_cols],
            *[cell[name].alias(name) for name in value_cols]
        ),
    )
    return skew_safe_join(sparse_rows_df, vocabulary_df, within).select(
        *row_keys, F.map_values(dense_map).alias("cells")
    )


def to_dense_cells(
    cells_df: DataFrame,
    labels: DataFrame,
    row_keys: Sequence[str],
    label: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return `to_dense_rows` in long format, with one row per row key and label."""
    # inline_outer stops Catalyst from building each array two more times just to check that it is non-empty.
    exploded_df = to_dense_rows(cells_df, labels, row_keys, label, within).select(
        *row_keys, F.inline_outer("cells")
    )
    return exploded_df.filter(F.col(label).isNotNull())
