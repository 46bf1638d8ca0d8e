"""Join, sampling and tiling utilities for DataFrames with skewed group sizes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strandline.runtime import Materializer, materialize

ROWS_PER_SALT = 200
MAX_SALTS = 50_000
MAX_SALTED_KEYS = 100_000
MAX_BROADCAST_IDS = 1_000_000


def join_groups(
    df: DataFrame, groups: DataFrame, key: str, row_id: str, how: str = "inner"
) -> DataFrame:
    """Add group-level columns to each row using a salted inner or left join.

    `groups` must be materialized, with one row per `key` and that key's row count in `n_rows`. Up to MAX_SALTED_KEYS
    of the largest groups are salted by `row_id` to spread their rows across tasks.
    """
    largest_groups = (
        groups.filter(F.col("n_rows") > ROWS_PER_SALT)
        .orderBy(F.desc("n_rows"), key)
        .limit(MAX_SALTED_KEYS)
    )
    salts_per_key = F.least(F.ceil(F.col("n_rows") / ROWS_PER_SALT), F.lit(MAX_SALTS))
    hot_keys = F.broadcast(largest_groups.select(key, salts_per_key.alias("_salts")))
    n_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        return input_df.join(hot_keys, key, "left").select(
            *input_df.columns, salt.alias("_salt")
        )

    replicated_groups = add_salt(
        groups.drop("n_rows"), F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return (
        add_salt(df, F.pmod(F.xxhash64(row_id), n_salts))
        .join(replicated_groups, [key, "_salt"], how)
        .drop("_salt")
    )


def filter_by_id(docs: DataFrame, filter_df: DataFrame, how: str) -> DataFrame:
    """Filter documents with a null-safe `semi` or `anti` join against `filter_df` on `doc_id`.

    Uses a broadcast join for up to MAX_BROADCAST_IDS IDs, and a shuffle hash join otherwise.
    """
    ids = materialize(filter_df.select(F.col("doc_id").alias("listed_id")))
    build_side = (
        F.broadcast(ids)
        if ids.count() <= MAX_BROADCAST_IDS
        else ids.hint("shuffle_hash")
    )
    return docs.join(build_side, docs["doc_id"].eqNullSafe(ids["listed_id"]), how)


def draw(seed: str, key: str = "doc_id") -> Column:
    """Hash `key` to a deterministic uniform value in [0, 1), so that retried tasks sample the same rows."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / float(1 << 53)


def sample_per_stratum(
    df: DataFrame, strata: Sequence[str], sample_size: Column | int, seed: str
) -> DataFrame:
    """Sample about `sample_size` rows per stratum, or all if fewer. Strata must be low-cardinality class labels."""
    sizes = df.groupBy(*strata).agg(F.count("*").alias("_size"))
    with_sizes = df.join(F.broadcast(sizes), list(strata))
    return with_sizes.filter(draw(seed) * F.col("_size") < sample_size).select(
        df.columns
    )


def deal_tiles(members: DataFrame, materializer: Materializer) -> DataFrame:
    """Assign members to bounded-size tiles so that each probe is paired once with every other member of its group.

    `members` has `group`, `id`, `probe` and `load` (the fraction of a block the member occupies). Non-probes need no
    comparison with each other, so a large group with few probes has linear cost. The result includes the tile key
    (`group`, `left`, `right`) and the member's `block`. If `left` equals `right`, the tile compares its probes with
    all its members; otherwise it compares block `left`, which contains only probes, with block `right`.
    """
    load = F.least("load", F.lit(1.0))
    sizes = members.groupBy("group").agg(
        F.count("*").alias("n_rows"),
        F.ceil(F.sum(F.when(F.col("probe"), load))).alias("_probe_blocks"),
        F.when(F.sum(load) > 1, F.ceil(F.sum(F.when(~F.col("probe"), load)))).alias(
            "_other_blocks"
        ),
    )
    with_sizes = join_groups(
        members, materializer(sizes.filter("_probe_blocks > 0")), "group", "id"
    )
    n_probe_blocks = F.col("_probe_blocks")
    n_other_blocks = F.coalesce("_other_blocks", F.lit(0))
    row_hash = F.xxhash64("id", "group")
    block_id = F.when(
        F.col("probe") | (n_other_blocks == 0), F.pmod(row_hash, n_probe_blocks)
    ).otherwise(n_probe_blocks + F.pmod(row_hash, n_other_blocks))
    n_tiles = F.when(
        block_id < n_probe_blocks, n_probe_blocks + n_other_blocks
    ).otherwise(n_probe_blocks)
    exploded = with_sizes.select(
        *members.columns,
        block_id.alias("block"),
        F.explode(F.sequence(F.lit(0), n_tiles - 1)),
    )
    return exploded.withColumns(
        {"left": F.least("block", "col"), "right": F.greatest("block", "col")}
    ).drop("col", "load")
