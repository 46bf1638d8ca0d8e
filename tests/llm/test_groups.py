"""Tests for salted joins, stratified sampling and tiled pairwise comparisons."""

import itertools
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F
from strandline.llm.groups import deal_tiles, join_groups, sample_per_stratum
from strandline.runtime import working_tables
from tests.support import assert_same_rows, to_tuples


def test_salted_join_matches_unsalted_join(spark, tiny_limits):
    df = spark.createDataFrame(
        [(i, 0 if i % 3 else i % 20 or None) for i in range(120)], "id long, key long"
    )
    groups_df = (
        df.filter("key < 9")
        .groupBy("key")
        .agg(F.count("*").alias("n_rows"), F.max("id").alias("last"))
    )
    expected_df = df.join(groups_df.drop("n_rows"), "key", "left")
    assert_same_rows(join_groups(df, groups_df, "key", "id", "left"), expected_df)


def test_stratified_sample_keeps_all_rows_of_small_strata(spark):
    df = spark.range(5000).selectExpr("id AS doc_id", "id < 30 AS rare")
    sample_sizes = dict(
        to_tuples(sample_per_stratum(df, ["rare"], 400, "test").groupBy("rare").count())
    )
    assert sample_sizes[True] == 30 and 340 < sample_sizes[False] < 460


def test_bounded_tiles_cover_each_probe_member_pair_once(spark):
    members = (
        [(0, i, i < 25, 0.1) for i in range(150)]
        + [(1, i, i < 2, 0.1) for i in range(4)]
        + [(2, 0, False, 0.1)]
    )
    tiles = defaultdict(list)
    with working_tables(spark) as store:
        members_df = spark.createDataFrame(
            members, "group long, id long, probe boolean, load double"
        )
        for row in deal_tiles(members_df, store).collect():
            tiles[row.group, row.left, row.right].append(row)
    pair_counts = Counter(
        (group, *sorted((a.id, b.id)))
        for (group, left, right), rows in tiles.items()
        for a, b in itertools.combinations(rows, 2)
        if {a.block, b.block} == {left, right} and (a.probe or b.probe)
    )
    pairs = itertools.combinations(members, 2)
    assert pair_counts == Counter(
        (a[0], a[1], b[1]) for a, b in pairs if a[0] == b[0] and a[2]
    )
    assert max(map(len, tiles.values())) < 35
