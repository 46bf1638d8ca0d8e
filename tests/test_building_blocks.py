"""Test ordering, skew-safe joins and shared folder configuration."""

import itertools
import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from strandline.operators import chunks
from strandline.operators.ordering import Ordering
from strandline.runtime import get_shared_folder
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(1)
    sort_keys = rng.sample(range(-(2**61), 2**61), 900)
    rows = [
        (rng.choice(["hot", "hot", "hot", None, f"cold{i % 40}"]), sort_key, i % 5)
        for i, sort_key in enumerate(sort_keys)
    ]
    return spark.createDataFrame(
        rows, "team string, place long, points long"
    ).repartition(3)


@pytest.mark.parametrize("rows_per_block", [25, 10_000])
def test_scan_matches_sequential_scan_per_group(skewed, rows_per_block):
    points = F.col("points")
    ordering = Ordering.of(skewed, ["team"], ["place"], rows_per_block)
    result_df = ordering.scan(
        skewed, {"so_far": points}, {"in_all": points}, {"next": F.nullifzero(points)}
    )
    expected = []
    for _, group in itertools.groupby(
        sorted(skewed.collect(), key=lambda r: (str(r.team), r.place)), lambda r: r.team
    ):
        rows = list(group)
        values = [row.points for row in rows] + [0]
        expected += [
            (*row, sum(values[: i + 1]), sum(values), values[i + 1] or None)
            for i, row in enumerate(rows)
        ]
    assert_same_rows(result_df, expected)


def test_query_planning_scales_to_tens_of_thousands_of_blocks(spark):
    df = spark.range(400_000).withColumn("team", F.col("id") % 4)
    ordering = Ordering.of(df, ["team"], ["id"], rows_per_block=16)
    assert ordering.n_boundaries > 20_000
    assert (
        ordering.scan(df, running={"number": F.lit(1)})
        .filter("number != id div 4 + 1")
        .count()
        == 0
    )


def test_hot_key_is_split_into_small_ordered_blocks(skewed):
    blocks_df = skewed.withColumn(
        "part", Ordering.of(skewed, ["team"], ["place"], 25).block()
    )
    cold_keys_df = (
        blocks_df.filter("team LIKE 'cold%'")
        .groupBy("team")
        .agg(F.count_distinct("part").alias("n_parts"))
    )
    assert cold_keys_df.filter("n_parts > 1").isEmpty()
    block_ids = [
        row.part for row in blocks_df.filter("team = 'hot'").orderBy("place").collect()
    ]
    assert block_ids == sorted(block_ids)
    assert max(map(block_ids.count, block_ids)) < 3 * 25


@pytest.fixture(scope="module")
def read_keys() -> dict[str, list[int]]:
    """Return `read_idx` values interleaved across samples, dense around zero and sparse elsewhere."""
    rng = random.Random(2)
    indices = [
        *range(-150, 150),
        *rng.sample(range(2**61, 2**62), 30),
        -(2**63),
        2**63 - 1,
    ]
    rng.shuffle(indices)
    return {
        "deep": sorted(indices[30:]),
        "": sorted(indices[1:29]),
        "single": indices[:1],
    }


def make_read_keys_df(spark, read_keys: dict[str, list[int]]):
    rows = [
        (sample, read_idx)
        for sample, indices in read_keys.items()
        for read_idx in reversed(indices)
    ]
    return spark.createDataFrame(rows, "sample_id string, read_idx long")


def expected_chunk_positions(
    read_keys: dict[str, list[int]], chunk_size: int
) -> list[tuple]:
    return [
        (sample, idx, *divmod(i, chunk_size))
        for sample, indices in read_keys.items()
        for i, idx in enumerate(indices)
    ]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
