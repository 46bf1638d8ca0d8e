"""Products of the double-centred distance matrix with a few vectors, for cohorts too large for one task.

The matrix is stored as tiles, and the vectors of a subspace are partitioned into blocks of samples. Each pass multiplies
linear combinations of those vectors by the matrix. Only inner products, whose number does not grow with the cohort, are
collected to the driver.

Blocks are assigned round-robin to a few panels, and the tiles of each pair of panels are co-located in one partition,
called a patch. A block's vectors are sent once to each of its patches, which returns one partial sum, so a pass shuffles
one copy per panel instead of one per block.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.operators.distances import (
    compute_centred_tile,
    assign_blocks,
    with_centring_shift,
)
from strandline.operators.partials import fold_groups, fold_runs
from strandline.operators.tiles import Tile, replicate_to_tiles

# Bounds task memory: a task holds the vectors of two panels and one tile at a time.
BLOCKS_PER_PANEL = 8
_SPACE = "ids array<string>, space binary, products array<double>"
_TILE = ["row_block", "column_block"]
_ITEM = ["block", "id", "features", "values", "shift"]


class Step(NamedTuple):
    """Coefficients that combine a subspace's vectors. The next subspace is [basis, directions, image, B @ directions]."""

    basis: np.ndarray
    image: np.ndarray
    directions: np.ndarray

    @classmethod
    def first(cls, width: int) -> "Step":
        """Create the initial step, which multiplies all vectors of a new subspace by the matrix."""
        return cls(np.zeros((width, 0)), np.zeros((width, 0)), np.eye(width))


def unpack_block_vectors(cell: bytes, n_columns: int) -> np.ndarray:
    """Deserialize a block's vectors into a matrix with one row per sample."""
    return np.frombuffer(cell).reshape(-1, n_columns)


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Iterate over the rows of Arrow record batches as dicts."""
    return (row for batch in batches for row in batch.to_pylist())


def inner_products(space: DataFrame, step: Step) -> list[np.ndarray]:
    """Collect the inner products of the step's basis and directions with themselves and the rest of the resulting subspace."""
    n_vectors = step.basis.shape[1] + step.directions.shape[1]
    sums = (
        space.select(F.posexplode("products"))
        .groupBy("pos")
        .agg(F.sum("col").alias("value"))
    )
    return np.hsplit(
        sums.toArrow().sort_by("pos")["value"].to_numpy().reshape(n_vectors, -1),
        [n_vectors],
    )


def _partition_by_patch(
    df: DataFrame, one: str, other: str, n_panels: int
) -> DataFrame:
    """Derive `patch` from the block columns `one` and `other`, and repartition to one partition per patch."""
    panels = F.col(one) % n_panels, F.col(other) % n_panels
    low, high = F.least(*panels), F.greatest(*panels)
    with_patch = df.withColumn("patch", F.shiftright(high * (high + 1), 1) + low)
    return with_patch.repartitionById(math.comb(n_panels + 1, 2), "patch")


@dataclass(frozen=True)
class CentredMatrix:
    """The double-centred matrix B as `tiles` partitioned by `patch`. `blocks` maps each sample `id` to its `block`."""

    tiles: DataFrame
    blocks: DataFrame
    n_panels: int
    trace: float

    def random_space(self, width: int) -> DataFrame:
        """Generate `width` standard normal vectors, seeded deterministically by block id."""

        def generate_vectors(
            key: dict, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[dict]:
            ids = pa.Table.from_batches(list(batches)).sort_by("id")["id"].to_pylist()
            space = np.random.default_rng(key["block"]).standard_normal(
                (len(ids), width)
            )
            yield {"ids": [ids], "space": [space.tobytes()], "products": [[]]}

        return fold_groups(self.blocks, ["block"], generate_vectors, _SPACE)

    def advance(self, space: DataFrame, step: Step) -> DataFrame:
        """Multiply the step's directions by the matrix and return the next subspace and inner products per block.

        `space` should be materialized. Otherwise it is computed twice, and by a second Python worker in each task.
        """
        width, n_directions = step.directions.shape

        @F.arrow_udf("binary")
        def compute_directions(spaces: pa.Array) -> pa.Array:
            directions = [
                unpack_block_vectors(packed, width) @ step.directions
                for packed in spaces.to_pylist()
            ]
            return pa.array([block.tobytes() for block in directions], pa.binary())

        def multiply_patch(
            _: dict, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[dict]:
            sums = {}
            for tile in iter_rows(batches):
                row_vectors = unpack_block_vectors(tile["of_rows"], n_directions)
                column_vectors = unpack_block_vectors(tile["of_columns"], n_directions)
                entries = unpack_block_vectors(tile["entries"], len(column_vectors))
                # On the diagonal both blocks have the same dict key, so the tile is counted once.
                products = {
                    tile["column_block"]: entries.T @ row_vectors,
                    tile["row_block"]: entries @ column_vectors,
                }
                sums |= {
                    block: sums.get(block, 0) + product
                    for block, product in products.items()
                }
            return (
                {"block": [block], "product": [total.tobytes()]}
                for block, total in sums.items()
            )

        def extend_space(_: dict, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            product = 0
            for row in iter_rows(batches):
                if row["space"] is None:
                    product = product + unpack_block_vectors(
                        row["product"], n_directions
                    )
                else:
                    ids = row["ids"]
                    old_space = unpack_block_vectors(row["space"], width)
            basis = np.hstack([old_space @ step.basis, old_space @ step.directions])
            new_space = np.hstack([basis, old_space @ step.image, product])
            yield {
                "ids": [ids],
                "space": [new_space.tobytes()],
                "products": [(basis.T @ new_space).ravel()],
            }

        replicated = space.select(
            "block", compute_directions("space").alias("directions")
        )
        replicated = replicated.withColumn(
            "panel", F.explode(F.sequence(F.lit(0), F.lit(self.n_panels - 1)))
        )
        by_block = F.map_from_entries(
            F.collect_list(F.struct("block", "directions"))
        ).alias("by_block")
        operands = (
            _partition_by_patch(replicated, "block", "panel", self.n_panels)
            .groupBy("patch")
            .agg(by_block)
        )
        operand_cols = {
            name: F.col("by_block")[F.col(block_col)]
            for name, block_col in zip(("of_rows", "of_columns"), _TILE)
        }
        joined = (
            self.tiles.join(operands.hint("shuffle_hash"), "patch")
            .withColumns(operand_cols)
            .drop("by_block")
        )
        products = fold_runs(
            joined, ["patch"], multiply_patch, "block int, product binary", keep=[]
        )
        combined = space.select("block", "ids", "space").unionByName(
            products, allowMissingColumns=True
        )
        return fold_groups(combined, ["block"], extend_space, _SPACE)


@contextmanager
def centred_matrix(samples: DataFrame, n_blocks: int) -> Iterator[CentredMatrix]:
    """Build the samples' centred matrix and persist its tiles on the executors until the context exits."""

    @F.arrow_udf("binary")
    def compute_entries(*columns: pa.Array) -> bytes:
        items = pa.table(list(columns), names=[*_TILE, *_ITEM])
        tile = Tile.of(
            {block_col: items[block_col][0].as_py() for block_col in _TILE}, items
        )
        return (
            compute_centred_tile(tile).tobytes()
            if len(tile.rows) and len(tile.columns)
            else b""
        )

    blocks = assign_blocks(with_centring_shift(samples), n_blocks)
    trace = -2 * blocks.agg(F.sum("shift")).first()[0]
    n_cores = samples.sparkSession.sparkContext.defaultParallelism
    n_panels = min(
        n_blocks, math.ceil(max(math.sqrt(2 * n_cores), n_blocks / BLOCKS_PER_PANEL))
    )
    # Aggregation and caching both preserve partitioning, so the tiles are never shuffled or sorted once computed.
    # Lost partitions are recomputed from the samples.
    replicated = _partition_by_patch(
        replicate_to_tiles(blocks, n_blocks), *_TILE, n_panels
    )
    tiles = (
        replicated.groupBy("patch", *_TILE)
        .agg(compute_entries(*_TILE, *_ITEM).alias("entries"))
        .filter(F.length("entries") > 0)
    )
    tiles.persist(StorageLevel.DISK_ONLY)
    try:
        yield CentredMatrix(tiles, blocks.select("block", "id"), n_panels, trace)
    finally:
        tiles.unpersist()
