"""Symmetric distance matrices, computed tile by tile.

A distance matrix has an entry for every pair, but the pairs need not be joined or shuffled. Items are hashed
into blocks of bounded size and each block is replicated to the tiles in its row and column, so the shuffle
carries N * blocks vectors instead of N * N pairs. A task processes one tile at a time and reduces it locally.
Block assignment depends only on the ids, so a common species or large condition cannot cause skew between tiles.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strandline.operators.partials import fold_groups

ITEMS_PER_BLOCK = 1024
MIN_BLOCKS = 4


class Tile(NamedTuple):
    """The items of a row block and a column block, each sorted by `id`. On the diagonal they are the same block."""

    key: dict
    rows: pa.Table
    columns: pa.Table

    @classmethod
    def of(cls, key: dict, items: pa.Table) -> "Tile":
        """Build the tile at the key's `row_block` and `column_block` from the items replicated to it."""
        items = items.sort_by("id")
        return cls(
            key,
            *(
                items.filter(pc.equal(items["block"], key[block_col]))
                for block_col in ("row_block", "column_block")
            )
        )

    @property
    def on_diagonal(self) -> bool:
        return self.key["row_block"] == self.key["column_block"]

    def dense(self) -> tuple[np.ndarray, np.ndarray]:
        """Convert both blocks' sparse vectors to dense matrices over the union of their features, one row per item."""
        items = pa.concat_tables([self.rows, self.columns])
        features, feature_idx = np.unique(
            pc.list_flatten(items["features"]).to_numpy(), return_inverse=True
        )
        matrix = np.zeros((len(items), len(features)))
        matrix[pc.list_parent_indices(items["features"]).to_numpy(), feature_idx] = (
            pc.list_flatten(items["values"]).to_numpy()
        )
        return matrix[: len(self.rows)], matrix[len(self.rows) :]

    def pairs(self, with_self: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and column indices of each unique unordered pair."""
        mask = np.ones((len(self.rows), len(self.columns)), bool)
        return np.nonzero(
            np.triu(mask, 0 if with_self else 1) if self.on_diagonal else mask
        )

    def entries(self, matrix: np.ndarray, with_self: bool = False) -> dict:
        """Convert the matrix to long-format columns `a`, `b` and `value`, with the lower id first. NaN becomes null."""
        row_idx, column_idx = self.pairs(with_self)
        ids = pa.concat_tables([self.rows, self.columns])["id"].combine_chunks()
        rank = pc.rank(ids).to_numpy()
        left_idx = row_idx
        right_idx = column_idx + len(self.rows)
        swap = rank[left_idx] > rank[right_idx]
        return {
            "a": ids.take(np.where(swap, right_idx, left_idx)),
            "b": ids.take(np.where(swap, left_idx, right_idx)),
            "value": pa.array(matrix[row_idx, column_idx], from_pandas=True),
        }

    def both_ways(
        self, matrix: np.ndarray
    ) -> Iterator[tuple[pa.Table, pa.Table, np.ndarray]]:
        """Yield (rows, columns, matrix) for the tile and, if it is off the diagonal, for its transpose."""
        yield self.rows, self.columns, matrix
        if not self.on_diagonal:
            yield self.columns, self.rows, matrix.T


def choose_block_count(n_items: int) -> int:
    """Choose a block count that bounds block size. Small inputs get smaller blocks so tiles still outnumber cores."""
    return max(
        MIN_BLOCKS,
        math.ceil(math.sqrt(n_items) / 5),
        math.ceil(n_items / ITEMS_PER_BLOCK),
    )


def hash_to_block(id_col: Column | str, n_blocks: Column | int) -> Column:
    """Assign an item to a block by hashing its id."""
    return F.pmod(F.xxhash64(id_col), F.lit(n_blocks)).cast("int")


def sparse_vector(feature: str, value: str) -> list[Column]:
    """Return aggregate expressions that collect positive entries into the parallel arrays `features` and `values`."""
    is_present = F.col(feature).isNotNull() & (F.col(value) > 0)
    entries = F.collect_list(
        F.when(
            is_present,
            F.struct(F.xxhash64(feature).alias("feature"), F.col(value).alias("value")),
        )
    )
    return [entries["feature"].alias("features"), entries["value"].alias("values")]


def replicate_to_tiles(blocks: DataFrame, n_blocks: Column | int) -> DataFrame:
    """Replicate each row to every tile of its `block`, adding `row_block` <= `column_block`."""
    replicated = blocks.withColumn(
        "_partner", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )
    tile_keys = {
        "row_block": F.least("block", "_partner"),
        "column_block": F.greatest("block", "_partner"),
    }
    return replicated.withColumns(tile_keys).drop("_partner")


def map_tiles(
    replicated: DataFrame,
    kernel: Callable[[Tile], Iterator[dict]],
    columns: str,
    by: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Apply the kernel to each tile from `replicate_to_tiles`. Rows that differ in `by` belong to different matrices."""

    def process_tile(key: dict, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        tile = Tile.of(key, pa.Table.from_batches(list(batches)))
        if len(tile.rows) and len(tile.columns):
            yield from kernel(tile)

    return fold_groups(
        replicated, [*by, "row_block", "column_block"], process_tile, columns, keep
    )
