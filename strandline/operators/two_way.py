"""Least squares for an unbalanced design with two crossed factors.

The design matrix has two ones per row, and the block of its normal equations that belongs to one factor is diagonal.
That factor is absorbed: each of its levels is a DataFrame row and is eliminated locally on the executors. This leaves
a reduced system in the levels of the other factor, such as the conditions of a study. Only that system is collected
to the driver. It is solved directly, which, unlike an iterative solver, also gives exact standard errors.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.operators.joins import skew_safe_join
from strandline.operators.ordering import with_row_number
from strandline.operators.partials import sum_matrices
from strandline.runtime import materialize

CELLS_PER_BATCH = 1 << 21

Measures = dict[str, np.ndarray]


def _iter_dense_batches(
    batch: pa.RecordBatch, n_columns: int
) -> Iterator[tuple[pa.Array, Measures]]:
    """Yield bounded batches of levels, with each measure as a dense matrix in which empty cells are 0."""
    n_rows = CELLS_PER_BATCH // n_columns + 1
    for rows in (
        batch[offset : offset + n_rows] for offset in range(0, len(batch), n_rows)
    ):
        cells = pa.RecordBatch.from_struct_array(pc.list_flatten(rows["cells"]))
        indices = (
            pc.list_parent_indices(rows["cells"]).to_numpy(),
            cells["column"].to_numpy(),
        )
        measures = {
            name: np.zeros((len(rows), n_columns)) for name in cells.schema.names[1:]
        }
        for name, matrix in measures.items():
            matrix[indices] = cells[name].to_numpy()
        yield rows["level"], measures


@dataclass(frozen=True)
class TwoWayTable:
    """A two-way table: `rows` holds the `cells` of each absorbed `level`; `columns` indexes the other factor's sorted levels."""

    rows: DataFrame
    columns: DataFrame
    n_columns: int

    @classmethod
    def of(
        cls, cells: DataFrame, absorbed_factor: str, column_factor: str
    ) -> "TwoWayTable":
        """Build the table from materialized cells with both factors, an observation count `n`, and any other measures."""
        levels = materialize(cells.select(column_factor).distinct())
        columns = materialize(
            with_row_number(levels, "column", [], [column_factor]).withColumn(
                "column", F.col("column") - 1
            )
        )
        measures = F.struct(
            "column",
            *[
                name
                for name in cells.columns
                if name not in (absorbed_factor, column_factor)
            ]
        )
        by_level = skew_safe_join(
            cells, columns, [column_factor], is_stored=True
        ).groupBy(F.col(absorbed_factor).alias("level"))
        return cls(
            materialize(by_level.agg(F.collect_list(measures).alias("cells"))),
            columns,
            columns.count(),
        )

    def map(
        self, kernel: Callable[[pa.Array, Measures], Iterator[dict]], schema: str
    ) -> DataFrame:
        """Apply the kernel to batches of absorbed levels, passing each measure as a matrix with one row per level."""
        n_columns = self.n_columns

        def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            dense_batches = (
                dense_batch
                for batch in batches
                for dense_batch in _iter_dense_batches(batch, n_columns)
            )
            return (
                pa.record_batch(result)
                for dense_batch in dense_batches
                for result in kernel(*dense_batch)
            )

        return self.rows.mapInArrow(apply_kernel, schema)

    def normal_equations(
        self, mean_cols: Sequence[str] = ()
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the column factor's reduced normal matrix and one right-hand side per cell-mean measure in `mean_cols`."""
        n_columns = self.n_columns

        def compute_terms(_: pa.Array, measures: Measures) -> np.ndarray:
            n = measures["n"]
            weights = n / n.sum(axis=1, keepdims=True)
            deviations = [
                measures[name] - (weights * measures[name]).sum(axis=1, keepdims=True)
                for name in mean_cols
            ]
            return np.column_stack(
                [
                    n.T @ weights,
                    *[(n * deviation).sum(axis=0) for deviation in deviations],
                ]
            )

        def sum_batch_terms(batch: pa.RecordBatch) -> np.ndarray:
            return sum(
                compute_terms(*dense_batch)
                for dense_batch in _iter_dense_batches(batch, n_columns)
            )

        adjacency, rhs = np.hsplit(
            sum_matrices(
                self.rows, sum_batch_terms, (n_columns, n_columns + len(mean_cols))
            ),
            [n_columns],
        )
        np.fill_diagonal(adjacency, 0)
        return np.diag(adjacency.sum(axis=1)) - adjacency, rhs


def compute_system_rank(normal_matrix: np.ndarray) -> int:
    """Compute the exact rank. Each connected component of columns, linked by shared rows, leaves one constant undetermined."""
    unvisited = np.ones(len(normal_matrix), bool)
    n_components = 0
    while unvisited.any():
        frontier = np.flatnonzero(unvisited)[:1]
        n_components = n_components + 1
        while len(frontier):
            unvisited[frontier] = False
            frontier = np.flatnonzero(normal_matrix[frontier].any(axis=0) & unvisited)
    return len(normal_matrix) - n_components
