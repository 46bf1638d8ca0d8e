"""Principal coordinates analysis (PCoA) of Bray-Curtis distances (Gower 1966).

The axes are the leading eigenvectors of the double-centred matrix of -d^2/2. With Bray-Curtis that matrix also has
negative eigenvalues, so axes are ranked by signed value, which a singular value decomposition would lose.

A cohort that fits in one tile is decomposed in a single task. A larger one is solved by block iteration: the matrix
stays distributed in tiles and the search space in blocks of samples, each pass extends the space with the residuals
of the current leading axes, and only fixed-size inner products are collected to the driver.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandline.operators import tiles
from strandline.operators.distances import (
    bray_curtis_tile,
    double_centre,
    assign_blocks,
)
from strandline.operators.joins import with_totals
from strandline.operators.partials import fold_groups
from strandline.operators.tiled_matrix import (
    CentredMatrix,
    Step,
    centred_matrix,
    inner_products,
    iter_rows,
    unpack_block_vectors,
)
from strandline.operators.tiles import (
    Tile,
    choose_block_count,
    map_tiles,
    replicate_to_tiles,
)
from strandline.runtime import materialize, working_tables

MIN_EIGENVALUE = 1e-9
SEARCH_WIDTH = 48
TOLERANCE = 1e-7
MAX_PASSES = 200
_AXES_SCHEMA = (
    "sample_id string, axis int, eigenvalue double, trace double, loading double"
)


def _axis_rows(
    ids: pa.Array, values: np.ndarray, vectors: np.ndarray, trace: float
) -> Iterator[dict]:
    for axis, value in enumerate(values):
        constants = {"axis": axis + 1, "eigenvalue": value, "trace": trace}
        yield {"sample_id": ids, "loading": vectors[:, axis]} | {
            k: np.full(len(ids), v) for k, v in constants.items()
        }


def _solve_in_one_tile(samples: DataFrame, n_axes: int) -> DataFrame:
    def decompose(tile: Tile) -> Iterator[dict]:
        matrix = double_centre(bray_curtis_tile(tile) ** 2 / -2)
        values, vectors = np.linalg.eigh(matrix)
        return _axis_rows(
            tile.rows["id"].combine_chunks(),
            values[::-1][:n_axes],
            vectors[:, ::-1],
            matrix.trace(),
        )

    return map_tiles(
        replicate_to_tiles(assign_blocks(samples, 1), 1), decompose, _AXES_SCHEMA
    )


def _rayleigh_ritz_step(
    gram: np.ndarray, projected: np.ndarray, width: int
) -> tuple[np.ndarray, Step]:
    """Compute the Ritz values and vectors of a search space [V, BV], using the leading residuals as new directions."""
    scale = 1 / np.sqrt(np.where(gram.diagonal() > 0, gram.diagonal(), np.inf))
    gram_values, gram_vectors = np.linalg.eigh(gram * scale * scale[:, None])
    is_independent = gram_values > 1e-9 * gram_values[-1]
    orthonormal = (
        scale[:, None]
        * gram_vectors[:, is_independent]
        / np.sqrt(gram_values[is_independent])
    )
    values, vectors = np.linalg.eigh(
        orthonormal.T @ (projected + projected.T) @ orthonormal / 2
    )
    values = values[::-1][: 2 * width]
    axes = orthonormal @ vectors[:, ::-1][:, : 2 * width]
    basis = np.vstack([axes, 0 * axes])
    image = np.vstack([0 * axes, axes])
    return values, Step(basis, image, (image - basis * values)[:, :width])


def _iterate_until_converged(
    matrix: CentredMatrix, n_axes: int
) -> tuple[DataFrame, np.ndarray, Step]:
    width = max(SEARCH_WIDTH, 2 * n_axes)
    with working_tables(matrix.tiles.sparkSession) as store:
        subspace, step = store(matrix.random_space(width)), Step.first(width)
        for _ in range(MAX_PASSES):
            subspace, basis_size = (
                store(matrix.advance(subspace, step)),
                step.basis.shape[1],
            )
            gram, projected = inner_products(subspace, step)
            residual = np.sqrt(gram.diagonal()[basis_size : basis_size + n_axes].max())
            eigenvalues, step = _rayleigh_ritz_step(gram, projected, width)
            if basis_size and residual <= TOLERANCE * eigenvalues[0]:
                return materialize(subspace), eigenvalues, step
    raise RuntimeError(f"principal coordinates did not converge in {MAX_PASSES} passes")


def _solve_iteratively(samples: DataFrame, n_blocks: int, n_axes: int) -> DataFrame:
    with centred_matrix(samples, n_blocks) as matrix:
        (subspace, eigenvalues, step), trace = (
            _iterate_until_converged(matrix, n_axes),
            matrix.trace,
        )

    def compute_loadings(_: dict, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for row in iter_rows(batches):
            vectors = unpack_block_vectors(row["space"], len(step.basis)) @ step.basis
            yield from _axis_rows(
                pa.array(row["ids"]), eigenvalues[:n_axes], vectors, trace
            )

    return fold_groups(
        subspace.drop("products"), ["block"], compute_loadings, _AXES_SCHEMA, keep=[]
    )


def compute_principal_axes(samples: DataFrame, n_axes: int = 2) -> DataFrame:
    """Return one row per sample and `axis`, with its unit-eigenvector `loading`, the `eigenvalue` and the `trace`."""
    n_samples = samples.count()
    if n_samples <= tiles.ITEMS_PER_BLOCK:
        return materialize(_solve_in_one_tile(samples, n_axes))
    return materialize(
        _solve_iteratively(samples, choose_block_count(n_samples), n_axes)
    )


def coordinates(axes: DataFrame, n_axes: int = 2) -> DataFrame:
    """Return each sample's coordinates `pc1`, `pc2`, etc., with 0 on any axis without a positive eigenvalue.

    An eigenvector's sign is arbitrary, so each axis is oriented to make its largest-magnitude coordinate positive.
    """
    names = [f"pc{axis}" for axis in range(1, n_axes + 1)]
    scaled = F.when(
        F.col("eigenvalue") > 1e-13 * F.col("trace"),
        F.col("loading") * F.sqrt("eigenvalue"),
    )
    pivoted = axes.groupBy("sample_id").agg(
        *[
            F.zeroifnull(F.max(F.when(F.col("axis") == axis, scaled))).alias(name)
            for axis, name in enumerate(names, 1)
        ]
    )
    extremes = [
        F.min_by(name, F.struct(-F.round(F.abs(name), 12), "sample_id")).alias(
            f"far_{name}"
        )
        for name in names
    ]
    oriented = {
        name: F.when(F.col(f"far_{name}") < 0, 0 - F.col(name)).otherwise(F.col(name))
        for name in names
    }
    return (
        with_totals(pivoted, pivoted.agg(*extremes))
        .withColumns(oriented)
        .select(pivoted.columns)
    )


def explained_variance(axes: DataFrame) -> DataFrame:
    """Return each axis's eigenvalue and its `proportion` of the trace, which includes negative eigenvalues."""
    per_axis = axes.select("axis", "eigenvalue", "trace").distinct()
    proportion = F.when(F.col("trace") > 0, F.col("eigenvalue") / F.col("trace"))
    return per_axis.select("axis", "eigenvalue", proportion.alias("proportion"))
