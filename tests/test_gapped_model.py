"""Test the linear model with missing values against a least-squares fit of the full design matrix."""

import math

import numpy as np
import pyarrow as pa
import pytest

from strandline.jobs.community import fit_gapped_matrices
from strandline.operators import gapped_model
from strandline.operators.two_way import compute_system_rank
from tests import brute_force
from tests.support import (
    assert_same_rows,
    read_latest_table,
    lineage,
    to_tuples,
    write_table,
)

NA = math.nan


def fit_model(spark, matrix, titles):
    """Fit the model to a matrix with one row per sample, treating NaN as missing."""
    cells = [
        {
            "sample_id": f"S{i}",
            "sample_title": titles[i],
            "species": f"s{j}",
            "abundance": value,
        }
        for (i, j), value in np.ndenumerate(np.array(matrix, float))
        if value or not j
    ]
    abundance_df = spark.createDataFrame(pa.Table.from_pylist(cells)).replace(NA, None)
    return to_tuples(
        gapped_model.fit_coefficients(gapped_model.observed_moments(abundance_df))
    )


def fit_dense_reference(observed):
    return [
        (model, *term, len(observed))
        for model, transform in (("plain", float), ("log", math.log1p))
        for term in brute_force.least_squares(
            [(title, species, transform(value)) for title, species, value in observed]
        )
    ]


def test_returns_no_coefficients_when_conditions_share_no_species(spark):
    assert fit_model(spark, [[0.1, NA], [0.3, NA], [NA, 0.2], [NA, 0.5]], "aabb") == []


def test_perfect_fit_returns_estimates_with_null_test_statistics(spark):
    rows = [
        row[1:]
        for row in fit_model(spark, [[0.1, 0.3], [0.1, NA], [0.2, NA]], "aab")
        if row[0] == "plain"
    ]
    estimates = {"Intercept": 0.1, "sample_title[T.b]": 0.1, "Species[T.s1]": 0.2}
    assert_same_rows(
        rows, [(term, value, None, None, None, 4) for term, value in estimates.items()]
    )


def test_system_rank_reflects_column_connectivity():
    adjacency = np.array(
        [
            [0, 0, 1e-9, 0, 0],
            [0, 0, 0, 0, 0],
            [1e-9, 0, 0, 0, 5],
            [0, 0, 0, 0, 0],
            [0, 0, 5, 0, 0],
        ]
    )
    assert [
        compute_system_rank(np.diag(adjacency.sum(axis=1))[:n, :n] - adjacency[:n, :n])
        for n in (0, 2, 3, 5)
    ] == [0, 0, 1, 2]


def test_treats_invalid_cells_as_missing_and_unlisted_species_as_zero(spark, tmp_path):
    files = {
        "one": [
            "clade\tA_profile\tB_profile\tE_profile",
            f"{lineage('x')}\t1\tNA\t0",
            f"{lineage('y')}\t3\t2\t0",
        ],
        "two": [
            "c\tC_profile\tD_profile\tA_profile",
            f"{lineage('x')}\t2\t1\t1,5",
            f"{lineage('z')}\t6\t-1",
            "k\t\t1",
        ],
    }
    (tmp_path / "in").mkdir()
    for name, lines in files.items():
        (tmp_path / "in" / name).write_text("\n".join(lines))
    manifest_path = write_table(
        tmp_path / "runs.parquet", "run_manifest", zip("ABCDE", "pqpqq")
    )
    abundances = {
        "A": [0.25, 0.75, None],
        "B": [None, 1, 0],
        "C": [0.25, 0, 0.75],
        "D": [0.5, 0, None],
    }
    cells = [
        (title, f"s__{name}", x)
        for title, row in zip("pqpq", abundances.values())
        for name, x in zip("xyz", row)
    ]
    result_df = fit_gapped_matrices(
        spark, f"{tmp_path}/in", manifest_path, f"{tmp_path}/out"
    )
    assert_same_rows(
        result_df,
        fit_dense_reference([cell for cell in cells if cell[2] is not None]),
        1e-11,
    )
    assert (
        sum(
            row.n_unmeasured
            for row in read_latest_table(spark, tmp_path / "out", "moments").collect()
        )
        == 3
    )
