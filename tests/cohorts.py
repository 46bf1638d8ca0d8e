"""Synthetic cohorts as sample-by-species matrices, and helpers to convert them to DataFrames."""

import numpy as np
import pyarrow as pa

from strandline.operators import distances
from strandline.operators.cohort import inner_join_titles
from strandline.plans.abundance import species_sql
from tests.support import make_manifest_df, run_sql

# Six samples, two per condition, with four species each.
EXAMPLE_MATRIX = (
    np.array(
        [
            [5, 3, 2, 0],
            [4, 4, 1, 1],
            [2, 3, 4, 1],
            [3, 2, 5, 0],
            [1, 1, 2, 6],
            [0, 2, 3, 5],
        ]
    )
    / 10
)
EXAMPLE_TITLES = ["controls"] * 2 + ["adenoma"] * 2 + ["carcinoma"] * 2
_ABUNDANCE_SCHEMA = pa.schema(
    {"sample_id": pa.string(), "species": pa.string(), "abundance": pa.float64()}
)


def gradient_cohort(n_samples: int, n_species: int, seed: int = 0) -> np.ndarray:
    """Generate sparse, skewed relative abundances from three latent gradients of decreasing strength."""
    rng = np.random.default_rng(seed)
    latent_effects = (
        rng.normal(size=(n_samples, 3))
        * [1, 0.7, 0.4]
        @ rng.normal(size=(3, n_species))
    )
    abundances = np.exp(
        latent_effects
        + rng.normal(size=n_species)
        + rng.normal(size=latent_effects.shape)
    )
    abundances[:, 1:] *= rng.random((n_samples, n_species - 1)) < 0.7
    return abundances / abundances.sum(axis=1, keepdims=True)


def make_cohort_dfs(spark, matrix, titles=()):
    rows = [
        (f"S{i:03d}", f"s__{j}", float(value))
        for (i, j), value in np.ndenumerate(matrix)
        if value
    ]
    manifest = make_manifest_df(
        spark, {f"S{i:03d}": title for i, title in enumerate(titles)}
    )
    table = pa.Table.from_pylist(
        [dict(zip(_ABUNDANCE_SCHEMA.names, row)) for row in rows], _ABUNDANCE_SCHEMA
    )
    return spark.createDataFrame(table), manifest


def make_communities(spark, matrix):
    return distances.build_community_vectors(make_cohort_dfs(spark, matrix)[0])


def make_titled_communities(spark, matrix, titles):
    abundance, manifest = make_cohort_dfs(spark, matrix, titles)
    return inner_join_titles(distances.build_community_vectors(abundance), manifest)


def dense(study, titled=True, with_species=False):
    """Return the sample-by-species matrix as a pandas DataFrame, along with the sample titles."""
    long_df = run_sql(
        study, f"WITH {species_sql()} FROM {'titled' if titled else 'dense'}"
    ).to_pandas()
    matrix = long_df.pivot(index="sample_id", columns="species", values="abundance")
    matrix = matrix[matrix.sum(axis=1) > 0] if with_species else matrix
    return matrix, long_df.groupby("sample_id")["sample_title"].first()[matrix.index]
