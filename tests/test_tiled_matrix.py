"""Check tiled matrix multiplication against a dense reference. The community data is synthetic."""

import numpy as np
from pyspark import SparkContext

from strandline.operators import tiled_matrix
from strandline.operators.distances import double_centre
from strandline.operators.tiled_matrix import Step, centred_matrix, unpack_block_vectors
from tests import brute_force


def test_multiply_preaggregates_tile_products_per_block_before_shuffle(
    spark, monkeypatch
):
    abundance = np.random.default_rng(0).random((200, 6))
    shuffle_inputs = []
    fold_groups = tiled_matrix.fold_groups
    rows = [
        (str(sample), list(range(6)), values.tolist())
        for sample, values in enumerate(abundance)
    ]
    samples = spark.createDataFrame(
        rows, "sample_id string, features array<long>, values array<double>"
    )

    def spy_fold_groups(partials_df, *args):
        shuffle_inputs.append(partials_df)
        return fold_groups(partials_df, *args)

    monkeypatch.setattr(tiled_matrix, "fold_groups", spy_fold_groups)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 8)
    with centred_matrix(samples, 14) as matrix:
        blocks = matrix.advance(matrix.random_space(3), Step.first(3)).collect()
        assert shuffle_inputs[-1].dropna(subset=["product"]).count() <= 4 * 14
    sample_order = [int(sample) for block in blocks for sample in block.ids]
    vectors, products = np.hsplit(
        np.vstack([unpack_block_vectors(block.space, 6) for block in blocks]), 2
    )
    dense_matrix = double_centre(
        brute_force.bray_curtis(abundance[sample_order]) ** 2 / -2
    )
    np.testing.assert_allclose(products, dense_matrix @ vectors, atol=1e-12)
