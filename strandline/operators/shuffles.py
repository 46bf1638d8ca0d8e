"""Uniform random permutations of sample labels within strata, as a DataFrame."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strandline.runtime import materialize


def with_permuted_labels(
    samples: DataFrame, strata: Sequence[str], permutations: int, seed: int
) -> DataFrame:
    """Replace the `label` of each `sample_id` with `labels`: the observed label, followed by one per permutation.

    The input should be materialized. A permutation orders each stratum by a hash and assigns every sample the label
    observed at its position. Each (stratum, permutation) pair is a separate window partition, so even a stratum that
    contains all samples is spread across tasks.
    """
    sort_key = F.xxhash64(F.lit(seed), "shuffle", "sample_id")
    position = (
        F.row_number()
        .over(Window.partitionBy(*strata, "shuffle").orderBy(sort_key, "sample_id"))
        .alias("place")
    )
    observed = samples.withColumn("shuffle", F.lit(0)).select(
        *strata, position, "label"
    )
    replicated = samples.select(
        *strata,
        "sample_id",
        F.explode(F.sequence(F.lit(0), F.lit(permutations))).alias("shuffle")
    )
    permuted = replicated.select("*", position).join(observed, [*strata, "place"])
    labels = F.sort_array(F.collect_list(F.struct("shuffle", "label")))["label"].alias(
        "labels"
    )
    join_keys = [*strata, "sample_id"]
    return materialize(
        samples.drop("label").join(permuted.groupBy(*join_keys).agg(labels), join_keys)
    )


def to_label_matrix(samples: pa.Table) -> np.ndarray:
    """Convert `labels` to a matrix with one row per permutation and one column per sample."""
    return pc.list_flatten(samples["labels"]).to_numpy().reshape(len(samples), -1).T
