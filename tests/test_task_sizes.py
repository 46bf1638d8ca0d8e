"""Check that task count scales with input size while task size stays bounded. All sequences are synthetic."""

import random

from pyspark.sql import functions as F

from strandline.functions.kmers import Kmers
from strandline.operators import catalogue_index, kmer_counts, partials
from strandline.operators.catalogue_index import CatalogueIndex
from strandline.runtime import get_shuffle_partitions
from tests.support import random_text


def test_each_bucket_replica_gets_separate_lookup_task(spark, tmp_path, monkeypatch):
    rng = random.Random(0)
    task_assignments = []
    fold_runs = partials.fold_runs
    genes = [(key, 0, random_text(rng, 120)) for key in range(200)]
    catalogue = spark.createDataFrame(genes, "match_id long, scope long, seq string")
    index = CatalogueIndex.build(catalogue, Kmers.of_dna(21), str(tmp_path))

    def spy_fold_runs(df, *args, **kwargs):
        task_assignments.append(
            df.select(F.spark_partition_id().alias("task"), "bucket", "copy").distinct()
        )
        return fold_runs(df, *args, **kwargs)

    monkeypatch.setattr(partials, "fold_runs", spy_fold_runs)
    monkeypatch.setattr(catalogue_index, "LOOKUPS_PER_TASK", 10_000 // index.n_buckets)
    bounds = index.bounds(catalogue.withColumnRenamed("match_id", "key")).collect()
    assert {row.key: [shard.n for shard in row.listed] for row in bounds} == {
        key: [100] for key in range(200)
    }
    partition_ids = [row.task for row in task_assignments[0].collect()]
    assert len(partition_ids) == len(set(partition_ids)) == 3 * index.n_buckets


def test_kmer_count_partitions_scale_with_base_count(spark, monkeypatch):
    monkeypatch.setattr(kmer_counts, "BASES_PER_TASK", 100, raising=False)
    rng = random.Random(1)
    n_samples = 2 * get_shuffle_partitions(spark)
    rows = [(f"S{sample}", random_text(rng, 100)) for sample in range(n_samples)]
    counts_df = kmer_counts.count_solid_kmers(
        spark.createDataFrame(rows, "sample_id string, seq string"), min_count=1
    )
    assert counts_df.rdd.getNumPartitions() >= n_samples
    assert counts_df.count() == 80 * n_samples
