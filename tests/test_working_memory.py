"""Check that per-task memory stays bounded as the input grows. All sequences are synthetic."""

import random
import tracemalloc
from collections.abc import Callable

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from strandline.functions.kmers import Kmers
from strandline.operators.kmer_counts import count_codes
from strandline.operators.kmer_filter import KmerFilter
from strandline.operators.matching import build_matcher
from strandline.operators.partials import fold_cogroups
from tests.support import random_text

MB = 1 << 20


@pytest.fixture(scope="module")
def reads() -> list[str]:
    bases = random_text(random.Random(0), 4_000_000)
    return [bases[start : start + 1000] for start in range(0, len(bases), 1000)]


@pytest.fixture
def udfs(monkeypatch) -> list[Callable]:
    """Capture the functions wrapped as Arrow UDFs during a test so they can be profiled in the test process."""
    captured_funcs, arrow_udf = [], F.arrow_udf

    def spy_arrow_udf(return_type: str) -> Callable:
        return lambda func: captured_funcs.append(func) or arrow_udf(return_type)(func)

    monkeypatch.setattr(F, "arrow_udf", spy_arrow_udf)
    return captured_funcs


def measure_peak_memory(func: Callable, *args) -> tuple:
    tracemalloc.start()
    try:
        return func(*args), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_cogroup_streams_large_rows_in_bounded_batches(spark):
    def get_batch_sizes(_, batches):
        return (
            {"n_rows": [len(batch)], "n_bytes": [batch.nbytes]} for batch in batches
        )

    payloads = spark.range(300).select(
        F.lit(0).cast("long").alias("id"), F.repeat(F.lit("A"), 100_000).alias("codes")
    )
    batch_sizes = fold_cogroups(
        spark.range(1), payloads, ["id"], get_batch_sizes, "n_rows long, n_bytes long"
    ).collect()
    assert sum(row.n_rows for row in batch_sizes) == 300
    assert max(row.n_bytes for row in batch_sizes) <= 4 * MB


def test_filtering_large_batch_uses_bounded_memory(spark, reads, udfs):
    genes = spark.createDataFrame([(seq,) for seq in reads[::400]], "seq string")
    kmers = Kmers.of_dna(21)
    KmerFilter.from_words(
        KmerFilter.filled_words(genes, kmers, 100_000), kmers, 100_000
    ).may_share_kmer()
    mask, peak_bytes = measure_peak_memory(udfs[-1], pa.array([*reads, None, reads[0]]))
    assert mask.to_pylist() == [
        *(index % 400 == 0 for index in range(len(reads))),
        False,
        True,
    ]
    assert peak_bytes < 32 * MB


def test_matching_large_batch_uses_bounded_memory(spark, reads, udfs):
    genes = spark.createDataFrame(list(enumerate(reads))[::400], "id long, seq string")
    build_matcher(genes, "id", Kmers.of_dna(25)).match(genes)
    matches, peak_bytes = measure_peak_memory(
        udfs[-1], pa.array([*reads, None, reads[0]])
    )
    expected = [
        (None, 0) if index % 400 else (index, 976) for index in range(len(reads))
    ]
    assert [tuple(best_match.values()) for best_match in matches.to_pylist()] == [
        *expected,
        (None, 0),
        (0, 976),
    ]
    assert peak_bytes < 32 * MB


def test_high_depth_sample_kmers_are_counted_in_bounded_chunks(spark, reads):
    def is_in_bounded_chunk(_, codes, counts):
        return (counts > 0) & (len(codes) < 1_300_000)

    def get_bucket_size(_, codes, counts):
        return {"n_codes": [len(codes)], "n": [counts.sum()]}

    sample_df = spark.createDataFrame(
        pa.table({"sample_id": ["S"] * len(reads), "seq": reads})
    ).coalesce(1)
    buckets = count_codes(
        sample_df,
        Kmers.of_dna(21).codes,
        get_bucket_size,
        "n_codes long, n long",
        keep=is_in_bounded_chunk,
    ).collect()
    assert sum(row.n for row in buckets) == 980 * len(reads)
    assert max(row.n_codes for row in buckets) <= 1_000_000
