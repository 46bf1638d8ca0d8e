"""Split each sample's reads into consecutive chunks without shuffling the reads.

Each chunk is defined by its starting `read_idx`. To find these boundaries, reads are counted per span (a fixed range
of `read_idx`), and only the keys of the few spans that contain a boundary are sorted. Each read is then assigned to
its chunk with a map-side lookup.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strandline.functions.values import floor_divide
from strandline.operators.joins import skew_safe_join
from strandline.operators.ordering import Ordering, with_row_number
from strandline.runtime import materialize

CHUNK_KEYS = ["sample_id", "chunk"]
READS_PER_CHUNK = 1_000_000
# Each chunk start adds eight bytes to the broadcast.
MAX_BROADCAST_STARTS = 2_000_000
# `read_idx` is unique, so a span holds at most 2**SPAN_BITS reads regardless of sequencing depth.
SPAN_BITS = 16

_SPAN_KEYS = ["sample_id", "span"]


def _find_chunk_starts(
    read_keys: DataFrame, span_sizes: DataFrame, reads_per_chunk: int
) -> DataFrame:
    """Return the `sample_id` and starting `read_idx` of every chunk except each sample's first."""

    def to_chunk_index(position: Column) -> Column:
        return floor_divide(F.greatest(position, F.lit(0)), reads_per_chunk)

    running_totals = Ordering.of(span_sizes, ["sample_id"], ["span"]).scan(
        span_sizes, running={"n_through": F.col("n")}
    )
    n_through = F.col("n_through")
    n_before = F.col("n_through") - F.col("n")
    boundary_spans = running_totals.where(
        to_chunk_index(n_through - 1) > to_chunk_index(n_before - 1)
    ).select(*_SPAN_KEYS, n_before.alias("n_before"))

    offset_in_span = (
        F.row_number().over(Window.partitionBy(_SPAN_KEYS).orderBy("read_idx")) - 1
    )
    numbered = skew_safe_join(read_keys, boundary_spans, _SPAN_KEYS).withColumn(
        "place", F.col("n_before") + offset_in_span
    )
    return numbered.where(
        to_chunk_index(F.col("place")) > to_chunk_index(F.col("place") - 1)
    ).select("sample_id", "read_idx")


def _search_chunk_index(chunk_starts: DataFrame) -> Column:
    """Return each read's chunk index, found by binary search over its sample's broadcast `chunk_starts`."""
    starts_by_sample = (
        chunk_starts.toArrow().to_pandas().groupby("sample_id")["read_idx"]
    )
    broadcast_starts = chunk_starts.sparkSession.sparkContext.broadcast(
        {sample: np.sort(starts) for sample, starts in starts_by_sample}
    )

    @F.pandas_udf("long")
    def chunk_index_udf(sample_id: pd.Series, read_idx: pd.Series) -> pd.Series:
        chunks = np.zeros(len(read_idx), np.int64)
        read_indices = read_idx.to_numpy()
        for sample, rows in read_idx.groupby(sample_id).indices.items():
            if sample in broadcast_starts.value:
                chunks[rows] = np.searchsorted(
                    broadcast_starts.value[sample], read_indices[rows], side="right"
                )
        return pd.Series(chunks)

    return chunk_index_udf("sample_id", "read_idx")


def assign_chunks(
    reads: DataFrame, reads_per_chunk: int = READS_PER_CHUNK
) -> DataFrame:
    """Add `chunk`, a 0-based index per sample that increments every `reads_per_chunk` reads in `read_idx` order.

    Falls back to numbering the reads with a shuffle if there are too many chunk starts to broadcast.
    """
    if reads_per_chunk < 1:
        raise ValueError("a chunk must hold at least one read")
    span = F.shiftright("read_idx", SPAN_BITS).alias("span")
    read_keys = reads.select("sample_id", "read_idx", span)
    span_sizes = materialize(read_keys.groupBy(_SPAN_KEYS).agg(F.count("*").alias("n")))
    start_counts = span_sizes.groupBy("sample_id").agg(
        floor_divide(F.sum("n") - 1, reads_per_chunk).alias("n_starts")
    )
    n_starts = start_counts.agg(F.sum("n_starts")).first()[0]

    if not n_starts:
        return reads.withColumn("chunk", F.lit(0).cast("long"))
    if n_starts <= MAX_BROADCAST_STARTS:
        return reads.withColumn(
            "chunk",
            _search_chunk_index(
                _find_chunk_starts(read_keys, span_sizes, reads_per_chunk)
            ),
        )
    numbered = with_row_number(reads, "_number", ["sample_id"], ["read_idx"])
    return numbered.withColumn(
        "chunk", floor_divide(F.col("_number") - 1, reads_per_chunk)
    ).drop("_number")


def with_chunk_offset(chunked_reads: DataFrame) -> DataFrame:
    """Add `slot`, each read's 0-based offset within its chunk. Window partitions are bounded by the chunk size."""
    offset = F.row_number().over(Window.partitionBy(CHUNK_KEYS).orderBy("read_idx")) - 1
    return chunked_reads.withColumn("slot", offset.cast("long"))
