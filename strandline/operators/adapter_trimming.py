"""Trim adapters from reads, allowing partial matches and mismatches.

When the insert is slightly shorter than the read, the read ends inside the adapter, and sequencing errors are most
common at the end of a read. Each position is therefore compared with the prefix of every adapter, up to the read's end.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strandline.functions.arrays import (
    CodePointArray,
    to_code_points,
    concat_ranges,
    find_run_offsets,
)
from strandline.operators.cleaning import KEPT, ReadLimits
from strandline.operators.read_quality import ADAPTERS, filter_usable_reads


@dataclass(frozen=True)
class AdapterSearchConfig:
    """Adapter matching criteria. A match extends to the end of the adapter or of the read, whichever comes first.

    The overlap must be at least `min_overlap` bases. Overlaps of at least `min_inexact_overlap` bases may contain up to
    `max_mismatches` mismatches.
    """

    adapters: Sequence[str] = ADAPTERS
    min_overlap: int = 4
    min_inexact_overlap: int = 8
    max_mismatches: int = 1

    def __post_init__(self):
        if not self.adapters or not 0 < self.min_overlap <= min(
            map(len, self.adapters)
        ):
            raise ValueError(
                "give at least one adapter, and a positive min_overlap that no adapter falls short of"
            )

    def allowance(self, overlap: int) -> int:
        """Return the number of mismatches allowed for an overlap length, or -1 if it is too short."""
        return (
            -1
            if overlap < self.min_overlap
            else self.max_mismatches * (overlap >= self.min_inexact_overlap)
        )


def _find_adapter_matches(
    reads: CodePointArray, adapter: str, config: AdapterSearchConfig
) -> np.ndarray:
    """Return the start, mismatch count and overlap of every match of one adapter, as a three-row array.

    Mismatches are counted in one pass over all bases per adapter base. Positions that have reached the end of their
    read are evaluated before the next pass, so no count crosses a read boundary.
    """
    ends = reads.offsets[1:]
    lengths = reads.lengths
    matches = []
    mismatches = np.zeros(len(reads.points), np.min_scalar_type(len(adapter)))
    for overlap, base in enumerate(adapter, 1):
        is_mismatch = reads.points[overlap - 1 :] != ord(base)
        mismatches[: len(is_mismatch)] += is_mismatch
        if overlap < len(adapter):
            starts = ends[lengths >= overlap] - overlap
        else:
            is_candidate = mismatches <= config.max_mismatches
            n_evaluated = np.minimum(lengths, overlap - 1)
            is_candidate[concat_ranges(ends - n_evaluated, n_evaluated)] = False
            starts = np.flatnonzero(is_candidate)
        starts = starts[mismatches[starts] <= config.allowance(overlap)]
        matches.append([starts, mismatches[starts], np.full(len(starts), overlap)])
    return np.hstack(matches)


def find_first_adapter(seq: Column, config: AdapterSearchConfig) -> Column:
    """Return the leftmost match in an upper-case sequence: 0-based `start`, `n_mismatches`, `n_overlap`, `adapter_no`.

    Ties are broken by fewest mismatches, then by adapter order. All fields are null if there is no match.
    """

    @F.arrow_udf("start int, n_mismatches int, n_overlap int, adapter_no int")
    def find_first_match(seqs: pa.Array) -> pa.Array:
        reads = to_code_points(seqs)
        by_adapter = [
            _find_adapter_matches(reads, adapter.upper(), config)
            for adapter in config.adapters
        ]
        starts, mismatches, overlaps = np.hstack(by_adapter)
        adapter_idx = np.repeat(
            np.arange(len(by_adapter)), [matches.shape[1] for matches in by_adapter]
        )
        row_idx = np.searchsorted(reads.offsets, starts, "right") - 1
        order = np.lexsort((adapter_idx, mismatches, starts))
        best = order[find_run_offsets(row_idx[order])[:-1]]
        fields = np.full((4, len(seqs)), -1, np.int32)
        fields[:, row_idx[best]] = np.array(
            [starts - reads.offsets[row_idx], mismatches, overlaps, adapter_idx]
        )[:, best]
        columns = [pa.array(field, mask=field < 0) for field in fields]
        return pa.StructArray.from_arrays(
            columns, ["start", "n_mismatches", "n_overlap", "adapter_no"]
        )

    # Mark the UDF nondeterministic so Catalyst does not evaluate it again for a filter on its result.
    return find_first_match.asNondeterministic()(seq)


def trim_adapters(
    reads: DataFrame,
    config: AdapterSearchConfig = AdapterSearchConfig(),
    limits: ReadLimits = ReadLimits(),
) -> DataFrame:
    """Convert each usable read to upper case and trim it at the start of its first adapter match.

    `adapter`, `n_overlap` and `n_mismatches` describe the match and are null if there is none. `n_removed` is the
    number of bases trimmed, and `is_kept` indicates whether the trimmed read, which may be empty, satisfies `limits`.
    """
    usable_reads = filter_usable_reads(
        reads.select("read_idx", "sample_id", "read_id", "seq", "qual")
    )
    match = F.col("match")
    trimmed_length = F.coalesce(match["start"], F.length("seq"))
    trimmed = usable_reads.withColumn(
        "match", find_first_adapter(F.col("seq"), config)
    ).select(
        "read_idx",
        "sample_id",
        "read_id",
        F.get(
            F.lit([adapter.upper() for adapter in config.adapters]), match["adapter_no"]
        ).alias("adapter"),
        "match.n_overlap",
        "match.n_mismatches",
        (F.length("seq") - trimmed_length).alias("n_removed"),
        *[F.left(name, trimmed_length).alias(name) for name in ("seq", "qual")],
    )
    return trimmed.withColumn(
        "is_kept", limits.verdict(F.col("seq"), F.col("qual"), F.length("seq")) == KEPT
    )


def build_trimming_report(trimmed: DataFrame) -> DataFrame:
    """Count input, trimmed and retained reads, and the bases removed by trimming and filtering, per sample."""
    is_full_match = F.col("n_overlap") == F.length("adapter")
    return trimmed.groupBy("sample_id").agg(
        F.count("*").alias("reads_in"),
        F.count("adapter").alias("reads_cut"),
        F.count_if(~is_full_match).alias("reads_cut_at_partial"),
        F.count_if(F.col("n_mismatches") > 0).alias("reads_cut_at_misread"),
        F.count_if("is_kept").alias("reads_kept"),
        F.sum("n_removed").alias("bases_cut"),
        F.sum(
            F.col("n_removed") + F.when(F.col("is_kept"), 0).otherwise(F.length("seq"))
        ).alias("bases_removed"),
    )
