"""Quality control of raw reads.

A read is usable if its sequence and quality strings are non-null, non-empty and of equal length. Every metric is
pre-aggregated map-side, so a deep sample is summed by many tasks and only partial aggregates are shuffled.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strandline.functions.arrays import to_code_points, sum_by_key
from strandline.functions.kmers import BASES, encode_symbols
from strandline.functions.sequences import (
    PHRED_OFFSET,
    is_usable_read,
    compute_read_metrics,
)
from strandline.functions.values import digest, floor_divide
from strandline.operators.joins import skew_safe_join
from strandline.operators.partials import fold_within_partitions
from strandline.runtime import materialize

# The first twelve bases of each library adapter. The most common adapter is listed first.
ADAPTERS = ("GTCAGTTCGACC", "CATGGCTAACGT", "TACCGGATTCAG")
PERCENTILES = (10, 25, 50, 75, 90)
VERDICTS = ("pass", "warn", "fail")


class QualityCheck(NamedTuple):
    """Warn and fail thresholds for one metric. A value equal to a threshold does not breach it."""

    name: str
    measure: str
    warn: float
    fail: float

    def severity(self) -> Column:
        """Return the number of thresholds the metric breaches, which is an index into VERDICTS."""
        value = F.col(self.measure)
        breached = [
            value > threshold if self.fail > self.warn else value < threshold
            for threshold in (self.warn, self.fail)
        ]
        return breached[0].cast("int") + breached[1].cast("int")


CHECKS = (
    QualityCheck("quality", "mean_quality", warn=27, fail=20),
    QualityCheck("n", "n_share", warn=0.05, fail=0.2),
    QualityCheck("duplicate", "duplicate_share", warn=0.2, fail=0.5),
    QualityCheck("adapter", "adapter_share", warn=0.05, fail=0.1),
)


def filter_usable_reads(reads: DataFrame) -> DataFrame:
    """Filter to usable reads and convert `seq` to upper case."""
    return reads.filter(is_usable_read()).withColumn("seq", F.upper("seq"))


def with_read_metrics(reads: DataFrame) -> DataFrame:
    """Add `length` and the `compute_read_metrics` fields. Unusable reads get null `seq` and `length`, and zero metrics."""
    is_usable = is_usable_read()
    masked = reads.withColumns(
        {
            "seq": F.when(is_usable, F.upper("seq")),
            "qual": F.when(is_usable, F.col("qual")),
        }
    )
    with_metrics = masked.withColumn(
        "_measures", compute_read_metrics(F.col("seq"), F.col("qual"))
    )
    return with_metrics.select(
        *reads.columns, F.length("qual").alias("length"), "_measures.*"
    )


def mean_per_base(metric_col: str) -> Column:
    """Return an aggregate expression that averages a per-read total over all bases, or null if there are no bases."""
    return F.try_divide(F.sum(metric_col), F.sum("length"))


def basic_stats(reads: DataFrame) -> DataFrame:
    """Compute usable and unusable read counts, base count, length range, GC fraction and mean quality per sample."""
    return (
        with_read_metrics(reads)
        .groupBy("sample_id")
        .agg(
            F.count("length").alias("n_reads"),
            F.count_if(F.isnull("length")).alias("n_unusable"),
            F.zeroifnull(F.sum("length")).alias("n_bases"),
            F.min("length").alias("min_length"),
            F.max("length").alias("max_length"),
            mean_per_base("n_gc").alias("gc_share"),
            mean_per_base("quality_sum").alias("mean_quality"),
        )
    )


def _count_by_position(
    reads: DataFrame, column: str, classify: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Count characters (`n`) by sample, `pos` and class (`value`) without exploding them into rows."""

    def count_characters(_: dict, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        keys = counts = np.zeros(0, np.int64)
        for batch in batches:
            chars = to_code_points(batch[column])
            values = classify(chars.points)
            width = int(values.max(initial=0)) + 1
            batch_keys, batch_counts = sum_by_key(chars.positions() * width + values)
            keys, counts = sum_by_key(
                np.append(keys, batch_keys // width << 32 | batch_keys % width),
                np.append(counts, batch_counts),
            )
        yield {"pos": (keys >> 32) + 1, "value": keys & 0xFFFFFFFF, "n": counts}

    partials = fold_within_partitions(
        reads.select("sample_id", column),
        ["sample_id"],
        count_characters,
        "pos int, value int, n long",
    )
    return partials.groupBy("sample_id", "pos", "value").agg(F.sum("n").alias("n"))


def position_quality(
    reads: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute the mean and exact percentiles of quality at each position from a histogram."""
    position_window = Window.partitionBy("sample_id", "pos")
    quality = F.col("value") - PHRED_OFFSET
    histogram = _count_by_position(
        filter_usable_reads(reads), "qual", lambda code_points: code_points
    ).withColumns(
        {
            "n_up_to": F.sum("n").over(position_window.orderBy("value")),
            "n_all": F.sum("n").over(position_window),
        }
    )
    return histogram.groupBy("sample_id", "pos").agg(
        F.sum("n").alias("n_bases"),
        (F.sum(quality * F.col("n")) / F.sum("n")).alias("mean_quality"),
        *[
            F.min(F.when(100 * F.col("n_up_to") >= p * F.col("n_all"), quality)).alias(
                f"p{p}"
            )
            for p in percentiles
        ],
    )


def base_counts(reads: DataFrame) -> DataFrame:
    """Return the count `n` of each `base` per sample and `pos`. Anything outside ACGT counts as N."""
    counts = _count_by_position(
        reads,
        "seq",
        lambda code_points: np.minimum(encode_symbols(code_points, BASES), len(BASES)),
    )
    return counts.withColumn(
        "base", F.substring(F.lit(BASES + "N"), F.col("value") + 1, 1)
    ).drop("value")


def position_content(reads: DataFrame) -> DataFrame:
    """Compute the base composition at each position, which reveals bias at the ends of a sample's reads."""

    def base_fraction(base: str) -> Column:
        return F.sum(F.when(F.col("base") == base, F.col("n")).otherwise(0)) / F.sum(
            "n"
        )

    fractions = [
        base_fraction(base).alias(f"{base.lower()}_share") for base in BASES + "N"
    ]
    return (
        base_counts(filter_usable_reads(reads))
        .groupBy("sample_id", "pos")
        .agg(F.sum("n").alias("n_bases"), *fractions)
    )


def read_histograms(reads: DataFrame) -> DataFrame:
    """Count reads per integer bin of length, GC percentage and mean quality."""
    length = F.col("length").cast("long")
    bins = with_read_metrics(reads.filter(is_usable_read())).select(
        "sample_id",
        length.alias("length"),
        floor_divide(100 * F.col("n_gc"), length).alias("gc"),
        (
            floor_divide(F.col("quality_sum") + PHRED_OFFSET * length, length)
            - PHRED_OFFSET
        ).alias("quality"),
    )
    long_form = bins.unpivot("sample_id", ["length", "gc", "quality"], "metric", "bin")
    counts = long_form.groupBy("sample_id", "metric", "bin").agg(
        F.count("*").alias("n_reads")
    )
    return counts.withColumn("bin", F.col("bin").cast("int"))


def duplication_levels(reads: DataFrame) -> DataFrame:
    """Count distinct sequences at each duplication level. A sample of n reads has fewer than sqrt(2n) levels."""
    sequence_counts = (
        filter_usable_reads(reads)
        .groupBy("sample_id", *digest(F.col("seq")))
        .agg(F.count("*").alias("copies"))
    )
    levels = sequence_counts.groupBy("sample_id", "copies").agg(
        F.count("*").alias("n_sequences")
    )
    n_reads = F.col("copies") * F.col("n_sequences")
    return levels.withColumn(
        "read_share", n_reads / F.sum(n_reads).over(Window.partitionBy("sample_id"))
    )


def overrepresented_sequences(
    reads: DataFrame, min_fraction: float = 0.001
) -> DataFrame:
    """Find duplicated sequences that make up more than `min_fraction` of their sample.

    Hashes are counted first, and fewer than 1 / `min_fraction` of them per sample can exceed the threshold. Only reads
    with these candidate hashes are then counted by full sequence, so a hash collision cannot change the result.
    """
    keys = ["sample_id", "seq_hash"]
    n_reads = F.count("*").alias("n_reads")
    read_share = F.col("n_reads") / F.col("n_all")
    is_overrepresented = (F.col("n_reads") > 1) & (read_share > min_fraction)
    hashed = filter_usable_reads(reads).withColumn("seq_hash", F.xxhash64("seq"))
    # Group singleton hashes under null, since they only contribute to the sample total.
    repeated_hash = F.when(F.col("n_reads") > 1, F.col("seq_hash")).alias("seq_hash")
    grouped = hashed.groupBy(keys).agg(n_reads).groupBy("sample_id", repeated_hash)
    hash_counts = materialize(grouped.agg(F.sum("n_reads").alias("n_reads")))
    totals = hash_counts.groupBy("sample_id").agg(F.sum("n_reads").alias("n_all"))
    candidates = (
        skew_safe_join(hash_counts.dropna(), totals, ["sample_id"])
        .filter(is_overrepresented)
        .drop("n_reads")
    )
    exact_counts = (
        skew_safe_join(hashed, candidates, keys)
        .groupBy("sample_id", "seq", "n_all")
        .agg(n_reads)
    )
    return exact_counts.filter(is_overrepresented).select(
        "sample_id", "seq", "n_reads", read_share.alias("read_share")
    )


def adapter_content(reads: DataFrame, adapters: Sequence[str] = ADAPTERS) -> DataFrame:
    """Compute the cumulative fraction of reads in which an adapter starts at or before each position."""
    starts = [
        F.struct(
            F.lit(adapter).alias("adapter"), F.instr("seq", adapter).alias("start")
        )
        for adapter in adapters
    ]
    start_counts = (
        filter_usable_reads(reads)
        .select(
            "sample_id",
            F.length("seq").alias("length"),
            F.array(*starts).alias("starts"),
        )
        .select("sample_id", "length", F.inline_outer("starts"))
        .groupBy("sample_id", "adapter", "start")
        .agg(F.count("*").alias("n"), F.max("length").alias("length"))
    )
    adapter_window = Window.partitionBy("sample_id", "adapter")
    ordered_window = adapter_window.orderBy("start")
    n_found = F.when(F.col("start") > 0, F.col("n")).otherwise(0)
    spans = start_counts.withColumns(
        {
            "share": F.sum(n_found).over(ordered_window)
            / F.sum("n").over(adapter_window),
            "first": F.when(F.row_number().over(ordered_window) == 1, 0).otherwise(
                F.col("start")
            ),
            "last": F.coalesce(
                F.lead("start").over(ordered_window) - 1,
                F.max("length").over(adapter_window),
            ),
        }
    )
    positions = spans.withColumn("pos", F.explode(F.sequence("first", "last"))).filter(
        F.col("pos") > 0
    )
    read_share = F.when(F.col("pos") >= F.col("start"), F.col("share")).otherwise(0.0)
    return positions.select(
        "sample_id", "adapter", "pos", read_share.alias("read_share")
    )


def quality_report(
    reads: DataFrame,
    adapters: Sequence[str] = ADAPTERS,
    checks: Sequence[QualityCheck] = CHECKS,
) -> DataFrame:
    """Return one row per sample with per-check and overall statuses, which are null if it has no usable reads."""
    has_adapter = F.array_contains(
        F.array(*[F.col("seq").contains(adapter) for adapter in adapters]), True
    )
    sequence_stats = (
        with_read_metrics(reads)
        .groupBy("sample_id", *digest(F.col("seq")))
        .agg(
            F.count("*").alias("n_rows"),
            F.count("length").alias("n_reads"),
            F.count_if(has_adapter).alias("n_adapter"),
            *[
                F.sum(name).alias(name)
                for name in ("length", "quality_sum", "n_uncalled")
            ],
        )
    )
    n_reads = F.sum("n_reads")
    sample_stats = sequence_stats.groupBy("sample_id").agg(
        n_reads.alias("n_reads"),
        (F.sum("n_rows") - n_reads).alias("n_unusable"),
        mean_per_base("quality_sum").alias("mean_quality"),
        mean_per_base("n_uncalled").alias("n_share"),
        F.try_divide(n_reads - F.count("length"), n_reads).alias("duplicate_share"),
        F.try_divide(F.sum("n_adapter"), n_reads).alias("adapter_share"),
    )
    severities = {f"{check.name}_status": check.severity() for check in checks}
    severities["status"] = F.array_max(F.array(*severities.values()))
    return sample_stats.withColumns(
        {
            name: F.get(F.lit(list(VERDICTS)), level)
            for name, level in severities.items()
        }
    )


def daily_yield(reads: DataFrame) -> DataFrame:
    """Aggregate yield and quality per sample and sequencing date. Supports batch and streaming DataFrames."""
    return (
        with_read_metrics(reads.filter(is_usable_read()))
        .groupBy("sample_id", F.to_date("sequenced_at").alias("run_day"))
        .agg(
            F.count("*").alias("n_reads"),
            F.sum("length").alias("n_bases"),
            mean_per_base("quality_sum").alias("mean_quality"),
            mean_per_base("n_q30").alias("q30_share"),
            mean_per_base("n_gc").alias("gc_share"),
        )
    )
