"""Quality control, cleaning and chunking of raw reads."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.operators.adapter_trimming import (
    AdapterSearchConfig,
    trim_adapters,
    build_trimming_report,
)
from strandline.operators.adapters import with_detected_adapter
from strandline.operators.chunks import (
    READS_PER_CHUNK,
    assign_chunks,
    with_chunk_offset,
)
from strandline.operators.cleaning import (
    KEPT,
    CleaningRules,
    ReadLimits,
    cleaning_report,
    kept_reads,
    screen_reads,
    screen_records,
    store_screened,
)
from strandline.operators.read_quality import quality_report
from strandline.runtime import run_concurrently
from strandline.sources import bgzf, blocked_fastq, fastq
from strandline.sources.tables import read_table, store
from strandline.sources.text_files import CHUNK_MARK
from strandline.sources.versions import new_version, resolve


def report_quality(spark: SparkSession, reads: str, out: str) -> DataFrame:
    """Run quality checks on the raw reads of every sample.

    Writes `report`: quality metrics, unusable read counts, and a pass, warn or fail status per sample.
    """
    with new_version(spark, out) as folder:
        return store(
            quality_report(read_table(spark, "seq_reads", reads)), f"{folder}/report"
        )


def clean_reads(
    spark: SparkSession,
    reads: str,
    out: str,
    rules: CleaningRules = CleaningRules(),
    detect_adapters: bool = False,
) -> DataFrame:
    """Trim adapters and filter out low-quality reads.

    Writes each read's status to `screened`, and derives `fastq` (gzipped per sample) and `report` from it. With
    `detect_adapters`, each sample is trimmed using the adapter detected in its own reads, falling back to the
    configured adapter if none is detected.
    """
    raw_reads = read_table(spark, "seq_reads", reads)
    screened = screen_reads(
        with_detected_adapter(raw_reads) if detect_adapters else raw_reads, rules
    )
    with new_version(spark, out) as folder:
        screened = store_screened(screened, partial(store, path=f"{folder}/screened"))
        run_concurrently(
            spark,
            lambda: fastq.write_fastq(kept_reads(screened), f"{folder}/fastq"),
            lambda: store(cleaning_report(screened), f"{folder}/report"),
        )
    return kept_reads(screened)


def trim_reads(
    spark: SparkSession,
    reads: str,
    out: str,
    search: AdapterSearchConfig = AdapterSearchConfig(),
    limits: ReadLimits = ReadLimits(),
) -> DataFrame:
    """Trim any of several adapters, allowing partial matches and mismatches, and filter out low-quality reads.

    Writes each usable read's adapter match and remaining bases to `trimmed`, and derives `fastq` (gzipped per
    sample) and `report` from it.
    """
    with new_version(spark, out) as folder:
        trimmed = store(
            trim_adapters(read_table(spark, "seq_reads", reads), search, limits),
            f"{folder}/trimmed",
        )
        run_concurrently(
            spark,
            lambda: fastq.write_fastq(trimmed.filter("is_kept"), f"{folder}/fastq"),
            lambda: store(build_trimming_report(trimmed), f"{folder}/report"),
        )
    return trimmed


def preprocess_uploads(
    spark: SparkSession,
    fastq_folder: str,
    out: str,
    rules: CleaningRules = CleaningRules(tail_quality=20),
) -> DataFrame:
    """Clean a folder of gzipped and plain FASTQ: validate records, trim adapters and low-quality tails, and filter.

    Writes each record's status to `records`, malformed records and their raw lines to `quarantine`, each input file's
    passing reads to `fastq` as `<file>.clean.fastq.gz`, and a `report` of records and trimmed bases per file and status.
    """
    raw_records = fastq.read_fastq_records(
        spark, resolve(spark, fastq_folder), with_plain=True
    )
    metadata_cols = ["file_name", "record_no", "sample_id", "status"]
    trim_count_cols = ["n_adapter_bases", "n_tail_bases"]
    agg_exprs = [
        F.count("*").alias("n_records"),
        *[F.sum(name).alias(name) for name in trim_count_cols],
    ]
    with new_version(spark, out) as folder:
        records = store(screen_records(raw_records, rules), f"{folder}/records")
        passing_records = records.filter(F.col("status") == KEPT)
        file_stem = F.concat("file_name", F.lit(".clean"))
        run_concurrently(
            spark,
            lambda: fastq.write_fastq(
                passing_records, f"{folder}/fastq", file_stem, "record_no"
            ),
            lambda: store(
                records.select(*metadata_cols, "lines").dropna(subset=["lines"]),
                f"{folder}/quarantine",
            ),
            lambda: store(
                records.groupBy("file_name", "status").agg(*agg_exprs),
                f"{folder}/report",
            ),
        )
    return records.select(*metadata_cols, *trim_count_cols, "seq", "qual")


def split_reads(
    spark: SparkSession, reads: str, out: str, reads_per_chunk: int = READS_PER_CHUNK
) -> DataFrame:
    """Split each sample into consecutive chunks.

    Writes `fastq`, with one gzipped file per sample and chunk, and returns each read's chunk and offset.
    """
    chunked_reads = assign_chunks(
        read_table(spark, "seq_reads", reads).dropna(subset=["seq", "qual"]),
        reads_per_chunk,
    )
    with new_version(spark, out) as folder:
        fastq.write_fastq_chunks(chunked_reads, f"{folder}/fastq")
        fastq.require_compressed(spark, f"{folder}/fastq")
    chunk_name = F.concat("sample_id", F.lit(CHUNK_MARK), "chunk", F.lit(fastq.SUFFIX))
    return with_chunk_offset(chunked_reads).select(
        "read_idx", "sample_id", "chunk", "slot", chunk_name.alias("chunk_name")
    )


def archive_reads(
    spark: SparkSession, reads: str, out: str, block_bytes: int = bgzf.BLOCK_BYTES
) -> DataFrame:
    """Archive each sample as one block-compressed (BGZF) FASTQ file, which is gzip-compatible and splittable.

    Writes `<sample>.fastq.bgz` to `fastq`, and reads that cannot be represented in FASTQ to `skipped_reads`. Every
    block is read back and verified before the version is committed. Returns the records read from the archive.
    """
    raw_reads = read_table(spark, "seq_reads", reads)
    with new_version(spark, out) as folder:
        run_concurrently(
            spark,
            lambda: blocked_fastq.write_blocked_fastq(
                raw_reads, f"{folder}/fastq", block_bytes
            ),
            lambda: store(
                raw_reads.filter(~blocked_fastq.is_storable()),
                f"{folder}/skipped_reads",
            ),
        )
        return blocked_fastq.read_blocked_records(spark, f"{folder}/fastq")
