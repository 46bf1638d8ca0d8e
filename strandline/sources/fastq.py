"""Read and write FASTQ files. Each read has four lines: header, bases, separator and quality scores."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from strandline.functions.values import floor_divide
from strandline.operators.joins import skew_safe_join
from strandline.operators.ordering import with_row_number
from strandline.operators.partials import fold_runs
from strandline.runtime import materialize, get_shuffle_partitions
from strandline.sources import text_files

SUFFIX = ".fastq.gz"
PLAIN_SUFFIX = ".fastq"
RECORDS_PER_BLOCK = 250_000
LINE_COLUMNS = ("header", "bases", "separator", "qualities")
_GZIP_MAGIC = b"\x1f\x8b"
_RECORD_BITS = 36
_STORED_RECORD_SCHEMA = "file_name string, record_no long, status string, read_id string, seq string, qual string, sample_id string"


def _group_lines_into_records(
    _: dict, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    """Group one file's lines into records by position alone, since quality lines may start with `@` or `+`."""

    def build_records(lines: pa.Array, first_record_no: int) -> dict:
        starts = np.arange(0, len(lines), 4)
        return {"record_no": first_record_no + starts // 4} | {
            name: lines.take(starts + i) for i, name in enumerate(LINE_COLUMNS)
        }

    pending, n_records = pa.array([], pa.string()), 0
    for batch in batches:
        lines = pa.concat_arrays([pending, batch["line"].cast(pa.string())])
        n_complete = len(lines) // 4
        yield build_records(lines[: 4 * n_complete], n_records + 1)
        pending = lines[4 * n_complete :]
        n_records = n_records + n_complete
    if len(pending):
        yield build_records(
            pa.concat_arrays([pending, pa.nulls(4 - len(pending), pa.string())]),
            n_records + 1,
        )


def decode_line(raw: Column) -> Column:
    """Replace invalid UTF-8 in a line and strip a trailing carriage return."""
    text = F.make_valid_utf8(raw)
    return F.when(raw.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def _gzip_file_name() -> Column:
    """Return the file name, or `<name>/<part>` for part files, since each is a gzip file of complete records."""
    return F.concat_ws(
        "/", text_files.scanned_file_name(), text_files.scanned_part()
    ).alias("file_name")


def _parse_gzip_records(scan: DataFrame) -> DataFrame:
    """Parse and number records in one task per file, since gzip is not splittable, then repartition them in blocks."""
    schema = ", ".join(["record_no long", *(f"{name} string" for name in LINE_COLUMNS)])
    lines = scan.select(_gzip_file_name(), decode_line(F.col("value")).alias("line"))
    records = fold_runs(lines, ["file_name"], _group_lines_into_records, schema)
    block_no = floor_divide(F.col("record_no"), RECORDS_PER_BLOCK)
    return records.repartition(
        get_shuffle_partitions(scan.sparkSession), "file_name", block_no
    )


def _parse_plain_records(scan: DataFrame) -> DataFrame:
    """Group lines into records by line number, since uncompressed files can be split mid-record."""
    lines = text_files.with_row_position(scan, "line_no")
    line_no = F.col("line_no")
    line = decode_line(F.col("value"))
    grouped = lines.groupBy(
        "file_name", floor_divide(line_no + 3, 4).alias("record_no")
    )
    return grouped.agg(
        *[
            F.max(F.when((line_no - 1) % 4 == i, line)).alias(name)
            for i, name in enumerate(LINE_COLUMNS)
        ]
    )


def read_fastq_records(
    spark: SparkSession,
    folder: str,
    with_plain: bool = False,
    stream: DataStreamReader | None = None,
) -> DataFrame:
    """Read all records from a folder's `*.fastq.gz` files.

    Pass `stream` for a streaming read, or `with_plain` to include uncompressed `*.fastq` files in a batch read.
    `status` is `ok` or a validation error code. Valid records have `read_id`, `seq` and `qual`; malformed records
    keep their raw `lines`.
    """
    reader = (stream or spark.read).format("text").option("lineSep", "\n")
    records = _parse_gzip_records(
        text_files.scan_files(spark, reader, folder, [SUFFIX])
    )
    if with_plain:
        records = records.unionByName(
            _parse_plain_records(
                text_files.scan_text(spark, folder, [PLAIN_SUFFIX], lineSep="\n")
            )
        )
    return validate_records(records)


def validate_records(records: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Validate each record's LINE_COLUMNS and add a `status`. Null lines indicate a truncated file."""
    header, bases, separator, qualities = map(F.col, LINE_COLUMNS)
    status = (
        F.when(qualities.isNull(), "truncated")
        .when(~header.startswith("@"), "bad_header")
        .when(~separator.startswith("+"), "bad_separator")
        .when(F.length(bases) != F.length(qualities), "length_mismatch")
        .when(qualities.rlike("[^!-~]"), "bad_quality")
        .otherwise("ok")
    )
    is_valid = F.col("status") == "ok"
    return records.withColumn("status", status).select(
        "file_name",
        "record_no",
        *passthrough_columns,
        text_files.extract_sample_id(F.col("file_name")).alias("sample_id"),
        "status",
        F.when(is_valid, F.substr(header, F.lit(2))).alias("read_id"),
        F.when(is_valid, bases).alias("seq"),
        F.when(is_valid, qualities).alias("qual"),
        F.when(~is_valid, F.concat_ws("\n", *LINE_COLUMNS)).alias("lines"),
    )


def assign_read_indices(records: DataFrame, file_names: DataFrame) -> DataFrame:
    """Convert valid records to reads with a unique `read_idx`, ordered by file name and then record number."""
    files = with_row_number(
        materialize(file_names.distinct()), "file_no", [], ["file_name"]
    )
    read_idx = F.shiftleft("file_no", _RECORD_BITS) + F.col("record_no")
    numbered = skew_safe_join(
        records.filter(F.col("status") == "ok"), files, ["file_name"]
    )
    return numbered.select(
        read_idx.alias("read_idx"), "sample_id", "read_id", "seq", "qual"
    )


def _scan_binary_files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    return text_files.scan_files(
        spark, spark.read.format("binaryFile"), folder, [suffix]
    )


def read_fastq(spark: SparkSession, folder: str, with_plain: bool = False) -> DataFrame:
    """Load the valid reads from a folder's gzipped FASTQ files, plus uncompressed files if `with_plain` is set."""
    file_names = _scan_binary_files(spark, folder, SUFFIX).select(_gzip_file_name())
    if with_plain:
        file_names = file_names.union(
            _scan_binary_files(spark, folder, PLAIN_SUFFIX).select(
                text_files.scanned_file_name()
            )
        )
    return assign_read_indices(
        read_fastq_records(spark, folder, with_plain), file_names
    )


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """Load the valid reads from a Parquet table of ingested FASTQ records."""
    records = (
        spark.read.schema(_STORED_RECORD_SCHEMA)
        .parquet(table)
        .fillna("", ["sample_id"])
    )
    return assign_read_indices(records, records.select("file_name"))


def format_record() -> Column:
    """Format a read as a four-line FASTQ record without a trailing newline."""
    return F.concat(F.lit("@"), "read_id", F.lit("\n"), "seq", F.lit("\n+\n"), "qual")


def write_fastq(
    reads: DataFrame,
    folder: str,
    stem: Column | None = None,
    order_by: str = "read_idx",
) -> None:
    """Write reads sorted by `order_by` to `<stem>.fastq.gz` files, one per sample by default."""
    stem = text_files.sample_stem() if stem is None else stem
    text_files.write_files(reads, folder, stem, SUFFIX, [order_by], format_record())


def write_fastq_chunks(reads: DataFrame, folder: str) -> None:
    """Write a single-part `<sample>_chunk_<n>.fastq.gz` file per sample and chunk, sorted by `read_idx`."""
    stem = text_files.chunk_stem()
    text_files.write_files(
        reads, folder, stem, SUFFIX, ["read_idx"], format_record(), in_one_part=True
    )


def require_compressed(spark: SparkSession, folder: str) -> None:
    """Raise if a `*.fastq.gz` file is not actually gzip-compressed, since it would break downstream tools."""
    scan = text_files.scan_text(
        spark,
        folder,
        [SUFFIX],
        lineSep="\n@",
        **text_files.no_decompression_options(".gz"),
    )
    has_magic = F.startswith(F.col("value").cast("binary"), F.lit(_GZIP_MAGIC)).alias(
        "has_magic"
    )
    segments = scan.select(
        _gzip_file_name(), has_magic, F.monotonically_increasing_id().alias("place")
    )
    non_gzip_files = (
        segments.groupBy("file_name")
        .agg(F.min_by("has_magic", "place").alias("is_gzip"))
        .filter("NOT is_gzip")
    )
    n_non_gzip, example = non_gzip_files.agg(F.count("*"), F.min("file_name")).first()
    if n_non_gzip:
        raise ValueError(
            f"{n_non_gzip} files in {folder} are not compressed, such as {example}"
        )
