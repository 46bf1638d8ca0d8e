"""Read and write BGZF-compressed FASTQ, with parallel reads of a single file and exact record numbering.

A quality line can look like a header, so record boundaries in a piece (a group of consecutive blocks) can only be
derived from the number of preceding lines. A first pass counts each piece's lines and bytes, and a cumulative sum
gives its offsets. Each piece then emits the records it fully contains. Only the fragments at its two boundaries are
shuffled, to be merged with those of adjacent pieces.
"""

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.functions.arrays import pack_binary
from strandline.functions.values import floor_divide
from strandline.operators.joins import skew_safe_join
from strandline.operators.ordering import Ordering
from strandline.operators.partials import fold_runs
from strandline.runtime import new_scratch_path, materialize
from strandline.sources import bgzf, fastq, text_files

SUFFIX = ".fastq.bgz"
BLOCKS_PER_PIECE = 64
_LINES_PER_RECORD = len(fastq.LINE_COLUMNS)
_PIECE_KEYS = ["file_name", "split", "piece_no"]
_PIECE_SCHEMA = "piece_no long, n_bytes long, n_lines long, head binary, tail binary, ends_file boolean, blocks array<binary>"
_RECORD_SCHEMA = "file_name string, record_no long, byte_offset long, text binary"


def is_storable() -> Column:
    """Return a non-null predicate for reads that round-trip through four-line FASTQ, including empty reads."""
    is_printable = ~F.concat("seq", "qual").rlike("[^!-~]")
    is_valid = (
        is_printable
        & (F.length("seq") == F.length("qual"))
        & ~F.col("read_id").rlike(r"[\n\r]")
    )
    return F.coalesce(is_valid, F.lit(False))


def write_blocked_fastq(
    reads: DataFrame, folder: str, block_bytes: int = bgzf.BLOCK_BYTES
) -> None:
    """Write each sample's storable reads to a single `<sample>.fastq.bgz` file, sorted by `read_idx`."""
    file_name = F.concat(text_files.sample_stem(), F.lit(SUFFIX))
    text = F.concat(fastq.format_record(), F.lit("\n"))
    bgzf.write_files(
        reads.filter(is_storable()), folder, file_name, ["read_idx"], text, block_bytes
    )


def _find_line_starts(text: bytes) -> np.ndarray:
    """Return the byte offset following each newline."""
    return np.flatnonzero(np.frombuffer(text, np.uint8) == ord("\n")) + 1


def _split_into_pieces(
    key: dict, batches: Iterator[pa.RecordBatch], n_blocks: int
) -> Iterator[dict]:
    """Divide an input split into pieces. `head` and `tail` hold enough text to cover a piece's partial records."""
    pieces = (
        batch["block"][i : i + n_blocks].to_pylist()
        for batch in batches
        for i in range(0, len(batch), n_blocks)
    )
    for piece_no, blocks in enumerate(pieces):
        try:
            text = bgzf.inflate_blocks(blocks)
        except (OSError, EOFError, zlib.error) as error:
            raise ValueError(
                f"{key['file_name']} is not sound blocked gzip: {error}"
            ) from error
        starts = _find_line_starts(text)
        head, tail = (
            (text[: starts[_LINES_PER_RECORD - 1]], text[starts[-_LINES_PER_RECORD] :])
            if len(starts) >= _LINES_PER_RECORD
            else (text, text)
        )
        counts = {"piece_no": piece_no, "n_bytes": len(text), "n_lines": len(starts)}
        boundaries = {
            "head": head,
            "tail": tail,
            "ends_file": bgzf.HEADER + blocks[-1] == bgzf.END_OF_FILE,
        }
        yield {
            name: [value]
            for name, value in (counts | boundaries | {"blocks": blocks}).items()
        }


def _materialize_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Materialize the compressed pieces once, since input splits vary with the number of executors."""
    build_pieces = partial(_split_into_pieces, n_blocks=BLOCKS_PER_PIECE)
    pieces = fold_runs(
        bgzf.scan_blocks(spark, folder, [SUFFIX]),
        ["file_name", "split"],
        build_pieces,
        _PIECE_SCHEMA,
    )
    path = new_scratch_path(spark, "pieces")
    # Keep row groups small: each piece takes megabytes, and readers buffer an entire row group.
    pieces.write.options(
        **{"parquet.block.size": 16 << 20, "parquet.page.size.row.check.min": 1}
    ).parquet(path)
    return spark.read.schema(pieces.schema).parquet(path)


def _with_piece_offsets(pieces: DataFrame) -> DataFrame:
    """Add `bytes_before` and `lines_before` offsets to each piece. Raise if a file has no EOF marker."""
    counts = {"bytes_before": F.col("n_bytes"), "lines_before": F.col("n_lines")}
    ordering = Ordering.of(pieces, ["file_name"], ["split", "piece_no"])
    cumulative = ordering.scan(
        pieces, running=counts, following={"next_piece": F.col("piece_no")}
    )
    with_offsets = materialize(
        cumulative.withColumns(
            {name: F.col(name) - count for name, count in counts.items()}
        )
    )
    if (
        truncated_file := with_offsets.filter(
            F.isnull("next_piece") & ~F.col("ends_file")
        )
        .agg(F.min("file_name"))
        .first()[0]
    ):
        raise ValueError(
            f"{truncated_file} is cut off: it lacks the end marker of blocked gzip"
        )
    return with_offsets


def _extract_inner_records(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the records that start after a piece's first byte and end within that piece."""
    for piece in (
        batch[i : i + 1].to_pylist()[0] for batch in batches for i in range(len(batch))
    ):
        text, (records_before, line_offset) = bgzf.inflate_blocks(
            piece["blocks"]
        ), divmod(piece["lines_before"], _LINES_PER_RECORD)
        starts = _find_line_starts(text)[
            _LINES_PER_RECORD - 1 - line_offset :: _LINES_PER_RECORD
        ]
        if (n_records := len(starts) - 1) > 0:
            records = {
                "file_name": pa.repeat(piece["file_name"], n_records),
                "record_no": records_before + 2 + np.arange(n_records),
                "byte_offset": piece["bytes_before"] + starts[:-1],
                "text": pack_binary(np.frombuffer(text, np.uint8), starts),
            }
            yield pa.record_batch(records)


def _reassemble_boundary_records(pieces: DataFrame) -> DataFrame:
    """Reassemble the records skipped by `_extract_inner_records` from each piece's head and tail fragments."""

    def take_lines(column: str, n: Column) -> Column:
        return F.call_function(
            "substring_index", F.col(column).cast("string"), F.lit("\n"), n.cast("int")
        ).cast("binary")

    def build_fragment(n_lines_before: Column, offset: Column, text: Column) -> Column:
        record_no = floor_divide(n_lines_before, _LINES_PER_RECORD) + 1
        return F.struct(
            record_no.alias("record_no"),
            offset.alias("byte_offset"),
            text.alias("text"),
        )

    start_line = F.col("lines_before")
    end_line = F.col("lines_before") + F.col("n_lines")
    n_missing = _LINES_PER_RECORD - start_line % _LINES_PER_RECORD
    completes_record = F.col("n_lines") >= n_missing
    head = F.when(
        completes_record, F.concat(take_lines("head", n_missing), F.lit(b"\n"))
    ).otherwise(F.col("head"))
    tail = F.when(
        completes_record, take_lines("tail", -1 - end_line % _LINES_PER_RECORD)
    )
    tail_offset = F.col("bytes_before") + F.col("n_bytes") - F.octet_length(tail)
    head_and_tail = F.array(
        build_fragment(start_line, F.col("bytes_before"), head),
        build_fragment(end_line, tail_offset, tail),
    )
    fragments = pieces.select("file_name", F.inline(head_and_tail)).filter(
        F.octet_length("text") > 0
    )
    sorted_fragments = F.sort_array(F.collect_list(F.struct("byte_offset", "text")))[
        "text"
    ]
    text = F.aggregate(
        sorted_fragments, F.lit(b""), lambda acc, fragment: F.concat(acc, fragment)
    )
    grouped = fragments.groupBy("file_name", "record_no")
    return grouped.agg(F.min("byte_offset").alias("byte_offset"), text.alias("text"))


def read_blocked_records(spark: SparkSession, folder: str) -> DataFrame:
    """Read all `*.fastq.bgz` records in a folder, with the schema of `fastq.read_fastq_records` plus `byte_offset`.

    `byte_offset` is the record's offset in the uncompressed file. Corrupt or truncated gzip files raise an error.
    """
    pieces = _materialize_pieces(spark, folder)
    piece_metadata = _with_piece_offsets(pieces.drop("blocks"))
    offsets = piece_metadata.select(*_PIECE_KEYS, "bytes_before", "lines_before")
    blocks_with_offsets = skew_safe_join(
        pieces.select(*_PIECE_KEYS, "blocks"), offsets, _PIECE_KEYS, is_stored=True
    )
    inner_records = blocks_with_offsets.mapInArrow(
        _extract_inner_records, _RECORD_SCHEMA
    )
    text = F.col("text").cast("string")
    n_lines = F.size("lines") - text.endswith("\n").cast("int")
    records = inner_records.union(
        _reassemble_boundary_records(piece_metadata)
    ).withColumn("lines", F.split(text, "\n"))
    line_columns = {
        name: F.when(n_lines > i, fastq.decode_line(F.get("lines", i)))
        for i, name in enumerate(fastq.LINE_COLUMNS)
    }
    return fastq.validate_records(records.withColumns(line_columns), "byte_offset")


def read_blocked_fastq(spark: SparkSession, folder: str) -> DataFrame:
    """Load the valid reads from a folder's `*.fastq.bgz` files."""
    files = text_files.scan_files(
        spark, spark.read.format("binaryFile"), folder, [SUFFIX]
    )
    file_names = files.select(text_files.scanned_file_name().alias("file_name"))
    return fastq.assign_read_indices(read_blocked_records(spark, folder), file_names)
