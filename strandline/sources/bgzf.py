"""Read and write blocked gzip (BGZF): small gzip members that store their size and decompress independently.

Every block starts with the same 16-byte header. Using it as the line separator lets Spark's text reader split a file
by byte range on any storage while giving each task complete blocks. The header is not valid UTF-8, so it cannot occur
in text, and a block split at any other position fails its checksum.

The files use the `.bgz` extension because Hadoop automatically decompresses `*.gz` files and never splits them.
"""

import gzip
import struct
import zlib
from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strandline.functions.arrays import unpack_binary
from strandline.operators.partials import fold_runs
from strandline.runtime import get_shuffle_partitions, working_tables
from strandline.sources import text_files

# Maximum uncompressed size that fits in a block, even for incompressible data.
BLOCK_BYTES = 0xFF00
# Gzip header with the BC extra field, up to but excluding the field's block size value.
HEADER = bytes.fromhex("1f8b 08 04 00000000 00 ff 0600 4243 0200")
# A block ends with its uncompressed size, whose two high bytes are zero. The writer appends them as the line separator.
_LINE_END = b"\0\0"


def deflate_block(data: bytes) -> bytes:
    """Compress data into one BGZF block. Empty input produces the EOF marker."""
    body = zlib.compress(data, zlib.Z_BEST_SPEED, -zlib.MAX_WBITS) + struct.pack(
        "<II", zlib.crc32(data), len(data)
    )
    # The size field holds the offset of the block's last byte.
    return HEADER + struct.pack("<H", len(HEADER) + len(body) + 1) + body


def inflate_blocks(blocks: Iterable[bytes]) -> bytes:
    """Decompress blocks whose HEADER has been stripped. Raise on a truncated block or checksum mismatch."""
    return b"".join(gzip.decompress(HEADER + block) for block in blocks)


END_OF_FILE = deflate_block(b"")


def _deflate_batches(
    _: dict, batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[dict]:
    def iter_payloads() -> Iterator[bytes]:
        buffer = b""
        for batch in batches:
            buffer += unpack_binary(batch["text"], np.uint8).tobytes()
            aligned_size = len(buffer) - len(buffer) % block_bytes
            yield from (
                buffer[start : start + block_bytes]
                for start in range(0, aligned_size, block_bytes)
            )
            buffer = buffer[aligned_size:]
        yield from filter(None, [buffer])

    for block_no, payload in enumerate(iter_payloads()):
        yield {
            "block_no": [block_no],
            "block": [deflate_block(payload).removesuffix(_LINE_END)],
        }


def write_files(
    df: DataFrame,
    folder: str,
    file_name: Column,
    order_by: Sequence[str],
    text: Column,
    block_bytes: int = BLOCK_BYTES,
) -> None:
    """Write one single-part file per `file_name` to a new folder, containing only `text` sorted by `order_by`.

    Rows are range-partitioned so that large files are sorted and compressed in parallel. Each file's single writer
    task only copies the compressed blocks.
    """
    if not 0 < block_bytes <= BLOCK_BYTES:
        raise ValueError(f"a block holds from 1 to {BLOCK_BYTES} bytes")
    n_partitions = get_shuffle_partitions(df.sparkSession)
    text_df = df.select(file_name.alias("file"), *order_by, text.alias("text"))
    partitioned = text_df.repartitionByRange(
        n_partitions, "file", *order_by
    ).sortWithinPartitions("file", *order_by)
    runs = partitioned.select("file", F.spark_partition_id().alias("run"), "text")
    deflate = partial(_deflate_batches, block_bytes=block_bytes)
    with working_tables(df.sparkSession) as store:
        blocks = store(
            fold_runs(runs, ["file", "run"], deflate, "block_no long, block binary")
        )
        eof_columns = (
            F.lit(n_partitions),
            F.lit(0),
            F.lit(END_OF_FILE.removesuffix(_LINE_END)),
        )
        blocks_with_eof = blocks.union(
            blocks.select("file").distinct().select("file", *eof_columns)
        )
        sorted_blocks = blocks_with_eof.repartition(
            n_partitions, "file"
        ).sortWithinPartitions("file", "run", "block_no")
        writer = sorted_blocks.select(
            "file", F.col("block").cast("string")
        ).write.partitionBy("file")
        writer.option("maxRecordsPerFile", 0).text(
            folder, compression="none", lineSep=_LINE_END.decode()
        )


def scan_blocks(spark: SparkSession, folder: str, suffixes: Sequence[str]) -> DataFrame:
    """Return one row per BGZF block in a folder's files, with `file_name`, `split` and `block` (without HEADER).

    Sorting by `split` gives file order. The blocks of each split are read in order by a single task.
    """
    scan = text_files.scan_text(
        spark, folder, suffixes, **text_files.line_separator_options(HEADER)
    )
    split_offset = F.lpad(F.col("_metadata.file_block_start").cast("string"), 20, "0")
    return scan.filter(F.octet_length("value") > 0).select(
        text_files.scanned_file_name().alias("file_name"),
        F.concat_ws("-", text_files.scanned_part(), split_offset).alias("split"),
        F.col("value").cast("binary").alias("block"),
    )
