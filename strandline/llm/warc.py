"""Read and write Zstandard-compressed WARC 1.1 archives.

An archive may start with a skippable frame containing its compression dictionary. Each record is one frame, so it can
be decoded given only its offset and the dictionary. Other skippable frames are ignored.
"""

import base64
import hashlib
import io
import itertools
import re
import struct
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from strandline.llm.groups import join_groups
from strandline.runtime import (
    BATCH_BYTES,
    limit_arrow_batches,
    materialize_as_table,
    get_shuffle_partitions,
    working_tables,
)
from strandline.sources.text_files import (
    line_separator_options,
    no_decompression_options,
)

MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 16 << 20
DICTIONARY_BYTES = 32 << 10
TRAINING_BYTES = 1 << 20
# Archives up to this size are loaded whole; larger ones are streamed in segments.
MAX_LOADED_BYTES = 64 << 20
MAX_RECORD_BYTES = 1 << 30
PAGE_URN = "urn:strandline:page:"

_FRAME_MAGIC = 0xFD2FB528
_DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_SKIPPABLE_MAGIC = 0x184D2A50
_EMPTY_FRAME = struct.pack("<II", _SKIPPABLE_MAGIC, 0)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_BLANK_LINE = b"\r\n\r\n"
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]{1,16})[ \t]*(?:;[^\r\n]*)?\r\n")
_RECORDS = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        "refers_to": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)


class CorruptArchiveError(ValueError):
    """Raised when a frame or record is malformed."""


def _build_header_block(first_line: str, headers: dict[str, object]) -> bytes:
    return (
        "\r\n".join(
            [first_line, *[f"{name}: {value}" for name, value in headers.items()]]
        ).encode()
        + _BLANK_LINE
    )


def _build_record(page: dict, date: str) -> bytes:
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": page["n_bytes"],
    }
    block = _build_header_block("HTTP/1.1 200 OK", http_headers) + (
        page["payload"] or b""
    )
    headers = {
        "WARC-Type": "response" if page["original"] is None else "revisit",
        "WARC-Record-ID": f"<{PAGE_URN}{page['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            page["url"] or "about:blank", safe="%/:?#[]@!$&'()*+,;="
        ),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if page["original"] is not None:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{PAGE_URN}{page['original']}>",
        }
    return _build_header_block("WARC/1.1", headers) + block + _BLANK_LINE


def _take_bytes(chunks: Iterator[bytes], n_bytes: int) -> list[bytes]:
    taken = []
    while n_bytes > 0 and (chunk := next(chunks, None)):
        taken.append(chunk)
        n_bytes -= len(chunk)
    return taken


def compress_records(
    records: Iterable[bytes], archive_bytes: int = ARCHIVE_BYTES
) -> Iterator[bytes]:
    """Yield archives of about `archive_bytes`, training a dictionary on the first records if there are enough."""
    records = iter(records)
    training_records = _take_bytes(records, TRAINING_BYTES)
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, training_records, k=200, d=8, f=16
        )
        compressed_dictionary = zstandard.compress(dictionary.as_bytes())
        dictionary_frame = (
            struct.pack("<II", _DICTIONARY_FRAME_MAGIC, len(compressed_dictionary))
            + compressed_dictionary
        )
    except zstandard.ZstdError:
        dictionary, dictionary_frame = None, b""
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    frames = map(compressor.compress, itertools.chain(training_records, records))
    while record_frames := _take_bytes(frames, archive_bytes):
        yield b"".join([dictionary_frame, *record_frames])


def _build_archives(
    batches: Iterator[pa.RecordBatch], date: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    records = (
        _build_record(page, date) for batch in batches for page in batch.to_pylist()
    )
    for archive in compress_records(records, archive_bytes):
        yield pa.record_batch({"archive": [archive]})


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one record per row of `pages` (`page_id`, `url`, `html`) to archives in a new folder.

    Identical payloads of at least MIN_REVISIT_BYTES are deduplicated: the page with the smallest id is stored as a
    response and the others as revisits of it. Rows tied for the smallest id are all responses, and null ids sort last.
    A null `html` is written as empty and a null `url` as `about:blank`. Other columns are ignored, and empty input
    produces no records.

    Spark commits the files, so task failures leave no partial files on any storage. They are named `part-*.txt`.
    """
    limit_arrow_batches(pages.sparkSession)
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
        F.octet_length(payload).alias("n_bytes"),
        F.sha2(payload, 256).alias("digest"),
    )
    by_digest = hashed_pages.where(F.col("n_bytes") >= MIN_REVISIT_BYTES).groupBy(
        "digest"
    )
    originals = by_digest.agg(
        F.count("*").alias("n_rows"), F.min("page_id").alias("first")
    ).where("n_rows > 1")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with working_tables(pages.sparkSession) as store:
        # Short payloads are never deduplicated, so key them by page id to avoid join skew.
        join_key = F.when(
            F.col("n_bytes") >= MIN_REVISIT_BYTES, F.col("digest")
        ).otherwise(F.col("page_id").cast("string"))
        originals = store(originals.withColumnRenamed("digest", "key"))
        joined = join_groups(
            hashed_pages.withColumn("key", join_key),
            originals,
            "key",
            "page_id",
            "left",
        )
        original_id = F.when(
            ~F.col("first").eqNullSafe(F.col("page_id")), F.col("first")
        )
        records = joined.withColumns(
            {
                "original": original_id,
                "payload": F.when(original_id.isNull(), F.col("payload")),
            }
        )
        archives = records.mapInArrow(
            partial(_build_archives, date=date, archive_bytes=archive_bytes),
            "archive binary",
        )
        # The text writer emits string bytes unchanged. The line separator it appends is an empty skippable frame.
        writer = archives.select(F.col("archive").cast("string")).write.option(
            "maxRecordsPerFile", 1
        )
        writer.text(folder, compression="none", lineSep=_EMPTY_FRAME.decode())


def _read_exactly(stream: BinaryIO, n_bytes: int) -> bytes:
    data = stream.read(n_bytes)
    if len(data) < n_bytes:
        raise CorruptArchiveError("truncated frame")
    return data


def _read_frame(stream: BinaryIO) -> tuple[int, bytes] | None:
    """Return the next frame's magic number and bytes, finding its end from the block headers without decompressing."""
    if not (magic_bytes := stream.read(4)):
        return None
    magic = int.from_bytes(magic_bytes, "little")
    if magic & ~0xF == _SKIPPABLE_MAGIC:
        size = _read_exactly(stream, 4)
        return magic, magic_bytes + size + _read_exactly(
            stream, int.from_bytes(size, "little")
        )
    if magic != _FRAME_MAGIC:
        raise CorruptArchiveError("not a Zstandard frame")
    prefix = magic_bytes + _read_exactly(stream, 1)
    parts = [
        prefix,
        _read_exactly(stream, zstandard.frame_header_size(prefix) - len(prefix)),
    ]
    is_last = False
    while not is_last:
        block_header = _read_exactly(stream, 3)
        header_bits = int.from_bytes(block_header, "little")
        is_last = header_bits & 1
        is_rle = header_bits >> 1 & 3 == 1
        parts += [
            block_header,
            _read_exactly(stream, 1 if is_rle else header_bits >> 3),
        ]
    has_checksum = prefix[-1] & 4
    return magic, b"".join([*parts, _read_exactly(stream, 4 if has_checksum else 0)])


def _decompress(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    parts, n_bytes = [], 0
    for part in decompressor.read_to_iter(frame):
        parts.append(part)
        if (n_bytes := n_bytes + len(part)) > max_bytes:
            raise CorruptArchiveError("record too large")
    return b"".join(parts)


def _create_decompressor(
    dictionary: bytes, max_bytes: int
) -> zstandard.ZstdDecompressor:
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = _decompress(zstandard.ZstdDecompressor(), dictionary, max_bytes)
    return zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary)
    )


def _split_headers(data: bytes) -> tuple[str, dict[str, str], bytes]:
    header_block, _, body = data.partition(_BLANK_LINE)
    first_line, *lines = (
        header_block.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    fields = (line.partition(":") for line in lines)
    return (
        first_line,
        {name.strip().lower(): value.strip() for name, _, value in fields},
        body,
    )


def _parse_length(text: str) -> int | None:
    return int(text) if text.isascii() and text.isdigit() and len(text) < 19 else None


def _matches_digest(data: bytes, expected_digest: str | None) -> bool:
    """Check the data against a hex or Base32 digest. A missing digest or unknown algorithm counts as a match."""
    algorithm, _, value = (expected_digest or "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, data).digest()
    return value == digest.hex() or value.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body. Other bodies are returned unchanged, as some crawlers dechunk but keep the header."""
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(body, offset):
        end = size_match.end() + int(size_match[1], 16)
        if end == size_match.end():
            return b"".join(chunks)
        if body[end : end + 2] != b"\r\n":
            break
        chunks.append(body[size_match.end() : end])
        offset = end + 2
    return body


def _parse_record(record: bytes) -> dict:
    version, headers, rest = _split_headers(record)
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise CorruptArchiveError("not a WARC record")
    if missing := [name for name in _REQUIRED_HEADERS if not headers.get(name)]:
        raise CorruptArchiveError(f"missing header {missing[0]}")
    block = rest.removesuffix(_BLANK_LINE)
    if len(block) == len(rest) or _parse_length(headers["content-length"]) != len(
        block
    ):
        raise CorruptArchiveError("wrong content length")
    if not _matches_digest(block, headers.get("warc-block-digest")):
        raise CorruptArchiveError("wrong block digest")
    http_headers, body = {}, block
    if headers.get("content-type", "").startswith("application/http"):
        _, http_headers, body = _split_headers(block)
    payload = (
        _decode_chunked_body(body)
        if "chunked" in http_headers.get("transfer-encoding", "").lower()
        else body
    )
    is_revisit = headers["warc-type"] == "revisit"
    expected_digest = (
        None
        if is_revisit or "warc-truncated" in headers
        else headers.get("warc-payload-digest")
    )
    # Crawlers differ on whether the digest is computed before or after dechunking.
    if not (
        _matches_digest(payload, expected_digest)
        or _matches_digest(body, expected_digest)
    ):
        raise CorruptArchiveError("wrong payload digest")
    return {
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "date": headers["warc-date"],
        "url": headers.get("warc-target-uri"),
        "refers_to": headers.get("warc-refers-to"),
        "payload": None if is_revisit else payload,
        "payload_bytes": (
            _parse_length(http_headers.get("content-length", ""))
            if is_revisit
            else len(payload)
        ),
        "payload_digest": headers.get("warc-payload-digest"),
    }


def decode_archive(
    stream: BinaryIO, max_record_bytes: int = MAX_RECORD_BYTES
) -> Iterator[dict]:
    """Yield the records of one archive. Corrupt records are reported and skipped; corrupt framing stops decoding."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        for magic, frame in iter(partial(_read_frame, stream), None):
            if magic == _DICTIONARY_FRAME_MAGIC:
                decompressor = _create_decompressor(
                    frame[len(_EMPTY_FRAME) :], max_record_bytes
                )
            elif magic == _FRAME_MAGIC:
                try:
                    yield _parse_record(
                        _decompress(decompressor, frame, max_record_bytes)
                    ) | {"offset": offset}
                except (CorruptArchiveError, zstandard.ZstdError) as error:
                    yield {"offset": offset, "error": str(error)}
            offset += len(frame)
    except (CorruptArchiveError, zstandard.ZstdError) as error:
        yield {"offset": offset, "error": str(error)}


class _ReassembledStream(io.BufferedIOBase):
    """Stream that reassembles a file of known size from segments split on the frame magic number."""

    def __init__(self, segments: Iterator[bytes], size: int):
        self._pieces = segments
        self._n_left = size
        self._held = bytearray()

    def read(self, size: int) -> bytes:
        size = min(size, self._n_left)
        while (
            len(self._held) < size and (segment := next(self._pieces, None)) is not None
        ):
            self._held += segment + zstandard.FRAME_HEADER
        data, self._n_left = bytes(self._held[:size]), self._n_left - size
        del self._held[:size]
        return data


def _decode_files(
    batches: Iterator[pa.RecordBatch], max_record_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Decode files from contiguous, ordered segments, each tagged with its file's `path` and `length`."""
    segments = (segment for batch in batches for segment in batch.to_pylist())
    rows = []
    n_bytes = 0
    for (path, length), file_segments in itertools.groupby(
        segments, itemgetter("path", "length")
    ):
        for record in decode_archive(
            _ReassembledStream(map(itemgetter("content"), file_segments), length),
            max_record_bytes,
        ):
            rows.append(record | {"archive": path})
            if (
                n_bytes := n_bytes + len(path) + len(record.get("payload") or b"")
            ) > BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORDS)
                rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORDS)


def _read_large_file_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Split large files on the frame magic number with Spark's text reader, which streams any size from any storage."""
    reader = spark.read.options(
        **line_separator_options(zstandard.FRAME_HEADER),
        **no_decompression_options(".zst"),
    )
    scan = reader.text(folder, recursiveFileLookup=True)
    segments = scan.where(F.col("_metadata.file_size") > MAX_LOADED_BYTES).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_size").alias("length"),
        F.col("value").cast("binary").alias("content"),
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias(
            "place"
        ),
    )
    return (
        segments.repartition(get_shuffle_partitions(spark), "path")
        .sortWithinPartitions("path", "place")
        .drop("place")
    )


def read_archives(
    spark: SparkSession, folder: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read every file under a folder as an archive, with one task per archive or group of small archives.

    Returns one row per record with its `archive`, frame `offset`, `record_type`, `record_id`, `date`, `url`,
    `refers_to`, `payload`, `payload_bytes` and `payload_digest`. A revisit has a null payload but carries the length
    and digest of the original. A record with an invalid checksum, version, header, length or digest yields a row with
    only `archive`, `offset` and `error`, as does the point where a file's framing breaks. Empty files yield no rows.
    Chunked transfer encoding is decoded; a content encoding such as gzip is part of the payload and is preserved.
    A record that decompresses to more than `max_record_bytes` is also an error, so it cannot exhaust task memory.
    """
    limit_arrow_batches(spark)
    files = spark.read.format("binaryFile").load(folder, recursiveFileLookup=True)
    segments = files.where(F.col("length") <= MAX_LOADED_BYTES).select(
        "path", "length", "content"
    )
    if not files.where(F.col("length") > MAX_LOADED_BYTES).isEmpty():
        segments = segments.unionByName(_read_large_file_pieces(spark, folder))
    return segments.mapInArrow(
        partial(_decode_files, max_record_bytes=max_record_bytes),
        from_arrow_schema(_RECORDS),
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in the payload of each revisit in the output of `read_archives` from a record with the same digest.

    A revisit whose original is missing or corrupt keeps a null payload, and all other rows are unchanged. The join is
    salted, since one page may have been revisited any number of times.
    """
    records = materialize_as_table(records)
    needs_payload = (
        F.col("record_type").eqNullSafe("revisit") & F.col("payload_digest").isNotNull()
    )
    revisits = records.where(needs_payload).drop("payload")
    revisit_counts = revisits.groupBy("payload_digest").agg(
        F.count("*").alias("n_rows")
    )
    payloads = (
        records.dropna(subset=["payload"])
        .groupBy("payload_digest")
        .agg(F.max("payload").alias("payload"))
    )
    originals = materialize_as_table(
        revisit_counts.join(payloads, "payload_digest", "left")
    )
    keyed_revisits = revisits.select("payload_digest", F.struct("*").alias("row"))
    resolved = join_groups(
        keyed_revisits, originals, "payload_digest", "row", "left"
    ).select("row.*", "payload")
    return records.where(~needs_payload).unionByName(resolved)


def extract_page_id(record_id: Column | str) -> Column:
    """Extract the page id from a record id written by `write_archives`, or return null for any other id."""
    return F.regexp_extract(record_id, f"^<{PAGE_URN}(.*)>$", 1).try_cast("long")
