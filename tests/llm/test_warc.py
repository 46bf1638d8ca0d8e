"""Test WARC archives with round trips and an independent decoder. The corrupt archives are synthetic."""

import base64
import hashlib
import io
import random
import struct

import pytest
import zstandard

from strandline.llm import plans, warc
from tests.llm.corpus import random_prose, with_clashing_columns
from tests.support import assert_same_rows, run_sql, read_table_rows, to_tuples

CHUNKED_BODY = (
    b"4\r\na\r\nb\r\nA;name=value\r\n0123456789\r\n0\r\nExpires: never\r\n\r\n"
)


def make_pages_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    )


def record(block: bytes = b"hello", **changed: str | None) -> bytes:
    digest = "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()
    headers = {
        "WARC_Type": "resource",
        "WARC_Record_ID": "<urn:x:1>",
        "WARC_Date": "2025-01-01T00:00:00Z",
    }
    headers |= {"Content_Length": len(block), "WARC_Block_Digest": digest} | changed
    lines = [
        f"{name.replace('_', '-')}: {value}\r\n"
        for name, value in headers.items()
        if value is not None
    ]
    return f"WARC/1.0\r\n{''.join(lines)}\r\n".encode() + block + b"\r\n\r\n"


def get_decode_errors(archive: bytes, **limits: int) -> list[str | None]:
    return [
        decoded.get("error")
        for decoded in warc.decode_archive(io.BytesIO(archive), **limits)
    ]


@pytest.mark.parametrize("max_loaded_bytes", [warc.MAX_LOADED_BYTES, 0])
def test_edge_case_pages_round_trip(
    spark, tmp_path, monkeypatch, tiny_limits, max_loaded_bytes
):
    monkeypatch.setattr(warc, "MAX_LOADED_BYTES", max_loaded_bytes)
    revisit_html = "é" * 50
    short_html = "x" * 99
    long_html = random_prose(random.Random(0), 400_000)
    htmls = [
        None,
        "",
        short_html,
        short_html,
        "\r\n\r\nWARC/1.1\r\n\0😀",
        long_html,
        *[revisit_html] * 20,
    ]
    rows = [(i, f"http://a.example/{i}", html) for i, html in enumerate(htmls)]
    rows += [
        (6, None, revisit_html),
        (None, "http://a.example/é \r\nWARC-Type: x", revisit_html),
    ]
    warc.write_archives(
        make_pages_df(spark, rows[::-1]), f"{tmp_path}/a b", archive_bytes=2000
    )
    records_df = warc.read_archives(spark, f"{tmp_path}/a b")
    assert (
        records_df.filter("error IS NOT NULL").isEmpty()
        and records_df.select("archive").distinct().count() > 1
    )

    def build_expected_row(page_id: int | None, html: str | None) -> tuple:
        payload = (html or "").encode()
        stored_fields = (
            ("revisit", 6, None)
            if html == revisit_html and page_id != 6
            else ("response", None, payload)
        )
        return (
            page_id,
            *stored_fields,
            len(payload),
            f"sha256:{hashlib.sha256(payload).hexdigest()}",
        )

    columns = [
        warc.extract_page_id("record_id"),
        "record_type",
        warc.extract_page_id("refers_to"),
        "payload",
    ]
    assert_same_rows(
        records_df.select(*columns, "payload_bytes", "payload_digest"),
        [build_expected_row(i, h) for i, _, h in rows],
    )
    resolved_df = warc.resolve_revisits(records_df).select(
        warc.extract_page_id("record_id"), "payload"
    )
    assert_same_rows(
        resolved_df, [(page_id, (html or "").encode()) for page_id, _, html in rows]
    )


def test_orphan_revisits_and_corrupt_records_pass_through_unchanged(spark, tmp_path):
    revisits = [
        record(b"", WARC_Type="revisit", WARC_Payload_Digest=digest)
        for digest in ("sha1:AAAA", None)
    ]
    (tmp_path / "a.warc.zst").write_bytes(
        b"".join(map(zstandard.compress, [record(), *revisits, b"rubbish"]))
    )
    records_df = with_clashing_columns(warc.read_archives(spark, str(tmp_path)))
    assert records_df.count() == 4
    assert_same_rows(warc.resolve_revisits(records_df), records_df)


@pytest.mark.parametrize(
    ("body", "digested", "outcome"),
    [
        (CHUNKED_BODY, b"a\r\nb0123456789", b"a\r\nb0123456789"),
        (CHUNKED_BODY, CHUNKED_BODY, b"a\r\nb0123456789"),
        (
            b"face\r\nalready joined",
            b"face\r\nalready joined",
            b"face\r\nalready joined",
        ),
        (CHUNKED_BODY, b"something else", "wrong payload digest"),
    ],
)
def test_decodes_chunked_body_and_verifies_digest(body, digested, outcome):
    response = record(
        b"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\n\r\n" + body,
        Content_Type="application/http",
        WARC_Payload_Digest=f"sha256:{hashlib.sha256(digested).hexdigest()}",
    )
    (decoded,) = warc.decode_archive(io.BytesIO(zstandard.compress(response)))
    assert decoded.get("error", decoded.get("payload")) == outcome


def test_output_is_valid_zstd_with_leading_dictionary(spark, tmp_path):
    rng = random.Random(1)
    rows = [(i, "http://a.example/", random_prose(rng, 200)) for i in range(300)]
    warc.write_archives(make_pages_df(spark, rows), f"{tmp_path}/out")
    (path,) = (tmp_path / "out").glob("part-*")
    data = path.read_bytes()
    magic, dict_size = struct.unpack_from("<II", data)
    assert magic == 0x184D2A5D
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(zstandard.decompress(data[8 : 8 + dict_size]))
    )
    assert (
        decompressor.stream_reader(data, read_across_frames=True)
        .read()
        .count(b"WARC/1.1\r\n")
        == 300
    )
    for offset, record_id in to_tuples(
        warc.read_archives(spark, str(path)).select("offset", "record_id")
    ):
        assert record_id.encode() in decompressor.decompress(data[offset:])
    assert all(get_decode_errors(data[8 + dict_size :]))


@pytest.mark.parametrize(
    ("damaged", "error"),
    [
        (record(Content_Length="4"), "wrong content length"),
        (record(Content_Length="five"), "wrong content length"),
        (record()[:-2], "wrong content length"),
        (record(WARC_Date=None), "missing header warc-date"),
        (record(WARC_Block_Digest="sha1:AAAA"), "wrong block digest"),
        (record(WARC_Payload_Digest="sha256:00"), "wrong payload digest"),
        (b"HTTP/1.1 200 OK\r\n\r\n", "not a WARC record"),
    ],
)
def test_corrupt_record_is_reported_and_skipped(damaged, error):
    assert get_decode_errors(
        b"".join(map(zstandard.compress, [record(), damaged, record(b"a" * 400_000)]))
    ) == [None, error, None]


def test_reads_large_archives_from_hadoop_only_filesystem(spark, tmp_path, monkeypatch):
    # Random bytes are stored uncompressed, so the magic number also appears inside the frames.
    rng = random.Random(1)
    blocks = [
        rng.randbytes(3000) + zstandard.FRAME_HEADER + rng.randbytes(i)
        for i in range(40)
    ]
    archive = b"".join(warc.compress_records(map(record, blocks)))
    (tmp_path / "whole.warc.zst").write_bytes(archive)
    (tmp_path / "cut").write_bytes(archive + zstandard.FRAME_HEADER)
    monkeypatch.setattr(warc, "MAX_LOADED_BYTES", 1000)
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.crawl.link./archives", tmp_path.as_uri()
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", 20_001)
    try:
        records = (
            warc.read_archives(spark, "viewfs://crawl/archives")
            .select("payload", "error")
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_same_rows(
        records, [(None, "truncated frame"), *[(block, None) for block in blocks * 2]]
    )


def test_reports_corrupt_frames_and_oversized_records():
    frame = zstandard.ZstdCompressor(write_checksum=True).compress(record())
    assert get_decode_errors(frame + frame[:-5]) == [None, "truncated frame"]
    assert get_decode_errors(frame + b"rubbish") == [None, "not a Zstandard frame"]
    assert [
        bool(error)
        for error in get_decode_errors(frame[:-1] + bytes([frame[-1] ^ 1]) + frame)
    ] == [True, False]
    assert get_decode_errors(
        zstandard.compress(record(b"a" * 5000)), max_record_bytes=1000
    ) == ["record too large"]


def test_decodes_archive_with_uncompressed_dictionary():
    dictionary = zstandard.train_dictionary(
        1000, [record(str(i).encode() * 9) for i in range(200)]
    )
    dict_frame = struct.pack("<II", 0x184D2A5D, len(dictionary)) + dictionary.as_bytes()
    assert get_decode_errors(
        dict_frame + zstandard.ZstdCompressor(dict_data=dictionary).compress(record())
    ) == [None]


def test_empty_input_returns_no_rows(spark, tmp_path):
    warc.write_archives(make_pages_df(spark, []), f"{tmp_path}/out")
    assert to_tuples(warc.read_archives(spark, f"{tmp_path}/out")) == []


def test_plan_matches_sql(spark, study):
    assert_same_rows(
        plans.warc_round_trip(spark, study), run_sql(study, plans.WARC_ROUND_TRIP_SQL)
    )


def test_plan_matches_python_reference(spark, study):
    first_id_by_payload, expected = {}, []
    for page in sorted(
        read_table_rows(study, "pages"), key=lambda page: page["page_id"]
    ):
        payload = (page["html"] or "").encode()
        first_id = first_id_by_payload.setdefault(payload, page["page_id"])
        record_fields = (
            ("revisit", first_id)
            if len(payload) >= 100 and first_id != page["page_id"]
            else ("response", None)
        )
        expected.append(
            (
                page["page_id"],
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                *record_fields,
            )
        )
    assert_same_rows(plans.warc_round_trip(spark, study), expected)
