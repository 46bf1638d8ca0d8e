"""Tests for chained CLI commands. The credential is a fake test value."""

from strandline.llm.__main__ import main
from strandline.llm.secret_scan import REDACTED
from tests.llm.corpus import make_documents_df
from tests.support import assert_same_rows, read_latest_table


def test_each_command_reads_previous_command_output(spark, tmp_path):
    make_documents_df(spark, [(1, "a b c"), (2, "a b c token=abcdefgh")]).write.parquet(
        f"{tmp_path}/docs"
    )
    main(
        [
            "remove-passages",
            "--docs",
            f"{tmp_path}/docs",
            "--window-words",
            "3",
            "--out",
            f"{tmp_path}/cut",
        ]
    )
    main(
        [
            "redact-secrets",
            "--docs",
            f"{tmp_path}/cut/latest/result",
            "--out",
            f"{tmp_path}/safe",
        ]
    )
    main(
        [
            "pack-sequences",
            "--docs",
            f"{tmp_path}/safe/latest/result",
            "--out",
            f"{tmp_path}/packed",
        ]
    )
    redacted_df = read_latest_table(spark, tmp_path / "safe", "result")
    assert_same_rows(
        redacted_df.select("doc_id", "text"), [(1, "a b c"), (2, f"token={REDACTED}")]
    )
    assert [
        row.doc_ids
        for row in read_latest_table(spark, tmp_path / "packed", "result").collect()
    ] == [[2, 1]]


def test_warc_round_trip_preserves_payloads(spark, tmp_path):
    html = "<p>the same page</p>" * 10
    rows = [(i, f"http://a.example/{i}", html) for i in range(3)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(
        f"{tmp_path}/pages"
    )
    main(["write-warc", "--pages", f"{tmp_path}/pages", "--out", f"{tmp_path}/warc"])
    main(
        [
            "read-warc",
            "--archives",
            f"{tmp_path}/warc/latest/result",
            "--fill-revisits",
            "--out",
            f"{tmp_path}/read",
        ]
    )
    records_df = read_latest_table(spark, tmp_path / "read", "result")
    expected = [
        (url, "revisit" if i else "response", html.encode()) for i, url, _ in rows
    ]
    assert_same_rows(records_df.select("url", "record_type", "payload"), expected)
