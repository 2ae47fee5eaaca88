"""WARC tests: write/read round trips and byte-level compatibility with an independent parser."""

from __future__ import annotations

import random
import zlib
from datetime import UTC, datetime
from email.parser import BytesHeaderParser

import pytest
from pyspark.errors import PythonException

from staylake.llm.warc import read_archives, resolve_revisits, write_archives
from tests.comparing import collect_sorted_tuples
from tests.llm.corpora import random_paragraph, table

PAGE_SCHEMA = "page_id long, url string, html string"


def iter_gzip_members(content):
    while content:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(content)
        assert decompressor.eof
        content = decompressor.unused_data


def test_pages_round_trip_and_payloads_are_deduplicated(spark, tmp_path, as_if_large):
    frequent_payload = random_paragraph(random.Random(1), 50)
    at_limit = "é" * 500
    below_limit = "x" * 999
    fake_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0"
    payloads = [
        at_limit,
        at_limit,
        below_limit,
        below_limit,
        None,
        "",
        fake_header,
        "y" * 17_000_000,
    ]
    payloads += [frequent_payload] * 200
    rows = [(n, f"http://example.com/{n}", html) for n, html in enumerate(payloads)]
    archive_dir = str(tmp_path / "archives")
    write_archives(table(spark, rows, PAGE_SCHEMA), archive_dir, records_per_archive=40)

    records_df = read_archives(spark, archive_dir)
    assert (
        records_df.where("record_type = 'revisit' AND length(payload) = 0").count()
        == 200
    )
    last_id = len(rows) - 1
    original_ids = {0: 1} | dict.fromkeys(range(8, last_id), last_id)
    resolved_df = resolve_revisits(records_df).selectExpr(
        "bigint(page_id)", "url", "string(payload)", "bigint(refers_to)"
    )
    assert collect_sorted_tuples(resolved_df) == [
        (n, url, html or "", original_ids.get(n)) for n, url, html in rows
    ]


def test_each_record_is_one_well_formed_gzip_member(spark, tmp_path):
    html = "<p>é" * 300
    rows = [(None, None, html), *[(7, "http://a/b c\r\nX: 1", html)] * 2]
    archive_dir = tmp_path / "archives"
    captured_at = datetime(2024, 5, 6, tzinfo=UTC)
    write_archives(
        table(spark, rows, PAGE_SCHEMA), str(archive_dir), captured_at=captured_at
    )

    headers = []
    for archive in archive_dir.glob("*.warc.gz"):
        for record in iter_gzip_members(archive.read_bytes()):
            raw_header, block = record.removeprefix(b"WARC/1.1\r\n").split(
                b"\r\n\r\n", 1
            )
            fields = dict(BytesHeaderParser().parsebytes(raw_header))
            assert block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
            assert (html.encode() in block) == (fields["WARC-Type"] == "response")
            headers.append(fields)
    response, duplicate, revisit = sorted(
        headers, key=lambda fields: fields["WARC-Type"]
    )
    assert response == duplicate and response["WARC-Date"] == "2024-05-06T00:00:00Z"
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert revisit["WARC-Refers-To-Target-URI"] == "http://a/b%20c%0D%0AX:%201"
    assert revisit["WARC-Target-URI"] == "about:blank"
    resolved_df = resolve_revisits(read_archives(spark, str(archive_dir)))
    assert collect_sorted_tuples(resolved_df, "page_id", "refers_to") == [
        (None, "7"),
        *[("7", None)] * 2,
    ]


def test_reads_external_archive_with_orphan_revisit_and_rejects_truncated_archive(
    spark, tmp_path
):
    # Both archives are synthetic; the second is deliberately truncated.
    warcinfo = b"WARC/1.0\r\nwarc-type: warcinfo\r\ncontent-length: 6\r\n\r\na\r\n\r\nb\r\n\r\n"
    orphan = b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Refers-To: <x>\r\nContent-Length: 0\r\n\r\n"
    (tmp_path / "a.warc").write_bytes(warcinfo + orphan)
    records_df = read_archives(spark, str(tmp_path))
    expected = [("revisit", b""), ("warcinfo", b"a\r\n\r\nb")]
    assert collect_sorted_tuples(records_df, "record_type", "payload") == expected
    assert collect_sorted_tuples(
        resolve_revisits(records_df), "payload", "refers_to"
    ) == [(None, None)]

    (tmp_path / "b.warc").write_bytes(warcinfo[:-7])
    with pytest.raises(PythonException, match=r"b\.warc: its last record is cut off"):
        read_archives(spark, str(tmp_path)).collect()
