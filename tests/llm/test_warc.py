"""Test that pages round-trip through WARC archives unchanged. All pages and archives here are synthetic."""

import base64
import gzip
import hashlib
import zlib
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.llm.samples import sort_rows
from tests.support import NOON, values
from vetlake.llm.warc import (
    deduplicate_archives,
    read_headers,
    resolve_revisits,
    write_archives,
)
from vetlake.llm.warc_format import WarcRecord, read_file, write_file

LARGE, JUST_SMALL = "é" * 500, "x" * 999
FAKE_WARC_HEADER_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00" * 100_000


def read_raw_records(archive_dir):
    """Yield each record's header and block, parsing one gzip member at a time without the library's reader."""
    for path in Path(archive_dir).glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            raw_header, _, block = decompressor.decompress(remaining).partition(
                b"\r\n\r\n"
            )
            version, *fields = raw_header.decode().split("\r\n")
            header = dict(field.split(": ", 1) for field in fields)
            remaining = decompressor.unused_data
            assert (
                version == "WARC/1.1"
                and block[int(header["Content-Length"]) :] == b"\r\n\r\n"
            )
            yield header, block[:-4]


def test_deduplicates_large_payloads_and_round_trips_every_page(spark, tmp_path):
    pages = [
        (1, LARGE, 9),
        (9, LARGE, None),
        (9, LARGE, 9),
        (None, LARGE, 9),
        (-3, FAKE_WARC_HEADER_PAYLOAD, -2),
        (-2, FAKE_WARC_HEADER_PAYLOAD, None),
        *(
            (page_id, html, None)
            for page_id, html in enumerate(
                [JUST_SMALL, JUST_SMALL, None, "", LARGE + " "], 10
            )
        ),
    ]
    urls = [None, "", "http://a.example/é b\r\nWARC-Type: revisit"] * 4
    rows = [(page_id, url, html) for (page_id, html, _), url in zip(pages, urls)]
    df = spark.createDataFrame(
        rows, "page_id bigint, url string, html string"
    ).withColumn("payload", F.lit(1))
    write_archives(df.repartition(3), f"{tmp_path}/crawl é", NOON)
    deduplicate_archives(spark, f"{tmp_path}/crawl é", f"{tmp_path}/once")

    payloads = [
        (page_id, (html or "").encode(), refers_to)
        for page_id, html, refers_to in pages
    ]
    resolved_df = resolve_revisits(spark, f"{tmp_path}/once")
    assert values(
        resolved_df,
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ) == sort_rows(
        (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            "revisit" if refers_to else "response",
            refers_to,
        )
        for page_id, payload, refers_to in payloads
    )

    records_by_id = {
        header["WARC-Record-ID"]: (header, block)
        for header, block in read_raw_records(tmp_path / "once")
    }
    restored = []
    for header, block in records_by_id.values():
        assert (
            header["WARC-Block-Digest"]
            == f"sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}"
        )
        assert header["WARC-Date"] == "2026-06-10T12:00:00Z" and (
            header["WARC-Type"] == "response" or len(block) < 100
        )
        _, response_block = records_by_id[
            header.get("WARC-Refers-To", header["WARC-Record-ID"])
        ]
        restored.append(
            (
                header.get("WARC-Page-ID", "None"),
                response_block.partition(b"\r\n\r\n")[2],
            )
        )
    assert sorted(restored) == sorted(
        (str(page_id), payload) for page_id, payload, _ in payloads
    )
    assert records_by_id.keys().isdisjoint(
        header["WARC-Record-ID"] for header, _ in read_raw_records(tmp_path / "crawl é")
    )


def test_preserves_other_record_types_and_resolves_revisits_in_third_party_archives(
    spark, tmp_path
):
    def make_record(record_type, record_id, block=b"", extra_headers=""):
        fields = f"warc-type: {record_type}\r\nWARC-Record-ID: <urn:{record_id}>\r\n{extra_headers}Content-Length: {len(block)}"
        return f"WARC/1.0\r\n{fields}\r\n\r\n".encode() + block + b"\r\n\r\n"

    payload = LARGE.encode()
    (tmp_path / "crawl").mkdir()
    (tmp_path / "crawl/a.warc").write_bytes(
        make_record(
            "warcinfo", "info", b"software: other", "X-Note: folded\r\n\tline\r\n"
        )
        + make_record("response", "first", payload)
        + make_record(
            "revisit", "by-name", extra_headers="WARC-Refers-To: <urn:first>\r\n"
        )
        + make_record(
            "revisit",
            "by-digest",
            extra_headers=f"WARC-Payload-Digest: sha1:{hashlib.sha1(payload).hexdigest()}\r\n",
        )
        + make_record(
            "revisit", "dangling", extra_headers="WARC-Refers-To: <urn:elsewhere>\r\n"
        )
    )
    (tmp_path / "crawl/b.warc.gz").write_bytes(
        gzip.compress(make_record("response", "b", payload, "WARC-Page-ID: 5\r\n"))
    )
    deduplicate_archives(spark, f"{tmp_path}/crawl", f"{tmp_path}/once")

    assert values(
        resolve_revisits(spark, f"{tmp_path}/once"),
        "record_type",
        "payload_bytes",
        "refers_to",
    ) == [
        ("response", 1000, None),
        ("revisit", None, None),
        *[("revisit", 1000, 5)] * 3,
    ]
    [(header, block)] = [
        record
        for record in read_raw_records(tmp_path / "once")
        if record[0].get("warc-type") == "warcinfo"
    ]
    assert (header["X-Note"], block) == ("folded line", b"software: other")


def test_write_file_is_atomic_and_idempotent(tmp_path):
    record = WarcRecord([("WARC-Type", "resource")], b"content")

    def yield_then_fail():
        yield record
        raise ConnectionError

    with pytest.raises(ConnectionError):
        write_file(tmp_path.as_uri(), "a.warc.gz", yield_then_fail(), 1)
    assert not list(tmp_path.glob("*.warc.gz"))
    for _ in range(2):
        write_file(tmp_path.as_uri(), "a.warc.gz", [record], 1)
    assert list(read_file(tmp_path.as_uri(), "a.warc.gz")) == [record]


def test_rejects_truncated_archive_and_non_empty_output_dir(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort")
    with pytest.raises(Exception, match="cut short"):
        read_headers(spark, str(tmp_path)).collect()
    with pytest.raises(FileExistsError):
        deduplicate_archives(spark, str(tmp_path), str(tmp_path))
