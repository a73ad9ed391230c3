"""Tests for the upload pipeline, from scanning files on disk to publishing queue messages."""

import gzip
import hashlib
import json
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.support import NOON, at, stopped_while_writing, values
from vetlake.functions import files
from vetlake.operators.messages import decode_upload_messages
from vetlake.plans.upload import RAW_FILES, upload_files
from vetlake.sources.queue import UploadQueue
from vetlake.sources.raw_files import read_manifest, scan_files, waiting_uploads


def test_mime_type_asset_type_and_ingestibility_use_separate_extension_rules(evaluate):
    cases = {
        "a.PDF": ("application/pdf", "pdf", True),
        "a.tar.jpeg": ("image/jpeg", "photo", True),
        "a.txt": ("text/plain", "other", True),
        "a.mp4": ("video/mp4", "video", True),
        "a.m4a": (None, "other", True),
        "a.mov": (None, "video", False),
        "pdf": (None, "other", True),
        ".pdf": (None, "other", True),
        "a.": (None, "other", False),
        "a.png ": (None, "other", False),
    }
    results = evaluate(
        lambda name: F.struct(
            files.mime_type(name), files.asset_type(name), files.is_ingestible(name)
        ),
        list(cases),
    )
    assert [tuple(result.values()) for result in results] == list(cases.values())


def test_upload_status_checks_existence_then_type_then_size(evaluate):
    sizes = [None, 0, 52_428_800, 52_428_801]

    def get_statuses(name):
        return evaluate(
            lambda size: files.upload_status(F.lit(name), size), sizes, "bigint"
        )

    assert get_statuses("a.pdf") == ["not_found", "accepted", "accepted", "too_large"]
    assert get_statuses("a.exe") == ["not_found", "bad_type", "bad_type", "bad_type"]


@pytest.fixture
def uploads(table):
    edge_case = {
        "asset_id": "a",
        "path": '/tmp/é "q"\\\n%20.pdf',
        "uploaded_at": at(hours=12, microseconds=10),
    }
    return table(
        "upload_files",
        {**edge_case, "size_bytes": 3, "content": b"pdf"},
        {"path": "b.exe", "size_bytes": 1},
    )


def test_upload_fails_fast_without_queue_location(uploads, tmp_path):
    with pytest.raises(ValueError, match="without a queue location"):
        upload_files(uploads, str(tmp_path), "")
    assert not list(tmp_path.iterdir())


def test_upload_stores_files_before_publishing_and_is_idempotent(
    spark, uploads, warehouse, tmp_path
):
    queue = UploadQueue(spark, str(tmp_path / "queue"))
    with stopped_while_writing("raw_files"):
        upload_files(uploads, warehouse.location, queue.location)
    assert queue.messages().isEmpty()
    with patch.object(
        UploadQueue, "publish", side_effect=ConnectionError
    ), pytest.raises(ConnectionError):
        upload_files(uploads, warehouse.location, queue.location)

    for _ in range(2):
        report = upload_files(uploads, warehouse.location, queue.location)
    uri = 'store://landing/uploads/x/2026/06/11/a/é "q"\\\n%20.pdf'
    assert values(report, "status", "storage_uri") == [
        ("accepted", uri),
        ("bad_type", None),
    ]
    raw_files_df = warehouse[RAW_FILES].read()
    assert values(raw_files_df, "storage_uri", "mime_type", "content") == [
        (uri, "application/pdf", b"pdf")
    ]
    messages_df = decode_upload_messages(queue.deliveries())
    assert values(messages_df, "status", "storage_uri", "uploaded_at") == [
        ("admitted", uri, at(hours=12, microseconds=10))
    ]


def test_scan_reads_files_listed_in_manifest(spark, tmp_path):
    contents = {
        "a/_hidden.txt": b"1",
        "a/b/.dot": b"22",
        "empty.pdf": b"",
        "é %20#:*.png": b"3",
        "z.gz": gzip.compress(b"4"),
    }
    root = tmp_path / "tree #1, 100%"
    for path, content in contents.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
    missing_paths = ["gone.pdf", "a", "../manifest.json", "empty.pdf/below", "x" * 300]
    entries = [
        json.dumps({"pet_id": "rex", "path": path})
        for path in [*contents, *missing_paths]
    ]
    (tmp_path / "manifest.json").write_text("\n".join(entries))

    manifest = read_manifest(spark, str(tmp_path / "manifest.json"))
    expected = [
        (path, True, len(content), hashlib.sha256(content).hexdigest())
        for path, content in contents.items()
    ]
    expected += [(path, False, None, None) for path in missing_paths]
    assert values(
        scan_files(manifest, str(root)), "path", "found", "file_bytes", "content_sha256"
    ) == sorted(expected)

    pending_df = waiting_uploads(manifest, str(root), NOON)
    assert dict(values(pending_df, "path", "content")) == {
        **contents,
        **dict.fromkeys(missing_paths),
    }
    assert len(set(values(pending_df, "asset_id"))) == len(entries)
