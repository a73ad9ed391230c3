"""Tests that streaming output is unaffected by batch boundaries, late data, duplicates and restarts."""

import time
from contextlib import nullcontext
from datetime import UTC, datetime
from functools import partial
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from tests import support
from tests.support import (
    at,
    day,
    make_extraction_reply,
    make_log_message,
    stopped_while_writing,
    make_upload_message,
    values,
    vector,
)
from vetlake.plans.ingest import build_ingestion_report
from vetlake.schemas import DAILY_LOGS, VECTORS
from vetlake.sources.folder import SourceFolder
from vetlake.streaming import logs, triage, uploads, vectors
from vetlake.streaming.runner import replay, start_job


@pytest.fixture
def arrive(spark, tmp_path):
    """``arrive(name, rows)`` writes a Parquet file to a table's source directory and returns a stream over it."""

    def add_file(name, rows):
        directory = tmp_path / f"{name}.parquet"
        directory.mkdir(exist_ok=True)
        pq.write_table(support.make_arrow_table(name, rows), directory / "_unfinished")
        (directory / "_unfinished").rename(directory / f"{uuid4()}.parquet")
        return SourceFolder(spark, str(tmp_path)).stream(name)

    return add_file


@pytest.fixture
def deliver(arrive, warehouse):
    """Write source rows and run a job from its checkpoint until it has processed them or fails writing ``stop_at``."""

    def run(job, stop_at=None, **tables):
        streams = [arrive(name, rows) for name, rows in tables.items()]
        with stopped_while_writing(stop_at) if stop_at else nullcontext():
            job(*streams, warehouse=warehouse, poll_seconds=None).awaitTermination()

    return run


@pytest.mark.parametrize("n_files", [1, 4])
def test_replay_restarts_midway_and_delivers_each_row_exactly_once(
    spark, arrive, warehouse, tmp_path, n_files
):
    for file_index in range(n_files):
        arrive(
            "documents",
            [{"doc_id": doc_id} for doc_id in range(file_index, 8, n_files)],
        )
    doc_ids_by_run = []

    def job(stream, warehouse, poll_seconds):
        doc_ids_by_run.append([])
        return start_job(
            "test",
            stream,
            lambda batch_df: doc_ids_by_run[-1].extend(values(batch_df, "doc_id")),
            warehouse,
            poll_seconds,
        )

    replay(job, SourceFolder(spark, str(tmp_path)), ["documents"], warehouse)
    before_restart, after_restart = doc_ids_by_run
    assert (
        before_restart
        and after_restart
        and sorted(before_restart + after_restart) == list(range(8))
    )


@pytest.mark.parametrize("n_files", [1, 2])
def test_replay_propagates_failure_and_can_be_rerun(
    spark, arrive, warehouse, tmp_path, n_files
):
    for file_index in range(n_files):
        arrive(
            "queue_messages",
            [
                make_upload_message(message_id, "a")
                for message_id in range(file_index, 2, n_files)
            ],
        )
    run_replay = partial(
        replay,
        uploads.consume_into_inbox,
        SourceFolder(spark, str(tmp_path)),
        ["queue_messages"],
        warehouse,
    )
    with stopped_while_writing("upload_inbox"):
        run_replay()
    for _ in range(2):
        run_replay()
        assert values(warehouse[uploads.INBOX].read(), "message_id") == [0, 1]
    part_files = Path(warehouse.location).glob("_progress/parts/*/*.parquet")
    assert sum(pq.ParquetFile(path).metadata.num_rows for path in part_files) == (
        2 if n_files == 1 else 0
    )


def test_inbox_deduplicates_messages_and_keeps_malformed_ones(deliver, warehouse):
    valid_message = make_upload_message(1, "a")
    malformed_message = {**make_upload_message(2, "b"), "payload": None}
    deliver(
        uploads.consume_into_inbox,
        queue_messages=[valid_message, valid_message, make_log_message(3, "l")],
    )
    deliver(
        uploads.consume_into_inbox,
        stop_at="upload_inbox",
        queue_messages=[valid_message, malformed_message],
    )
    deliver(
        uploads.consume_into_inbox,
        queue_messages=[make_upload_message(4, "a", minutes=-99_999)],
    )
    assert values(warehouse[uploads.INBOX].read(), "message_id", "asset_id") == [
        (1, "a"),
        (2, None),
        (4, "a"),
    ]


def test_polling_job_picks_up_new_files_while_running(arrive, warehouse):
    query = uploads.consume_into_inbox(
        arrive("queue_messages", []), warehouse, poll_seconds=1
    )
    try:
        query.processAllAvailable()
        arrive("queue_messages", [make_upload_message(1, "a")])
        deadline = time.monotonic() + 120
        while warehouse[uploads.INBOX].is_new() and time.monotonic() < deadline:
            query.processAllAvailable()
        assert query.isActive and warehouse[uploads.INBOX].read().count() == 1
    finally:
        query.stop()


def test_streaming_ingestion_handles_replayed_batch_and_out_of_order_message(
    deliver, warehouse
):
    reply = make_extraction_reply(medications=[{"name": "Zolax"}])
    scans = [{"asset_id": a, "ocr_text": "Flu", "model_response": reply} for a in "ab"]
    messages = [
        make_upload_message(1, "a"),
        make_upload_message(3, "b", asset_type="photo"),
    ]
    deliver(
        uploads.ingest_continuously,
        stop_at="medications",
        queue_messages=messages,
        document_texts=scans,
    )
    earlier_message = make_upload_message(
        2, "b", pet_id="mia", uploaded_at="2026-05-01T00:00:00Z"
    )
    deliver(
        uploads.ingest_continuously,
        queue_messages=[make_upload_message(1, "a"), earlier_message],
        document_texts=[],
    )
    assert values(
        build_ingestion_report(warehouse),
        "asset_id",
        "pet_id",
        "status",
        "n_medications",
        "has_vector",
    ) == [
        ("a", "rex", "event", 1, True),
        ("b", "mia", "event", 1, True),
    ]


def test_late_arriving_scan_creates_event_without_a_new_message(deliver, warehouse):
    deliver(
        uploads.ingest_continuously,
        queue_messages=[make_upload_message(1, "a")],
        document_texts=[],
    )
    assert values(build_ingestion_report(warehouse), "status") == ["no_text"]
    scan = {
        "asset_id": "a",
        "ocr_text": "Flu",
        "model_response": make_extraction_reply(),
        "processed_at": at(days=7),
    }
    deliver(uploads.ingest_continuously, queue_messages=[], document_texts=[scan])
    assert values(build_ingestion_report(warehouse), "status", "title") == [
        ("event", "Blood panel")
    ]


@pytest.mark.parametrize(
    ("job", "history", "news"),
    [
        (
            uploads.ingest_continuously,
            {
                "queue_messages": [
                    make_upload_message(1, "old", uploaded_at="2025-01-01T00:00:00Z")
                ],
                "document_texts": [
                    {
                        "asset_id": "old",
                        "processed_at": at(days=-400),
                        "ocr_text": "Owner: Kim",
                        "model_response": make_extraction_reply(
                            event_date="2025-01-01", medications=[{"name": "Zolax"}]
                        ),
                    }
                ],
            },
            {
                "queue_messages": [make_upload_message(2, "new")],
                "document_texts": [
                    {
                        "asset_id": "new",
                        "ocr_text": "Flu",
                        "model_response": make_extraction_reply(),
                    }
                ],
            },
        ),
        (
            uploads.watch_stalled_uploads,
            {
                "queue_messages": [make_upload_message(1, "old", minutes=-600_000)],
                "document_texts": [],
            },
            {"queue_messages": [make_upload_message(2, "new")], "document_texts": []},
        ),
        (
            logs.consume_log_entries,
            {
                "queue_messages": [
                    make_log_message(1, "old", minutes=-600_000, log_date="2025-01-01")
                ]
            },
            {"queue_messages": [make_log_message(2, "new")]},
        ),
        (
            logs.track_symptom_episodes,
            {"daily_logs": [{"log_type": "symptom", "log_date": day(-400)}]},
            {"daily_logs": [{"log_type": "symptom", "log_id": "new"}]},
        ),
        (
            vectors.apply_vector_updates,
            {
                "vector_updates": [
                    {
                        "embedding_id": "old",
                        "embedding": vector(1),
                        "updated_at": at(days=-400),
                    }
                ]
            },
            {"vector_updates": [{"embedding_id": "new", "embedding": vector(1)}]},
        ),
    ],
    ids=["ingestion", "stalls", "logs", "episodes", "vectors"],
)
def test_micro_batch_does_not_read_unrelated_partitions(
    arrive, warehouse, job, history, news
):
    query = job(
        *(arrive(name, rows) for name, rows in history.items()),
        warehouse=warehouse,
        poll_seconds=0,
    )
    try:
        query.processAllAvailable()
        old_partition_files = list(
            Path(warehouse.location).glob("*/*/day=2025-*/*.parquet")
        )
        for path in old_partition_files:
            path.write_text(
                "Damaged on purpose, so that any attempt to read this file fails."
            )
        for name, rows in news.items():
            arrive(name, rows)
        # The first call may return based on a directory listing that started before the new files were written.
        for _ in range(2):
            query.processAllAvailable()
    finally:
        query.stop()
    assert old_partition_files and list(
        Path(warehouse.location).glob("*/*/day=2026-*/*.parquet")
    )


def test_uploads_stay_stalled_unless_scanned_within_timeout(deliver, warehouse):
    def make_scan(asset_id, text="read", **offset):
        return {"asset_id": asset_id, "ocr_text": text, "processed_at": at(**offset)}

    messages = [
        make_upload_message(message_id, asset_id)
        for message_id, asset_id in enumerate(["before", "timely", "late", "blank"])
    ]
    stalled_uploads = warehouse[uploads.STALLED_UPLOADS]
    deliver(
        uploads.watch_stalled_uploads,
        queue_messages=[],
        document_texts=[make_scan("before", days=-99)],
    )
    deliver(
        uploads.watch_stalled_uploads,
        queue_messages=messages,
        document_texts=[make_scan("timely", days=1)],
    )
    assert values(stalled_uploads.read(), "asset_id") == ["blank", "late", "timely"]

    scans = [
        make_scan("timely", minutes=30),
        make_scan("late", minutes=30, microseconds=1),
        make_scan("blank", ""),
    ]
    deliver(
        uploads.watch_stalled_uploads,
        stop_at="stalled_uploads",
        queue_messages=[],
        document_texts=scans,
    )
    deliver(
        uploads.watch_stalled_uploads, queue_messages=messages[2:], document_texts=[]
    )
    assert values(stalled_uploads.read(), "asset_id") == ["blank", "late"]


@pytest.mark.parametrize("stop_at", ["queued_logs", "daily_logs"])
def test_log_deduplication_keeps_earliest_published_entry_and_preserves_existing_logs(
    table, deliver, warehouse, stop_at
):
    warehouse[DAILY_LOGS].append(
        table(
            "daily_logs",
            {"log_id": "old", "value_text": "stored", "log_date": day(-90)},
        )
    )
    invalid_message = make_log_message(1, "bad", log_date="soon", value_numeric="7")
    batch = [
        make_log_message(2, "old"),
        make_log_message(4, "new", value_text="resent"),
        invalid_message,
    ]
    deliver(logs.consume_log_entries, stop_at=stop_at, queue_messages=batch)
    deliver(
        logs.consume_log_entries,
        queue_messages=[
            *batch,
            make_log_message(3, "new", value_text="first", log_date="2026-01-01"),
        ],
    )
    assert values(warehouse[DAILY_LOGS].read(), "log_id", "value_text") == [
        ("new", "first"),
        ("old", "stored"),
    ]
    assert values(warehouse.quarantine("log_entries").read()) == [
        ("1", "log_date,value_numeric", invalid_message["payload"])
    ]


def test_late_arriving_log_merges_two_episodes(deliver, warehouse):
    def make_symptom_log(offset, severity):
        return {
            "log_id": str(offset),
            "log_type": "symptom",
            "log_date": day(offset),
            "value_numeric": severity,
        }

    episodes = warehouse[logs.SYMPTOM_EPISODES]
    deliver(
        logs.track_symptom_episodes,
        daily_logs=[
            make_symptom_log(0, 1.0),
            make_symptom_log(6, 2.0),
            make_symptom_log(10, float("nan")),
        ],
    )
    assert episodes.read().count() == 3
    deliver(
        logs.track_symptom_episodes,
        stop_at="symptom_episodes",
        daily_logs=[make_symptom_log(3, None), make_symptom_log(0, 1.0)],
    )
    deliver(logs.track_symptom_episodes, daily_logs=[])
    assert values(episodes.read()) == [
        ("x", day(0), day(6), 3, 2.0),
        ("x", day(10), day(10), 1, None),
    ]


def test_stale_vector_update_does_not_overwrite_newer_one(deliver, warehouse):
    def make_update(update_id):
        return {
            "update_id": update_id,
            "embedding": vector(update_id),
            "updated_at": at(days=update_id),
        }

    deliver(vectors.apply_vector_updates, vector_updates=[make_update(2)])
    deliver(
        vectors.apply_vector_updates, stop_at="vectors", vector_updates=[make_update(3)]
    )
    assert values(warehouse[VECTORS].read(), "update_id") == [2]
    deliver(vectors.apply_vector_updates, vector_updates=[make_update(1)])
    assert values(warehouse[VECTORS].read(), "update_id") == [3]


def test_late_failed_session_triggers_alert_only_in_its_four_sliding_windows(
    deliver, warehouse
):
    ok_session = {
        "session_id": "fine",
        "urgency_level": "routine",
        "latency_ms": 10,
        "created_at": at(hours=-12.1),
    }
    deliver(
        triage.monitor_triage,
        triage_sessions=[
            ok_session,
            {**ok_session, "session_id": "much later", "created_at": at(days=90)},
        ],
    )
    deliver(
        triage.monitor_triage,
        stop_at="triage_windows",
        triage_sessions=[{"created_at": at(hours=-6)}],
    )
    deliver(triage.monitor_triage, triage_sessions=[ok_session])
    windows = values(
        warehouse[triage.TRIAGE_WINDOWS].read(), "window_start", "n_sessions", "alert"
    )
    assert len(windows) == 10 and windows[0][0] == datetime(2026, 6, 9, tzinfo=UTC)
    assert [window[1:] for window in windows[:6]] == [(1, False)] * 2 + [
        (2, True)
    ] * 2 + [(1, True)] * 2
