"""Tests that ingestion writes each row exactly once per table, across failures and reruns.

All records, contact details and model replies are synthetic test data.
"""

from contextlib import nullcontext
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import (
    NOON,
    at,
    make_extraction_reply,
    make_log_message,
    stopped_while_writing,
    make_upload_message,
    values,
)
from vetlake.functions.embeddings import WORD_COUNT_EMBEDDER
from vetlake.operators.extraction import extract_from_replies
from vetlake.operators.messages import decode_log_entries
from vetlake.plans import catalogue, ingest
from vetlake.plans.ingest import IngestionRun
from vetlake.plans.log_entries import VALID_LOG_ENTRIES, split_log_entries
from vetlake.plans.scored_events import store_scored_events
from vetlake.plans.triage import triage_from_warehouse
from vetlake.plans.vector_store import build_knowledge_base, upsert_vectors
from vetlake.schemas import (
    DLP_FINDINGS,
    HEALTH_EVENTS,
    MEDIA_ASSETS,
    MEDICATIONS,
    TRIAGE_SESSIONS,
    VECTORS,
)

TEXT = "Owner: Kim Doe. Visit: 2026-06-01. Diagnosis: Flu. Treatment: Zolax 5mg PO BID x 10 days."
REPLY = make_extraction_reply(
    medications=[{"name": None}, {"name": "Zolax", "duration_days": 10}]
)
EVENT_VECTORS = VECTORS.made_by(WORD_COUNT_EMBEDDER.name)


def collect_ingested_tables(warehouse):
    """Return the rows of each ingestion output table, keyed by table name."""
    tables = [
        warehouse[spec]
        for spec in (
            MEDIA_ASSETS,
            HEALTH_EVENTS,
            MEDICATIONS,
            EVENT_VECTORS,
            DLP_FINDINGS,
        )
    ]
    tables += map(warehouse.quarantine, ["documents", "upload_messages"])
    return {table.spec.name: values(table.read()) for table in tables}


def get_row_counts(warehouse):
    return tuple(map(len, collect_ingested_tables(warehouse).values()))


@pytest.fixture
def queue(table):
    return table(
        "queue_messages",
        *[make_upload_message(1, "good")] * 2,
        make_upload_message(2, "good", minutes=5, pet_id="resent"),
        make_upload_message(3, "garbled"),
        make_upload_message(4, "photo", asset_type="photo"),
        *[make_upload_message(5, "program", filename="a.exe")] * 2,
    )


@pytest.fixture
def scans(table):
    replies = {"good": REPLY, "garbled": REPLY[:-1], "photo": REPLY}
    return table(
        "document_texts",
        *(
            {"asset_id": a, "ocr_text": TEXT, "model_response": r}
            for a, r in replies.items()
        ),
    )


@pytest.mark.parametrize(
    "stopped_at",
    [("health_events", 0), ("ingestion_journal", 1)],
    ids=["midway", "at the end"],
)
def test_rerun_after_failure_leaves_no_duplicates_or_broken_references(
    queue, scans, warehouse, stopped_at
):
    with stopped_while_writing(*stopped_at):
        IngestionRun(warehouse, NOON).from_queue(queue, scans)
    IngestionRun(warehouse, NOON).from_queue(queue, scans)

    [event] = warehouse[HEALTH_EVENTS].read().collect()
    [stored_vector] = warehouse[EVENT_VECTORS].read().collect()
    assert (event.pet_id, event.source_doc_id) == ("rex", "good")
    assert (event.description, event.extraction_confidence) == (TEXT, 0.95)
    assert stored_vector.source_id == event.event_id
    assert values(
        warehouse[MEDIA_ASSETS].read(),
        "asset_id",
        "ocr_text",
        "dlp_scanned",
        "embedding_id",
    ) == [
        ("garbled", TEXT, True, None),
        ("good", TEXT, True, stored_vector.embedding_id),
        ("photo", "", False, None),
    ]
    assert values(warehouse[MEDICATIONS].read(), "name", "end_date", "is_active") == [
        ("Zolax", date(2026, 6, 10), True)
    ]
    assert values(warehouse[DLP_FINDINGS].read(), "asset_id") == ["garbled", "good"]
    assert values(warehouse.quarantine("documents").read()) == [
        ("garbled", "malformed", REPLY[:-1])
    ]
    assert values(
        warehouse.quarantine("upload_messages").read(), "item_id", "reason"
    ) == [("5", "bad_type")]


def test_rerun_is_a_no_op_until_a_document_is_rescanned(table, queue, scans, warehouse):
    IngestionRun(warehouse, NOON).from_queue(queue, scans)
    before = collect_ingested_tables(warehouse)
    IngestionRun(warehouse, at(days=1)).from_queue(queue, scans)
    assert collect_ingested_tables(warehouse) == before

    rescan = {
        "scan_id": 9,
        "asset_id": "garbled",
        "ocr_text": "Flu",
        "model_response": REPLY,
    }
    IngestionRun(warehouse, at(days=2)).from_queue(
        queue, scans.union(table("document_texts", rescan))
    )
    assert get_row_counts(warehouse) == (3, 2, 2, 2, 1, 0, 1)
    IngestionRun(warehouse, at(days=3)).from_queue(queue, scans)
    assert get_row_counts(warehouse) == (3, 2, 2, 2, 1, 0, 1)


@pytest.mark.parametrize("was_stopped", [False, True])
def test_late_arriving_earlier_message_retracts_rows_derived_from_later_message(
    table, scans, warehouse, was_stopped
):
    with stopped_while_writing("media_assets") if was_stopped else nullcontext():
        IngestionRun(warehouse, NOON).from_queue(
            table("queue_messages", make_upload_message(2, "good")), scans
        )
    earlier_message = make_upload_message(
        1, "good", pet_id="mia", asset_type="photo", uploaded_at="2026-05-01T00:00:00Z"
    )
    IngestionRun(warehouse, NOON).from_queue(
        table("queue_messages", earlier_message), scans
    )

    assert get_row_counts(warehouse) == (1, 0, 0, 0, 0, 0, 0)
    assert values(ingest.build_ingestion_report(warehouse)) == [
        (
            "good",
            "mia",
            "photo",
            date(2026, 5, 1),
            0,
            "no_text",
            None,
            None,
            None,
            0,
            False,
        )
    ]


def test_ingestion_preserves_existing_catalogue_metadata(table, queue, warehouse):
    existing_asset = {
        "asset_id": "photo",
        "asset_type": "photo",
        "caption": "On the sofa",
        "embedding_id": "v1",
    }
    warehouse[MEDIA_ASSETS].append(
        table(
            "media_assets",
            existing_asset,
            existing_asset,
            {"asset_id": "good", "ocr_text": "Read before"},
        )
    )
    IngestionRun(warehouse, at(days=1)).from_queue(queue, table("document_texts"))
    photo_df = warehouse[MEDIA_ASSETS].read().filter("asset_id = 'photo'")
    assert values(photo_df, "pet_id", "caption", "embedding_id", "created_at") == [
        ("rex", "On the sofa", "v1", NOON)
    ]
    assert "Read before" in values(warehouse[MEDIA_ASSETS].read(), "ocr_text")


def test_text_record_ingestion_parses_labels_and_is_idempotent(table, warehouse):
    texts = {"good": TEXT.encode(), "undated": b"Diagnosis: Flu", "binary": b"\xff"}
    uploads = table(
        "upload_files",
        *(
            {"asset_id": a, "path": "a.TXT", "size_bytes": 9, "content": c}
            for a, c in texts.items()
        ),
    )
    IngestionRun(warehouse, NOON).from_text_records(uploads)
    before = collect_ingested_tables(warehouse), warehouse[HEALTH_EVENTS].pointer()
    IngestionRun(warehouse, at(days=1)).from_text_records(uploads)
    assert (
        collect_ingested_tables(warehouse),
        warehouse[HEALTH_EVENTS].pointer(),
    ) == before
    assert get_row_counts(warehouse) == (3, 1, 1, 1, 1, 2, 0)
    assert values(
        warehouse[HEALTH_EVENTS].read(), "source_doc_id", "title", "description"
    ) == [("good", "Flu", TEXT)]
    assert values(warehouse.quarantine("documents").read(), "reason") == [
        "no_date",
        "unreadable",
    ]


@pytest.mark.parametrize("announced_first", [True, False])
def test_text_record_event_is_preserved_regardless_of_upload_message_order(
    table, warehouse, announced_first
):
    uploads = table(
        "upload_files",
        {"asset_id": "a", "path": "a.txt", "size_bytes": 9, "content": TEXT.encode()},
    )
    queue = table(
        "queue_messages",
        make_upload_message(1, "a", filename="a.txt", asset_type="other"),
    )
    jobs = [
        lambda: IngestionRun(warehouse, NOON).from_queue(
            queue, table("document_texts")
        ),
        lambda: IngestionRun(warehouse, NOON).from_text_records(uploads),
    ]
    for job in jobs if announced_first else reversed(jobs):
        job()
    report = values(
        ingest.build_ingestion_report(warehouse),
        "status",
        "text_chars",
        "n_medications",
        "has_vector",
    )
    assert report == [("event", len(TEXT), 1, True)]


def test_triage_retrieves_ingested_records_and_articles_without_a_model(
    table, warehouse
):
    texts = [TEXT, "Visit: 2026-05-01. Diagnosis: Sprained leg."]
    uploads = table(
        "upload_files",
        *(
            {"path": "a.txt", "size_bytes": 9, "content": text.encode()}
            for text in texts
        ),
    )
    IngestionRun(warehouse, NOON).from_text_records(uploads)
    build_knowledge_base(
        table("documents", {"text": "Fleas itch."}, {"text": "Rest a sprained leg."}),
        warehouse,
    )

    # Store a vector under a different embedder. If the search included it, the wrong record would rank first.
    question = "Sprained leg again?"
    irrelevant_event_id = (
        warehouse[HEALTH_EVENTS].read().filter("title = 'Flu'").first().event_id
    )
    vector_updates = table(
        "vector_updates", {"corpus": "event", "source_id": irrelevant_event_id}
    )
    upsert_vectors(
        vector_updates.withColumn(
            "embedding", WORD_COUNT_EMBEDDER.embed(F.lit(question))
        ),
        warehouse,
    )

    requests = (
        {"kind": "triage", "query_text": question, "pet_id": pet_id}
        for pet_id in ("x", "y")
    )
    triage_from_warehouse(table("search_requests", *requests), warehouse, k=1)
    (_, same_pet_prompt), (_, other_pet_prompt) = values(
        warehouse[TRIAGE_SESSIONS].read(), "pet_id", "augmented_prompt"
    )
    assert f"[1] Rest a sprained leg.\n\n[2] Sprained leg {texts[1]}" in same_pet_prompt
    assert (
        "[1] Rest a sprained leg." in other_pet_prompt and "[2]" not in other_pet_prompt
    )


def test_upload_ingestion_via_queue_writes_each_event_once(
    table, scans, warehouse, tmp_path
):
    warehouse[HEALTH_EVENTS].append(table("health_events", {"title": "Stored"}))
    filenames = {"good": "a.pdf", "photo": "b.png", "garbled": "c.exe"}
    uploads = table(
        "upload_files",
        *(
            {"asset_id": a, "path": name, "size_bytes": 9}
            for a, name in filenames.items()
        ),
    )
    for _ in range(2):
        IngestionRun(warehouse, NOON).from_uploads(
            uploads, scans, str(tmp_path / "queue")
        )
    assert values(warehouse[HEALTH_EVENTS].read(), "title") == ["Blood panel", "Stored"]
    assert values(warehouse[MEDIA_ASSETS].read(), "asset_id") == ["good", "photo"]


def test_upsert_assets_is_idempotent(table, queue, scans, warehouse):
    assets = warehouse[MEDIA_ASSETS]
    assets.append(
        table(
            "media_assets",
            {"asset_id": "photo", "auto_tags": ["sofa"]},
            {"asset_id": "other"},
        )
    )
    catalogue.upsert_assets(queue, scans, warehouse, NOON)
    before = values(assets.read())
    catalogue.upsert_assets(queue, scans, warehouse, at(days=1))
    assert values(assets.read()) == before
    assert values(assets.read(), "auto_tags") == [None, None, None, ["sofa"]]


def test_documents_stay_in_quarantine_until_recovered(table, warehouse):
    failed_scan = {"asset_id": "a", "ocr_text": "smudge"}
    legible_scan = {"asset_id": "a", "ocr_text": TEXT}
    quarantine = warehouse.quarantine("unrecovered_documents")
    ingest.recover_extractions(table("document_texts", failed_scan), warehouse)
    assert values(quarantine.read(), "item_id", "reason") == [("a", "no_date")]
    outcomes = ingest.recover_extractions(
        table("document_texts", failed_scan, legible_scan), warehouse
    )
    assert values(outcomes, "outcome", "title") == [("rules", "Flu")]
    assert quarantine.read().isEmpty()


def test_log_entries_are_written_or_quarantined_even_with_duplicate_ids(
    table, warehouse
):
    messages = [
        make_log_message(1, "a"),
        make_log_message(2, "a", unit="g"),
        make_log_message(3, "a"),
        make_log_message(4, "b", pet_id=None),
    ]
    for _ in range(2):
        split_log_entries(
            decode_log_entries(table("queue_messages", *messages)), warehouse
        )
    assert values(warehouse[VALID_LOG_ENTRIES].read(), "message_id", "unit") == [
        (1, None),
        (2, "g"),
        (3, None),
    ]
    assert values(warehouse.quarantine("log_entries").read(), "item_id", "reason") == [
        ("4", "pet_id")
    ]


@pytest.mark.parametrize("ingested_first", [True, False])
def test_scored_and_recovered_events_are_stored_once_regardless_of_ingestion_order(
    table, warehouse, ingested_first
):
    # Only two of this reply's four values appear in the text: the date and the first diagnosis.
    partially_grounded_reply = make_extraction_reply(
        diagnoses=[" FLU", "flu", "Gout"], provider_name="Dr. Nobody"
    )
    attempts = [
        ("scored", TEXT, partially_grounded_reply),
        ("rescanned", "2026-06-01", make_extraction_reply()),
        ("rescanned", TEXT, "Sorry"),
        ("by rules", TEXT, None),
        ("by rules", "", partially_grounded_reply),
        ("illegible", "smudge", "Sorry"),
    ]
    scans = table(
        "document_texts",
        *(
            dict(zip(["asset_id", "ocr_text", "model_response"], row))
            for row in attempts
        ),
    )
    asset_ids = ["scored", "rescanned", "by rules", "illegible", "unread"]
    queue = table(
        "queue_messages",
        *(
            make_upload_message(message_id, asset_id)
            for message_id, asset_id in enumerate(asset_ids)
        ),
    )
    events = warehouse[HEALTH_EVENTS]
    events.append(table("health_events", {"title": "Typed in"}))

    if ingested_first:
        IngestionRun(warehouse, NOON).from_queue(queue, scans)
    store_scored_events(queue, scans, warehouse, at(days=1))
    pointer_before_rerun = events.pointer()
    IngestionRun(warehouse, at(days=2)).from_queue(queue, scans)
    store_scored_events(queue, scans, warehouse, at(days=2))

    assert events.pointer() == pointer_before_rerun
    assert values(
        events.read(), "source_doc_id", "title", "extraction_confidence", "created_at"
    ) == [
        (None, "Typed in", None, NOON),
        ("by rules", "Flu", None, at(days=1)),
        ("rescanned", "Blood panel", 1.0, at(days=1)),
        ("scored", "Blood panel", 0.5, NOON if ingested_first else at(days=1)),
    ]
    unscored = values(
        warehouse.quarantine("unscored_documents").read(), "item_id", "reason"
    )
    assert unscored == [("illegible", "no_date"), ("unread", "no_text")]
