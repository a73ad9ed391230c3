"""Tests for the output and idempotency of the warehouse maintenance jobs."""

from itertools import combinations

import pytest

from tests.support import NOON, at, day, stopped_while_writing, values, vector
from vetlake.functions.embeddings import WORD_COUNT_EMBEDDER
from vetlake.operators.lineage import trace_asset_lineage
from vetlake.plans import catalogue, rollup, upkeep, vector_store
from vetlake.plans.triage import log_sessions, run_triage, triage_photos
from vetlake.schemas import (
    DLP_FINDINGS,
    HEALTH_EVENTS,
    MEDIA_ASSETS,
    MEDICATIONS,
    PETS,
    TRIAGE_SESSIONS,
    VECTORS,
)


def test_update_weights_preserves_other_columns_and_rows(table, warehouse):
    pets = table(
        "pets",
        {"pet_id": "x", "breed": "pug", "weight_kg": 1.0},
        {"pet_id": "y", "weight_kg": 2.0},
    )
    logs = table(
        "daily_logs", {"log_type": "weight", "value_numeric": 4500.0, "unit": "g"}
    )
    warehouse[PETS].append(pets)
    upkeep.update_weights(logs, warehouse)
    assert values(warehouse[PETS].read()) == values(pets.replace(1.0, 4.5, "weight_kg"))


def test_refresh_medication_flags_updates_only_stale_rows_and_is_idempotent(
    table, warehouse
):
    medications = warehouse[MEDICATIONS]
    medications.append(
        table(
            "medications", {"is_active": True}, {"is_active": True, "end_date": day(1)}
        )
    )
    assert upkeep.refresh_medication_flags(warehouse, day(2), at(days=2)).count() == 1
    assert upkeep.refresh_medication_flags(warehouse, day(2), at(days=3)).isEmpty()
    assert values(medications.read(), "is_active", "updated_at") == [
        (False, at(days=2)),
        (True, NOON),
    ]


def test_deduplication_removes_retries_and_exact_duplicates_but_distinguishes_null_from_empty(
    table, warehouse
):
    first = {"event_id": "b", "extraction_confidence": 0.0}
    retry = {
        "event_id": "a",
        "extraction_confidence": -0.0,
        "created_at": at(seconds=1.9),
    }
    distinct_events = [
        {**first, "event_id": "c", "notes": ""},
        {**first, "event_id": "d", "diagnoses": []},
    ]
    warehouse[HEALTH_EVENTS].append(
        table("health_events", first, first, retry, retry, *distinct_events)
    )
    removed_df = upkeep.remove_retried_events(warehouse)
    assert values(removed_df, "event_id", "kept_event_id", "delay_seconds") == [
        ("a", "b", 1)
    ]
    assert upkeep.remove_retried_events(warehouse).isEmpty()
    assert values(warehouse[HEALTH_EVENTS].read(), "event_id") == ["b", "c", "d"]


def test_relink_event_sources_updates_only_matched_source_doc_ids(table, warehouse):
    events = table(
        "health_events",
        *({"description": text, "source_doc_id": "gone"} for text in ("found", "lost")),
    )
    offsets = {"early": -1, "also near": 1, "a late one": 2}
    assets = table(
        "media_assets",
        *(
            {"asset_id": a, "ocr_text": "found", "created_at": at(hours=h)}
            for a, h in offsets.items()
        ),
    )
    warehouse[HEALTH_EVENTS].append(events)
    upkeep.relink_event_sources(assets, warehouse)
    result_df = warehouse[HEALTH_EVENTS].read()
    assert values(result_df, "source_doc_id") == ["also near", "gone"]
    assert values(result_df.drop("source_doc_id")) == values(
        events.drop("source_doc_id")
    )


def test_embedding_ids_are_written_back_once(table, warehouse):
    warehouse[MEDIA_ASSETS].append(
        table(
            "media_assets",
            {"asset_id": "a", "caption": "kept"},
            {"embedding_id": "unknown"},
        )
    )
    updates = table(
        "vector_updates",
        {
            "embedding_id": "v",
            "corpus": "photo",
            "source_id": "a",
            "embedding": vector(1),
        },
    )
    for n_changed in (1, 0):
        links = catalogue.link_embeddings(updates, table("health_events"), warehouse)
        assert links.filter("changed").count() == n_changed
    assert values(warehouse[MEDIA_ASSETS].read(), "embedding_id", "caption") == [
        ("unknown", None),
        ("v", "kept"),
    ]


def test_lineage_counts_sessions_once_per_asset_when_embedding_ids_are_reused(table):
    owners = {
        "reused": "abc",
        "also reused": "ab",
        "a's": "a",
        "a's other": "a",
        "d's": "d",
    }
    updates = (
        {"embedding_id": key, "corpus": "photo", "source_id": asset}
        for key in owners
        for asset in owners[key]
    )
    retrieved = [list(ids) for size in range(4) for ids in combinations(owners, size)]
    sessions = table(
        "triage_sessions", *({"retrieved_doc_ids": ids} for ids in retrieved)
    )
    assets = table("media_assets", *({"asset_id": asset} for asset in "abcde"))
    lineage_df = trace_asset_lineage(
        assets, table("health_events"), table("vector_updates", *updates), sessions
    )
    expected = [
        (asset, sum(any(asset in owners[key] for key in ids) for ids in retrieved))
        for asset in "abcde"
    ]
    assert values(lineage_df, "asset_id", "n_sessions") == expected


def test_dlp_scan_saves_each_finding_once_without_redacting(table, warehouse):
    # The email addresses are synthetic.
    text = "a@b.example and a@b.example"
    warehouse[MEDIA_ASSETS].append(
        table(
            "media_assets",
            {"ocr_text": text},
            {"dlp_scanned": True, "dlp_findings": "{}"},
        )
    )
    for _ in range(2):
        catalogue.scan_catalogue(warehouse)
    assert values(warehouse[DLP_FINDINGS].read(), "info_type", "match_no") == [
        ("EMAIL_ADDRESS", 1),
        ("EMAIL_ADDRESS", 2),
    ]
    assert values(
        warehouse[MEDIA_ASSETS].read(), "dlp_scanned", "dlp_findings", "ocr_text"
    ) == [
        (False, None, None),
        (True, '{"EMAIL_ADDRESS":2}', text),
    ]


def test_daily_summary_handles_late_and_duplicate_logs_after_interrupted_write(
    table, warehouse
):
    meal = {"log_id": "a", "log_type": "feeding", "value_numeric": 50.0, "unit": "g"}
    late_meal = {**meal, "log_id": "b", "created_at": at(days=30)}
    rollup.merge_logs_into_summary(
        table("daily_logs", meal, {"pet_id": "y"}), warehouse
    )
    second_batch = table("daily_logs", meal, late_meal, late_meal)
    with stopped_while_writing("daily_summary"):
        rollup.merge_logs_into_summary(second_batch, warehouse)
    for _ in range(2):
        rollup.merge_logs_into_summary(second_batch, warehouse)
    assert values(warehouse[rollup.DAILY_SUMMARY].read()) == [
        ("x", day(0), 2, 2, 0, 100.0, 1),
        ("y", day(0), 1, 0, 0, None, 0),
    ]


def test_invalid_vectors_are_quarantined_once_and_do_not_overwrite_valid_ones(
    table, warehouse
):
    updates = table(
        "vector_updates",
        {"embedding": vector(1)},
        {"embedding": vector(), "updated_at": at(days=1)},
    )
    for _ in range(2):
        vector_store.upsert_vectors(updates, warehouse)
    assert values(warehouse[VECTORS].read(), "embedding") == [vector(1)]
    assert values(
        warehouse.quarantine("vector_updates").read(), "item_id", "reason"
    ) == [("1", "all_zero")]


def test_build_knowledge_base_applies_edits_and_is_idempotent(table, warehouse):
    store = warehouse[vector_store.KNOWLEDGE_CHUNKS.made_by(WORD_COUNT_EMBEDDER.name)]

    def build(*texts):
        articles = table("documents", *({"text": text} for text in texts))
        vector_store.build_knowledge_base(articles, warehouse, size=3, overlap=0)
        return sorted(store.read().inputFiles())

    assert build("aaabbbccc", "zzz") == build("aaabbbccc", "zzz")
    build("aaazzz")
    assert values(store.read(), "doc_id", "chunk_no", "chunk_text") == [
        (0, 0, "aaa"),
        (0, 1, "zzz"),
        (1, 0, "zzz"),
    ]
    assert store.read().select("chunk_text", "embedding").distinct().count() == 2


@pytest.fixture
def requests(table):
    # The question and model response are synthetic.
    response = '{"urgency_level": "urgent"}'
    question = {
        "request_id": "q",
        "kind": "triage",
        "query_text": "Why?",
        "embedding": vector(1),
        "model_response": response,
    }
    return table(
        "search_requests",
        question,
        question,
        {"request_id": "unanswered", "kind": "triage"},
    )


def test_triage_scopes_retrieval_to_pet_and_logs_each_session_once(
    table, requests, warehouse
):
    chunks = table(
        "kb_chunks",
        *(
            {"chunk_text": f"Fact {slope}", "embedding": vector(1, slope)}
            for slope in (1, 0)
        ),
    )
    events = table(
        "health_events",
        {"title": "Own", "description": "record"},
        {"pet_id": "other", "title": "Foreign"},
    )
    updates = table(
        "vector_updates",
        {
            "embedding_id": "own",
            "corpus": "event",
            "source_id": "0",
            "pet_id": "other",
            "embedding": vector(0, 1),
        },
        {
            "embedding_id": "foreign",
            "corpus": "event",
            "source_id": "1",
            "pet_id": "x",
            "embedding": vector(1),
        },
    )
    for _ in range(2):
        run_triage(requests, chunks, updates, events, warehouse, k=1)
    answered, unanswered = (
        warehouse[TRIAGE_SESSIONS].read().orderBy("session_id").collect()
    )
    assert (answered.retrieved_doc_ids, answered.retrieval_score_avg) == (
        ["1", "own"],
        0.5,
    )
    assert "[1] Fact 0\n\n[2] Own record\n\nQuestion: Why?" in answered.augmented_prompt
    assert answered.urgency_level == "urgent" and "urgent" in answered.model_response
    assert (unanswered.retrieved_doc_ids, unanswered.urgency_level) == ([], None)


def test_photo_triage_scopes_retrieval_to_pet_and_logs_each_question_once(
    table, warehouse
):
    photo = {"asset_type": "photo", "storage_uri": "store://paw.jpg"}
    assets = table(
        "media_assets",
        {**photo, "asset_id": "paw", "embedding_id": "p"},
        {**photo, "asset_id": "blurred"},
    )
    chunks = table(
        "kb_chunks",
        *(
            {"chunk_text": f"Fact {slope}", "embedding": vector(3, slope)}
            for slope in (9, 4)
        ),
    )
    updates = table(
        "vector_updates",
        {"embedding_id": "p", "corpus": "photo", "embedding": vector(1)},
        {
            "embedding_id": "own",
            "corpus": "event",
            "source_id": "0",
            "embedding": vector(4, 3),
        },
    )
    # The questions and model response are synthetic.
    queries = table(
        "photo_questions",
        *[{"question_id": 0, "asset_id": "paw", "query_text": "Swollen?"}] * 2,
        {
            "asset_id": "paw",
            "pet_id": "other",
            "model_response": '{"urgency_level": "monitor"}',
        },
        {"asset_id": "blurred"},
    )
    for _ in range(2):
        photos = triage_photos(
            queries,
            assets,
            chunks,
            updates,
            table("health_events", {"title": "Cut"}),
            warehouse,
            k=1,
        )

    assert values(photos, "session_id", "photo_status") == [
        ("0", "ok"),
        ("2", "no_photo"),
        ("3", "no_vector"),
    ]
    same_pet, other_pet, no_vector = (
        warehouse[TRIAGE_SESSIONS].read().orderBy("session_id").collect()
    )
    assert (same_pet.retrieved_doc_ids, same_pet.retrieval_score_avg) == (
        ["1", "own"],
        pytest.approx((0.6 + 0.8) / 2),
    )
    assert (
        "[1] Fact 4\n\n[2] Cut\n\nQuestion: Photo: store://paw.jpg\nSwollen?"
        in same_pet.augmented_prompt
    )
    assert (
        other_pet.user_query,
        other_pet.retrieved_doc_ids,
        other_pet.urgency_level,
    ) == ("", [], "monitor")
    assert (
        "paw.jpg" not in other_pet.augmented_prompt
        and no_vector.retrieved_doc_ids == []
    )


def test_sessions_are_appended_to_the_audit_log_once(table, requests, warehouse):
    warehouse[TRIAGE_SESSIONS].append(
        table("triage_sessions", {"session_id": "unanswered", "model_response": "old"})
    )
    assert values(log_sessions(requests, warehouse), "session_id") == ["q"]
    assert log_sessions(requests, warehouse).isEmpty()
    assert values(warehouse[TRIAGE_SESSIONS].read(), "model_response") == [
        "old",
        '{"urgency_level": "urgent"}',
    ]
