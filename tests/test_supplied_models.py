"""Tests for jobs that run inference with a user-supplied model. All models, files and transcripts are synthetic."""

import json

from pyspark.sql import functions as F

from tests.support import (
    NOON,
    at,
    day,
    make_extraction_reply,
    stopped_while_writing,
    values,
    vector,
)
from vetlake.operators.models import ModelSpec, apply_model
from vetlake.plans import enrichment
from vetlake.plans.ingest import IngestionRun
from vetlake.plans.triage import run_triage
from vetlake.plans.vector_store import upsert_vectors
from vetlake.schemas import (
    DAILY_LOGS,
    HEALTH_EVENTS,
    MEDIA_ASSETS,
    TRIAGE_SESSIONS,
    VECTORS,
)


def make_stub_model(predict_fn):
    return ModelSpec(
        "test",
        load=lambda: lambda inputs: list(map(predict_fn, inputs)),
        retry_seconds=0,
    )


def test_apply_model_batches_inputs_and_retries_transient_failures(spark):
    def load():
        calls = []

        def predict(inputs):
            calls.append(inputs)
            if len(calls) <= 2:
                raise TimeoutError
            return [len(inputs)] * len(inputs)

        return predict

    model = ModelSpec("test", load, batch_size=3, retries=2, retry_seconds=0)
    result_df = apply_model(
        spark.range(5, numPartitions=1), model, F.col("id"), "int", keep=["id"]
    )
    assert values(result_df, "id", "answer", "error") == [
        (0, 3, None),
        (1, 3, None),
        (2, 3, None),
        (3, 2, None),
        (4, 2, None),
    ]


def test_invalid_input_or_prediction_does_not_fail_the_batch(spark):
    model = make_stub_model(
        lambda number: "not a number" if number == 3 else 6 // number
    )
    result_df = apply_model(
        spark.range(4, numPartitions=1), model, F.col("id"), "int", keep=["id"]
    )
    outcomes = [
        (answer, error and error.split(":")[0])
        for _, answer, error in values(result_df, "id", "answer", "error")
    ]
    assert outcomes == [
        (None, "ZeroDivisionError"),
        (6, None),
        (3, None),
        (None, "ArrowInvalid"),
    ]


def test_pdf_ocr_extraction_and_ingestion_retry_only_failed_items(
    table, warehouse, tmp_path
):
    uploads = table(
        "upload_files",
        *(
            {"asset_id": a, "path": "r.pdf", "size_bytes": 1, "content": a.encode()}
            for a in "ab"
        )
    )
    fields = [{"type": "diagnosis", "value": "Flu", "confidence": 0.5}]
    enrichment.run_pdf_ocr(
        uploads,
        make_stub_model(
            {b"a": {"ocr_text": "first try", "fields": fields}}.__getitem__
        ),
        warehouse,
        NOON,
    )
    assert values(warehouse.quarantine("unread_pdfs").read(), "item_id", "reason") == [
        ("b", "model_error")
    ]

    enrichment.run_pdf_ocr(
        uploads,
        make_stub_model(lambda content: {"ocr_text": "second try"}),
        warehouse,
        NOON,
    )
    ocr_df = warehouse[enrichment.PDF_OCR_RESULTS].read()
    assert values(ocr_df, "asset_id", "ocr_text", "fields") == [
        ("a", "first try", fields),
        ("b", "second try", None),
    ]
    assert warehouse.quarantine("unread_pdfs").read().isEmpty()

    reply = make_extraction_reply()
    enrichment.extract_records(
        ocr_df,
        make_stub_model(lambda prompt: reply if "first try" in prompt else "?"),
        warehouse,
    )
    enrichment.extract_records(ocr_df, make_stub_model(lambda prompt: reply), warehouse)
    scans = enrichment.load_scans_with_responses(warehouse, "test")
    IngestionRun(warehouse, NOON).from_uploads(uploads, scans, str(tmp_path / "queue"))
    assert values(warehouse[HEALTH_EVENTS].read(), "source_doc_id", "description") == [
        ("a", "first try")
    ]


def test_embed_records_reuses_embedding_ids_and_writes_to_per_model_table(
    table, warehouse
):
    existing = {
        "embedding_id": "old",
        "corpus": "event",
        "source_id": "0",
        "embedding": vector(9),
    }
    upsert_vectors(table("vector_updates", existing), warehouse)
    events = table("health_events", {"title": "a"}, {"title": "bb"})
    chunks = table("kb_chunks", {"embedding_id": "chunk", "chunk_text": "ccc"})
    enrichment.embed_records(
        events,
        chunks,
        make_stub_model(lambda text: [len(text)] + [0] * 63),
        warehouse,
        at(days=1),
    )
    stored = values(
        warehouse[VECTORS.made_by("test")].read(),
        "embedding",
        "corpus",
        F.substring("embedding_id", 1, 3),
    )
    assert values(warehouse[VECTORS].read(), "embedding") == [vector(9)]
    assert stored == [
        (vector(1), "event", "old"),
        (vector(2), "event", "vec"),
        (vector(3), "kb", "chu"),
    ]


def test_photos_are_captioned_catalogued_and_embedded_once(table, warehouse):
    uploads = table(
        "upload_files",
        *(
            {"path": name, "size_bytes": 1, "content": b"."}
            for name in ("a.jpg", "b.pdf")
        )
    )
    output = {
        "caption": "Asleep",
        "auto_tags": ["sofa"],
        "taken_at": at(days=-3),
        "embedding": vector(1),
    }
    enrichment.describe_media(
        uploads, make_stub_model(lambda content: output), warehouse, NOON
    )
    enrichment.describe_media(
        uploads,
        make_stub_model(lambda content: {**output, "caption": "Again"}),
        warehouse,
        NOON,
    )
    vectors_df = warehouse[VECTORS.made_by("test")].read()
    [embedding_id] = values(
        vectors_df.filter("corpus = 'photo' AND source_id = '0'"), "embedding_id"
    )
    asset_rows = values(
        warehouse[MEDIA_ASSETS].read(),
        "caption",
        "auto_tags",
        "taken_at",
        "embedding_id",
    )
    assert asset_rows == [("Asleep", ["sofa"], at(days=-3), embedding_id)]


def test_voice_memo_produces_one_log_per_sentence(table, warehouse):
    uploads = table(
        "upload_files", {"path": "memo.M4A", "size_bytes": 1, "content": b"."}
    )
    transcript = (
        "Rex weighs 4.2 kilos. Ate 2 cups yesterday! Coughing a lot. The gate was open."
    )
    for _ in range(2):
        enrichment.transcribe_voice_memos(
            uploads, make_stub_model(lambda content: transcript), warehouse
        )
    assert values(
        warehouse[DAILY_LOGS].read(),
        "log_type",
        "value_numeric",
        "unit",
        "log_date",
        "source",
    ) == [
        ("feeding", 2.0, "cups", day(-1), "voice"),
        ("note", None, None, day(0), "voice"),
        ("symptom", None, None, day(0), "voice"),
        ("weight", 4.2, "kg", day(0), "voice"),
    ]


def test_triage_logs_model_responses_and_failures(table, warehouse):
    def predict(prompt):
        if "Unanswerable" in prompt:
            raise TimeoutError
        return json.dumps(
            {
                "urgency_level": "monitor",
                "recommended_action": "Rest." if "Rest helps" in prompt else None,
            }
        )

    questions = (
        {"kind": "triage", "query_text": text, "embedding": vector(1)}
        for text in ("Limping?", "Unanswerable")
    )
    chunks = table("kb_chunks", {"chunk_text": "Rest helps", "embedding": vector(1)})
    history = table("vector_updates"), table("health_events")
    run_triage(
        table("search_requests", *questions),
        chunks,
        *history,
        warehouse,
        model=make_stub_model(predict)
    )
    sessions_df = warehouse[TRIAGE_SESSIONS].read()
    assert values(
        sessions_df,
        "user_query",
        "urgency_level",
        "recommended_action",
        "model_version",
    ) == [
        ("Limping?", "monitor", "Rest.", "test"),
        ("Unanswerable", None, None, "test"),
    ]
    assert values(warehouse.quarantine("unanswered_questions").read()) == [
        ("1", "model_error", "TimeoutError: ")
    ]


def test_cached_predictions_are_reused_after_failed_write(table, warehouse):
    uploads = table("upload_files", {"path": "r.pdf", "size_bytes": 1, "content": b"."})
    with stopped_while_writing("pdf_readings"):
        enrichment.run_pdf_ocr(
            uploads,
            make_stub_model(lambda content: {"ocr_text": "paid for"}),
            warehouse,
            NOON,
        )
    enrichment.run_pdf_ocr(
        uploads,
        make_stub_model(lambda content: {"ocr_text": "paid twice"}),
        warehouse,
        NOON,
    )
    assert values(warehouse[enrichment.PDF_OCR_RESULTS].read(), "ocr_text") == [
        "paid for"
    ]


def test_unprocessable_files_are_quarantined_with_reason(table, warehouse):
    empty = ({"path": name, "size_bytes": 1} for name in ("a.pdf", "b.jpg", "c.m4a"))
    uploads = table(
        "upload_files",
        *empty,
        {"path": "d.m4a", "size_bytes": 2**30, "content": b"."},
        {"path": "e.m4a"}
    )
    enrichment.run_pdf_ocr(uploads, make_stub_model(str), warehouse, NOON)
    enrichment.describe_media(uploads, make_stub_model(str), warehouse, NOON)
    enrichment.transcribe_voice_memos(uploads, make_stub_model(str), warehouse)
    assert values(warehouse.quarantined(), "payload", "subject", "reason") == [
        ("a.pdf", "unread_pdfs", "no_content"),
        ("b.jpg", "undescribed_media", "no_content"),
        ("c.m4a", "unheard_memos", "no_content"),
        ("d.m4a", "unheard_memos", "too_large"),
        ("e.m4a", "unheard_memos", "not_found"),
    ]
