"""Triage text and photo symptom questions and record the sessions in the audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetlake.functions.embeddings import WORD_COUNT_EMBEDDER, Embedder, has_word
from vetlake.operators.models import ModelSpec
from vetlake.operators.triage import (
    assemble_context,
    parse_answers,
    photo_questions,
    prepare_triage_questions,
)
from vetlake.operators.vectors import stored_event_text
from vetlake.plans.model_calls import run_cached_inference
from vetlake.plans.vector_store import KNOWLEDGE_CHUNKS
from vetlake.schemas import HEALTH_EVENTS, TRIAGE_SESSIONS, VECTORS
from vetlake.sources.scratch import materialise, staged
from vetlake.sources.warehouse import Warehouse


def run_triage(
    requests: DataFrame,
    chunks: DataFrame,
    vector_updates: DataFrame,
    events: DataFrame,
    warehouse: Warehouse,
    k: int = 5,
    model: ModelSpec | None = None,
) -> None:
    """Retrieve context, build a prompt, and parse and log the response for each question not yet in the audit log.

    Each question retrieves the top ``k`` knowledge chunks and the top ``k`` records for its pet. ``model`` generates
    the responses; if it is omitted, those supplied in ``requests`` are used. A session without a valid response is
    still logged, with null urgency, and model errors are written to the ``unanswered_questions`` quarantine.
    """
    with staged(
        _filter_unlogged(prepare_triage_questions(requests), warehouse)
    ) as questions:
        _answer_and_log_sessions(
            assemble_context(questions, chunks, vector_updates, events, k),
            warehouse,
            model,
        )


def triage_from_warehouse(
    requests: DataFrame,
    warehouse: Warehouse,
    k: int = 5,
    embedder: Embedder = WORD_COUNT_EMBEDDER,
    model: ModelSpec | None = None,
) -> None:
    """Like ``run_triage``, but retrieve from the stored records and knowledge chunks embedded with ``embedder``.

    Questions are re-embedded with ``embedder``, ignoring any supplied vectors. Ties between equally similar records
    are broken by asset ID.
    """
    chunks, vectors = (
        warehouse[spec.made_by(embedder.name)].read()
        for spec in (KNOWLEDGE_CHUNKS, VECTORS)
    )
    events = warehouse[HEALTH_EVENTS].read().filter(has_word(stored_event_text()))
    unlogged = _filter_unlogged(
        prepare_triage_questions(requests.drop("embedding")), warehouse
    )
    with staged(
        unlogged.withColumn("embedding", embedder.embed(F.col("user_query")))
    ) as questions:
        _answer_and_log_sessions(
            assemble_context(
                questions, chunks, vectors, events, k, ties_by=["source_doc_id"]
            ),
            warehouse,
            model,
        )


def triage_photos(
    requests: DataFrame,
    assets: DataFrame,
    chunks: DataFrame,
    vector_updates: DataFrame,
    events: DataFrame,
    warehouse: Warehouse,
    k: int = 5,
    model: ModelSpec | None = None,
) -> DataFrame:
    """Like ``run_triage``, for questions about a photo. Return each session's ``asset_id`` and ``photo_status``."""
    questions = materialise(photo_questions(requests, assets, vector_updates))
    with staged(_filter_unlogged(questions, warehouse)) as unlogged:
        _answer_and_log_sessions(
            assemble_context(unlogged, chunks, vector_updates, events, k),
            warehouse,
            model,
        )
    return questions.select("session_id", "asset_id", "photo_status")


def log_sessions(requests: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append answered questions that are not yet in the audit log, with their raw responses, and return them."""
    sessions = parse_answers(
        _filter_unlogged(prepare_triage_questions(requests), warehouse)
    )
    warehouse[TRIAGE_SESSIONS].append(sessions)
    return sessions


def _filter_unlogged(questions: DataFrame, warehouse: Warehouse) -> DataFrame:
    return warehouse[TRIAGE_SESSIONS].unstored(questions)


def _answer_and_log_sessions(
    sessions: DataFrame, warehouse: Warehouse, model: ModelSpec | None
) -> None:
    with staged(sessions.drop("context_texts")) as staged_sessions:
        if model:
            prompts = staged_sessions.select("session_id", "augmented_prompt")
            responses = run_cached_inference(
                prompts,
                model,
                "augmented_prompt",
                "string",
                warehouse,
                "unanswered_questions",
            )
            questions = staged_sessions.drop(
                "model_response", "model_version", "latency_ms"
            )
            staged_sessions = questions.join(
                responses.withColumnRenamed("answer", "model_response"), "session_id"
            )
        warehouse[TRIAGE_SESSIONS].append(parse_answers(staged_sessions))
