"""Queries for symptom triage and analytics on the triage audit log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from vetlake.functions.embeddings import WORD_COUNT_EMBEDDER
from vetlake.operators import triage, triage_audit
from vetlake.plans import triage as triage_jobs
from vetlake.plans.ingest import IngestionRun
from vetlake.plans.vector_store import store_chunks
from vetlake.queries.defaults import NOW, WarehouseLocation, open_warehouse
from vetlake.schemas import MEDIA_ASSETS, TRIAGE_SESSIONS
from vetlake.session import run_concurrently
from vetlake.sources.folder import SourceFolder
from vetlake.sources.scratch import materialise

_ADVICE_COLUMNS = ("urgency_level", "parsed_causes", "recommended_action")


def assemble_triage_context(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Build each question's prompt from the top-k knowledge chunks and the pet's own top-k health records."""
    source = SourceFolder(spark, data_dir)
    questions_df = materialise(
        triage.prepare_triage_questions(source["search_requests"])
    )
    context_df = triage.assemble_context(
        questions_df,
        source["kb_chunks"],
        source["vector_updates"],
        source["health_events"],
        k,
    )
    return context_df.select(
        "session_id", "retrieved_doc_ids", "context_texts", "augmented_prompt"
    )


def run_triage(
    spark: SparkSession, data_dir: str, location: WarehouseLocation = None, k: int = 5
) -> DataFrame:
    """Run retrieval, prompting and response parsing for every question, then write and return the audit log."""
    source = SourceFolder(spark, data_dir)
    warehouse = open_warehouse(source, location)
    triage_jobs.run_triage(
        source["search_requests"],
        source["kb_chunks"],
        source["vector_updates"],
        source["health_events"],
        warehouse,
        k,
    )
    sessions_df = warehouse[TRIAGE_SESSIONS].read()
    return sessions_df.select(
        "session_id",
        "pet_id",
        "retrieved_doc_ids",
        "retrieval_score_avg",
        *_ADVICE_COLUMNS,
    )


def ingest_to_triage(
    spark: SparkSession,
    data_dir: str,
    location: WarehouseLocation = None,
    k: int = 5,
    now: datetime = NOW,
) -> DataFrame:
    """Ingest queued records and knowledge chunks with the same embedder, then triage every question against them.

    Return each logged session with the IDs of the knowledge chunks and source documents it retrieved.
    """
    source = SourceFolder(spark, data_dir)
    warehouse = open_warehouse(source, location)
    chunks_df = source.spread("kb_chunks").withColumnRenamed("article_id", "doc_id")
    run_concurrently(
        spark,
        lambda: IngestionRun(warehouse, now, WORD_COUNT_EMBEDDER).from_queue(
            source["queue_messages"], source["document_texts"]
        ),
        lambda: store_chunks(
            chunks_df, chunks_df.select("embedding_id"), warehouse, WORD_COUNT_EMBEDDER
        ),
    )
    triage_jobs.triage_from_warehouse(
        source["search_requests"], warehouse, k, WORD_COUNT_EMBEDDER
    )
    sessions_df = triage.split_retrieved_sources(
        warehouse[TRIAGE_SESSIONS].read(), warehouse[MEDIA_ASSETS].read()
    )
    output_columns = [
        "knowledge_ids",
        "source_doc_ids",
        "retrieval_score_avg",
        "urgency_level",
    ]
    return sessions_df.select("session_id", "pet_id", *output_columns)


def triage_from_photo(
    spark: SparkSession, data_dir: str, location: WarehouseLocation = None, k: int = 5
) -> DataFrame:
    """Triage each photo question, using the photo's embedding as the query vector, and return the sessions."""
    source = SourceFolder(spark, data_dir)
    warehouse = open_warehouse(source, location)
    table_names = (
        "photo_questions",
        "media_assets",
        "kb_chunks",
        "vector_updates",
        "health_events",
    )
    photos_df = triage_jobs.triage_photos(
        *(source[name] for name in table_names), warehouse, k
    )
    sessions_df = (
        warehouse[TRIAGE_SESSIONS]
        .read()
        .join(photos_df.withColumnRenamed("photo_status", "status"), "session_id")
    )
    retrieval_columns = ["status", "retrieved_doc_ids", "retrieval_score_avg"]
    return sessions_df.select(
        "session_id", "pet_id", "asset_id", *retrieval_columns, *_ADVICE_COLUMNS
    )


def build_triage_sessions(
    spark: SparkSession, data_dir: str, location: WarehouseLocation = None
) -> DataFrame:
    """Parse the model responses to new questions, append the sessions to the audit log and return the new rows."""
    source = SourceFolder(spark, data_dir)
    warehouse = open_warehouse(source, location, TRIAGE_SESSIONS)
    new_sessions_df = triage_jobs.log_sessions(source["search_requests"], warehouse)
    return new_sessions_df.select(
        "session_id",
        "pet_id",
        "created_at",
        "user_query",
        "status",
        *_ADVICE_COLUMNS,
        "model_version",
        "latency_ms",
    )


def triage_audit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate triage volume, latency and retrieval score by day, model version and urgency level."""
    return triage_audit.compute_audit_stats(
        SourceFolder(spark, data_dir)["triage_sessions"]
    )


def triage_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate median and tail latency by month and model version."""
    return triage_audit.compute_latency_percentiles(
        SourceFolder(spark, data_dir)["triage_sessions"]
    )


def triage_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions followed by a health event within seven days, and those where it confirmed a suggested cause."""
    source = SourceFolder(spark, data_dir)
    return triage_audit.compute_follow_up_stats(
        source["triage_sessions"], source["health_events"]
    )


def audit_triage_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the documents each past session retrieved, flagging unknown IDs and other pets' records."""
    source = SourceFolder(spark, data_dir)
    return triage_audit.audit_retrieval(
        source["triage_sessions"], source["kb_chunks"], source["vector_updates"]
    )


def knowledge_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute triage usage statistics for each knowledge article, including articles that were never retrieved."""
    source = SourceFolder(spark, data_dir)
    return triage_audit.compute_knowledge_usage(
        source["kb_chunks"], source["triage_sessions"]
    )
