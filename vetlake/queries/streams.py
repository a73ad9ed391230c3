"""Queries that replay stored tables through the streaming jobs, stopping and restarting each job mid-stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vetlake.plans.ingest import build_ingestion_report
from vetlake.plans.log_entries import QUEUED_LOGS
from vetlake.queries.defaults import WarehouseLocation, open_warehouse
from vetlake.schemas import DAILY_LOGS, VECTORS
from vetlake.sources.folder import SourceFolder
from vetlake.streaming import logs, triage, uploads, vectors
from vetlake.streaming.runner import replay


def stream_upload_events(
    spark: SparkSession, data_dir: str, location: WarehouseLocation = None
) -> DataFrame:
    """Consume the upload queue into a durable inbox table and return its contents."""
    source = SourceFolder(spark, data_dir)
    warehouse = open_warehouse(source, location)
    replay(uploads.consume_into_inbox, source, ["queue_messages"], warehouse)
    return warehouse[uploads.INBOX].read()


def stream_ingest_documents(
    spark: SparkSession, data_dir: str, location: WarehouseLocation = None
) -> DataFrame:
    """Ingest documents from the message and scan streams and return the per-asset ingestion report."""
    source = SourceFolder(spark, data_dir)
    warehouse = open_warehouse(source, location)
    replay(
        uploads.ingest_continuously,
        source,
        ["queue_messages", "document_texts"],
        warehouse,
    )
    return build_ingestion_report(warehouse)


def stream_stalled_uploads(
    spark: SparkSession, data_dir: str, location: WarehouseLocation = None
) -> DataFrame:
    """Join the upload and scan streams and return the PDFs that produced no OCR text within 30 minutes."""
    source = SourceFolder(spark, data_dir)
    warehouse = open_warehouse(source, location)
    replay(
        uploads.watch_stalled_uploads,
        source,
        ["queue_messages", "document_texts"],
        warehouse,
    )
    return warehouse[uploads.STALLED_UPLOADS].read().drop("due_at")


def stream_daily_logs(
    spark: SparkSession, data_dir: str, location: WarehouseLocation = None
) -> DataFrame:
    """Stream log entries from the queue into the daily logs table and return the inserted rows."""
    source = SourceFolder(spark, data_dir)
    warehouse = open_warehouse(source, location, DAILY_LOGS)
    logs_table = warehouse[DAILY_LOGS]
    replay(logs.consume_log_entries, source, ["queue_messages"], warehouse)
    return logs_table.matching(warehouse[QUEUED_LOGS].read().select("log_id"))


def stream_symptom_episodes(
    spark: SparkSession, data_dir: str, location: WarehouseLocation = None
) -> DataFrame:
    """Sessionise each pet's stream of symptom logs into episodes and return the episodes."""
    source = SourceFolder(spark, data_dir)
    warehouse = open_warehouse(source, location)
    replay(logs.track_symptom_episodes, source, ["daily_logs"], warehouse)
    return warehouse[logs.SYMPTOM_EPISODES].read()


def stream_vector_upserts(
    spark: SparkSession, data_dir: str, location: WarehouseLocation = None
) -> DataFrame:
    """Upsert streaming vector updates into the vector store and return its contents."""
    source = SourceFolder(spark, data_dir)
    warehouse = open_warehouse(source, location)
    replay(vectors.apply_vector_updates, source, ["vector_updates"], warehouse)
    return warehouse[VECTORS].read()


def stream_triage_monitor(
    spark: SparkSession, data_dir: str, location: WarehouseLocation = None
) -> DataFrame:
    """Aggregate the triage session stream over sliding windows and return each window's metrics and alert flag."""
    source = SourceFolder(spark, data_dir)
    warehouse = open_warehouse(source, location)
    replay(triage.monitor_triage, source, ["triage_sessions"], warehouse)
    return warehouse[triage.TRIAGE_WINDOWS].read()
