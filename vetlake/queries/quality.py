"""Data quality, repair and monitoring queries for the warehouse."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetlake.operators import identity, lineage, monitoring, quality
from vetlake.plans import upkeep
from vetlake.queries.defaults import AS_OF, NOW, WarehouseLocation, open_warehouse
from vetlake.schemas import HEALTH_EVENTS, MEDIA_ASSETS, MEDICATIONS, PETS
from vetlake.sources.folder import SourceFolder

EDITS_FROM = datetime(2026, 1, 1, tzinfo=UTC)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values, duplicate keys, invalid enum values and orphaned foreign keys in the six core tables."""
    return quality.build_quality_report(SourceFolder(spark, data_dir))


def merge_pet_registry(
    spark: SparkSession,
    data_dir: str,
    location: WarehouseLocation = None,
    second_load_from: datetime = EDITS_FROM,
) -> DataFrame:
    """Upsert pet registrations and updates in two batches and return the registry, with one row per pet."""
    source = SourceFolder(spark, data_dir)
    warehouse = open_warehouse(source, location)
    is_first_batch = F.col("updated_at") < second_load_from
    for batch_filter in (is_first_batch, ~is_first_batch):
        upkeep.merge_pets(source["pets"].filter(batch_filter), warehouse)
    return warehouse[PETS].read()


def resolve_pet_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each pet ID to a canonical ID that serves as the join key for all records of the same animal."""
    return identity.resolve_pet_identities(SourceFolder(spark, data_dir)["pets"])


def refresh_medication_flags(
    spark: SparkSession,
    data_dir: str,
    location: WarehouseLocation = None,
    as_of: date = AS_OF,
    now: datetime = NOW,
) -> DataFrame:
    """Update each stored prescription's ``is_active`` flag from its date range and return the corrected rows."""
    source = SourceFolder(spark, data_dir)
    corrected_df = upkeep.refresh_medication_flags(
        open_warehouse(source, location, MEDICATIONS), as_of, now
    )
    return corrected_df.select(
        "medication_id", "pet_id", "start_date", "end_date", "is_active", "updated_at"
    )


def remove_retried_events(
    spark: SparkSession, data_dir: str, location: WarehouseLocation = None
) -> DataFrame:
    """Delete duplicate events that retried writes created under new IDs and return the removed duplicates."""
    source = SourceFolder(spark, data_dir)
    return upkeep.remove_retried_events(open_warehouse(source, location, HEALTH_EVENTS))


def event_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event joined to its source document, if it has one."""
    source = SourceFolder(spark, data_dir)
    return lineage.event_sources(source["health_events"], source["media_assets"])


def relink_event_sources(
    spark: SparkSession, data_dir: str, location: WarehouseLocation = None
) -> DataFrame:
    """Repair empty or broken source document references and return the match result for each affected event."""
    source = SourceFolder(spark, data_dir)
    warehouse = open_warehouse(source, location, HEALTH_EVENTS)
    stored_assets_df = warehouse[MEDIA_ASSETS].read()
    assets_df = stored_assets_df.unionByName(
        source["media_assets"].join(stored_assets_df, "asset_id", "left_anti")
    )
    return upkeep.relink_event_sources(assets_df, warehouse)


def reconcile_vector_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return discrepancies between the vector index and the warehouse, which are written separately."""
    source = SourceFolder(spark, data_dir)
    return lineage.reconcile_vector_index(
        source["vector_updates"], source["health_events"], source["media_assets"]
    )


def trace_asset_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each asset to the events and vectors derived from it and the triage sessions that used them."""
    source = SourceFolder(spark, data_dir)
    return lineage.trace_asset_lineage(
        source["media_assets"],
        source["health_events"],
        source["vector_updates"],
        source["triage_sessions"],
    )


def ingestion_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily counts of received, rejected and retried uploads, along with document processing latency."""
    source = SourceFolder(spark, data_dir)
    return monitoring.compute_ingestion_metrics(
        source["queue_messages"], source["document_texts"]
    )


def active_pet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct active pets per day and over a trailing 30-day window."""
    source = SourceFolder(spark, data_dir)
    return monitoring.active_pet_counts(
        source["daily_logs"], source["media_assets"], source["triage_sessions"]
    )
