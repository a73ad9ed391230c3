"""Daily warehouse pipeline: load, ingest, scan for PII, run maintenance, and load again."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetlake.operators.groups import union_all
from vetlake.operators.messages import decode_log_entries
from vetlake.plans import upkeep
from vetlake.plans.catalogue import scan_catalogue
from vetlake.plans.ingest import IngestionRun
from vetlake.plans.load import load_tables
from vetlake.plans.log_entries import store_log_entries
from vetlake.schemas import (
    DAILY_LOGS,
    HEALTH_EVENTS,
    MEDIA_ASSETS,
    MEDICATIONS,
    TableSpec,
)
from vetlake.session import run_concurrently
from vetlake.sources.scratch import staged
from vetlake.sources.warehouse import Warehouse

RECORD_TABLES = (HEALTH_EVENTS, MEDICATIONS, MEDIA_ASSETS, DAILY_LOGS)


def run_daily_cycle(
    tables: Mapping[str, DataFrame], warehouse: Warehouse, as_of: date, now: datetime
) -> None:
    """Update the warehouse from ``tables``. The cycle is idempotent, and no stage reverts another's changes.

    A document already referenced as the source of a loaded event does not produce a duplicate event. The final load
    picks up records that arrived in the source while the cycle was running.
    """

    def ingest_documents() -> None:
        IngestionRun(warehouse, now, skip_recorded=True).from_queue(
            tables["queue_messages"], tables["document_texts"]
        )

    def ingest_logs() -> None:
        with staged(decode_log_entries(tables["queue_messages"])) as entries:
            store_log_entries(entries, warehouse)

    load_tables(tables, RECORD_TABLES, warehouse)
    run_concurrently(warehouse.spark, ingest_documents, ingest_logs)
    run_concurrently(
        warehouse.spark,
        lambda: scan_catalogue(warehouse),
        lambda: upkeep.remove_retried_events(warehouse),
        lambda: upkeep.refresh_medication_flags(warehouse, as_of, now),
    )
    load_tables(tables, RECORD_TABLES, warehouse)


def count_records_per_pet(warehouse: Warehouse) -> DataFrame:
    """Count each pet's distinct events, medications (total and active), assets (total and scanned) and logs."""

    def build_count_flags(spec: TableSpec, **conditions: str) -> DataFrame:
        flag_exprs = (
            f"{condition} AS {name}" for name, condition in conditions.items()
        )
        return (
            warehouse[spec]
            .read()
            .selectExpr(*spec.key, "pet_id", *flag_exprs)
            .distinct()
            .drop(*spec.key)
        )

    flags = union_all(
        build_count_flags(HEALTH_EVENTS, n_events="true"),
        build_count_flags(MEDICATIONS, n_medications="true", n_active="is_active"),
        build_count_flags(MEDIA_ASSETS, n_assets="true", n_scanned="dlp_scanned"),
        build_count_flags(DAILY_LOGS, n_logs="true"),
    )
    return flags.groupBy("pet_id").agg(
        *(F.count_if(name).alias(name) for name in flags.drop("pet_id").columns)
    )
