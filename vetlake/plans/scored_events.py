"""Store events with confidence scores, including those recovered by retrying extraction."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetlake.operators.extraction import select_best_extractions
from vetlake.operators.messages import (
    decode_upload_messages,
    get_first_admitted_messages,
)
from vetlake.operators.records import event_rows
from vetlake.schemas import HEALTH_EVENTS
from vetlake.session import run_concurrently
from vetlake.sources.scratch import staged
from vetlake.sources.table import Table
from vetlake.sources.warehouse import Warehouse, to_quarantine_records


def store_scored_events(
    queue: DataFrame, scans: DataFrame, warehouse: Warehouse, now: datetime
) -> None:
    """Upsert the best extracted event for each admitted PDF, and quarantine the PDFs that yield no event.

    Event IDs match those assigned by ingestion, so an existing event is updated and keeps its ``created_at``.
    """
    events_table = warehouse[HEALTH_EVENTS]
    quarantine = warehouse.quarantine("unscored_documents")
    pdfs = (
        get_first_admitted_messages(decode_upload_messages(queue))
        .filter("asset_type = 'pdf'")
        .select("asset_id", "pet_id")
    )
    with staged(select_best_extractions(pdfs, scans)) as extracted:
        scored = event_rows(extracted, now)
        creation_times = (
            events_table.matching(scored.select("event_id"))
            .groupBy("event_id")
            .agg(F.min("created_at").alias("first"))
        )
        scored = scored.join(creation_times, "event_id", "left").withColumn(
            "created_at", F.coalesce("first", "created_at")
        )
        quarantine_records = to_quarantine_records(
            extracted.filter("status != 'ok'"), "asset_id", "status", "model_response"
        )
        run_concurrently(
            warehouse.spark,
            lambda: _upsert_changes(events_table, scored),
            lambda: quarantine.update(
                quarantine_records,
                instead_of=extracted.select(F.col("asset_id").alias("item_id")),
            ),
        )


def _upsert_changes(table: Table, df: DataFrame) -> None:
    df = df.select(*table.spec.columns)
    with staged(
        df.exceptAll(
            table.matching(df.select(*table.spec.key)).select(*table.spec.columns)
        )
    ) as changed:
        table.upsert(changed)
