"""Streaming jobs for upload messages: the inbox, ingestion, and monitoring for PDFs that miss their OCR deadline."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vetlake.functions import ids
from vetlake.functions.embeddings import WORD_COUNT_EMBEDDER, Embedder
from vetlake.functions.prompts import parse_extraction_reply
from vetlake.functions.text import has_text
from vetlake.functions.times import utc_date
from vetlake.operators.extraction import SCAN_ORDER
from vetlake.operators.groups import skew_aware_join, union_all
from vetlake.operators.messages import (
    PUBLISH_ORDER,
    UPLOAD_FIELDS,
    decode_upload_messages,
    build_inbox_rows,
)
from vetlake.plans.ingest import INGESTION_JOURNAL, IngestionRun
from vetlake.schemas import (
    DLP_FINDINGS,
    HEALTH_EVENTS,
    MEDIA_ASSETS,
    MEDICATIONS,
    VECTORS,
    TableSpec,
)
from vetlake.sources.scratch import staged
from vetlake.sources.warehouse import Warehouse
from vetlake.streaming.memory import StatefulBatch, StateSpec, start_stateful_job
from vetlake.streaming.runner import POLL_SECONDS, start_job

EXTRACTION_TIMEOUT = timedelta(minutes=30)

INBOX = TableSpec(
    "upload_inbox",
    "message_id bigint NOT NULL, publish_time timestamp NOT NULL, payload string, asset_id string",
    key=("message_id",),
    date="publish_time",
    cluster_by=("message_id",),
)
STALLED_UPLOADS = TableSpec(
    "stalled_uploads",
    """message_id bigint NOT NULL, asset_id string NOT NULL, pet_id string NOT NULL, publish_time timestamp NOT NULL,
    due_at timestamp NOT NULL""",
    key=("message_id",),
    date="publish_time",
)


def consume_into_inbox(
    queue: DataFrame, warehouse: Warehouse, poll_seconds: int | None = POLL_SECONDS
) -> StreamingQuery:
    """Store every upload message with its ``asset_id``, including malformed ones, deduplicated by ``message_id``."""
    inbox_table = warehouse[INBOX]

    def merge_batch(batch_df: DataFrame) -> None:
        # A redelivered message keeps its original publish time, so only the batch's date partitions need scanning.
        inbox_table.append_new(
            batch_df.dropDuplicates(["message_id"]), inbox_table.dates_of(batch_df)
        )

    return start_job(
        "inbox", build_inbox_rows(queue), merge_batch, warehouse, poll_seconds
    )


def ingest_continuously(
    queue: DataFrame,
    scans: DataFrame,
    warehouse: Warehouse,
    embedder: Embedder = WORD_COUNT_EMBEDDER,
    poll_seconds: int | None = POLL_SECONDS,
) -> StreamingQuery:
    """Ingest documents as their upload messages and scans arrive, in either order and with any delay between them.

    The state store holds each asset's first message and latest scan. A PDF whose message arrives before its scan is
    catalogued without text, and its health event is created in the batch that contains the scan.
    """
    message = F.when(
        F.col("status") == "admitted", F.struct(*PUBLISH_ORDER, *UPLOAD_FIELDS)
    )
    scan = F.struct(*SCAN_ORDER, "asset_id", "ocr_text", "model_response")
    event_date = parse_extraction_reply(F.col("model_response"))["event_date"]
    input_df = union_all(
        decode_upload_messages(queue).select(
            "asset_id", "message_id", "status", "payload", message.alias("message")
        ),
        scans.select("asset_id", scan.alias("scan"), event_date.alias("event_date")),
    )
    event_id = ids.event_id(F.col("asset_id"))
    state_spec = StateSpec(
        key=event_id,
        dates=[
            utc_date(F.col("message.uploaded_at")),
            utc_date(F.col("scan.processed_at")),
            F.col("event_date"),
        ],
        stored=[
            *(
                (spec, event_id)
                for spec in (INGESTION_JOURNAL, MEDIA_ASSETS, DLP_FINDINGS)
            ),
            (HEALTH_EVENTS, F.col("event_id")),
            (MEDICATIONS, ids.prescribing_event_id(F.col("medication_id"))),
            (VECTORS.made_by(embedder.name), F.col("source_id")),
        ],
        facts={"first_message": F.min("message"), "newest_scan": F.max("scan")},
    )

    def merge_batch(batch: StatefulBatch) -> None:
        messages_df, scans_df = (
            batch.facts.dropna(subset=name).select(f"{name}.*")
            for name in state_spec.facts
        )
        ingestion = IngestionRun(
            warehouse, datetime.now(UTC), embedder, within=batch.dates
        )
        ingestion.from_messages(
            messages_df, batch.rows.filter("status != 'admitted'"), scans_df
        )

    return start_stateful_job(
        "ingestion", input_df, state_spec, merge_batch, warehouse, poll_seconds
    )


def watch_stalled_uploads(
    queue: DataFrame,
    scans: DataFrame,
    warehouse: Warehouse,
    deadline: timedelta = EXTRACTION_TIMEOUT,
    poll_seconds: int | None = POLL_SECONDS,
) -> StreamingQuery:
    """Maintain a table of PDF uploads with no OCR text extracted within ``deadline`` of their publish time.

    An upload is inserted as soon as its message arrives, and deleted once a scan processed by the deadline arrives,
    however late it is delivered. While the streams run, a row whose ``due_at`` is in the future is only pending.
    """
    stalled_table = warehouse[STALLED_UPLOADS]
    pdf_uploads_df = decode_upload_messages(queue).filter(
        "status = 'admitted' AND asset_type = 'pdf'"
    )
    due_at = F.timestamp_micros(
        F.unix_micros("publish_time") + deadline // timedelta(microseconds=1)
    )
    input_df = union_all(
        pdf_uploads_df.withColumn("due_at", due_at).select(*STALLED_UPLOADS.columns),
        scans.filter(has_text(F.col("ocr_text"))).select("asset_id", "processed_at"),
    )
    aggregates = {
        "read_asset": F.min("asset_id"),
        "first_read_at": F.min("processed_at"),
    }
    state_spec = StateSpec(
        F.col("asset_id"),
        [utc_date(F.col("publish_time"))],
        stored=[],
        facts=aggregates,
    )

    def merge_batch(batch: StatefulBatch) -> None:
        first_scans_df = batch.facts.withColumnRenamed("read_asset", "asset_id")
        existing_df = stalled_table.matching(
            first_scans_df.select("asset_id"), batch.dates
        ).withColumn("is_listed", F.lit(True))
        incoming_df = batch.rows.dropna(subset="message_id").withColumn(
            "is_listed", F.lit(False)
        )
        grouped_uploads = union_all(existing_df, incoming_df).groupBy(
            *STALLED_UPLOADS.columns
        )
        uploads_df = grouped_uploads.agg(F.max("is_listed").alias("is_listed"))
        is_on_time = F.coalesce(F.col("first_read_at") <= F.col("due_at"), F.lit(False))
        with staged(
            skew_aware_join(uploads_df, first_scans_df, ["asset_id"]).filter(
                is_on_time == F.col("is_listed")
            )
        ) as changes_df:
            stalled_table.update(
                changes_df.filter("NOT is_listed"),
                changes_df.filter("is_listed").select("message_id"),
                batch.dates,
            )

    return start_stateful_job(
        "stalled_uploads", input_df, state_spec, merge_batch, warehouse, poll_seconds
    )
