"""Ingest upload messages into the asset catalogue, health events, medications, DLP findings and vectors."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vetlake.functions import ids
from vetlake.functions.binding import record
from vetlake.functions.embeddings import WORD_COUNT_EMBEDDER, Embedder
from vetlake.functions.times import utc_date, to_utc_date
from vetlake.operators import extraction, privacy, records
from vetlake.operators.groups import skew_aware_join
from vetlake.operators.messages import (
    decode_upload_messages,
    get_first_admitted_messages,
)
from vetlake.plans.upload import upload_files
from vetlake.schemas import (
    DLP_FINDINGS,
    HEALTH_EVENTS,
    MEDIA_ASSETS,
    MEDICATIONS,
    VECTORS,
    TableSpec,
)
from vetlake.session import run_concurrently
from vetlake.sources.queue import UploadQueue
from vetlake.sources.scratch import materialise, staged
from vetlake.sources.table import Partitions, Table
from vetlake.sources.warehouse import Warehouse, to_quarantine_records

# Tracks the source message and scan for each asset, with one row when its writes start and one when they finish.
INGESTION_JOURNAL = TableSpec(
    "ingestion_journal",
    """asset_id string NOT NULL, publish_time timestamp NOT NULL, message_id bigint NOT NULL, pet_id string,
    storage_uri string, filename string, asset_type string, mime_type string, uploaded_at timestamp, source string,
    processed_at timestamp, scan_id bigint, status string NOT NULL, finished boolean NOT NULL,
    ingested_at timestamp NOT NULL""",
    key=("asset_id",),
    date="uploaded_at",
)
# The equivalent journal for text records, where the upload itself is treated as the only scan.
TEXT_JOURNAL = replace(INGESTION_JOURNAL, name="text_record_journal")


@dataclass(frozen=True)
class IngestionRun:
    """An ingestion run into ``warehouse``. Runs are idempotent, resumable and tolerant of out-of-order input.

    An asset is processed if it is new, if an earlier message for it arrives late, or if it has been rescanned. It is
    marked finished only after all its rows are written, so the next run completes an interrupted one.

    With ``skip_recorded``, no event is created for a document that an external event already references as its source.
    ``within``, if known, enables partition pruning and must cover every date on which the run's assets have rows.
    """

    warehouse: Warehouse
    now: datetime
    embedder: Embedder = WORD_COUNT_EMBEDDER
    skip_recorded: bool = False
    within: Partitions = None

    def from_queue(self, queue: DataFrame, scans: DataFrame) -> None:
        """Ingest the files referenced by upload messages in ``queue``, using the text and responses in ``scans``."""
        with staged(decode_upload_messages(queue)) as messages:
            self.from_messages(
                get_first_admitted_messages(messages),
                messages.filter("status != 'admitted'"),
                scans,
            )

    def from_messages(
        self, admitted: DataFrame, rejected: DataFrame, scans: DataFrame
    ) -> None:
        """Ingest files from their first ``admitted`` messages, and quarantine the ``rejected`` messages."""
        quarantine = self.warehouse.quarantine("upload_messages")
        documents = extraction.route_documents(admitted, scans)
        run_concurrently(
            self.warehouse.spark,
            lambda: self._ingest(
                documents, extraction.extract_from_replies, INGESTION_JOURNAL
            ),
            lambda: quarantine.append_new(
                to_quarantine_records(rejected, "message_id", "status", "payload")
            ),
        )

    def from_text_records(self, uploads: DataFrame) -> None:
        """Ingest uploaded plain-text records using label-based rules, without OCR or a model."""
        timestamp_cols = dict.fromkeys(
            ["publish_time", "processed_at"], F.col("uploaded_at")
        )
        placeholder_ids = dict.fromkeys(
            ["message_id", "scan_id"], F.lit(0).cast("bigint")
        )
        documents = extraction.decode_text_uploads(uploads).withColumns(
            timestamp_cols | placeholder_ids
        )
        self._ingest(documents, extraction.extract_from_labels, TEXT_JOURNAL)

    def from_uploads(
        self, uploads: DataFrame, scans: DataFrame, queue_location: str
    ) -> None:
        """Upload pending files into the warehouse's landing table, then ingest them from the published messages."""
        upload_files(
            uploads, self.warehouse.location, queue_location, self.warehouse.grain
        )
        self.from_queue(
            UploadQueue(self.warehouse.spark, queue_location).deliveries(), scans
        )

    def _ingest(
        self,
        documents: DataFrame,
        extract: Callable[[DataFrame], DataFrame],
        journal_spec: TableSpec,
    ) -> None:
        journal = self.warehouse[journal_spec]
        pending = _filter_pending_documents(
            documents, journal.matching(documents.select("asset_id"), self.within)
        )
        extracted = extract(pending).fillna({"ocr_text": ""})
        if self.skip_recorded:
            extracted = _mark_recorded(extracted, self.warehouse[HEALTH_EVENTS].read())
        with staged(
            privacy.scan_text_for_pii(extracted).withColumn(
                "event_id", ids.event_id(F.col("asset_id"))
            )
        ) as scanned:
            if not scanned.isEmpty():
                entries = scanned.withColumn("ingested_at", F.lit(self.now))
                journal.append(entries.withColumn("finished", F.lit(False)))
                self._store(scanned)
                journal.append(entries.withColumn("finished", F.lit(True)))

    def _store(self, documents: DataFrame) -> None:
        """Write extracted, PII-scanned ``documents`` to each table. The writes are independent and run concurrently.

        Rows from a document flagged ``supersedes`` replace all rows previously derived from the same asset.
        """
        superseding = documents.filter("supersedes")
        is_append_only = superseding.isEmpty()

        def write_rows(table: Table, df: DataFrame, asset_key: Column) -> None:
            if is_append_only:
                table.append(df)
            else:
                table.update(
                    df,
                    superseding.select(asset_key),
                    self.within if table.spec.date else None,
                )

        def store_vectors() -> None:
            with staged(records.vector_rows(documents, self.embedder)) as vectors:
                vectors_table = self.warehouse[VECTORS.made_by(self.embedder.name)]
                write_rows(vectors_table, vectors, F.col("event_id").alias("source_id"))

        payload_col = (
            "model_response" if "model_response" in documents.columns else "ocr_text"
        )
        failed = documents.filter("status NOT IN ('ok', 'no_text', 'recorded')")
        quarantine_records = to_quarantine_records(
            failed, "asset_id", "status", payload_col
        )
        with_upload_date = documents.withColumn(
            "upload_date", utc_date(F.col("uploaded_at"))
        )
        findings = privacy.findings(with_upload_date, "asset_id", "upload_date")
        run_concurrently(
            self.warehouse.spark,
            lambda: self._store_assets(documents),
            lambda: self._store_events(documents),
            lambda: self._store_medications(documents),
            store_vectors,
            lambda: write_rows(
                self.warehouse[DLP_FINDINGS], findings, F.col("asset_id")
            ),
            lambda: write_rows(
                self.warehouse.quarantine("documents"),
                quarantine_records,
                F.col("asset_id").alias("item_id"),
            ),
        )

    def _store_assets(self, documents: DataFrame) -> None:
        """Upsert catalogue rows. Other jobs write them too, so look up every asset: first by ID, then with its text."""
        assets_table = self.warehouse[MEDIA_ASSETS]
        asset_ids = documents.select("asset_id")
        dates = assets_table.dates_of(assets_table.matching(asset_ids, self.within))
        existing = skew_aware_join(
            assets_table.read(dates),
            documents.select("asset_id", "supersedes"),
            ["asset_id"],
            "inner",
        )
        embedding_id = F.when(
            F.col("status") == "ok", ids.embedding_id(F.col("event_id"))
        )
        updates = records.asset_rows(
            documents.withColumn("embedding_id", embedding_id), self.now
        )
        assets_table.update(
            records.merge_assets(updates, records.without_superseded(existing)),
            asset_ids,
            dates,
        )

    def _store_events(self, documents: DataFrame) -> None:
        """Write events, preserving any already stored with a confidence score unless the document supersedes them."""
        events_table = self.warehouse[HEALTH_EVENTS]
        dates = events_table.dates_of(
            events_table.matching(documents.select("event_id"), self.within)
        )
        existing = events_table.matching(
            documents.filter("NOT supersedes").select("event_id"), dates
        )
        updates = records.event_rows(documents, self.now).join(
            existing, "event_id", "left_anti"
        )
        events_table.update(
            updates, documents.filter("supersedes").select("event_id"), dates
        )

    def _store_medications(self, documents: DataFrame) -> None:
        """Write medications. They can also be derived separately, so look up the existing rows for every event."""
        medications_table = self.warehouse[MEDICATIONS]
        event_id = ids.prescribing_event_id(F.col("medication_id"))
        with_event_id = medications_table.read(self.within).withColumn(
            "event_id", event_id
        )
        existing = with_event_id.join(
            documents.filter("status = 'ok' OR supersedes"), "event_id", "left_semi"
        )
        updates = validate_medications(
            records.medication_rows(documents, to_utc_date(self.now), self.now),
            self.warehouse,
        )
        medications_table.update(
            updates,
            existing.select("medication_id"),
            medications_table.dates_of(existing),
        )


def validate_medications(prescriptions: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Quarantine the ``prescriptions`` whose end date is out of range, and return the rest."""
    out_of_range = prescriptions.dropna(subset="unstorable_days")
    if not out_of_range.isEmpty():
        quarantine_records = to_quarantine_records(
            out_of_range,
            "medication_id",
            F.lit("end_date_out_of_range"),
            F.to_json(F.struct("*")),
        )
        warehouse.quarantine("extracted_medications").append_new(quarantine_records)
    return prescriptions.filter(F.isnull("unstorable_days")).drop("unstorable_days")


def _filter_pending_documents(documents: DataFrame, journal: DataFrame) -> DataFrame:
    """Return documents that are new, unfinished or outrank their journal entries.

    The added ``supersedes`` flag is true if the journal already records a scan for the asset.
    """

    def build_sort_key(finished: Column) -> Column:
        """Build a key that ranks earlier messages highest, then later scans, then finished entries."""
        message_priority = F.array(
            F.bitwise_not(F.unix_micros("publish_time")), F.bitwise_not("message_id")
        )
        return record(
            earliness=message_priority,
            scan=F.struct(*extraction.SCAN_ORDER),
            finished=finished,
        )

    high_water_marks = journal.groupBy("asset_id").agg(
        F.max(build_sort_key(F.col("finished"))).alias("so_far"),
        F.max("scan_id").alias("used_scan_id"),
    )
    is_pending = F.col("so_far").isNull() | (
        build_sort_key(F.lit(True)) > F.col("so_far")
    )
    pending = documents.join(high_water_marks, "asset_id", "left").filter(is_pending)
    return pending.select(
        *documents.columns, F.col("used_scan_id").isNotNull().alias("supersedes")
    )


def _mark_recorded(extracted: DataFrame, events: DataFrame) -> DataFrame:
    """Change the status from ``ok`` to ``recorded`` for assets referenced by an event created outside ingestion."""
    external_events = events.filter(
        F.col("event_id") != ids.event_id(F.col("source_doc_id"))
    )
    referenced_assets = external_events.select(
        F.col("source_doc_id").alias("asset_id"), F.lit(True).alias("is_named")
    ).distinct()
    status = F.when(
        F.col("is_named") & (F.col("status") == "ok"), "recorded"
    ).otherwise(F.col("status"))
    return (
        extracted.join(referenced_assets, "asset_id", "left")
        .withColumn("status", status)
        .drop("is_named")
    )


def recover_extractions(scans: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Retry the documents whose latest extraction failed, and return the outcome for each.

    The ``unrecovered_documents`` quarantine table is updated to retain those that still fail.
    """
    outcomes = materialise(extraction.recover_failed_extractions(scans))
    quarantine = warehouse.quarantine("unrecovered_documents")
    quarantine_records = to_quarantine_records(
        outcomes.filter("outcome = 'failed'"),
        "asset_id",
        "status",
        F.lit(None).cast("string"),
    )
    processed_ids = scans.select(F.col("asset_id").alias("item_id")).distinct()
    quarantine.update(quarantine_records, instead_of=processed_ids)
    return outcomes


def build_ingestion_report(
    warehouse: Warehouse, embedder: Embedder = WORD_COUNT_EMBEDDER
) -> DataFrame:
    """Summarise the stored data for each asset, with a ``status`` of ``event``, ``no_text`` or ``bad_reply``."""
    events = (
        warehouse[HEALTH_EVENTS]
        .read()
        .select("event_id", "source_doc_id", "event_date", "event_type", "title")
    )
    event_id = ids.prescribing_event_id(F.col("medication_id")).alias("event_id")
    medication_counts = warehouse[MEDICATIONS].read().groupBy(event_id).count()
    event_details = events.join(
        medication_counts, "event_id", "left"
    ).withColumnRenamed("source_doc_id", "asset_id")
    stored_vectors = warehouse[VECTORS.made_by(embedder.name)].read()
    vectors = stored_vectors.select("embedding_id", F.lit(True).alias("has_vector"))
    assets = (
        warehouse[MEDIA_ASSETS].read().withColumn("text_chars", F.length("ocr_text"))
    )

    no_event_status = F.when(F.col("text_chars") > 0, "bad_reply").otherwise("no_text")
    status = F.when(F.col("event_id").isNotNull(), "event").otherwise(no_event_status)
    return skew_aware_join(
        assets.join(event_details, "asset_id", "left"), vectors, ["embedding_id"]
    ).select(
        "asset_id",
        "pet_id",
        "asset_type",
        "upload_date",
        F.coalesce("text_chars", F.lit(0)).alias("text_chars"),
        status.alias("status"),
        "event_date",
        "event_type",
        "title",
        F.coalesce("count", F.lit(0)).cast("int").alias("n_medications"),
        F.col("has_vector").isNotNull().alias("has_vector"),
    )
