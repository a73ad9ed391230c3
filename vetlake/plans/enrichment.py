"""Enrichment jobs that use a caller-supplied model: PDF OCR, extraction, embedding, captioning and transcription.

Model calls are expensive, so they go through ``run_cached_inference``. Files that cannot be sent to a model, or that
fail inference, are quarantined with the reason and retried on the next run.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetlake.functions import files, ids
from vetlake.functions.embeddings import is_valid_embedding
from vetlake.operators.extraction import build_extraction_prompts
from vetlake.operators.groups import union_all
from vetlake.operators.logs import parse_transcript_logs
from vetlake.operators.models import ModelSpec
from vetlake.operators.records import asset_rows, merge_assets
from vetlake.operators.uploads import filter_accepted_uploads, classify_assets
from vetlake.operators.vectors import compose_embedding_text
from vetlake.plans.model_calls import run_cached_inference
from vetlake.plans.vector_store import upsert_vectors
from vetlake.schemas import DAILY_LOGS, MEDIA_ASSETS, VECTORS, TableSpec
from vetlake.sources.scratch import materialise
from vetlake.sources.table import Table
from vetlake.sources.warehouse import Warehouse, to_quarantine_records

_SUCCESS_CONDITION = "error IS NULL"
_OCR_RESULT_SCHEMA = "ocr_text: string, fields: array<struct<type: string, value: string, confidence: double>>"
_VISION_RESULT_SCHEMA = "caption: string, auto_tags: array<string>, taken_at: timestamp, location: string, embedding: array<float>"

PDF_OCR_RESULTS = TableSpec(
    "pdf_readings",
    """asset_id string NOT NULL, model_version string NOT NULL, scan_id bigint NOT NULL,
    processed_at timestamp NOT NULL, ocr_text string,
    fields array<struct<type: string, value: string, confidence: double>>""",
    key=("asset_id", "model_version"),
    date="processed_at",
)
MODEL_RESPONSES = TableSpec(
    "model_replies",
    """asset_id string NOT NULL, scan_id bigint NOT NULL, model_version string NOT NULL, model_response string,
    latency_ms bigint""",
    key=("asset_id", "scan_id", "model_version"),
)
TRANSCRIPTS = TableSpec(
    "transcripts",
    "asset_id string NOT NULL, model_version string NOT NULL, transcript string",
    key=("asset_id",),
)


def run_pdf_ocr(
    uploads: DataFrame, ocr_model: ModelSpec, warehouse: Warehouse, now: datetime
) -> None:
    """Store the OCR text and form fields of each accepted PDF that this model version has not yet processed.

    The model maps a file's bytes to ``{"ocr_text": ..., "fields": [{"type", "value", "confidence"}, ...]}``.
    """
    ocr_table = warehouse[PDF_OCR_RESULTS]
    pdfs = _quarantine_missing_content(
        filter_accepted_uploads(uploads).filter("asset_type = 'pdf'"),
        warehouse,
        "unread_pdfs",
    )
    pending = _filter_unprocessed(pdfs, ocr_model, ocr_table).select(
        "asset_id", "content"
    )
    results = run_cached_inference(
        pending,
        ocr_model,
        "content",
        f"struct<{_OCR_RESULT_SCHEMA}>",
        warehouse,
        "unread_pdfs",
    ).filter(_SUCCESS_CONDITION)
    scan_id = F.xxhash64("asset_id", "model_version").alias("scan_id")
    ocr_table.append(
        results.select(
            "asset_id",
            "model_version",
            scan_id,
            F.lit(now).alias("processed_at"),
            "answer.*",
        )
    )


def extract_records(
    scans: DataFrame, language_model: ModelSpec, warehouse: Warehouse
) -> None:
    """Store the model's raw extraction response for each asset's latest scan, unless this version already has one."""
    responses_table = warehouse[MODEL_RESPONSES]
    prompts = build_extraction_prompts(scans).filter("text_chars > 0")
    pending = _filter_unprocessed(prompts, language_model, responses_table).select(
        "asset_id", "scan_id", "prompt"
    )
    results = run_cached_inference(
        pending, language_model, "prompt", "string", warehouse, "unanswered_records"
    )
    responses_table.append(
        results.filter(_SUCCESS_CONDITION).withColumnRenamed("answer", "model_response")
    )


def load_scans_with_responses(warehouse: Warehouse, model_version: str) -> DataFrame:
    """Join stored OCR results to one language model's responses, in the ``document_texts`` schema for ingestion."""
    responses = (
        warehouse[MODEL_RESPONSES]
        .read()
        .filter(F.col("model_version") == model_version)
        .drop("latency_ms")
    )
    return (
        warehouse[PDF_OCR_RESULTS]
        .read()
        .drop("model_version", "fields")
        .join(responses, ["asset_id", "scan_id"], "left")
    )


def embed_records(
    events: DataFrame,
    chunks: DataFrame,
    embedder: ModelSpec,
    warehouse: Warehouse,
    now: datetime,
) -> None:
    """Embed every event and knowledge chunk and upsert the vectors into this model version's store.

    The model maps a text to a 64-dimensional vector. Events reuse their embedding IDs from the main vector store, so
    existing references stay valid.
    """
    event_vectors = warehouse[VECTORS].read().filter("corpus = 'event'")
    existing_ids = event_vectors.select(
        "source_id", "corpus", F.col("embedding_id").alias("known_id")
    )
    texts = union_all(
        compose_embedding_text(events).select(
            ids.embedding_id(F.col("event_id")).alias("embedding_id"),
            F.lit("event").alias("corpus"),
            F.col("event_id").alias("source_id"),
            "pet_id",
            F.col("embedding_text").alias("text"),
        ),
        chunks.select(
            "embedding_id",
            F.lit("kb").alias("corpus"),
            F.col("article_id").cast("string").alias("source_id"),
            F.col("chunk_text").alias("text"),
        ),
    )
    embedded = run_cached_inference(
        texts, embedder, "text", "array<float>", warehouse, "unembedded_texts"
    ).filter(_SUCCESS_CONDITION)
    joined = embedded.withColumnRenamed("answer", "embedding").join(
        existing_ids, ["source_id", "corpus"], "left"
    )
    vectors = joined.withColumn("embedding_id", F.coalesce("known_id", "embedding_id"))
    upsert_vectors(
        _to_vector_updates(vectors, now), warehouse, VECTORS.made_by(embedder.version)
    )


def describe_media(
    uploads: DataFrame, vision_model: ModelSpec, warehouse: Warehouse, now: datetime
) -> None:
    """Catalogue and embed each accepted photo and video that has no embedding yet.

    The model maps a file's bytes to a dict of ``caption``, ``auto_tags``, ``taken_at``, ``location`` and
    ``embedding``. Each vector is written to this model version's store before the catalogue row that references it.
    """
    assets_table = warehouse[MEDIA_ASSETS]
    media = filter_accepted_uploads(uploads).filter("asset_type IN ('photo', 'video')")
    processed_ids = (
        assets_table.matching(media.select("asset_id"))
        .dropna(subset="embedding_id")
        .select("asset_id")
        .distinct()
    )
    pending = _quarantine_missing_content(
        media.join(materialise(processed_ids), "asset_id", "left_anti"),
        warehouse,
        "undescribed_media",
    )
    results = run_cached_inference(
        pending,
        vision_model,
        "content",
        f"struct<{_VISION_RESULT_SCHEMA}>",
        warehouse,
        "undescribed_media",
    )
    captioned = results.filter(_SUCCESS_CONDITION).select(
        "*", "answer.*", ids.embedding_id(F.col("asset_id")).alias("embedding_id")
    )
    vectors = captioned.withColumns(
        {"corpus": F.lit("photo"), "source_id": F.col("asset_id")}
    )
    upsert_vectors(
        _to_vector_updates(vectors, now),
        warehouse,
        VECTORS.made_by(vision_model.version),
    )

    valid_embedding_id = F.when(
        is_valid_embedding(F.col("embedding")), F.col("embedding_id")
    )
    asset_updates = asset_rows(
        captioned.withColumns(
            {"embedding_id": valid_embedding_id, "file_size_bytes": F.col("size_bytes")}
        ),
        now,
    )
    assets_table.upsert(
        merge_assets(
            asset_updates, assets_table.matching(asset_updates.select("asset_id"))
        )
    )


def transcribe_voice_memos(
    uploads: DataFrame, speech_model: ModelSpec, warehouse: Warehouse
) -> None:
    """Transcribe each new ``.m4a`` memo into daily logs, one per sentence. The model maps a file's bytes to text."""
    transcripts_table = warehouse[TRANSCRIPTS]
    memos = transcripts_table.unstored(
        classify_assets(uploads).filter(files.file_suffix(F.col("filename")) == "m4a")
    )
    pending = _quarantine_missing_content(memos, warehouse, "unheard_memos").select(
        "asset_id", "pet_id", "uploaded_at", "content"
    )
    results = run_cached_inference(
        pending, speech_model, "content", "string", warehouse, "unheard_memos"
    )
    transcripts = results.filter(_SUCCESS_CONDITION).withColumnRenamed(
        "answer", "transcript"
    )
    warehouse[DAILY_LOGS].append_new(parse_transcript_logs(transcripts))
    transcripts_table.append(transcripts)


def _filter_unprocessed(
    df: DataFrame, model: ModelSpec, results_table: Table
) -> DataFrame:
    return results_table.unstored(df.withColumn("model_version", F.lit(model.version)))


def _to_vector_updates(vectors: DataFrame, now: datetime) -> DataFrame:
    updates = vectors.withColumns(
        {"update_id": F.xxhash64("embedding_id", F.lit(now)), "updated_at": F.lit(now)}
    )
    return updates.select(*VECTORS.columns)


def _quarantine_missing_content(
    uploads: DataFrame, warehouse: Warehouse, quarantine_name: str
) -> DataFrame:
    """Quarantine files that are missing, too large or without content, and return the rest."""
    reason = (
        F.when(F.col("size_bytes").isNull(), "not_found")
        .when(F.col("size_bytes") > files.MAX_UPLOAD_BYTES, "too_large")
        .when(F.col("content").isNull(), "no_content")
    )
    warehouse.quarantine(quarantine_name).upsert(
        to_quarantine_records(
            uploads.filter(reason.isNotNull()), "asset_id", reason, "path"
        )
    )
    return uploads.filter(reason.isNull())
