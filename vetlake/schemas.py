"""Schemas, keys, storage layouts and documented values of the tables shared across jobs."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql.types import StructType

# Documented values of the categorical columns. They are used in reports but never enforced on load.
SEXES = ("male", "female", "unknown")
EVENT_TYPES = ("vet_visit", "vaccine", "lab", "procedure", "diagnosis")
ROUTES = ("oral", "topical", "injection", "other")
ASSET_TYPES = ("photo", "pdf", "video", "audio", "other")
LOG_TYPES = ("feeding", "weight", "behaviour", "note", "symptom")
LOG_SOURCES = ("user", "voice", "auto")
URGENCY_LEVELS = ("emergency", "urgent", "monitor", "routine")

EMBEDDING_SIZE = 64

# Struct type of a medication in an extracted record, before it is loaded into the medications table.
MEDICATION_TYPE = "struct<name: string, dosage: string, frequency: string, route: string, duration_days: int>"


@dataclass(frozen=True)
class TableSpec:
    """Schema and storage layout of a table.

    ``key`` is the primary key. The table is partitioned by the UTC date of the date or timestamp column
    named in ``date``, or else by the integer column named in ``partition_by``. ``cluster_by`` sorts rows across
    the files of a partition. Disabling ``rebalance`` skips the shuffle before a write, which suits large
    rows. ``edited_at`` names the column that orders row versions in tables where updates repeat the key.
    ``defaults`` provides values for columns that a writer omits.
    """

    name: str
    ddl: str
    key: tuple[str, ...]
    date: str | None = None
    partition_by: str | None = None
    cluster_by: tuple[str, ...] = ()
    rebalance: bool = True
    edited_at: str | None = None
    documented: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    defaults: Mapping[str, object] = field(default_factory=dict)

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def required(self) -> list[str]:
        return [column.name for column in self.schema if not column.nullable]

    def made_by(self, embedder_name: str) -> TableSpec:
        """Return this spec with a per-embedder table name, since vectors from different embedders are not comparable."""
        escaped_name = re.sub(
            r"[^a-z0-9_]", lambda match: f"-{ord(match[0]):x}-", embedder_name
        )
        return replace(self, name=f"{self.name}_{escaped_name}")


# Pet registry. In the input, an update repeats the pet_id with a later updated_at.
PETS = TableSpec(
    "pets",
    """pet_id string NOT NULL, owner_id string NOT NULL, name string NOT NULL, species string NOT NULL,
    breed string, sex string, neutered boolean, date_of_birth date, weight_kg double, colour string,
    microchip_id string, allergies array<string>, chronic_conditions array<string>, primary_vet string,
    created_at timestamp NOT NULL, updated_at timestamp NOT NULL""",
    key=("pet_id",),
    cluster_by=("pet_id",),
    edited_at="updated_at",
    documented={"sex": SEXES},
)

# Visits, vaccines, labs, procedures and diagnoses. source_doc_id references the asset an event was extracted from.
HEALTH_EVENTS = TableSpec(
    "health_events",
    """event_id string NOT NULL, pet_id string NOT NULL, event_date date NOT NULL,
    event_type string NOT NULL, title string NOT NULL, description string, provider_name string,
    diagnoses array<string>, procedures array<string>, vaccines array<string>, lab_results string,
    notes string, source_doc_id string, extraction_confidence double, created_at timestamp NOT NULL""",
    key=("event_id",),
    date="event_date",
    cluster_by=("pet_id", "event_type"),
    documented={"event_type": EVENT_TYPES},
)

# Prescriptions, versioned by updated_at like pets. end_date is inclusive, or null if open-ended.
MEDICATIONS = TableSpec(
    "medications",
    """medication_id string NOT NULL, pet_id string NOT NULL, name string NOT NULL, dosage string,
    frequency string, route string, start_date date NOT NULL, end_date date, prescribing_vet string,
    indication string, notes string, is_active boolean NOT NULL, created_at timestamp NOT NULL,
    updated_at timestamp NOT NULL""",
    key=("medication_id",),
    date="start_date",
    cluster_by=("pet_id",),
    edited_at="updated_at",
    documented={"route": ROUTES},
)

# Catalogue of stored files. The two dlp columns record whether a file was scanned and what PII was found.
MEDIA_ASSETS = TableSpec(
    "media_assets",
    """asset_id string NOT NULL, pet_id string NOT NULL, asset_type string NOT NULL,
    upload_date date NOT NULL, storage_uri string NOT NULL, filename string NOT NULL,
    file_size_bytes bigint, mime_type string, caption string, auto_tags array<string>,
    embedding_id string, ocr_text string, taken_at timestamp, location string, dlp_scanned boolean,
    dlp_findings string, created_at timestamp NOT NULL""",
    key=("asset_id",),
    date="upload_date",
    cluster_by=("pet_id", "asset_type"),
    documented={"asset_type": ASSET_TYPES},
    defaults={"dlp_scanned": False},
)

# Feeding, weight, behaviour and symptom observations. This is the largest table, and rows may arrive weeks late.
DAILY_LOGS = TableSpec(
    "daily_logs",
    """log_id string NOT NULL, pet_id string NOT NULL, log_date date NOT NULL, log_type string NOT NULL,
    value_numeric double, value_text string, unit string, source string, created_at timestamp NOT NULL""",
    key=("log_id",),
    date="log_date",
    cluster_by=("pet_id", "log_type"),
    documented={"log_type": LOG_TYPES, "source": LOG_SOURCES},
)

# Audit log of symptom questions, with the retrieved documents and the model response.
TRIAGE_SESSIONS = TableSpec(
    "triage_sessions",
    """session_id string NOT NULL, pet_id string NOT NULL, created_at timestamp NOT NULL,
    user_query string NOT NULL, retrieved_doc_ids array<string>, augmented_prompt string,
    model_response string, urgency_level string, parsed_causes array<string>, recommended_action string,
    model_version string, latency_ms bigint, retrieval_score_avg double""",
    key=("session_id",),
    date="created_at",
    cluster_by=("pet_id",),
    documented={"urgency_level": URGENCY_LEVELS},
)

CORE_TABLES = (
    PETS,
    HEALTH_EVENTS,
    MEDICATIONS,
    MEDIA_ASSETS,
    DAILY_LOGS,
    TRIAGE_SESSIONS,
)

# Files pending upload. A null size_bytes means the file does not exist.
UPLOAD_FILES = TableSpec(
    "upload_files",
    """asset_id string NOT NULL, pet_id string NOT NULL, path string NOT NULL, size_bytes bigint,
    content binary, uploaded_at timestamp NOT NULL""",
    key=("asset_id",),
)

# Message broker deliveries. Each payload is a base64-encoded JSON object. Redeliveries produce duplicate rows.
QUEUE_MESSAGES = TableSpec(
    "queue_messages",
    "message_id bigint NOT NULL, topic string NOT NULL, publish_time timestamp NOT NULL, payload string",
    key=("message_id",),
)

# One row per PDF extraction attempt, with the OCR text and the raw LLM response.
DOCUMENT_TEXTS = TableSpec(
    "document_texts",
    """scan_id bigint NOT NULL, asset_id string NOT NULL, processed_at timestamp NOT NULL, ocr_text string,
    model_response string, model_version string""",
    key=("scan_id",),
    date="processed_at",
    cluster_by=("asset_id",),
)

# Upserts sent to the vector store. source_id is an event_id or, for the photo corpus, an asset_id.
VECTOR_UPDATES = TableSpec(
    "vector_updates",
    """update_id bigint NOT NULL, embedding_id string NOT NULL, corpus string, source_id string,
    pet_id string, embedding array<float>, updated_at timestamp NOT NULL""",
    key=("update_id",),
)

# Incoming symptom questions and photo searches, each with the embedding of its query text.
SEARCH_REQUESTS = TableSpec(
    "search_requests",
    """request_id string NOT NULL, kind string NOT NULL, pet_id string NOT NULL,
    created_at timestamp NOT NULL, query_text string NOT NULL, embedding array<float>, taken_from date,
    taken_to date, tag string, place string, model_response string, model_version string,
    latency_ms bigint""",
    key=("request_id",),
)

# Symptom questions submitted as a photo with optional text. asset_id references the photo.
PHOTO_QUESTIONS = TableSpec(
    "photo_questions",
    """question_id bigint NOT NULL, pet_id string NOT NULL, asset_id string, created_at timestamp NOT NULL,
    query_text string, model_response string, model_version string, latency_ms bigint""",
    key=("question_id",),
)

# Veterinary knowledge base chunks, embedded with the same model as the search requests.
KB_CHUNKS = TableSpec(
    "kb_chunks",
    """embedding_id string NOT NULL, article_id bigint NOT NULL, chunk_no int NOT NULL,
    chunk_text string NOT NULL, embedding array<float>""",
    key=("embedding_id",),
)

# Knowledge base articles before chunking.
ARTICLES = TableSpec(
    "documents", "doc_id bigint NOT NULL, text string", key=("doc_id",)
)

FEED_TABLES = (
    UPLOAD_FILES,
    QUEUE_MESSAGES,
    DOCUMENT_TEXTS,
    VECTOR_UPDATES,
    SEARCH_REQUESTS,
    PHOTO_QUESTIONS,
    KB_CHUNKS,
    ARTICLES,
)

# Vector store with the latest valid update per embedding_id. Vectors computed by these jobs go in per-embedder tables.
VECTORS = TableSpec(
    "vectors",
    """embedding_id string NOT NULL, update_id bigint NOT NULL, corpus string, source_id string,
    pet_id string, embedding array<float> NOT NULL, updated_at timestamp NOT NULL""",
    key=("embedding_id",),
    date="updated_at",
    cluster_by=("embedding_id",),
)

# One row per PII match in an asset. The matched text is never stored.
DLP_FINDINGS = TableSpec(
    "dlp_findings",
    """asset_id string NOT NULL, upload_date date NOT NULL, info_type string NOT NULL, match_no int NOT NULL,
    likelihood string NOT NULL""",
    key=("asset_id", "info_type", "match_no"),
    date="upload_date",
    cluster_by=("asset_id",),
)
