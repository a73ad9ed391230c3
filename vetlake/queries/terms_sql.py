"""Shared SQL fragments and helpers for the DuckDB reference queries."""

EVENT_TYPES = "('vet_visit', 'vaccine', 'lab', 'procedure', 'diagnosis')"
URGENCY_LEVELS = "('emergency', 'urgent', 'monitor', 'routine')"
AS_OF = "DATE '2026-06-30'"
NOW = "TIMESTAMPTZ '2026-07-01 00:00:00+00'"

IS_USABLE_EMBEDDING = """coalesce(len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
    AND len([x FOR x IN embedding IF x <> 0]) > 0, false)"""

VISIT_DATE_PATTERN = r"Visit(?: date)?: (\d{4}-\d{2}-\d{2})"


def build_field_pattern(label: str) -> str:
    return label + r": (.+?)(?:\.\s|\.?$)"


def extract_all_matches(text: str, pattern: str, group: int = 1) -> str:
    """Build an expression that extracts ``group`` from every match of ``pattern``, searching line by line."""
    lines = rf"regexp_split_to_array({text}, '[\r\n]')"
    return (
        f"flatten([regexp_extract_all(line, '{pattern}', {group}) FOR line IN {lines}])"
    )


def utc_date(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def try_parse_date(text: str) -> str:
    return rf"CASE WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') THEN try_cast({text} AS DATE) END"


def try_parse_timestamp(text: str) -> str:
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') THEN try_cast({text} AS TIMESTAMPTZ) END"


def try_parse_json_object(text: str) -> str:
    return f"CASE WHEN json_valid({text}) THEN CASE WHEN json_type({text}) = 'OBJECT' THEN ({text})::JSON END END"


def cosine_similarity(left: str, right: str) -> str:
    return f"list_cosine_similarity({left}::DOUBLE[], {right}::DOUBLE[])"


def _select_latest_per_key(table: str, key: str) -> str:
    """Build a subquery for the latest row per key by ``updated_at``, breaking ties on all columns in order."""
    return f"""(SELECT * EXCLUDE (edited) FROM (
        SELECT DISTINCT ON ({key}) updated_at AS edited, * FROM {table} ORDER BY ALL DESC NULLS LAST))"""


LATEST_PETS = _select_latest_per_key("pets", "pet_id")
LATEST_MEDICATIONS = _select_latest_per_key("medications", "medication_id")

EVENTS = "(SELECT DISTINCT * FROM health_events)"
ASSETS = "(SELECT DISTINCT * FROM media_assets)"
LOGS = "(SELECT DISTINCT * FROM daily_logs)"
SESSIONS = "(SELECT DISTINCT * FROM triage_sessions)"
REQUESTS = "(SELECT DISTINCT * FROM search_requests)"

CURRENT_VECTORS = f"""(SELECT * FROM vector_updates WHERE {IS_USABLE_EMBEDDING}
    QUALIFY row_number() OVER (PARTITION BY embedding_id ORDER BY updated_at DESC, update_id DESC) = 1)"""

WEIGHT_MEASUREMENTS = f"""(SELECT *,
    value_numeric * CASE lower(trim(unit, ' ')) WHEN 'kg' THEN 1 WHEN 'g' THEN 0.001 ELSE 0.45359237 END AS kg
    FROM {LOGS}
    WHERE log_type = 'weight' AND isfinite(value_numeric) AND value_numeric > 0
      AND lower(trim(unit, ' ')) IN ('kg', 'g', 'lb'))"""

VALIDATED_UPLOADS = rf"""(
    WITH named AS (SELECT *, string_split(path, '/')[-1] AS filename FROM upload_files),
    typed AS (
        SELECT *, lower(regexp_extract(filename, '(?s)^.+\.([^.]+)$', 1)) AS suffix,
            CASE WHEN size_bytes IS NULL THEN 'not_found'
                 WHEN suffix NOT IN ('pdf', 'jpg', 'jpeg', 'png', 'txt', 'mp4') THEN 'bad_type'
                 WHEN size_bytes > 52428800 THEN 'too_large' ELSE 'accepted' END AS status
        FROM named)
    SELECT *,
        CASE WHEN suffix = 'pdf' THEN 'pdf' WHEN suffix IN ('jpg', 'jpeg', 'png') THEN 'photo'
             WHEN suffix IN ('mp4', 'mov') THEN 'video' ELSE 'other' END AS asset_type,
        CASE WHEN status = 'accepted' THEN CASE suffix WHEN 'pdf' THEN 'application/pdf' WHEN 'png' THEN 'image/png'
             WHEN 'txt' THEN 'text/plain' WHEN 'mp4' THEN 'video/mp4' ELSE 'image/jpeg' END END AS mime_type,
        CASE WHEN status = 'accepted' THEN 'store://landing/uploads/' || pet_id
             || strftime({utc_date("uploaded_at")}, '/%Y/%m/%d/') || asset_id || '/' || filename END AS storage_uri,
        CASE WHEN status = 'accepted' THEN sha256(content) END AS content_sha256
    FROM typed)"""

DECODED_PAYLOADS = f"""(SELECT *, {try_parse_json_object("body")} AS j
    FROM (SELECT DISTINCT *, try(decode(from_base64(payload))) AS body FROM queue_messages))"""

UPLOAD_MESSAGES = f"""(
    SELECT *, CASE
        WHEN j IS NULL THEN 'undecodable'
        WHEN asset_id || pet_id || storage_uri || filename || asset_type IS NULL
            OR uploaded_at IS NULL THEN 'incomplete'
        WHEN lower(string_split(filename, '.')[-1]) NOT IN ('pdf', 'jpg', 'jpeg', 'png', 'mp4', 'm4a', 'txt')
            THEN 'bad_type'
        ELSE 'admitted' END AS status
    FROM (SELECT message_id, publish_time, payload, j, j->>'asset_id' AS asset_id, j->>'pet_id' AS pet_id,
            coalesce(j->>'storage_uri', j->>'gcs_uri') AS storage_uri, j->>'filename' AS filename,
            j->>'asset_type' AS asset_type, j->>'mime_type' AS mime_type,
            {try_parse_timestamp("(j->>'uploaded_at')")} AS uploaded_at, j->>'source' AS source
          FROM {DECODED_PAYLOADS} WHERE topic = 'ingestion-trigger'))"""

DEDUPLICATED_MESSAGES = f"""(SELECT * EXCLUDE (status, j) FROM {UPLOAD_MESSAGES} WHERE status = 'admitted'
    QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY publish_time, message_id) = 1)"""

LOG_ENTRIES = f"""(
    SELECT * EXCLUDE (j), CASE WHEN j IS NULL THEN ['payload'] ELSE [name FOR name IN [
            CASE WHEN log_id IS NULL THEN 'log_id' END, CASE WHEN pet_id IS NULL THEN 'pet_id' END,
            CASE WHEN log_date IS NULL THEN 'log_date' END, CASE WHEN log_type IS NULL THEN 'log_type' END,
            CASE WHEN value_numeric IS NULL AND (j->>'value_numeric') IS NOT NULL THEN 'value_numeric' END,
            CASE WHEN created_at IS NULL THEN 'created_at' END] IF name IS NOT NULL] END AS errors
    FROM (SELECT message_id, publish_time, j, j->>'log_id' AS log_id, j->>'pet_id' AS pet_id,
            {try_parse_date("(j->>'log_date')")} AS log_date, j->>'log_type' AS log_type,
            CASE WHEN json_type(j, 'value_numeric') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 THEN (j->>'value_numeric')::DOUBLE END AS value_numeric,
            j->>'value_text' AS value_text, j->>'unit' AS unit, j->>'source' AS source,
            {try_parse_timestamp("(j->>'created_at')")} AS created_at
          FROM {DECODED_PAYLOADS} WHERE topic = 'log-entries'))"""


def parse_model_responses(table: str) -> str:
    """Build a subquery adding ``body`` (``model_response`` without code fences) and ``j`` (its JSON object or null)."""
    whitespace = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
    body = rf"trim(regexp_replace(trim(model_response, {whitespace}), '(?s)^```(?:json)?(.*)```$', '\1'), {whitespace})"
    return f"(SELECT *, {try_parse_json_object('body')} AS j FROM (SELECT *, {body} AS body FROM {table}))"


def is_no_list(key: str) -> str:
    return f"json_type(j, '{key}') NOT IN ('ARRAY', 'NULL')"


def extract_string_list(key: str) -> str:
    return f"json_extract_string(j, '$.{key}[*]')"


PARSED_SCANS = f"""(
    WITH judged AS (
        SELECT *, json_extract(j, '$.medications[*]') AS drugs, CASE
            WHEN coalesce(body, '') = '' THEN 'no_reply'
            WHEN j IS NULL OR {" OR ".join(map(is_no_list, ["diagnoses", "procedures", "vaccines", "medications"]))}
              OR len([d FOR d IN drugs IF json_type(d) <> 'OBJECT'
                      OR json_type(d, 'duration_days') NOT IN ('BIGINT', 'UBIGINT', 'NULL')]) > 0 THEN 'malformed'
            WHEN coalesce(j->>'event_type', '') NOT IN {EVENT_TYPES} THEN 'bad_type'
            WHEN {try_parse_date("(j->>'event_date')")} IS NULL THEN 'bad_date'
            WHEN (j->>'title') IS NULL THEN 'no_title'
            WHEN len([d FOR d IN drugs IF (d->>'route') NOT IN ('oral', 'topical', 'injection', 'other')]) > 0
                THEN 'bad_route'
            ELSE 'ok' END AS status
        FROM {parse_model_responses("document_texts")})
    SELECT scan_id, asset_id, processed_at, ocr_text, model_version, status,
        j->>'event_type' AS event_type, (j->>'event_date')::DATE AS event_date, j->>'title' AS title,
        j->>'provider_name' AS provider_name, {extract_string_list("diagnoses")} AS diagnoses,
        {extract_string_list("procedures")} AS procedures, {extract_string_list("vaccines")} AS vaccines,
        [{{name: d->>'name', dosage: d->>'dosage', frequency: d->>'frequency', route: d->>'route',
           duration_days: (d->>'duration_days')::INT}} FOR d IN json_extract(j, '$.medications[*]')] AS medications,
        CASE WHEN status = 'ok' THEN coalesce(j->>'notes', '') END AS notes
    FROM (SELECT * REPLACE (CASE WHEN status = 'ok' THEN j END AS j) FROM judged))"""

LATEST_SCANS = f"""(SELECT * FROM {PARSED_SCANS}
    QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY processed_at DESC, scan_id DESC) = 1)"""
