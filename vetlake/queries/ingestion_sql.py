"""DuckDB reference queries for verifying the results of ``ingestion``."""

from vetlake.queries.extraction_sql import EXTRACTION_SCORES
from vetlake.queries.streams_sql import ADDED_LOGS
from vetlake.queries.terms_sql import (
    AS_OF,
    ASSETS,
    VALIDATED_UPLOADS,
    EVENTS,
    DEDUPLICATED_MESSAGES,
    LOG_ENTRIES,
    LOGS,
    LATEST_MEDICATIONS,
    LATEST_SCANS,
    NOW,
    PARSED_SCANS,
    VISIT_DATE_PATTERN,
    extract_all_matches,
    build_field_pattern,
    try_parse_date,
    utc_date,
)

DOCUMENTS = f"""(
    SELECT m.*, {utc_date("uploaded_at")} AS upload_date, coalesce(s.ocr_text, '') AS ocr_text,
        s.* EXCLUDE (asset_id, ocr_text), coalesce(s.ocr_text <> '' AND s.status = 'ok', false) AS has_event,
        'evt-' || sha256(m.asset_id)[:32] AS event_id
    FROM {DEDUPLICATED_MESSAGES} m LEFT JOIN {LATEST_SCANS} s
        ON s.asset_id = CASE WHEN m.asset_type = 'pdf' THEN m.asset_id END)"""

PARTITION_REPORT = f"""
SELECT table_name, partition_date, count(*) AS n_rows, count(DISTINCT id) AS n_ids, count(DISTINCT pet_id) AS n_pets,
    max(created_at) AS last_created_at
FROM (SELECT 'pets' AS table_name, NULL::DATE AS partition_date, pet_id AS id, pet_id, created_at FROM pets
    UNION ALL SELECT 'health_events', event_date, event_id, pet_id, created_at FROM health_events
    UNION ALL SELECT 'medications', start_date, medication_id, pet_id, created_at FROM medications
    UNION ALL SELECT 'media_assets', upload_date, asset_id, pet_id, created_at FROM media_assets
    UNION ALL SELECT 'daily_logs', log_date, log_id, pet_id, created_at FROM daily_logs
    UNION ALL SELECT 'triage_sessions', {utc_date("created_at")}, session_id, pet_id, created_at FROM triage_sessions)
GROUP BY ALL"""

LOADED_EVENTS = "SELECT * FROM health_events"

VALIDATED_LOG_ENTRIES = (
    f"SELECT * EXCLUDE (publish_time), len(errors) = 0 AS is_valid FROM {LOG_ENTRIES}"
)

INGESTION_REPORT = f"""
SELECT asset_id, pet_id, asset_type, upload_date, length(ocr_text)::INT AS text_chars,
    CASE WHEN has_event THEN 'event' WHEN ocr_text = '' THEN 'no_text' ELSE 'bad_reply' END AS status,
    CASE WHEN has_event THEN event_date END AS event_date, CASE WHEN has_event THEN event_type END AS event_type,
    CASE WHEN has_event THEN title END AS title,
    CASE WHEN has_event THEN len([d FOR d IN medications IF d.name IS NOT NULL]) ELSE 0 END::INT AS n_medications,
    has_event AS has_vector
FROM {DOCUMENTS}"""

TEXT_RECORD_EVENTS = f"""
WITH texts AS (
    SELECT asset_id, pet_id, try(decode(content)) AS body FROM {VALIDATED_UPLOADS}
    WHERE status = 'accepted' AND suffix = 'txt'),
labelled AS (
    SELECT *, {extract_all_matches("body", VISIT_DATE_PATTERN)}[1] AS visit,
        {extract_all_matches("body", build_field_pattern("Diagnosis"))} AS found
    FROM texts),
judged AS (
    SELECT *, CASE WHEN body IS NULL THEN 'unreadable' WHEN {try_parse_date("visit")} IS NULL THEN 'no_date'
        WHEN len(found) = 0 THEN 'no_title' ELSE 'event' END AS status
    FROM labelled)
SELECT asset_id, pet_id, status, CASE WHEN status = 'event' THEN visit::DATE END AS event_date,
    CASE WHEN status = 'event' THEN 'vet_visit' END AS event_type,
        CASE WHEN status = 'event' THEN found[1] END AS title,
    CASE WHEN status = 'event' THEN found END AS diagnoses
FROM judged"""

REFRESHED_TIMELINE = f"""
SELECT * FROM (
    SELECT pet_id, event_date, event_type, title, provider_name, diagnoses, source_doc_id, false AS is_new FROM {EVENTS}
    UNION ALL
    SELECT pet_id, event_date, event_type, title, provider_name, diagnoses, asset_id, true
    FROM {VALIDATED_UPLOADS} u JOIN {LATEST_SCANS} s USING (asset_id)
    WHERE u.status = 'accepted' AND suffix = 'pdf' AND ocr_text <> '' AND s.status = 'ok')
WHERE event_date >= {AS_OF} - INTERVAL 12 MONTH AND pet_id IN (SELECT pet_id FROM pets)"""

ROUTED_DOCUMENTS = f"SELECT asset_id, asset_type, scan_id, ocr_text FROM {DOCUMENTS}"

EVENT_LINEAGE = f"""
SELECT asset_id AS source_doc_id, pet_id, message_id, scan_id, event_date, event_type, title
FROM {DOCUMENTS} WHERE has_event"""

EXTRACTED_EVENTS = f"""
SELECT event_id, pet_id, event_date, event_type, title, ocr_text AS description, provider_name, diagnoses, procedures,
    vaccines, NULL::VARCHAR AS lab_results, notes, asset_id AS source_doc_id, 0.95::DOUBLE AS extraction_confidence,
    {NOW} AS created_at
FROM {DOCUMENTS} WHERE has_event"""

ANNOUNCED_ASSETS = f"""
SELECT * FROM media_assets WHERE false
UNION ALL BY NAME
SELECT asset_id, pet_id, asset_type, upload_date, storage_uri, filename, mime_type, ocr_text, false AS dlp_scanned,
    {NOW} AS created_at
FROM {DOCUMENTS}"""

EXTRACTED_MEDICATIONS = f"""
SELECT event_id || '-rx' || place AS medication_id, asset_id AS source_doc_id, place::INT AS position, pet_id,
    drug.name AS name, drug.dosage AS dosage, drug.frequency AS frequency, drug.route AS route,
        event_date AS start_date,
    event_date + drug.duration_days - 1 AS end_date, provider_name AS prescribing_vet,
    start_date <= {AS_OF} AND coalesce(end_date >= {AS_OF}, true) AS is_active
FROM (SELECT *, unnest(medications) AS drug, generate_subscripts(medications, 1) AS place FROM {DOCUMENTS}
WHERE has_event)
WHERE drug.name IS NOT NULL"""

MERGED_CATALOGUE = f"""
SELECT asset_id,
    CASE WHEN d.asset_id IS NULL THEN 'kept' WHEN a.asset_id IS NULL THEN 'inserted' ELSE 'updated' END AS action,
    coalesce(d.pet_id, a.pet_id) AS pet_id, coalesce(d.asset_type, a.asset_type) AS asset_type,
    coalesce(d.upload_date, a.upload_date) AS upload_date, coalesce(d.storage_uri, a.storage_uri) AS storage_uri,
    coalesce(d.filename, a.filename) AS filename, coalesce(d.mime_type, a.mime_type) AS mime_type,
    CASE WHEN d.ocr_text <> '' OR a.asset_id IS NULL THEN d.ocr_text ELSE a.ocr_text END AS ocr_text,
    a.caption, a.embedding_id, CASE WHEN a.asset_id IS NULL THEN false ELSE a.dlp_scanned END AS dlp_scanned,
    coalesce(a.created_at, {NOW}) AS created_at
FROM {ASSETS} a FULL JOIN {DOCUMENTS} d USING (asset_id)"""

RECORDS_PER_PET = f"""
WITH fresh AS MATERIALIZED (
    SELECT asset_id, pet_id FROM {DOCUMENTS} d ANTI JOIN health_events e ON e.source_doc_id = d.asset_id
    WHERE has_event),
records AS (
    SELECT pet_id, 'event' AS kind, NULL AS flag
    FROM (SELECT DISTINCT * EXCLUDE (event_id, created_at) FROM health_events)
    UNION ALL SELECT pet_id, 'event', NULL FROM fresh
    UNION ALL SELECT pet_id, 'medication', start_date <= {AS_OF} AND coalesce(end_date >= {AS_OF}, true)
    FROM {LATEST_MEDICATIONS}
    UNION ALL SELECT pet_id, 'medication', is_active FROM ({EXTRACTED_MEDICATIONS})
    WHERE source_doc_id IN (SELECT asset_id FROM fresh)
    UNION ALL SELECT pet_id, 'asset', ocr_text <> '' FROM ({MERGED_CATALOGUE})
    UNION ALL SELECT pet_id, 'log', NULL FROM {LOGS}
    UNION ALL SELECT pet_id, 'log', NULL FROM ({ADDED_LOGS}))
SELECT pet_id, count(*) FILTER (kind = 'event') AS n_events, count(*) FILTER (kind = 'medication') AS n_medications,
    count(*) FILTER (kind = 'medication' AND flag) AS n_active, count(*) FILTER (kind = 'asset') AS n_assets,
    count(*) FILTER (kind = 'asset' AND flag) AS n_scanned, count(*) FILTER (kind = 'log') AS n_logs
FROM records GROUP BY pet_id"""

SCORED_EVENTS = f"""
WITH best AS (
    SELECT *, status = 'ok' AS by_reply, {extract_all_matches("ocr_text", VISIT_DATE_PATTERN)}[1] AS visit,
        {extract_all_matches("ocr_text", build_field_pattern("Diagnosis"))}[1] AS diagnosis
    FROM {PARSED_SCANS} WHERE ocr_text <> ''
    QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY by_reply DESC, processed_at DESC, scan_id DESC) = 1)
SELECT * FROM (
    SELECT 'evt-' || sha256(asset_id)[:32] AS event_id, asset_id AS source_doc_id, pet_id,
        if(by_reply, event_date, {try_parse_date("visit")}) AS event_date,
        if(by_reply, event_type, 'vet_visit') AS event_type, if(by_reply, title, diagnosis) AS title,
        ocr_text AS description, confidence AS extraction_confidence
    FROM {DEDUPLICATED_MESSAGES} JOIN best USING (asset_id) LEFT JOIN ({EXTRACTION_SCORES}) USING (scan_id)
    WHERE asset_type = 'pdf')
WHERE event_date IS NOT NULL AND title IS NOT NULL"""
