"""DuckDB reference SQL for the ``quality`` queries."""

from vetlake.queries.terms_sql import (
    AS_OF,
    ASSETS,
    CURRENT_VECTORS,
    EVENT_TYPES,
    EVENTS,
    DEDUPLICATED_MESSAGES,
    LATEST_MEDICATIONS,
    LATEST_PETS,
    NOW,
    UPLOAD_MESSAGES,
    URGENCY_LEVELS,
    utc_date,
)

_REQUIRED_COLUMNS = {
    "pets": ["pet_id", "owner_id", "name", "species", "created_at", "updated_at"],
    "health_events": [
        "event_id",
        "pet_id",
        "event_date",
        "event_type",
        "title",
        "created_at",
    ],
    "medications": [
        "medication_id",
        "pet_id",
        "name",
        "start_date",
        "is_active",
        "created_at",
        "updated_at",
    ],
    "media_assets": [
        "asset_id",
        "pet_id",
        "asset_type",
        "upload_date",
        "storage_uri",
        "filename",
        "created_at",
    ],
    "daily_logs": ["log_id", "pet_id", "log_date", "log_type", "created_at"],
    "triage_sessions": ["session_id", "pet_id", "created_at", "user_query"],
}
_ACCEPTED_VALUES = [
    ("pets", "sex", "('male', 'female', 'unknown')"),
    ("health_events", "event_type", EVENT_TYPES),
    ("medications", "route", "('oral', 'topical', 'injection', 'other')"),
    ("media_assets", "asset_type", "('photo', 'pdf', 'video', 'audio', 'other')"),
    ("daily_logs", "log_type", "('feeding', 'weight', 'behaviour', 'note', 'symptom')"),
    ("daily_logs", "source", "('user', 'voice', 'auto')"),
    ("triage_sessions", "urgency_level", URGENCY_LEVELS),
]


def _rule_sql(
    table: str, rule: str, failed_count_expr: str, checked_column: str = "*"
) -> str:
    counts = f"count({checked_column}) AS n_checked, {failed_count_expr} AS n_failed"
    return f"SELECT '{table}' AS table_name, '{rule}' AS rule, {counts} FROM {table}"


def _count_if_sql(*conditions: str) -> str:
    return f"count(*) FILTER ({' OR '.join(conditions)})"


RULE_VIOLATIONS = " UNION ALL ".join(
    [
        *(
            _rule_sql(
                table,
                "required",
                _count_if_sql(
                    *(f"coalesce({name}::VARCHAR, '') = ''" for name in columns)
                ),
            )
            for table, columns in _REQUIRED_COLUMNS.items()
        ),
        *(
            _rule_sql(
                table, "duplicate_key", f"count(*) - count(DISTINCT {columns[0]})"
            )
            for table, columns in _REQUIRED_COLUMNS.items()
        ),
        *(
            _rule_sql(
                table,
                "orphan_pet",
                _count_if_sql("pet_id NOT IN (SELECT pet_id FROM pets)"),
            )
            for table in list(_REQUIRED_COLUMNS)[1:]
        ),
        _rule_sql(
            "health_events",
            "orphan_source",
            _count_if_sql(
                "source_doc_id IS NOT NULL AND source_doc_id NOT IN (SELECT asset_id FROM media_assets)"
            ),
            "source_doc_id",
        ),
        *(
            _rule_sql(
                table, f"enum_{name}", _count_if_sql(f"{name} NOT IN {values}"), name
            )
            for table, name, values in _ACCEPTED_VALUES
        ),
    ]
)

PET_REGISTRY = f"SELECT * FROM {LATEST_PETS}"

PET_IDENTITIES = r"""
WITH RECURSIVE traits AS (
    SELECT pet_id, owner_id, lower(trim(name, ' ')) AS name, date_of_birth,
        nullif(regexp_extract(regexp_replace(microchip_id, '[ -]', '', 'g'), '^\d{15}$'), '') AS chip
    FROM pets),
links AS (
    SELECT a.pet_id AS a, b.pet_id AS b FROM traits a JOIN traits b USING (chip) WHERE chip <> repeat('0', 15)
    UNION SELECT a.pet_id, b.pet_id FROM traits a JOIN traits b USING (owner_id, name, date_of_birth)),
reach(pet_id, other) AS (
    SELECT pet_id, pet_id FROM pets UNION SELECT pet_id, b FROM reach JOIN links ON a = other)
SELECT pet_id, min(other) AS canonical_pet_id, count(DISTINCT other) AS n_ids FROM reach GROUP BY pet_id"""

CORRECTED_FLAGS = f"""
SELECT medication_id, pet_id, start_date, end_date, NOT m.is_active AS is_active, {NOW} AS updated_at
FROM {LATEST_MEDICATIONS} m WHERE m.is_active <> (start_date <= {AS_OF} AND coalesce(end_date >= {AS_OF}, true))"""

RETRIED_EVENTS = f"""
SELECT event_id, pet_id, first_value(event_id) OVER writes AS kept_event_id,
    (epoch_us(created_at) - epoch_us(first_value(created_at) OVER writes)) // 1000000 AS delay_seconds
FROM {EVENTS}
WINDOW writes AS (
    PARTITION BY pet_id, event_date, event_type, title, description, provider_name, diagnoses, procedures, vaccines,
        lab_results, notes, source_doc_id, extraction_confidence
    ORDER BY created_at, event_id)
QUALIFY event_id <> kept_event_id"""

EVENT_SOURCES = f"""
SELECT event_id, asset_id, filename, storage_uri,
    CASE WHEN coalesce(source_doc_id, '') = '' THEN 'none'
        WHEN asset_id IS NULL THEN 'broken' ELSE 'linked' END AS link_status
FROM {EVENTS} LEFT JOIN {ASSETS} ON asset_id = nullif(source_doc_id, '')"""

RELINKED_SOURCES = f"""
SELECT event_id, source_doc_id AS old_source_doc_id,
    first(asset_id ORDER BY abs(epoch_us(a.created_at) - epoch_us(e.created_at)), asset_id) AS asset_id,
    count(asset_id) AS n_candidates
FROM {EVENTS} e LEFT JOIN {ASSETS} a ON a.pet_id = e.pet_id AND ocr_text = description
WHERE description <> '' AND source_doc_id IS NOT NULL
  AND (source_doc_id = '' OR source_doc_id NOT IN (SELECT asset_id FROM media_assets))
GROUP BY event_id, source_doc_id"""

VECTOR_DISCREPANCIES = f"""
WITH vectors AS {CURRENT_VECTORS},
sources AS (
    SELECT 'event' AS corpus, event_id AS source_id, pet_id, true AS needs_vector FROM {EVENTS}
    UNION ALL SELECT 'photo', asset_id, pet_id, asset_type = 'photo' FROM {ASSETS})
SELECT corpus || '_without_vector' AS problem, source_id AS item_id, pet_id
FROM sources ANTI JOIN vectors USING (corpus, source_id) WHERE needs_vector
UNION ALL SELECT 'orphan_vector', embedding_id, NULL FROM vectors ANTI JOIN sources USING (corpus, source_id)
UNION ALL SELECT 'wrong_pet', embedding_id, s.pet_id
FROM vectors v JOIN sources s USING (corpus, source_id) WHERE v.pet_id IS DISTINCT FROM s.pet_id
UNION ALL SELECT 'dangling_link', asset_id, pet_id
FROM {ASSETS} ANTI JOIN vectors USING (embedding_id) WHERE embedding_id IS NOT NULL"""

ASSET_LINEAGE = f"""
WITH vectors AS (
    SELECT source_id AS asset_id, embedding_id FROM vector_updates WHERE corpus = 'photo'
    UNION SELECT source_doc_id, embedding_id FROM vector_updates JOIN health_events ON event_id = source_id
    WHERE corpus = 'event'),
uses AS (SELECT session_id, created_at, unnest(retrieved_doc_ids) AS embedding_id FROM triage_sessions)
SELECT a.asset_id, count(DISTINCT event_id) AS n_events, count(DISTINCT v.embedding_id) AS n_vectors,
    count(DISTINCT session_id) AS n_sessions, max(u.created_at) AS last_used_at
FROM {ASSETS} a LEFT JOIN health_events ON source_doc_id = a.asset_id
    LEFT JOIN vectors v ON v.asset_id = a.asset_id LEFT JOIN uses u ON u.embedding_id = v.embedding_id
GROUP BY a.asset_id"""

INGESTION_PER_DAY = f"""
WITH traffic AS (
    SELECT {utc_date("m.publish_time")} AS day, count(*) AS n_deliveries, count(DISTINCT message_id) AS n_messages,
        count(DISTINCT message_id) FILTER (status <> 'admitted') AS n_refused
    FROM queue_messages JOIN {UPLOAD_MESSAGES} m USING (message_id) GROUP BY ALL),
assets AS (
    SELECT asset_id, {utc_date("publish_time")} AS day, asset_type = 'pdf' AS is_pdf, count(scan_id) AS n_scans,
        min(epoch_us(processed_at) - epoch_us(publish_time)) / 1e6 AS wait
    FROM {DEDUPLICATED_MESSAGES} LEFT JOIN document_texts USING (asset_id) GROUP BY ALL)
SELECT day, n_deliveries, n_messages, n_refused, count(asset_id) AS n_assets, count(*) FILTER (is_pdf) AS n_pdfs,
    count(*) FILTER (is_pdf AND n_scans = 0) AS n_unscanned, count(*) FILTER (is_pdf AND n_scans > 1) AS n_retried,
    avg(wait) FILTER (is_pdf) AS avg_wait_seconds, max(wait) FILTER (is_pdf) AS max_wait_seconds
FROM traffic LEFT JOIN assets USING (day) GROUP BY ALL"""

# Exact distinct counts, which ``active_pet_counts`` only approximates.
EXACT_ACTIVE_PETS = f"""
WITH activity AS (
    SELECT DISTINCT pet_id, {utc_date("created_at")} AS day
    FROM (SELECT pet_id, created_at FROM daily_logs UNION ALL SELECT pet_id, created_at FROM media_assets
          UNION ALL SELECT pet_id, created_at FROM triage_sessions))
SELECT d.day, count(*) FILTER (a.day = d.day) AS pets_1d, count(DISTINCT pet_id) AS pets_30d
FROM (SELECT DISTINCT day FROM activity) d JOIN activity a ON a.day BETWEEN d.day - 29 AND d.day GROUP BY d.day"""
