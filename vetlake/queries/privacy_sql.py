"""DuckDB reference SQL for the ``privacy`` queries."""

from vetlake.queries.terms_sql import ASSETS, EVENTS, LOGS, SESSIONS

_PII_PATTERNS = {
    "PERSON_NAME": r"Owner: \p{L}",
    "DATE_OF_BIRTH": r"DOB: \d{4}-\d{2}-\d{2}",
    "MEDICAL_RECORD_NUMBER": r"MRN: [a-z0-9-]+",
    "EMAIL_ADDRESS": r"[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}",
    "PHONE_NUMBER": r"(\(\d{3}\) |\b\d{3}-)\d{3}-\d{4}\b",
}


def _match_counts_sql(table: str, text_column: str) -> str:
    """Build a subquery with one row per input row and info type, with the PII match count as ``n``."""
    selects = (
        f"SELECT *, '{info_type}' AS info_type, "
        f"coalesce(len(regexp_extract_all({text_column}, '(?i){pattern}')), 0) AS n FROM {table}"
        for info_type, pattern in _PII_PATTERNS.items()
    )
    return f"({' UNION ALL '.join(selects)})"


SCAN_FINDINGS = f"""
SELECT scan_id, asset_id, info_type, unnest(range(1, n + 1))::INT AS match_no,
    CASE WHEN info_type IN ('PERSON_NAME', 'PHONE_NUMBER') THEN 'LIKELY' ELSE 'VERY_LIKELY' END AS likelihood
FROM {_match_counts_sql("document_texts", "ocr_text")}"""

CATALOGUE_FINDINGS = f"""
SELECT asset_id, coalesce(ocr_text <> '', false) AS dlp_scanned, sum(n)::INT AS n_findings,
    coalesce(list(info_type ORDER BY info_type) FILTER (n > 0), []) AS info_types,
    '{{' || string_agg('"' || info_type || '":' || n, ',' ORDER BY info_type) FILTER (n > 0) || '}}' AS dlp_findings
FROM {_match_counts_sql(ASSETS, "ocr_text")} GROUP BY asset_id, ocr_text"""

COLUMN_TAGS = f"""
WITH texts AS (
    SELECT 'health_events' AS table_name, 'description' AS column_name, pet_id, description AS body FROM {EVENTS}
    UNION ALL SELECT 'health_events', 'notes', pet_id, notes FROM {EVENTS}
    UNION ALL SELECT 'media_assets', 'caption', pet_id, caption FROM {ASSETS}
    UNION ALL SELECT 'media_assets', 'ocr_text', pet_id, ocr_text FROM {ASSETS}
    UNION ALL SELECT 'daily_logs', 'value_text', pet_id, value_text FROM {LOGS}
    UNION ALL SELECT 'triage_sessions', 'user_query', pet_id, user_query FROM {SESSIONS}
    UNION ALL SELECT 'triage_sessions', 'augmented_prompt', pet_id, augmented_prompt FROM {SESSIONS})
SELECT table_name, column_name, info_type, count(*) FILTER (body <> '') AS n_values,
    count(*) FILTER (n > 0) AS n_flagged,
    count(DISTINCT pet_id) FILTER (n > 0) AS n_pets
FROM {_match_counts_sql("texts", "body")} GROUP BY ALL"""
