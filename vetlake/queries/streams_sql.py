"""DuckDB reference SQL for the final output of the ``streams`` queries, computed in batch over the source tables."""

from vetlake.queries.terms_sql import (
    CURRENT_VECTORS,
    LOG_ENTRIES,
    LOGS,
    SESSIONS,
    UPLOAD_MESSAGES,
    URGENCY_LEVELS,
)

INBOX_MESSAGES = (
    f"SELECT message_id, publish_time, payload, asset_id FROM {UPLOAD_MESSAGES}"
)

STALLED_UPLOADS = f"""
SELECT message_id, asset_id, pet_id, publish_time FROM {UPLOAD_MESSAGES} m
WHERE status = 'admitted' AND asset_type = 'pdf' AND NOT EXISTS (
    SELECT 1 FROM document_texts s
    WHERE s.asset_id = m.asset_id AND ocr_text <> ''
        AND epoch_us(processed_at) - epoch_us(publish_time) <= 1800 * 1000000)"""

ADDED_LOGS = f"""
SELECT * EXCLUDE (message_id, publish_time, errors) FROM {LOG_ENTRIES}
WHERE len(errors) = 0 AND log_id NOT IN (SELECT log_id FROM daily_logs)
QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY publish_time, message_id) = 1"""

SYMPTOM_EPISODES = f"""
WITH symptoms AS (SELECT * FROM {LOGS} WHERE log_type = 'symptom'),
starts AS (
    SELECT DISTINCT pet_id, log_date AS start_date FROM symptoms a
    WHERE NOT EXISTS (SELECT 1 FROM symptoms b WHERE b.pet_id = a.pet_id AND a.log_date - b.log_date BETWEEN 1 AND 3))
SELECT s.pet_id, start_date, max(log_date) AS end_date, count(*) AS n_logs,
    max(value_numeric) FILTER (isfinite(value_numeric)) AS max_severity
FROM symptoms s ASOF JOIN starts e ON s.pet_id = e.pet_id AND log_date >= start_date GROUP BY ALL"""

STORED_VECTORS = f"""
SELECT embedding_id, update_id, corpus, source_id, pet_id, embedding, updated_at FROM {CURRENT_VECTORS}"""

TRIAGE_WINDOWS = f"""
SELECT to_timestamp((floor(epoch_us(created_at) / 21600e6) - back) * 21600) AS window_start, count(*) AS n_sessions,
    count(*) FILTER (urgency_level = 'emergency') AS n_emergencies,
    count(*) FILTER (coalesce(urgency_level, '') NOT IN {URGENCY_LEVELS}) AS n_failed,
    avg(latency_ms) AS avg_latency_ms, 10 * n_failed > n_sessions AS alert
FROM (SELECT *, unnest(range(4)) AS back FROM {SESSIONS}) GROUP BY window_start"""
