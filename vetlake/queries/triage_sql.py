"""DuckDB reference SQL for the ``triage`` queries."""

from vetlake.functions.prompts import TRIAGE_PROMPT_PREFIX, TRIAGE_PROMPT_SUFFIX
from vetlake.queries.ingestion_sql import DOCUMENTS
from vetlake.queries.terms_sql import (
    ASSETS,
    CURRENT_VECTORS,
    EVENTS,
    REQUESTS,
    SESSIONS,
    URGENCY_LEVELS,
    IS_USABLE_EMBEDDING,
    cosine_similarity,
    is_no_list,
    parse_model_responses,
    extract_string_list,
    utc_date,
)
from vetlake.queries.vectors_sql import NEAREST_KNOWLEDGE, with_text_embedding


def _parse_answers(questions: str) -> str:
    return f"""(
    SELECT *, j->>'urgency_level' AS urgency_level, {extract_string_list("parsed_causes")} AS parsed_causes,
        j->>'recommended_action' AS recommended_action
    FROM (SELECT * REPLACE (CASE WHEN status = 'ok' THEN j END AS j) FROM (
        SELECT *, CASE WHEN coalesce(body, '') = '' THEN 'no_reply'
            WHEN j IS NULL OR {is_no_list("parsed_causes")} THEN 'malformed'
            WHEN coalesce(j->>'urgency_level', '') NOT IN {URGENCY_LEVELS} THEN 'bad_urgency' ELSE 'ok' END AS status
        FROM {parse_model_responses(questions)})))"""


def _select_top_five(scores: str) -> str:
    """Build a subquery of each session's top five IDs per ``section``, combined and separate, with their mean score."""
    return f"""(
    SELECT session_id, list(id ORDER BY section, rank) AS ids, avg(score) AS retrieval_score_avg,
        list(id ORDER BY rank) FILTER (section = 1) AS first_ids,
        list(id ORDER BY rank) FILTER (section = 2) AS last_ids
    FROM (SELECT *, row_number() OVER (PARTITION BY session_id, section ORDER BY round(score, 6) DESC, id) AS rank
          FROM {scores} QUALIFY rank <= 5)
    GROUP BY session_id)"""


_QUESTIONS = f"(SELECT * FROM {REQUESTS} WHERE kind = 'triage')"
_ANSWERS = _parse_answers(_QUESTIONS)

_RETRIEVED = f"""(
    WITH history AS (
        SELECT request_id, embedding_id, {cosine_similarity("q.embedding", "v.embedding")} AS score,
            title || coalesce(' ' || nullif(description, ''), '') AS body
        FROM (SELECT * FROM {REQUESTS} WHERE kind = 'triage' AND {IS_USABLE_EMBEDDING}) q JOIN {EVENTS} USING (pet_id)
        JOIN {CURRENT_VECTORS} v ON source_id = event_id AND corpus = 'event'),
    hits AS (
        SELECT 1 AS section, request_id, embedding_id, score, chunk_text AS body, rank
        FROM ({NEAREST_KNOWLEDGE}) JOIN kb_chunks USING (embedding_id)
        UNION ALL
        SELECT 2, *, row_number() OVER (PARTITION BY request_id ORDER BY round(score, 6) DESC, embedding_id) AS rank
        FROM history QUALIFY rank <= 5)
    SELECT request_id, list(embedding_id ORDER BY section, rank) AS ids, list(body ORDER BY section, rank) AS texts,
        avg(score) AS mean_score
    FROM hits GROUP BY request_id)"""

TRIAGE_CONTEXTS = f"""
SELECT request_id AS session_id, coalesce(ids, []) AS retrieved_doc_ids, coalesce(texts, []) AS context_texts,
    array_to_string([$${TRIAGE_PROMPT_PREFIX}$$] || ['[' || i || '] ' || t FOR t, i IN context_texts]
        || ['Question: ' || query_text, $${TRIAGE_PROMPT_SUFFIX}$$], chr(10) || chr(10)) AS augmented_prompt
FROM {REQUESTS} LEFT JOIN {_RETRIEVED} USING (request_id) WHERE kind = 'triage'"""

TRIAGE_RESULTS = f"""
SELECT request_id AS session_id, pet_id, coalesce(ids, []) AS retrieved_doc_ids, mean_score AS retrieval_score_avg,
    urgency_level, parsed_causes, recommended_action
FROM {_ANSWERS} LEFT JOIN {_RETRIEVED} USING (request_id)"""

_RECORD_TEXTS = f"""(
    SELECT asset_id, pet_id,
        concat_ws(' ', title, list_aggregate(diagnoses, 'string_agg', ' '), ocr_text[:2000]) AS body
    FROM {DOCUMENTS} WHERE has_event)"""

ANSWER_SOURCES = f"""
WITH questions AS MATERIALIZED
    {with_text_embedding(f"(SELECT * EXCLUDE (embedding) FROM {_QUESTIONS})", "request_id", "query_text")},
knowledge AS MATERIALIZED {with_text_embedding("(SELECT embedding_id, chunk_text FROM kb_chunks)", "embedding_id", "chunk_text")},
records AS MATERIALIZED {with_text_embedding(_RECORD_TEXTS, "asset_id", "body")},
scores AS (
    SELECT 1 AS section, request_id AS session_id, embedding_id AS id, {cosine_similarity("q.embedding", "c.embedding")} AS score
    FROM questions q, knowledge c
    UNION ALL
    SELECT 2, request_id, asset_id, {cosine_similarity("q.embedding", "r.embedding")}
    FROM questions q JOIN records r USING (pet_id))
SELECT request_id AS session_id, pet_id, coalesce(first_ids, []) AS knowledge_ids,
    coalesce(last_ids, []) AS source_doc_ids, retrieval_score_avg, urgency_level
FROM {_ANSWERS} LEFT JOIN {_select_top_five("scores WHERE score IS NOT NULL")} best ON best.session_id = request_id"""

PHOTO_TRIAGE_RESULTS = f"""
WITH questions AS MATERIALIZED (
    SELECT question_id::VARCHAR AS session_id, q.pet_id, q.asset_id, v.embedding,
        CASE WHEN a.asset_id IS NULL THEN 'no_photo' WHEN v.embedding IS NULL THEN 'no_vector' ELSE 'ok' END AS status,
        urgency_level, parsed_causes, recommended_action
    FROM {_parse_answers("(SELECT DISTINCT * FROM photo_questions)")} q
    LEFT JOIN {ASSETS} a ON a.asset_id = q.asset_id AND a.pet_id = q.pet_id AND asset_type = 'photo'
    LEFT JOIN {CURRENT_VECTORS} v ON v.embedding_id = a.embedding_id),
scores AS (
    SELECT 1 AS section, session_id, embedding_id AS id, {cosine_similarity("q.embedding", "c.embedding")} AS score
    FROM questions q, (SELECT * FROM kb_chunks WHERE {IS_USABLE_EMBEDDING}) c WHERE status = 'ok'
    UNION ALL
    SELECT 2, session_id, embedding_id, {cosine_similarity("q.embedding", "v.embedding")}
    FROM questions q JOIN {EVENTS} USING (pet_id) JOIN {CURRENT_VECTORS} v ON source_id = event_id AND corpus = 'event'
    WHERE status = 'ok')
SELECT session_id, pet_id, asset_id, status, coalesce(ids, []) AS retrieved_doc_ids, retrieval_score_avg,
    urgency_level, parsed_causes, recommended_action
FROM questions LEFT JOIN {_select_top_five("scores")} USING (session_id)"""

NEW_SESSIONS = f"""
SELECT request_id AS session_id, pet_id, created_at, query_text AS user_query, status, urgency_level, parsed_causes,
    recommended_action, model_version, latency_ms
FROM {_ANSWERS} WHERE request_id NOT IN (SELECT session_id FROM triage_sessions)"""

DAILY_TRIAGE_STATS = f"""
SELECT {utc_date("created_at")} AS day, model_version, urgency_level, count(*) AS n, avg(latency_ms) AS avg_latency_ms,
    avg(retrieval_score_avg) AS avg_score
FROM {SESSIONS} GROUP BY ALL"""

# Sorted latencies, used to check the rank of the approximate percentiles from ``triage_latency_percentiles``.
SORTED_LATENCIES = f"""
SELECT date_trunc('month', {utc_date("created_at")})::DATE AS month, model_version,
    list(latency_ms ORDER BY latency_ms) AS latencies
FROM {SESSIONS} WHERE latency_ms IS NOT NULL GROUP BY ALL"""

FOLLOW_UPS = f"""
SELECT model_version, urgency_level, count(*) AS n_sessions, count(wait) AS n_followed,
    count(*) FILTER (confirmed) AS n_confirmed, avg(wait) AS avg_days_to_event
FROM (SELECT session_id, model_version, urgency_level, min(event_date - day) AS wait,
        bool_or(list_has_any([lower(trim(c, ' ')) FOR c IN parsed_causes IF trim(c, ' ') <> ''],
                             [lower(trim(d, ' ')) FOR d IN diagnoses])) AS confirmed
      FROM (SELECT *, {utc_date("created_at")} AS day FROM triage_sessions) s
      LEFT JOIN health_events e ON e.pet_id = s.pet_id AND event_date >= day AND event_date <= day + 7
      GROUP BY session_id, model_version, urgency_level)
GROUP BY ALL"""

RETRIEVAL_AUDIT = f"""
WITH judged AS (
    SELECT session_id, r.id, CASE WHEN r.id IN (SELECT embedding_id FROM kb_chunks) THEN 'knowledge'
        WHEN update_id IS NULL THEN 'unknown' WHEN v.pet_id = r.pet_id THEN 'own' ELSE 'foreign' END AS origin
    FROM (SELECT *, unnest(list_distinct(retrieved_doc_ids)) AS id FROM {SESSIONS}) r
    LEFT JOIN (SELECT * FROM vector_updates WHERE {IS_USABLE_EMBEDDING}) v ON embedding_id = r.id AND updated_at <= created_at
    QUALIFY row_number() OVER (PARTITION BY session_id, r.id ORDER BY updated_at DESC, update_id DESC) = 1)
SELECT session_id, pet_id, (count(*) FILTER (origin = 'knowledge'))::INT AS n_knowledge,
    (count(*) FILTER (origin = 'own'))::INT AS n_own, (count(*) FILTER (origin = 'unknown'))::INT AS n_unknown,
    coalesce(list(id ORDER BY id) FILTER (origin = 'foreign'), []) AS foreign_ids
FROM {SESSIONS} LEFT JOIN judged USING (session_id) GROUP BY session_id, pet_id"""

ARTICLE_USAGE = """
SELECT article_id, count(DISTINCT embedding_id) AS n_chunks, count(DISTINCT id) AS n_chunks_used,
    count(DISTINCT session_id) AS n_sessions,
    count(DISTINCT session_id) FILTER (urgency_level = 'emergency') AS n_emergencies, max(created_at) AS last_used_at
FROM kb_chunks LEFT JOIN (SELECT *, unnest(retrieved_doc_ids) AS id FROM triage_sessions) ON id = embedding_id
GROUP BY article_id"""
