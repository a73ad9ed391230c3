"""DuckDB reference SQL for the queries in ``vectors``."""

from vetlake.queries.terms_sql import (
    ASSETS,
    CURRENT_VECTORS,
    EVENTS,
    REQUESTS,
    IS_USABLE_EMBEDDING,
    cosine_similarity,
    utc_date,
)


def _split_into_chunks(table: str, key: str, text_col: str) -> str:
    return f"""(
    SELECT {key}, n::INT AS chunk_no, substring({text_col}, 800 * n + 1, 1000) AS chunk_text
    FROM (SELECT {key}, {text_col}, unnest(range(length({text_col}) // 800 + 1)) AS n FROM {table} WHERE {text_col} <> '')
    WHERE n = 0 OR length({text_col}) > 800 * n + 200)"""


def with_text_embedding(table: str, key: str, text_col: str) -> str:
    """Return a subquery that adds the word-count ``embedding`` of ``text_col`` to ``table``. ``key`` must be unique."""
    return rf"""(
    WITH texts AS MATERIALIZED (SELECT * FROM {table}),
    buckets AS (
        SELECT {key}, ('0x' || md5(word)[:8])::BIGINT % 64 AS bucket, count(*) AS n
        FROM (SELECT {key}, unnest(regexp_extract_all(lower({text_col}), '[\p{{L}}\p{{Nd}}]+')) AS word
        FROM texts) GROUP BY ALL),
    counted AS (SELECT {key}, map(list(bucket), list(n)) AS counts, sqrt(sum(n * n)) AS norm FROM buckets GROUP BY ALL)
    SELECT texts.*, CASE WHEN norm > 0 THEN [(coalesce(counts[b], 0) / norm)::FLOAT FOR b IN range(64)] END AS embedding
    FROM texts LEFT JOIN counted USING ({key}))"""


_EVENT_TEXTS = f"""(
    SELECT event_id, pet_id, concat_ws(' ', nullif(title, ''), nullif(list_aggregate(diagnoses, 'string_agg', ' '), ''),
        nullif(substring(description, 1, 2000), '')) AS embedding_text
    FROM {EVENTS})"""

EMBEDDING_TEXTS = f"SELECT event_id, embedding_text, length(embedding_text)::INT AS n_chars FROM {_EVENT_TEXTS}"

EVENT_EMBEDDINGS = f"SELECT event_id, pet_id, embedding FROM {with_text_embedding(_EVENT_TEXTS, 'event_id', 'embedding_text')}"

RECORD_CHUNKS = f"""
SELECT asset_id, chunk_no, chunk_no * 800 AS start_offset, chunk_text FROM {_split_into_chunks(ASSETS, "asset_id", "ocr_text")}"""

KNOWLEDGE_CHUNKS = f"""
SELECT doc_id, chunk_no, concat_ws('-', 'doc', doc_id, chunk_no) AS embedding_id, chunk_text, embedding
FROM {with_text_embedding(_split_into_chunks("documents", "doc_id", "text"), "doc_id, chunk_no", "chunk_text")}"""

UPSERTED_VECTORS = f"""
SELECT embedding_id, update_id, corpus, source_id, pet_id, embedding, updated_at, action
FROM {CURRENT_VECTORS} JOIN (
    SELECT embedding_id,
        CASE WHEN bool_and(early) THEN 'kept' WHEN bool_or(early) THEN 'replaced' ELSE 'inserted' END AS action
    FROM (SELECT *, updated_at < TIMESTAMPTZ '2026-01-01 00:00:00+00' AS early FROM vector_updates WHERE {IS_USABLE_EMBEDDING})
    GROUP BY embedding_id) USING (embedding_id)"""

EMBEDDING_LINKS = f"""
WITH owned AS (
    SELECT v.*, CASE corpus WHEN 'photo' THEN source_id WHEN 'event' THEN source_doc_id END AS asset_id
    FROM {CURRENT_VECTORS} v LEFT JOIN {EVENTS} ON event_id = source_id)
SELECT asset_id, a.embedding_id AS old_embedding_id, coalesce(v.embedding_id, a.embedding_id) AS embedding_id,
    coalesce(v.embedding_id, a.embedding_id) IS DISTINCT FROM a.embedding_id AS changed
FROM {ASSETS} a LEFT JOIN owned v USING (asset_id)
QUALIFY row_number() OVER (PARTITION BY asset_id ORDER BY updated_at DESC, update_id DESC) = 1"""

NEAREST_KNOWLEDGE = f"""
SELECT request_id, embedding_id,
    row_number() OVER (PARTITION BY request_id ORDER BY round(score, 6) DESC, embedding_id)::INT AS rank, score
FROM (SELECT request_id, embedding_id, {cosine_similarity("q.embedding", "c.embedding")} AS score
      FROM (SELECT * FROM {REQUESTS} WHERE kind = 'triage' AND {IS_USABLE_EMBEDDING}) q, (SELECT * FROM kb_chunks WHERE {IS_USABLE_EMBEDDING}) c)
QUALIFY rank <= 5"""

_PHOTOS = f"""(
    SELECT a.*, embedding FROM {ASSETS} a JOIN {CURRENT_VECTORS} USING (embedding_id) WHERE asset_type = 'photo')"""

MATCHING_PHOTOS = f"""
SELECT request_id, asset_id,
    row_number() OVER (PARTITION BY request_id ORDER BY round(score, 6) DESC, asset_id)::INT AS rank, score
FROM (SELECT request_id, asset_id, {cosine_similarity("q.embedding", "p.embedding")} AS score
      FROM (SELECT * FROM {REQUESTS} WHERE kind = 'photo' AND {IS_USABLE_EMBEDDING}) q JOIN {_PHOTOS} p USING (pet_id)
      WHERE (taken_from IS NULL OR {utc_date("taken_at")} >= taken_from)
        AND (taken_to IS NULL OR {utc_date("taken_at")} <= taken_to)
        AND (tag IS NULL OR list_contains([lower(trim(t, ' ')) FOR t IN auto_tags], lower(trim(tag, ' '))))
        AND (place IS NULL OR lower(trim(place, ' ')) = lower(trim(location, ' '))))
QUALIFY rank <= 5"""

PHOTO_GROUPS = f"""
WITH RECURSIVE photos AS MATERIALIZED {_PHOTOS},
links AS MATERIALIZED (
    SELECT x.asset_id AS a, y.asset_id AS b FROM photos x JOIN photos y USING (pet_id)
    WHERE round({cosine_similarity("x.embedding", "y.embedding")}, 6) >= 0.95),
reach(asset_id, pet_id, other) AS (
    SELECT asset_id, pet_id, asset_id FROM photos UNION SELECT asset_id, pet_id, b FROM reach JOIN links ON a = other)
SELECT asset_id, pet_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL"""

# Exact score of every request-vector pair, used as ground truth for the approximate ``indexed_topk``.
EXACT_CORPUS_SCORES = f"""
SELECT kind, request_id, embedding_id, {cosine_similarity("q.embedding", "v.embedding")} AS score
FROM (SELECT * FROM {REQUESTS} WHERE {IS_USABLE_EMBEDDING}) q
JOIN {CURRENT_VECTORS} v ON corpus = CASE kind WHEN 'triage' THEN 'event' WHEN 'photo' THEN 'photo' END"""
