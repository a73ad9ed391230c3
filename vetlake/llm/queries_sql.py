"""Brute-force DuckDB SQL reference implementations of the corpus reports that have a single exact result."""

_LOWERCASE_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_ALPHANUMERIC_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"
_NON_WHITESPACE_PATTERN = r"'[^\x20\x09-\x0D]+'"

BENCHMARK_HITS = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_ALPHANUMERIC_PATTERN}) AS words FROM documents
), items AS (
    SELECT item_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_ALPHANUMERIC_PATTERN}) AS words, least(len(words), 10) AS width
    FROM benchmark WHERE width > 0
), item_windows AS (
    SELECT item_id,
           unnest([array_to_string(words[n + 1:n + width], ' ') FOR n IN range(len(words) - width + 1)]) AS phrase
    FROM items
), doc_windows AS (
    SELECT doc, width, unnest(range(len(words) - width + 1)) AS start,
           unnest([array_to_string(words[n + 1:n + width], ' ') FOR n IN range(len(words) - width + 1)]) AS phrase
    FROM docs, (SELECT DISTINCT width FROM items)
), hits AS (
    SELECT doc, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM (SELECT doc, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS word
          FROM doc_windows JOIN item_windows USING (phrase))
    GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc)
"""

REVISITED_PAGES = """
WITH ranked AS (
    SELECT page_id, payload, strlen(payload) >= 1000 AND row_number() OVER copies > 1 AS is_revisit,
           first(page_id) OVER copies AS original
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
    WINDOW copies AS (PARTITION BY payload ORDER BY page_id DESC NULLS LAST)
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(is_revisit, 'revisit', 'response') AS record_type, if(is_revisit, original, NULL) AS refers_to
FROM ranked
"""

REMOVED_PASSAGES = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, regexp_extract_all(coalesce(text, ''), {_NON_WHITESPACE_PATTERN}) AS words
    FROM documents
), placed AS MATERIALIZED (
    SELECT doc, doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n_words FROM docs
), windows AS (
    SELECT doc, doc_id, place,
           string_agg(word, ' ') OVER (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
           AS phrase
    FROM placed QUALIFY place + 50 <= n_words
), removed AS (
    SELECT DISTINCT doc, unnest(range(place, place + 50)) AS place
    FROM (SELECT doc, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase))
), kept AS (
    SELECT doc, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS joined
    FROM placed ANTI JOIN removed USING (doc, place) GROUP BY doc
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(joined, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc)
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, list_distinct([
               array_to_string(words[n + 1:n + 5], ' ') FOR n IN range(greatest(len(words) - 4, sign(len(words))))
           ]) AS shingles
    FROM (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_NON_WHITESPACE_PATTERN}) AS words FROM documents)
), members AS (
    SELECT doc, len(shingles) AS size, unnest(shingles) AS shingle FROM docs
), links AS MATERIALIZED (
    SELECT a.doc, b.doc AS other FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc, b.doc, a.size, b.size HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
), reached(origin, doc) AS (
    SELECT doc, doc FROM docs UNION SELECT origin, other FROM reached JOIN links USING (doc)
), groups AS (
    SELECT origin AS doc, min(doc_id) AS component_id, count(*) AS component_size
    FROM reached JOIN docs USING (doc) GROUP BY origin
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, component_size FROM docs JOIN groups USING (doc)
"""
