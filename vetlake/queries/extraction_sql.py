"""DuckDB reference queries for verifying the results of ``extraction``."""

from vetlake.functions.prompts import EXTRACTION_PROMPT_PREFIX, EXTRACTION_PROMPT_SUFFIX
from vetlake.queries.terms_sql import (
    LATEST_SCANS,
    PARSED_SCANS,
    VISIT_DATE_PATTERN,
    extract_all_matches,
    build_field_pattern,
    try_parse_date,
)

_DRUG_PATTERN = r"(?:Treatment|Medication): ([A-Za-z]+) (\d+(?:\.\d+)?(?:mg|mcg|ml))"
_PRESCRIPTION_PATTERN = (
    _DRUG_PATTERN + r"( PO| SC| TOP)?( SID| BID| TID| PRN)?(?: x (\d{1,4}) day)?"
)
_ENTITY_PATTERNS = {
    "patient_name": r"Patient: ([^(]+?)(?: \(|\.\s|\.?$)",
    "visit_date": VISIT_DATE_PATTERN,
    "diagnosis": build_field_pattern("Diagnosis"),
    "medication": _DRUG_PATTERN,
}

LABELLED_ENTITIES = " UNION ALL ".join(
    f"""
    SELECT scan_id, asset_id, '{entity_type}' AS entity_type, generate_subscripts(found, 1)::INT AS entity_no,
        unnest(found) AS value, NULL::DOUBLE AS confidence
    FROM (SELECT *, {extract_all_matches("ocr_text", pattern)} AS found FROM document_texts)"""
    for entity_type, pattern in _ENTITY_PATTERNS.items()
)

STRUCTURED_RECORDS = f"""
SELECT scan_id, 'vet_visit' AS event_type, {try_parse_date("visit")} AS event_date, diagnoses[1] AS title, diagnoses,
    {extract_all_matches("ocr_text", build_field_pattern("Procedure"))} AS procedures,
    {extract_all_matches("ocr_text", build_field_pattern("Vaccine"))} AS vaccines,
    [{{name: d.name, dosage: d.dosage,
       frequency: CASE d.frequency WHEN ' SID' THEN 'once daily' WHEN ' BID' THEN 'twice daily'
                  WHEN ' TID' THEN 'three times daily' WHEN ' PRN' THEN 'as needed' END,
       route: CASE d.route WHEN ' PO' THEN 'oral' WHEN ' SC' THEN 'injection' WHEN ' TOP' THEN 'topical' END,
       duration_days: try_cast(d.duration AS INT)}} FOR d IN drugs] AS medications
FROM (SELECT *, {extract_all_matches("ocr_text", VISIT_DATE_PATTERN)}[1] AS visit,
        {extract_all_matches("ocr_text", build_field_pattern("Diagnosis"))} AS diagnoses,
        [regexp_extract(phrase, '{_PRESCRIPTION_PATTERN}', ['name', 'dosage', 'route', 'frequency', 'duration'])
         FOR phrase IN {extract_all_matches("ocr_text", _PRESCRIPTION_PATTERN, 0)}] AS drugs
      FROM document_texts WHERE ocr_text <> '')"""

EXTRACTION_PROMPTS = f"""
SELECT asset_id, scan_id, length(coalesce(ocr_text, ''))::INT AS text_chars,
    concat($${EXTRACTION_PROMPT_PREFIX}$$, ocr_text, $${EXTRACTION_PROMPT_SUFFIX}$$) AS prompt
FROM {LATEST_SCANS}"""

PARSED_RESPONSES = f"SELECT * EXCLUDE (asset_id, processed_at, ocr_text, model_version) FROM {PARSED_SCANS}"

EXTRACTION_SCORES = f"""
SELECT scan_id, model_version, len(claims)::INT AS n_values,
    list_sort([c FOR c IN claims IF NOT contains(lower(coalesce(ocr_text, '')), c)]) AS unsupported,
    1 - len(unsupported) / n_values AS confidence
FROM (SELECT *, list_distinct([lower(trim(c, ' '))
        FOR c IN [event_date::VARCHAR, provider_name] || diagnoses || procedures || vaccines
            || [d.name FOR d IN medications]
        IF trim(c, ' ') <> '']) AS claims
      FROM {PARSED_SCANS} WHERE status = 'ok')"""

RECOVERED_EXTRACTIONS = f"""
WITH attempts AS (
    SELECT asset_id, count(*)::INT AS n_scans,
        last(coalesce(ocr_text <> '' AND status = 'ok', false) ORDER BY processed_at, scan_id) AS succeeded,
        last({{day: event_date, kind: event_type, title: title}} ORDER BY processed_at, scan_id)
            FILTER (ocr_text <> '' AND status = 'ok') AS reply,
        last(ocr_text ORDER BY processed_at, scan_id) FILTER (ocr_text <> '') AS body
    FROM {PARSED_SCANS} GROUP BY asset_id),
labelled AS (
    SELECT *, {extract_all_matches("body", VISIT_DATE_PATTERN)}[1] AS visit,
        {extract_all_matches("body", build_field_pattern("Diagnosis"))}[1] AS diagnosis
    FROM attempts WHERE NOT succeeded),
recovered AS (
    SELECT *, CASE WHEN reply IS NOT NULL THEN reply WHEN {try_parse_date("visit")} IS NOT NULL AND diagnosis IS NOT NULL
        THEN {{day: try_cast(visit AS DATE), kind: 'vet_visit', title: diagnosis}} END AS found
    FROM labelled)
SELECT asset_id, n_scans,
    CASE WHEN reply IS NOT NULL THEN 'earlier_reply' WHEN found IS NOT NULL THEN 'rules' ELSE 'failed' END AS outcome,
    found.day AS event_date, found.kind AS event_type, found.title AS title
FROM recovered"""
