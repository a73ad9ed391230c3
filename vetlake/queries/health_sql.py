"""DuckDB reference queries for verifying the results of ``health``."""

from vetlake.queries.terms_sql import (
    AS_OF,
    EVENTS,
    LOGS,
    LATEST_MEDICATIONS,
    LATEST_PETS,
    WEIGHT_MEASUREMENTS,
    try_parse_json_object,
    utc_date,
)

ACTIVE_MEDICATIONS = """
SELECT pets.name AS pet_name, species, medications.name AS medication, dosage, frequency, start_date, indication
FROM medications, pets WHERE medications.pet_id = pets.pet_id AND is_active"""

RECENT_EVENTS = f"""
SELECT name AS pet_name, event_date, event_type, title, provider_name, diagnoses, procedures
FROM health_events, pets WHERE health_events.pet_id = pets.pet_id AND event_date >= {AS_OF} - INTERVAL 12 MONTH
ORDER BY event_date DESC"""

NUMBERED_HISTORY = f"""
SELECT *, row_number() OVER (PARTITION BY pet_id ORDER BY entry_date, entry_kind, entry_id) AS seq
FROM (SELECT pet_id, event_date AS entry_date, 'event' AS entry_kind, event_id AS entry_id, title AS summary
FROM {EVENTS}
    UNION ALL
    SELECT pet_id, start_date, 'medication', medication_id,
        concat_ws(' ', nullif(name, ''), nullif(dosage, ''), nullif(frequency, ''))
    FROM {LATEST_MEDICATIONS}
    UNION ALL
    SELECT pet_id, log_date, 'log', log_id, concat_ws(' ', nullif(log_type, ''), value_numeric, nullif(unit, ''))
    FROM {LOGS})"""

EVENT_CONTEXT = f"""
WITH prescriptions AS {LATEST_MEDICATIONS}
SELECT event_id, e.pet_id, event_date,
    coalesce((SELECT list_sort(list(DISTINCT lower(trim(name, ' ')))) FROM prescriptions m
              WHERE m.pet_id = e.pet_id AND start_date <= event_date AND coalesce(end_date >= event_date, true)),
                  []) AS drugs,
    kg AS weight_kg, log_date AS weighed_on
FROM {EVENTS} e LEFT JOIN {WEIGHT_MEASUREMENTS} w ON w.pet_id = e.pet_id AND log_date <= event_date
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY log_date DESC, w.created_at DESC, log_id DESC) = 1"""

VACCINATIONS = f"""
SELECT pet_id, vaccine, count(DISTINCT given)::INT AS n_doses, min(given) AS first_given, max(given) AS last_given,
    ({AS_OF} - max(given))::INT AS days_since, min(event_date) FILTER (given IS NULL) AS next_booked
FROM (SELECT pet_id, event_date, CASE WHEN event_date <= {AS_OF} THEN event_date END AS given,
        lower(trim(unnest(vaccines), ' ')) AS vaccine
      FROM health_events)
WHERE vaccine <> '' GROUP BY ALL"""

PET_HEALTH_SUMMARY = f"""
WITH prescriptions AS {LATEST_MEDICATIONS}
SELECT pet_id, name, species,
    (SELECT count(DISTINCT event_id) FROM health_events e
     WHERE e.pet_id = p.pet_id AND event_date BETWEEN {AS_OF} - INTERVAL 12 MONTH AND {AS_OF}) AS n_events_12m,
    (SELECT max(event_date) FROM health_events e
    WHERE e.pet_id = p.pet_id AND event_date <= {AS_OF}) AS last_event_date,
    coalesce((SELECT list_sort(list(DISTINCT lower(trim(m.name, ' ')))) FROM prescriptions m
              WHERE m.pet_id = p.pet_id AND is_active), []) AS active_drugs,
    (SELECT count(DISTINCT log_id) FROM daily_logs l
     WHERE l.pet_id = p.pet_id AND log_type = 'symptom' AND log_date BETWEEN {AS_OF} - 29
         AND {AS_OF}) AS n_symptoms_30d,
    (SELECT last(urgency_level ORDER BY s.created_at, session_id) FROM triage_sessions s
     WHERE s.pet_id = p.pet_id AND urgency_level IS NOT NULL) AS last_urgency
FROM {LATEST_PETS} p"""

MEDICATION_COURSES = f"""
WITH spans AS (
    SELECT pet_id, lower(trim(name, ' ')) AS drug, start_date, coalesce(end_date, DATE '9999-12-30') AS last_day
    FROM {LATEST_MEDICATIONS} WHERE last_day >= start_date),
starts AS (
    SELECT DISTINCT pet_id, drug, start_date FROM spans a
    WHERE NOT EXISTS (SELECT 1 FROM spans b WHERE b.pet_id = a.pet_id AND b.drug = a.drug
                      AND b.start_date < a.start_date AND b.last_day + 1 >= a.start_date))
SELECT c.pet_id, c.drug, c.start_date, nullif(max(last_day), DATE '9999-12-30') AS end_date, count(*) AS n_prescriptions
FROM spans s ASOF JOIN starts c ON s.pet_id = c.pet_id AND s.drug = c.drug AND s.start_date >= c.start_date
GROUP BY ALL"""

ALLERGY_CONFLICTS = f"""
SELECT medication_id, pet_id, owner_id, lower(trim(m.name, ' ')) AS drug, start_date
FROM {LATEST_MEDICATIONS} m JOIN {LATEST_PETS} p USING (pet_id)
WHERE is_active AND drug <> '' AND list_contains([lower(trim(a, ' ')) FOR a IN allergies], drug)"""

LATEST_WEIGHTS = f"""
SELECT pet_id, coalesce(kg, p.weight_kg) AS weight_kg, log_date AS weighed_on
FROM {LATEST_PETS} p LEFT JOIN {WEIGHT_MEASUREMENTS} w USING (pet_id)
QUALIFY row_number() OVER (PARTITION BY pet_id ORDER BY log_date DESC, w.created_at DESC, log_id DESC) = 1"""

WEIGHT_TRENDS = f"""
WITH days AS (SELECT pet_id, log_date, count(*) AS n_weighings, median(kg) AS weight_kg FROM {WEIGHT_MEASUREMENTS} GROUP BY ALL)
SELECT d.*, avg(b.weight_kg) AS baseline_kg, d.weight_kg / avg(b.weight_kg) AS ratio
FROM days d LEFT JOIN days b ON b.pet_id = d.pet_id AND b.log_date >= d.log_date - 30 AND b.log_date < d.log_date
GROUP BY d.pet_id, d.log_date, d.n_weighings, d.weight_kg"""

DAILY_SUMMARY = f"""
SELECT pet_id, log_date, count(*) AS n_logs, count(*) FILTER (log_type = 'feeding') AS n_feedings,
    count(*) FILTER (log_type = 'symptom') AS n_symptoms,
    sum(value_numeric * CASE lower(trim(unit, ' ')) WHEN 'g' THEN 1 WHEN 'kg' THEN 1000 END)
        FILTER (log_type = 'feeding' AND isfinite(value_numeric) AND value_numeric >= 0) AS food_grams,
    count(*) FILTER ({utc_date("created_at")} > log_date) AS n_late
FROM {LOGS} GROUP BY ALL"""

_PANEL_ENTRIES = rf"""(
    SELECT *, CASE
        WHEN regexp_full_match(value_text, '-?\d+(\.\d+)?([eE][+-]?\d+)?') THEN value_text::DOUBLE END AS value_num
    FROM (SELECT event_id, pet_id, event_date, created_at, unnest(json_keys(panel)) AS test,
            unnest(json_extract_string(panel, '$.*')) AS value_text, generate_subscripts(json_keys(panel), 1) AS place
          FROM (SELECT *, {try_parse_json_object("lab_results")} AS panel FROM {EVENTS})))"""

LAB_RESULTS = f"""
SELECT event_id, pet_id, test, value_text, value_num FROM {_PANEL_ENTRIES}
QUALIFY row_number() OVER (PARTITION BY event_id, test ORDER BY place) = 1"""

LAB_TRENDS = f"""
SELECT event_id, test, pet_id, event_date, value, lag(value) OVER history AS previous_value,
    (event_date - lag(event_date) OVER history)::INT AS days_since
FROM (SELECT event_id, lower(trim(test, ' ')) AS test, pet_id, event_date, created_at, max(value_num) AS value
      FROM {_PANEL_ENTRIES} WHERE value_num IS NOT NULL GROUP BY ALL)
WINDOW history AS (PARTITION BY pet_id, test ORDER BY event_date, created_at, event_id)"""
