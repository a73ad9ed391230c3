"""Report tests on small inputs with hand-computed expected results. All names and contact details are synthetic."""

from datetime import date

import pytest

from tests.support import (
    at,
    day,
    make_log_message,
    make_upload_message,
    values,
    vector,
    write_source_folder,
)
from vetlake.queries import health, privacy, quality, triage, uploads


@pytest.fixture
def report(spark, tmp_path):
    """``report(query, pets=[...])`` runs the query on only the given tables and returns its sorted rows."""
    return lambda query, **tables: values(
        query(spark, write_source_folder(tmp_path, tables))
    )


def weighing(day_offset, amount, unit="kg", **columns):
    return {
        "log_type": "weight",
        "log_date": day(day_offset),
        "value_numeric": amount,
        "unit": unit,
        **columns,
    }


def make_prescription(name, start_day, end_day=None, **columns):
    return {
        "name": name,
        "start_date": day(start_day),
        "end_date": None if end_day is None else day(end_day),
        **columns,
    }


def test_allergy_conflicts_match_full_name_of_active_medication_against_latest_pet_record(
    report,
):
    pets = [
        {"pet_id": "x", "allergies": ["aspirin"]},
        {
            "pet_id": "x",
            "owner_id": "kim",
            "allergies": ["ZOLAX ", "zolax", None],
            "updated_at": at(days=1),
        },
    ]
    medications = [
        make_prescription(name, -9, -8, is_active=True)
        for name in (" Zolax", "Zolax forte", "Aspirin")
    ]
    medications.append(make_prescription("Zolax", 0))
    assert report(health.allergy_conflicts, pets=pets, medications=medications) == [
        ("0", "x", "kim", "zolax", day(-9))
    ]


def test_medication_courses_merge_contiguous_prescriptions_and_split_on_gaps(report):
    intervals = [(0, 9), (2, 3), (10, 11), (13, None), (20, 21), (12, 11)]
    medications = [
        make_prescription(" Zolax" if start else "zolax", start, end)
        for start, end in intervals
    ]
    assert report(health.medication_courses, medications=medications) == [
        ("x", "zolax", day(0), day(11), 3),
        ("x", "zolax", day(13), None, 2),
    ]


def test_event_context_has_medications_and_latest_weight_as_of_event_date(report):
    rows = report(
        health.event_context,
        health_events=[{"event_date": day(-20)}, {"event_date": day(0)}],
        medications=[
            make_prescription("B", -5, 0),
            make_prescription("a", 0),
            make_prescription("c", -5, -1),
        ],
        daily_logs=[
            weighing(-10, 9.0),
            weighing(-3, 4000.0, " G"),
            weighing(-1, 0.0),
            weighing(1, 5.0),
        ],
    )
    assert rows == [
        ("0", "x", day(-20), [], None, None),
        ("1", "x", day(0), ["a", "b"], 4.0, day(-3)),
    ]


def test_vaccination_history_deduplicates_doses_by_day_and_treats_future_doses_as_scheduled(
    report,
):
    vaccines_by_day = {
        0: ["Rabies", " rabies", ""],
        20: ["RABIES"],
        21: ["rabies", "Lepto", None],
        50: ["Lepto"],
    }
    events = [
        {"event_date": day(offset), "vaccines": vaccines}
        for offset, vaccines in vaccines_by_day.items()
    ]
    assert report(health.vaccination_history, health_events=events) == [
        ("x", "lepto", 0, None, None, None, day(21)),
        ("x", "rabies", 2, day(0), date(2026, 6, 30), 0, day(21)),
    ]


def test_pet_health_summary_respects_date_range_boundaries(report):
    dates = [
        date(2025, 6, 29),
        date(2025, 6, 30),
        date(2026, 5, 31),
        date(2026, 6, 1),
        date(2026, 7, 1),
    ]
    rows = report(
        health.pet_health_summary,
        pets=[{"pet_id": "x", "name": "Rex"}, {"pet_id": "y"}],
        health_events=[{"event_date": event_date} for event_date in dates],
        daily_logs=[
            {"log_type": "symptom", "log_date": log_date} for log_date in dates
        ],
        medications=[{"name": " Zolax", "is_active": True}, {"name": "Aspirin"}],
        triage_sessions=[{"urgency_level": "Urgent"}, {"created_at": at(days=1)}],
    )
    assert rows == [
        ("x", "Rex", "x", 3, date(2026, 6, 1), ["zolax"], 1, "Urgent"),
        ("y", "x", "x", 0, None, [], 0, None),
    ]


def test_weight_trend_compares_daily_median_to_previous_30_days(report):
    logs = [weighing(0, kg) for kg in (1.0, 3.0, 5.0, 50.0)] + [
        weighing(30, 6.0),
        weighing(31, 9.0),
    ]
    assert report(health.weight_trend, daily_logs=logs) == [
        ("x", day(0), 4, 4.0, None, None),
        ("x", day(30), 1, 6.0, 4.0, 1.5),
        ("x", day(31), 1, 9.0, 6.0, 1.5),
    ]


def test_lab_trends_pair_each_numeric_result_with_previous_result(report):
    panels = {
        0: '{"ALT": 40, " alt": "4.5e1", "note": "fine"}',
        3: "[1]",
        7: '{"Alt": 50, "BUN": "<5"}',
    }
    events = [
        {"event_date": day(offset), "lab_results": panel}
        for offset, panel in panels.items()
    ]
    assert report(health.lab_trends, health_events=events) == [
        ("0", "alt", "x", day(0), 45.0, None, None),
        ("2", "alt", "x", day(7), 50.0, 45.0, 7),
    ]


def test_full_timeline_numbers_entries_by_date_then_type_then_id(report):
    versions = [
        make_prescription("Zolax", start, medication_id="m", updated_at=at(days=-start))
        for start in (5, -1)
    ]
    logs = [{"log_id": "b"}, {"log_id": "b"}, {"log_id": "B"}, {"pet_id": "y"}]
    rows = report(
        health.full_timeline,
        health_events=[{"event_id": "z"}],
        medications=versions,
        daily_logs=logs,
    )
    assert [(pet_id, entry_id, seq) for pet_id, _, _, entry_id, _, seq in rows] == [
        ("x", "m", 1),
        ("x", "z", 2),
        ("x", "B", 3),
        ("x", "b", 4),
        ("y", "3", 1),
    ]


def test_quality_report_counts_violations_per_rule(report):
    invalid_event = {
        "event_id": "e",
        "pet_id": "stray",
        "event_type": "Lab",
        "title": "",
        "source_doc_id": "",
    }
    events = [
        invalid_event,
        invalid_event,
        {"event_type": "lab", "source_doc_id": "0"},
        {"event_type": "lab"},
    ]
    pets = [{"pet_id": "x", "sex": "male"}, {"pet_id": "x"}]
    rows = report(
        quality.quality_report,
        pets=pets,
        health_events=events,
        media_assets=[{"asset_type": "pdf"}],
    )
    assert len(rows) == 25 and ("pets", "enum_sex", 1, 0) in rows
    assert [row for row in rows if row[3]] == [
        ("health_events", "duplicate_key", 4, 1),
        ("health_events", "enum_event_type", 4, 2),
        ("health_events", "orphan_pet", 4, 2),
        ("health_events", "orphan_source", 3, 2),
        ("health_events", "required", 4, 2),
        ("pets", "duplicate_key", 2, 1),
    ]


def test_vector_index_reconciliation_reports_each_mismatch_type(report):
    sources = [
        ("fine", "event", "seen", "x"),
        ("astray", "event", "seen", None),
        ("lost", "photo", "seen", "x"),
    ]
    columns = ["embedding_id", "corpus", "source_id", "pet_id"]
    updates = [dict(zip(columns, row), embedding=vector(1)) for row in sources]
    updates.append(
        {
            "embedding_id": "zero",
            "corpus": "photo",
            "source_id": "photo",
            "embedding": vector(),
        }
    )
    rows = report(
        quality.reconcile_vector_index,
        vector_updates=updates,
        health_events=[{"event_id": "seen"}, {"event_id": "unseen"}],
        media_assets=[
            {"asset_id": "photo", "asset_type": "photo", "embedding_id": "zero"}
        ],
    )
    assert rows == [
        ("dangling_link", "photo", "x"),
        ("event_without_vector", "unseen", "x"),
        ("orphan_vector", "lost", None),
        ("photo_without_vector", "photo", "x"),
        ("wrong_pet", "astray", "x"),
    ]


def test_ingestion_monitor_aggregates_daily_message_counts_and_latency(report):
    pdf_messages = [
        make_upload_message(message_id, asset_id)
        for message_id, asset_id in enumerate(["twice", "early", "unread"])
    ]
    other_messages = [
        make_upload_message(3, "a", asset_type="photo"),
        make_upload_message(4, "b", filename="b.exe"),
        make_log_message(5, "l"),
    ]
    latencies = [("twice", 90.5), ("twice", 500), ("early", -10.5)]
    scans = [
        {"asset_id": asset_id, "processed_at": at(seconds=seconds)}
        for asset_id, seconds in latencies
    ]
    rows = report(
        quality.ingestion_monitor,
        queue_messages=[pdf_messages[0], *pdf_messages, *other_messages],
        document_texts=scans,
    )
    assert rows == [(day(0), 6, 5, 1, 4, 3, 1, 1, 40.0, 90.5)]


def test_upload_validation_returns_a_result_for_every_message(report):
    undecodable_message = {**make_upload_message(3, "c"), "payload": ""}
    messages = [
        make_upload_message(1, "a"),
        make_upload_message(2, "b", filename=None),
        undecodable_message,
    ]
    rows = report(uploads.gate_upload_events, queue_messages=messages)
    assert rows == [(1, "visit.pdf", True), (2, None, False), (3, None, False)]


def test_tag_pii_columns_counts_matching_rows_and_pets(report):
    duplicate_log = {"log_id": "a", "value_text": "a@b.example or c@d.example"}
    logs = [
        duplicate_log,
        duplicate_log,
        {"value_text": "A@B.EXAMPLE, 555-010-0199"},
        {"value_text": "calm"},
        {"value_text": ""},
    ]
    rows = report(privacy.tag_pii_columns, daily_logs=logs)
    assert len(rows) == 35
    assert [row for row in rows if row[4]] == [
        ("daily_logs", "value_text", "EMAIL_ADDRESS", 3, 2, 1),
        ("daily_logs", "value_text", "PHONE_NUMBER", 3, 1, 1),
    ]


def test_triage_audit_stats_are_averaged_per_utc_day_and_urgency(report):
    fast_session = {
        "session_id": "a",
        "urgency_level": "urgent",
        "latency_ms": 10,
        "retrieval_score_avg": 0.5,
    }
    sessions = [
        fast_session,
        fast_session,
        {"urgency_level": "urgent", "latency_ms": 21},
        {"created_at": at(hours=12)},
    ]
    assert report(triage.triage_audit_stats, triage_sessions=sessions) == [
        (day(0), None, "urgent", 2, 15.5, 0.5),
        (day(1), None, None, 1, None, None),
    ]


def test_triage_followup_matches_events_within_seven_days_after_session(report):
    session_causes = [(0, [" FLU"]), (-1, ["flu", ""]), (-6, ["flu"]), (8, ["flu"])]
    sessions = [
        {"created_at": at(days=days), "parsed_causes": causes}
        for days, causes in session_causes
    ]
    events = [
        {"event_date": day(2), "diagnoses": [""]},
        {"event_date": day(7), "diagnoses": ["Flu "]},
    ]
    rows = report(
        triage.triage_followup, triage_sessions=sessions, health_events=events
    )
    assert rows == [(None, None, 4, 2, 1, 2.5)]


def test_retrieval_audit_uses_vector_index_as_of_session_time(report):
    ownership_history = [
        ("own", "x", 0),
        ("own", "y", 1),
        ("foreign", "y", -1),
        ("nobody's", None, 0),
        ("later", "x", 1),
    ]
    updates = [
        {
            "embedding_id": embedding_id,
            "pet_id": pet_id,
            "updated_at": at(days=days),
            "embedding": vector(1),
        }
        for embedding_id, pet_id, days in ownership_history
    ]
    sessions = [
        {
            "retrieved_doc_ids": [
                "own",
                "own",
                None,
                "nobody's",
                "foreign",
                "later",
                "chunk",
            ]
        },
        {},
    ]
    tables = {
        "triage_sessions": sessions,
        "vector_updates": updates,
        "kb_chunks": [{"embedding_id": "chunk"}],
    }
    assert report(triage.audit_triage_retrieval, **tables) == [
        ("0", "x", 1, 1, 1, ["foreign", "nobody's"]),
        ("1", "x", 0, 0, 0, []),
    ]


def test_knowledge_usage_counts_distinct_sessions_per_article(report):
    chunks = [
        {"embedding_id": embedding_id, "article_id": article_id}
        for embedding_id, article_id in zip("abcd", (1, 1, 1, 2))
    ]
    sessions = [
        {"retrieved_doc_ids": ["a", "b", "a"], "urgency_level": "emergency"},
        {
            "retrieved_doc_ids": ["a", "D"],
            "urgency_level": "Emergency",
            "created_at": at(days=1),
        },
    ]
    assert report(
        triage.knowledge_usage, kb_chunks=chunks, triage_sessions=sessions
    ) == [
        (1, 3, 2, 2, 1, at(days=1)),
        (2, 1, 0, 0, 0, None),
    ]
