"""Generate small tables from a few edge-case values, so ties, nulls, duplicates and orphaned foreign keys are common.

All names, contact details, model responses and corrupted payloads here are synthetic.
"""

from __future__ import annotations

import base64
import json
from datetime import UTC, date, datetime
from random import Random

from tests.support import (
    at,
    day,
    make_extraction_reply,
    make_log_message,
    payload,
    make_upload_message,
    vector,
)

NAN, INF = float("nan"), float("inf")

PET_IDS = ["rex", "rex", "rex", "Rex", "mia", "ömer", "bo", "", "stray"]
ASSET_IDS = ["", *(f"a{i}" for i in range(70))]
EVENT_IDS = [f"e{i}" for i in range(70)]
EMBEDDING_IDS = ["", *(f"v{i}" for i in range(60))]
CHUNK_IDS = [f"k{i}" for i in range(25)]

DATES = [
    date(1969, 12, 31),
    *map(day, (-346, -345, -31, -30, -10, -9, -4, -3, -1, 0, 1, 4, 7, 8, 20, 21)),
]
TIMES = [
    at(),
    at(microseconds=1),
    at(minutes=30),
    at(minutes=-30),
    at(minutes=30, microseconds=120_000),
    at(hours=-12),
    at(hours=-12, microseconds=-1),
    datetime(2026, 6, 1, tzinfo=UTC),
    datetime(2026, 1, 1, tzinfo=UTC),
    datetime(2025, 11, 2, 9, 30, tzinfo=UTC),
]
LABELS = ["Flu", " flu ", "FLU", "Itch", "Ödem", "ödem", "\tflu", "", " "]
EMBEDDINGS = [
    *(vector(1, slope) for slope in (0, 0.2, 0.4, 0.7, 1.5, -3)),
    vector(2, 0.4),
    vector(1e30, 1e30),
    vector(-1e-30, 0, 1e-30),
    vector(0, 0, 1),
    None,
    [],
    vector(),
    vector(1)[:-1],
    vector(1, None),
    vector(1, NAN),
    vector(-INF, 1),
]
TEXTS = [
    "Patient: Bo (cat). Visit date: 2026-06-01. Diagnosis: Flu. Treatment: Zolax 0.5mg PO BID x 10 days.",
    "Patient: Mia\r\nVisit: 2026-02-30\r\nVisit: 2026-03-01\r\n"
    "Diagnosis: Itch\rDiagnosis: \nVaccine: Flu .\tProcedure: X.Y",
    "Visit: 2026-06-02. Diagnosis: Ödem\u2028left. Diagnosis: . "
    "Medication: Amox 5ml SID x 12345 days. Medication: B 1mcg TOP",
    "Owner: Émile. owner: 4. dob: 1980-02-03. MRN: ab-1 a@b.example+c@d.example "
    "(555) 010-0000 é555-010-0001 1555-010-0002",
    "PATIENT: BO. Visit: 2026-06-03.",
    "😺 naïve ½ ٣ " * 190 + "Diagnosis: Flu",
    "!?",
    "",
    None,
]
LAB_PANELS = [
    '{"ALT":7,"alt ":"9.5","T4":"<4.2","ok":true,"none":null,"a.b":{"x":[1,{"y":"},"}]},"":"1e3"}',
    ' { "alt" : -2.5 , "q\\"" : "4.2 H", "T4": "3" } ',
    '{"T4":1,"T4":2}',
    "{}",
    "[1]",
    '"pending"',
    '{"ALT":1',
    '{"ALT":1} and more',
    None,
]
FILENAMES = [
    "a.pdf",
    "b.PDF",
    "c.tar.pdf",
    'é "q" \\ %20#.pdf',
    "n.txt",
    "_n.TXT",
    "p.jpg",
    "v.mp4",
]
FILENAMES += [
    "m.m4a",
    "v.mov",
    "pdf",
    ".pdf",
    "..pdf",
    ".txt",
    "a.",
    "a.pdf ",
    "a\n.png",
    "",
]
JSON_TIMES = [
    "2026-06-10T23:30:00-07:00",
    "2026-06-10T00:00:00.5+05:30",
    "2026-06-10T12:00:00.123456Z",
]
INVALID_TIMES = [
    "2026-06-10 12:00:00Z",
    "2026-06-10T12:00:00",
    "2026-02-30T12:00:00Z",
    "2026-06-10T24:00:00Z",
    5,
    None,
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "%%",
    payload([{}]),
    payload(None),
    base64.b64encode(b'\xff{"a":1}').decode(),
    "eyJhIjox",
]
URGENCIES = ["emergency", "urgent", "monitor", "routine", "Urgent", None]


class _RandomSampler(Random):
    def one(self, *choices):
        return self.choice(choices)

    def mostly(self, default, *alternatives):
        return default if self.random() < 0.9 else self.choice(alternatives)

    def some(self, choices):
        return self.mostly(self.choices([*choices, None], k=self.randrange(4)), None)

    def with_copies(self, rows):
        return self.sample(
            rows + self.sample(rows, len(rows) // 5) + rows[:1] * 20,
            len(rows) + len(rows) // 5 + 20,
        )

    def wrapped(self, reply):
        well_formed = self.one(reply, f" ```json\n{reply}\n```\n", f"```{reply}```")
        return self.mostly(
            well_formed,
            None,
            " ",
            "``` ```",
            reply[:-1],
            f"Sure: {reply}",
            f"{reply}{reply}",
            f"[{reply}]",
        )


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = _RandomSampler(seed)
    events = [_make_event(rng, event_id) for event_id in EVENT_IDS]
    retries = [
        {**rng.choice(events[:8]), "event_id": f"r{i}", "created_at": rng.choice(TIMES)}
        for i in range(12)
    ]
    return {
        "pets": rng.with_copies([_make_pet(rng) for _ in range(40)]),
        "health_events": rng.with_copies(events + retries),
        "medications": rng.with_copies([_make_medication(rng) for _ in range(200)]),
        "media_assets": rng.with_copies(
            [_make_asset(rng, asset_id) for asset_id in ASSET_IDS[:55]]
        ),
        "daily_logs": rng.with_copies([_make_log(rng, f"l{i}") for i in range(600)]),
        "triage_sessions": rng.with_copies(
            [_make_session(rng, f"s{i}") for i in range(60)]
        ),
        "upload_files": [_make_upload(rng, asset_id) for asset_id in ASSET_IDS],
        "queue_messages": rng.with_copies([_make_message(rng, i) for i in range(300)]),
        "document_texts": [_make_scan(rng) for _ in range(130)],
        "vector_updates": [_make_vector_update(rng) for _ in range(180)],
        "search_requests": rng.with_copies(
            [_make_request(rng, f"s{i}") for i in range(50, 200)]
        ),
        "kb_chunks": [_make_chunk(rng, chunk_id) for chunk_id in CHUNK_IDS],
        "documents": [
            {"text": text} for text in [*TEXTS, "a" * 1000, "b" * 1001, "😺" * 1801]
        ],
        "photo_questions": rng.with_copies(
            [_make_photo_question(rng, i) for i in range(400)]
        ),
    }


def _make_pet(rng):
    return {
        "pet_id": rng.one(
            *PET_IDS[:-1],
            f"p{rng.randrange(9)}",
            f"q{rng.randrange(9)}",
            f"r{rng.randrange(9)}",
        ),
        "owner_id": rng.one("o1", "o2"),
        "name": rng.choice(LABELS),
        "sex": rng.one("male", "Male", None),
        "neutered": rng.one(True, False, None),
        "date_of_birth": rng.one(day(-900), None, None),
        "weight_kg": rng.one(4.0, None),
        "microchip_id": rng.mostly(
            rng.one("0" * 15, "unknown", None), "999 000-000 000 001", "999000000000001"
        ),
        "allergies": rng.some(LABELS[:4]),
        "updated_at": rng.choice(TIMES[-3:]),
    }


def _make_event(rng, event_id):
    return {
        "event_id": event_id,
        "pet_id": rng.choice(PET_IDS),
        "event_date": rng.choice(DATES),
        "event_type": rng.one("lab", "vaccine", "Lab"),
        "title": rng.choice(LABELS),
        "description": rng.choice(TEXTS),
        "diagnoses": rng.some(LABELS),
        "vaccines": rng.some(LABELS),
        "lab_results": rng.choice(LAB_PANELS),
        "notes": rng.choice(TEXTS),
        "source_doc_id": rng.one(
            rng.choice(ASSET_IDS), rng.choice(ASSET_IDS[:4]), "", "gone", None
        ),
        "extraction_confidence": rng.one(0.95, NAN, None),
        "created_at": rng.choice(TIMES),
    }


def _make_medication(rng):
    return {
        "medication_id": f"m{rng.randrange(120)}",
        "pet_id": rng.choice(PET_IDS),
        "name": rng.choice(LABELS),
        "dosage": rng.one("5mg", "", None),
        "route": rng.one("oral", "by mouth", None),
        "start_date": rng.choice(DATES),
        "end_date": rng.mostly(rng.choice(DATES), None),
        "is_active": rng.one(True, False),
        "updated_at": rng.choice(TIMES[:2]),
    }


def _make_asset(rng, asset_id):
    return {
        "asset_id": asset_id,
        "pet_id": rng.choice(PET_IDS),
        "asset_type": rng.one("photo", "photo", "photo", "pdf", "Photo"),
        "upload_date": rng.choice(DATES),
        "mime_type": rng.one("image/png", None),
        "caption": rng.choice(TEXTS),
        "auto_tags": rng.some(LABELS),
        "embedding_id": rng.mostly(rng.choice(EMBEDDING_IDS), "gone", None),
        "ocr_text": rng.choice(TEXTS),
        "taken_at": rng.one(*TIMES, None, None),
        "location": rng.one(*LABELS, None),
        "dlp_scanned": rng.one(True, False, None),
        "dlp_findings": rng.one("{}", None),
        "created_at": rng.choice(TIMES),
    }


def _make_log(rng, log_id):
    return {
        "log_id": log_id,
        "pet_id": rng.choice(PET_IDS),
        "log_date": rng.choice(DATES),
        "log_type": rng.one("weight", "weight", "feeding", "symptom", "Weight", ""),
        "value_numeric": rng.one(1.0, 2.5, 4.0, 8.0, 4000.0, 0.0, -1.0, None),
        "value_text": rng.choice(TEXTS),
        "unit": rng.one("kg", " KG ", "g", "lb", "cups", None),
        "source": rng.one("user", "import", None),
        "created_at": rng.choice(TIMES),
    }


def _make_session(rng, session_id):
    return {
        "session_id": session_id,
        "pet_id": rng.choice(PET_IDS),
        "created_at": rng.choice(TIMES),
        "user_query": rng.choice(TEXTS[:-1]),
        "retrieved_doc_ids": rng.some(CHUNK_IDS[:8] + EMBEDDING_IDS[:15] + ["gone"]),
        "urgency_level": rng.choice(URGENCIES),
        "parsed_causes": rng.some(LABELS),
        "model_version": rng.one("1", None),
        "latency_ms": rng.one(10, 25, None),
        "retrieval_score_avg": rng.one(0.25, -0.5, None),
    }


def _make_upload(rng, asset_id):
    return {
        "asset_id": asset_id,
        "pet_id": rng.choice(PET_IDS),
        "path": rng.one("", "/home/x.pdf/") + rng.choice(FILENAMES + FILENAMES[:6] * 3),
        "size_bytes": rng.one(0, 9, 9, 9, 52_428_800, 52_428_801, None),
        "content": rng.one(
            *(text.encode() for text in TEXTS[:-1]), b"\xff\xfe", b"\xed\xa0\x80", None
        ),
        "uploaded_at": rng.choice(TIMES),
    }


def _make_message(rng, message_id):
    minutes = rng.one(0, 0, -30, 30, 720)
    timestamp = rng.mostly(rng.choice(JSON_TIMES), *INVALID_TIMES)
    pet_id = rng.mostly(rng.choice(PET_IDS), None, 7, True)
    if message_id % 2:
        fields = {
            "filename": rng.choice(FILENAMES + FILENAMES[:4] * 4),
            "asset_type": rng.one("pdf", "pdf", "pdf", "photo", "PDF"),
            "mime_type": rng.one("application/pdf", None),
            "storage_uri": rng.mostly("store://new", None),
            "gcs_uri": rng.one("store://old", None),
        }
        message = make_upload_message(
            message_id,
            rng.choice(ASSET_IDS),
            minutes,
            pet_id=pet_id,
            uploaded_at=timestamp,
            **fields,
        )
    else:
        fields = {
            "log_date": rng.mostly(
                str(rng.choice(DATES)), "2026-6-3", "2026", "2026-02-30", 20260603, None
            ),
            "value_numeric": rng.mostly(
                rng.one(1, 2.5, 1e300, None), "2.5", "NaN", True, [1], ""
            ),
            "value_text": rng.one(" calm ", 12, None),
            "device": {"kind": [1]},
        }
        message = make_log_message(
            message_id,
            f"l{rng.randrange(580, 640)}",
            minutes,
            pet_id=pet_id,
            created_at=timestamp,
            **fields,
        )
    return {**message, "payload": rng.mostly(message["payload"], *MALFORMED_PAYLOADS)}


def _make_scan(rng):
    def make_extracted_medication():
        route = rng.mostly(rng.one("oral", None), "other", "Oral")
        duration = rng.mostly(rng.one(0, 1, 30, -2, None), 29, "ten", 1.5)
        return {
            "name": rng.one("Zolax", " flu", "", None),
            "route": route,
            "duration_days": duration,
        }

    reply = make_extraction_reply(
        event_type=rng.mostly("vaccine", "lab", "Lab", None),
        event_date=rng.mostly(
            rng.one("2026-06-01", "2026-07-01", "2025-06-29"),
            "2026-02-30",
            "2026-06-01 ",
        ),
        title=rng.mostly(rng.choice(LABELS), 5, None),
        provider_name=rng.one("Bo", None),
        diagnoses=rng.mostly(rng.some(LABELS), [3], "Flu"),
        medications=rng.mostly(
            [make_extracted_medication() for _ in range(rng.randrange(3))],
            None,
            [None],
            {},
        ),
    )
    return {
        "asset_id": rng.choice(ASSET_IDS),
        "processed_at": rng.choice(TIMES[:5]),
        "ocr_text": rng.choice(TEXTS),
        "model_response": rng.wrapped(reply),
    }


def _make_vector_update(rng):
    corpus = rng.one("event", "photo")
    return {
        "embedding_id": rng.choice(EMBEDDING_IDS),
        "corpus": rng.mostly(corpus, "Event", None),
        "source_id": rng.mostly(
            rng.choice(EVENT_IDS if corpus == "event" else ASSET_IDS), "e1", "a1", None
        ),
        "pet_id": rng.one(*PET_IDS, None),
        "embedding": rng.choice(EMBEDDINGS),
        "updated_at": rng.choice(TIMES),
    }


def _make_request(rng, request_id):
    advice = {
        "urgency_level": rng.choice(URGENCIES),
        "parsed_causes": rng.mostly(rng.some(LABELS), "Flu"),
    }
    return {
        "request_id": request_id,
        "kind": rng.mostly(rng.one("triage", "photo"), "Photo"),
        "pet_id": rng.choice(PET_IDS),
        "created_at": rng.choice(TIMES),
        "query_text": rng.choice(TEXTS[:-1]),
        "embedding": rng.choice(EMBEDDINGS),
        "taken_from": rng.one(day(0), None, None),
        "taken_to": rng.one(day(-1), day(0), None, None),
        "tag": rng.one(rng.choice(LABELS), None, None),
        "place": rng.one(rng.choice(LABELS), None, None),
        "model_response": rng.wrapped(
            json.dumps({**advice, "recommended_action": rng.one("Rest.", 3, None)})
        ),
    }


def _make_photo_question(rng, question_id):
    request = _make_request(rng, question_id)
    shared_fields = {
        name: request[name] for name in ("pet_id", "created_at", "model_response")
    }
    photo_fields = {
        "asset_id": rng.mostly(rng.choice(ASSET_IDS), None),
        "query_text": rng.choice(TEXTS),
    }
    return {"question_id": question_id, **shared_fields, **photo_fields}


def _make_chunk(rng, chunk_id):
    return {
        "embedding_id": chunk_id,
        "article_id": rng.randrange(9),
        "chunk_text": rng.choice(TEXTS[:-1]),
        "embedding": rng.choice(EMBEDDINGS),
    }
