"""Tests for record text processing. All records, contact details and model replies are synthetic test data."""

import hashlib
import re
import time
from datetime import date
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import make_extraction_reply, values, vector
from vetlake.functions import labels, pii, prompts
from vetlake.functions.embeddings import refusal_reason, word_count_vector
from vetlake.functions.measures import food_grams, weight_kg
from vetlake.functions.periods import parse_period
from vetlake.functions.text import chunk_text
from vetlake.operators.extraction import EVENT_FIELDS
from vetlake.operators.vectors import compose_embedding_text

RECORD = (
    "Patient: Biscuit (dog, mixed). Visit date: 2026-04-02. Diagnosis: Mild ear infection. "
    "Treatment: Otivex 0.5ml TOP BID x 10 days. Medication: Calmol 25mg PRN. Treatment: rest."
)


def test_labelled_event_parses_fields_and_expands_abbreviations(evaluate):
    [event] = evaluate(labels.labelled_event, [RECORD])
    assert tuple(event) == EVENT_FIELDS
    assert (event["event_date"], event["title"]) == (
        date(2026, 4, 2),
        "Mild ear infection",
    )
    assert [tuple(medication.values()) for medication in event["medications"]] == [
        ("Otivex", "0.5ml", "twice daily", "topical", 10),
        ("Calmol", "25mg", "as needed", None, None),
    ]


def _random_texts(tokens, n_tokens):
    rng = Random(0)
    return ["".join(rng.choices(tokens, k=n_tokens)) for _ in range(1500)]


def test_entity_extraction_matches_line_by_line_regex_search(evaluate):
    patterns = {
        "patient_name": r"Patient: ([^(]+?)(?: \(|\.\s|\.?$)",
        "diagnosis": r"Diagnosis: (.+?)(?:\.\s|\.?$)",
    }
    texts = _random_texts(
        ["Patient: ", "Diagnosis: ", *"ab.. (\r\n\t\v\x85\u2028\u00a0"], 10
    )

    def extract_entities_by_line(text):
        lines = re.split("[\r\n]", text)
        for entity_type, pattern in patterns.items():
            matches = [
                value for line in lines for value in re.findall(pattern, line, re.ASCII)
            ]
            yield from (
                {"entity_type": entity_type, "entity_no": n, "value": value}
                for n, value in enumerate(matches, 1)
            )

    assert evaluate(labels.entities, texts) == [
        list(extract_entities_by_line(text)) for text in texts
    ]


def _counts(evaluate, texts):
    return [
        {finding["info_type"]: finding["n_matches"] for finding in findings}
        for findings in evaluate(pii.match_counts, texts)
    ]


def test_pii_detection_requires_a_label_or_recognised_format(evaluate):
    pii_text = "OWNER: Åsa, dob: 1980-02-03, MRN: x-1, a@b.example, (555) 010-0000 or 555-010-0001"
    unflagged_text = "Åsa came on 1980-02-03. Owner: 2. Card 4000-000-000-00001, host 192.168.100.1000"
    assert _counts(evaluate, [pii_text, unflagged_text, "", None]) == [
        {
            "PERSON_NAME": 1,
            "DATE_OF_BIRTH": 1,
            "MEDICAL_RECORD_NUMBER": 1,
            "EMAIL_ADDRESS": 1,
            "PHONE_NUMBER": 2,
        },
        {},
        {},
        {},
    ]


@pytest.mark.parametrize(
    ("info_type", "plain_pattern", "pieces"),
    [
        (
            "EMAIL_ADDRESS",
            r"[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}",
            ["ab", "C", "@", "@x", ".de", ".", "+", "1", " ", "é"],
        ),
        (
            "PHONE_NUMBER",
            r"(\(\d{3}\) |\b\d{3}-)\d{3}-\d{4}\b",
            ["(555) ", "555-", "010-0000", "1", "-", " ", "_", "é"],
        ),
    ],
)
def test_optimised_pii_patterns_match_reference_pattern_counts(
    evaluate, info_type, plain_pattern, pieces
):
    texts = _random_texts(pieces, 14)
    expected = [
        len(re.findall(plain_pattern, text, re.ASCII | re.IGNORECASE)) for text in texts
    ]
    assert max(expected) > 1
    assert [counts.get(info_type, 0) for counts in _counts(evaluate, texts)] == expected


def test_pii_scan_runs_in_linear_time_on_long_input(evaluate):
    start_time = time.monotonic()
    assert _counts(evaluate, ["a" * 2_000_000 + " b@c.example"]) == [
        {"EMAIL_ADDRESS": 1}
    ]
    assert time.monotonic() - start_time < 60


def test_parse_extraction_reply_reports_first_validation_error(evaluate):
    cases = [
        (f" ```json\n{make_extraction_reply()}\n```\n", "ok"),
        (make_extraction_reply(title="", medications=[{}]), "ok"),
        (None, "no_reply"),
        ("```json \n```", "no_reply"),
        ("```", "malformed"),
        (f"Here you are: {make_extraction_reply()}", "malformed"),
        (f"```{make_extraction_reply()}", "malformed"),
        (make_extraction_reply(diagnoses="Flu", event_type="?"), "malformed"),
        (make_extraction_reply(medications=[None]), "malformed"),
        (make_extraction_reply(medications=[{"duration_days": "10"}]), "malformed"),
        (make_extraction_reply(event_type="Lab", event_date=None), "bad_type"),
        (make_extraction_reply(event_date="2026-02-30", title=None), "bad_date"),
        (make_extraction_reply(title=None, medications=[{"route": "?"}]), "no_title"),
        (
            make_extraction_reply(medications=[{"route": None}, {"route": "Oral"}]),
            "bad_route",
        ),
    ]
    parsed = evaluate(prompts.parse_extraction_reply, [reply for reply, _ in cases])
    assert [event["status"] for event in parsed] == [status for _, status in cases]
    assert (parsed[0]["diagnoses"], parsed[0]["notes"]) == ([], "")
    assert all(event[name] is None for event in parsed[2:] for name in EVENT_FIELDS)


def test_extraction_prompt_includes_all_fields_and_full_text(evaluate):
    text = ' "{%s}" \\ $1 ' * 9000
    prompt, template = evaluate(prompts.extraction_prompt, [text, None])
    assert prompt.replace(text, "") == template
    assert all(
        name in template
        for name in (
            *EVENT_FIELDS,
            "duration_days",
            "YYYY-MM-DD",
            "vet_visit",
            "topical",
        )
    )


@pytest.mark.parametrize(("size", "overlap"), [(1000, 200), (7, 5), (3, 0)])
def test_chunks_reconstruct_original_text(evaluate, size, overlap):
    texts = [
        "".join(Random(length).choices("ab \r\n😺", k=length))
        for length in (1, 7, 8, 1000, 1001, 1800, 1801)
    ]
    for text, chunks in zip(
        texts, evaluate(lambda text: chunk_text(text, size, overlap), texts)
    ):
        assert chunks[0] + "".join(chunk[overlap:] for chunk in chunks[1:]) == text
        assert all(len(chunk) == size for chunk in chunks[:-1])
        assert len(chunks) == 1 or overlap < len(chunks[-1]) <= size


def test_empty_text_has_no_chunks_and_overlap_must_be_less_than_size(evaluate):
    assert evaluate(lambda text: chunk_text(text, 10, 2), ["", None]) == [[], None]
    with pytest.raises(ValueError, match="overlap"):
        chunk_text(F.lit("text"), 10, 10)


def test_embedding_text_skips_empty_fields_and_truncates_by_code_point(table):
    events = table(
        "health_events",
        {"title": "", "diagnoses": [None], "description": "", "notes": "not embedded"},
        {"title": "T", "diagnoses": ["a", "", None, "a"], "description": "😺" * 2001},
    )
    assert values(compose_embedding_text(events), "embedding_text") == [
        "",
        "T a  a " + "😺" * 2000,
    ]


def test_word_count_vector_is_hashed_and_l2_normalised(evaluate):
    counts = np.zeros(64)
    for word in ["flu", "flu", "naïve", "a1", "b", "猫"]:
        counts[int(hashlib.md5(word.encode()).hexdigest()[:8], 16) % 64] += 1
    embedding, *no_token_embeddings = evaluate(
        word_count_vector, ["Flu, FLU! Naïve a1_b ½ 猫", "?! ½", "", None]
    )
    assert embedding == pytest.approx(counts / np.linalg.norm(counts))
    assert no_token_embeddings == [None, None, None]


def test_invalid_embeddings_get_a_rejection_reason(evaluate):
    cases = [
        (vector(-1e-40), None),
        (None, "missing"),
        ([1.0] * 65, "wrong_size"),
        (vector(1.0, float("nan")), "not_finite"),
        (vector(float("-inf")), "not_finite"),
        (vector(1.0, None), "null_element"),
        ([None] * 64, "null_element"),
        (vector(-0.0), "all_zero"),
    ]
    embeddings, reasons = zip(*cases)
    assert evaluate(refusal_reason, embeddings, "array<float>") == list(reasons)


def test_unit_conversion_returns_null_for_invalid_amounts(evaluate):
    amounts = [2.0, 0.0, -1.0, float("nan"), float("inf"), None]
    assert evaluate(
        lambda amount: weight_kg(amount, F.lit(" LB")), amounts, "double"
    ) == [0.90718474, *[None] * 5]
    assert evaluate(
        lambda amount: food_grams(amount, F.lit("kg")), amounts, "double"
    ) == [2000.0, 0.0, *[None] * 4]


def test_parse_period_resolves_phrases_relative_to_search_date(evaluate):
    cases = {
        "at the park last summer": ("2025-06-01", "2025-08-31"),
        "this summer": ("2026-06-01", "2026-08-31"),
        "last spring": ("2026-03-01", "2026-05-31"),
        "in the winter": ("2025-12-01", "2026-02-28"),
        "in july": ("2025-07-01", "2025-07-31"),
        "last june": ("2025-06-01", "2025-06-30"),
        "in february 2024": ("2024-02-01", "2024-02-29"),
        "in 2025": ("2025-01-01", "2025-12-31"),
        "last year": ("2025-01-01", "2025-12-31"),
        "last month": ("2026-05-01", "2026-05-31"),
        "last week": ("2026-06-01", "2026-06-07"),
        "yesterday": ("2026-06-09", "2026-06-09"),
        "may i see summer fall over": None,
    }
    periods = evaluate(
        lambda phrase: parse_period(phrase, F.lit(date(2026, 6, 10))), list(cases)
    )
    assert [period and tuple(map(str, period.values())) for period in periods] == list(
        cases.values()
    )
