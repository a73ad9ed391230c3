"""Tests for strict parsing of JSON, base64, dates and timestamps. All malformed inputs are synthetic."""

import json
from datetime import UTC, date, datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.support import at
from vetlake.functions.binding import let
from vetlake.functions.strict_json import (
    as_number,
    decode_payload,
    encode_payload,
    object_members,
    parse_object,
)
from vetlake.functions.times import iso_time, parse_date, parse_time, utc_date


def test_parse_object_rejects_anything_but_a_single_valid_object(evaluate):
    invalid_inputs = [
        None,
        "",
        "null",
        '"a"',
        '[{"a": 1}]',
        '{"a": 1',
        '{"a": 1} thanks',
        '{"a": 1}{"a": 2}',
        '{"a": 1}, {"a": 2}',
        '{"a": 1}]}',
        '{"a": 1}, {"_seal": "0"}]}',
        "{'a': 1}",
        "{a: 1}",
        '{"a": 1,}',
        '{"b": NaN}',
        '{"b": 01}',
        '{"b": "\t"}',
        '{"b": 1} // note',
        '\ufeff{"a": 1}',
    ]
    assert evaluate(lambda text: parse_object(text, "a: string"), invalid_inputs) == [
        None
    ] * len(invalid_inputs)


def test_string_fields_accept_any_value_and_unknown_keys_are_ignored(evaluate):
    texts = [
        "{}",
        ' {"a": 7}\n',
        '{"a": [1, true], "corrupt": 1, "_seal": {}}',
        '{"a": null, "A": "x"}',
    ]
    assert evaluate(lambda text: parse_object(text, "a: string"), texts) == [
        {"a": None},
        {"a": "7"},
        {"a": "[1,true]"},
        {"a": None},
    ]


def test_string_fields_preserve_number_formatting(evaluate):
    literals = ["0.0005", "2.50", "1e3", "-0", "-12", "[2.50,7]", '{"mg":1.0E+2}']
    texts = [
        f'{{"n": 1.0, "note": "\\"2.0, ", "drugs": [{{"dosage": {literal} }}]}}'
        for literal in literals
    ]
    parsed = evaluate(
        lambda text: parse_object(
            text, "note: string, drugs: array<struct<dosage: string>>"
        ),
        texts,
    )
    assert parsed == [
        {"note": '"2.0, ', "drugs": [{"dosage": literal}]} for literal in literals
    ]


def _is_json_object(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return isinstance(json.loads(text, parse_constant=reject_constant), dict)
    except ValueError:
        return False


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 45),
            st.integers(0, 2),
            st.text('{}[]",:\\ 01e.-n', max_size=2),
        ),
        min_size=150,
    )
)
def test_validation_of_mutated_json_matches_stdlib(evaluate, edits):
    original = '{"a": "x\\"y", "b": [10, -2.5e1, {"c": null}]}'
    texts = [
        original[:pos] + inserted + original[pos + n_removed :]
        for pos, n_removed, inserted in edits
    ]
    assert evaluate(
        lambda text: parse_object(text, "a: string").isNotNull(), texts
    ) == list(map(_is_json_object, texts))


def test_as_number_accepts_only_json_numbers(evaluate):
    cases = {
        "3": 3.0,
        "-0.25": -0.25,
        "1e3": 1000.0,
        "1" + "0" * 45: 1e45,
        '"3"': None,
        "true": None,
        "null": None,
    }

    def parse_number(text):
        return let(
            parse_object(text, "n: variant"), lambda parsed: as_number(parsed["n"])
        )

    assert evaluate(parse_number, [f'{{"n": {literal}}}' for literal in cases]) == list(
        cases.values()
    )


def test_object_members_preserves_order_duplicate_keys_and_formatting(evaluate):
    text = ' {"a" : 4.50 ,"b":1E+2,\n"a":"x\\u00e9,}", "c": {"d": [1, {"e": "]"}]}, "f\\":":null, "g": [ ]\n} '
    members, empty, non_object = evaluate(object_members, [text, "{ }", "[1]"])
    assert [(member["key"], member["value"]) for member in members] == [
        ("a", "4.50"),
        ("b", "1E+2"),
        ("a", "xé,}"),
        ("c", '{"d": [1, {"e": "]"}]}'),
        ('f":', None),
        ("g", "[ ]"),
    ]
    assert (empty, non_object) == ([], None)


def test_very_long_values_do_not_overflow_the_stack(evaluate):
    value = '"\\' * 100_000
    assert evaluate(object_members, [json.dumps({"a": value})]) == [
        [{"key": "a", "value": value}]
    ]


def test_decode_payload_requires_padded_base64_of_utf8(evaluate):
    invalid_inputs = [
        "aGk",
        "aG k=",
        "aGk=\n",
        "a===",
        "====",
        "aGk=aGk=",
        "_-_-",
        "/w==",
        None,
    ]
    assert evaluate(decode_payload, ["aGk=", *invalid_inputs]) == [
        "hi",
        *[None] * len(invalid_inputs),
    ]


def test_payload_encoding_round_trips(evaluate):
    texts = ["", 'é "😺" \\', "long " * 100]
    assert evaluate(lambda text: decode_payload(encode_payload(text)), texts) == texts


def test_parse_date_rejects_invalid_or_incomplete_dates(evaluate):
    invalid_inputs = [
        "2025-02-29",
        "2025",
        "2025-1-01",
        " 2025-01-01",
        "2025-01-01\n",
        "2025-01-01T",
        "0000-01-01",
        "٢٠٢٥-01-01",
    ]
    assert evaluate(parse_date, ["2024-02-29", *invalid_inputs]) == [
        date(2024, 2, 29),
        *[None] * len(invalid_inputs),
    ]


def test_parse_time_applies_utc_offset(evaluate):
    texts = [
        "2026-06-10T12:00:00Z",
        "2026-06-10T17:30:00.000001+05:30",
        "2026-06-10T11:30:00.5-00:30",
    ]
    texts += [
        "2026-06-11T11:00:00+23:00",
        "2026-03-08T09:00:00-07:00",
        "2026-11-01T02:00:00-08:00",
    ]
    assert evaluate(parse_time, texts) == list(map(datetime.fromisoformat, texts))


def test_parse_time_rejects_invalid_or_incomplete_timestamps(evaluate):
    times = [
        "12:00:00",
        "12:00Z",
        "24:00:00Z",
        "12:00:60Z",
        "12:00:00.1234567Z",
        "12:00:00+0200",
        "12:00:00z",
    ]
    invalid_inputs = [f"2026-06-10T{time}" for time in times] + [
        "2026-02-30T12:00:00Z",
        "now",
        "",
        None,
    ]
    assert evaluate(parse_time, invalid_inputs) == [None] * len(invalid_inputs)


def test_timestamp_formatting_and_date_extraction_use_utc(evaluate):
    timestamps = [
        at(hours=-12),
        at(microseconds=120_000),
        datetime(1969, 12, 31, 23, 59, 59, 1, tzinfo=UTC),
    ]
    assert evaluate(iso_time, timestamps, "timestamp") == [
        ts.isoformat() for ts in timestamps
    ]
    assert evaluate(utc_date, timestamps, "timestamp") == [
        ts.date() for ts in timestamps
    ]
