"""LLM prompt templates, and parsing and validation of the model's replies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vetlake.functions.binding import let, record
from vetlake.functions.strict_json import parse_object
from vetlake.functions.text import has_text, is_one_of, coalesce_array
from vetlake.functions.times import parse_date
from vetlake.schemas import EVENT_TYPES, MEDICATION_TYPE, ROUTES, URGENCY_LEVELS

EXTRACTION_PROMPT_PREFIX = f"""Summarise the clinic record between the <record> tags as one JSON object with these keys.

- event_type: one of {", ".join(EVENT_TYPES)}
- event_date: the day of the event, written YYYY-MM-DD
- title: a few words that name the event
- provider_name: who saw the animal, or null
- diagnoses, procedures, vaccines: each a list of strings, empty if the record names none
- medications: a list of objects with the keys name, dosage, frequency, duration_days (a whole number or
  null) and route (one of {", ".join(ROUTES)})
- notes: whatever else a vet would want to know

<record>
"""
EXTRACTION_PROMPT_SUFFIX = (
    "\n</record>\n\nReply with only the JSON object and nothing else."
)

TRIAGE_PROMPT_PREFIX = "You advise the family of a pet. Rely on the numbered sources: general knowledge, then its own records."
TRIAGE_PROMPT_SUFFIX = f"""Judge the urgency, name the likely causes and recommend next steps. Reply with only a JSON object with
the keys urgency_level (one of {", ".join(URGENCY_LEVELS)}), parsed_causes (a list of strings) and
recommended_action (a string)."""

_EVENT_FIELDS = f"""event_type: string, event_date: string, title: string, provider_name: string,
    diagnoses: array<string>, procedures: array<string>, vaccines: array<string>,
    medications: array<{MEDICATION_TYPE}>, notes: string"""
_ADVICE_FIELDS = (
    "urgency_level: string, parsed_causes: array<string>, recommended_action: string"
)
_WHITESPACE = " \t\n\r\f\v"


def extraction_prompt(text: Column) -> Column:
    """Build the prompt for extracting an event from a clinic record. The full text is included verbatim."""
    return F.concat(
        F.lit(EXTRACTION_PROMPT_PREFIX),
        F.coalesce(text, F.lit("")),
        F.lit(EXTRACTION_PROMPT_SUFFIX),
    )


def build_triage_prompt(question: Column, sources: Column) -> Column:
    """Build the prompt for a symptom question. The retrieved ``sources`` are included in full and in order."""
    numbered_sources = F.transform(
        sources, lambda text, index: F.format_string("[%d] %s", index + 1, text)
    )
    question_line = F.concat(F.lit("Question: "), question)
    return F.concat_ws(
        "\n\n",
        F.lit(TRIAGE_PROMPT_PREFIX),
        numbered_sources,
        question_line,
        F.lit(TRIAGE_PROMPT_SUFFIX),
    )


def strip_code_fence(reply: Column) -> Column:
    """Strip surrounding whitespace and one enclosing code fence from a reply."""
    whitespace = F.lit(_WHITESPACE)
    return F.btrim(
        F.regexp_replace(
            F.btrim(reply, whitespace), r"(?s)\A```(?:json)?(.*)```\z", "$1"
        ),
        whitespace,
    )


def parse_extraction_reply(reply: Column) -> Column:
    """Parse an extraction reply into a struct of ``status`` and the nine event fields.

    The event fields are null unless the status is ``ok``. An invalid reply gets the first status that applies:
    ``no_reply``, ``malformed``, ``bad_type``, ``bad_date``, ``no_title`` or ``bad_route``.
    """

    def validate(body: Column, event: Column) -> Column:
        medications = coalesce_array(event["medications"])
        event_date = parse_date(event["event_date"])
        status = (
            F.when(~has_text(body), "no_reply")
            .when(
                event.isNull() | F.exists(medications, lambda drug: drug.isNull()),
                "malformed",
            )
            .when(~is_one_of(event["event_type"], EVENT_TYPES), "bad_type")
            .when(event_date.isNull(), "bad_date")
            .when(event["title"].isNull(), "no_title")
            .when(
                F.exists(medications, lambda drug: ~drug["route"].isin(*ROUTES)),
                "bad_route",
            )
            .otherwise("ok")
        )
        return _build_parse_result(
            status,
            event_type=event["event_type"],
            event_date=event_date,
            title=event["title"],
            provider_name=event["provider_name"],
            diagnoses=coalesce_array(event["diagnoses"]),
            procedures=coalesce_array(event["procedures"]),
            vaccines=coalesce_array(event["vaccines"]),
            medications=medications,
            notes=F.coalesce(event["notes"], F.lit("")),
        )

    return let(
        strip_code_fence(reply),
        lambda body: let(
            parse_object(body, _EVENT_FIELDS), lambda event: validate(body, event)
        ),
    )


def parse_triage_reply(reply: Column) -> Column:
    """Parse a triage reply into a struct of ``status``, urgency level, causes and recommended action.

    The last three are null unless the status is ``ok``. An invalid reply gets the first status that applies:
    ``no_reply``, ``malformed`` or ``bad_urgency``.
    """

    def validate(body: Column, advice: Column) -> Column:
        status = (
            F.when(~has_text(body), "no_reply")
            .when(advice.isNull(), "malformed")
            .when(~is_one_of(advice["urgency_level"], URGENCY_LEVELS), "bad_urgency")
            .otherwise("ok")
        )
        return _build_parse_result(
            status,
            urgency_level=advice["urgency_level"],
            parsed_causes=coalesce_array(advice["parsed_causes"]),
            recommended_action=advice["recommended_action"],
        )

    return let(
        strip_code_fence(reply),
        lambda body: let(
            parse_object(body, _ADVICE_FIELDS), lambda advice: validate(body, advice)
        ),
    )


def _build_parse_result(status: Column, **fields: Column) -> Column:
    def build_struct(bound_status: Column) -> Column:
        is_ok = bound_status == "ok"
        return record(
            status=bound_status,
            **{name: F.when(is_ok, value) for name, value in fields.items()},
        )

    return let(status, build_struct)
