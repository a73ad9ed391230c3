"""Regex extraction of labelled fields from vet records, such as ``Diagnosis: Gum disease.``

Labels are case-sensitive. A value ends at a full stop followed by whitespace or at the end of the line, so
the decimal point in ``0.5mg`` is not a terminator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vetlake.functions.binding import let, record
from vetlake.functions.text import translate
from vetlake.functions.times import parse_date

# Prescription abbreviations and their expansions.
ROUTE_ABBREVIATIONS = {"PO": "oral", "SC": "injection", "TOP": "topical"}
FREQUENCY_ABBREVIATIONS = {
    "SID": "once daily",
    "BID": "twice daily",
    "TID": "three times daily",
    "PRN": "as needed",
}

_FIELD_END_PATTERN = r"\.[ \t\f\x0B]|\.?(?![^\r\n])"
_DRUG_PATTERN = r"(?:Treatment|Medication): ([A-Za-z]+) (\d+(?:\.\d+)?(?:mg|mcg|ml))"
_PRESCRIPTION_PATTERN = (
    _DRUG_PATTERN
    + rf"(?: ({'|'.join(ROUTE_ABBREVIATIONS)}))?(?: ({'|'.join(FREQUENCY_ABBREVIATIONS)}))?(?: x (\d{{1,4}}) day)?"
)


def _build_field_pattern(label: str) -> str:
    return rf"{label}: ([^\r\n]+?)(?:{_FIELD_END_PATTERN})"


ENTITY_PATTERNS = {
    "patient_name": rf"Patient: ([^(\r\n]+?)(?: \(|{_FIELD_END_PATTERN})",
    "visit_date": r"Visit(?: date)?: (\d{4}-\d{2}-\d{2})",
    "diagnosis": _build_field_pattern("Diagnosis"),
    "medication": _DRUG_PATTERN,
}


def _extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 1)


def entities(text: Column) -> Column:
    """Extract ``(entity_type, entity_no, value)`` for every labelled value, numbered from 1 within each type."""

    def extract_by_type(entity_type: str) -> Column:
        return F.transform(
            _extract_matches(text, ENTITY_PATTERNS[entity_type]),
            lambda value, index: record(
                entity_type=F.lit(entity_type), entity_no=index + 1, value=value
            ),
        )

    return F.concat(*map(extract_by_type, ENTITY_PATTERNS))


def extract_prescriptions(text: Column) -> Column:
    """Extract medications that have a name and a dose, in order of appearance, with abbreviations expanded."""

    def parse_prescription(phrase: Column) -> Column:
        name, dosage, route, frequency, days = (
            F.regexp_extract(phrase, _PRESCRIPTION_PATTERN, n) for n in range(1, 6)
        )
        return record(
            name=name,
            dosage=dosage,
            frequency=translate(frequency, FREQUENCY_ABBREVIATIONS),
            route=translate(route, ROUTE_ABBREVIATIONS),
            duration_days=F.when(days != "", days.cast("int")),
        )

    return F.transform(
        F.regexp_extract_all(text, F.lit(_PRESCRIPTION_PATTERN), 0), parse_prescription
    )


def labelled_event(text: Column) -> Column:
    """Build an event struct from the labelled fields, with the same fields as a model-extracted event.

    Labels don't identify the event type, so it is always ``vet_visit``. The event date is the
    first visit date, if valid, and the title is the first diagnosis.
    """
    return let(
        _extract_matches(text, ENTITY_PATTERNS["diagnosis"]),
        lambda diagnoses: record(
            event_type=F.lit("vet_visit"),
            event_date=let(
                F.regexp_extract(text, ENTITY_PATTERNS["visit_date"], 1), parse_date
            ),
            title=F.get(diagnoses, 0),
            provider_name=F.lit(None).cast("string"),
            diagnoses=diagnoses,
            procedures=_extract_matches(text, _build_field_pattern("Procedure")),
            vaccines=_extract_matches(text, _build_field_pattern("Vaccine")),
            medications=extract_prescriptions(text),
            notes=F.lit(""),
        ),
    )
