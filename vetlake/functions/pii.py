"""Regex rules for detecting PII in text. Results contain only info types and counts, never the matched text."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from vetlake.functions.binding import record


class PiiRule(NamedTuple):
    """Detection rule for one PII type. The regex only runs on text that contains the ``marker`` character."""

    info_type: str
    likelihood: str
    marker: str
    pattern: str


# Names, birth dates and record numbers are matched by their label; email addresses and phone numbers by their format.
# An email match can only start at the beginning of a run of address characters or right after the previous match.
# Anchoring the pattern there keeps matching linear on long runs without an @.
PII_RULES = (
    PiiRule("DATE_OF_BIRTH", "VERY_LIKELY", ":", r"DOB: \d{4}-\d{2}-\d{2}"),
    PiiRule(
        "EMAIL_ADDRESS",
        "VERY_LIKELY",
        "@",
        r"(?:\G|(?<![a-z0-9._%+-]))[a-z0-9._%+-]++@[a-z0-9.-]+\.[a-z]{2,}",
    ),
    PiiRule("MEDICAL_RECORD_NUMBER", "VERY_LIKELY", ":", r"MRN: [a-z0-9-]+"),
    PiiRule("PERSON_NAME", "LIKELY", ":", r"Owner: \p{L}"),
    PiiRule(
        "PHONE_NUMBER", "LIKELY", "-", r"(?:\(\d{3}\) |(?<!\w)\d{3}-)\d{3}-\d{4}(?!\w)"
    ),
)


def matches_rule(text: Column, rule: PiiRule) -> Column:
    """Return whether ``rule`` matches anywhere in ``text``, ignoring ASCII case. Never null."""
    return (
        text.isNotNull()
        & text.contains(rule.marker)
        & text.rlike(f"(?i){rule.pattern}")
    )


def match_counts(text: Column) -> Column:
    """Return ``(info_type, likelihood, n_matches)`` for each PII type in ``text``, sorted by type. Never null."""

    def count_matches(rule: PiiRule) -> Column:
        n_matches = F.when(
            text.contains(rule.marker),
            F.regexp_count(text, F.lit(f"(?i){rule.pattern}")),
        )
        return record(
            info_type=F.lit(rule.info_type),
            likelihood=F.lit(rule.likelihood),
            n_matches=n_matches,
        )

    return F.filter(
        F.array(*map(count_matches, sorted(PII_RULES))),
        lambda finding: finding["n_matches"] > 0,
    )
