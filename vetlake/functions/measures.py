"""Numeric parsing and unit conversion for daily logs and lab panels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vetlake.functions.text import normalised, translate

KG_PER_POUND = 0.45359237


def finite_or_null(value: Column) -> Column:
    """Return ``value``, or null if it is NaN or infinite."""
    return F.when(F.abs(value) < float("inf"), value)


def weight_kg(value: Column, unit: Column) -> Column:
    """Convert a finite, positive weight in kg, g or lb to kilograms. Return null for any other input."""
    unit = normalised(unit)
    kilograms = (
        F.when(unit == "kg", value)
        .when(unit == "g", value / 1000)
        .when(unit == "lb", value * KG_PER_POUND)
    )
    return F.when(finite_or_null(value) > 0, kilograms)


def food_grams(value: Column, unit: Column) -> Column:
    """Convert a finite, non-negative portion in g or kg to grams. Return null for any other input, such as cups."""
    return F.when(
        finite_or_null(value) >= 0,
        value * translate(normalised(unit), {"g": 1, "kg": 1000}),
    )


def parse_number(text: Column) -> Column:
    """Parse ``text`` as a double if the whole string is numeric. Values such as ``<4.2`` and ``4.2 H`` return null."""
    return F.when(
        text.rlike(r"\A-?\d++(\.\d++)?([eE][+-]?\d++)?\z"), text.try_cast("double")
    )
