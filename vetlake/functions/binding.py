"""Helpers for evaluating an expensive expression once and reusing its result.

A Column is an unevaluated expression, so Spark inlines it into every branch and pushed-down filter
that references it. This repeats expensive work such as JSON parsing and regex matching.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def record(**fields: Column) -> Column:
    """Build a struct from the given named fields."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def expand_struct(struct: Column) -> Column:
    """Expand ``struct`` into columns in a ``select``. Downstream filters reuse the computed values."""
    return F.inline(F.array(struct))
