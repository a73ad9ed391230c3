"""Flatten and analyse lab panels, which are stored as free-form JSON objects mapping test name to result."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetlake.functions.measures import parse_number
from vetlake.functions.strict_json import object_members
from vetlake.functions.text import normalised
from vetlake.operators.groups import SLICE_ROWS, min_row_per_key, add_lag_lead


def _explode_lab_panels(events: DataFrame, *columns: str) -> DataFrame:
    members = F.posexplode(object_members(F.col("lab_results"))).alias(
        "place", "member"
    )
    exploded = events.filter(F.col("lab_results").isNotNull()).select(
        "event_id", "pet_id", *columns, members
    )
    return exploded.withColumns(
        {"test": F.col("member.key"), "value_text": F.col("member.value")}
    ).drop("member")


def flatten_lab_results(events: DataFrame) -> DataFrame:
    """Return one row per event and test, with the raw result and its numeric value if it is a plain number.

    If a panel repeats a test, the first result is kept.
    """
    deduplicated = min_row_per_key(
        _explode_lab_panels(events), ["event_id", "test"], ["place"]
    )
    numeric_value = parse_number(F.col("value_text"))
    return deduplicated.select(
        "event_id", "pet_id", "test", "value_text", numeric_value.alias("value_num")
    )


def lab_trends(events: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """Return each numeric result with the pet's previous result for the same test and the days between them.

    Test names are normalised. If several in one panel normalise to the same name, the maximum value is kept.
    """
    results = (
        _explode_lab_panels(events, "event_date", "created_at")
        .withColumns(
            {
                "test": normalised(F.col("test")),
                "value": parse_number(F.col("value_text")),
            }
        )
        .filter(F.col("value").isNotNull())
        .groupBy("event_id", "test", "pet_id", "event_date", "created_at")
        .agg(F.max("value").alias("value"))
        .withColumn("result", F.struct("value", "event_date"))
    )
    order_by = ["event_date", "created_at", "event_id"]
    return add_lag_lead(
        results, ["pet_id", "test"], order_by, "result", slice_rows
    ).select(
        "event_id",
        "test",
        "pet_id",
        "event_date",
        "value",
        F.col("previous.value").alias("previous_value"),
        F.datediff("event_date", "previous.event_date").alias("days_since"),
    )
