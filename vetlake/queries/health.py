"""Pet health queries: timelines, medications, weights, lab results and vaccinations."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetlake.operators import labs, logs, medications, timeline
from vetlake.plans.load import define_medications_view, define_timeline_view
from vetlake.plans.rollup import DAILY_SUMMARY, merge_logs_into_summary
from vetlake.plans.upkeep import update_weights
from vetlake.queries.defaults import AS_OF, WarehouseLocation, open_warehouse
from vetlake.schemas import DAILY_LOGS, PETS
from vetlake.sources.folder import SourceFolder

LATE_LOAD_FROM = datetime(2026, 6, 1, tzinfo=UTC)


def active_medications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every prescription flagged as active, with its pet. Also offered as the view ``v_active_medications``."""
    source = SourceFolder(spark, data_dir)
    define_medications_view(source["medications"], source["pets"])
    return medications.active_medications(source["medications"], source["pets"])


def health_timeline(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return events from the last twelve months, newest first, and register the ``v_health_timeline`` view."""
    source = SourceFolder(spark, data_dir)
    define_timeline_view(source["health_events"], source["pets"], as_of)
    return timeline.health_timeline(source["health_events"], source["pets"], as_of)


def full_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pet's full history of events, prescriptions and logs, with sequence numbers."""
    source = SourceFolder(spark, data_dir)
    return timeline.full_timeline(
        source["health_events"], source["medications"], source["daily_logs"]
    )


def event_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with the pet's medications and latest weight as of the event date."""
    source = SourceFolder(spark, data_dir)
    return timeline.add_event_context(
        source["health_events"], source["medications"], source["daily_logs"]
    )


def vaccination_history(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the dose count, first and last dose dates and next booked date for each pet and vaccine."""
    return timeline.build_vaccination_history(
        SourceFolder(spark, data_dir)["health_events"], as_of
    )


def pet_health_summary(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return one health summary row per registered pet."""
    return timeline.build_pet_health_summary(SourceFolder(spark, data_dir), as_of)


def medication_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping and consecutive prescriptions into courses, per pet and drug."""
    return medications.build_medication_courses(
        SourceFolder(spark, data_dir)["medications"]
    )


def allergy_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active prescriptions for drugs that the pet is allergic to."""
    source = SourceFolder(spark, data_dir)
    return medications.find_allergy_conflicts(source["medications"], source["pets"])


def latest_weight(
    spark: SparkSession, data_dir: str, location: WarehouseLocation = None
) -> DataFrame:
    """Update the pets table with each pet's latest logged weight, and return those weights."""
    source = SourceFolder(spark, data_dir)
    warehouse = open_warehouse(source, location, PETS)
    return update_weights(
        source["daily_logs"].union(warehouse[DAILY_LOGS].read()), warehouse
    )


def weight_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pet's daily weight with its average over the previous thirty days."""
    return logs.weight_trend(SourceFolder(spark, data_dir)["daily_logs"])


def daily_log_rollup(
    spark: SparkSession,
    data_dir: str,
    location: WarehouseLocation = None,
    second_load_from: datetime = LATE_LOAD_FROM,
) -> DataFrame:
    """Aggregate logs per pet and day in two loads, the second merging late-arriving data, and return the summary."""
    source = SourceFolder(spark, data_dir)
    warehouse = open_warehouse(source, location)
    is_first_load = F.col("created_at") < second_load_from
    for load_filter in (is_first_load, ~is_first_load):
        merge_logs_into_summary(source["daily_logs"].filter(load_filter), warehouse)
    return warehouse[DAILY_SUMMARY].read()


def flatten_lab_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each lab panel into one row per test."""
    return labs.flatten_lab_results(SourceFolder(spark, data_dir)["health_events"])


def lab_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pet's numeric lab results over time, with the previous value of the same test."""
    return labs.lab_trends(SourceFolder(spark, data_dir)["health_events"])
