"""Pet health history: timelines, vaccinations, event context and per-pet summaries."""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vetlake.functions.text import join_non_empty, normalise_labels, coalesce_array
from vetlake.operators.groups import (
    SLICE_ROWS,
    skew_aware_join,
    get_latest_versions,
    add_row_numbers,
    union_all,
)
from vetlake.operators.logs import WEIGHT_LOG_ORDER, extract_weight_measurements
from vetlake.operators.medications import (
    get_current_medications,
    build_medication_courses,
)

SYMPTOM_DAYS = 30


def twelve_months_before(day: date) -> date:
    """Return the same date one calendar year earlier. 29 February maps to 28 February."""
    return date(
        day.year - 1, day.month, min(day.day, monthrange(day.year - 1, day.month)[1])
    )


def get_recent_events(events: DataFrame, pets: DataFrame, as_of: date) -> DataFrame:
    """Return events since twelve months before ``as_of``, including future bookings, with the pet's name.

    Each event appears once per matching row in ``pets``, so events of unregistered pets are dropped.
    """
    return (
        events.filter(F.col("event_date") >= twelve_months_before(as_of))
        .join(pets.select("pet_id", F.col("name").alias("pet_name")), "pet_id")
        .select(
            "pet_name",
            "event_date",
            "event_type",
            "title",
            "provider_name",
            "diagnoses",
            "procedures",
        )
    )


def health_timeline(events: DataFrame, pets: DataFrame, as_of: date) -> DataFrame:
    """Return ``get_recent_events``, newest first. The partition id breaks ties so a skewed date can be split."""
    return get_recent_events(events, pets, as_of).orderBy(
        F.desc("event_date"), F.spark_partition_id()
    )


def full_timeline(
    events: DataFrame,
    medications: DataFrame,
    logs: DataFrame,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Return deduplicated events, prescriptions and logs, numbered per pet by date, kind and id as ``seq``."""

    def to_entries(
        df: DataFrame, kind: str, id_column: str, date_column: str, summary: Column
    ) -> DataFrame:
        return df.select(
            "pet_id",
            F.col(date_column).alias("entry_date"),
            F.lit(kind).alias("entry_kind"),
            F.col(id_column).alias("entry_id"),
            summary.alias("summary"),
        )

    medication_summary = join_non_empty(
        F.col("name"), F.col("dosage"), F.col("frequency")
    )
    log_summary = join_non_empty(
        F.col("log_type"), F.col("value_numeric").cast("string"), F.col("unit")
    )
    history = union_all(
        to_entries(
            events, "event", "event_id", "event_date", F.col("title")
        ).distinct(),
        to_entries(
            get_current_medications(medications),
            "medication",
            "medication_id",
            "start_date",
            medication_summary,
        ),
        to_entries(logs, "log", "log_id", "log_date", log_summary).distinct(),
    )
    partition_keys = union_all(
        *(df.select("pet_id") for df in (events, medications, logs))
    )
    numbered = add_row_numbers(
        history,
        ["pet_id"],
        ["entry_date", "entry_kind", "entry_id"],
        slice_rows,
        partition_keys,
    )
    return numbered.select(*history.columns, F.col("position").alias("seq"))


def build_vaccination_history(events: DataFrame, as_of: date) -> DataFrame:
    """Summarise doses up to ``as_of`` (at most one per day) and the next booking after it, per pet and vaccine."""
    doses = events.select(
        "pet_id",
        F.explode(normalise_labels(F.col("vaccines"))).alias("vaccine"),
        "event_date",
    ).distinct()
    given_date = F.when(F.col("event_date") <= as_of, F.col("event_date"))
    booked_date = F.when(F.col("event_date") > as_of, F.col("event_date"))
    return doses.groupBy("pet_id", "vaccine").agg(
        F.count(given_date).cast("int").alias("n_doses"),
        F.min(given_date).alias("first_given"),
        F.max(given_date).alias("last_given"),
        F.datediff(F.lit(as_of), F.max(given_date)).alias("days_since"),
        F.min(booked_date).alias("next_booked"),
    )


def add_event_context(
    events: DataFrame, medications: DataFrame, logs: DataFrame
) -> DataFrame:
    """Return each event with the pet's active ``drugs`` and latest weight as of the event date.

    Both are computed once per pet and date, so the number of dates bounds them, however many rows a pet has.
    """
    day_key = ["pet_id", "event_date"]
    measurements = extract_weight_measurements(logs).select(
        "pet_id",
        F.col("log_date").alias("event_date"),
        F.struct(*WEIGHT_LOG_ORDER, "weight_kg").alias("weighing"),
    )
    pet_days = (
        union_all(events.select(*day_key, F.lit(True).alias("has_event")), measurements)
        .groupBy(*day_key)
        .agg(F.max("has_event").alias("has_event"), F.max("weighing").alias("weighing"))
    )
    pet_window = Window.partitionBy("pet_id").orderBy("event_date")
    weights = pet_days.withColumn(
        "weighing", F.last("weighing", ignorenulls=True).over(pet_window)
    ).filter("has_event")

    # Join each course to its pet's array of event dates, so only dates within the course are exploded into rows.
    event_days = events.groupBy("pet_id").agg(F.collect_set("event_date").alias("days"))
    covered_days = F.filter(
        "days", lambda d: (d >= F.col("start_date")) & (d <= F.coalesce("end_date", d))
    )
    drugs = (
        skew_aware_join(
            build_medication_courses(medications), event_days, ["pet_id"], "inner"
        )
        .select("pet_id", F.explode(covered_days).alias("event_date"), "drug")
        .groupBy(*day_key)
        .agg(F.sort_array(F.collect_list("drug")).alias("drugs"))
    )
    return skew_aware_join(
        events.select("event_id", *day_key).distinct(),
        weights.join(drugs, day_key, "left"),
        day_key,
    ).select(
        "event_id",
        *day_key,
        coalesce_array(F.col("drugs")).alias("drugs"),
        "weighing.weight_kg",
        F.col("weighing.log_date").alias("weighed_on"),
    )


def build_pet_health_summary(tables: Mapping[str, DataFrame], as_of: date) -> DataFrame:
    """Summarise recent events, active drugs, recent symptoms and the latest triage result per registered pet.

    Every table is aggregated to one row per pet before joining.
    """
    is_recent = F.col("event_date") >= twelve_months_before(as_of)
    events = (
        tables["health_events"]
        .filter(F.col("event_date") <= as_of)
        .groupBy("pet_id")
        .agg(
            F.count_distinct(F.when(is_recent, F.col("event_id"))).alias(
                "n_events_12m"
            ),
            F.max("event_date").alias("last_event_date"),
        )
    )
    drugs = (
        get_current_medications(tables["medications"])
        .filter("is_active")
        .groupBy("pet_id")
        .agg(F.sort_array(F.collect_set("drug")).alias("active_drugs"))
    )
    symptoms = (
        tables["daily_logs"]
        .filter(
            (F.col("log_type") == "symptom")
            & F.col("log_date").between(as_of - timedelta(SYMPTOM_DAYS - 1), as_of)
        )
        .groupBy("pet_id")
        .agg(F.count_distinct("log_id").alias("n_symptoms_30d"))
    )
    triage = (
        tables["triage_sessions"]
        .filter(F.col("urgency_level").isNotNull())
        .groupBy("pet_id")
        .agg(
            F.max_by("urgency_level", F.struct("created_at", "session_id")).alias(
                "last_urgency"
            )
        )
    )

    summary = get_latest_versions(tables["pets"], "pet_id").select(
        "pet_id", "name", "species"
    )
    for aggregate in (events, drugs, symptoms, triage):
        summary = summary.join(aggregate, "pet_id", "left")
    return summary.fillna(0).withColumn(
        "active_drugs", coalesce_array(F.col("active_drugs"))
    )
