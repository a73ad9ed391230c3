"""Prescription transforms: active status, medication courses and allergy conflicts."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vetlake.functions.text import normalise_labels, normalised
from vetlake.operators.groups import skew_aware_join, get_latest_versions


def get_current_medications(medications: DataFrame) -> DataFrame:
    """Return the latest version of each prescription, with its normalised name as ``drug``."""
    return get_latest_versions(medications, "medication_id").withColumn(
        "drug", normalised(F.col("name"))
    )


def is_active_on(day: date) -> Column:
    """Return whether a prescription's date range includes ``day``. A null end date is open-ended."""
    return (F.col("start_date") <= day) & (
        F.col("end_date").isNull() | (F.col("end_date") >= day)
    )


def active_medications(medications: DataFrame, pets: DataFrame) -> DataFrame:
    """Join every row flagged ``is_active`` to each registry row of its pet. Prescription dates are not checked."""
    pet_details = pets.select("pet_id", F.col("name").alias("pet_name"), "species")
    active = (
        medications.filter("is_active")
        .withColumnRenamed("name", "medication")
        .join(pet_details, "pet_id")
    )
    return active.select(
        "pet_name",
        "species",
        "medication",
        "dosage",
        "frequency",
        "start_date",
        "indication",
    )


def recompute_active_flags(
    medications: DataFrame, as_of: date, now: datetime
) -> DataFrame:
    """Recompute ``is_active`` from the dates of each prescription's latest version, flagging changes as ``corrected``."""
    is_corrected = F.col("is_active") != is_active_on(as_of)
    return get_latest_versions(medications, "medication_id").withColumns(
        {
            "is_active": is_active_on(as_of),
            "updated_at": F.when(is_corrected, F.lit(now)).otherwise(
                F.col("updated_at")
            ),
            "corrected": is_corrected,
        }
    )


def build_medication_courses(medications: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent prescriptions into continuous courses per pet and drug (gaps and islands).

    Prescriptions are pre-aggregated by start date, so a window partition holds at most one row per calendar day.
    """
    open_end_sentinel = 2**40
    last_day = F.coalesce(F.unix_date("end_date"), F.lit(open_end_sentinel))
    per_start_date = (
        get_current_medications(medications)
        .filter(last_day >= F.unix_date("start_date"))
        .groupBy("pet_id", "drug", "start_date")
        .agg(F.max(last_day).alias("last_day"), F.count("*").alias("n_prescriptions"))
    )
    drug_window = Window.partitionBy("pet_id", "drug").orderBy("start_date")
    prev_max_end = F.max("last_day").over(
        drug_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flags = per_start_date.withColumn(
        "after_gap", F.unix_date("start_date") > prev_max_end + 1
    )
    return (
        with_gap_flags.withColumn("course", F.count_if("after_gap").over(drug_window))
        .groupBy("pet_id", "drug", "course")
        .agg(
            F.min("start_date").alias("start_date"),
            F.date_from_unix_date(
                F.when(F.max("last_day") < open_end_sentinel, F.max("last_day")).cast(
                    "int"
                )
            ).alias("end_date"),
            F.sum("n_prescriptions").alias("n_prescriptions"),
        )
        .drop("course")
    )


def find_allergy_conflicts(medications: DataFrame, pets: DataFrame) -> DataFrame:
    """Return active prescriptions whose drug is listed as an allergy in the pet's latest registry row."""
    allergies = get_latest_versions(pets, "pet_id").select(
        "pet_id",
        "owner_id",
        F.explode(normalise_labels(F.col("allergies"))).alias("drug"),
    )
    conflicts = skew_aware_join(
        get_current_medications(medications).filter("is_active"),
        allergies,
        ["pet_id", "drug"],
        "inner",
    )
    return conflicts.select("medication_id", "pet_id", "owner_id", "drug", "start_date")
