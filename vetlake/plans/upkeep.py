"""Maintenance jobs for the warehouse's pet, medication and health event tables, regardless of the rows' source."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetlake.operators.lineage import find_event_sources
from vetlake.operators.logs import with_latest_weight
from vetlake.operators.medications import recompute_active_flags
from vetlake.operators.quality import find_retried_events
from vetlake.schemas import HEALTH_EVENTS, MEDICATIONS, PETS
from vetlake.sources.scratch import materialise, staged
from vetlake.sources.warehouse import Warehouse


def merge_pets(registrations: DataFrame, warehouse: Warehouse) -> None:
    """Upsert registrations and edits into the registry. A pet's latest row replaces every column, even with nulls."""
    warehouse[PETS].merge(registrations, order=["updated_at"])


def update_weights(logs: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Deduplicate the pet registry, apply each pet's latest weight from ``logs``, and return those weights."""
    pets_table = warehouse[PETS]
    updated_pets = materialise(with_latest_weight(pets_table.read(), logs))
    pets_table.replace(updated_pets)
    return updated_pets.select("pet_id", "weight_kg", "weighed_on")


def refresh_medication_flags(
    warehouse: Warehouse, as_of: date, now: datetime
) -> DataFrame:
    """Keep each medication's latest row, recompute its active flag from its dates, and return the corrected rows."""
    medications_table = warehouse[MEDICATIONS]
    existing = medications_table.read()
    duplicate_ids = _find_duplicate_keys(existing, "medication_id").withColumn(
        "repeated", F.lit(True)
    )
    refreshed = recompute_active_flags(existing, as_of, now).join(
        duplicate_ids, "medication_id", "left"
    )
    changed = materialise(refreshed.filter("corrected OR repeated"))
    medications_table.upsert(changed)
    return changed.filter("corrected").drop("corrected", "repeated")


def remove_retried_events(warehouse: Warehouse) -> DataFrame:
    """Deduplicate events by ID, delete the duplicates created by retried writes, and return those retried events."""
    events_table = warehouse[HEALTH_EVENTS]
    existing = events_table.read()
    retried = materialise(find_retried_events(existing))
    with staged(
        _find_duplicate_keys(existing, "event_id").join(
            retried, "event_id", "left_anti"
        )
    ) as duplicate_ids:
        deduplicated = existing.join(
            duplicate_ids, "event_id", "left_semi"
        ).dropDuplicates(["event_id"])
        events_table.update(
            deduplicated, instead_of=duplicate_ids.union(retried.select("event_id"))
        )
    return retried


def relink_event_sources(assets: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Repair stored events' missing or dangling references to ``assets``, and return the match result for each."""
    events_table = warehouse[HEALTH_EVENTS]
    match_results = materialise(find_event_sources(events_table.read(), assets))
    matched = match_results.dropna(subset="asset_id").select(
        "event_id", F.col("asset_id").alias("source_doc_id")
    )
    events_table.set_columns(matched)
    return match_results


def _find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).count().filter("count > 1").select(key)
