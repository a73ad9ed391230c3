"""Incrementally maintain a per-pet daily summary of the logs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from vetlake.operators.logs import daily_summary, extract_log_facts
from vetlake.schemas import TableSpec
from vetlake.sources.warehouse import Warehouse

DAILY_SUMMARY = TableSpec(
    "daily_summary",
    """pet_id string NOT NULL, log_date date NOT NULL, n_logs bigint, n_feedings bigint, n_symptoms bigint,
    food_grams double, n_late bigint""",
    key=("pet_id", "log_date"),
    date="log_date",
    cluster_by=("pet_id", "log_date"),
)

# Logs already included in the summary. Aggregates alone cannot distinguish a late-arriving entry from a duplicate.
SUMMARISED_LOGS = TableSpec(
    "summarised_logs",
    """log_id string NOT NULL, pet_id string NOT NULL, log_date date NOT NULL, log_type string,
    food_grams double, is_late boolean""",
    key=("log_id",),
    date="log_date",
    cluster_by=("log_date",),
)


def merge_logs_into_summary(logs: DataFrame, warehouse: Warehouse) -> None:
    """Merge a batch of logs, which may include duplicates and late-arriving entries, into the daily summary.

    Only the batch's date partitions are read, and only the affected ``(pet_id, log_date)`` groups are recomputed.
    """
    facts_table = warehouse[SUMMARISED_LOGS]
    summary_table = warehouse[DAILY_SUMMARY]
    if facts_table.is_new():
        facts_table.append(extract_log_facts(logs))
        summary_table.replace(daily_summary(facts_table.read()))
        return

    dates = facts_table.dates_of(logs)
    facts_table.append_new(extract_log_facts(logs), dates)
    affected_keys = logs.select("pet_id", "log_date").distinct()
    summary_table.update(
        daily_summary(facts_table.matching(affected_keys, dates)),
        instead_of=affected_keys,
        within=dates,
    )
