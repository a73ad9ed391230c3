"""Route decoded log entries to the log table or to quarantine."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetlake.operators.groups import skew_aware_join
from vetlake.operators.messages import PUBLISH_ORDER
from vetlake.schemas import DAILY_LOGS, TableSpec
from vetlake.session import run_concurrently
from vetlake.sources.scratch import staged
from vetlake.sources.table import Partitions
from vetlake.sources.warehouse import Warehouse, to_quarantine_records

# Tracks the logs ingested from the queue, with the earliest message seen for each.
QUEUED_LOGS = TableSpec(
    "queued_logs",
    "log_id string NOT NULL, publish_time timestamp NOT NULL, message_id bigint NOT NULL",
    key=("log_id",),
    date="publish_time",
)
# All valid entries, in the log table's schema. Keyed by message_id, so different rows may share a log_id.
VALID_LOG_ENTRIES = replace(
    DAILY_LOGS,
    name="valid_log_entries",
    ddl=f"{DAILY_LOGS.ddl}, message_id bigint NOT NULL",
    key=("message_id",),
)


def split_log_entries(entries: DataFrame, warehouse: Warehouse) -> None:
    """Write each distinct entry once, either to ``valid_log_entries`` or to quarantine with its payload and errors."""
    valid = entries.filter("is_valid")
    valid_table = warehouse[VALID_LOG_ENTRIES]
    run_concurrently(
        warehouse.spark,
        lambda: valid_table.append_new(valid, valid_table.dates_of(valid)),
        lambda: _quarantine_invalid(entries, warehouse),
    )


def store_log_entries(
    entries: DataFrame, warehouse: Warehouse, within: Partitions = None
) -> None:
    """Upsert valid entries into ``daily_logs``, deduplicated by ``log_id``, and quarantine the rest with their payload.

    Logs written by other jobs are never modified. For all other IDs, the earliest published entry is kept, even if it
    arrives in a later batch. ``within``, if known, must cover the log dates and publish dates of these IDs.
    """
    run_concurrently(
        warehouse.spark,
        lambda: _store_valid(entries.filter("is_valid"), warehouse, within),
        lambda: _quarantine_invalid(entries, warehouse),
    )


def _quarantine_invalid(entries: DataFrame, warehouse: Warehouse) -> None:
    quarantine_records = to_quarantine_records(
        entries.filter("NOT is_valid"),
        "message_id",
        F.array_join("errors", ","),
        "payload",
    )
    warehouse.quarantine("log_entries").append_new(quarantine_records)


def _store_valid(entries: DataFrame, warehouse: Warehouse, within: Partitions) -> None:
    logs_table = warehouse[DAILY_LOGS]
    tracking_table = warehouse[QUEUED_LOGS]
    log_ids = entries.select("log_id").distinct()
    with staged(
        logs_table.matching(log_ids, within).select("log_id", "log_date").distinct()
    ) as existing:
        external_ids = existing.select("log_id").join(
            tracking_table.matching(log_ids, within), "log_id", "left_anti"
        )
        # Write the tracking row first: a stored log without one would appear to have been written by another job.
        tracking_table.merge(
            skew_aware_join(entries, external_ids, ["log_id"], "left_anti"),
            PUBLISH_ORDER,
            "least",
            within,
        )

        earliest_messages = tracking_table.matching(log_ids, within)
        with staged(
            entries.dropDuplicates(["message_id"]).join(
                earliest_messages, earliest_messages.columns, "left_semi"
            )
        ) as earliest_entries:
            logs_table.upsert(earliest_entries, logs_table.dates_of(existing))
