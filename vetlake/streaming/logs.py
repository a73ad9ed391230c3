"""Streaming jobs for daily logs: consuming entries from the queue and grouping symptoms into episodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vetlake.operators.conform import partition_date
from vetlake.operators.groups import skew_aware_join
from vetlake.operators.logs import (
    EPISODE_GAP_DAYS,
    symptom_days,
    symptom_episodes,
    symptom_logs,
)
from vetlake.operators.messages import decode_log_entries
from vetlake.plans.log_entries import QUEUED_LOGS, store_log_entries
from vetlake.schemas import DAILY_LOGS, TableSpec
from vetlake.sources.scratch import staged
from vetlake.sources.table import Table
from vetlake.sources.warehouse import Warehouse
from vetlake.streaming.memory import StatefulBatch, StateSpec, start_stateful_job
from vetlake.streaming.runner import POLL_SECONDS, start_job

SYMPTOM_LOGS = TableSpec(
    "symptom_logs",
    "log_id string NOT NULL, pet_id string NOT NULL, log_date date NOT NULL, severity double",
    key=("log_id",),
    date="log_date",
    cluster_by=("log_date",),
)
SYMPTOM_DAYS = TableSpec(
    "symptom_days",
    "pet_id string NOT NULL, log_date date NOT NULL, n_logs bigint, max_severity double",
    key=("pet_id", "log_date"),
    date="log_date",
    cluster_by=("pet_id",),
)
SYMPTOM_EPISODES = TableSpec(
    "symptom_episodes",
    "pet_id string NOT NULL, start_date date NOT NULL, end_date date NOT NULL, n_logs bigint, max_severity double",
    key=("pet_id", "start_date"),
    date="end_date",
    cluster_by=("pet_id",),
)


def consume_log_entries(
    queue: DataFrame, warehouse: Warehouse, poll_seconds: int | None = POLL_SECONDS
) -> StreamingQuery:
    """Write valid text and voice entries from the queue to ``daily_logs``, deduplicated, and quarantine the rest."""
    table_specs = (DAILY_LOGS, QUEUED_LOGS)
    log_id = F.col("log_id")
    state_spec = StateSpec(
        log_id,
        [partition_date(spec) for spec in table_specs],
        [(spec, log_id) for spec in table_specs],
    )

    def merge_batch(batch: StatefulBatch) -> None:
        store_log_entries(batch.rows, warehouse, batch.dates)

    return start_stateful_job(
        "log_entries",
        decode_log_entries(queue),
        state_spec,
        merge_batch,
        warehouse,
        poll_seconds,
    )


def track_symptom_episodes(
    logs: DataFrame, warehouse: Warehouse, poll_seconds: int | None = POLL_SECONDS
) -> StreamingQuery:
    """Maintain a table of each pet's symptom episodes. A late-arriving log that closes a gap merges two episodes.

    Each batch re-aggregates only the affected days, then rebuilds only the episodes those days could affect. Episodes
    are built from daily aggregates, so a pet with many logs costs no more than any other.
    """
    logs_table = warehouse[SYMPTOM_LOGS]
    days_table = warehouse[SYMPTOM_DAYS]
    episodes_table = warehouse[SYMPTOM_EPISODES]

    def merge_batch(batch_df: DataFrame) -> None:
        dates = logs_table.dates_of(batch_df)
        logs_table.append_new(batch_df.distinct(), dates)
        affected_days_df = batch_df.select("pet_id", "log_date").distinct()
        days_table.update(
            symptom_days(logs_table.matching(affected_days_df, dates)),
            instead_of=affected_days_df,
            within=dates,
        )

        lookback_df = affected_days_df.withColumn(
            "log_date", F.date_sub("log_date", EPISODE_GAP_DAYS)
        )
        with staged(
            _read_from_earliest_date(episodes_table, lookback_df)
        ) as affected_episodes_df:
            stale_keys_df = affected_episodes_df.select("pet_id", "start_date")
            daily_df = _read_from_earliest_date(
                days_table, affected_days_df.union(stale_keys_df)
            )
            episodes_table.update(
                symptom_episodes(daily_df),
                instead_of=stale_keys_df,
                within=episodes_table.dates_of(affected_episodes_df),
            )

    return start_job(
        "symptom_episodes", symptom_logs(logs), merge_batch, warehouse, poll_seconds
    )


def _read_from_earliest_date(table: Table, pet_dates_df: DataFrame) -> DataFrame:
    """For each pet in ``pet_dates_df``, read the rows of ``table`` dated on or after its earliest ``log_date``."""
    first_dates_df = pet_dates_df.groupBy("pet_id").agg(
        F.min("log_date").alias("first_date")
    )
    min_date = first_dates_df.agg(F.min("first_date").cast("string")).first()[0]
    recent_df = table.read(since=min_date) if min_date else table.read(within=[])
    joined_df = skew_aware_join(recent_df, first_dates_df, ["pet_id"], "inner")
    return joined_df.filter(partition_date(table.spec) >= F.col("first_date")).drop(
        "first_date"
    )
