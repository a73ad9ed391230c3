"""Streaming job that monitors triage for a rise in failed sessions (those with no usable answer)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vetlake.operators.triage_audit import count_sessions_by_window
from vetlake.schemas import TableSpec
from vetlake.sources.warehouse import Warehouse
from vetlake.streaming.runner import POLL_SECONDS, start_job

MONITORED_SESSIONS = TableSpec(
    "monitored_sessions",
    "session_id string NOT NULL, created_at timestamp NOT NULL, urgency_level string, latency_ms bigint",
    key=("session_id",),
    date="created_at",
)
TRIAGE_WINDOWS = TableSpec(
    "triage_windows",
    """window_start timestamp NOT NULL, n_sessions bigint, n_emergencies bigint, n_failed bigint,
    avg_latency_ms double, alert boolean""",
    key=("window_start",),
)


def monitor_triage(
    sessions: DataFrame, warehouse: Warehouse, poll_seconds: int | None = POLL_SECONDS
) -> StreamingQuery:
    """Maintain a table of sliding 24-hour windows with their session counts and ``alert`` flag.

    Each batch recomputes only the windows that contain its sessions, however late those sessions arrive.
    """
    sessions_table = warehouse[MONITORED_SESSIONS]
    windows_table = warehouse[TRIAGE_WINDOWS]

    def merge_batch(batch_df: DataFrame) -> None:
        sessions_table.append_new(
            batch_df.distinct(), sessions_table.dates_of(batch_df)
        )
        affected_windows_df = count_sessions_by_window(batch_df).select("window_start")
        nearby_sessions_df = sessions_table.read(
            sessions_table.dates_of(_with_adjacent_days(batch_df))
        )
        counts_df = count_sessions_by_window(nearby_sessions_df).join(
            affected_windows_df, "window_start", "left_semi"
        )
        windows_table.update(counts_df, instead_of=affected_windows_df)

    input_df = sessions.select(*MONITORED_SESSIONS.columns)
    return start_job("triage_monitor", input_df, merge_batch, warehouse, poll_seconds)


def _with_adjacent_days(sessions: DataFrame) -> DataFrame:
    """Return each ``created_at`` offset by -1, 0 and +1 days, which covers every window containing the session."""
    timestamps = (
        F.timestamp_seconds(F.unix_seconds("created_at") + days * 24 * 3600)
        for days in (-1, 0, 1)
    )
    return sessions.select(F.explode(F.array(*timestamps)).alias("created_at"))
