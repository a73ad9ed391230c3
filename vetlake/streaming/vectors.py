"""Streaming job that applies vector updates to the vector store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vetlake.operators.conform import partition_date
from vetlake.plans.vector_store import upsert_vectors
from vetlake.schemas import VECTORS
from vetlake.sources.warehouse import Warehouse
from vetlake.streaming.memory import StatefulBatch, StateSpec, start_stateful_job
from vetlake.streaming.runner import POLL_SECONDS


def apply_vector_updates(
    updates: DataFrame, warehouse: Warehouse, poll_seconds: int | None = POLL_SECONDS
) -> StreamingQuery:
    """Upsert vectors as they arrive. Each batch commits atomically, so the store stays readable throughout."""
    embedding_id = F.col("embedding_id")
    state_spec = StateSpec(
        embedding_id, [partition_date(VECTORS)], [(VECTORS, embedding_id)]
    )

    def merge_batch(batch: StatefulBatch) -> None:
        upsert_vectors(batch.rows, warehouse, within=batch.dates)

    return start_stateful_job(
        "vector_updates", updates, state_spec, merge_batch, warehouse, poll_seconds
    )
