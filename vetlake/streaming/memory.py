"""Tracks each key's partition dates in the state store, so that micro-batches can avoid full table scans."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vetlake.operators.conform import partition_date
from vetlake.operators.groups import union_all
from vetlake.schemas import TableSpec
from vetlake.sources.filesystem import Location
from vetlake.sources.folder import UNLIMITED_FILE_AGE
from vetlake.sources.warehouse import Warehouse
from vetlake.streaming.runner import start_job


class StateSpec(NamedTuple):
    """The state that a job keeps in Spark's state store for each non-null ``key`` in its stream.

    ``dates`` are the partition dates that an input row may be written to. ``stored`` pairs each table the job looks up
    with the equivalent key expression for that table. ``facts`` are additional per-key aggregates.
    """

    key: Column
    dates: Sequence[Column]
    stored: Sequence[tuple[TableSpec, Column]]
    facts: Mapping[str, Column] = {}


class StatefulBatch(NamedTuple):
    """A micro-batch's input ``rows``, with the running aggregates (``facts``) and partition ``dates`` of their keys."""

    rows: DataFrame
    facts: DataFrame
    dates: list[str]


def start_stateful_job(
    name: str,
    stream: DataFrame,
    state_spec: StateSpec,
    merge_batch: Callable[[StatefulBatch], None],
    warehouse: Warehouse,
    poll_seconds: int | None,
) -> StreamingQuery:
    """Like ``start_job``, but each micro-batch includes the state for its keys, as defined by ``state_spec``."""
    keyed_df = stream.withColumn("_key", state_spec.key)
    dates = F.concat(
        *(F.collect_set(date) for date in [*state_spec.dates, F.col("_stored_on")])
    )
    state_df = (
        union_all(keyed_df, _stored_keys(name, state_spec, warehouse))
        .dropna(subset="_key")
        .groupBy("_key")
        .agg(
            dates.alias("_dates"),
            *(
                agg_expr.alias(agg_name)
                for agg_name, agg_expr in state_spec.facts.items()
            ),
        )
    )

    def process_batch(combined_df: DataFrame) -> None:
        input_df = combined_df.filter(F.isnull("_dates"))
        batch_state_df = combined_df.dropna(subset="_dates").join(
            input_df.select("_key").distinct(), "_key", "left_semi"
        )
        # Dates have low cardinality, so they are safe to collect.
        date_rows = (
            batch_state_df.select(F.explode(F.col("_dates").cast("array<string>")))
            .distinct()
            .collect()
        )
        merge_batch(
            StatefulBatch(
                input_df.select(*stream.columns),
                batch_state_df.select(*state_spec.facts),
                [day for (day,) in date_rows],
            )
        )

    return start_job(
        name, union_all(keyed_df, state_df), process_batch, warehouse, poll_seconds
    )


def _stored_keys(name: str, state_spec: StateSpec, warehouse: Warehouse) -> DataFrame:
    """Stream the keys and partition dates of existing rows, to backfill state with writes made while the job was down.

    Each start incrementally exports the keys from directories written since the previous start.
    """
    spark = warehouse.spark
    folder = f"{warehouse.location}/_progress/{name}-keys"
    Location(spark, folder).make_folder()
    for spec, key in state_spec.stored:
        table, exports = (
            warehouse[spec],
            Location(spark, f"{folder}/{spec.name}").children(),
        )
        completed = (
            export
            for export in reversed(exports)
            if Location(spark, f"{folder}/{spec.name}/{export}/_SUCCESS").exists()
        )
        exported_version = int(next(completed, 0))
        latest_version = table.pointer().number
        if latest_version > exported_version:
            keys_df = table.read(written_after=exported_version).select(
                key.alias("_key"), partition_date(spec).alias("_stored_on")
            )
            keys_df.write.mode("append").parquet(
                f"{folder}/{spec.name}/{latest_version:010d}"
            )
    reader = spark.readStream.schema("_key string, _stored_on date")
    return reader.options(
        recursiveFileLookup=True, maxFileAge=UNLIMITED_FILE_AGE
    ).parquet(folder)
