"""Helpers for starting streaming jobs and replaying historical data through them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from vetlake.sources.filesystem import Location
from vetlake.sources.folder import SourceFolder
from vetlake.sources.scratch import staged
from vetlake.sources.warehouse import Warehouse

POLL_SECONDS = 30

_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# A trigger interval long enough that the job runs only one micro-batch.
_SINGLE_POLL_INTERVAL_SECONDS = 100 * 365 * 24 * 3600
_QUERY_START_LOCK = Lock()


def start_job(
    name: str,
    stream: DataFrame,
    merge_batch: Callable[[DataFrame], None],
    warehouse: Warehouse,
    poll_seconds: int | None,
) -> StreamingQuery:
    """Start a query that calls ``merge_batch`` on each micro-batch, checkpointing in the warehouse under ``name``.

    A batch is committed only after ``merge_batch`` returns. It is staged first, so that it is decoded only once and
    Spark knows its size when planning joins with large tables. Unless the session is configured otherwise, state is
    stored in RocksDB, with one shuffle partition per core.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with staged(batch_df, warehouse.spark) as staged_df:
            merge_batch(staged_df)

    trigger = (
        {"availableNow": True}
        if poll_seconds is None
        else {"processingTime": f"{poll_seconds} seconds"}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    conf = warehouse.spark.conf
    cores = warehouse.spark.sparkContext.defaultParallelism
    default_conf = {**_STATE_STORE_CONF, "spark.sql.shuffle.partitions": str(cores)}
    # A query copies the session config at startup, so these defaults can be unset once it has started.
    with _QUERY_START_LOCK:
        unset_keys = [key for key in default_conf if conf.get(key, None) is None]
        try:
            for key in unset_keys:
                conf.set(key, default_conf[key])
            return writer.option(
                "checkpointLocation", f"{warehouse.location}/_progress/{name}"
            ).start()
        finally:
            for key in unset_keys:
                conf.unset(key)


def replay(
    job: Callable[..., StreamingQuery],
    source: SourceFolder,
    tables: Sequence[str],
    warehouse: Warehouse,
) -> None:
    """Replay source ``tables`` through ``job``, stopping midway and then resuming from the checkpoint to completion."""
    folders = {
        name: _ensure_multi_file_source(source, name, warehouse) for name in tables
    }

    rate_limited_streams = [
        folder.stream(name, folder.table_bytes(name) // 2 + 1)
        for name, folder in folders.items()
    ]
    first_run = job(
        *rate_limited_streams,
        warehouse=warehouse,
        poll_seconds=_SINGLE_POLL_INTERVAL_SECONDS,
    )
    try:
        while not (first_run.awaitTermination(0.05) or first_run.lastProgress):
            continue
    finally:
        first_run.stop()

    streams = [folder.stream(name) for name, folder in folders.items()]
    job(*streams, warehouse=warehouse, poll_seconds=None).awaitTermination()


def _ensure_multi_file_source(
    source: SourceFolder, name: str, warehouse: Warehouse
) -> SourceFolder:
    """Return a source for table ``name``, copying its rows into part files unless it is already a multi-file directory.

    File streams consume whole files, so a single file cannot be split across batches. A checkpoint is tied to its
    source path, so the part files are kept next to it. Later replays append only the missing rows.
    """
    source_df = source[name]
    if source.table_bytes(name) and len(source_df.inputFiles()) > 1:
        return source
    parts = SourceFolder(source.spark, f"{warehouse.location}/_progress/parts")
    parts_exist = Location(source.spark, parts.table_path(name)).exists()
    missing_df = source_df.exceptAll(parts[name]) if parts_exist else source_df
    if (n_missing := missing_df.count()) or not parts_exist:
        missing_df.write.mode("append").option(
            "maxRecordsPerFile", n_missing // 2 + 1
        ).parquet(parts.table_path(name))
    return parts
