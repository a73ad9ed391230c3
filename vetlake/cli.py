"""Command-line interface. Run ``python -m vetlake <command> --help`` for a description of each job."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from vetlake import queries
from vetlake.functions.embeddings import WORD_COUNT_EMBEDDER
from vetlake.operators.monitoring import build_partition_report
from vetlake.operators.vectors import prepare_corpus_searches
from vetlake.plans import enrichment, ingest, load, log_entries, rollup, vector_store
from vetlake.plans.triage import run_triage, triage_from_warehouse
from vetlake.plans.upload import RAW_FILES, upload_files
from vetlake.plans.vector_index import VectorIndex
from vetlake.schemas import CORE_TABLES, DLP_FINDINGS, VECTORS
from vetlake.session import build_session
from vetlake.sources.folder import SourceFolder
from vetlake.sources.queue import UploadQueue
from vetlake.sources.raw_files import read_manifest, waiting_uploads
from vetlake.sources.scratch import materialise
from vetlake.sources.warehouse import Warehouse
from vetlake.streaming import logs, triage, uploads, vectors
from vetlake.streaming.runner import POLL_SECONDS

# Maps each streaming job name to its function and the input tables it reads as streams.
STREAMS = {
    "inbox": (uploads.consume_into_inbox, ["queue_messages"]),
    "ingestion": (uploads.ingest_continuously, ["queue_messages", "document_texts"]),
    "stalled-uploads": (
        uploads.watch_stalled_uploads,
        ["queue_messages", "document_texts"],
    ),
    "log-entries": (logs.consume_log_entries, ["queue_messages"]),
    "symptom-episodes": (logs.track_symptom_episodes, ["daily_logs"]),
    "vector-updates": (vectors.apply_vector_updates, ["vector_updates"]),
    "triage-monitor": (triage.monitor_triage, ["triage_sessions"]),
}

# All warehouse tables except the vector index, the quarantine tables and tables specific to user-supplied models.
TABLES = (
    *CORE_TABLES,
    RAW_FILES,
    VECTORS,
    VECTORS.made_by(WORD_COUNT_EMBEDDER.name),
    DLP_FINDINGS,
    enrichment.PDF_OCR_RESULTS,
    enrichment.MODEL_RESPONSES,
    enrichment.TRANSCRIPTS,
    ingest.INGESTION_JOURNAL,
    ingest.TEXT_JOURNAL,
    log_entries.QUEUED_LOGS,
    log_entries.VALID_LOG_ENTRIES,
    rollup.DAILY_SUMMARY,
    rollup.SUMMARISED_LOGS,
    vector_store.KNOWLEDGE_CHUNKS.made_by(WORD_COUNT_EMBEDDER.name),
    uploads.INBOX,
    uploads.STALLED_UPLOADS,
    logs.SYMPTOM_LOGS,
    logs.SYMPTOM_DAYS,
    logs.SYMPTOM_EPISODES,
    triage.MONITORED_SESSIONS,
    triage.TRIAGE_WINDOWS,
)

Command = Callable[[SparkSession, Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    settings = dict(setting.split("=", 1) for setting in options.conf)
    result_df = options.run(
        SparkSession.getActiveSession() or build_session(settings=settings), options
    )
    if result_df is not None and options.output:
        result_df.write.parquet(options.output)
    elif result_df is not None:
        result_df.show()


def _open_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.grain)


def _run_load(spark: SparkSession, options: Namespace) -> DataFrame:
    """Create the six core tables if they don't exist, and load the source folder into them."""
    warehouse = _open_warehouse(spark, options)
    load.load_warehouse(SourceFolder(spark, options.source), warehouse, options.as_of)
    return build_partition_report(load.read_core_tables(warehouse))


def _run_upload(spark: SparkSession, options: Namespace) -> DataFrame:
    """Validate and store the files listed in a manifest, and publish their upload messages to the queue."""
    read_pending_uploads = partial(
        waiting_uploads,
        read_manifest(spark, options.manifest),
        options.root,
        datetime.now(UTC),
    )
    listing_df = materialise(read_pending_uploads(with_content=False))
    return upload_files(
        read_pending_uploads(),
        options.landing,
        options.queue,
        options.grain,
        listing_df,
    )


def _ingest(spark: SparkSession, options: Namespace) -> DataFrame:
    """Ingest every queued document that is new or has been rescanned."""
    source = SourceFolder(spark, options.source)
    warehouse = _open_warehouse(spark, options)
    messages_df = (
        UploadQueue(spark, options.queue).deliveries()
        if options.queue
        else source["queue_messages"]
    )
    ingest.IngestionRun(warehouse, datetime.now(UTC)).from_queue(
        messages_df, source["document_texts"]
    )
    return ingest.build_ingestion_report(warehouse)


def _run_triage(spark: SparkSession, options: Namespace) -> None:
    """Answer new symptom questions from the warehouse's records and knowledge base, and write to its audit log."""
    source = SourceFolder(spark, options.source)
    warehouse = _open_warehouse(spark, options)
    if options.source_vectors:
        tables = (
            source[name]
            for name in (
                "search_requests",
                "kb_chunks",
                "vector_updates",
                "health_events",
            )
        )
        run_triage(*tables, warehouse, options.results)
    else:
        triage_from_warehouse(source["search_requests"], warehouse, options.results)


def _run_index(spark: SparkSession, options: Namespace) -> None:
    """Upsert the source folder's vector updates into the warehouse's index, and tune it on the folder's requests."""
    source = SourceFolder(spark, options.source)
    index = VectorIndex(_open_warehouse(spark, options))
    (index.build if options.rebuild else index.upsert)(source["vector_updates"])
    index.tune(prepare_corpus_searches(source["search_requests"]))


def _run_search(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run the source folder's search requests against the warehouse's vector index."""
    searches_df = prepare_corpus_searches(
        SourceFolder(spark, options.source)["search_requests"]
    )
    return VectorIndex(_open_warehouse(spark, options)).search(
        searches_df, options.results
    )


def _run_stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job on the files that arrive in the source folder's table directories."""
    source = SourceFolder(spark, options.source)
    job, tables = STREAMS[options.job]
    overrides = (
        {"queue_messages": UploadQueue(spark, options.queue).deliveries(streaming=True)}
        if options.queue
        else {}
    )
    streams = [
        overrides[name] if name in overrides else source.stream(name) for name in tables
    ]
    poll_seconds = None if options.drain else options.poll_seconds
    job(
        *streams, warehouse=_open_warehouse(spark, options), poll_seconds=poll_seconds
    ).awaitTermination()


def _run_query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a named query from ``vetlake.queries`` on the source folder."""
    query = queries.by_name()[options.name]
    location = options.warehouse and _open_warehouse(spark, options)
    available_kwargs = {
        "location": location,
        "as_of": options.as_of,
        "now": datetime.now(UTC),
    }
    query_params = inspect.signature(query).parameters
    return query(
        spark,
        options.source,
        **{
            name: value
            for name, value in available_kwargs.items()
            if name in query_params
        },
    )


def _run_sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a SQL statement against the warehouse's tables, its two views and the ``quarantine`` view."""
    warehouse = _open_warehouse(spark, options)
    for spec in TABLES:
        # Reading a table triggers a file listing, so skip tables that the statement doesn't mention.
        if spec.name in options.statement.lower():
            warehouse[spec].read().createOrReplaceTempView(spec.name)
    warehouse.quarantined().createOrReplaceTempView("quarantine")
    load.define_views(warehouse, options.as_of)
    return spark.sql(options.statement)


def _run_rewrite(spark: SparkSession, options: Namespace) -> None:
    """Compact tables by rewriting them after many small changes, and print the folders that are no longer in use."""
    warehouse = _open_warehouse(spark, options)
    for table in [
        *(warehouse[spec] for spec in TABLES),
        *map(warehouse.quarantine, warehouse.quarantine_subjects()),
    ]:
        if not table.is_new() and (
            not options.table or table.spec.name in options.table
        ):
            table.replace(table.read())
            print(*table.superseded_folders(), sep="\n")


def _build_parser() -> ArgumentParser:
    today = datetime.now(UTC).date()
    parser = ArgumentParser(prog="vetlake")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *required_options: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in required_options:
            subparser.add_argument(f"--{option}", required=True, metavar="LOCATION")
        subparser.add_argument(
            "--as-of", type=date.fromisoformat, default=today, help="default: today"
        )
        subparser.add_argument(
            "--grain",
            choices=["day", "month"],
            default="day",
            help="the span of a date partition",
        )
        subparser.add_argument(
            "--output", metavar="LOCATION", help="write the result to this new folder"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        return subparser

    queue_help = (
        "take upload messages from this queue folder instead of the source folder"
    )
    add_command("load", _run_load, "source", "warehouse")
    add_command("upload", _run_upload, "manifest", "root", "landing", "queue")
    add_command("ingest", _ingest, "source", "warehouse").add_argument(
        "--queue", help=queue_help
    )
    add_command("index", _run_index, "source", "warehouse").add_argument(
        "--rebuild", action="store_true"
    )
    add_command("search", _run_search, "source", "warehouse").add_argument(
        "--results", type=int, default=5
    )
    add_command("sql", _run_sql, "warehouse").add_argument("statement")

    triage_parser = add_command("triage", _run_triage, "source", "warehouse")
    triage_parser.add_argument("--results", type=int, default=5)
    triage_parser.add_argument(
        "--source-vectors",
        action="store_true",
        help="retrieve from the source folder instead",
    )

    stream_parser = add_command("stream", _run_stream, "source", "warehouse")
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument("--queue", help=queue_help)
    stream_parser.add_argument("--poll-seconds", type=int, default=POLL_SECONDS)
    stream_parser.add_argument(
        "--drain", action="store_true", help="work off what has arrived, then end"
    )

    query_parser = add_command("query", _run_query, "source")
    query_parser.add_argument(
        "name", choices=queries.by_name(), metavar="name", help="one of %(choices)s"
    )
    query_parser.add_argument(
        "--warehouse", metavar="LOCATION", help="keep what the query writes here"
    )

    rewrite_parser = add_command("rewrite", _run_rewrite, "warehouse")
    rewrite_parser.add_argument(
        "--table", action="append", choices=[spec.name for spec in TABLES]
    )
    return parser
