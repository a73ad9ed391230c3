"""WARC archives with payload deduplication: each large payload is stored once, and duplicates become revisit records.

Only headers are shuffled. Payloads are streamed from one archive to the next within a task. Tasks open files through
PyArrow, so the folders must be on a file system that PyArrow can access from every executor.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetlake.llm.corpus import ddl_to_arrow_schema, stored_steps
from vetlake.llm.warc_format import (
    WarcRecord,
    digest_to_hex,
    compute_labelled_digest,
    read_file,
    split_block,
    write_file,
)
from vetlake.operators.groups import skew_aware_join
from vetlake.sources.filesystem import Location
from vetlake.sources.scratch import materialise

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_CAPTURE_COLUMNS = ("page_id", "archive", "ordinal", "url", "date")
_PAYLOAD_KEY_COLUMNS = ("payload_digest", "payload_check")
_HEADERS_SCHEMA = """
    archive string, ordinal bigint, record_id string, record_type string, page_id bigint, url string, date string,
    payload_digest string, payload_bytes bigint, payload_check binary, refers_to_record string
"""


def write_archives(
    pages: DataFrame, folder: str, captured_at: datetime, compression_level: int = 1
) -> None:
    """Write each row of ``pages`` (``page_id``, ``url``, ``html``) as a response record in a new folder.

    Each non-empty partition produces one file. The payload is the full ``html`` in UTF-8, or empty if it is null. A null
    ``url`` becomes ``about:blank``, and characters not allowed in a header are percent-encoded. The page ID header is
    omitted if ``page_id`` is null. Rows are not deduplicated, and an empty DataFrame produces an empty folder.
    """
    folder_uri = _create_output_folder(pages.sparkSession, folder)
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = f"pages-{TaskContext.get().partitionId():06d}.warc.gz"
        rows = (
            [value.as_py() for value in row]
            for batch in batches
            for row in zip(*batch.columns)
        )
        records = (
            _build_response_record(
                *row, _make_record_id(folder_uri, name, ordinal), date
            )
            for ordinal, row in enumerate(rows)
        )
        if first_record := next(records, None):
            write_file(
                folder_uri, name, chain([first_record], records), compression_level
            )
            yield pa.record_batch({"archive": [name]})

    captures = pages.selectExpr(
        "bigint(page_id)", "string(url)", "binary(coalesce(html, '')) AS payload"
    )
    captures.mapInArrow(write_partition, "archive string").count()


def read_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per record in the folder's ``*.warc`` and ``*.warc.gz`` files, keyed by ``archive`` and ``ordinal``.

    For responses, ``payload_digest`` (hex SHA-1) and ``payload_bytes`` are computed from the payload rather than read
    from the header, and ``payload_check`` is a second, independent hash. Revisits use their declared digest.
    """
    folder_uri = Location(spark, folder).arrow_uri
    schema = ddl_to_arrow_schema(_HEADERS_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name in chain.from_iterable(
            batch["archive"].to_pylist() for batch in batches
        ):
            rows = [
                _extract_header_row(record, name, ordinal)
                for ordinal, record in enumerate(read_file(folder_uri, name))
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    return _list_archives(spark, folder).mapInArrow(read_partition, _HEADERS_SCHEMA)


def deduplicate_archives(
    spark: SparkSession,
    source: str,
    target: str,
    min_payload_bytes: int = 1000,
    compression_level: int = 1,
) -> None:
    """Copy the archives in ``source`` to the new folder ``target``, deduplicating large payloads.

    Among responses with identical payloads of at least ``min_payload_bytes``, the one with the largest ``page_id`` is
    kept as a response. Null IDs sort lowest, and ties go to the later record. The other responses, and any existing
    revisits of that payload, become revisits of the kept response. Responses and revisits get new IDs and recomputed
    digests and keep their other fields. Other record types are copied unchanged.
    """
    source_uri = Location(spark, source).arrow_uri
    target_uri = _create_output_folder(spark, target)

    def rewrite_archive(revisits: pa.Table) -> pa.Table:
        name = revisits["archive"][0].as_py()
        originals = dict(
            zip(revisits["ordinal"].to_pylist(), revisits["original"].to_pylist())
        )
        records = (
            _rewrite_record(
                record,
                _make_record_id(target_uri, name, ordinal),
                originals.get(ordinal),
                target_uri,
            )
            for ordinal, record in enumerate(read_file(source_uri, name))
        )
        write_file(
            target_uri,
            name if name.endswith(".gz") else f"{name}.warc.gz",
            records,
            compression_level,
        )
        return pa.table({"archive": [name]})

    with stored_steps(spark) as store:
        archives = _list_archives(spark, source)
        plan = archives.join(
            _find_duplicate_payloads(
                store(read_headers(spark, source)), min_payload_bytes
            ),
            "archive",
            "left",
        )
        # The plan is small but drives heavy I/O, so repartition explicitly to stop Spark coalescing it into one task.
        by_archive = plan.repartition(max(archives.count(), 1), "archive").groupBy(
            "archive"
        )
        by_archive.applyInArrow(rewrite_archive, "archive string").count()


def resolve_revisits(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per response or revisit, with the ``payload_bytes`` and ``payload_digest`` of its full payload.

    ``refers_to`` is the ``page_id`` of the response that a revisit references. If that response is not in the folder,
    ``refers_to`` and ``payload_bytes`` are null.
    """
    headers = materialise(read_headers(spark, folder))
    record_columns = (
        "page_id",
        "url",
        "record_id",
        "archive",
        "ordinal",
        "record_type",
    )
    responses = headers.filter("record_type = 'response'").selectExpr(
        *record_columns, "payload_bytes", "payload_digest", "bigint(NULL) AS refers_to"
    )
    digest = F.coalesce("response.payload_digest", "payload_digest")
    revisits = _join_responses(headers).select(
        *record_columns, "response.payload_bytes", digest, "response.capture.page_id"
    )
    return responses.union(revisits)


def _list_archives(spark: SparkSession, folder: str) -> DataFrame:
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
    )
    return files.select(F.substring_index("path", "/", -1).alias("archive"))


def _create_output_folder(spark: SparkSession, folder: str) -> str:
    location = Location(spark, folder)
    if location.children():
        raise FileExistsError(f"{folder} already holds files.")
    location.make_folder()
    return location.arrow_uri


def _join_responses(headers: DataFrame) -> DataFrame:
    """Join each revisit to its ``response`` header by referenced record ID, or by payload digest if it has no reference."""
    responses = (
        headers.filter("record_type = 'response'")
        .withColumn(
            "wanted", F.explode(F.array_compact(F.array("record_id", "payload_digest")))
        )
        .groupBy("wanted")
        .agg(
            F.max(
                F.struct(
                    F.struct(*_CAPTURE_COLUMNS).alias("capture"),
                    *_PAYLOAD_KEY_COLUMNS,
                    "payload_bytes",
                )
            ).alias("response")
        )
    )
    join_key = F.coalesce("refers_to_record", "payload_digest")
    return skew_aware_join(
        headers.filter("record_type = 'revisit'").withColumn("wanted", join_key),
        responses,
        ["wanted"],
    )


def _find_duplicate_payloads(headers: DataFrame, min_payload_bytes: int) -> DataFrame:
    """Return ``(archive, ordinal, original)`` for each record to be written as a revisit of ``original``."""
    large_responses = headers.filter(
        f"record_type = 'response' AND payload_bytes >= {min_payload_bytes}"
    )
    payload_groups = large_responses.groupBy(*_PAYLOAD_KEY_COLUMNS).agg(
        F.max(F.struct(*_CAPTURE_COLUMNS)).alias("kept"), F.count("*").alias("n")
    )
    existing_revisits = (
        _join_responses(headers)
        .filter("response IS NOT NULL")
        .select("archive", "ordinal", "response.*")
    )
    records = existing_revisits.unionByName(
        large_responses.select("archive", "ordinal", *_PAYLOAD_KEY_COLUMNS),
        allowMissingColumns=True,
    )
    return (
        skew_aware_join(records, payload_groups.filter("n > 1"), _PAYLOAD_KEY_COLUMNS)
        .selectExpr("archive", "ordinal", "coalesce(kept, capture) AS original")
        .filter("original.archive != archive OR original.ordinal != ordinal")
    )


def _make_record_id(folder_uri: str, archive: str, ordinal: int) -> str:
    """Derive a deterministic ID from the record's location, so that it is stable across tasks and retries."""
    return f"<{uuid5(NAMESPACE_URL, f'{folder_uri}/{archive}#{ordinal}').urn}>"


def _build_response_record(
    page_id: int | None, url: str | None, payload: bytes, record_id: str, date: str
) -> WarcRecord:
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Page-ID": None if page_id is None else str(page_id),
        "WARC-Payload-Digest": compute_labelled_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    return WarcRecord([], http_headers.encode() + payload).with_fields(fields)


def _extract_header_row(
    record: WarcRecord, archive: str, ordinal: int
) -> dict[str, object]:
    header = record.header()
    page_id = header.get("warc-page-id", "")
    row = {
        "archive": archive,
        "ordinal": ordinal,
        "record_id": header.get("warc-record-id"),
        "record_type": header.get("warc-type"),
        "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        "url": header.get("warc-target-uri"),
        "date": header.get("warc-date"),
        "refers_to_record": header.get("warc-refers-to"),
    }
    if row["record_type"] != "response":
        return row | {
            "payload_digest": digest_to_hex(header.get("warc-payload-digest", ""))
        }
    _, payload = split_block(record.block, header.get("content-type", ""))
    return row | {
        "payload_digest": hashlib.sha1(payload).hexdigest(),
        "payload_bytes": len(payload),
        "payload_check": xxhash.xxh3_64_digest(payload),
    }


def _rewrite_record(
    record: WarcRecord, record_id: str, original: Mapping | None, folder_uri: str
) -> WarcRecord:
    """Update a capture's ID and digests. If ``original`` is given, drop the payload and convert it to a revisit."""
    header = record.header()
    if header.get("warc-type") not in ("response", "revisit"):
        return record
    updates = {"WARC-Record-ID": record_id}
    http_headers, payload = split_block(record.block, header.get("content-type", ""))
    if header["warc-type"] == "response":
        updates["WARC-Payload-Digest"] = compute_labelled_digest(payload)
    if original:
        record = record._replace(block=http_headers)
        updates |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _make_record_id(
                folder_uri, original["archive"], original["ordinal"]
            ),
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": original["date"],
        }
    return record.with_fields(
        updates | {"WARC-Block-Digest": compute_labelled_digest(record.block)}
    )
