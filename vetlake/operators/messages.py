"""Encode and decode the two queue message types: upload notifications and log entries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vetlake.functions.binding import let, record, expand_struct
from vetlake.functions.files import is_ingestible
from vetlake.functions.strict_json import (
    as_number,
    decode_payload,
    is_absent,
    parse_object,
)
from vetlake.functions.times import iso_time, parse_date, parse_time
from vetlake.operators.conform import failed_checks
from vetlake.operators.groups import min_row_per_key
from vetlake.schemas import DAILY_LOGS

UPLOAD_TOPIC = "ingestion-trigger"
LOG_TOPIC = "log-entries"
PUBLISH_ORDER = ("publish_time", "message_id")

# The JSON keys of an upload message, and the ``source`` value set by the upload job.
UPLOAD_FIELDS = (
    "asset_id",
    "pet_id",
    "storage_uri",
    "filename",
    "asset_type",
    "mime_type",
    "uploaded_at",
    "source",
)
UPLOAD_SOURCE = "cli_upload"
_OPTIONAL_FIELDS = ("mime_type", "source")
# Legacy producers send the storage URI under this key.
_LEGACY_URI_FIELD = "gcs_uri"


def filter_by_topic(queue: DataFrame, topic: str) -> DataFrame:
    return queue.filter(F.col("topic") == topic)


def encode_upload_messages(accepted_uploads: DataFrame) -> DataFrame:
    """Add a ``message`` column with the single-line JSON notification for each accepted upload."""
    formatted = accepted_uploads.withColumns(
        {"uploaded_at": iso_time(F.col("uploaded_at")), "source": F.lit(UPLOAD_SOURCE)}
    )
    return formatted.withColumn("message", F.to_json(F.struct(*UPLOAD_FIELDS)))


def parse_upload_message(message: Column) -> Column:
    """Parse an upload message into a struct of string fields, or null if it is not a single JSON object."""
    return parse_object(
        message,
        ", ".join(f"{name}: string" for name in (*UPLOAD_FIELDS, _LEGACY_URI_FIELD)),
    )


def decode_upload_messages(queue: DataFrame) -> DataFrame:
    """Decode each delivery on the upload topic into its eight fields and a validation ``status``.

    The status is ``admitted``, or the first of ``undecodable``, ``incomplete`` and ``bad_type`` that applies. The raw
    ``payload`` is larger than all the decoded fields combined, so it is retained only for rejected messages.
    """

    def validate(parsed: Column, uploaded_at: Column) -> Column:
        fields = {name: parsed[name] for name in UPLOAD_FIELDS}
        fields.update(
            storage_uri=F.coalesce(parsed["storage_uri"], parsed[_LEGACY_URI_FIELD]),
            uploaded_at=uploaded_at,
        )
        null_checks = [
            value.isNull()
            for name, value in fields.items()
            if name not in _OPTIONAL_FIELDS
        ]
        status = (
            F.when(parsed.isNull(), "undecodable")
            .when(F.greatest(*null_checks), "incomplete")
            .when(~is_ingestible(parsed["filename"]), "bad_type")
            .otherwise("admitted")
        )
        return record(status=status, **fields)

    decoded = let(
        parse_upload_message(decode_payload(F.col("payload"))),
        lambda parsed: let(
            parse_time(parsed["uploaded_at"]),
            lambda uploaded_at: validate(parsed, uploaded_at),
        ),
    )
    messages = filter_by_topic(queue, UPLOAD_TOPIC).select(
        *PUBLISH_ORDER, "payload", expand_struct(decoded)
    )
    return messages.withColumn(
        "payload", F.when(F.col("status") != "admitted", F.col("payload"))
    )


def build_inbox_rows(queue: DataFrame) -> DataFrame:
    """Return each raw delivery on the upload topic, with its ``asset_id`` if the payload can be decoded."""
    asset_id = parse_object(decode_payload(F.col("payload")), "asset_id: string")[
        "asset_id"
    ]
    return filter_by_topic(queue, UPLOAD_TOPIC).select(
        "message_id", "publish_time", "payload", asset_id.alias("asset_id")
    )


def get_first_admitted_messages(decoded: DataFrame) -> DataFrame:
    """Return the earliest admitted message per asset, so that resent messages never overwrite its metadata."""
    admitted = decoded.filter(F.col("status") == "admitted").select(
        *PUBLISH_ORDER, *UPLOAD_FIELDS
    )
    return min_row_per_key(admitted, ["asset_id"], PUBLISH_ORDER)


def decode_log_entries(queue: DataFrame) -> DataFrame:
    """Decode each delivery on the log topic into a typed ``daily_logs`` row, with ``errors`` and ``is_valid``.

    ``errors`` lists the columns that have the wrong type, or are required but null. It is ``['payload']`` if the
    payload is not a single base64-encoded JSON object. The raw ``payload`` is retained only for invalid entries.
    """
    converters = {
        "log_date": parse_date,
        "value_numeric": as_number,
        "created_at": parse_time,
    }
    wire_types = {
        **dict.fromkeys(DAILY_LOGS.columns, "string"),
        "value_numeric": "variant",
    }

    def convert_types(parsed: Column) -> Column:
        fields = {name: parsed[name] for name in wire_types}
        fields.update(
            {name: converter(parsed[name]) for name, converter in converters.items()}
        )
        return record(**fields)

    def validate(parsed: Column, entry: Column) -> Column:
        error_conditions = {name: entry[name].isNull() for name in DAILY_LOGS.required}
        error_conditions["value_numeric"] = entry[
            "value_numeric"
        ].isNull() & ~is_absent(parsed["value_numeric"])
        invalid_columns = failed_checks(
            {
                name: error_conditions[name]
                for name in wire_types
                if name in error_conditions
            }
        )
        errors = F.when(parsed.isNull(), F.array(F.lit("payload"))).otherwise(
            invalid_columns
        )
        return entry.withField("errors", errors)

    wire_schema = ", ".join(
        f"{name}: {wire_type}" for name, wire_type in wire_types.items()
    )
    decoded = let(
        parse_object(decode_payload(F.col("payload")), wire_schema),
        lambda parsed: let(
            convert_types(parsed), lambda entry: validate(parsed, entry)
        ),
    )
    entries = filter_by_topic(queue, LOG_TOPIC).select(
        *PUBLISH_ORDER, "payload", expand_struct(decoded)
    )
    is_valid = F.size("errors") == 0
    return entries.withColumns(
        {"is_valid": is_valid, "payload": F.when(~is_valid, F.col("payload"))}
    )
