"""File upload queries: validation, landing zone writes and upload event messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetlake.functions.files import is_ingestible
from vetlake.operators import messages, uploads
from vetlake.plans.upload import RAW_FILES, land_files, upload_files
from vetlake.queries.defaults import WarehouseLocation, open_warehouse
from vetlake.sources.folder import SourceFolder
from vetlake.sources.queue import UploadQueue


def classify_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each pending file's asset type from its extension."""
    classified_df = uploads.classify_assets(
        SourceFolder(spark, data_dir)["upload_files"]
    )
    return classified_df.select("asset_id", "filename", "asset_type")


def validate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pending file's validation status (accepted or the rejection reason) without reading its content."""
    validated_df = uploads.validate_uploads(
        SourceFolder(spark, data_dir)["upload_files"]
    )
    return validated_df.select("asset_id", "filename", "status", "mime_type")


def land_assets(
    spark: SparkSession, data_dir: str, location: WarehouseLocation = None
) -> DataFrame:
    """Store valid files under date-based URIs and return the landing table without the file content."""
    source = SourceFolder(spark, data_dir)
    landing_zone = open_warehouse(source, location)
    land_files(source["upload_files"], landing_zone)
    return landing_zone[RAW_FILES].read().drop("content")


def encode_upload_events(
    spark: SparkSession, data_dir: str, location: WarehouseLocation = None
) -> DataFrame:
    """Publish one JSON message per valid file to the warehouse's queue directory and return the queued messages."""
    source = SourceFolder(spark, data_dir)
    queue = UploadQueue(spark, f"{open_warehouse(source, location).location}/queue")
    queue.publish(uploads.filter_accepted_uploads(source["upload_files"]))
    return queue.messages()


def upload_batch(
    spark: SparkSession, data_dir: str, location: WarehouseLocation = None
) -> DataFrame:
    """Validate pending files, store the valid ones, publish their upload events and return a per-file report."""
    source = SourceFolder(spark, data_dir)
    landing_zone = open_warehouse(source, location)
    return upload_files(
        source["upload_files"],
        landing_zone.location,
        f"{landing_zone.location}/queue",
        landing_zone.grain,
    )


def decode_upload_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated upload messages with their decoded fields and status (admitted or the rejection reason)."""
    decoded_df = messages.decode_upload_messages(
        SourceFolder(spark, data_dir)["queue_messages"]
    )
    return decoded_df.select("message_id", "status", *messages.UPLOAD_FIELDS).distinct()


def gate_upload_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether ingestion supports each upload message's file type. A missing filename counts as unsupported."""
    is_supported = F.coalesce(is_ingestible(F.col("filename")), F.lit(False))
    return decode_upload_events(spark, data_dir).select(
        "message_id", "filename", is_supported.alias("is_supported")
    )
