"""Uploading: validate waiting files, store the accepted ones, and announce them to ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetlake.operators.uploads import filter_accepted_uploads, validate_uploads
from vetlake.schemas import TableSpec
from vetlake.sources.queue import UploadQueue
from vetlake.sources.scratch import materialise
from vetlake.sources.table import PartitionGrain
from vetlake.sources.warehouse import Warehouse

RAW_FILES = TableSpec(
    "raw_files",
    """storage_uri string NOT NULL, asset_id string NOT NULL, pet_id string NOT NULL, filename string NOT NULL,
    asset_type string NOT NULL, mime_type string NOT NULL, size_bytes bigint NOT NULL, content binary,
    content_sha256 string, uploaded_at timestamp NOT NULL""",
    key=("asset_id",),
    date="uploaded_at",
    cluster_by=("storage_uri",),
    rebalance=False,
)


def upload_files(
    uploads: DataFrame,
    landing_location: str,
    queue_location: str,
    grain: PartitionGrain = "day",
    listing: DataFrame | None = None,
) -> DataFrame:
    """Store and announce each acceptable file once, and report on every file, rejected ones included.

    Messages are made from the landing table, so ingestion never hears of a file that it cannot fetch. If reading
    ``uploads`` always fetches the contents, pass the same rows without them as ``listing``, and that happens only once.
    """
    missing = [
        name
        for name, given in (("landing", landing_location), ("queue", queue_location))
        if not given
    ]
    if missing:
        raise ValueError(f"Cannot upload without a {' and a '.join(missing)} location.")

    landing = Warehouse(uploads.sparkSession, landing_location, grain)
    listing = uploads if listing is None else listing
    land_files(uploads, landing, listing)
    landed = landing[RAW_FILES].matching(listing.select("asset_id"))
    UploadQueue(uploads.sparkSession, queue_location).publish(landed)

    verdicts = validate_uploads(listing).select(
        "asset_id", "pet_id", "filename", "status", "asset_type"
    )
    return verdicts.join(
        landed.select("asset_id", "mime_type", "storage_uri", "content_sha256"),
        "asset_id",
        "left",
    )


def land_files(
    uploads: DataFrame, landing: Warehouse, listing: DataFrame | None = None
) -> None:
    """Store the content and MIME type of each acceptable file under its ``storage_uri``, unless it is there."""
    raw_files = landing[RAW_FILES]
    accepted = filter_accepted_uploads(uploads)
    if not raw_files.is_new():
        # Looked up beforehand, the landed ids are known to be few, so the contents need not be shuffled.
        landed = raw_files.matching(
            (uploads if listing is None else listing).select("asset_id")
        )
        accepted = accepted.join(
            materialise(landed.select("asset_id")), "asset_id", "left_anti"
        )
    raw_files.append(accepted.withColumn("content_sha256", F.sha2("content", 256)))
