"""Validation of pending uploads and metadata for accepted files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetlake.functions import files
from vetlake.functions.binding import let, record, expand_struct


def classify_assets(uploads: DataFrame) -> DataFrame:
    """Add the ``filename`` extracted from ``path`` and the ``asset_type`` inferred from its extension."""
    name = files.filename(F.col("path"))
    return uploads.withColumns({"filename": name, "asset_type": files.asset_type(name)})


def validate_uploads(uploads: DataFrame) -> DataFrame:
    """Classify files and add their ``status``. Accepted files also get a ``mime_type`` and a ``storage_uri``."""
    name = F.col("filename")
    uri = files.storage_uri(
        F.col("pet_id"), F.col("asset_id"), name, F.col("uploaded_at")
    )
    validation_result = let(
        files.upload_status(name, F.col("size_bytes")),
        lambda status: record(
            status=status,
            mime_type=F.when(status == "accepted", files.mime_type(name)),
            storage_uri=F.when(status == "accepted", uri),
        ),
    )
    return classify_assets(uploads).select("*", expand_struct(validation_result))


def filter_accepted_uploads(uploads: DataFrame) -> DataFrame:
    """Return the files that pass validation, with the metadata added by ``validate_uploads``."""
    return (
        validate_uploads(uploads).filter(F.col("status") == "accepted").drop("status")
    )
