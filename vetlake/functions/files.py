"""File type detection, upload validation and storage URIs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vetlake.functions.text import is_one_of, translate
from vetlake.functions.times import utc_date

# File extensions allowed for upload, mapped to their MIME types.
MIME_TYPES = {
    "pdf": "application/pdf",
    "jpg": "image/jpeg",
    "jpeg": "image/jpeg",
    "png": "image/png",
    "txt": "text/plain",
    "mp4": "video/mp4",
}
# File extensions accepted by ingestion. Voice memos bypass the upload job and go directly to the queue.
INGESTED_SUFFIXES = (*MIME_TYPES, "m4a")
# Maps file extensions to catalogue asset types.
SUFFIX_ASSET_TYPES = {
    "pdf": "pdf",
    "jpg": "photo",
    "jpeg": "photo",
    "png": "photo",
    "mp4": "video",
    "mov": "video",
}
# Maximum upload size (inclusive): 50 MiB.
MAX_UPLOAD_BYTES = 50 * 1024 * 1024

LANDING_URI = "store://landing"


def filename(path: Column) -> Column:
    """Return the part of ``path`` after the last slash."""
    return F.substring_index(path, "/", -1)


def file_suffix(file_name: Column) -> Column:
    """Return the lower-cased file extension, or null if the last dot is missing, leading or trailing."""
    return F.when(
        file_name.rlike(r"(?s).\.[^.]++\z"),
        F.lower(F.substring_index(file_name, ".", -1)),
    )


def mime_type(file_name: Column) -> Column:
    """Return the MIME type for the file extension, or null if the extension is not allowed for upload."""
    return translate(file_suffix(file_name), MIME_TYPES)


def asset_type(file_name: Column) -> Column:
    """Classify a file as ``pdf``, ``photo``, ``video`` or ``other`` by its extension."""
    return F.coalesce(
        translate(file_suffix(file_name), SUFFIX_ASSET_TYPES), F.lit("other")
    )


def upload_status(file_name: Column, size_bytes: Column) -> Column:
    """Return ``accepted`` or the first applicable rejection reason. File content is not inspected."""
    return (
        F.when(size_bytes.isNull(), "not_found")
        .when(mime_type(file_name).isNull(), "bad_type")
        .when(size_bytes > MAX_UPLOAD_BYTES, "too_large")
        .otherwise("accepted")
    )


def is_ingestible(file_name: Column) -> Column:
    """Return whether a queued file can be ingested. Less strict than upload validation: the bare name ``pdf`` passes."""
    return is_one_of(F.lower(F.substring_index(file_name, ".", -1)), INGESTED_SUFFIXES)


def storage_uri(
    pet_id: Column, asset_id: Column, file_name: Column, uploaded_at: Column
) -> Column:
    """``store://landing/uploads/{pet_id}/{YYYY}/{MM}/{DD}/{asset_id}/{name}``, with the UTC upload date."""
    date_path = F.replace(utc_date(uploaded_at).cast("string"), F.lit("-"), F.lit("/"))
    return F.concat_ws(
        "/", F.lit(f"{LANDING_URI}/uploads"), pet_id, date_path, asset_id, file_name
    )
