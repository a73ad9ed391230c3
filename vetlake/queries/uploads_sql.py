"""DuckDB reference SQL for the ``uploads`` queries."""

from vetlake.queries.terms_sql import VALIDATED_UPLOADS, UPLOAD_MESSAGES

ASSET_TYPES = f"SELECT asset_id, filename, asset_type FROM {VALIDATED_UPLOADS}"

UPLOAD_VALIDATION_RESULTS = (
    f"SELECT asset_id, filename, status, mime_type FROM {VALIDATED_UPLOADS}"
)

LANDED_FILES = f"""
SELECT storage_uri, asset_id, pet_id, filename, asset_type, mime_type, size_bytes, content_sha256, uploaded_at
FROM {VALIDATED_UPLOADS} WHERE status = 'accepted'"""

PUBLISHED_MESSAGES = f"""
SELECT *, to_json(sent)::VARCHAR AS message
FROM (SELECT asset_id, pet_id, storage_uri, filename, asset_type, mime_type,
        replace(strftime(make_timestamp(epoch_us(uploaded_at)), '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000',
            '') AS uploaded_at,
        'cli_upload' AS source
      FROM {VALIDATED_UPLOADS} WHERE status = 'accepted') sent"""

UPLOAD_REPORT = f"""
SELECT asset_id, pet_id, filename, status, asset_type, mime_type, storage_uri, content_sha256 FROM {VALIDATED_UPLOADS}"""

DECODED_MESSAGES = f"""
SELECT message_id, status, asset_id, pet_id, storage_uri, filename, asset_type, mime_type, uploaded_at, source
FROM {UPLOAD_MESSAGES}"""

FILE_TYPE_CHECKS = rf"""
SELECT message_id, filename,
    regexp_matches(lower(coalesce(filename, '')), '(^|\.)(pdf|jpg|jpeg|png|mp4|m4a|txt)$') AS is_supported
FROM {UPLOAD_MESSAGES}"""
