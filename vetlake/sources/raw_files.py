"""Read raw files from a directory tree using a manifest that maps each file to a pet.

Tasks open the listed files directly. Spark's ``binaryFile`` source would first list the whole tree in one
process, and it skips empty files and names that start with ``_`` or ``.``, all of which occur in real uploads.
"""

from __future__ import annotations

import errno
import hashlib
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vetlake.functions.files import MAX_UPLOAD_BYTES, filename
from vetlake.functions.ids import stable_id
from vetlake.operators.conform import conform_to_schema
from vetlake.schemas import UPLOAD_FILES
from vetlake.sources.filesystem import Location

MANIFEST_SCHEMA = "asset_id string, pet_id string, path string, stored_as string"

_FILES_PER_TASK = 1000
_READ_CHUNK_BYTES = 8 * 1024 * 1024
_BATCH_BYTES = 64 * 1024 * 1024


def read_manifest(spark: SparkSession, location: str) -> DataFrame:
    """Read a JSON Lines manifest in which each entry has a ``pet_id`` and the sender's original ``path``.

    ``stored_as`` is the file's path relative to the root directory and defaults to ``path``. A missing
    ``asset_id`` is derived deterministically from ``pet_id`` and ``stored_as``.
    """
    entries_df = (
        spark.read.schema(MANIFEST_SCHEMA).option("mode", "FAILFAST").json(location)
    )
    resolved_df = entries_df.withColumn("stored_as", F.coalesce("stored_as", "path"))
    derived_id = stable_id("ast", F.to_json(F.array("pet_id", "stored_as")))
    return resolved_df.withColumn("asset_id", F.coalesce("asset_id", derived_id))


def scan_files(manifest: DataFrame, root: str, with_content: bool = False) -> DataFrame:
    """Add ``filename``, ``found``, ``file_bytes`` and ``content_sha256`` to each manifest entry.

    Missing files and paths outside ``root`` are reported as not found instead of raising an error. With
    ``with_content``, a ``content`` column is also populated for files within the upload size limit.
    """
    file_schema = StructType.fromDDL(
        "file_bytes bigint, content_sha256 string, content binary"
    )
    file_arrow_schema = to_arrow_schema(file_schema)
    output_schema = StructType([*manifest.schema, *file_schema]).toNullable()
    root_uri = Location(manifest.sparkSession, root).arrow_uri
    max_content_bytes = MAX_UPLOAD_BYTES if with_content else -1

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = fs.FileSystem.from_uri(root_uri)
        for batch in batches:
            buffer, buffered_bytes = [], 0
            for n_processed, relative_path in enumerate(
                batch["stored_as"].to_pylist(), 1
            ):
                is_under_root = (
                    relative_path is not None and ".." not in relative_path.split("/")
                )
                buffer.append(
                    _read(
                        file_system, f"{base_path}/{relative_path}", max_content_bytes
                    )
                    if is_under_root
                    else {}
                )
                buffered_bytes += len(buffer[-1].get("content") or b"")
                if buffered_bytes >= _BATCH_BYTES or n_processed == len(batch):
                    file_batch = pa.RecordBatch.from_pylist(buffer, file_arrow_schema)
                    manifest_batch = batch.slice(n_processed - len(buffer), len(buffer))
                    yield pa.record_batch(
                        manifest_batch.columns + file_batch.columns,
                        names=output_schema.names,
                    )
                    buffer, buffered_bytes = [], 0

    # A small manifest can reference a large volume of data, so base the partition count on the number of files.
    n_partitions = max(
        manifest.sparkSession.sparkContext.defaultParallelism,
        manifest.count() // _FILES_PER_TASK,
    )
    scanned_df = manifest.repartition(n_partitions).mapInArrow(
        read_files, output_schema
    )
    files_df = scanned_df.withColumns(
        {"filename": filename(F.col("path")), "found": F.col("file_bytes").isNotNull()}
    )
    return files_df if with_content else files_df.drop("content")


def waiting_uploads(
    manifest: DataFrame, root: str, now: datetime, with_content: bool = True
) -> DataFrame:
    """Return the manifest's files in the ``upload_files`` schema, deduplicated by ``asset_id``."""
    scanned_df = scan_files(manifest.dropDuplicates(["asset_id"]), root, with_content)
    return conform_to_schema(
        scanned_df.withColumns(
            {"size_bytes": F.col("file_bytes"), "uploaded_at": F.lit(now)}
        ),
        UPLOAD_FILES,
    )


def _is_file(file_system: fs.FileSystem, path: str) -> bool:
    try:
        return file_system.get_file_info(path).is_file
    except OSError as error:
        if error.errno == errno.ENAMETOOLONG:
            return False
        raise


def _read(
    file_system: fs.FileSystem, path: str, max_content_bytes: int
) -> dict[str, object]:
    if not _is_file(file_system, path):
        return {}
    digest, size, content = hashlib.sha256(), 0, b""
    with file_system.open_input_stream(path, compression=None) as stream:
        while chunk := stream.read(_READ_CHUNK_BYTES):
            digest.update(chunk)
            size += len(chunk)
            content = content + chunk if size <= max_content_bytes else None
    return {
        "file_bytes": size,
        "content_sha256": digest.hexdigest(),
        "content": content,
    }
