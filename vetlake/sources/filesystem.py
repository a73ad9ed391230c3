"""File operations that the DataFrame API lacks, for any file system Spark is configured to access."""

from __future__ import annotations

import re
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, uri: str):
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self.path = self._path_type(uri)
        self.file_system = self.path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self.file_system.makeQualified(self.path).toString()

    @property
    def arrow_uri(self) -> str:
        """The fully qualified URI in PyArrow's format, for tasks that open files directly."""
        encoded_uri = self.file_system.makeQualified(self.path).toUri().toASCIIString()
        return re.sub("^s3a:", "s3:", encoded_uri)

    def exists(self) -> bool:
        return self.file_system.exists(self.path)

    def is_file(self) -> bool:
        return self.file_system.isFile(self.path)

    def children(self) -> list[str]:
        """Return sorted entry names, excluding hidden ones such as checksums, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self.file_system.listStatus(self.path)
        )
        return sorted(name for name in names if not name.startswith("."))

    def total_bytes(self) -> int:
        return (
            self.file_system.getContentSummary(self.path).getLength()
            if self.exists()
            else 0
        )

    def read_text(self) -> str:
        """Read a small file into a string."""
        stream = self.file_system.open(self.path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def make_folder(self) -> None:
        self.file_system.mkdirs(self.path)

    def create_file(self, text: str = "") -> None:
        """Atomically create a small file. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._path_type(self.path.getParent(), f".{uuid4().hex}")
        stream = self.file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self.file_system.rename(temp_path, self.path):
            raise FileExistsError(f"{self.uri} has been written by another job.")
