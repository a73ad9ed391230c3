"""Reader for a directory of input tables, each a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vetlake.schemas import CORE_TABLES, FEED_TABLES
from vetlake.sources.filesystem import Location
from vetlake.sources.table import Table

SPECS_BY_NAME = {spec.name: spec for spec in (*CORE_TABLES, *FEED_TABLES)}

# By default, the file stream source skips files more than a week older than the newest file it has seen.
UNLIMITED_FILE_AGE = "36500d"

_MIN_BYTES_PER_TASK = 128 * 1024
_ROW_GROUP_BYTES = 64 * 1024 * 1024


class SourceFolder:
    """Reads input tables with their declared schemas, e.g. ``folder["pets"]``.

    The path may also point to a warehouse, so that reports and repairs can run on the output of earlier jobs.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def __getitem__(self, name: str) -> DataFrame:
        warehouse_table = Table(self.spark, f"{self.path}/{name}", SPECS_BY_NAME[name])
        if warehouse_table.exists():
            return warehouse_table.read()
        return self.spark.read.schema(SPECS_BY_NAME[name].schema).parquet(
            self.table_path(name)
        )

    def spread(self, name: str) -> DataFrame:
        """Read a table with enough partitions for expensive per-row work, such as parsing or hashing text.

        A small table has too few row groups to use every core, so it is repartitioned first. A large
        table already has enough input splits and is never shuffled.
        """
        n_cores = self.spark.sparkContext.defaultParallelism
        size_bytes = self.table_bytes(name)
        n_partitions = min(n_cores, size_bytes // _MIN_BYTES_PER_TASK)
        return (
            self[name].repartition(n_partitions)
            if n_partitions > 1 and size_bytes < n_cores * _ROW_GROUP_BYTES
            else self[name]
        )

    def stream(self, name: str, max_batch_bytes: int = 64 * 1024**3) -> DataFrame:
        """Read a table as a file stream, from either its directory or its single file.

        A backlog is processed in micro-batches of at most ``max_batch_bytes``, so a restart loses little progress.
        """
        reader = self.spark.readStream.schema(SPECS_BY_NAME[name].schema).option(
            "maxBytesPerTrigger", max_batch_bytes
        )
        # Spark can only stream a single file if its path is a glob pattern.
        is_file = Location(self.spark, self.table_path(name)).is_file()
        return reader.option("maxFileAge", UNLIMITED_FILE_AGE).parquet(
            self.table_path(f"{{{name}}}" if is_file else name)
        )

    def table_path(self, name: str) -> str:
        return f"{self.path}/{name}.parquet"

    def table_bytes(self, name: str) -> int:
        return Location(self.spark, self.table_path(name)).total_bytes()
