"""The warehouse: the root directory of every table the jobs write."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vetlake.operators.groups import min_row_per_key, union_all
from vetlake.schemas import TableSpec
from vetlake.sources.filesystem import Location
from vetlake.sources.table import PartitionGrain, Table


class Warehouse:
    """The tables under one root location, looked up by spec: ``warehouse[HEALTH_EVENTS]``.

    Date partitions are daily by default. Use ``grain="month"`` when daily partitions would produce small
    files. The grain can be changed at any time, since it only affects new files.
    """

    def __init__(
        self, spark: SparkSession, location: str, grain: PartitionGrain = "day"
    ):
        if not location:
            raise ValueError("A warehouse needs a location.")
        self.spark = spark
        self.location = location
        self.grain = grain

    def __getitem__(self, spec: TableSpec) -> Table:
        return Table(self.spark, f"{self.location}/{spec.name}", spec, self.grain)

    def quarantine(self, subject: str) -> Table:
        """Return the table of rejected records for ``subject``: ``item_id``, ``reason`` and the raw ``payload``."""
        ddl = "item_id string NOT NULL, reason string NOT NULL, payload string"
        return self[TableSpec(f"quarantine/{subject}", ddl, key=("item_id",))]

    def quarantine_subjects(self) -> list[str]:
        """List the subjects that have a quarantine table."""
        return Location(self.spark, f"{self.location}/quarantine").children()

    def quarantined(self) -> DataFrame:
        """Return the union of all quarantine tables, with a ``subject`` column added."""
        subjects = self.quarantine_subjects() or ["none"]
        return union_all(
            *(
                self.quarantine(name).read().select(F.lit(name).alias("subject"), "*")
                for name in subjects
            )
        )


def to_quarantine_records(
    df: DataFrame, item_id: Column | str, reason: Column | str, payload: Column | str
) -> DataFrame:
    """Project ``df`` to the quarantine schema and deduplicate by ``item_id``."""
    records_df = df.select(item_id, reason, payload).toDF(
        "item_id", "reason", "payload"
    )
    return min_row_per_key(
        records_df.withColumn("item_id", F.col("item_id").cast("string")),
        ["item_id"],
        ["reason"],
    )
