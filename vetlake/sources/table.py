"""A table stored as plain, partitioned Parquet directories.

Parquet has no ``MERGE``, and overwriting a directory loses data if the job fails midway. Every change is therefore an
ordinary Spark write to a new path, committed by a small manifest file that lists the current partition directories::

    health_events/0000000002-5e1f/day=2026-06-01/part-....parquet
    health_events/_pointers/00000000/02.json

The listed directories contain exactly the table's rows, with all columns, so any Parquet reader can use them. Updates
are copy-on-write: they rewrite the directories that contain the replaced rows. Nothing is overwritten or deleted, and
concurrent writers are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence
from datetime import date
from typing import Literal, NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vetlake.operators.conform import conform_to_schema, partition_date
from vetlake.operators.groups import skew_aware_join
from vetlake.schemas import TableSpec
from vetlake.sources.filesystem import Location
from vetlake.sources.scratch import materialise, staged

PartitionGrain = Literal["day", "month"]
# Partition filter: the dates, ISO date strings or ``partition_by`` values to scan. None scans all partitions.
Partitions = Collection[date | str | int] | None

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class TableSnapshot(NamedTuple):
    """The schema and partition directories (``folders``) of a table at version ``number``."""

    number: int
    schema: str
    folders: list[str]


class Table:
    """A versioned Parquet table at ``path``. ``grain`` sets whether new files are partitioned by day or by month.

    Write methods evaluate their input more than once, so stage expensive DataFrames first.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        grain: PartitionGrain = "day",
    ):
        if grain not in ("day", "month"):
            raise ValueError(f"grain must be 'day' or 'month', not {grain!r}")
        self.spark = spark
        self.path = path
        self.spec = spec
        self.grain = grain

    def pointer(self) -> TableSnapshot:
        """Return the latest snapshot. Manifests are bucketed 100 per directory to keep listings short."""
        empty_snapshot = TableSnapshot(0, self.spec.schema.simpleString(), [])
        for bucket in reversed(
            Location(self.spark, f"{self.path}/_pointers").children()
        ):
            folder = f"{self.path}/_pointers/{bucket}"
            if manifests := Location(self.spark, folder).children():
                latest = TableSnapshot(
                    **json.loads(
                        Location(self.spark, f"{folder}/{manifests[-1]}").read_text()
                    )
                )
                if latest.schema != empty_snapshot.schema:
                    raise ValueError(
                        f"The table at {self.path} was created with another schema: {latest.schema}"
                    )
                return latest
        return empty_snapshot

    def create(self) -> None:
        """Create the table with its declared schema if it does not exist."""
        if not self.exists():
            self._publish(self.pointer(), [])

    def exists(self) -> bool:
        return self.pointer().number > 0

    def is_new(self) -> bool:
        """Return whether the table is empty."""
        return not self.pointer().folders

    def folders(self) -> list[str]:
        """Return the directory paths in the current snapshot, for external readers."""
        return [f"{self.path}/{folder}" for folder in self.pointer().folders]

    def superseded_folders(self) -> list[str]:
        """Return unreferenced directories, which a retention policy can expire once in-flight readers finish."""
        snapshot = self.pointer()
        writes = (
            name
            for name in Location(self.spark, self.path).children()
            if name < f"{snapshot.number + 1:010d}"
        )
        written = {folder for name in writes for folder in self._folders_written(name)}
        return [
            f"{self.path}/{folder}"
            for folder in sorted(written.difference(snapshot.folders))
        ]

    def read(
        self,
        within: Partitions = None,
        since: date | str | None = None,
        written_after: int = 0,
    ) -> DataFrame:
        """Read the current snapshot. The result is isolated from later writes.

        The scan is pruned to directories that match the ``within`` partitions, can contain rows dated ``since`` or
        later, and were written after version ``written_after``.
        """
        folders = [
            folder
            for folder in self._folders_within(within)
            if folder > f"{written_after + 1:010d}"
        ]
        if since is None:
            return self._read(folders)
        folders = [
            folder
            for folder in folders
            if not _partition_ends_before(folder, str(since))
        ]
        return self._read(folders).filter(
            partition_date(self.spec) >= F.lit(since).cast("date")
        )

    def matching(self, keys_df: DataFrame, within: Partitions = None) -> DataFrame:
        """Semi-join the table to ``keys_df`` on all columns of ``keys_df``, which should be deduplicated."""
        return skew_aware_join(self.read(within), keys_df, keys_df.columns, "left_semi")

    def dates_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition dates in ``df``. Dates have low cardinality, so they are safe to collect."""
        return [
            row[0]
            for row in df.select(partition_date(self.spec).cast("string"))
            .distinct()
            .collect()
        ]

    def append(self, df: DataFrame) -> None:
        """Append rows without checking for existing keys."""
        self._write(df, replacing=[])

    def append_new(self, df: DataFrame, within: Partitions = None) -> None:
        """Append the rows whose key is not already in the table."""
        if not self.is_new():
            df = df.join(
                self._stored_keys(df, within), list(self.spec.key), "left_anti"
            )
        self.append(df)

    def unstored(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not already in the table. Intended for wide or reused DataFrames.

        The existing keys are materialised eagerly, so Spark knows they are small and can avoid shuffling ``df``.
        """
        if self.is_new():
            return df
        return df.join(
            materialise(self._stored_keys(df)), list(self.spec.key), "left_anti"
        )

    def update(
        self, df: DataFrame, instead_of: DataFrame, within: Partitions = None
    ) -> None:
        """Atomically insert ``df`` and delete the existing rows selected by ``matching(instead_of, within)``."""
        join_keys = instead_of.columns
        affected_folders = []
        if folders := self._folders_within(within):
            folder_col = F.substring_index(
                F.substring_index("_metadata.file_path", "/", -3), "/", 2
            ).alias("_folder")
            matched_df = skew_aware_join(
                self._read(folders).select(*join_keys, folder_col),
                instead_of,
                join_keys,
                "left_semi",
            )
            affected_folders = [
                row[0] for row in matched_df.select("_folder").distinct().collect()
            ]
        if affected_folders:
            df = conform_to_schema(df, self.spec).unionByName(
                skew_aware_join(
                    self._read(affected_folders), instead_of, join_keys, "left_anti"
                )
            )
        self._write(df, replacing=affected_folders)

    def upsert(self, df: DataFrame, within: Partitions = None) -> None:
        """Insert rows, replacing any existing rows with the same key."""
        self.update(df, df.select(*self.spec.key), within)

    def set_columns(self, updates_df: DataFrame) -> None:
        """Update only the non-key columns present in ``updates_df``, matching on key. Expects one row per key."""
        update_cols = [name for name in updates_df.columns if name not in self.spec.key]
        self.update(
            skew_aware_join(
                self.read().drop(*update_cols), updates_df, self.spec.key, "inner"
            ),
            updates_df.select(*self.spec.key),
        )

    def merge(
        self,
        df: DataFrame,
        order: Sequence[str],
        keep: Literal["greatest", "least"] = "greatest",
        within: Partitions = None,
    ) -> None:
        """Merge ``df`` into the table, keeping the greatest or least row per key by ``order``.

        Ties are broken by the remaining columns in schema order. The merge is therefore idempotent, and its
        result does not depend on how rows are batched or in what order the batches arrive.
        """
        key = self.spec.key
        sort_key = F.struct(
            *order, *(name for name in self.spec.columns if name not in (*key, *order))
        )
        agg_func = F.max if keep == "greatest" else F.min
        incoming_df = conform_to_schema(df, self.spec)
        if self.is_new():
            self.append(
                incoming_df.groupBy(*key)
                .agg(agg_func(sort_key).alias("best"))
                .select(*key, "best.*")
            )
            return

        existing_df = self.matching(
            incoming_df.select(*key).distinct(), within
        ).withColumn("stored", sort_key)
        changes_df = (
            incoming_df.unionByName(existing_df, allowMissingColumns=True)
            .groupBy(*key)
            .agg(
                agg_func(sort_key).alias("best"),
                agg_func("stored").alias("was"),
                F.count("stored").alias("n_stored"),
            )
            .filter("best IS DISTINCT FROM was OR n_stored > 1")
        )
        with staged(changes_df.select(*key, "best.*")) as staged_df:
            self.upsert(staged_df, within)

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df``, which may be derived from the table itself."""
        self._write(df, replacing=self.pointer().folders)

    def _stored_keys(self, df: DataFrame, within: Partitions = None) -> DataFrame:
        """Return the distinct keys of ``df`` that already exist in the table.

        Semi-joining first lets Spark broadcast a small batch instead of shuffling every key in the table.
        """
        return (
            self.matching(df.select(*self.spec.key), within)
            .select(*self.spec.key)
            .distinct()
        )

    def _folders_within(self, within: Partitions) -> list[str]:
        """Return the directories matching the partition filter. Monthly partitions are named after their first day."""
        if within is None:
            return self.pointer().folders
        names = {
            name
            for value in map(str, within)
            for name in (f"day={value}", f"month={value[:-2]}01", f"part={value}")
        }
        return [
            folder
            for folder in self.pointer().folders
            if folder.partition("/")[2] in names
        ]

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return conform_to_schema(self.spark.range(0).select(), self.spec).limit(0)
        if self.spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None:
            # By default Spark launches one task per directory, and that overhead outweighs the listing itself.
            self.spark.conf.set(
                _LISTING_PARALLELISM_KEY, self.spark.sparkContext.defaultParallelism
            )
        return self.spark.read.schema(self.spec.schema).parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        )

    def _write(self, df: DataFrame, replacing: list[str]) -> None:
        """Write ``df`` to new directories and commit a snapshot that lists them in place of ``replacing``."""
        snapshot = self.pointer()
        partition_col, partition_expr = self._partitioning()
        output_df = self._guard_required(conform_to_schema(df, self.spec)).withColumn(
            partition_col, partition_expr
        )
        if self.spec.rebalance and (self.spec.date or self.spec.cluster_by):
            # Give each file its own range of the clustering columns. Including the key splits skewed pets across files.
            output_df = output_df.repartitionByRange(
                partition_col, *self.spec.cluster_by, *self.spec.key
            )

        write_dir = f"{snapshot.number + 1:010d}-{uuid4().hex[:8]}"
        sorted_df = output_df.sortWithinPartitions(partition_col, *self.spec.cluster_by)
        sorted_df.write.partitionBy(partition_col).parquet(f"{self.path}/{write_dir}")
        if (new_folders := self._folders_written(write_dir)) or replacing:
            self._publish(
                snapshot,
                sorted(set(snapshot.folders).difference(replacing).union(new_folders)),
            )

    def _partitioning(self) -> tuple[str, Column]:
        if not self.spec.date:
            return "part", (
                F.col(self.spec.partition_by)
                if self.spec.partition_by
                else F.lit("all")
            )
        day = partition_date(self.spec)
        return self.grain, day if self.grain == "day" else F.trunc(day, "month")

    def _folders_written(self, write_dir: str) -> list[str]:
        return [
            f"{write_dir}/{child}"
            for child in Location(self.spark, f"{self.path}/{write_dir}").children()
            if "=" in child
        ]

    def _guard_required(self, df: DataFrame) -> DataFrame:
        """Fail the write on a null in a required column, since Parquet does not enforce NOT NULL constraints."""

        def build_not_null_expr(name: str) -> str:
            return f"coalesce({name}, raise_error('{self.spec.name}.{name} must not be null')) AS {name}"

        return df.selectExpr(
            *(
                build_not_null_expr(name) if name in self.spec.required else name
                for name in self.spec.columns
            )
        )

    def _publish(self, previous: TableSnapshot, folders: list[str]) -> None:
        snapshot = previous._replace(number=previous.number + 1, folders=folders)
        bucket, offset = divmod(snapshot.number, 100)
        manifest = Location(
            self.spark, f"{self.path}/_pointers/{bucket:08d}/{offset:02d}.json"
        )
        manifest.create_file(json.dumps(snapshot._asdict(), indent=0))


def _partition_ends_before(folder: str, day: str) -> bool:
    """Return whether the date partition in ``folder`` ends before ``day``.

    ISO dates sort lexicographically, except for years after 9999, which begin with a plus sign.
    """
    grain, _, first_day = folder.partition("/")[2].partition("=")
    return not first_day.startswith("+") and first_day < (
        day if grain == "day" else f"{day[:-2]}01"
    )
