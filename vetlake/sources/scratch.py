"""Materialise intermediate results in the cluster's shared checkpoint directory.

A materialised result survives executor loss, truncates the lineage, and has size statistics that
Spark can use to decide whether to broadcast it.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from vetlake.sources.filesystem import Location


def get_checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named in ``spark.checkpoint.dir``. Only a one-machine session may go without."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="vetlake-"))
    return sc.getCheckpointDir()


@cache
def _create_application_dir(spark: SparkSession, root: str) -> str:
    """Create a per-application directory that is deleted on exit, and return its URI."""
    app_dir = Location(spark, f"{root}/vetlake-{uuid4().hex}")
    app_dir.make_folder()
    app_dir.file_system.deleteOnExit(app_dir.path)
    return app_dir.uri


def make_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path for temporary files that are deleted when the application exits."""
    return f"{_create_application_dir(spark, get_checkpoint_root(spark))}/{purpose}-{uuid4().hex}"


def materialise(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to the checkpoint directory and return a DataFrame that reads them back."""
    return _write_and_read(
        rows, rows.sparkSession, make_scratch_path(rows.sparkSession, "rows")
    )


@contextmanager
def staged(rows: DataFrame, spark: SparkSession | None = None) -> Iterator[DataFrame]:
    """Materialise ``rows`` for the duration of a ``with`` block, so that long-running jobs do not accumulate files.

    The yielded DataFrame is bound to ``spark``, which defaults to the session of ``rows``.
    """
    spark = spark or rows.sparkSession
    with scratch_folder(spark, "stage") as path:
        yield _write_and_read(rows, spark, path)


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a unique path for temporary files, and delete it when the ``with`` block exits."""
    scratch_dir = Location(spark, make_scratch_path(spark, purpose))
    try:
        yield scratch_dir.uri
    finally:
        scratch_dir.file_system.delete(scratch_dir.path, True)


def _write_and_read(rows: DataFrame, spark: SparkSession, path: str) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
