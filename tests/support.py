"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import base64
import json
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from vetlake.schemas import EMBEDDING_SIZE
from vetlake.sources.folder import SPECS_BY_NAME
from vetlake.sources.table import Table

NOON = datetime(2026, 6, 10, 12, tzinfo=UTC)


def at(**offset: float) -> datetime:
    """Return a timestamp relative to noon UTC on 10 June 2026."""
    return NOON + timedelta(**offset)


def day(offset: int) -> date:
    """Return the date ``offset`` days from 10 June 2026."""
    return NOON.date() + timedelta(offset)


def vector(*leading: float) -> list[float]:
    """Return an embedding that starts with the given values, zero-padded to ``EMBEDDING_SIZE``."""
    return [*leading, *[0.0] * (EMBEDDING_SIZE - len(leading))]


def payload(content: object) -> str:
    return base64.b64encode(json.dumps(content).encode()).decode()


def make_upload_message(
    message_id: int, asset: str, minutes: float = 0, **fields: object
) -> dict:
    """Build a ``queue_messages`` row for a PDF upload."""
    body = {
        "asset_id": asset,
        "pet_id": "rex",
        "storage_uri": f"store://landing/{asset}",
        "filename": "visit.pdf",
        "asset_type": "pdf",
        "uploaded_at": "2026-06-10T12:00:00Z",
        **fields,
    }
    envelope = {
        "message_id": message_id,
        "topic": "ingestion-trigger",
        "publish_time": at(minutes=minutes),
    }
    return {**envelope, "payload": payload(body)}


def make_log_message(
    message_id: int, log: str, minutes: float = 0, **fields: object
) -> dict:
    """Build a ``queue_messages`` row containing a valid log entry."""
    body = {
        "log_id": log,
        "pet_id": "rex",
        "log_date": "2026-06-10",
        "log_type": "note",
        "created_at": "2026-06-10T12:00:00Z",
        **fields,
    }
    envelope = {
        "message_id": message_id,
        "topic": "log-entries",
        "publish_time": at(minutes=minutes),
    }
    return {**envelope, "payload": payload(body)}


def make_extraction_reply(**fields: object) -> str:
    """Build a valid, synthetic JSON response from the extraction model."""
    return json.dumps(
        {
            "event_type": "lab",
            "event_date": "2026-06-01",
            "title": "Blood panel",
            **fields,
        }
    )


def make_arrow_table(name: str, rows: Sequence[Mapping[str, object]]) -> pa.Table:
    """Build an input table, filling omitted required columns with defaults and omitted keys with unique values."""
    spec = SPECS_BY_NAME[name]
    defaults_by_type = {
        "string": "x",
        "date": day(0),
        "timestamp": NOON,
        "boolean": False,
        "bigint": 0,
        "int": 0,
    }
    defaults = {
        column: defaults_by_type[spec.schema[column].dataType.simpleString()]
        for column in spec.required
    }
    key = spec.key[0]
    assert all(column in spec.columns for row in rows for column in row)
    filled_rows = [
        {**defaults, key: type(defaults[key])(i), **row} for i, row in enumerate(rows)
    ]
    return pa.Table.from_pylist(filled_rows, to_arrow_schema(spec.schema.toNullable()))


def write_source_folder(
    data_dir: Path, tables: Mapping[str, Sequence[Mapping[str, object]]]
) -> str:
    """Write every input table to ``data_dir`` as Parquet and return its path. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SPECS_BY_NAME:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def evaluate(
    spark: SparkSession,
    function: Callable[[Column], Column],
    inputs: Sequence,
    kind: str = "string",
) -> list:
    input_df = spark.createDataFrame(
        list(enumerate(inputs)), f"number int, value {kind}"
    )
    results = input_df.select(
        "number", function(F.col("value")).alias("result")
    ).toArrow()
    return results.sort_by("number")["result"].to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns (default: all) as sorted tuples, or as sorted scalars if only one is given."""
    rows = [
        tuple(row.values())
        for row in df.select(*columns or df.columns).toArrow().to_pylist()
    ]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final adaptive plan if the DataFrame has been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def stopped_while_writing(table_name: str, writes_before: int = 0) -> Iterator[None]:
    """Simulate a job failure after a table's data files are written but before they are committed."""
    original_publish = Table._publish
    write_counter = count()

    def publish_or_fail(table: Table, *args):
        if table.spec.name == table_name and next(write_counter) >= writes_before:
            raise RuntimeError("stopped on purpose")
        return original_publish(table, *args)

    with patch.object(Table, "_publish", publish_or_fail), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL query in DuckDB, with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(sql))


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and comparing floats with a small tolerance."""
    assert (
        from_arrow_schema(actual.schema).simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    actual_rows, expected_rows = (
        sorted(map(_normalise_value, table.to_pylist()), key=_sort_key)
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row
        ), f"\n     got {actual_row!r:.1500}\nexpected {expected_row!r:.1500}"
    assert len(actual_rows) == len(expected_rows)


def _normalise_value(value):
    if isinstance(value, dict | list):
        return tuple(
            map(_normalise_value, value.values() if isinstance(value, dict) else value)
        )
    return value.astimezone(UTC) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> tuple[str, str]:
    def mask_floats(value):
        if isinstance(value, tuple):
            return list(map(mask_floats, value))
        return None if isinstance(value, float) else value

    return repr(mask_floats(row)), repr(row)


def _is_close(got, wanted) -> bool:
    if got == wanted:
        return True
    if isinstance(got, tuple) and isinstance(wanted, tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return False
