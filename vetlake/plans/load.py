"""Load the warehouse's six core tables and define its two views."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vetlake.operators.conform import split_valid
from vetlake.operators.groups import skew_aware_join
from vetlake.operators.medications import active_medications
from vetlake.operators.timeline import get_recent_events, twelve_months_before
from vetlake.schemas import CORE_TABLES, HEALTH_EVENTS, MEDICATIONS, PETS, TableSpec
from vetlake.session import run_concurrently
from vetlake.sources.scratch import materialise
from vetlake.sources.warehouse import Warehouse, to_quarantine_records


def load_warehouse(
    tables: Mapping[str, DataFrame], warehouse: Warehouse, as_of: date
) -> None:
    """Create any missing core tables, load ``tables`` into them and define the views."""
    load_tables(tables, CORE_TABLES, warehouse)
    define_views(warehouse, as_of)


def load_tables(
    tables: Mapping[str, DataFrame], specs: Sequence[TableSpec], warehouse: Warehouse
) -> None:
    """Load the tables listed in ``specs`` concurrently."""
    run_concurrently(
        warehouse.spark,
        *(partial(load_table, tables[spec.name], spec, warehouse) for spec in specs),
    )


def load_table(rows: DataFrame, spec: TableSpec, warehouse: Warehouse) -> None:
    """Load the rows that pass schema validation, including duplicates, and quarantine the rest.

    Rows are identified by the table key plus the edit timestamp, if the table has one; no other columns are compared.
    A row is skipped if it is already in the table or was loaded previously, so a load never reverts another job's
    updates or deletes.
    """
    table = warehouse[spec]
    key_cols = [*spec.key, *filter(None, [spec.edited_at])]
    key_ddl = StructType([spec.schema[name] for name in key_cols]).toDDL()
    loaded_keys_table = warehouse[
        TableSpec(f"loaded/{spec.name}", key_ddl, tuple(key_cols))
    ]
    table.create()
    valid, rejected = split_valid(rows, spec)
    new_keys = valid.select(*key_cols)
    if not (table.is_new() and loaded_keys_table.is_new()):
        new_keys = materialise(
            new_keys.distinct().join(loaded_keys_table.read(), key_cols, "left_anti")
        )
        keys_to_insert = (
            new_keys
            if new_keys.isEmpty()
            else materialise(new_keys.join(table.read(), key_cols, "left_anti"))
        )
        valid = skew_aware_join(valid, keys_to_insert, key_cols, "left_semi")

    payload = F.to_json(F.struct(*rows.columns))
    quarantine_records = to_quarantine_records(
        rejected, F.sha2(payload, 256), F.array_join("errors", ","), payload
    )
    run_concurrently(
        warehouse.spark,
        lambda: table.append(valid),
        lambda: warehouse.quarantine(spec.name).append_new(quarantine_records),
    )
    loaded_keys_table.append(new_keys)


def read_core_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the current snapshot of each of the six core tables, keyed by table name."""
    return {spec.name: warehouse[spec].read() for spec in CORE_TABLES}


def define_views(warehouse: Warehouse, as_of: date) -> None:
    """Register the two temporary views. They reflect a snapshot of the tables at the time of this call."""
    pets = warehouse[PETS].read()
    define_medications_view(warehouse[MEDICATIONS].read(), pets)
    define_timeline_view(
        warehouse[HEALTH_EVENTS].read(since=twelve_months_before(as_of)), pets, as_of
    )


def define_medications_view(medications: DataFrame, pets: DataFrame) -> None:
    """Define ``v_active_medications``."""
    active_medications(medications, pets).createOrReplaceTempView(
        "v_active_medications"
    )


def define_timeline_view(events: DataFrame, pets: DataFrame, as_of: date) -> None:
    """Define ``v_health_timeline``. It sorts by date only, which allows predicate pushdown to the file scan."""
    get_recent_events(events, pets, as_of).orderBy(
        F.desc("event_date")
    ).createOrReplaceTempView("v_health_timeline")
