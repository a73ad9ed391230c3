"""Default reference dates and warehouse for queries."""

from __future__ import annotations

from datetime import UTC, date, datetime

from vetlake.plans.load import load_table
from vetlake.schemas import TableSpec
from vetlake.sources.folder import SourceFolder
from vetlake.sources.scratch import make_scratch_path
from vetlake.sources.warehouse import Warehouse

# Queries use a fixed as-of date so that results are reproducible.
AS_OF = date(2026, 6, 30)
NOW = datetime(2026, 7, 1, tzinfo=UTC)

# A query's output location. A plain path is partitioned by day; pass a Warehouse to choose another grain.
WarehouseLocation = Warehouse | str | None


def open_warehouse(
    source: SourceFolder, location: WarehouseLocation, *input_specs: TableSpec
) -> Warehouse:
    """Open the warehouse at ``location``, or a temporary one, and load any missing data for the given input tables."""
    if not isinstance(location, Warehouse):
        location = Warehouse(
            source.spark, location or make_scratch_path(source.spark, "warehouse")
        )
    for spec in input_specs:
        load_table(source[spec.name], spec, location)
    return location
