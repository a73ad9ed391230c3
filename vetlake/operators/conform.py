"""Schema enforcement: conform rows to a table's declared columns, types, defaults and not-null constraints."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from vetlake.functions.times import utc_date
from vetlake.schemas import TableSpec


def partition_date(spec: TableSpec) -> Column:
    """Return each row's partition date, or null if the table is not partitioned by date."""
    if spec.date is None:
        return F.lit(None).cast("date")
    return (
        F.col(spec.date)
        if spec.schema[spec.date].dataType == DateType()
        else utc_date(F.col(spec.date))
    )


def failed_checks(checks: Mapping[str, Column]) -> Column:
    """Return an array of the names of the checks whose failure condition is true, in the order given."""
    return F.array_compact(
        F.array(
            *(
                F.when(failure_condition, name)
                for name, failure_condition in checks.items()
            )
        )
    )


def conform_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select exactly the declared columns, in schema order. Missing columns are filled with their default, or null.

    Values are cast to the declared type and become null if the cast fails.
    """
    input_types = dict(df.dtypes)

    def conform_column(name: str, declared_type: str) -> Column | str:
        if input_types.get(name) == declared_type:
            return name
        value = F.col(name) if name in input_types else F.lit(spec.defaults.get(name))
        return value.try_cast(declared_type).alias(name)

    return df.select(
        *(
            conform_column(field.name, field.dataType.simpleString())
            for field in spec.schema
        )
    )


def split_valid(df: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Split into valid rows, conformed to the schema, and unmodified invalid rows with their failing columns in ``errors``.

    A column fails validation if it is required and null, or if its value cannot be cast to the declared type.
    """
    input_types = dict(df.dtypes)
    checks = {}
    for field in spec.schema:
        value = (
            F.col(field.name)
            if field.name in input_types
            else F.lit(spec.defaults.get(field.name))
        )
        if not field.nullable:
            checks[field.name] = value.try_cast(field.dataType).isNull()
        elif input_types.get(field.name) not in (None, field.dataType.simpleString()):
            checks[field.name] = (
                value.isNotNull() & value.try_cast(field.dataType).isNull()
            )

    is_invalid = F.lit(False)
    for failure_condition in checks.values():
        is_invalid |= failure_condition
    return conform_to_schema(df.filter(~is_invalid), spec), df.filter(
        is_invalid
    ).withColumn("errors", failed_checks(checks))
