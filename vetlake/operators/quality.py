"""Data quality checks for the primary key, foreign key and enum constraints that the warehouse does not enforce."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from vetlake.functions.binding import record
from vetlake.functions.text import has_text
from vetlake.functions.times import MICROS_PER_SECOND, micros_between
from vetlake.operators.groups import skew_aware_join, union_all
from vetlake.schemas import CORE_TABLES, HEALTH_EVENTS, PETS, TableSpec


def build_quality_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the checked and failed rows per table and rule. Duplicate rows are counted individually.

    The rules are ``required`` (a required column is null or empty), ``duplicate_key``, ``orphan_pet``,
    ``orphan_source`` and one ``enum_<column>`` per enum column.
    """

    def select_values(spec: TableSpec, column: str) -> DataFrame:
        return tables[spec.name].select(
            F.lit(spec.name).alias("table_name"), F.col(column).alias("value")
        )

    def count_by_value(values: DataFrame) -> DataFrame:
        return values.groupBy("table_name", "value").agg(F.count("*").alias("n_failed"))

    def find_orphans(
        foreign_keys: DataFrame, parent_table: str, parent_key: str, rule: str
    ) -> DataFrame:
        """Use a left join, as Spark would push an anti join down to each child table and rescan the parent for each."""
        parent_keys = (
            tables[parent_table]
            .select(F.col(parent_key).alias("value"), F.lit(True).alias("is_known"))
            .distinct()
        )
        orphans = (
            count_by_value(foreign_keys)
            .join(parent_keys, "value", "left")
            .filter(F.isnull("is_known"))
        )
        return orphans.withColumn("rule", F.lit(rule))

    primary_keys = union_all(
        *(select_values(spec, spec.key[0]) for spec in CORE_TABLES)
    )
    pet_ids = union_all(
        *(select_values(spec, "pet_id") for spec in CORE_TABLES if spec is not PETS)
    )
    rule_counts = union_all(
        *(_run_row_checks(tables[spec.name], spec) for spec in CORE_TABLES),
        count_by_value(primary_keys).withColumns(
            {"rule": F.lit("duplicate_key"), "n_failed": F.col("n_failed") - 1}
        ),
        find_orphans(pet_ids, "pets", "pet_id", "orphan_pet"),
        find_orphans(
            select_values(HEALTH_EVENTS, "source_doc_id").dropna(),
            "media_assets",
            "asset_id",
            "orphan_source",
        ),
    )
    return rule_counts.groupBy("table_name", "rule").agg(
        F.sum("n_checked").alias("n_checked"), F.sum("n_failed").alias("n_failed")
    )


def _run_row_checks(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Compute ``n_checked`` for every rule and ``n_failed`` for the row-level rules in a single scan."""

    def aggregate_rule(
        rule: str, checked_col: str = "*", failed: Column | None = None
    ) -> Column:
        n_failed = F.count_if(F.lit(False) if failed is None else failed)
        return record(
            table_name=F.lit(spec.name),
            rule=F.lit(rule),
            n_checked=F.count(checked_col),
            n_failed=n_failed,
        )

    def is_blank(name: str) -> Column:
        return (
            ~has_text(F.col(name))
            if spec.schema[name].dataType == StringType()
            else F.col(name).isNull()
        )

    rule_aggs = [
        aggregate_rule("required", failed=F.greatest(*map(is_blank, spec.required))),
        aggregate_rule("duplicate_key"),
    ]
    rule_aggs += [
        aggregate_rule(f"enum_{name}", name, ~F.col(name).isin(*values))
        for name, values in spec.documented.items()
    ]
    if spec is not PETS:
        rule_aggs.append(aggregate_rule("orphan_pet"))
    if spec is HEALTH_EVENTS:
        rule_aggs.append(aggregate_rule("orphan_source", "source_doc_id"))
    return df.agg(F.array(*rule_aggs).alias("tallies")).select(F.inline("tallies"))


def find_retried_events(events: DataFrame) -> DataFrame:
    """Find events that duplicate an earlier one apart from id and creation time, with the original as ``kept_event_id``.

    Content is compared by SHA-256 hash to avoid shuffling record text.
    """
    content = F.struct(
        *(
            name
            for name in HEALTH_EVENTS.columns
            if name not in ("event_id", "created_at")
        )
    )
    # Adding zero normalises -0.0 to 0.0. The two are equal but would serialise, and so hash, differently.
    normalised_events = events.withColumn(
        "extraction_confidence", F.col("extraction_confidence") + 0.0
    )
    digest = F.sha2(F.to_json(content), 256)
    hashed_events = normalised_events.select(
        "event_id", "pet_id", "created_at", digest.alias("digest")
    ).distinct()
    duplicate_groups = (
        hashed_events.groupBy("digest")
        .agg(
            F.min(F.struct("created_at", "event_id")).alias("kept"),
            F.count("*").alias("n_writes"),
        )
        .filter("n_writes > 1")
    )
    delay_seconds = F.floor(
        micros_between(F.col("kept.created_at"), F.col("created_at"))
        / MICROS_PER_SECOND
    )
    return (
        skew_aware_join(hashed_events, duplicate_groups, ["digest"], "inner")
        .filter(F.col("event_id") != F.col("kept.event_id"))
        .select(
            "event_id",
            "pet_id",
            F.col("kept.event_id").alias("kept_event_id"),
            delay_seconds.alias("delay_seconds"),
        )
    )
