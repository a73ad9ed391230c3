"""Detect PII in records and tables. Nothing is blocked or redacted, and matched text is never copied into findings."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vetlake.functions import pii
from vetlake.functions.binding import let, record, expand_struct
from vetlake.functions.text import has_text
from vetlake.operators.groups import union_all
from vetlake.schemas import CORE_TABLES

FREE_TEXT_COLUMNS = {
    "health_events": ("description", "notes"),
    "media_assets": ("caption", "ocr_text"),
    "daily_logs": ("value_text",),
    "triage_sessions": ("user_query", "augmented_prompt"),
}


def scan_text_for_pii(df: DataFrame, text_col: str = "ocr_text") -> DataFrame:
    """Scan a text column for PII and set ``dlp_scanned``, ``dlp_findings`` and ``pii_counts``.

    A row counts as scanned only if it has text. ``dlp_findings`` is a JSON object mapping info type to match
    count, or null if there are no matches.
    """

    def summarise(counts: Column) -> Column:
        counts_by_type = F.map_from_arrays(counts["info_type"], counts["n_matches"])
        return record(
            dlp_scanned=has_text(F.col(text_col)),
            dlp_findings=F.when(F.size(counts) > 0, F.to_json(counts_by_type)),
            pii_counts=counts,
        )

    return df.drop("dlp_scanned", "dlp_findings").select(
        "*", expand_struct(let(pii.match_counts(F.col(text_col)), summarise))
    )


def findings(scanned: DataFrame, *keys: str) -> DataFrame:
    """Explode ``scan_text_for_pii`` output to one row per match: ``keys``, ``info_type``, ``match_no``, ``likelihood``."""
    counts_by_type = scanned.select(*keys, F.inline("pii_counts"))
    match_no = F.explode(F.sequence(F.lit(1), "n_matches"))
    return counts_by_type.select(
        *keys, "info_type", match_no.alias("match_no"), "likelihood"
    )


def tag_pii_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count total values, flagged values and affected pets for each free-text column and info type.

    Text is reduced to flags map-side, so that deduplication shuffles only ids and flags.
    """
    key_columns = {spec.name: spec.key[0] for spec in CORE_TABLES}
    info_types = [rule.info_type for rule in pii.PII_RULES]

    def select_text_values(table: str, column: str) -> DataFrame:
        return tables[table].select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(key_columns[table]).alias("row_id"),
            "pet_id",
            F.col(column).alias("text"),
        )

    scanned_columns = [
        (table, column)
        for table, columns in FREE_TEXT_COLUMNS.items()
        for column in columns
    ]
    texts = union_all(
        *(select_text_values(*table_column) for table_column in scanned_columns)
    ).filter(has_text(F.col("text")))
    flagged = texts.withColumns(
        {
            rule.info_type: pii.matches_rule(F.col("text"), rule)
            for rule in pii.PII_RULES
        }
    )
    per_pet = (
        flagged.drop("text")
        .distinct()
        .groupBy("table_name", "column_name", "pet_id")
        .agg(
            F.count("*").alias("n_values"),
            *(F.count_if(name).alias(name) for name in info_types),
        )
    )

    # Add placeholder rows so that columns with no text are still reported, with counts of 0.
    column_names = F.array(
        *(
            record(table_name=F.lit(table), column_name=F.lit(column))
            for table, column in scanned_columns
        )
    )
    placeholders = texts.sparkSession.range(1, numPartitions=1).select(
        F.inline(column_names)
    )
    tags = [
        record(
            info_type=F.lit(name),
            n_values=F.sum("n_values"),
            n_flagged=F.sum(name),
            n_pets=F.count_if(F.col(name) > 0),
        )
        for name in info_types
    ]
    per_column = (
        union_all(per_pet, placeholders).fillna(0).groupBy("table_name", "column_name")
    )
    return per_column.agg(F.array(*tags).alias("tags")).select(
        "table_name", "column_name", F.inline("tags")
    )
