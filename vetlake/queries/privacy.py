"""Queries that detect personally identifiable information (PII)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetlake.operators import privacy
from vetlake.plans.catalogue import scan_catalogue
from vetlake.queries.defaults import WarehouseLocation, open_warehouse
from vetlake.schemas import MEDIA_ASSETS
from vetlake.sources.folder import SourceFolder


def scan_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per name, birth date, record number, email address or phone number found in each scan."""
    return privacy.findings(
        privacy.scan_text_for_pii(SourceFolder(spark, data_dir)["document_texts"]),
        "scan_id",
        "asset_id",
    )


def save_pii_findings(
    spark: SparkSession, data_dir: str, location: WarehouseLocation = None
) -> DataFrame:
    """Scan the asset catalogue for PII, save the findings, and return each asset's updated scan flag and summary."""
    source = SourceFolder(spark, data_dir)
    warehouse = open_warehouse(source, location, MEDIA_ASSETS)
    return scan_catalogue(warehouse).select(
        "asset_id",
        "dlp_scanned",
        F.aggregate("pii_counts.n_matches", F.lit(0), lambda total, n: total + n).alias(
            "n_findings"
        ),
        F.col("pii_counts.info_type").alias("info_types"),
        "dlp_findings",
    )


def tag_pii_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of each PII type in each free-text column, for the data catalogue."""
    return privacy.tag_pii_columns(SourceFolder(spark, data_dir))
