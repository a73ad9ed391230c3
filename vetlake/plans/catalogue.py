"""Maintenance of the media asset catalogue. Only partitions with changed rows are rewritten."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetlake.operators import privacy
from vetlake.operators.extraction import route_documents
from vetlake.operators.lineage import resolve_embedding_links
from vetlake.operators.messages import (
    decode_upload_messages,
    get_first_admitted_messages,
)
from vetlake.operators.records import asset_rows, merge_assets
from vetlake.schemas import DLP_FINDINGS, MEDIA_ASSETS
from vetlake.session import run_concurrently
from vetlake.sources.scratch import materialise
from vetlake.sources.warehouse import Warehouse


def upsert_assets(
    queue: DataFrame, scans: DataFrame, warehouse: Warehouse, now: datetime
) -> DataFrame:
    """Upsert a row for each file admitted from the upload queue, and return each ``asset_id`` with its ``action``."""
    assets = warehouse[MEDIA_ASSETS]
    incoming = materialise(
        asset_rows(
            route_documents(
                get_first_admitted_messages(decode_upload_messages(queue)), scans
            ),
            now,
        )
    )
    merged = materialise(
        merge_assets(incoming, assets.matching(incoming.select("asset_id")))
    )
    assets.upsert(merged)
    return merged.select("asset_id", "action")


def link_embeddings(
    updates: DataFrame, events: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Set each asset's ``embedding_id`` to that of its latest vector, and return every asset's old and new id."""
    assets = warehouse[MEDIA_ASSETS]
    links = materialise(resolve_embedding_links(assets.read(), updates, events))
    assets.set_columns(links.filter("changed").select("asset_id", "embedding_id"))
    return links


def scan_catalogue(warehouse: Warehouse) -> DataFrame:
    """Scan all stored text for PII, regardless of its recorded scan status, and return the result per asset.

    Writes one row per match to ``dlp_findings`` and updates each asset's scan flag and summary. Text is not modified.
    """
    assets = warehouse[MEDIA_ASSETS]
    scan_result = F.struct("dlp_scanned", "dlp_findings")
    scanned = privacy.scan_text_for_pii(
        assets.read().select(
            "asset_id", "upload_date", "ocr_text", scan_result.alias("claimed")
        )
    )
    results = materialise(scanned.drop("ocr_text").dropDuplicates(["asset_id"]))
    changed = results.filter(scan_result != F.col("claimed")).select(
        "asset_id", "dlp_scanned", "dlp_findings"
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse[DLP_FINDINGS].replace(
            privacy.findings(results, "asset_id", "upload_date")
        ),
        lambda: assets.set_columns(changed),
    )
    return results.drop("claimed")
