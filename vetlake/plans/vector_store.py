"""Write to the vector store, which holds the latest vector for each id, and to the knowledge base."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetlake.functions.embeddings import (
    WORD_COUNT_EMBEDDER,
    Embedder,
    is_valid_embedding,
    refusal_reason,
)
from vetlake.operators.vectors import (
    CHUNK_OVERLAP,
    CHUNK_SIZE,
    UPDATE_ORDER,
    chunk_articles,
)
from vetlake.schemas import VECTORS, TableSpec
from vetlake.session import run_concurrently
from vetlake.sources.table import Partitions
from vetlake.sources.warehouse import Warehouse, to_quarantine_records

KNOWLEDGE_CHUNKS = TableSpec(
    "knowledge_chunks",
    """doc_id bigint NOT NULL, chunk_no int NOT NULL, embedding_id string NOT NULL, chunk_text string NOT NULL,
    embedding array<float>""",
    key=("embedding_id",),
)


def upsert_vectors(
    updates: DataFrame,
    warehouse: Warehouse,
    spec: TableSpec = VECTORS,
    within: Partitions = None,
) -> None:
    """Upsert vectors by id. An older update never overwrites a newer one, regardless of arrival order.

    Invalid updates are quarantined instead of applied. ``within`` gives the date partitions holding these ids, if known.
    """
    run_concurrently(
        warehouse.spark,
        lambda: warehouse[spec].merge(
            updates.filter(is_valid_embedding(F.col("embedding"))),
            UPDATE_ORDER,
            within=within,
        ),
        lambda: quarantine_unusable(updates, warehouse),
    )


def quarantine_unusable(updates: DataFrame, warehouse: Warehouse) -> None:
    """Quarantine each update with an invalid embedding once, along with the rejection reason."""
    embedding = F.col("embedding")
    invalid = updates.filter(~is_valid_embedding(embedding))
    quarantine_records = to_quarantine_records(
        invalid, "update_id", refusal_reason(embedding), F.to_json(F.struct("*"))
    )
    warehouse.quarantine("vector_updates").append_new(quarantine_records)


def build_knowledge_base(
    articles: DataFrame,
    warehouse: Warehouse,
    size: int = CHUNK_SIZE,
    overlap: int = CHUNK_OVERLAP,
    embedder: Embedder = WORD_COUNT_EMBEDDER,
) -> None:
    """Chunk ``articles`` and store the chunks, deleting stale chunks of articles that became shorter."""
    store_chunks(
        chunk_articles(articles, size, overlap),
        articles.select("doc_id"),
        warehouse,
        embedder,
    )


def store_chunks(
    chunks: DataFrame, replace_keys: DataFrame, warehouse: Warehouse, embedder: Embedder
) -> None:
    """Embed ``chunks`` and write them to the embedder's chunk table, replacing the rows that match ``replace_keys``.

    A chunk and its vector are stored in the same row, so they stay consistent. Only new and changed chunks are embedded.
    """
    table = warehouse[KNOWLEDGE_CHUNKS.made_by(embedder.name)]
    embedding = embedder.embed(F.col("chunk_text"))
    if table.is_new():
        return table.append(chunks.withColumn("embedding", embedding))

    join_keys = ["embedding_id", "digest"]
    digest = F.sha2("chunk_text", 256)
    incoming = chunks.withColumn("digest", digest)
    existing = table.matching(replace_keys).withColumn("digest", digest)
    changed = incoming.join(existing, join_keys, "left_anti")
    stale = existing.join(incoming, join_keys, "left_anti")
    table.update(
        changed.withColumn("embedding", embedding),
        instead_of=stale.select("embedding_id"),
    )
