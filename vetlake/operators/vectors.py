"""Text chunking, embedding and resolution of the current vector for each id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vetlake.functions import ids
from vetlake.functions.embeddings import (
    build_event_text,
    is_valid_embedding,
    word_count_vector,
)
from vetlake.functions.text import chunk_text, translate
from vetlake.operators.groups import max_row_per_key

UPDATE_ORDER = ("updated_at", "update_id")
CHUNK_SIZE = 1000
CHUNK_OVERLAP = 200
# The corpus searched by each request type.
CORPUS_BY_REQUEST_TYPE = {"triage": "event", "photo": "photo"}


def get_current_vectors(updates: DataFrame, *columns: str) -> DataFrame:
    """Return each ``embedding_id`` with the given ``columns`` from its latest valid update.

    Unrequested columns are pruned before the shuffle, so omit ``embedding`` unless it is needed.
    """
    required_columns = dict.fromkeys(["embedding_id", *UPDATE_ORDER, *columns])
    valid_updates = updates.filter(is_valid_embedding(F.col("embedding"))).select(
        *required_columns
    )
    return max_row_per_key(valid_updates, ["embedding_id"], UPDATE_ORDER).select(
        "embedding_id", *columns
    )


def prepare_corpus_searches(requests: DataFrame) -> DataFrame:
    """Return ``query_id``, ``corpus`` and ``embedding`` for each distinct request searchable across all pets."""
    searchable = requests.filter(
        F.col("kind").isin(*CORPUS_BY_REQUEST_TYPE)
        & is_valid_embedding(F.col("embedding"))
    )
    corpus = translate(F.col("kind"), CORPUS_BY_REQUEST_TYPE).alias("corpus")
    return searchable.select(
        F.col("request_id").alias("query_id"), corpus, "embedding"
    ).dropDuplicates(["query_id"])


def stored_event_text() -> Column:
    """Return the text to embed for a ``health_events`` row."""
    return build_event_text(F.col("title"), F.col("diagnoses"), F.col("description"))


def compose_embedding_text(events: DataFrame) -> DataFrame:
    """Return deduplicated events with their ``pet_id`` and ``embedding_text``."""
    return events.select(
        "event_id", "pet_id", stored_event_text().alias("embedding_text")
    ).distinct()


def embed_events(events: DataFrame) -> DataFrame:
    """Return deduplicated events with a word-count ``embedding``. Only vectors are shuffled, not the longer texts."""
    embedded = events.select(
        "event_id", "pet_id", word_count_vector(stored_event_text()).alias("embedding")
    )
    return embedded.dropDuplicates(["event_id"])


def chunk_texts(
    df: DataFrame,
    key: str,
    text_column: str,
    size: int = CHUNK_SIZE,
    overlap: int = CHUNK_OVERLAP,
) -> DataFrame:
    """Return one row per text chunk, with ``key``, zero-based ``chunk_no`` and ``start_offset``, and ``chunk_text``."""
    chunks = df.select(
        key,
        F.posexplode(chunk_text(F.col(text_column), size, overlap)).alias(
            "chunk_no", "chunk_text"
        ),
    )
    return chunks.select(
        key,
        "chunk_no",
        (F.col("chunk_no") * (size - overlap)).alias("start_offset"),
        "chunk_text",
    )


def chunk_articles(
    articles: DataFrame, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP
) -> DataFrame:
    """Split knowledge articles into chunks, each with an ``embedding_id`` derived from ``doc_id`` and ``chunk_no``."""
    chunks = chunk_texts(articles, "doc_id", "text", size, overlap)
    embedding_id = ids.chunk_id(F.col("doc_id"), F.col("chunk_no"))
    return chunks.select(
        "doc_id", "chunk_no", embedding_id.alias("embedding_id"), "chunk_text"
    )
