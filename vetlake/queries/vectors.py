"""Queries for text chunking and embedding, vector storage and indexing, and photo search."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetlake.functions.embeddings import WORD_COUNT_EMBEDDER, is_valid_embedding
from vetlake.functions.text import has_text
from vetlake.operators import photos, phrases, triage, vectors
from vetlake.operators.cells import compute_recall_curve
from vetlake.plans import catalogue, vector_store
from vetlake.plans.vector_index import VectorIndex
from vetlake.queries.defaults import WarehouseLocation, open_warehouse
from vetlake.schemas import MEDIA_ASSETS, VECTORS
from vetlake.sources.folder import SourceFolder

DEFAULT_SECOND_LOAD_START = datetime(2026, 1, 1, tzinfo=UTC)


def compose_embedding_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the embedding input text and its length for each health event."""
    texts_df = vectors.compose_embedding_text(
        SourceFolder(spark, data_dir)["health_events"]
    )
    return texts_df.select(
        "event_id", "embedding_text", F.length("embedding_text").alias("n_chars")
    )


def embed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each health event as a hashed word-count vector."""
    return vectors.embed_events(SourceFolder(spark, data_dir).spread("health_events"))


def chunk_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each asset's OCR text into overlapping chunks so that long records can be embedded in full."""
    assets_df = SourceFolder(spark, data_dir)["media_assets"]
    texts_df = (
        assets_df.filter(has_text(F.col("ocr_text")))
        .select("asset_id", "ocr_text")
        .distinct()
    )
    return vectors.chunk_texts(texts_df, "asset_id", "ocr_text")


def build_knowledge_base(
    spark: SparkSession, data_dir: str, location: WarehouseLocation = None
) -> DataFrame:
    """Chunk and embed the articles in ``documents`` into the knowledge base, and return its chunks."""
    source = SourceFolder(spark, data_dir)
    warehouse = open_warehouse(source, location)
    vector_store.build_knowledge_base(source.spread("documents"), warehouse)
    return warehouse[
        vector_store.KNOWLEDGE_CHUNKS.made_by(WORD_COUNT_EMBEDDER.name)
    ].read()


def upsert_vectors(
    spark: SparkSession,
    data_dir: str,
    location: WarehouseLocation = None,
    second_load_from: datetime = DEFAULT_SECOND_LOAD_START,
) -> DataFrame:
    """Upsert vector updates in two loads and return each stored vector with the second load's ``action`` on it."""
    source = SourceFolder(spark, data_dir)
    warehouse = open_warehouse(source, location)
    updates_df = source["vector_updates"]
    is_first_load = F.col("updated_at") < second_load_from
    for load_filter in (is_first_load, ~is_first_load):
        vector_store.upsert_vectors(updates_df.filter(load_filter), warehouse)

    valid_first_load_df = updates_df.filter(
        is_first_load & is_valid_embedding(F.col("embedding"))
    )
    first_load_ids_df = valid_first_load_df.select(
        "embedding_id", F.lit(True).alias("in_first")
    )
    action = (
        F.when(is_first_load, "kept")
        .when(F.col("in_first"), "replaced")
        .otherwise("inserted")
    )
    vectors_df = (
        warehouse[VECTORS]
        .read()
        .join(first_load_ids_df.distinct(), "embedding_id", "left")
    )
    return vectors_df.select(*VECTORS.columns, action.alias("action"))


def link_embeddings(
    spark: SparkSession, data_dir: str, location: WarehouseLocation = None
) -> DataFrame:
    """Write each asset's embedding ID back to the catalogue and return the old and new IDs."""
    source = SourceFolder(spark, data_dir)
    warehouse = open_warehouse(source, location, MEDIA_ASSETS)
    return catalogue.link_embeddings(
        source["vector_updates"], source["health_events"], warehouse
    )


def build_vector_index(
    spark: SparkSession,
    data_dir: str,
    location: WarehouseLocation = None,
    n_cells: int = 64,
) -> DataFrame:
    """Train and write an index of all current vectors, and return each vector's cell assignment."""
    source = SourceFolder(spark, data_dir)
    index = VectorIndex(open_warehouse(source, location))
    index.build(source["vector_updates"], n_cells)
    return index.vectors().select("embedding_id", "cell", "similarity")


def indexed_topk(
    spark: SparkSession, data_dir: str, location: WarehouseLocation = None, k: int = 5
) -> DataFrame:
    """Return the approximate ``k`` nearest records or photos for each request, across all pets.

    The index at ``location`` is built if it does not exist, and updated incrementally otherwise.
    """
    source = SourceFolder(spark, data_dir)
    hits_df = _upsert_and_search(
        VectorIndex(open_warehouse(source, location)),
        source["vector_updates"],
        source,
        k,
    )
    return hits_df.select("request_id", "embedding_id", "rank", "score")


def upsert_vector_index(
    spark: SparkSession,
    data_dir: str,
    location: WarehouseLocation = None,
    k: int = 5,
    second_load_from: datetime = DEFAULT_SECOND_LOAD_START,
) -> DataFrame:
    """Index the first load of vector updates, upsert the second, and return search results before and after the upsert."""
    source = SourceFolder(spark, data_dir)
    index = VectorIndex(open_warehouse(source, location))
    is_first_load = F.col("updated_at") < second_load_from
    before_df, after_df = (
        _upsert_and_search(
            index, source["vector_updates"].filter(load_filter), source, k
        ).withColumn("stage", F.lit(stage))
        for stage, load_filter in (("before", is_first_load), ("after", ~is_first_load))
    )
    return before_df.union(after_df).select(
        "stage", "request_id", "rank", "embedding_id", "update_id", "score"
    )


def _upsert_and_search(
    index: VectorIndex, updates_df: DataFrame, source: SourceFolder, k: int
) -> DataFrame:
    queries_df = vectors.prepare_corpus_searches(source["search_requests"])
    if index.upsert(updates_df):
        index.tune(queries_df, k)
    return index.search(queries_df, k).withColumnRenamed("query_id", "request_id")


def vector_topk(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the ``k`` most similar knowledge chunks for each symptom question, using exact search."""
    source = SourceFolder(spark, data_dir)
    hits_df = triage.search_knowledge(
        triage.prepare_triage_questions(source["search_requests"]),
        source["kb_chunks"],
        k,
    )
    return hits_df.withColumnRenamed("query_id", "request_id")


def index_recall(spark: SparkSession, data_dir: str, n_cells: int = 40) -> DataFrame:
    """Measure the index's scan cost and its recall against exact knowledge search as more cells are probed."""
    source = SourceFolder(spark, data_dir)
    queries_df = triage.to_search_queries(
        triage.prepare_triage_questions(source["search_requests"])
    )
    return compute_recall_curve(
        queries_df,
        triage.get_knowledge_vectors(source["kb_chunks"]),
        n_cells,
        probes=(1, 2, 4, 8, 64),
    )


def search_photos(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` photos for each search, restricted to the request's pet and filters."""
    source = SourceFolder(spark, data_dir)
    searches_df = photos.prepare_photo_searches(source["search_requests"])
    return photos.search_photos(
        searches_df, source["media_assets"], source["vector_updates"], k
    )


def search_photos_by_phrase(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Return the top ``k`` photos for each search by query text alone, with the parsed scene, place and date range."""
    source = SourceFolder(spark, data_dir)
    return phrases.search_by_phrase(
        source["search_requests"], source["media_assets"], source["vector_updates"], k
    )


def group_similar_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each photo to a group of near-duplicates so that search results can be deduplicated."""
    source = SourceFolder(spark, data_dir)
    return photos.group_similar_photos(source["media_assets"], source["vector_updates"])
