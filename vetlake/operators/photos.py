"""Similarity search and near-duplicate grouping within each pet's photo archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vetlake.functions.embeddings import is_valid_embedding
from vetlake.functions.text import normalised, coalesce_array
from vetlake.functions.times import utc_date
from vetlake.operators.components import assign_connected_groups
from vetlake.operators.groups import skew_aware_join
from vetlake.operators.near_copies import build_similarity_edges
from vetlake.operators.similarity import RangeFilter, knn_search_in_scope
from vetlake.operators.tiles import BLOCK_ROWS, with_scope_sizes
from vetlake.operators.vectors import get_current_vectors
from vetlake.sources.scratch import materialise

NEAR_DUPLICATE_THRESHOLD = 0.95


def _select_photos(assets: DataFrame, *columns: str) -> DataFrame:
    photos = assets.filter(
        (F.col("asset_type") == "photo") & F.col("embedding_id").isNotNull()
    )
    return photos.select("asset_id", "embedding_id", *columns).distinct()


def _with_embedding(photos: DataFrame, updates: DataFrame) -> DataFrame:
    return skew_aware_join(
        photos, get_current_vectors(updates, "embedding"), ["embedding_id"], "inner"
    ).drop("embedding_id")


def get_embedded_photos(
    assets: DataFrame, updates: DataFrame, *columns: str
) -> DataFrame:
    """Return ``asset_id``, the given ``columns`` and ``embedding`` for each distinct photo with a current vector."""
    return _with_embedding(_select_photos(assets, *columns), updates)


def prepare_photo_searches(requests: DataFrame) -> DataFrame:
    """Return the photo search requests that have a valid embedding, deduplicated by ``request_id``."""
    return requests.filter(
        (F.col("kind") == "photo") & is_valid_embedding(F.col("embedding"))
    ).dropDuplicates(["request_id"])


def search_photos(
    searches: DataFrame,
    assets: DataFrame,
    updates: DataFrame,
    k: int = 5,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the top ``k`` photos of the same pet that pass the filters of each search from ``prepare_photo_searches``.

    The filters are ``taken_from``, ``taken_to``, ``tag`` and ``place``. Tag and place become part of the join
    key: each photo is exploded over its tags and its place, plus an ``any`` wildcard for searches that omit them.
    """
    wildcard = F.lit("any")

    def to_join_key(label: Column) -> Column:
        return F.coalesce(F.concat(F.lit("is "), normalised(label)), wildcard)

    def explode_join_keys(labels: Column) -> Column:
        return F.explode(
            F.array_union(
                F.array(wildcard), coalesce_array(F.transform(labels, to_join_key))
            )
        )

    def to_epoch_day(day: Column, default: str) -> Column:
        return F.coalesce(F.unix_date(day), F.lit(float(default)))

    # Undated photos get a day of -inf, so they match only searches with no date filter at all.
    default_first_day = F.when(F.col("taken_to").isNull(), float("-inf")).otherwise(
        float(-(2**31))
    )
    queries = searches.select(
        F.col("request_id").alias("query_id"),
        "embedding",
        "pet_id",
        to_join_key(F.col("tag")).alias("tag"),
        to_join_key(F.col("place")).alias("place"),
        F.coalesce(F.unix_date("taken_from"), default_first_day).alias("first_day"),
        to_epoch_day(F.col("taken_to"), "inf").alias("last_day"),
    )
    candidates = _select_photos(
        assets, "pet_id", "auto_tags", "location", "taken_at"
    ).select(
        "asset_id",
        "embedding_id",
        "pet_id",
        explode_join_keys(F.col("auto_tags")).alias("tag"),
        explode_join_keys(F.array("location")).alias("place"),
        to_epoch_day(utc_date(F.col("taken_at")), "-inf").alias("day"),
    )
    scope = ["pet_id", "tag", "place"]
    queries, candidates = with_scope_sizes(queries, candidates, scope)
    date_filter = RangeFilter("day", "first_day", "last_day")
    hits = knn_search_in_scope(
        queries, _with_embedding(candidates, updates), k, scope, date_filter, block_rows
    )
    return hits.select(
        F.col("query_id").alias("request_id"), "asset_id", "rank", "score"
    )


def group_similar_photos(
    assets: DataFrame,
    updates: DataFrame,
    threshold: float = NEAR_DUPLICATE_THRESHOLD,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Assign each photo to a group: its connected component in the near-duplicate graph of the same pet's photos."""
    photos = materialise(get_embedded_photos(assets, updates, "pet_id"))
    edges = build_similarity_edges(
        photos, "asset_id", ["pet_id"], threshold, block_rows
    )
    return assign_connected_groups(
        photos.select("asset_id", "pet_id"), "asset_id", edges
    )
