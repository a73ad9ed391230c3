"""Trace, validate and repair lineage between assets, events, vectors and triage sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vetlake.functions.binding import record
from vetlake.functions.embeddings import is_valid_embedding
from vetlake.functions.text import has_text
from vetlake.functions.times import micros_between
from vetlake.operators.groups import (
    SLICE_ROWS,
    max_row_per_key,
    skew_aware_join,
    union_all,
    add_lag_lead,
)
from vetlake.operators.vectors import UPDATE_ORDER, get_current_vectors
from vetlake.sources.scratch import materialise


def event_sources(events: DataFrame, assets: DataFrame) -> DataFrame:
    """Join each event to its source asset. ``link_status`` is ``linked``, ``broken``, or ``none`` if it has no source id."""
    has_source_id = has_text(F.col("source_doc_id"))
    source_assets = assets.select(
        F.col("asset_id").alias("source_doc_id"), "asset_id", "filename", "storage_uri"
    )
    links = events.select("event_id", "source_doc_id").distinct()
    joined = skew_aware_join(
        links, source_assets.filter(has_source_id).distinct(), ["source_doc_id"]
    )
    status = (
        F.when(~has_source_id, "none")
        .when(F.col("asset_id").isNotNull(), "linked")
        .otherwise("broken")
    )
    return joined.select(
        "event_id", "asset_id", "filename", "storage_uri", status.alias("link_status")
    )


def find_event_sources(
    events: DataFrame, assets: DataFrame, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Find the most likely source ``asset_id`` for each event that has text and an empty or broken link.

    ``n_candidates`` counts the same pet's assets with identical text, compared by SHA-256. The candidate created
    closest in time is chosen. It must be the one just before or just after the event, so an as-of join over a
    single timeline avoids comparing every event with every candidate.
    """
    match_keys = ["pet_id", "digest"]
    known_ids = (
        assets.select(F.col("asset_id").alias("source_doc_id"))
        .filter(F.col("source_doc_id") != "")
        .distinct()
    )
    hashed_events = events.filter(
        has_text(F.col("description")) & F.col("source_doc_id").isNotNull()
    ).select(
        "event_id",
        "source_doc_id",
        "pet_id",
        F.sha2("description", 256).alias("digest"),
        "created_at",
    )
    unlinked = skew_aware_join(
        hashed_events.distinct(), known_ids, ["source_doc_id"], "left_anti"
    )
    candidates = (
        assets.filter(has_text(F.col("ocr_text")))
        .groupBy("pet_id", F.sha2("ocr_text", 256).alias("digest"), "created_at")
        .agg(
            F.min("asset_id").alias("asset_id"),
            F.count_distinct("asset_id").alias("n_files"),
        )
    )
    file_struct = F.struct("asset_id", "created_at").alias("file")
    timeline = materialise(
        union_all(
            unlinked,
            candidates.select(*match_keys, "created_at", file_struct, "n_files"),
        )
    )
    with_neighbours = add_lag_lead(
        timeline,
        match_keys,
        ["created_at", "event_id"],
        "file",
        slice_rows,
        census=timeline,
    )

    def score_candidate(side: str) -> Column:
        distance = F.abs(
            micros_between(F.col(f"{side}.created_at"), F.col("created_at"))
        )
        return F.when(
            distance.isNotNull(),
            record(distance=distance, asset_id=F.col(f"{side}.asset_id")),
        )

    candidate_counts = timeline.groupBy(*match_keys).agg(
        F.sum("n_files").alias("n_candidates")
    )
    return skew_aware_join(
        with_neighbours.filter(F.col("event_id").isNotNull()),
        candidate_counts,
        match_keys,
    ).select(
        "event_id",
        F.col("source_doc_id").alias("old_source_doc_id"),
        F.least(score_candidate("previous"), score_candidate("following"))[
            "asset_id"
        ].alias("asset_id"),
        F.coalesce("n_candidates", F.lit(0)).alias("n_candidates"),
    )


def _with_source_asset(vectors: DataFrame, events: DataFrame) -> DataFrame:
    """Add each vector's source ``asset_id`` (the photo, or the event's document) and drop vectors without one."""
    documents = (
        events.select(F.col("event_id").alias("source_id"), "source_doc_id")
        .dropna()
        .distinct()
    )
    corpus = F.col("corpus")
    asset_id = F.when(corpus == "photo", F.col("source_id")).when(
        corpus == "event", F.col("source_doc_id")
    )
    return (
        skew_aware_join(vectors, documents, ["source_id"])
        .withColumn("asset_id", asset_id)
        .dropna(subset="asset_id")
    )


def resolve_embedding_links(
    assets: DataFrame, updates: DataFrame, events: DataFrame
) -> DataFrame:
    """Return each asset's stored and expected ``embedding_id``, the latter from its latest current vector, if any."""
    vectors = _with_source_asset(
        get_current_vectors(updates, "corpus", "source_id", *UPDATE_ORDER), events
    )
    latest_vectors = max_row_per_key(
        vectors.select("asset_id", "embedding_id", *UPDATE_ORDER),
        ["asset_id"],
        UPDATE_ORDER,
    )
    stored_links = assets.select(
        "asset_id", F.col("embedding_id").alias("old_embedding_id")
    ).distinct()
    expected_id = F.coalesce("embedding_id", "old_embedding_id")
    return stored_links.join(latest_vectors, "asset_id", "left").select(
        "asset_id",
        "old_embedding_id",
        expected_id.alias("embedding_id"),
        (~expected_id.eqNullSafe(F.col("old_embedding_id"))).alias("changed"),
    )


def reconcile_vector_index(
    updates: DataFrame, events: DataFrame, assets: DataFrame
) -> DataFrame:
    """Report each inconsistency between the vector store and the warehouse, with the affected item and pet.

    ``problem`` is one of ``event_without_vector``, ``photo_without_vector``, ``orphan_vector`` (its source is
    unknown), ``wrong_pet`` or ``dangling_link`` (an asset references a vector that does not exist).
    """
    source_keys = ["corpus", "source_id"]
    vectors = materialise(
        get_current_vectors(updates, *source_keys, "pet_id")
    ).withColumnRenamed("pet_id", "vector_pet_id")
    sources = union_all(
        events.selectExpr(
            "'event' AS corpus",
            "event_id AS source_id",
            "pet_id",
            "true AS needs_vector",
        ),
        assets.selectExpr(
            "'photo' AS corpus",
            "asset_id AS source_id",
            "pet_id",
            "asset_type = 'photo' AS needs_vector",
        ),
    ).distinct()

    def build_report(df: DataFrame, problem: Column, id_col: str) -> DataFrame:
        return df.select(
            problem.alias("problem"), F.col(id_col).alias("item_id"), "pet_id"
        )

    vector_problem = F.when(F.col("pet_id").isNull(), "orphan_vector").when(
        ~F.col("pet_id").eqNullSafe(F.col("vector_pet_id")), "wrong_pet"
    )
    without_vector = sources.filter("needs_vector").join(
        vectors.select(*source_keys).distinct(), source_keys, "left_anti"
    )
    links = (
        assets.select("asset_id", "pet_id", "embedding_id")
        .dropna(subset="embedding_id")
        .distinct()
    )
    existing_ids = (
        updates.filter(is_valid_embedding(F.col("embedding")))
        .select("embedding_id")
        .distinct()
    )
    return union_all(
        build_report(
            without_vector, F.concat("corpus", F.lit("_without_vector")), "source_id"
        ),
        build_report(
            skew_aware_join(vectors, sources, source_keys),
            vector_problem,
            "embedding_id",
        ).dropna(subset="problem"),
        build_report(
            skew_aware_join(links, existing_ids, ["embedding_id"], "left_anti"),
            F.lit("dangling_link"),
            "asset_id",
        ),
    )


def explode_retrieved_ids(sessions: DataFrame, *columns: str) -> DataFrame:
    """Return one row per session and distinct retrieved ``embedding_id``, with the given session ``columns``."""
    deduplicated = sessions.select(
        "session_id", *columns, "retrieved_doc_ids"
    ).dropDuplicates(["session_id"])
    retrieved_ids = F.array_distinct(F.array_compact("retrieved_doc_ids"))
    return deduplicated.select(
        "session_id", *columns, F.explode(retrieved_ids).alias("embedding_id")
    )


def trace_asset_lineage(
    assets: DataFrame, events: DataFrame, updates: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Count the events and vectors ever derived from each asset and the sessions that retrieved them, with the last use time."""
    all_vectors = updates.select("embedding_id", "corpus", "source_id").distinct()
    vectors = materialise(
        _with_source_asset(all_vectors, events)
        .select("asset_id", "embedding_id")
        .distinct()
    )
    derived_events = events.select(
        F.col("source_doc_id").alias("asset_id"), "event_id"
    ).distinct()
    metrics = (
        derived_events.groupBy("asset_id").agg(F.count("*").alias("n_events")),
        vectors.groupBy("asset_id").agg(F.count("*").alias("n_vectors")),
        _count_sessions_per_asset(vectors, sessions),
    )
    lineage = assets.select("asset_id").distinct()
    for metric in metrics:
        lineage = lineage.join(metric, "asset_id", "left")
    return lineage.fillna(0)


def _count_sessions_per_asset(vectors: DataFrame, sessions: DataFrame) -> DataFrame:
    """Count the distinct sessions that retrieved any of each asset's vectors, and return the latest session time.

    A vector id reused across many assets would cause a many-to-many join with its sessions. To avoid that, sessions
    are grouped by the set of reused ids they retrieved. An asset with one of those ids counts the whole group,
    while any other asset counts only the group's sessions that retrieved an id unique to that asset.
    """
    owners = vectors.groupBy("embedding_id").agg(
        F.when(F.count("*") == 1, F.min("asset_id")).alias("sole_owner")
    )
    is_reused = F.col("sole_owner").isNull()
    retrievals = materialise(
        skew_aware_join(
            explode_retrieved_ids(sessions, "created_at"),
            owners,
            ["embedding_id"],
            "inner",
        )
        .groupBy("session_id", "created_at")
        .agg(
            F.sort_array(F.collect_set(F.when(is_reused, F.col("embedding_id")))).alias(
                "reused_ids"
            ),
            F.collect_set("sole_owner").alias("sole_owners"),
        )
    )
    agg_exprs = F.count("*").alias("n"), F.max("created_at").alias("last")
    owner_counts = (
        retrievals.withColumn("asset_id", F.explode("sole_owners"))
        .groupBy("asset_id", "reused_ids")
        .agg(*agg_exprs)
    )
    group_counts = (
        retrievals.groupBy("reused_ids")
        .agg(*agg_exprs)
        .withColumn("embedding_id", F.explode("reused_ids"))
    )
    return (
        union_all(
            owner_counts,
            skew_aware_join(vectors, group_counts, ["embedding_id"], "inner"),
        )
        .groupBy("asset_id", "reused_ids")
        .agg(F.max("n").alias("n"), F.max("last").alias("last"))
        .groupBy("asset_id")
        .agg(F.sum("n").alias("n_sessions"), F.max("last").alias("last_used_at"))
    )
