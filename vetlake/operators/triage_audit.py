"""Triage audit log metrics: volume, latency, retrieval and follow-up outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vetlake.functions.embeddings import is_valid_embedding
from vetlake.functions.text import is_one_of, normalise_labels, coalesce_array
from vetlake.functions.times import utc_date
from vetlake.operators.groups import (
    SLICE_ROWS,
    skew_aware_join,
    union_all,
    add_lag_lead,
)
from vetlake.operators.lineage import explode_retrieved_ids
from vetlake.schemas import URGENCY_LEVELS

FOLLOW_UP_DAYS = 7
# Alert when more than one in this many sessions has no valid urgency level.
ALERT_ONE_IN = 10


def _deduplicate_sessions(sessions: DataFrame, *columns: Column | str) -> DataFrame:
    return sessions.select("session_id", *columns).distinct()


def compute_audit_stats(sessions: DataFrame) -> DataFrame:
    """Compute session count, mean latency and mean retrieval score per UTC day, model version and raw urgency."""
    day = utc_date(F.col("created_at")).alias("day")
    deduped = _deduplicate_sessions(
        sessions,
        day,
        "model_version",
        "urgency_level",
        "latency_ms",
        "retrieval_score_avg",
    )
    return deduped.groupBy("day", "model_version", "urgency_level").agg(
        F.count("*").alias("n"),
        F.avg("latency_ms").alias("avg_latency_ms"),
        F.avg("retrieval_score_avg").alias("avg_score"),
    )


def compute_latency_percentiles(
    sessions: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate median and tail latency per month and model version, with a relative rank error of ``1 / accuracy``."""
    month = F.trunc(utc_date(F.col("created_at")), "month").alias("month")
    latencies = _deduplicate_sessions(
        sessions.filter(F.col("latency_ms").isNotNull()),
        month,
        "model_version",
        "latency_ms",
    )
    percentiles = (50, 95, 99)
    estimates = F.percentile_approx(
        "latency_ms", [percentile / 100 for percentile in percentiles], accuracy
    )
    return latencies.groupBy("month", "model_version").agg(
        F.count("*").alias("n"),
        *(
            estimates[index].alias(f"p{percentile}_ms")
            for index, percentile in enumerate(percentiles)
        ),
        F.max("latency_ms").alias("max_ms"),
    )


def compute_follow_up_stats(
    sessions: DataFrame, events: DataFrame, days: int = FOLLOW_UP_DAYS
) -> DataFrame:
    """Count sessions followed within ``days`` by any event and by a suggested diagnosis, per model and urgency.

    To avoid joining sessions to individual events, event dates are collected per pet, diagnosis and bucket of
    ``days`` days. Each session looks these up once for any event and once per suggested cause.
    """
    any_event = F.array(F.lit(""))
    join_keys = ["pet_id", "diagnosis", "stretch"]

    def date_bucket(date_column: str) -> Column:
        return F.floor(F.unix_date(date_column) / days)

    event_dates = (
        events.select(
            "pet_id",
            "event_date",
            F.explode(F.concat(any_event, normalise_labels(F.col("diagnoses")))).alias(
                "diagnosis"
            ),
            F.explode(
                F.array(date_bucket("event_date") - 1, date_bucket("event_date"))
            ).alias("stretch"),
        )
        .groupBy(*join_keys)
        .agg(F.collect_set("event_date").alias("dates"))
    )
    day = utc_date(F.col("created_at")).alias("day")
    causes = F.concat(any_event, normalise_labels(F.col("parsed_causes"))).alias(
        "causes"
    )
    session_causes = (
        _deduplicate_sessions(
            sessions, "pet_id", "model_version", "urgency_level", day, causes
        )
        .withColumn("diagnosis", F.explode("causes"))
        .withColumn("stretch", date_bucket("day"))
    )
    day_offsets = F.transform("dates", lambda event_date: F.datediff(event_date, "day"))
    days_to_event = F.array_min(
        F.filter(day_offsets, lambda n_days: n_days.between(0, days))
    )
    is_confirmed = F.col("wait").isNotNull() & (F.col("diagnosis") != "")
    outcomes = (
        skew_aware_join(session_causes, event_dates, join_keys)
        .withColumn("wait", days_to_event)
        .groupBy("session_id", "model_version", "urgency_level")
        .agg(F.min("wait").alias("wait"), F.max(is_confirmed).alias("confirmed"))
    )
    return outcomes.groupBy("model_version", "urgency_level").agg(
        F.count("*").alias("n_sessions"),
        F.count("wait").alias("n_followed"),
        F.count_if("confirmed").alias("n_confirmed"),
        F.avg("wait").alias("avg_days_to_event"),
    )


def audit_retrieval(
    sessions: DataFrame,
    chunks: DataFrame,
    updates: DataFrame,
    slice_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Count each session's retrieved ids by origin (knowledge, own pet, unknown) and list those of other pets.

    Each id is classified against the state of the vector store as of the session time.
    """
    knowledge = chunks.select("embedding_id", F.lit("knowledge").alias("origin"))
    retrieved = skew_aware_join(
        explode_retrieved_ids(sessions, "pet_id", "created_at"),
        knowledge,
        ["embedding_id"],
    )
    versions = updates.filter(is_valid_embedding(F.col("embedding"))).select(
        "embedding_id",
        F.col("updated_at").alias("created_at"),
        "update_id",
        F.struct("pet_id").alias("vector"),
    )
    timeline = union_all(retrieved.filter(F.col("origin").isNull()), versions)
    # Updates have a null session_id, so they sort before sessions with the same timestamp.
    order_by = ["created_at", "session_id", "update_id"]
    with_previous = add_lag_lead(
        timeline, ["embedding_id"], order_by, "vector", slice_rows
    )
    origin = (
        F.when(F.col("previous").isNull(), "unknown")
        .when(F.col("previous.pet_id") == F.col("pet_id"), "own")
        .otherwise("foreign")
    )
    classified = union_all(
        with_previous.filter(F.col("session_id").isNotNull()).withColumn(
            "origin", origin
        ),
        retrieved.filter(F.col("origin").isNotNull()),
        sessions.select("session_id", "pet_id"),
    )
    foreign_ids = F.collect_list(
        F.when(F.col("origin") == "foreign", F.col("embedding_id"))
    )
    return classified.groupBy("session_id", "pet_id").agg(
        F.count_if(F.col("origin") == "knowledge").cast("int").alias("n_knowledge"),
        F.count_if(F.col("origin") == "own").cast("int").alias("n_own"),
        F.count_if(F.col("origin") == "unknown").cast("int").alias("n_unknown"),
        coalesce_array(F.sort_array(foreign_ids)).alias("foreign_ids"),
    )


def compute_knowledge_usage(chunks: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute total and retrieved chunk counts, session counts and last retrieval time per knowledge article."""
    articles = chunks.select("embedding_id", "article_id")
    retrievals = skew_aware_join(
        explode_retrieved_ids(sessions, "urgency_level", "created_at"),
        articles,
        ["embedding_id"],
        "inner",
    )
    session_stats = (
        retrievals.drop("embedding_id")
        .distinct()
        .groupBy("article_id")
        .agg(
            F.count("*").alias("n_sessions"),
            F.count_if(F.col("urgency_level") == "emergency").alias("n_emergencies"),
            F.max("created_at").alias("last_used_at"),
        )
    )
    used_ids = sessions.select(
        F.explode("retrieved_doc_ids").alias("embedding_id"), F.lit(True).alias("used")
    ).distinct()
    chunk_stats = (
        articles.join(used_ids, "embedding_id", "left")
        .groupBy("article_id")
        .agg(F.count("*").alias("n_chunks"), F.count("used").alias("n_chunks_used"))
    )
    return chunk_stats.join(session_stats, "article_id", "left").fillna(0)


def count_sessions_by_window(sessions: DataFrame) -> DataFrame:
    """Count already deduplicated sessions in 24-hour windows sliding every six hours, and add an ``alert`` flag."""
    window_stats = sessions.groupBy(F.window("created_at", "24 hours", "6 hours")).agg(
        F.count("*").alias("n_sessions"),
        F.count_if(F.col("urgency_level") == "emergency").alias("n_emergencies"),
        F.count_if(~is_one_of(F.col("urgency_level"), URGENCY_LEVELS)).alias(
            "n_failed"
        ),
        F.avg("latency_ms").alias("avg_latency_ms"),
    )
    alert = F.col("n_failed") * ALERT_ONE_IN > F.col("n_sessions")
    return window_stats.select(
        F.col("window.start").alias("window_start"), "*", alert.alias("alert")
    ).drop("window")
