"""Retrieval-augmented triage (Lewis et al., 2020): builds prompts and audit rows from symptom questions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetlake.functions.binding import expand_struct
from vetlake.functions.embeddings import is_valid_embedding
from vetlake.functions.prompts import parse_triage_reply, build_triage_prompt
from vetlake.functions.text import has_text, coalesce_array
from vetlake.operators.groups import skew_aware_join, union_all
from vetlake.operators.similarity import knn_search, knn_search_in_scope
from vetlake.operators.tiles import with_scope_sizes
from vetlake.operators.vectors import get_current_vectors


def prepare_triage_questions(requests: DataFrame) -> DataFrame:
    """Deduplicate triage requests and rename their columns to match the audit log."""
    questions = requests.filter(F.col("kind") == "triage").dropDuplicates(
        ["request_id"]
    )
    renamed = questions.withColumnsRenamed(
        {"request_id": "session_id", "query_text": "user_query"}
    )
    return renamed.drop("kind", "taken_from", "taken_to", "tag", "place")


def photo_questions(
    raw_questions: DataFrame, assets: DataFrame, updates: DataFrame
) -> DataFrame:
    """Prepare photo questions like ``prepare_triage_questions``, using the photo's vector as the embedding.

    ``photo_status`` is ``no_photo`` if the asset is not a photo of the same pet, ``no_vector`` if it has no current
    vector, and ``ok`` otherwise. The storage URI is added to ``user_query`` only for the pet's own photos.
    """
    photos = (
        assets.filter("asset_type = 'photo'")
        .select("asset_id", "pet_id", "storage_uri", "embedding_id")
        .distinct()
    )
    with_photos = skew_aware_join(
        raw_questions.dropDuplicates(["question_id"]), photos, ["asset_id", "pet_id"]
    )
    photo_updates = skew_aware_join(
        updates,
        with_photos.select("embedding_id").distinct(),
        ["embedding_id"],
        "left_semi",
    )
    status = (
        F.when(F.isnull("storage_uri"), "no_photo")
        .when(F.isnull("embedding"), "no_vector")
        .otherwise("ok")
    )
    user_query = F.concat_ws(
        "\n",
        F.concat(F.lit("Photo: "), "storage_uri"),
        F.nullif("query_text", F.lit("")),
    )
    questions = skew_aware_join(
        with_photos, get_current_vectors(photo_updates, "embedding"), ["embedding_id"]
    ).withColumns(
        {
            "session_id": F.col("question_id").cast("string"),
            "user_query": user_query,
            "photo_status": status,
        }
    )
    return questions.drop("question_id", "query_text", "storage_uri", "embedding_id")


def to_search_queries(questions: DataFrame) -> DataFrame:
    """Convert questions with a valid embedding to vector search queries."""
    valid_questions = questions.filter(is_valid_embedding(F.col("embedding")))
    return valid_questions.select(
        F.col("session_id").alias("query_id"), "pet_id", "embedding"
    )


def get_knowledge_vectors(chunks: DataFrame) -> DataFrame:
    return chunks.filter(is_valid_embedding(F.col("embedding"))).select(
        "embedding_id", "embedding"
    )


def search_knowledge(questions: DataFrame, chunks: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` knowledge chunks most similar to each question, using exact search."""
    return knn_search(to_search_queries(questions), get_knowledge_vectors(chunks), k)


def search_history(
    questions: DataFrame,
    updates: DataFrame,
    events: DataFrame,
    k: int = 5,
    ties_by: Sequence[str] = (),
) -> DataFrame:
    """Return the ``k`` most similar event vectors from the same pet for each question, using exact search.

    Ownership comes from the event, never from the vector's own ``pet_id``, which may be wrong.
    Ties are broken by the event columns in ``ties_by``, then by ``embedding_id``.
    """
    records = events.select(*ties_by, "event_id", "pet_id").distinct()
    queries, records = with_scope_sizes(
        to_search_queries(questions), records, ["pet_id"]
    )
    vectors = get_current_vectors(updates, "corpus", "source_id", "embedding").filter(
        F.col("corpus") == "event"
    )
    history = skew_aware_join(
        vectors.withColumnRenamed("source_id", "event_id"),
        records,
        ["event_id"],
        "inner",
    )
    candidates = history.select(
        *ties_by, "embedding_id", *records.drop(*ties_by).columns, "embedding"
    )
    return knn_search_in_scope(queries, candidates, k, ["pet_id"])


def assemble_context(
    questions: DataFrame,
    chunks: DataFrame,
    updates: DataFrame,
    events: DataFrame,
    k: int = 5,
    ties_by: Sequence[str] = (),
) -> DataFrame:
    """Add each question's retrieved context (``k`` knowledge chunks, then ``k`` of the pet's records) and prompt.

    The new columns are ``retrieved_doc_ids``, ``context_texts``, ``retrieval_score_avg`` and ``augmented_prompt``.
    Texts are joined after ranking to avoid shuffling them with the vectors. ``questions`` is read several times.
    """
    chunk_texts = chunks.select("embedding_id", F.col("chunk_text").alias("text"))
    record_text = F.concat_ws(
        " ", "title", F.when(has_text(F.col("description")), F.col("description"))
    )
    relevant_events = skew_aware_join(
        events, questions.select("pet_id").distinct(), ["pet_id"], "left_semi"
    )
    record_texts = relevant_events.select(
        "event_id", record_text.alias("text")
    ).dropDuplicates(["event_id"])
    knowledge = skew_aware_join(
        search_knowledge(questions, chunks, k), chunk_texts, ["embedding_id"]
    )
    history = skew_aware_join(
        search_history(questions, updates, events, k, ties_by),
        record_texts,
        ["event_id"],
    )
    hits = union_all(
        knowledge.withColumn("section", F.lit(1)),
        history.withColumn("section", F.lit(2)),
    )
    retrieved = hits.groupBy(F.col("query_id").alias("session_id")).agg(
        F.sort_array(
            F.collect_list(F.struct("section", "rank", "embedding_id", "text"))
        ).alias("hits"),
        F.avg("score").alias("retrieval_score_avg"),
    )
    texts = coalesce_array(F.col("hits.text"))
    with_context = questions.join(retrieved, "session_id", "left").withColumns(
        {
            "retrieved_doc_ids": coalesce_array(F.col("hits.embedding_id")),
            "context_texts": texts,
            "augmented_prompt": build_triage_prompt(F.col("user_query"), texts),
        }
    )
    return with_context.drop("hits", "embedding")


def split_retrieved_sources(sessions: DataFrame, assets: DataFrame) -> DataFrame:
    """Split each session's retrieved ids into ``source_doc_ids`` (asset ids) and ``knowledge_ids``, keeping order."""
    hits = sessions.select(
        "session_id", F.posexplode("retrieved_doc_ids").alias("place", "embedding_id")
    )
    resolved = skew_aware_join(
        hits.distinct(),
        assets.select("embedding_id", "asset_id").distinct(),
        ["embedding_id"],
    )
    sorted_hits = F.sort_array(
        F.collect_list(F.struct("place", "embedding_id", "asset_id"))
    )
    with_hits = sessions.join(
        resolved.groupBy("session_id").agg(sorted_hits.alias("hits")),
        "session_id",
        "left",
    )
    knowledge_ids = F.filter("hits", lambda hit: hit["asset_id"].isNull())[
        "embedding_id"
    ]
    return with_hits.withColumns(
        {
            "knowledge_ids": coalesce_array(knowledge_ids),
            "source_doc_ids": coalesce_array(F.array_compact("hits.asset_id")),
        }
    ).drop("hits")


def parse_answers(questions: DataFrame) -> DataFrame:
    """Parse each ``model_response`` and add its ``status``, urgency, causes and action."""
    return questions.select(
        "*", expand_struct(parse_triage_reply(F.col("model_response")))
    )
