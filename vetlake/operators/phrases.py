"""Free-text photo search, using the catalogue's own tags and places as the vocabulary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetlake.functions.embeddings import is_valid_embedding
from vetlake.functions.periods import parse_period
from vetlake.functions.text import (
    normalise_labels,
    normalised,
    coalesce_array,
    word_bigrams,
    words,
)
from vetlake.functions.times import utc_date
from vetlake.operators.groups import skew_aware_join, union_all
from vetlake.operators.learning import compute_mean_embeddings, train_photo_tagger
from vetlake.operators.photos import get_embedded_photos, search_photos
from vetlake.sources.scratch import materialise


def parse_search_phrases(
    requests: DataFrame, assets: DataFrame, updates: DataFrame
) -> DataFrame:
    """Parse each photo search into ``scene``, ``place``, ``taken_from``, ``taken_to`` and ``embedding``.

    The scene is the list of known tags in the phrase, and the place is the longest matching known location. The
    embedding is the mean direction of the photos with those tags, so it also matches untagged photos of the
    same scene. Only a phrase with no known tag falls back to its text embedding.
    """
    phrases = (
        requests.filter(F.col("kind") == "photo")
        .select(
            "request_id",
            "pet_id",
            "created_at",
            "embedding",
            words(F.col("query_text")).alias("words"),
        )
        .dropDuplicates(["request_id"])
        .withColumn("phrase", F.array_join("words", " "))
    )
    photos = get_embedded_photos(assets, updates, "auto_tags").withColumn(
        "tags", normalise_labels(F.col("auto_tags"))
    )
    places = (
        assets.select(normalised(F.col("location")).alias("place")).dropna().distinct()
    )
    matches = materialise(
        _match_vocabulary(phrases, union_all(train_photo_tagger(photos), places))
    )

    entities = matches.groupBy("request_id").agg(
        F.sort_array(F.collect_set("tag")).alias("scene"),
        F.max(F.struct(F.length("place"), "place"))["place"].alias("place"),
    )
    scene_embeddings = compute_mean_embeddings(
        matches.dropna(subset="tag"), "request_id"
    )
    return (
        phrases.join(entities, "request_id", "left")
        .join(
            scene_embeddings.withColumnRenamed("embedding", "direction"),
            "request_id",
            "left",
        )
        .withColumn(
            "period", parse_period(F.col("phrase"), utc_date(F.col("created_at")))
        )
        .select(
            "request_id",
            "pet_id",
            coalesce_array(F.col("scene")).alias("scene"),
            "place",
            "period.*",
            F.coalesce("direction", "embedding").alias("embedding"),
        )
    )


def _match_vocabulary(phrases: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Find whole-word matches of tags and places in each phrase, using a term's first two words as the join key."""
    tokenised = vocabulary.withColumn("term", words(F.coalesce("tag", "place")))
    terms = tokenised.withColumn("opening", F.array_join(F.slice("term", 1, 2), " "))
    bigrams = word_bigrams(F.col("words"))
    ngrams = phrases.select(
        "request_id",
        "phrase",
        F.explode(F.array_union("words", bigrams)).alias("opening"),
    )
    contains_term = F.format_string(" %s ", "phrase").contains(
        F.format_string(" %s ", F.array_join("term", " "))
    )
    return (
        skew_aware_join(ngrams, terms, ["opening"], "inner")
        .filter(contains_term)
        .select("request_id", "tag", "place", "embedding")
    )


def search_by_phrase(
    requests: DataFrame, assets: DataFrame, updates: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top ``k`` photos for each search, with its parsed phrase. The request's filter columns are ignored."""
    parsed = materialise(parse_search_phrases(requests, assets, updates))
    searches = parsed.filter(is_valid_embedding(F.col("embedding"))).withColumn(
        "tag", F.lit(None).cast("string")
    )
    return parsed.drop("pet_id", "embedding").join(
        search_photos(searches, assets, updates, k), "request_id"
    )
