"""Embedding validation, and word-count embeddings that need no model."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from vetlake.functions.binding import let
from vetlake.functions.text import join_non_empty, words
from vetlake.schemas import EMBEDDING_SIZE

# Maximum number of characters of record text included in an event's embedding. Chunking covers the full text.
MAX_EMBEDDED_RECORD_CHARS = 2000


class Embedder(NamedTuple):
    """A text embedding function, and the name used to store its vectors separately from other embedders' vectors."""

    name: str
    embed: Callable[[Column], Column]


def refusal_reason(embedding: Column) -> Column:
    """Return the reason an embedding is invalid for similarity search, or null if it is valid."""
    is_finite = F.forall(embedding, lambda element: F.abs(element) < float("inf"))
    has_null = F.exists(embedding, lambda element: element.isNull())
    return (
        F.when(embedding.isNull(), "missing")
        .when(F.size(embedding) != EMBEDDING_SIZE, "wrong_size")
        .when(
            ~is_finite.eqNullSafe(True),
            F.when(has_null, "null_element").otherwise("not_finite"),
        )
        .when(F.forall(embedding, lambda element: element == 0), "all_zero")
    )


def is_valid_embedding(embedding: Column) -> Column:
    """Return whether an embedding has exactly 64 finite elements that are not all zero. Never null."""
    return refusal_reason(embedding).isNull()


def build_event_text(title: Column, diagnoses: Column, record_text: Column) -> Column:
    """Build the text to embed for an event from its title, diagnoses and truncated record text."""
    return join_non_empty(
        title,
        F.array_join(diagnoses, " "),
        F.substring(record_text, 1, MAX_EMBEDDED_RECORD_CHARS),
    )


def has_word(text: Column) -> Column:
    """Return whether ``text`` contains a letter or digit, and so can be embedded."""
    return text.rlike(r"[\p{L}\p{Nd}]")


def word_count_vector(text: Column) -> Column:
    """Return the L2-normalised word counts of ``text`` in 64 hash buckets, or null if it has no words.

    This is feature hashing (Weinberger et al., 2009). It measures word overlap rather than semantic
    similarity, so these vectors must not be compared with model embeddings.
    """

    def hash_to_bucket(word: Column) -> Column:
        return (
            F.conv(F.substring(F.md5(word), 1, 8), 16, 10).cast("bigint")
            % EMBEDDING_SIZE
        )

    def count_buckets(bucket_chars: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.lit(EMBEDDING_SIZE - 1)),
            lambda bucket: (
                F.octet_length(bucket_chars)
                - F.octet_length(F.replace(bucket_chars, F.char(bucket)))
            ).cast("double"),
        )

    def l2_normalise(counts: Column) -> Column:
        l2_norm = F.sqrt(
            F.aggregate(counts, F.lit(0.0), lambda acc, count: acc + count * count)
        )
        return let(
            l2_norm,
            lambda norm: F.when(
                norm > 0,
                F.transform(counts, lambda count: (count / norm).cast("float")),
            ),
        )

    # Encode each word's bucket as one character, so counting a bucket is a byte scan with no shuffle or per-word lambda.
    bucket_chars = F.array_join(
        F.transform(words(text), lambda word: F.char(hash_to_bucket(word))), ""
    )
    return let(let(bucket_chars, count_buckets), l2_normalise)


WORD_COUNT_EMBEDDER = Embedder("word_counts", word_count_vector)
