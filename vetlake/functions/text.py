"""Column helpers for label normalisation, tokenisation and text chunking."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_text(text: Column) -> Column:
    """Return whether ``text`` is neither null nor empty. Never null."""
    return text.isNotNull() & (text != "")


def is_one_of(value: Column, allowed: Sequence[str]) -> Column:
    """Return whether ``value`` exactly matches one of ``allowed``. Never null."""
    return value.isNotNull() & value.isin(*allowed)


def translate(value: Column, mapping: Mapping[str, object]) -> Column:
    """Look up ``value`` in ``mapping``, returning null if it is missing."""
    lookup_map = F.create_map(
        *(F.lit(item) for entry in mapping.items() for item in entry)
    )
    return F.try_element_at(lookup_map, value)


def normalised(label: Column) -> Column:
    """Trim and lowercase a free-text label so that case and spacing variants compare equal."""
    return F.lower(F.trim(label))


def coalesce_array(items: Column) -> Column:
    """Replace a null array with an empty one."""
    return F.coalesce(items, F.array())


def normalise_labels(labels: Column) -> Column:
    """Normalise, deduplicate and sort an array of labels, dropping null and empty ones. Never null."""
    return coalesce_array(
        F.sort_array(
            F.array_distinct(F.filter(F.transform(labels, normalised), has_text))
        )
    )


def join_non_empty(*parts: Column) -> Column:
    """Join ``parts`` with single spaces, skipping null and empty values."""
    return F.concat_ws(" ", F.array_remove(F.array(*parts), ""))


def words(text: Column) -> Column:
    """Lowercase ``text`` and tokenise it into maximal runs of Unicode letters and decimal digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]+"), 0)


def word_bigrams(tokens: Column) -> Column:
    """Join each token with the next to form bigrams. The last token is emitted as a unigram."""
    return F.transform(
        tokens, lambda word, index: F.concat_ws(" ", word, F.get(tokens, index + 1))
    )


def chunk_text(text: Column, size: int, overlap: int) -> Column:
    """Split ``text`` into chunks of ``size`` code points, each overlapping the previous chunk by ``overlap``.

    The regex scans the text once, whereas a ``substring`` per chunk would rescan from the start each time.
    A final chunk that would contain only overlap is dropped.
    """
    if not 0 <= overlap < size:
        raise ValueError(
            f"overlap must be at least 0 and less than the chunk size {size}, not {overlap}"
        )
    stride = size - overlap
    chunks = F.regexp_extract_all(
        text, F.lit(f"(?s)(?=(.{{1,{size}}})).{{1,{stride}}}"), 1
    )
    n_chunks = F.greatest(F.ceil((F.length(text) - overlap) / stride), F.lit(1)).cast(
        "int"
    )
    return F.slice(chunks, 1, n_chunks)
