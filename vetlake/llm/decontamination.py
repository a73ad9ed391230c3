"""Detect benchmark contamination in a corpus using a set containment join with prefix filtering.

Each window of a benchmark item is a set of shingles, ordered by ascending corpus frequency. A document span can only
reach the containment threshold if it includes one of the first few shingles, the *prefix*. For exact matching, the
prefix is just the rarest shingle. Documents are joined to windows on prefix shingles only. Length and position filters
then prune candidates where the window cannot fit, and the remaining candidates are verified word by word.

To avoid a join input row for every word in the corpus, tasks first pass shingles through a fixed-size Bloom filter. It
has no false negatives, so it reduces work without changing the results, regardless of benchmark size.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vetlake.functions.binding import let
from vetlake.llm.corpus import (
    Columns,
    digest,
    select_id_and_text,
    map_texts,
    stored_steps,
    join_text_results,
)
from vetlake.llm.words import (
    ALPHANUMERIC_PATTERN,
    TokenizedTexts,
    gram_hashes,
    lists,
    positions_within_groups,
)
from vetlake.operators.groups import skew_aware_join
from vetlake.sources.scratch import materialise

# The Bloom filter has 2 ** 20 cells of 64 bits each (8 MiB).
_CELL_BITS = 20

_PROBES_TYPE = "array<struct<shingle: bigint, position: bigint, excerpt: string, excerpt_start: bigint>>"


class _BloomFilter(NamedTuple):
    """A blocked Bloom filter of shingle hashes (two bits per shingle in one cell), plus shingle lengths in words."""

    cells: Broadcast[np.ndarray]
    lengths: list[int]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    containment: float = 1.0,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, matched ``passages`` and their ``item_ids`` for each row of ``docs``.

    ``benchmark`` has ``item_id`` and ``text`` columns. Words are runs of ASCII letters, digits and non-ASCII
    characters, compared ignoring ASCII case. A window is ``window_words`` consecutive words of an item, or the whole
    item if it is shorter. A window matches a document span of the same length when at least a ``containment`` fraction
    of its shingles appear at the same offsets, so the default requires an exact match. ``n_hit`` counts the words
    covered by any match. ``passages`` are the contiguous ranges of those words, as zero-based word positions
    (``start`` inclusive, ``stop`` exclusive).

    Null and empty texts have no words, in both documents and items, and long texts are never truncated. Each row's
    result depends only on its text, even if its ``doc_id`` is null or duplicated. ``item_ids`` are distinct and sorted
    ascending; an item with a null id still matches but is not listed. An empty benchmark matches nothing, and an empty
    corpus returns an empty result.
    """
    scanned_docs, hits = _scan_documents(
        docs, benchmark, window_words, shingle_words, containment
    )
    return skew_aware_join(scanned_docs.drop("probes"), hits, ["digest"]).selectExpr(
        "doc_id",
        "n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(passages, array()) AS passages",
        "coalesce(item_ids, array()) AS item_ids",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
    containment: float = 1.0,
) -> DataFrame:
    """Drop the rows in which ``find_contamination`` finds a match, preserving all input columns."""
    _, hits = _scan_documents(docs, benchmark, window_words, shingle_words, containment)
    return (
        join_text_results(docs, hits.select("digest", "n_hit"))
        .filter("n_hit IS NULL")
        .select("row.*")
    )


def _scan_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    shingle_words: int,
    containment: float,
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames: one narrow row per document, and the aggregated hits per distinct text."""
    if not 1 <= shingle_words <= window_words or not 0 < containment <= 1:
        raise ValueError(
            "shingle_words must be from 1 to window_words, and containment above 0 and at most 1"
        )
    docs = select_id_and_text(docs)
    item_windows = materialise(
        _build_benchmark_windows(benchmark, window_words, shingle_words, containment)
    )
    windows = item_windows.drop("item_id").distinct()
    with stored_steps(docs.sparkSession) as checkpoint:
        shingles = checkpoint(
            map_texts(
                windows,
                _compute_window_shingles,
                "window binary, offset int, shingle bigint, length int",
            )
        )
        count_fn = partial(_count_shingles, sieve=_build_bloom_filter(shingles))
        shingle_counts = (
            map_texts(docs.select("text"), count_fn, "shingle bigint, n bigint")
            .groupBy("shingle")
            .sum("n")
        )
        prefixes = checkpoint(
            _select_prefix_shingles(
                windows, shingles, shingle_counts.toDF("shingle", "n")
            )
        )

        probe_fn = partial(
            _extract_probes,
            sieve=_build_bloom_filter(prefixes),
            window_words=window_words,
            shingle_words=shingle_words,
        )
        output_ddl = (
            f"doc_id bigint, digest binary, n_words bigint, probes {_PROBES_TYPE}"
        )
        scanned_docs = materialise(
            map_texts(docs.select("*", digest()), probe_fn, output_ddl)
        )
        occurrences = materialise(_verify_occurrences(scanned_docs, prefixes))
    return scanned_docs, _aggregate_hits(occurrences, item_windows)


def _words(text: str) -> Column:
    lowercased = F.translate(
        text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return F.regexp_extract_all(lowercased, F.lit(ALPHANUMERIC_PATTERN), 0)


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int, containment: float
) -> DataFrame:
    """Return one row per item window, with its ``width`` in words, shingle ``length`` and ``needed`` match count."""
    items = benchmark.select("item_id", _words("text").alias("words")).filter(
        "size(words) > 0"
    )
    window_starts = items.selectExpr(
        "*",
        f"explode(sequence(1, greatest(size(words) - {window_words} + 1, 1))) AS start",
    )
    windows = window_starts.selectExpr(
        "item_id",
        f"concat_ws(' ', slice(words, start, {window_words})) AS text",
        f"least(size(words), {window_words}) AS width",
        f"least(size(words), {shingle_words}) AS length",
    )
    min_matches = F.ceil(F.round(F.expr("width - length + 1") * containment, 9))
    return windows.select("*", digest().alias("window"), min_matches.alias("needed"))


def _compute_window_shingles(windows: pa.RecordBatch) -> Columns:
    words = TokenizedTexts(windows["text"], ALPHANUMERIC_PATTERN)
    lengths = windows["length"].to_numpy()
    n_shingles = words.counts - lengths + 1
    window_indices = np.repeat(np.arange(len(windows)), n_shingles)
    offsets = positions_within_groups(n_shingles)
    hashes = words.hashes()
    shingles = np.empty(len(window_indices), np.uint64)
    for length in set(lengths.tolist()):
        length_mask = lengths[window_indices] == length
        shingles[length_mask] = gram_hashes(hashes, length)[
            (words.bounds[window_indices] + offsets)[length_mask]
        ]
    return {
        "window": windows["window"].take(window_indices),
        "offset": offsets,
        "shingle": shingles.view(np.int64),
        "length": lengths[window_indices],
    }


def _build_bloom_filter(shingles: DataFrame) -> _BloomFilter:
    bitmask = F.expr(
        "shiftleft(1L, int(shingle & 63)) | shiftleft(1L, int(shiftright(shingle, 6) & 63))"
    )
    nonzero_cells = (
        shingles.groupBy(F.shiftrightunsigned("shingle", 64 - _CELL_BITS))
        .agg(F.bit_or(bitmask))
        .toArrow()
    )
    cells = np.zeros(1 << _CELL_BITS, np.uint64)
    cells[nonzero_cells[0].to_numpy()] = nonzero_cells[1].to_numpy().view(np.uint64)
    lengths = [row.length for row in shingles.select("length").distinct().collect()]
    return _BloomFilter(
        shingles.sparkSession.sparkContext.broadcast(cells), lengths or [1]
    )


def _filter_shingles(
    words: TokenizedTexts, sieve: _BloomFilter
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each shingle length, yield the start indices, hashes and lengths of shingles that pass the Bloom filter."""
    hashes = words.hashes()
    for length in sieve.lengths:
        shingles = gram_hashes(hashes, length)
        cells = sieve.cells.value[(shingles >> (64 - _CELL_BITS)).view(np.int64)]
        starts = np.flatnonzero(
            (cells >> (shingles & 63)) & (cells >> (shingles >> 6 & 63)) & 1
        )
        starts = starts[starts + length <= words.bounds[words.text_of(starts) + 1]]
        yield starts, shingles[starts].view(np.int64), np.full(len(starts), length)


def _count_shingles(batch: pa.RecordBatch, sieve: _BloomFilter) -> Columns:
    candidates = _filter_shingles(
        TokenizedTexts(pc.ascii_lower(batch["text"]), ALPHANUMERIC_PATTERN), sieve
    )
    shingles, counts = np.unique(
        np.concatenate([shingles for _, shingles, _ in candidates]), return_counts=True
    )
    return {"shingle": shingles, "n": counts}


def _select_prefix_shingles(
    windows: DataFrame, shingles: DataFrame, shingle_counts: DataFrame
) -> DataFrame:
    """Select each window's rarest shingles, one more than the number of mismatches allowed.

    Shingles absent from the corpus count towards the prefix but are dropped, since they cannot match.
    """
    rank = F.row_number().over(
        Window.partitionBy("window").orderBy(
            F.asc_nulls_first("n"), "shingle", "offset"
        )
    )
    ranked = (
        skew_aware_join(shingles.drop("length"), shingle_counts, ["shingle"])
        .withColumn("rank", rank)
        .join(windows, "window")
    )
    return ranked.filter("n > 0 AND rank <= (width - length + 1) - needed + 1").drop(
        "n", "rank"
    )


def _extract_probes(
    batch: pa.RecordBatch, sieve: _BloomFilter, window_words: int, shingle_words: int
) -> Columns:
    """Extract each document's candidate prefix shingles, with enough surrounding context to verify a window."""
    words = TokenizedTexts(pc.ascii_lower(batch["text"]), ALPHANUMERIC_PATTERN)
    starts, shingles, lengths = map(
        np.concatenate, zip(*_filter_shingles(words, sieve))
    )
    order = np.argsort(starts)
    starts = starts[order]
    shingles = shingles[order]
    lengths = lengths[order]
    doc_indices = words.text_of(starts)
    context_words = np.where(lengths == shingle_words, window_words - shingle_words, 0)
    excerpt_starts = np.maximum(starts - context_words, words.bounds[doc_indices])
    excerpt_stops = np.minimum(
        starts + lengths + context_words, words.bounds[doc_indices + 1]
    )
    probes = {
        "shingle": shingles,
        "position": starts - words.bounds[doc_indices],
        "excerpt": words.passages(excerpt_starts, excerpt_stops - 1),
        "excerpt_start": excerpt_starts - words.bounds[doc_indices],
    }
    return {
        "doc_id": batch["doc_id"],
        "digest": batch["digest"],
        "n_words": words.counts,
        "probes": lists(probes, np.bincount(doc_indices, minlength=len(batch))),
    }


def _verify_occurrences(scanned_docs: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Verify candidates word by word and return the distinct ``(digest, window, start, width)`` of the matches."""
    candidates = scanned_docs.selectExpr("digest", "n_words", "inline(probes)").join(
        prefixes, "shingle"
    )
    in_bounds_candidates = candidates.withColumn(
        "start", F.expr("position - offset")
    ).filter("width <= n_words AND start BETWEEN 0 AND n_words - width")
    excerpt_words = F.regexp_extract_all("excerpt", F.lit(ALPHANUMERIC_PATTERN), 0)
    span_words = F.slice(
        excerpt_words, F.expr("int(start - excerpt_start + 1)"), "width"
    )

    def count_matching_shingles(word_matches: Column) -> Column:
        starts = F.expr("sequence(1, width - length + 1)")
        return F.size(
            F.filter(
                starts,
                lambda start: ~F.array_contains(
                    F.slice(word_matches, start, "length"), False
                ),
            )
        )

    n_matches = let(
        F.zip_with(span_words, F.split("text", " "), lambda left, right: left == right),
        count_matching_shingles,
    )
    return (
        in_bounds_candidates.filter(n_matches >= F.col("needed"))
        .select("digest", "window", "start", "width")
        .distinct()
    )


def _aggregate_hits(found: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Aggregate verified occurrences into ``n_hit``, ``passages`` and ``item_ids`` for each matched text."""
    hit_positions = found.groupBy("digest").agg(
        F.expr(
            "sort_array(array_distinct(flatten(collect_set(sequence(start, start + width - 1))))) AS hit"
        )
    )
    item_ids = (
        found.select("digest", "window")
        .distinct()
        .join(item_windows.select("window", "item_id"), "window")
        .groupBy("digest")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    return hit_positions.join(item_ids, "digest", "left").selectExpr(
        "digest",
        "bigint(size(hit)) AS n_hit",
        """zip_with(
            filter(hit, (word, i) -> get(hit, i - 1) IS DISTINCT FROM word - 1),
            filter(hit, (word, i) -> get(hit, i + 1) IS DISTINCT FROM word + 1),
            (first, last) -> named_struct('start', first, 'stop', last + 1)
        ) AS passages""",
        "item_ids",
    )
