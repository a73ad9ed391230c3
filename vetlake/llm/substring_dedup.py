"""Substring deduplication: remove long passages found in earlier documents by compacting a word-level de Bruijn graph.

Every window of ``k`` words is an edge from its first ``k - 1`` words to its last ``k - 1``, so a text is a walk.

1. Identical windows always share a minimiser, so corpus-wide minimiser counts identify the candidate spans of each walk
   that may be duplicated. Only those spans are added to the graph.
2. A node is a *junction* unless all walks through it have the same predecessor and the same successor. Joining the
   junctions to the walks splits them into *unitigs*, the maximal non-branching paths. All occurrences of a passage are
   split at the same nodes, so a path of any length is compacted in one step.
3. Each unitig's text is reconstructed from its word offsets. Occurrences match only if their text matches, so a node
   hash collision cannot remove a word. The first occurrence is the source of all later ones.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetlake.llm.census import BLOCK_BYTES, CountLookup, map_with_counts
from vetlake.llm.corpus import (
    Columns,
    digest,
    select_id_and_text,
    map_texts,
    split_words,
    stored_steps,
    join_text_results,
)
from vetlake.llm.words import (
    NON_WHITESPACE_PATTERN,
    TokenizedTexts,
    gram_hashes,
    lists,
    splitmix64_mix,
    concat_ranges,
    run_start_mask,
    sliding_window_min,
)
from vetlake.operators.groups import skew_aware_join
from vetlake.sources.scratch import materialise

_SPANS_TYPE = "array<struct<start: bigint, stop: bigint, source_id: bigint, source_start: bigint>>"
_RESULT_SCHEMA = f"doc_id bigint, text string, n_words bigint, n_removed bigint, removed {_SPANS_TYPE}"


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 50, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller ``doc_id``.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed`` and the ``removed``
    spans.

    Words are split on ASCII whitespace. A word and its trailing whitespace are removed if the word is in a window whose
    word sequence also occurs in an earlier document. Windows are matched against the original input. Each span has
    zero-based word offsets (``start`` inclusive, ``stop`` exclusive) and the location of its first occurrence
    (``source_id``, ``source_start``). Adjacent spans may overlap.

    Null texts, empty texts and texts shorter than a window are unchanged. Long texts are searched in full. Repeats
    within one ``doc_id`` are kept, so duplicate rows get identical results. A row with a null ``doc_id`` has no order
    relative to other rows: it is left unchanged and is never a source. Empty input returns an empty result.
    """
    if window_words < 2:
        raise ValueError("window_words must be at least 2")
    docs = select_id_and_text(docs)
    candidates_df = map_with_counts(
        docs,
        partial(_get_run_minimisers, k=window_words),
        partial(_find_candidate_spans, k=window_words),
        "digest binary, start bigint, nodes array<bigint>, passage string",
        block_bytes,
    )
    with stored_steps(docs.sparkSession) as checkpoint:
        owners_df = checkpoint(
            docs.groupBy(digest()).agg(
                F.min("doc_id").alias("owner"), F.max("doc_id").alias("last_copy")
            )
        )
        walks_df = checkpoint(
            candidates_df.withColumn("walk", F.monotonically_increasing_id())
        )
        unitigs_df = _build_unitigs(
            walks_df, checkpoint(_find_junction_steps(walks_df)), window_words
        )
        spans_df = _find_duplicate_spans(
            checkpoint(unitigs_df.join(owners_df.dropna().drop("last_copy"), "digest"))
        )
        duplicates_df = materialise(
            owners_df.join(spans_df, "digest", "left").filter(
                "owner < last_copy OR spans IS NOT NULL"
            )
        )

    full_text_span = F.expr("array((0, octet_length(row.text), owner, 0))").cast(
        _SPANS_TYPE
    )
    removed_spans = F.when(F.expr("row.doc_id > owner"), full_text_span).when(
        F.expr("row.doc_id = owner"), F.col("spans")
    )
    annotated_df = join_text_results(docs, duplicates_df).select(
        "row.*", removed_spans.alias("removed")
    )
    return map_texts(
        annotated_df, partial(_remove_spans, k=window_words), _RESULT_SCHEMA
    )


def _compute_minimisers(
    words: TokenizedTexts, hashes: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each window's start index and minimiser (its smallest n-gram hash, remixed), and window counts per text."""
    ngram_size = k // 3 + 1
    window_starts, window_counts = words.windows(k)
    min_hashes = sliding_window_min(
        gram_hashes(hashes, ngram_size), k - ngram_size + 1
    )[window_starts]
    return window_starts, splitmix64_mix(min_hashes), window_counts


def _get_run_minimisers(texts: pa.Array, k: int) -> np.ndarray:
    words = TokenizedTexts(texts, NON_WHITESPACE_PATTERN)
    _, minimisers, window_counts = _compute_minimisers(words, words.hashes(), k)
    return minimisers[run_start_mask(minimisers, window_counts)]


def _find_candidate_spans(
    block: pa.RecordBatch, count_of: CountLookup, k: int
) -> Columns:
    """Return the maximal runs of windows whose minimisers occur elsewhere, each with its node hashes and text."""
    words = TokenizedTexts(block["text"], NON_WHITESPACE_PATTERN)
    hashes = words.hashes()
    starts, minimisers, window_counts = _compute_minimisers(words, hashes, k)
    is_repeated = count_of(minimisers) > 1
    run_starts = np.flatnonzero(run_start_mask(is_repeated, window_counts))
    n_edges = np.diff(run_starts, append=len(is_repeated))[is_repeated[run_starts]]
    starts = starts[run_starts[is_repeated[run_starts]]]
    text_indices = words.text_of(starts)
    span_word_hashes = hashes[concat_ranges(starts, n_edges + k - 1)]
    nodes = gram_hashes(span_word_hashes, k - 1)[
        concat_ranges(np.cumsum(n_edges + k - 1) - (n_edges + k - 1), n_edges + 1)
    ]
    return {
        "digest": block["digest"].take(text_indices),
        "start": starts - words.bounds[text_indices],
        "nodes": lists(nodes.view(np.int64), n_edges + 1),
        "passage": words.passages(starts, starts + n_edges + k - 2),
    }


def _find_junction_steps(walks_df: DataFrame) -> DataFrame:
    """Return the ``steps`` at which each ``walk`` visits a junction.

    Nodes shared by many walks are partially aggregated within each task.
    """
    visits_df = walks_df.selectExpr(
        "walk", "nodes", "posexplode(nodes) AS (step, node)"
    )
    neighbour_hash = F.expr(
        "xxhash64(coalesce(get(nodes, step - 1), 0), coalesce(get(nodes, step + 1), 0))"
    )
    junctions_df = (
        visits_df.groupBy("node")
        .agg((F.min(neighbour_hash) != F.max(neighbour_hash)).alias("branches"))
        .filter("branches")
    )
    junction_visits_df = skew_aware_join(
        visits_df.drop("nodes"),
        junctions_df.hint("shuffle_hash"),
        ["node"],
        "left_semi",
    )
    return junction_visits_df.groupBy("walk").agg(F.collect_list("step").alias("steps"))


def _build_unitigs(
    walks_df: DataFrame, junction_steps_df: DataFrame, k: int
) -> DataFrame:
    """Return one row per unitig occurrence: document ``digest``, ``start``, ``stop`` and content hash (``spelling``)."""
    split_points = F.expr(
        "sort_array(array_union(coalesce(steps, array()), array(0, size(nodes) - 1)))"
    )
    split_walks_df = walks_df.join(
        junction_steps_df.hint("merge"), "walk", "left"
    ).select(
        "digest",
        "start",
        split_words("passage").alias("words"),
        split_points.alias("cuts"),
    )
    paths_df = split_walks_df.selectExpr(
        "*", "posexplode(slice(cuts, 2, size(cuts))) AS (n, last)"
    ).selectExpr(
        "digest",
        "start",
        "words",
        "cuts[n] AS first",
        f"last - cuts[n] + {k - 1} AS length",
    )
    return paths_df.select(
        "digest",
        F.expr("start + first").alias("start"),
        F.expr("start + first + length").alias("stop"),
        digest(F.expr("concat_ws(' ', slice(words, first + 1, length))")).alias(
            "spelling"
        ),
    )


def _find_duplicate_spans(unitigs_df: DataFrame) -> DataFrame:
    """Return each text's ``spans`` that also occur in a text with a smaller ``owner`` (its minimum ``doc_id``)."""
    sources_df = unitigs_df.groupBy("spelling").agg(
        F.min(F.struct("owner", "start")).alias("source")
    )
    duplicates_df = skew_aware_join(
        unitigs_df, sources_df, ["spelling"], "inner"
    ).filter("owner > source.owner")
    span = F.struct(
        "start",
        "stop",
        F.col("source.owner").alias("source_id"),
        F.expr("source.start AS source_start"),
    )
    return duplicates_df.groupBy("digest").agg(
        F.sort_array(F.collect_list(span)).alias("spans")
    )


def _remove_spans(batch: pa.RecordBatch, k: int) -> Columns:
    """Remove the spans from the texts. An exact duplicate's ``stop`` is only an upper bound, so it is clamped here."""
    words = TokenizedTexts(batch["text"], NON_WHITESPACE_PATTERN)
    n_removed = np.zeros(len(batch), np.int64)
    removed_spans = [[] for _ in range(len(batch))]
    has_removals = batch["removed"].is_valid().to_numpy(zero_copy_only=False) & (
        words.counts >= k
    )
    cleaned_texts = []
    for row in np.flatnonzero(has_removals):
        byte_offsets = np.append(
            words.starts[words.bounds[row] : words.bounds[row + 1]],
            words.text_starts[row + 1] - 1,
        )
        segments = []
        segment_start = words.text_starts[row]
        prev_stop = 0
        for span in batch["removed"][row].as_py():
            span["stop"] = min(span["stop"], words.counts[row])
            segments.append(words.data[segment_start : byte_offsets[span["start"]]])
            n_removed[row] += span["stop"] - max(span["start"], prev_stop)
            segment_start = byte_offsets[span["stop"]]
            prev_stop = span["stop"]
            removed_spans[row].append(span)
        cleaned_texts.append(
            b"".join(segments) + words.data[segment_start : byte_offsets[-1]]
        )
    return {
        "doc_id": batch["doc_id"],
        "text": pc.replace_with_mask(
            batch["text"], has_removals, pa.array(cleaned_texts, batch["text"].type)
        ),
        "n_words": words.counts,
        "n_removed": n_removed,
        "removed": removed_spans,
    }
