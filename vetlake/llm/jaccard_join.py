"""Near-duplicate detection with an exact Jaccard similarity join on word shingles (PPJoin+, Xiao et al., 2008).

Each text's shingles are sorted by ascending corpus frequency. Two sets can only be similar if their *prefixes* (their
first few shingles) overlap, so only prefix shingles are used as join keys. Length, positional and suffix filters prune
the candidate pairs, and the intersection size is computed once for each remaining pair.

A group of near-duplicates would still produce a quadratic number of pairs, so the join runs in two passes. The first
compares each text with the *leaders* (representative texts) of its prefix shingles, which connects nearly all of a
group at linear cost. The second compares the remaining pairs that share a prefix shingle and are not yet connected. A
pair is therefore skipped only if it cannot change the connected components. Use ``find_similar_texts`` to get every
similar pair.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from functools import partial, reduce
from operator import and_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vetlake.functions.binding import record
from vetlake.llm.census import BLOCK_BYTES, CountLookup, map_with_counts
from vetlake.llm.corpus import Columns, digest, select_id_and_text, stored_steps
from vetlake.llm.words import (
    NON_WHITESPACE_PATTERN,
    TokenizedTexts,
    distinct_within_groups,
    gram_hashes,
    lists,
    concat_ranges,
    sort_within_groups,
    sum_by_group,
)
from vetlake.operators.components import connected_components
from vetlake.operators.groups import skew_aware_join
from vetlake.sources.scratch import materialise

_LARGE_BUCKET_THRESHOLD = 16
_SUFFIX_PROBES = (0.5, 0.25, 0.75, 1.0)


class SimilarityJoinResult(NamedTuple):
    """The full similarity join result, with exact duplicates collapsed into one text keyed by ``digest``.

    ``pairs`` has one row per similar pair of distinct texts: ``digest`` and ``other_digest`` in ascending order, their
    minimum ids ``doc_id`` and ``other_id``, and their Jaccard ``similarity``. ``members`` has one row per input row:
    ``doc_id``, ``digest`` and ``n_links``, the number of other rows it matches, including exact duplicates.
    """

    pairs: DataFrame
    members: DataFrame


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each row of ``docs``.

    Texts are split on ASCII whitespace and ASCII-lowercased. Two texts match when the Jaccard similarity of their
    shingle sets is at least ``threshold``. ``component_id`` is the minimum ``doc_id`` in the row's connected component
    of matches, and ``component_size`` is the number of rows in that component.

    A text shorter than one shingle becomes a single shingle, and long texts are not truncated. A null or blank text has
    no shingles and matches nothing. Repeated rows match like any other exact duplicates, but sharing a ``doc_id`` does
    not make rows match. ``component_id`` is null only if every ``doc_id`` in the component is null. Empty input returns
    an empty result.
    """
    doc_digests = materialise(select_id_and_text(docs).select("doc_id", digest()))
    components = _assign_text_components(
        docs, doc_digests, threshold, shingle_words, block_bytes
    )
    has_words = F.col("n_shingles") > 0
    return skew_aware_join(doc_digests, components, ["digest"], "inner").select(
        "doc_id",
        "n_shingles",
        F.when(has_words, F.col("component_id"))
        .otherwise(F.col("doc_id"))
        .alias("component_id"),
        F.when(has_words, F.col("component_size")).otherwise(1).alias("component_size"),
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each ``find_near_duplicate_groups`` group, with all its columns.

    Ties between different texts are broken by digest. Among rows with the same id and text, an arbitrary one is kept.
    Rows with null or blank text belong to no group and are all kept.
    """
    components = _assign_text_components(
        docs,
        select_id_and_text(docs).select("doc_id", digest()),
        threshold,
        shingle_words,
        BLOCK_BYTES,
    )
    key = F.struct(digest(), F.col("doc_id").cast("bigint").alias("doc_id")).alias(
        "key"
    )
    canonical_keys = components.filter("is_first_text AND n_shingles > 0").selectExpr(
        "(digest, component_id AS doc_id) AS key"
    )
    # Including the id in the key avoids skew from exact duplicates, and dropDuplicates and the join share one shuffle.
    deduplicated = (
        docs.select(F.struct("*").alias("row"), key)
        .dropDuplicates(["key"])
        .join(canonical_keys, "key")
    )
    return deduplicated.select("row.*").union(
        docs.filter(
            ~F.coalesce(F.col("text").rlike(NON_WHITESPACE_PATTERN), F.lit(False))
        )
    )


def find_similar_texts(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> SimilarityJoinResult:
    """Return all pairs of similar texts. See ``find_near_duplicate_groups`` for matching rules and edge cases.

    The result is quadratic in the number of distinct texts per group, so prefer that function if groups are enough.
    """
    doc_digests = materialise(select_id_and_text(docs).select("doc_id", digest()))
    ranked_sets, ratio = _rank_shingles(docs, threshold, shingle_words, BLOCK_BYTES)
    with stored_steps(docs.sparkSession) as store:
        sets = store(ranked_sets)
        texts = store(
            sets.select("node", "digest", "size").join(
                _count_exact_duplicates(doc_digests), "digest"
            )
        )
        similar_pairs = _find_all_similar_pairs(
            sets.filter("n_prefix > 0"), ratio, store
        )
        directed_edges = similar_pairs.selectExpr(
            "inline(array((a AS node, b AS other), (b AS node, a AS other)))",
            "similarity",
        )
        other_texts = texts.selectExpr(
            "node AS other",
            "digest AS other_digest",
            "first_id AS other_id",
            "n_rows AS n",
        )
        directed_edges = store(
            directed_edges.join(other_texts, "other").join(texts, "node")
        )
        n_links = F.expr(
            "if(size > 0, n_rows - 1, 0) + coalesce(n_others, 0) AS n_links"
        )
        degrees = texts.join(
            directed_edges.groupBy("node").agg(F.sum("n").alias("n_others")),
            "node",
            "left",
        )
        members = skew_aware_join(
            doc_digests, degrees.select("digest", n_links), ["digest"], "inner"
        )
        pairs = directed_edges.selectExpr(
            "digest", "other_digest", "first_id AS doc_id", "other_id", "similarity"
        )
        pairs = materialise(pairs.filter("digest < other_digest"))
        return SimilarityJoinResult(
            pairs, materialise(members.select("doc_id", "digest", "n_links"))
        )


def _count_exact_duplicates(doc_digests: DataFrame) -> DataFrame:
    return doc_digests.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("n_rows")
    )


def _rank_shingles(
    docs: DataFrame, threshold: float, shingle_words: int, block_bytes: int
) -> tuple[DataFrame, Fraction]:
    """Return the ``_build_ranked_sets`` output for all distinct texts, and the threshold as an exact fraction.

    The ``node`` ids are non-deterministic, so materialise the DataFrame before using them.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and shingle_words at least 1"
        )
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    ranked_sets = map_with_counts(
        docs,
        lambda texts: _compute_shingle_sets(texts, shingle_words)[0],
        partial(_build_ranked_sets, shingle_words=shingle_words, ratio=ratio),
        "digest binary, size bigint, n_prefix int, shared array<bigint>",
        block_bytes,
    )
    return ranked_sets.withColumn("node", F.monotonically_increasing_id()), ratio


def _assign_text_components(
    docs: DataFrame,
    doc_digests: DataFrame,
    threshold: float,
    shingle_words: int,
    block_bytes: int,
) -> DataFrame:
    """Return each distinct text's component. ``doc_digests`` has the ``doc_id`` and ``digest`` of each input row."""
    ranked_sets, ratio = _rank_shingles(docs, threshold, shingle_words, block_bytes)
    with stored_steps(docs.sparkSession) as store:
        sets = store(ranked_sets)
        node_components = _find_components(sets.filter("n_prefix > 0"), ratio, store)
        texts = store(
            sets.join(node_components, "node", "left")
            .select(
                "digest",
                F.col("size").alias("n_shingles"),
                F.coalesce("component", "node").alias("component"),
            )
            .join(_count_exact_duplicates(doc_digests), "digest")
        )
        component_stats = texts.groupBy("component").agg(
            F.min(F.struct(F.isnull("first_id"), "first_id", "digest")).alias("first"),
            F.sum("n_rows").alias("component_size"),
        )
        return materialise(
            skew_aware_join(texts, component_stats, ["component"], "inner").selectExpr(
                "digest",
                "n_shingles",
                "first.first_id AS component_id",
                "component_size",
                "first.digest = digest AS is_first_text",
            )
        )


def _compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text as one flat array, and the number of hashes per text."""
    words = TokenizedTexts(pc.ascii_lower(texts), NON_WHITESPACE_PATTERN)
    hashes = words.hashes()
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    lengths = np.minimum(words.counts, shingle_words)
    shingles = np.empty(len(starts), np.uint64)
    for length in set(lengths.tolist()) - {0}:
        mask = np.repeat(lengths == length, counts)
        shingles[mask] = gram_hashes(hashes, length)[starts[mask]]
    return distinct_within_groups(shingles, counts)


def _build_ranked_sets(
    block: pa.RecordBatch, count_of: CountLookup, shingle_words: int, ratio: Fraction
) -> Columns:
    """Return each text's ``shared`` shingles, rarest first, of which the first ``n_prefix`` are in its prefix.

    The top byte of each shingle hash is replaced by the log of its count, so a numeric sort orders by frequency.
    Shingles that occur only once rank first and cannot match another text, so they are counted but not stored. A text
    whose prefix contains only such shingles is excluded from the join.
    """
    shingles, sizes = _compute_shingle_sets(block["text"], shingle_words)
    counts = count_of(shingles)
    n_shared = sum_by_group(counts > 1, sizes)
    min_overlap = -(-sizes * ratio.numerator // ratio.denominator)
    n_prefix = np.clip(n_shared - min_overlap + 1, 0, n_shared)
    keep_mask = (counts > 1) & np.repeat(n_prefix > 0, sizes)
    n_kept = np.where(n_prefix > 0, n_shared, 0)
    sort_keys = np.rint(3 * np.log2(counts[keep_mask])).astype(np.int64) << 56 | (
        shingles[keep_mask] >> 8
    ).view(np.int64)
    shared = lists(sort_within_groups(sort_keys, n_kept), n_kept)
    return {
        "digest": block["digest"],
        "size": sizes,
        "n_prefix": n_prefix,
        "shared": shared,
    }


def _find_components(
    sets: DataFrame, ratio: Fraction, store: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return ``(node, component)`` for each set that is similar to at least one other."""
    prefixes = store(_explode_prefixes(sets))
    checked_pairs = store(_verify(_generate_leader_pairs(prefixes, ratio), sets, ratio))
    initial_components = connected_components(
        checked_pairs.filter("is_link")
    ).withColumnRenamed("component", "clan")
    remaining_pairs = _generate_cross_component_pairs(
        prefixes, initial_components, ratio, store
    ).join(checked_pairs, ["a", "b"], "left_anti")
    new_edges = _verify(remaining_pairs, sets, ratio).filter("is_link")
    return connected_components(
        new_edges.select("a", "b").union(initial_components.select("node", "clan"))
    )


def _find_all_similar_pairs(
    sets: DataFrame, ratio: Fraction, store: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return ``(a, b, similarity)`` for every similar pair. No initial components are used, so no pair is skipped."""
    empty_components = sets.sparkSession.range(0).selectExpr("id AS node", "id AS clan")
    min_overlap = _min_required_overlap("size", "other_size", ratio)
    candidates = _join_shingle_sets(
        _generate_cross_component_pairs(
            _explode_prefixes(sets), empty_components, ratio, store
        ),
        sets,
    )
    n_common = F.size(F.array_intersect("shared", "other_shared")).alias("n_common")
    overlaps = store(
        candidates.filter(_passes_suffix_filter(min_overlap)).select(
            "a", "b", "size", "other_size", n_common
        )
    )
    similar_pairs = overlaps.filter(F.col("n_common") >= min_overlap)
    return similar_pairs.selectExpr(
        "a", "b", "n_common / (size + other_size - n_common) AS similarity"
    )


def _explode_prefixes(sets: DataFrame) -> DataFrame:
    """Return one row per prefix shingle, with the ``previous`` shingle. ``rest`` counts shingles from this one on."""
    return sets.selectExpr(
        "*", "posexplode(slice(shared, 1, n_prefix)) AS (place, shingle)"
    ).selectExpr(
        "shingle",
        "node",
        "size",
        "size(shared) - place AS rest",
        "get(shared, place - 1) AS previous",
    )


def _generate_leader_pairs(prefixes: DataFrame, ratio: Fraction) -> DataFrame:
    """Return distinct candidate pairs between each text and the leaders of its prefix shingles.

    A shingle's leader is the text with the fewest rarer shingles, since among near-duplicates it is the closest to the
    original. That text might only quote the group, so large buckets get a second leader, chosen pseudo-randomly.
    """

    def pick_leader(sort_key: Column) -> Column:
        return record(
            **{
                f"other_{name}": F.min_by(name, sort_key)
                for name in ("node", "size", "rest")
            }
        )

    primary_leader = pick_leader(F.expr("shiftleft(size - rest, 32) + hash(node)"))
    random_leader = pick_leader(F.xxhash64("node"))
    n_leaders = F.when(F.count("*") > _LARGE_BUCKET_THRESHOLD, 2).otherwise(
        (F.count("*") > 1).cast("int")
    )
    leaders = prefixes.groupBy("shingle").agg(
        F.slice(F.array(primary_leader, random_leader), 1, n_leaders).alias("leaders")
    )
    pairs = skew_aware_join(
        prefixes, leaders.select("shingle", F.inline("leaders")), ["shingle"], "inner"
    )
    return _filter_candidate_pairs(pairs.filter("node != other_node"), ratio)


def _generate_cross_component_pairs(
    prefixes: DataFrame,
    initial_components: DataFrame,
    ratio: Fraction,
    store: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return candidate pairs that share a prefix shingle but are in different initial components (column ``clan``).

    Each such pair has a member outside the shingle's largest component, so that component is never self-joined. The
    smaller set of a pair must pass the positional filter even against its own size, which shortens its prefix further.
    Pairs that also share the previous shingle are skipped because they were already generated for that shingle.
    """
    members = store(
        prefixes.join(initial_components, "node", "left").withColumn(
            "clan", F.coalesce("clan", "node")
        )
    )
    component_counts = members.groupBy("shingle", "clan").count()
    shingle_stats = component_counts.groupBy("shingle").agg(
        F.max_by("clan", "count").alias("largest"), F.count("*").alias("n_clans")
    )
    members = skew_aware_join(
        members, store(shingle_stats.filter("n_clans > 1")), ["shingle"], "inner"
    )

    smaller = members.filter(
        F.col("rest") >= _min_required_overlap("size", "size", ratio)
    )
    larger = members.selectExpr(
        "shingle",
        "explode(if(clan = largest, array(true), array(true, false))) AS smaller_is_outsider",
        *(
            f"{name} AS other_{name}"
            for name in ("node", "size", "rest", "clan", "previous")
        ),
    )
    smaller_keyed = smaller.withColumn("smaller_is_outsider", F.expr("clan != largest"))
    pairs = (
        smaller_keyed.join(larger, ["shingle", "smaller_is_outsider"])
        .filter(
            "clan != other_clan AND (size < other_size OR size = other_size AND node < other_node)"
        )
        .filter("coalesce(previous != other_previous, true)")
    )
    return _filter_candidate_pairs(pairs, ratio)


def _filter_candidate_pairs(pairs: DataFrame, ratio: Fraction) -> DataFrame:
    """Return the distinct pairs that pass the length and positional filters.

    A similar pair always passes at its first common shingle, since its entire intersection lies at or after it.
    """
    min_size = F.least("size", "other_size")
    max_size = F.greatest("size", "other_size")
    return (
        pairs.filter(min_size * ratio.denominator >= max_size * ratio.numerator)
        .filter(
            F.least("rest", "other_rest")
            >= _min_required_overlap("size", "other_size", ratio)
        )
        .selectExpr("least(node, other_node) AS a", "greatest(node, other_node) AS b")
        .distinct()
    )


def _min_required_overlap(size: str, other_size: str, ratio: Fraction) -> Column:
    """Return the minimum intersection size at which sets of these sizes reach the threshold."""
    divisor = ratio.numerator + ratio.denominator
    return F.expr(
        f"(({size} + {other_size}) * {ratio.numerator} + {divisor - 1}) DIV {divisor}"
    )


def _passes_suffix_filter(min_overlap: Column) -> Column:
    """Return a predicate that prunes pairs by probing both sorted sets at a few positions.

    If at most k of a set's shingles may be unmatched, all but k of those up to position i must be in the other set too.
    The other set's shingle at position i - k therefore cannot sort after this set's shingle at position i.
    """
    conditions = []
    for own_col, other_col in (("shared", "other_shared"), ("other_shared", "shared")):
        for fraction in _SUFFIX_PROBES:
            own_pos = F.floor((F.size(own_col) - 1) * fraction).cast("int")
            other_pos = (own_pos - (F.size(own_col) - min_overlap)).cast("int")
            conditions.append(
                F.coalesce(
                    F.get(other_col, other_pos) <= F.get(own_col, own_pos), F.lit(True)
                )
            )
    return reduce(and_, conditions)


def _verify(pairs: DataFrame, sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Add ``is_link`` to distinct pairs ``(a, b)``, indicating whether each pair reaches the similarity threshold."""
    min_overlap = _min_required_overlap("size", "other_size", ratio)
    is_link = _passes_suffix_filter(min_overlap) & (
        F.size(F.array_intersect("shared", "other_shared")) >= min_overlap
    )
    return _join_shingle_sets(pairs, sets).select(
        *pairs.columns, is_link.alias("is_link")
    )


def _join_shingle_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    left_sets = sets.selectExpr("node AS a", "size", "shared").hint("merge")
    right_sets = sets.selectExpr(
        "node AS b", "size AS other_size", "shared AS other_shared"
    ).hint("merge")
    return pairs.join(left_sets, "a").join(right_sets, "b")
