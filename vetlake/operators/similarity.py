"""Exact top-k search by cosine similarity."""

from __future__ import annotations

from collections.abc import Iterator, Sequence, Set
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vetlake.operators.tiles import (
    BLOCK_ROWS,
    SIZE_COLUMNS,
    VectorBlocks,
    map_tiles,
    iter_cosine_batches,
    build_tiles,
    to_unit_vectors,
)

# This many vectors take about 100 MB in double precision.
BROADCAST_ROWS = 200_000
# Scores are compared to six decimals so that floating-point error does not decide the order of near ties.
SCORE_SCALE = 1e6
# A query probes only some lists in a tile, so tiles must be larger to justify the shuffle. A full tile takes 40 MB.
LISTED_BLOCK_ROWS = 4 * BLOCK_ROWS


class RangeFilter(NamedTuple):
    """Filter for candidates whose ``value`` column is between the query's ``low`` and ``high`` columns, inclusive.

    All three columns must be numeric and non-null.
    """

    value: str
    low: str
    high: str


class _Hits(NamedTuple):
    """Search hits as parallel arrays of query index, candidate index, rank and score."""

    query: np.ndarray
    candidate: np.ndarray
    rank: np.ndarray
    score: np.ndarray


def knn_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    broadcast_rows: int = BROADCAST_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the ``k`` most similar candidates for each query, searching all candidates.

    ``queries`` must have a unique ``query_id`` and a valid ``embedding``. ``candidates`` must have a valid
    ``embedding`` and small identifier columns. The result has ``query_id``, the identifier columns, ``rank`` and
    ``score``. Hits are ranked by descending score, rounded to six decimals, then by ascending identifier columns.

    Up to ``broadcast_rows`` candidates are broadcast to avoid shuffling the queries. Larger inputs are tiled.
    """
    queries = queries.select("query_id", "embedding")
    n_candidates = candidates.count()
    if n_candidates > broadcast_rows:
        sizes = {
            "n_queries": F.lit(queries.count()),
            "n_candidates": F.lit(n_candidates),
        }
        return knn_search_in_scope(
            queries.withColumns(sizes),
            candidates.withColumns(sizes),
            k,
            [],
            None,
            block_rows,
        )

    id_columns = candidates.drop("embedding").columns
    table = candidates.toArrow().sort_by([(name, "ascending") for name in id_columns])
    columns = {name: table[name].combine_chunks() for name in table.column_names}
    broadcast = queries.sparkSession.sparkContext.broadcast(
        (to_unit_vectors(columns.pop("embedding")), columns)
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrix, id_arrays = broadcast.value
        for batch in batches:
            hits = list(_top_k(to_unit_vectors(batch["embedding"]), matrix, k))
            yield from _hits_to_batches(hits, batch["query_id"], id_arrays)

    return queries.mapInArrow(search, _hit_schema(queries, candidates, id_columns))


def knn_search_in_scope(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    scope: Sequence[str],
    range_filter: RangeFilter | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Like ``knn_search``, but compare each query only with candidates that match it on the ``scope`` columns.

    Both inputs must come from ``with_scope_sizes``. A ``query_id`` that appears in several scopes gets the top
    ``k`` across all of them.
    """
    id_columns = candidates.drop(
        "embedding", *scope, *SIZE_COLUMNS, *(range_filter or ())
    ).columns

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            query_blocks, candidate_blocks = VectorBlocks(
                batch["queries"]
            ), VectorBlocks(batch["candidates"])
            if range_filter:
                value = candidate_blocks.rows.field(range_filter.value).to_numpy()
                low, high = (
                    query_blocks.rows.field(name).to_numpy()
                    for name in (range_filter.low, range_filter.high)
                )
            hits = []
            for q_span, c_span in zip(query_blocks.spans, candidate_blocks.spans):
                bounds = (
                    (value[c_span], low[q_span], high[q_span]) if range_filter else None
                )
                for query, candidate, rank, score in _top_k(
                    query_blocks.vectors[q_span],
                    candidate_blocks.vectors[c_span],
                    k,
                    bounds,
                ):
                    hits.append(
                        _Hits(
                            query + q_span.start, candidate + c_span.start, rank, score
                        )
                    )
            id_arrays = {name: candidate_blocks.rows.field(name) for name in id_columns}
            yield from _hits_to_batches(
                hits, query_blocks.rows.field("query_id"), id_arrays
            )

    tiles = build_tiles(queries, candidates, scope, block_rows)
    return _merge_tile_top_k(
        tiles.mapInArrow(search, _hit_schema(queries, candidates, id_columns)),
        id_columns,
        k,
    )


def knn_search_in_lists(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    scope: Sequence[str],
    block_rows: int = LISTED_BLOCK_ROWS,
    query_rows: int | None = None,
) -> DataFrame:
    """Like ``knn_search_in_scope``, but compare each query only with candidates whose ``list`` is in its ``lists``.

    A query is sent to each tile once and yields up to ``k`` hits there, however many lists it probes. ``lists`` is
    an array of list ids, or a bitmap of fixed length per scope in which bit ``n % 8`` of byte ``n // 8`` marks list
    ``n``. A tile holds at most about ``query_rows`` queries, which defaults to ``block_rows``.
    """
    id_columns = candidates.drop("embedding", "list", *scope, *SIZE_COLUMNS).columns

    def search(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        candidate_table = candidate_table.sort_by(
            [(name, "ascending") for name in id_columns]
        )
        query, candidate, rank, score = _top_k_in_lists(query_table, candidate_table, k)
        hit_ids = {name: candidate_table[name].take(candidate) for name in id_columns}
        return pa.table(
            {
                "query_id": query_table["query_id"].take(query),
                **hit_ids,
                "rank": rank,
                "score": score,
            }
        )

    schema = _hit_schema(queries, candidates, id_columns)
    tile_hits = map_tiles(
        queries, candidates, scope, search, schema, block_rows, query_rows or block_rows
    )
    return _merge_tile_top_k(tile_hits, id_columns, k)


def group_indices_by_value(values: np.ndarray) -> dict[int, np.ndarray]:
    """Map each distinct value to the indices where it occurs, in ascending order."""
    order = np.argsort(values, kind="stable")
    distinct, starts = np.unique(values[order], return_index=True)
    return dict(zip(distinct.tolist(), np.split(order, starts[1:])))


def _merge_tile_top_k(
    tile_hits: DataFrame, id_columns: Sequence[str], k: int
) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(
        F.rint(F.col("score") * SCORE_SCALE).desc(), *id_columns
    )
    return tile_hits.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )


def _top_k(
    queries: np.ndarray,
    candidates: np.ndarray,
    k: int,
    bounds: tuple[np.ndarray, ...] | None = None,
) -> Iterator[_Hits]:
    """Yield the top ``k`` candidates for each query, breaking ties by lowest candidate index."""
    for start, scores in iter_cosine_batches(queries, candidates):
        rounded_scores = scores * SCORE_SCALE
        np.rint(rounded_scores, out=rounded_scores)
        if bounds:
            value, low, high = bounds
            batch_span = slice(start, start + len(scores))
            rounded_scores[
                (value < low[batch_span, None]) | (value > high[batch_span, None])
            ] = -np.inf

        # For small k, running argmax k times is faster than a partial sort.
        row_indices = np.arange(len(scores))
        for rank in range(1, min(k, len(candidates)) + 1):
            best = rounded_scores.argmax(axis=1)
            rows = row_indices[rounded_scores[row_indices, best] > -np.inf]
            yield _Hits(
                rows + start,
                best[rows],
                np.full(len(rows), rank, np.int32),
                scores[rows, best[rows]],
            )
            rounded_scores[row_indices, best] = -np.inf


def _top_k_in_lists(query_table: pa.Table, candidate_table: pa.Table, k: int) -> _Hits:
    """Return each query's top ``k`` candidates, merged one list at a time. Ties go to the lowest candidate index."""
    queries = to_unit_vectors(query_table["embedding"].combine_chunks())
    embeddings = candidate_table["embedding"].combine_chunks()
    candidates_by_list = group_indices_by_value(candidate_table["list"].to_numpy())

    best = np.zeros((len(queries), k), np.int64)
    scores = np.full((len(queries), k), -np.inf)
    for list_id, q_idx in _iter_queries_by_list(
        query_table["lists"].combine_chunks(), candidates_by_list.keys()
    ):
        c_idx = candidates_by_list[list_id]
        candidates = to_unit_vectors(embeddings.take(c_idx))
        # Most lists have no candidate that reaches a query's k-th best score, and pruning is cheaper than ranking.
        max_scores = np.concatenate(
            [
                batch.max(axis=1)
                for _, batch in iter_cosine_batches(queries[q_idx], candidates)
            ]
        )
        q_idx = q_idx[max_scores >= scores[q_idx, -1] - 2 / SCORE_SCALE]
        merged = np.hstack([best[q_idx], np.zeros((len(q_idx), k), np.int64)])
        merged_scores = np.hstack([scores[q_idx], np.full((len(q_idx), k), -np.inf)])
        for query, candidate, rank, score in _top_k(queries[q_idx], candidates, k):
            merged[query, -rank], merged_scores[query, -rank] = c_idx[candidate], score
        top_idx = np.lexsort((merged, -np.rint(merged_scores * SCORE_SCALE)))[:, :k]
        best[q_idx], scores[q_idx] = np.take_along_axis(
            merged, top_idx, 1
        ), np.take_along_axis(merged_scores, top_idx, 1)

    query, rank_idx = np.nonzero(scores > -np.inf)
    return _Hits(
        query,
        best[query, rank_idx],
        (rank_idx + 1).astype(np.int32),
        scores[query, rank_idx],
    )


def _iter_queries_by_list(
    lists: pa.Array, list_ids: Set[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(list id, query indices)`` for each of ``list_ids`` that at least one query probes."""
    if pa.types.is_nested(lists.type):
        parent_indices = lists.value_parent_indices().to_numpy()
        probes = group_indices_by_value(lists.flatten().to_numpy())
        yield from (
            (list_id, parent_indices[probes[list_id]])
            for list_id in probes.keys() & list_ids
        )
    elif len(lists):
        bitmap_bytes = (
            np.frombuffer(b"".join(lists.to_pylist()), np.uint8)
            .reshape(len(lists), -1)
            .T.copy()
        )
        for list_id in list_ids:
            if len(
                query_indices := np.flatnonzero(
                    bitmap_bytes[list_id // 8] & (1 << list_id % 8)
                )
            ):
                yield list_id, query_indices


def _hit_schema(
    queries: DataFrame, candidates: DataFrame, id_columns: Sequence[str]
) -> StructType:
    fields = [
        queries.schema["query_id"],
        *(candidates.schema[name] for name in id_columns),
    ]
    return StructType(fields).toNullable().add("rank", "integer").add("score", "double")


def _hits_to_batches(
    hits: list[_Hits], query_ids: pa.Array, id_arrays: dict[str, pa.Array]
) -> Iterator[pa.RecordBatch]:
    if hits:
        all_hits = _Hits(*map(np.concatenate, zip(*hits)))
        hit_ids = {
            name: column.take(all_hits.candidate) for name, column in id_arrays.items()
        }
        yield pa.record_batch(
            {
                "query_id": query_ids.take(all_hits.query),
                **hit_ids,
                "rank": all_hits.rank,
                "score": all_hits.score,
            }
        )
