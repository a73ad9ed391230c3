"""Build an exact connectivity graph of near-duplicate vectors within each scope, without enumerating all pairs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import isqrt, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vetlake.operators.cells import MAX_CELLS, split_batches, train_cells
from vetlake.operators.groups import skew_aware_join, split_large_groups, union_all
from vetlake.operators.similarity import SCORE_SCALE
from vetlake.operators.tiles import (
    BLOCK_ROWS,
    VectorBlocks,
    collect_block,
    iter_cosine_batches,
    build_tiles,
    to_unit_vectors,
    with_scope_sizes,
)
from vetlake.sources.scratch import materialise

_MIN_PIVOTS = 64
_EPSILON = 1e-9


def build_similarity_edges(
    items: DataFrame,
    key: str,
    scope: Sequence[str],
    threshold: float,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all same-scope pairs with cosine >= ``threshold``.

    ``items`` is scanned several times. A scope of up to ``block_rows`` items is a single tile; a larger one is first
    partitioned by vector direction.
    """
    least_score = (round(threshold * SCORE_SCALE) - 0.5) / SCORE_SCALE
    items = items.select(*scope, F.col(key).alias("id"), "embedding")
    small_scope_items, large_scope_items, n_large_scope_items = split_large_groups(
        items, scope, block_rows, census=items
    )
    blocks = small_scope_items.groupBy(*scope).agg(
        collect_block(F.struct("id", "embedding")).alias("queries")
    )
    scope_tiles = blocks.filter(F.size("queries") > 1).select(
        "queries", F.col("queries").alias("candidates")
    )
    edges = _build_tile_edges(scope_tiles, least_score)
    if large_scope_items is None:
        return edges
    return union_all(
        edges,
        _build_large_scope_edges(
            large_scope_items, n_large_scope_items, scope, least_score, block_rows
        ),
    )


def _build_tile_edges(tiles: DataFrame, least_score: float) -> DataFrame:
    """Run union-find in memory on each tile, emitting at most one edge per item."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left = VectorBlocks(batch["queries"])
            right = VectorBlocks(batch["candidates"])
            ids = pa.concat_arrays([left.rows.field("id"), right.rows.field("id")])
            batch_roots = np.arange(len(ids))
            for left_span, right_span in zip(left.spans, right.spans):
                tile_indices = np.concatenate(
                    [np.r_[left_span], np.r_[right_span] + len(left.rows)]
                )
                tile_roots = np.arange(len(tile_indices))
                for start, scores in iter_cosine_batches(
                    left.vectors[left_span], right.vectors[right_span]
                ):
                    rows, columns = np.divmod(
                        np.flatnonzero(scores >= least_score), scores.shape[1]
                    )
                    tile_roots = _union_roots(
                        tile_roots,
                        rows + start,
                        columns + left_span.stop - left_span.start,
                    )
                batch_roots[tile_indices] = tile_indices[tile_roots]
            non_roots = np.flatnonzero(batch_roots != np.arange(len(ids)))
            yield pa.record_batch(
                [ids.take(non_roots), ids.take(batch_roots[non_roots])],
                names=["a", "b"],
            )

    return tiles.mapInArrow(find_edges, "a string, b string").filter("a != b")


def _union_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union each ``a[i]`` with ``b[i]`` and return the updated roots. A root is the smallest node in its component."""
    roots = roots.copy()
    while (roots_differ := roots[a] != roots[b]).any():
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _build_large_scope_edges(
    items: DataFrame,
    n_items: int,
    scope: Sequence[str],
    least_score: float,
    block_rows: int,
) -> DataFrame:
    """Build edges for large scopes, comparing each item only within the few cells that could contain a match.

    Each item's home cell is that of its nearest pivot. If two matching items are in different cells, one lies within
    half the distance threshold of their boundary, and so is replicated to the other's cell (Das Sarma, He and
    Chaudhuri, 2014). Core items, those within half the threshold angle of their pivot, all match each other and are
    connected directly, so a dense cluster of near-duplicates needs no pairwise comparisons. A cell that is still too
    large becomes its own scope, together with its replicas, and is partitioned recursively with new pivots.
    """
    items = materialise(items)
    cell = f"cell_{len(scope)}"
    cell_keys = [*scope, cell]
    assigned = _assign_to_pivots(
        items, _pivots(items, n_items, least_score), least_score
    )
    assigned = materialise(assigned.withColumnRenamed("cell", cell))
    core_items = assigned.filter("is_core").select(*cell_keys, F.col("id").alias("a"))
    edge_dfs = [
        skew_aware_join(
            core_items,
            core_items.groupBy(*cell_keys).agg(F.min("a").alias("b")),
            cell_keys,
            "inner",
        ).select("a", "b")
    ]

    def explode_cells(cells: Column) -> DataFrame:
        return assigned.select(*scope, F.explode(cells).alias(cell), "id", "embedding")

    home_items, replicas = explode_cells(F.array(cell)), explode_cells(F.col("visits"))
    splittable_cells = materialise(
        _find_splittable_cells(assigned, scope, cell, block_rows)
    )
    if n_members := splittable_cells.agg(F.sum("n_members")).first()[0]:
        members = skew_aware_join(
            explode_cells(F.array_union("visits", F.array(cell))),
            splittable_cells,
            cell_keys,
            "left_semi",
        )
        edge_dfs.append(
            _build_large_scope_edges(
                members, n_members, cell_keys, least_score, block_rows
            )
        )
        home_items, replicas = (
            skew_aware_join(df, splittable_cells, cell_keys, "left_anti")
            for df in (home_items, replicas)
        )
    tile_edges = _build_tile_edges(
        build_tiles(
            *with_scope_sizes(replicas, home_items, cell_keys), cell_keys, block_rows
        ),
        least_score,
    )
    return union_all(tile_edges, *edge_dfs)


def _find_splittable_cells(
    assigned: DataFrame, scope: Sequence[str], cell: str, block_rows: int
) -> DataFrame:
    """Return the cells that need more comparisons than one tile and where splitting would still prune some.

    ``n_members`` counts both home items and replicas. A cell qualifies only if it holds at most half of its scope,
    which bounds the recursion depth, and at least half of its members are home items.
    """
    members = assigned.select(
        *scope,
        F.col(cell).alias("home"),
        "visits",
        F.explode(F.array_union("visits", F.array(cell))).alias(cell),
    )
    cell_sizes = members.groupBy(*scope, cell).agg(
        F.count("*").alias("n_members"),
        F.count_if(F.col("home") == F.col(cell)).alias("n_residents"),
        F.count_if(F.array_contains("visits", F.col(cell))).alias("n_visitors"),
    )
    return (
        cell_sizes.withColumn(
            "n_in_scope", F.sum("n_residents").over(Window.partitionBy(*scope))
        )
        .filter(
            F.col("n_residents").cast("double") * F.col("n_visitors") > block_rows**2
        )
        .filter("2 * n_members <= n_in_scope AND n_members <= 2 * n_residents")
        .select(*scope, cell, "n_members")
    )


def _pivots(items: DataFrame, n_items: int, least_score: float) -> np.ndarray:
    """Select unit-length pivots, deduplicated so that a dense cluster of near-duplicates gets a single pivot.

    Any unit-length pivots give the same connected components. Using about ``sqrt(n_items)`` of them balances the
    cost of assigning an item to a cell against the cost of comparing it within that cell.
    """
    n_pivots = min(max(isqrt(n_items), _MIN_PIVOTS), MAX_CELLS)
    centroids = train_cells(
        items.withColumnRenamed("id", "embedding_id"), n_pivots, unsettled_share=0.25
    ).centres
    centroids[~centroids.any(axis=1), 0] = 1
    is_duplicate = np.tril(centroids @ centroids.T >= least_score, k=-1).any(axis=1)
    return centroids[~is_duplicate]


def _assign_to_pivots(
    items: DataFrame, pivots: np.ndarray, least_score: float
) -> DataFrame:
    half_distance = sqrt(2 - 2 * least_score) / 2
    core_threshold = sqrt((1 + least_score) / 2) + _EPSILON

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            scores = to_unit_vectors(batch["embedding"]) @ pivots.T
            home_cells = scores.argmax(axis=1)
            best_scores = scores.max(axis=1)
            is_core = best_scores >= core_threshold
            pivot_distances = np.sqrt(2 + _EPSILON - 2 * pivots[home_cells] @ pivots.T)
            replica_mask = (
                best_scores[:, None] - scores
                <= half_distance * pivot_distances + _EPSILON
            )
            replica_mask[is_core, home_cells[is_core]] = False
            replica_cells = pa.ListArray.from_arrays(
                np.r_[0, replica_mask.sum(axis=1).cumsum()], np.nonzero(replica_mask)[1]
            )
            names = [*batch.schema.names, "cell", "is_core", "visits"]
            yield pa.record_batch(
                [*batch.columns, home_cells, is_core, replica_cells], names=names
            )

    return items.mapInArrow(
        assign_cells,
        f"{items.schema.toDDL()}, cell bigint, is_core boolean, visits array<bigint>",
    )
