"""Clustering of vectors into cells by cosine similarity, so that a search only needs to probe a few cells.

This is the inverted file (IVF) index of Jégou, Douze and Schmid (2011), trained with spherical k-means.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vetlake.functions.binding import record
from vetlake.functions.text import coalesce_array
from vetlake.operators.similarity import knn_search
from vetlake.operators.tiles import to_unit_vectors
from vetlake.schemas import EMBEDDING_SIZE
from vetlake.sources.scratch import materialise

# Centroids are serialised with every task and take 2 MB at this limit. Lists within each cell provide finer partitioning.
MAX_CELLS = 4096

_MAX_BATCH_ROWS = 2048
# A vector has not converged while its cosine similarity to another centroid exceeds that to its own by more than this.
_TOLERANCE = 0.001


class CellModel(NamedTuple):
    """A k-means model. Vectors are assigned to the nearest of ``anchors``; ``centres`` are the resulting unit centroids."""

    anchors: np.ndarray
    centres: np.ndarray
    sizes: np.ndarray


def train_cells(
    vectors: DataFrame,
    n_cells: int,
    unsettled_share: float = 0.03,
    max_iterations: int = 200,
) -> CellModel:
    """Train at most ``n_cells`` cells on ``vectors``, which must have an ``embedding_id`` and a valid ``embedding``.

    Initial centroids are sampled from all vectors. Full-batch k-means then runs until the fraction of unconverged
    vectors is at most ``unsettled_share``. Each iteration shuffles only one partial sum per cell and task.
    """
    if not 1 <= n_cells <= MAX_CELLS:
        raise ValueError(f"n_cells must be from 1 to {MAX_CELLS}, not {n_cells}")
    seeds = sample_centroids(vectors, F.lit(n_cells), []).toArrow().sort_by("list")
    anchors = to_unit_vectors(seeds["embedding"].combine_chunks())
    model = CellModel(anchors, anchors, np.zeros(len(anchors), dtype=np.int64))
    if not len(anchors):
        return model

    model, _ = _run_kmeans_iteration(vectors, model)
    for _ in range(max_iterations):
        updated_model, n_unconverged = _run_kmeans_iteration(vectors, model)
        if n_unconverged <= unsettled_share * model.sizes.sum():
            return model
        model = updated_model
    raise RuntimeError(f"The cells had not settled after {max_iterations} passes.")


def sample_centroids(
    vectors: DataFrame, n_centroids: Column, group_columns: Sequence[str]
) -> DataFrame:
    """Sample up to ``n_centroids`` distinct embeddings per group, numbered by ``list``. Duplicates do not bias the sample."""
    list_id = F.pmod(F.xxhash64("embedding"), n_centroids).alias("list")
    sampled_embedding = F.min(F.struct(F.hash("embedding"), "embedding"))["embedding"]
    return vectors.groupBy(*group_columns, list_id).agg(
        sampled_embedding.alias("embedding")
    )


def assign_cells(vectors: DataFrame, model: CellModel) -> DataFrame:
    """Add each vector's ``cell`` and its cosine ``similarity`` to that cell's centroid."""
    columns = vectors.columns

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            unit_vectors = to_unit_vectors(batch["embedding"])
            cell_ids = _pick_nearest_cells(
                unit_vectors @ model.anchors.T, batch["_salt"].to_numpy()
            )
            similarity = np.einsum("ij,ij->i", unit_vectors, model.centres[cell_ids])
            assigned = batch.select(columns).append_column(
                "cell", pa.array(cell_ids, pa.int32())
            )
            yield assigned.append_column("similarity", pa.array(similarity))

    schema = (
        vectors.schema.toNullable().add("cell", "integer").add("similarity", "double")
    )
    return _add_salt(vectors).mapInArrow(assign_batches, schema)


def select_probe_cells(
    queries: DataFrame, cell_ids: np.ndarray, centroids: np.ndarray, n_probe: int
) -> DataFrame:
    """Add ``cells``: the ``cell_ids`` of the ``n_probe`` centroids nearest to each query, nearest first."""
    n_selected = min(n_probe, len(cell_ids))

    def rank_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            nearest_first = np.argsort(
                -to_unit_vectors(batch["embedding"]) @ centroids.T,
                axis=1,
                kind="stable",
            )
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * n_selected
            selected_ids = (
                cell_ids[nearest_first[:, :n_selected]].astype(np.int32).ravel()
            )
            yield batch.append_column(
                "cells", pa.ListArray.from_arrays(offsets, selected_ids)
            )

    schema = queries.withColumn(
        "cells", F.lit(None).cast("array<int>")
    ).schema.toNullable()
    return queries.mapInArrow(rank_cells, schema)


def compute_recall_curve(
    queries: DataFrame,
    vectors: DataFrame,
    n_cells: int,
    probes: Sequence[int],
    k: int = 5,
) -> DataFrame:
    """Compute recall@k and the fraction of vectors scanned for each probe count in ``probes``."""
    queries = materialise(queries.select("query_id", "embedding"))
    model = train_cells(vectors, n_cells)
    assigned = materialise(
        assign_cells(vectors.select("embedding_id", "embedding"), model).drop(
            "similarity"
        )
    )
    true_cells = (
        knn_search(queries, assigned, k)
        .groupBy("query_id")
        .agg(F.collect_list("cell").alias("true_cells"))
    )
    cell_fractions = F.lit((model.sizes / max(model.sizes.sum(), 1)).tolist()).cast(
        "array<double>"
    )

    def compute_metrics(n_probe: int) -> Column:
        probed_cells = F.slice("cells", 1, n_probe)
        n_exact = F.sum(F.size("true_cells"))
        n_found = F.sum(
            F.size(
                F.filter(
                    "true_cells", lambda cell: F.array_contains(probed_cells, cell)
                )
            )
        )
        skipped_fraction = F.aggregate(
            F.array_except("cells", probed_cells),
            F.lit(0.0),
            lambda acc, cell: acc + cell_fractions[cell],
        )
        return record(
            n_probe=F.lit(n_probe),
            n_queries=F.count("*"),
            n_exact=F.coalesce(n_exact, F.lit(0)),
            recall=F.try_divide(n_found, n_exact),
            scanned_share=F.when(n_exact > 0, 1 - F.avg(skipped_fraction)),
        )

    ranked = _rank_nonempty_cells(queries, model).join(true_cells, "query_id", "left")
    null_filled = ranked.withColumn("true_cells", coalesce_array(F.col("true_cells")))
    return null_filled.agg(
        F.array(*map(compute_metrics, probes)).alias("points")
    ).select(F.inline("points"))


def _rank_nonempty_cells(queries: DataFrame, model: CellModel) -> DataFrame:
    nonempty_cells = np.flatnonzero(model.sizes)
    return select_probe_cells(
        queries, nonempty_cells, model.centres[nonempty_cells], len(nonempty_cells)
    )


def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into smaller slices to limit the memory used by the row-by-centroid similarity matrix."""
    for batch in batches:
        yield from (
            batch.slice(start, _MAX_BATCH_ROWS)
            for start in range(0, len(batch), _MAX_BATCH_ROWS)
        )


def _add_salt(vectors: DataFrame) -> DataFrame:
    return vectors.withColumn("_salt", F.hash("embedding_id"))


def _pick_nearest_cells(similarities: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Return each row's nearest cell. Near ties are broken by salt, which spreads near-duplicates across cells."""
    is_tied = similarities >= similarities.max(axis=1, keepdims=True) - _TOLERANCE / 2
    n_tied = is_tied.sum(axis=1)
    return np.nonzero(is_tied)[1][np.cumsum(n_tied) - n_tied + salts % n_tied]


def _sum_by_cell(values: np.ndarray, cell_ids: np.ndarray, n_cells: int) -> np.ndarray:
    return np.column_stack(
        [np.bincount(cell_ids, column, n_cells) for column in values.T]
    )


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.divide(matrix, norms, out=np.zeros_like(matrix), where=norms > 0)


def _run_kmeans_iteration(
    vectors: DataFrame, model: CellModel
) -> tuple[CellModel, int]:
    """Run one k-means iteration. Return the updated model and the number of unconverged vectors under the input model."""
    n_cells = len(model.centres)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((n_cells, EMBEDDING_SIZE + 2))
        for batch in split_batches(batches):
            unit_vectors = to_unit_vectors(batch["embedding"])
            salts = batch["_salt"].to_numpy()
            similarities = unit_vectors @ model.centres.T
            assigned_similarity = similarities[
                np.arange(len(unit_vectors)),
                _pick_nearest_cells(unit_vectors @ model.anchors.T, salts),
            ]
            is_unconverged = similarities.max(axis=1) > assigned_similarity + _TOLERANCE
            row_stats = np.column_stack(
                [unit_vectors, np.ones(len(unit_vectors)), is_unconverged]
            )
            totals += _sum_by_cell(
                row_stats, _pick_nearest_cells(similarities, salts), n_cells
            )
        yield pa.record_batch({"cell": np.arange(n_cells), "totals": list(totals)})

    salted = _add_salt(vectors).select("embedding", "_salt")
    partial_sums = salted.mapInArrow(
        compute_partial_sums, "cell bigint, totals array<double>"
    )
    aggregated = (
        partial_sums.select("cell", F.posexplode("totals"))
        .groupBy("cell", "pos")
        .agg(F.sum("col"))
        .toArrow()
    )
    cell_ids, positions, sums = (column.to_numpy() for column in aggregated.columns)
    totals = np.zeros((n_cells, EMBEDDING_SIZE + 2))
    totals[cell_ids, positions] = sums
    updated_model = CellModel(
        model.centres,
        _normalise_rows(totals[:, :EMBEDDING_SIZE]),
        totals[:, -2].astype(np.int64),
    )
    return updated_model, int(totals[:, -1].sum())
