"""Partition index cells into inverted file (IVF) lists and select the lists that each query probes.

Queries have a unique ``query_id``, a ``corpus``, an ``embedding`` and ``cells`` from ``select_probe_cells``. Lists have
a ``corpus``, a ``cell``, an id in ``list`` and a centroid in ``embedding``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetlake.functions.embeddings import is_valid_embedding
from vetlake.operators.cells import MAX_CELLS, sample_centroids, split_batches
from vetlake.operators.groups import skew_aware_join
from vetlake.operators.similarity import (
    BROADCAST_ROWS,
    SCORE_SCALE,
    knn_search_in_scope,
    group_indices_by_value,
)
from vetlake.operators.tiles import to_unit_vectors, with_scope_sizes
from vetlake.schemas import EMBEDDING_SIZE
from vetlake.sources.scratch import materialise

LIST_SCOPE = ("corpus", "cell")

_MAX_CANDIDATES_PER_BATCH = 1 << 21
_NO_LIST = np.iinfo(np.int64).max


def train_ivf_lists(vectors: DataFrame, vectors_per_list: int) -> DataFrame:
    """Cluster the vectors of each corpus and cell into IVF lists of about ``vectors_per_list`` vectors.

    Centroids are sampled from the vectors and refined with one k-means iteration. There is no limit on their number.
    """
    list_counts = materialise(
        vectors.groupBy(*LIST_SCOPE).agg(
            F.ceil(F.count("*") / vectors_per_list).alias("n_lists")
        )
    )
    seeds = materialise(
        sample_centroids(
            skew_aware_join(vectors, list_counts, LIST_SCOPE, "inner"),
            F.col("n_lists"),
            LIST_SCOPE,
        )
    )
    norm = F.sqrt(
        F.aggregate("embedding", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    )
    assigned = assign_ivf_lists(
        vectors.select("embedding_id", *LIST_SCOPE, "embedding"), seeds
    ).withColumn("length", norm)
    dim_sums = (
        F.sum(F.col("embedding")[dim] / F.col("length"))
        for dim in range(EMBEDDING_SIZE)
    )
    directions = assigned.groupBy(*LIST_SCOPE, "list").agg(
        F.array(*dim_sums).cast("array<float>").alias("direction")
    )
    centroid = F.when(
        is_valid_embedding(F.col("direction")), F.col("direction")
    ).otherwise(F.col("embedding"))
    return seeds.join(directions, [*LIST_SCOPE, "list"]).select(
        *LIST_SCOPE, "list", centroid.alias("embedding")
    )


def assign_ivf_lists(
    vectors: DataFrame, lists: DataFrame, broadcast_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """Assign each vector to the nearest ``list`` in its corpus and cell."""
    queries = vectors.withColumnRenamed("embedding_id", "query_id").withColumn(
        "cells", F.array("cell")
    )
    with_probes = select_probe_lists(
        queries, lists, 1, broadcast_rows
    ).withColumnRenamed("query_id", "embedding_id")
    return with_probes.withColumn(
        "list", F.explode(F.flatten("probes.lists").cast("array<bigint>"))
    ).drop("probes")


def rank_ivf_lists(queries: DataFrame, lists: DataFrame, n_lists: int) -> DataFrame:
    """Return the ``n_lists`` nearest lists in each query's corpus and cells: ``query_id``, ``cell``, ``list`` and ``rank``."""
    scope = ["corpus", "probed"]
    query_cells = queries.withColumn("probed", F.explode("cells")).drop("cells")
    search_inputs = with_scope_sizes(
        query_cells, lists.withColumn("probed", F.col("cell")), scope
    )
    return knn_search_in_scope(*search_inputs, n_lists, scope).drop("score")


def select_probe_lists(
    queries: DataFrame,
    lists: DataFrame,
    n_lists: int,
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Replace ``cells`` with ``probes``: the ``lists`` that ``rank_ivf_lists`` selects, grouped by ``cell``.

    Up to ``broadcast_rows`` centroids are broadcast to avoid a shuffle. Larger sets use a tiled search.
    """
    if lists.count() > broadcast_rows:
        list_ids = F.sort_array(F.collect_list(F.col("list").cast("int"))).alias(
            "lists"
        )
        per_cell = (
            rank_ivf_lists(queries, lists, n_lists)
            .groupBy("query_id", "cell")
            .agg(list_ids)
        )
        probes = F.sort_array(F.collect_list(F.struct("cell", "lists"))).alias("probes")
        return queries.drop("cells").join(
            per_cell.groupBy("query_id").agg(probes), "query_id"
        )

    broadcast_centroids = queries.sparkSession.sparkContext.broadcast(
        _ListCentroids(lists.toArrow())
    )

    def add_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield batch.drop_columns("cells").append_column(
                "probes", broadcast_centroids.value.probes(batch, n_lists)
            )

    null_probes = F.lit(None).cast("array<struct<cell: int, lists: array<int>>>")
    return queries.mapInArrow(
        add_probes,
        queries.drop("cells").withColumn("probes", null_probes).schema.toNullable(),
    )


class _ListCentroids:
    """All list centroids, sorted in tie-breaking order. A *scope* encodes a corpus and a cell as one integer."""

    def __init__(self, lists: pa.Table):
        lists = lists.sort_by([(name, "ascending") for name in (*LIST_SCOPE, "list")])
        self.corpora = lists["corpus"].unique()
        self.cells = lists["cell"].to_numpy()
        self.numbers = lists["list"].cast(pa.int32()).to_numpy()
        self.vectors = to_unit_vectors(lists["embedding"].combine_chunks())
        self.scopes = self._first_scopes(lists["corpus"]) + self.cells

    def probes(self, queries: pa.RecordBatch, n_lists: int) -> pa.ListArray:
        """Compute the ``probes`` of each query, in chunks to limit the memory used by the score matrix."""
        unit_vectors = to_unit_vectors(queries["embedding"])
        cells = queries["cells"].flatten().to_numpy().reshape(len(queries), -1)
        scopes = self._first_scopes(queries["corpus"])[:, None] + cells
        starts = np.searchsorted(self.scopes, scopes)
        sizes = np.searchsorted(self.scopes, scopes, "right") - starts
        chunk_size = max(
            1, _MAX_CANDIDATES_PER_BATCH // sizes.sum(axis=1).max(initial=1)
        )
        chunks = (
            slice(start, start + chunk_size)
            for start in range(0, len(queries), chunk_size)
        )
        nearest = (
            self._nearest(unit_vectors[chunk], starts[chunk], sizes[chunk], n_lists)
            for chunk in chunks
        )
        return pa.concat_arrays(list(map(self._by_cell, nearest)))

    def _first_scopes(self, corpora: pa.Array) -> np.ndarray:
        return (
            pc.index_in(corpora, self.corpora).fill_null(-1).to_numpy().astype(np.int64)
            * MAX_CELLS
        )

    def _nearest(
        self,
        unit_vectors: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        n_lists: int,
    ) -> np.ndarray:
        """Return the indices of the nearest centroids in each query's ranges, ascending and padded with ``_NO_LIST``."""
        col_offsets = sizes.cumsum(axis=1) - sizes
        sort_keys = np.full((len(unit_vectors), sizes.sum(axis=1).max()), _NO_LIST)
        query_idx, range_idx = np.nonzero(sizes)
        for start, group_idx in group_indices_by_value(
            starts[query_idx, range_idx]
        ).items():
            rows = query_idx[group_idx]
            ranges = range_idx[group_idx]
            offsets = np.arange(sizes[rows[0], ranges[0]])
            scores = np.rint(
                unit_vectors[rows] @ self.vectors[start + offsets].T * SCORE_SCALE
            ).astype(np.int64)
            # Pack descending score and ascending centroid index into one sort key; the remainder recovers the index.
            sort_keys[rows[:, None], col_offsets[rows, ranges, None] + offsets] = (
                start + offsets - scores * len(self.vectors)
            )
        nearest = np.sort(sort_keys)[:, :n_lists]
        return np.sort(
            np.remainder(
                nearest, len(self.vectors), out=nearest, where=nearest != _NO_LIST
            )
        )

    def _by_cell(self, nearest: np.ndarray) -> pa.ListArray:
        query_idx, col_idx = np.nonzero(nearest != _NO_LIST)
        centroid_idx = nearest[query_idx, col_idx]
        group_starts = np.flatnonzero(
            np.diff(query_idx * MAX_CELLS + self.cells[centroid_idx], prepend=-1)
        )
        lists = pa.ListArray.from_arrays(
            np.append(group_starts, len(centroid_idx)), self.numbers[centroid_idx]
        )
        probes = pa.StructArray.from_arrays(
            [pa.array(self.cells[centroid_idx[group_starts]]), lists], ["cell", "lists"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(query_idx[group_starts], np.arange(len(nearest) + 1)),
            probes,
        )
