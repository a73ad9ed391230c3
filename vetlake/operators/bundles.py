"""Packing of neighbouring index cells into *bundles*, so that a search shuffles each query only a few times.

The larger the index, the more cells and lists a query probes. Bundles grow in size rather than in number, up to the
maximum tile size. A query is routed to each bundle at most once, with a bitmap of the lists to probe there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetlake.operators.cells import MAX_CELLS, split_batches
from vetlake.operators.groups import skew_aware_join
from vetlake.operators.lists import LIST_SCOPE
from vetlake.operators.similarity import LISTED_BLOCK_ROWS, group_indices_by_value

# Using fewer bundles than this, or than the cluster's core count, would leave cores idle.
MIN_BUNDLES = 16
# The vectors of a full bundle take 70 MB.
MAX_BUNDLE_VECTORS = 4 * LISTED_BLOCK_ROWS


class CellBundles:
    """Bundle layout for indexed ``vectors``, given the ascending ``cell_ids`` and their ``centroids``.

    Each bundle belongs to one corpus and numbers the lists of its cells consecutively. Only one ``layout`` row per
    corpus and cell is held in memory. Tiles of ``block_rows`` rows never split a multi-cell bundle.
    """

    def __init__(self, vectors: DataFrame, cell_ids: np.ndarray, centroids: np.ndarray):
        scope_counts = vectors.groupBy(*LIST_SCOPE).agg(
            F.count("*").alias("size"), (F.max("list") + 1).alias("n_lists")
        )
        scopes = scope_counts.toArrow().sort_by(
            [(name, "ascending") for name in LIST_SCOPE]
        )
        cells, sizes, self.n_lists = (
            scopes[name].to_numpy() for name in ("cell", "size", "n_lists")
        )
        self.corpora = scopes["corpus"].unique()
        corpus_offsets = self._first_scopes(scopes["corpus"])
        self.scopes = pa.array(corpus_offsets + cells)

        n_bundles = max(
            MIN_BUNDLES, vectors.sparkSession.sparkContext.defaultParallelism
        )
        capacity = min(int(sizes.sum()) // n_bundles, MAX_BUNDLE_VECTORS)
        self.block_rows = max(capacity, LISTED_BLOCK_ROWS)
        bundles = _pack_cells(
            corpus_offsets, centroids[np.searchsorted(cell_ids, cells)], sizes, capacity
        )
        list_offsets, self.bitmap_bytes = np.zeros((2, len(scopes)), np.int64)
        for bundle, members in group_indices_by_value(bundles).items():
            end_offsets = self.n_lists[members].cumsum()
            list_offsets[members], self.bitmap_bytes[bundle] = (
                end_offsets - self.n_lists[members],
                (end_offsets[-1] + 7) // 8,
            )
        self.layout = pa.table(
            {
                "corpus": scopes["corpus"],
                "cell": cells,
                "bundle": bundles,
                "first": list_offsets,
            }
        )

    def place(self, vectors: DataFrame) -> DataFrame:
        """Replace ``corpus`` and ``cell`` with ``bundle``, and renumber ``list`` within that bundle."""
        joined = skew_aware_join(
            vectors,
            vectors.sparkSession.createDataFrame(self.layout),
            LIST_SCOPE,
            "inner",
        )
        return joined.withColumn("list", F.col("first") + F.col("list")).drop(
            *LIST_SCOPE, "first"
        )

    def route(self, queries: DataFrame) -> DataFrame:
        """Replace ``probes`` from ``select_probe_lists`` with ``visits``: each ``bundle`` and a bitmap of its ``lists``."""

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                yield batch.drop_columns("probes").append_column(
                    "visits", self._visits(batch)
                )

        null_visits = F.lit(None).cast("array<struct<bundle: bigint, lists: binary>>")
        return queries.mapInArrow(
            route_batches,
            queries.drop("probes")
            .withColumn("visits", null_visits)
            .schema.toNullable(),
        )

    def query_rows(self, n_visits: int) -> int:
        """Return the query rows per tile. Only bundles with over twice the mean visit count are replicated to more tiles."""
        return max(
            self.block_rows, 2 * n_visits // max(len(self.layout["bundle"].unique()), 1)
        )

    def _first_scopes(self, corpora: pa.Array) -> np.ndarray:
        return (
            pc.index_in(corpora, self.corpora).fill_null(-1).to_numpy().astype(np.int64)
            * MAX_CELLS
        )

    def _visits(self, queries: pa.RecordBatch) -> pa.ListArray:
        query_idx, scope_idx, list_ids = self._probed_lists(queries)
        bundles = self.layout["bundle"].to_numpy()[scope_idx]
        bit_idx = self.layout["first"].to_numpy()[scope_idx] + list_ids
        _, first_idx, visit_idx = np.unique(
            query_idx * len(self.layout) + bundles,
            return_index=True,
            return_inverse=True,
        )
        offsets = np.append(0, self.bitmap_bytes[bundles[first_idx]].cumsum()).astype(
            np.int32
        )
        bits = np.zeros(offsets[-1], np.uint8)
        np.bitwise_or.at(
            bits, offsets[visit_idx] + bit_idx // 8, (1 << bit_idx % 8).astype(np.uint8)
        )
        bitmaps = pa.Array.from_buffers(
            pa.binary(),
            len(first_idx),
            [None, pa.py_buffer(offsets), pa.py_buffer(bits)],
        )
        visits = pa.StructArray.from_arrays(
            [pa.array(bundles[first_idx]), bitmaps], ["bundle", "lists"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(query_idx[first_idx], np.arange(len(queries) + 1)), visits
        )

    def _probed_lists(
        self, queries: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, ``layout`` row index and list ID of each probed list.

        Lists outside the layout are empty, so they are skipped.
        """
        probes = queries["probes"].flatten()
        query_idx = np.repeat(
            np.arange(len(queries)), queries["probes"].value_lengths()
        )
        scope_keys = (
            self._first_scopes(queries["corpus"])[query_idx]
            + probes.field("cell").to_numpy()
        )
        scope_idx = pc.index_in(scope_keys, self.scopes).fill_null(-1).to_numpy()
        lists = probes.field("lists")
        query_idx, scope_idx = (
            np.repeat(per_probe, lists.value_lengths())
            for per_probe in (query_idx, scope_idx)
        )
        list_ids = lists.flatten().to_numpy()
        in_layout = list_ids < np.append(self.n_lists, 0)[scope_idx]
        return query_idx[in_layout], scope_idx[in_layout], list_ids[in_layout]


def _pack_cells(
    corpora: np.ndarray, centroids: np.ndarray, sizes: np.ndarray, capacity: int
) -> np.ndarray:
    """Greedily assign cells to bundles: seed each with the largest unassigned cell, then add its nearest neighbours that fit."""
    bundles = np.full(len(sizes), -1)
    for seed in np.argsort(-sizes, kind="stable"):
        if bundles[seed] < 0:
            bundles[seed] = seed
            unassigned = np.flatnonzero((bundles < 0) & (corpora == corpora[seed]))
            nearest_first = unassigned[
                np.argsort(-centroids[unassigned] @ centroids[seed], kind="stable")
            ]
            bundles[
                nearest_first[sizes[seed] + sizes[nearest_first].cumsum() <= capacity]
            ] = seed
    return bundles
