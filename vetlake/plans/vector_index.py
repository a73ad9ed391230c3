"""Persistent inverted file (IVF) index of the vector store, for approximate nearest neighbour search across all pets.

The index has two levels. *Cells* are few enough to send to every task, and each has its own partition. Each cell is
split into *lists* of roughly equal size, so the number of lists grows with the data and they are stored as a table.
A search selects the nearest cells, then the nearest lists within them, then the nearest vectors within those. It must
probe more cells and lists as the data grows, so queries are shuffled to bundles of cells rather than to each one.
"""

from __future__ import annotations

from dataclasses import replace
from math import isqrt
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetlake.operators.bundles import CellBundles
from vetlake.operators.cells import (
    MAX_CELLS,
    CellModel,
    assign_cells,
    select_probe_cells,
    train_cells,
)
from vetlake.operators.groups import skew_aware_join
from vetlake.operators.lists import (
    LIST_SCOPE,
    assign_ivf_lists,
    select_probe_lists,
    rank_ivf_lists,
    train_ivf_lists,
)
from vetlake.operators.similarity import knn_search_in_lists, knn_search_in_scope
from vetlake.operators.tiles import with_scope_sizes
from vetlake.operators.vectors import UPDATE_ORDER, get_current_vectors
from vetlake.plans.vector_store import quarantine_unusable
from vetlake.schemas import EMBEDDING_SIZE, TableSpec
from vetlake.sources.scratch import materialise, staged
from vetlake.sources.table import Table
from vetlake.sources.warehouse import Warehouse

INDEX_CENTRES = TableSpec(
    "index_centres",
    """cell int NOT NULL, centre array<double> NOT NULL, build string NOT NULL, probed_cells int NOT NULL,
    probed_lists int NOT NULL""",
    key=("cell",),
)
INDEX_LISTS = TableSpec(
    "index_lists",
    "corpus string NOT NULL, cell int NOT NULL, list bigint NOT NULL, embedding array<float> NOT NULL",
    key=("corpus", "cell", "list"),
)
INDEX_VECTORS = TableSpec(
    "index_vectors",
    """embedding_id string NOT NULL, updated_at timestamp NOT NULL, update_id bigint NOT NULL, corpus string NOT NULL,
    embedding array<float> NOT NULL, cell int NOT NULL, list bigint NOT NULL, similarity double""",
    key=("embedding_id",),
    partition_by="cell",
    cluster_by=("corpus", "list"),
)

VECTORS_PER_LIST = 256
MIN_CELLS = 16
UNTUNED_CELLS, UNTUNED_LISTS = 8, 32


class _CoarseQuantizer(NamedTuple):
    """The stored first level of the index: up to ``MAX_CELLS`` centroids, plus the settings repeated on each row."""

    numbers: np.ndarray
    centres: np.ndarray
    build: str = "none"
    probed_cells: int = UNTUNED_CELLS
    probed_lists: int = UNTUNED_LISTS


class VectorIndex:
    """A vector index stored in a warehouse, which separate jobs can build, upsert into and search.

    A build writes to its own directories, then replaces the centroid table that references them. An upsert updates the
    vectors atomically. Searches therefore always see a complete index, even while a job runs or after it fails.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.centres = warehouse[INDEX_CENTRES]

    def build(
        self,
        updates: DataFrame,
        n_cells: int | None = None,
        list_vectors: int = VECTORS_PER_LIST,
    ) -> None:
        """Train a new index on the current vectors in ``updates``, replacing any existing index."""
        build_id = uuid4().hex
        with staged(_get_indexable_vectors(updates)) as vectors:
            n_cells = n_cells or min(
                max(isqrt(vectors.count() // list_vectors), MIN_CELLS), MAX_CELLS
            )
            cell_model = train_cells(vectors, n_cells)
            with staged(assign_cells(vectors, cell_model)) as assigned:
                self._add(assigned, build_id, list_vectors)
        non_empty_cells = np.flatnonzero(cell_model.sizes)
        self._publish(
            _CoarseQuantizer(
                non_empty_cells, cell_model.centres[non_empty_cells], build_id
            )
        )

    def upsert(self, updates: DataFrame) -> bool:
        """Upsert vectors by id, quarantine invalid ones, and return whether the index changed.

        An older update never overwrites a newer one. Training only runs if no index exists yet, and only partitions
        that lose a vector are rewritten. Upserts grow the lists, so rerun ``build`` once the data has grown severalfold.
        """
        quarantine_unusable(updates, self.warehouse)
        if self.centres.is_new():
            self.build(updates)
            return not self.centres.is_new()

        quantizer = self._top()
        stored = self.vectors().select(
            "embedding_id", F.struct(*UPDATE_ORDER).alias("stored")
        )
        is_newer = F.col("stored").isNull() | (
            F.struct(*UPDATE_ORDER) > F.col("stored")
        )
        newer = (
            _get_indexable_vectors(updates)
            .join(stored, "embedding_id", "left")
            .filter(is_newer)
            .drop("stored")
        )
        assigned = assign_cells(
            newer,
            CellModel(
                quantizer.centres, quantizer.centres, np.ones(len(quantizer.numbers))
            ),
        )
        with staged(
            assigned.withColumn("cell", F.lit(quantizer.numbers)[F.col("cell")])
        ) as changes:
            if changes.isEmpty():
                return False
            self._add(changes, quantizer.build, VECTORS_PER_LIST)
            return True

    def tune(
        self,
        queries: DataFrame,
        k: int = 5,
        recall: float = 0.97,
        sample_size: int = 500,
    ) -> None:
        """Tune how many cells and lists a search probes to reach the target ``recall`` of the true ``k`` nearest.

        Runs an exact search for about ``sample_size`` queries per corpus, and uses the highest probe counts required.
        """
        quantizer = self._top()
        rates = queries.groupBy("corpus").agg(
            F.ceil(F.count("*") / sample_size).alias("one_in")
        )
        sampled = skew_aware_join(queries, rates, ["corpus"], "inner").filter(
            F.pmod(F.xxhash64("query_id"), F.col("one_in")) == 0
        )
        sample = materialise(sampled.select("query_id", "corpus", "embedding"))
        indexed = self.vectors().select(
            "embedding_id", "corpus", "cell", "list", "embedding"
        )
        ranked_cells = select_probe_cells(
            sample, quantizer.numbers, quantizer.centres, len(quantizer.numbers)
        )
        exact = _nearest(sample, indexed, k, ["corpus"]).join(ranked_cells, "query_id")
        exact = materialise(
            exact.selectExpr(
                "query_id",
                "corpus",
                "cell",
                "list",
                "array_position(cells, cell) depth",
            )
        )

        def estimate_probes(hits: DataFrame, rank_col: str) -> int | None:
            """Return the probe count for one index level, allowing it half of the total recall loss."""
            per_corpus = hits.groupBy("corpus").agg(
                F.percentile_approx(rank_col, (1 + recall) / 2).alias("needed")
            )
            return per_corpus.agg(F.max("needed")).first()[0]

        if n_cells := estimate_probes(exact, "depth"):
            reachable = exact.filter(F.col("depth") <= n_cells)
            n_lists = UNTUNED_LISTS
            max_rank = 0
            while n_lists > max_rank:
                max_rank = 2 * n_lists
                ranked_lists = rank_ivf_lists(
                    select_probe_cells(
                        sample, quantizer.numbers, quantizer.centres, n_cells
                    ),
                    self._lists(quantizer),
                    max_rank,
                )
                n_lists = estimate_probes(
                    reachable.join(
                        ranked_lists, ["query_id", "cell", "list"], "left"
                    ).fillna(max_rank + 1),
                    "rank",
                )
            self._publish(
                quantizer._replace(probed_cells=n_cells, probed_lists=n_lists)
            )

    def vectors(self, cells: list[int] | None = None) -> DataFrame:
        """Return the vectors in ``cells`` (default: all) with their ``cell``, ``list`` and centroid ``similarity``."""
        return self._table(INDEX_VECTORS, self._top().build).read(cells)

    def search(
        self, queries: DataFrame, k: int = 5, **probe_overrides: int
    ) -> DataFrame:
        """Return each query's approximate ``k`` nearest neighbours in its ``corpus``, with ``update_id`` and exact scores.

        Uses the tuned probe counts unless ``probed_cells`` or ``probed_lists`` is passed. The result reflects the index
        at the time of this call, regardless of when it is evaluated.
        """
        quantizer = self._top()._replace(**probe_overrides)
        queries = materialise(queries.select("query_id", "corpus", "embedding"))
        ranked_cells = select_probe_cells(
            queries, quantizer.numbers, quantizer.centres, quantizer.probed_cells
        )
        cells = [
            row[0]
            for row in ranked_cells.select(F.explode("cells")).distinct().collect()
        ]
        candidates = (
            self._table(INDEX_VECTORS, quantizer.build)
            .read(cells)
            .drop("updated_at", "similarity")
        )
        bundles = CellBundles(candidates, quantizer.numbers, quantizer.centres)
        routed = materialise(
            bundles.route(
                select_probe_lists(
                    ranked_cells, self._lists(quantizer), quantizer.probed_lists
                )
            )
        )
        probes = routed.select("query_id", "embedding", F.inline("visits"))
        search_inputs = with_scope_sizes(probes, bundles.place(candidates), ["bundle"])
        return knn_search_in_lists(
            *search_inputs,
            k,
            ["bundle"],
            bundles.block_rows,
            bundles.query_rows(probes.count()),
        )

    def _add(self, vectors: DataFrame, build_id: str, list_vectors: int) -> None:
        """Upsert vectors already assigned to cells, first training lists for any (corpus, cell) pair that has none."""
        lists = self._table(INDEX_LISTS, build_id)
        without_lists = skew_aware_join(
            vectors,
            lists.read().select(*LIST_SCOPE).distinct(),
            LIST_SCOPE,
            "left_anti",
        )
        if not without_lists.isEmpty():
            lists.append(train_ivf_lists(without_lists, list_vectors))
        with staged(assign_ivf_lists(vectors, lists.read())) as assigned:
            self._table(INDEX_VECTORS, build_id).upsert(assigned)

    def _lists(self, quantizer: _CoarseQuantizer) -> DataFrame:
        return self._table(INDEX_LISTS, quantizer.build).read()

    def _top(self) -> _CoarseQuantizer:
        cells = sorted(self.centres.read().collect())
        cell_ids = np.array([cell.cell for cell in cells], dtype=np.int32)
        centroids = np.array([cell.centre for cell in cells]).reshape(
            -1, EMBEDDING_SIZE
        )
        return _CoarseQuantizer(cell_ids, centroids, *(cells[0][2:] if cells else ()))

    def _publish(self, quantizer: _CoarseQuantizer) -> None:
        cells = pa.table(
            {
                "cell": quantizer.numbers,
                "centre": pa.array(quantizer.centres.tolist(), pa.list_(pa.float64())),
            }
        )
        settings = {
            name: F.lit(getattr(quantizer, name))
            for name in ("build", "probed_cells", "probed_lists")
        }
        self.centres.replace(
            self.warehouse.spark.createDataFrame(cells)
            .coalesce(1)
            .withColumns(settings)
        )

    def _table(self, spec: TableSpec, build_id: str) -> Table:
        return self.warehouse[replace(spec, name=f"{spec.name}/{build_id}")]


def _get_indexable_vectors(updates: DataFrame) -> DataFrame:
    return get_current_vectors(updates, *UPDATE_ORDER, "corpus", "embedding").fillna(
        {"corpus": ""}
    )


def _nearest(
    queries: DataFrame, candidates: DataFrame, k: int, scope: list[str]
) -> DataFrame:
    return knn_search_in_scope(*with_scope_sizes(queries, candidates, scope), k, scope)
