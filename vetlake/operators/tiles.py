"""Partitioning of vectors into bounded-size tiles for pairwise comparison.

Vectors are compared within a *scope*, such as one pet or one index cell. A large scope is hash-partitioned
into blocks, and each pair of blocks forms a *tile* that any task can process. Scores are computed as matrix
products inside the task, so vector pairs are never materialised as rows, and a task needs only one tile at a
time, however skewed the scopes are. All input embeddings must be valid.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vetlake.operators.groups import skew_aware_join, union_all
from vetlake.schemas import EMBEDDING_SIZE
from vetlake.sources.scratch import materialise

# A full tile is about 10 MB and takes a few times longer to score than to shuffle.
BLOCK_ROWS = 16_384
SIZE_COLUMNS = ("n_queries", "n_candidates")

_MAX_SCORES_PER_BATCH = 1 << 19


def with_scope_sizes(
    queries: DataFrame, candidates: DataFrame, scope: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add per-scope ``n_queries`` and ``n_candidates`` to both inputs, dropping scopes missing from either.

    Embeddings are not required. Join them afterwards so they are shuffled only for rows that will be compared.
    """
    scope_rows = union_all(
        queries.select(*scope, F.lit(1).alias("n_queries")),
        candidates.select(*scope, F.lit(1).alias("n_candidates")),
    )
    sizes = materialise(
        scope_rows.groupBy(*scope)
        .agg(*(F.sum(name).alias(name) for name in SIZE_COLUMNS))
        .dropna()
    )
    return skew_aware_join(queries, sizes, scope, "inner"), skew_aware_join(
        candidates, sizes, scope, "inner"
    )


def build_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    scope: Sequence[str],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return one row per tile, with a block of ``queries`` and a block of ``candidates``.

    Both inputs must come from ``with_scope_sizes``. A block holds their remaining columns, with ``embedding`` last,
    for at most about ``block_rows`` rows. Each query-candidate pair in a scope occurs in exactly one tile.
    """
    return (
        _replicate_to_tiles(queries, candidates, scope, block_rows, block_rows)
        .groupBy(*scope, "query_block", "candidate_block")
        .agg(
            collect_block(F.col("query")).alias("queries"),
            collect_block(F.col("candidate")).alias("candidates"),
        )
        .select("queries", "candidates")
    )


def map_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    scope: Sequence[str],
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
    block_rows: int,
    query_rows: int,
) -> DataFrame:
    """Apply ``compare`` to tiles of at most about ``query_rows`` queries by ``block_rows`` candidates.

    A task holds a tile's candidates in memory and streams its queries, about ``block_rows`` at a time. A larger
    ``query_rows`` therefore needs no extra task memory and reduces how often the candidates are shuffled.
    """
    keys = [*scope, "query_block", "candidate_block"]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        candidate_tile, candidate_table = None, None
        for (*tile, is_query), runs in groupby(
            _split_batches_by_key(batches, [*keys, "is_query"]), itemgetter(0)
        ):
            rows = (
                pa.RecordBatch.from_struct_array(
                    run["query" if is_query else "candidate"]
                )
                for _, run in runs
            )
            if not is_query:
                candidate_tile = tile
                candidate_table = pa.Table.from_batches(rows)
            elif tile == candidate_tile:
                for query_table in _coalesce_batches(rows, block_rows):
                    yield from compare(query_table, candidate_table).to_batches()

    tile_rows = _replicate_to_tiles(
        queries, candidates, scope, query_rows, block_rows
    ).repartition(*keys)
    candidates_first = tile_rows.withColumn(
        "is_query", F.isnull("candidate")
    ).sortWithinPartitions(*keys, "is_query")
    return candidates_first.mapInArrow(process_partition, schema)


def _replicate_to_tiles(
    queries: DataFrame,
    candidates: DataFrame,
    scope: Sequence[str],
    query_rows: int,
    candidate_rows: int,
) -> DataFrame:
    """Hash each ``query`` and ``candidate`` to one block and replicate it for every block of the other side."""

    def assign_blocks(df: DataFrame, own_side: str) -> DataFrame:
        hash_columns = [
            name
            for name in df.columns
            if name not in ("embedding", *scope, *SIZE_COLUMNS)
        ]

        def block_id(side: str, size_column: str, block_rows: int) -> Column:
            n_blocks = F.greatest(F.ceil(F.col(size_column) / block_rows), F.lit(1))
            if side == own_side:
                return F.pmod(F.xxhash64(*hash_columns), n_blocks)
            return F.explode(F.sequence(F.lit(0), n_blocks - 1))

        return df.select(
            *scope,
            F.struct(*hash_columns, "embedding").alias(own_side),
            block_id("query", "n_queries", query_rows).alias("query_block"),
            block_id("candidate", "n_candidates", candidate_rows).alias(
                "candidate_block"
            ),
        )

    return union_all(
        assign_blocks(queries, "query"), assign_blocks(candidates, "candidate")
    )


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[list, pa.RecordBatch]]:
    """Split batches wherever any of ``keys`` changes, yielding ``(key values, slice)``. Keys must be non-null."""
    for batch in filter(len, batches):
        key_changed = reduce(
            pc.or_, (pc.not_equal(batch[key][1:], batch[key][:-1]) for key in keys)
        )
        for start, stop in pairwise(
            [0, *(np.flatnonzero(key_changed) + 1).tolist(), len(batch)]
        ):
            yield [batch[key][start].as_py() for key in keys], batch[start:stop]


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    """Buffer batches into tables, yielding each once it reaches ``min_rows``. The last table may be smaller."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def collect_block(row: Column) -> Column:
    """Collect the rows of a bounded-size group into an array, sorted so that task retries are deterministic."""
    return F.sort_array(F.collect_list(row))


class VectorBlocks:
    """A column of blocks unpacked inside a task: the flattened rows, their unit vectors and each block's row span."""

    def __init__(self, column: pa.ListArray):
        self.rows = column.flatten()
        self.vectors = to_unit_vectors(self.rows.field("embedding"))
        offsets = column.offsets.to_numpy()
        self.spans = [
            slice(start, stop)
            for start, stop in pairwise((offsets - offsets[0]).tolist())
        ]


def to_unit_vectors(embeddings: pa.Array) -> np.ndarray:
    """Return a double-precision matrix with one L2-normalised row per embedding."""
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(-1, EMBEDDING_SIZE)
    )
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def iter_cosine_batches(
    queries: np.ndarray, candidates: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(query offset, cosine similarities)`` for unit vectors, in query batches sized to stay in CPU cache."""
    if len(candidates):
        batch_size = max(16, _MAX_SCORES_PER_BATCH // len(candidates))
        for start in range(0, len(queries), batch_size):
            yield start, queries[start : start + batch_size] @ candidates.T
