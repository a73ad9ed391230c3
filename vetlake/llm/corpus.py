"""Shared helpers for corpus operators: text digests, memory-bounded Arrow tasks and checkpointing."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from vetlake.llm.words import run_start_mask
from vetlake.operators.groups import skew_aware_join
from vetlake.sources.scratch import staged

Columns = Mapping[str, Any]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def digest(text: Column | str = "text") -> Column:
    """Return a 128-bit hash of ``text`` for use as a compact shuffle key. Null is treated as empty."""
    return F.unhex(F.substring(F.sha2(F.coalesce(text, F.lit("")), 256), 1, 32)).alias(
        "digest"
    )


def split_words(text: Column | str) -> Column:
    """Split ``text`` on ASCII whitespace. Splitting on a single character is much faster than on a regex."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, cast to the types that the Arrow tasks expect."""
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))


def join_text_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``docs`` to ``results`` on the text ``digest``, nesting the input columns in a ``row`` struct.

    Nesting avoids name collisions with result columns. Results scale with the corpus, so they are never broadcast.
    """
    return skew_aware_join(
        docs.select(F.struct("*").alias("row"), digest()),
        results.hint("merge"),
        ["digest"],
    )


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def release_memory() -> None:
    """Return unused memory to the OS. Python workers are reused and would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_text_slices(
    batch: pa.RecordBatch, slice_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Yield slices of whole rows with about ``slice_bytes`` of ``text`` each, to bound memory usage."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64
    )
    for start, stop in pairwise(
        [*np.flatnonzero(run_start_mask(cumulative_bytes // slice_bytes)), len(batch)]
    ):
        yield batch.slice(start, stop - start)
    release_memory()


def map_texts(
    df: DataFrame,
    map_fn: Callable[[pa.RecordBatch], Columns],
    output_ddl: str,
    slice_bytes: int = 1 << 20,
) -> DataFrame:
    """Apply ``map_fn`` to slices of ``df`` on the executors. It must return the ``output_ddl`` columns by name."""
    output_schema = ddl_to_arrow_schema(output_ddl)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_text_slices(batch, slice_bytes):
                yield pa.RecordBatch.from_pydict(map_fn(batch_slice), output_schema)

    return df.mapInArrow(map_batches, output_ddl)


@contextmanager
def stored_steps(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that writes a DataFrame to the shared checkpoint directory and reads it back.

    A checkpointed step survives executor loss, so its shuffle files are cleaned up as soon as it is written and a
    job only needs disk space for its largest step. The checkpoints are deleted when the ``with`` block exits.
    """
    with ExitStack() as stack:
        if spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "false":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
            stack.callback(spark.conf.set, _SHUFFLE_CLEANUP_CONF, "false")
        yield lambda df: stack.enter_context(staged(df))
