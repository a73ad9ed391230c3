"""Compute corpus-wide n-gram counts and make them available to each text.

A corpus has about as many n-grams as words, and most occur once. A ``groupBy`` and join with one row per n-gram would
shuffle them twice, at several times the size of the text. Instead, the distinct texts are hash-partitioned into blocks
of a few megabytes. Each block pre-aggregates its n-gram counts and shuffles them to hash buckets, with each n-gram
packed into four bytes. Each bucket sums the partial counts and returns totals only for n-grams seen more than once.

The number of blocks and buckets scales with the corpus, while their size stays constant. Texts are deduplicated before
the first shuffle, and a hot n-gram adds only one entry per block to its bucket. Packing stops helping once there are
more buckets than n-grams per block, at about a terabyte. The cost then matches one row per n-gram; larger blocks raise
that threshold.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetlake.llm.corpus import Columns, ddl_to_arrow_schema, digest, release_memory
from vetlake.llm.words import counts_to_offsets, run_start_mask, sum_by_group

CountLookup = Callable[[np.ndarray], np.ndarray]

BLOCK_BYTES = 4 << 20

_BUCKET_COUNTS_SCHEMA = "block bigint, bucket bigint, tags binary, counts binary"
_MAX_COUNT = np.iinfo(np.uint32).max


def map_with_counts(
    docs: DataFrame,
    hash_ngrams: Callable[[pa.Array], np.ndarray],
    map_fn: Callable[[pa.RecordBatch, CountLookup], Columns],
    output_ddl: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Count the 64-bit hashes from ``hash_ngrams(texts)`` over all distinct texts, then apply ``map_fn`` to each block.

    ``map_fn`` receives the block's ``digest`` and ``text`` (null as empty) and a function that looks up counts by hash,
    and returns the columns of ``output_ddl``. A hash has the same count in every block. Counts are never
    underestimated, but about one in ten thousand is overestimated due to a collision on both bucket and 32-bit tag.
    """
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    n_blocks = (
        texts.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    ) // block_bytes + 1
    hash_shift = 32 - (n_blocks - 1).bit_length()
    blocks = (
        texts.groupBy(F.pmod(F.xxhash64("text"), F.lit(n_blocks)).alias("block"))
        .agg(F.collect_set("text").alias("texts"))
        .select("block", F.explode("texts").alias("text"))
    )
    counts_schema = ddl_to_arrow_schema(_BUCKET_COUNTS_SCHEMA)
    output_schema = ddl_to_arrow_schema(output_ddl)

    def count_block(block: pa.Table) -> pa.Table:
        keys = hash_ngrams(block["text"].combine_chunks()) >> hash_shift
        return pa.table(
            _count_by_bucket(block["block"][0].as_py(), keys), counts_schema
        )

    def merge_bucket(partial_counts: pa.Table) -> pa.Table:
        return pa.table(_merge_bucket_counts(partial_counts), counts_schema).filter(
            pc.binary_length(pc.field("tags")) > 0
        )

    def map_block(block: pa.Table, bucket_counts: pa.Table) -> pa.Table:
        tags, sizes = _unpack_uint32(bucket_counts["tags"])
        repeated_keys = pa.array(
            np.repeat(bucket_counts["bucket"].to_numpy().astype(np.uint64) << 32, sizes)
            | tags
        )
        counts = pa.array(_unpack_uint32(bucket_counts["counts"])[0])

        def lookup_counts(ngram_hashes: np.ndarray) -> np.ndarray:
            return (
                counts.take(pc.index_in(ngram_hashes >> hash_shift, repeated_keys))
                .fill_null(1)
                .to_numpy()
            )

        result = pa.table(
            map_fn(block.combine_chunks().to_batches()[0], lookup_counts), output_schema
        )
        release_memory()
        return result

    global_counts = (
        blocks.groupBy("block")
        .applyInArrow(count_block, _BUCKET_COUNTS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(merge_bucket, _BUCKET_COUNTS_SCHEMA)
    )
    return (
        blocks.select("*", digest())
        .groupBy("block")
        .cogroup(global_counts.groupBy("block"))
        .applyInArrow(map_block, output_ddl)
    )


def _count_by_bucket(block_id: int, keys: np.ndarray) -> Columns:
    """Count a block's keys, returning one row per bucket. A key's low 32 bits are its tag; the rest are its bucket."""
    keys, counts = _count_sorted_values(np.sort(keys))
    buckets, sizes = _count_sorted_values(keys >> 32)
    return {
        "block": np.full(len(buckets), block_id),
        "bucket": buckets,
        "tags": _pack_uint32(keys, sizes),
        "counts": _pack_uint32(counts, sizes),
    }


def _merge_bucket_counts(partial_counts: pa.Table) -> Columns:
    """Replace a bucket's per-block counts with corpus-wide totals, dropping tags that occur only once."""
    (tags, sizes), (counts, _) = _unpack_uint32(partial_counts["tags"]), _unpack_uint32(
        partial_counts["counts"]
    )
    sorted_tag_index_pairs = np.sort(
        tags.astype(np.uint64) << 32 | np.arange(len(tags), dtype=np.uint64)
    )
    order, (_, blocks_per_tag) = sorted_tag_index_pairs.astype(
        np.uint32
    ), _count_sorted_values(sorted_tag_index_pairs >> 32)
    totals = np.empty_like(counts)
    totals[order] = np.repeat(
        np.minimum(sum_by_group(counts[order], blocks_per_tag), _MAX_COUNT),
        blocks_per_tag,
    )
    is_repeated = totals > 1
    sizes = sum_by_group(is_repeated, sizes)
    return {
        "block": partial_counts["block"],
        "bucket": partial_counts["bucket"],
        "tags": _pack_uint32(tags[is_repeated], sizes),
        "counts": _pack_uint32(totals[is_repeated], sizes),
    }


def _count_sorted_values(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    run_starts = np.flatnonzero(run_start_mask(sorted_values))
    return sorted_values[run_starts], np.diff(run_starts, append=len(sorted_values))


def _pack_uint32(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer((4 * counts_to_offsets(sizes)).astype(np.int32)),
        pa.py_buffer(values.astype("<u4")),
    ]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def _unpack_uint32(packed: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    return (
        np.frombuffer(b"".join(packed.to_pylist()), "<u4"),
        pc.binary_length(packed).to_numpy() // 4,
    )
