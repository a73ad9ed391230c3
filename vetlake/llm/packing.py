"""Pack document pieces into training sequences with little padding and no further splitting."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vetlake.llm.packing_plan import Pattern, plan_packing
from vetlake.sources.scratch import materialise


def pack_pieces(
    pieces: DataFrame, window: int = 2048, depth: int = 3, length_classes: int = 512
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each row. A ``length`` outside 1 to ``window`` raises an error.

    Sequence ids start at 0, and the pieces in a sequence are contiguous. Lengths are rounded up into
    ``length_classes`` buckets and counted across all pieces. ``plan_packing`` turns this histogram into patterns, and
    the n-th piece of a class is assigned to the plan's n-th slot for that class. The plan size is bounded by the number
    of classes.

    Other columns pass through unchanged, including nulls, but existing ``sequence_id`` and ``offset`` columns are
    overwritten. Duplicate rows are packed separately. Slot assignment among pieces of equal length depends on the input
    partitioning. Empty input returns an empty result.
    """
    bucket_width = -(-window // length_classes)
    capacity = window // bucket_width
    length_class = F.when(
        F.col("length").between(1, window),
        F.least(F.ceil(F.col("length") / bucket_width), F.lit(capacity)),
    )
    validated_class = F.coalesce(
        length_class, F.raise_error(f"A piece must have from 1 to {window} tokens.")
    )
    bucketed = materialise(
        pieces.select(
            F.struct("*").alias("piece"),
            validated_class.alias("length_class"),
            F.spark_partition_id().alias("shard"),
            F.monotonically_increasing_id().alias("number"),
        )
    )
    partition_counts = bucketed.groupBy("length_class", "shard").count()
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in (
        partition_counts.groupBy("length_class").sum("count").collect()
    ):
        histogram[length] = count

    slots = _build_slot_assignments(pieces.sparkSession, plan_packing(histogram, depth))
    assigned = _rank_within_class(bucketed, partition_counts).join(
        F.broadcast(slots), "length_class"
    )
    assigned = assigned.filter(
        "rank >= first_rank AND rank < first_rank + repeats"
    ).selectExpr("piece", "place", "first_sequence + rank - first_rank AS sequence_id")
    offset = F.sum("piece.length").over(
        Window.partitionBy("sequence_id").orderBy("place")
    ) - F.col("piece.length")
    packed_piece = (
        F.col("piece")
        .withField("sequence_id", F.col("sequence_id"))
        .withField("offset", F.col("offset"))
    )
    return (
        assigned.withColumn("offset", offset)
        .select(packed_piece.alias("piece"))
        .select("piece.*")
    )


def assemble_sequences(
    packed: DataFrame, window: int = 2048, padding_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces' ``ids`` into one row per ``sequence_id``, with ``ids``, ``n_tokens`` and ``offsets``.

    ``ids`` is padded to ``window`` unless ``n_tokens`` is a power of two. ``offsets`` holds the start of each piece,
    for masking attention between documents.
    """
    sequences = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_length = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(window)
        .cast("int")
    )
    ids = F.call_function(
        "rpad",
        concatenated_ids,
        4 * padded_length,
        F.lit(padding_id.to_bytes(4, "little")),
    )
    return sequences.select(
        "sequence_id",
        ids.alias("ids"),
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
    )


def _rank_within_class(bucketed: DataFrame, partition_counts: DataFrame) -> DataFrame:
    """Add each piece's ``rank`` within its class. Classes can be heavily skewed, so rows are numbered per partition."""
    partition_offset = F.sum("count").over(
        Window.partitionBy("length_class").orderBy("shard")
    ) - F.col("count")
    local_rank = (
        F.row_number().over(
            Window.partitionBy("length_class", "shard").orderBy("number")
        )
        - 1
    )
    offsets = partition_counts.select(
        "length_class", "shard", partition_offset.alias("before")
    )
    return bucketed.join(offsets, ["length_class", "shard"]).withColumn(
        "rank", F.col("before") + local_rank
    )


def _build_slot_assignments(
    spark: SparkSession, plan: list[tuple[Pattern, int]]
) -> DataFrame:
    """Return one row per slot of each pattern, mapping a range of ranks to a range of sequence ids."""
    rows, next_rank, n_sequences = [], {}, 0
    for pattern, repeats in plan:
        for slot, length_class in enumerate(pattern):
            rows.append(
                (
                    length_class,
                    next_rank.get(length_class, 0),
                    repeats,
                    n_sequences,
                    slot,
                )
            )
            next_rank[length_class] = next_rank.get(length_class, 0) + repeats
        n_sequences += repeats
    columns = ["length_class", "first_rank", "repeats", "first_sequence", "place"]
    return spark.createDataFrame(
        pa.table(
            list(np.array(rows, np.int64).reshape(-1, len(columns)).T), names=columns
        )
    )
