"""Metrics for operational dashboards."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetlake.functions.times import MICROS_PER_SECOND, micros_between, utc_date
from vetlake.operators.conform import partition_date
from vetlake.operators.groups import min_row_per_key, union_all
from vetlake.operators.messages import PUBLISH_ORDER, decode_upload_messages
from vetlake.schemas import CORE_TABLES
from vetlake.sources.scratch import materialise

TRAILING_DAYS = 30


def compute_ingestion_metrics(queue: DataFrame, scans: DataFrame) -> DataFrame:
    """Compute metrics per UTC day: delivered and rejected upload messages, new assets, and their PDF scan statistics."""
    messages = materialise(
        decode_upload_messages(queue)
        .groupBy(
            *PUBLISH_ORDER,
            "asset_id",
            "asset_type",
            (F.col("status") == "admitted").alias("admitted"),
        )
        .agg(F.count("*").alias("n_deliveries"))
    )
    day = utc_date(F.col("publish_time")).alias("day")
    message_metrics = messages.groupBy(day).agg(
        F.sum("n_deliveries").alias("n_deliveries"),
        F.count("*").alias("n_messages"),
        F.count_if(~F.col("admitted")).alias("n_refused"),
    )

    scan_attempts = scans.groupBy("asset_id").agg(
        F.count("*").alias("n_scans"), F.min("processed_at").alias("first_read")
    )
    is_pdf = F.col("asset_type") == "pdf"
    wait_seconds = F.when(
        is_pdf,
        micros_between(F.col("publish_time"), F.col("first_read")) / MICROS_PER_SECOND,
    )
    asset_metrics = (
        min_row_per_key(messages.filter("admitted"), ["asset_id"], PUBLISH_ORDER)
        .join(scan_attempts, "asset_id", "left")
        .groupBy(day)
        .agg(
            F.count("*").alias("n_assets"),
            F.count_if(is_pdf).alias("n_pdfs"),
            F.count_if(is_pdf & F.col("n_scans").isNull()).alias("n_unscanned"),
            F.count_if(is_pdf & (F.col("n_scans") > 1)).alias("n_retried"),
            F.avg(wait_seconds).alias("avg_wait_seconds"),
            F.max(wait_seconds).alias("max_wait_seconds"),
        )
    )
    return message_metrics.join(asset_metrics, "day", "left").fillna(
        0, ["n_assets", "n_pdfs", "n_unscanned", "n_retried"]
    )


def active_pet_counts(*activity_dfs: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate the distinct pets with a row created on each UTC day, and in the 30-day window ending on that day.

    The input is scanned once into a HyperLogLog sketch per day, and only sketches are shuffled and merged. The
    default ``precision`` gives a standard error of 0.8%.
    """
    activity = union_all(
        *(
            df.select("pet_id", utc_date(F.col("created_at")).alias("day"))
            for df in activity_dfs
        )
    )
    # Hash the id first, because HLL sketches ignore empty strings.
    daily_sketches = activity.groupBy("day").agg(
        F.hll_sketch_agg(F.xxhash64("pet_id"), precision).alias("pets")
    )
    window_sketches = daily_sketches.select(
        "day",
        "pets",
        F.explode(F.sequence(F.lit(0), F.lit(TRAILING_DAYS - 1))).alias("age"),
    )
    counts = window_sketches.groupBy(F.date_add("day", F.col("age")).alias("day")).agg(
        F.max(F.when(F.col("age") == 0, F.hll_sketch_estimate("pets"))).alias(
            "pets_1d"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("pets")).alias("pets_30d"),
    )
    return counts.dropna(subset="pets_1d")


def build_partition_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Report row count, distinct ids, distinct pets and latest creation time per date partition of the six core tables."""
    all_rows = union_all(
        *(
            tables[spec.name].select(
                F.lit(spec.name).alias("table_name"),
                partition_date(spec).alias("partition_date"),
                F.col(spec.key[0]).alias("id"),
                "pet_id",
                "created_at",
            )
            for spec in CORE_TABLES
        )
    )
    return all_rows.groupBy("table_name", "partition_date").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("id").alias("n_ids"),
        F.count_distinct("pet_id").alias("n_pets"),
        F.max("created_at").alias("last_created_at"),
    )
