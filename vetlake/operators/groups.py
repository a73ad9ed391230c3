"""Per-key aggregations, joins and window operations that stay parallel under data skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vetlake.sources.scratch import materialise

# A window function processes a whole group in one task, so groups larger than this are split into slices.
SLICE_ROWS = 100_000
_MAX_SLICES = 100_000


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key by ``order_by``, breaking ties on the other columns from left to right.

    Nulls sort lowest. This is an aggregation, so each task shuffles at most one row per key.
    """
    return _select_row_per_key(df, keys, order_by, F.max)


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the minimum row per key, using the same ordering as ``max_row_per_key``."""
    return _select_row_per_key(df, keys, order_by, F.min)


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    aggregated = df.groupBy(*keys).agg(
        agg_func(F.struct(*order_by, *other_columns)).alias("_row")
    )
    return aggregated.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )


def get_latest_versions(df: DataFrame, key: str) -> DataFrame:
    """Return the latest row per key from a table, such as pets or medications, where each edit appends a version."""
    return max_row_per_key(df, [key], ["updated_at"])


def skew_aware_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` (many rows per key) to ``lookup`` (few rows per key) so that Spark can split a hot key.

    Adaptive query execution only splits a skewed join when both sides come directly from a shuffle. A side
    just aggregated by the same key needs no shuffle, which would leave the hot key in one task. Adding the
    key's hash to the join keys forces a shuffle on both sides. Spark still broadcasts a side that turns out
    to be small.
    """
    key_hash = F.hash(*on)
    joined = df.withColumn("_key_hash", key_hash).join(
        lookup.withColumn("_key_hash", key_hash), [*on, "_key_hash"], how
    )
    return joined.drop("_key_hash")


def split_large_groups(
    df: DataFrame, keys: Sequence[str], max_rows: int, census: DataFrame | None = None
) -> tuple[DataFrame, DataFrame | None, int]:
    """Return the rows of groups of at most ``max_rows``, the rows of larger groups or None, and the latter's estimated count.

    Group sizes are estimated from ``census``, a DataFrame that is cheap to read and has at least as many rows per key.
    If it is omitted, ``df`` is materialised first so that counting does not compute it twice.
    """
    if census is None:
        df = census = materialise(df)
    large_keys = census.groupBy(*keys).count().filter(F.col("count") > max_rows)
    n_rows = large_keys.agg(F.sum("count")).first()[0]
    if not n_rows:
        return df, None, 0
    large_keys = materialise(large_keys.select(*keys))
    return (
        skew_aware_join(df, large_keys, keys, "left_anti"),
        skew_aware_join(df, large_keys, keys, "left_semi"),
        n_rows,
    )


def add_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_rows: int = SLICE_ROWS,
    census: DataFrame | None = None,
) -> DataFrame:
    """Add ``group_size`` and ``position``, the 1-based row number by ``order_by`` within each group of non-null ``keys``.

    Large groups are numbered per slice, then offset by the row count of the preceding slices. For ``census``,
    see ``split_large_groups``.
    """

    def number_rows(input_df: DataFrame, *partition_by: str) -> DataFrame:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return input_df.withColumns(
            {
                "position": F.row_number().over(window).cast("bigint"),
                "group_size": F.count("*").over(full_window),
            }
        )

    small_groups, sliced = _slice_large_groups(df, keys, order_by, slice_rows, census)
    if sliced is None:
        return number_rows(small_groups, *keys)

    group_window = Window.partitionBy(*keys)
    offsets = (
        sliced.groupBy(*keys, "_slice")
        .count()
        .select(
            *keys,
            "_slice",
            (
                F.sum("count").over(group_window.orderBy("_slice")) - F.col("count")
            ).alias("_before"),
            F.sum("count").over(group_window).alias("_total"),
        )
    )
    large_groups = number_rows(sliced, *keys, "_slice").join(offsets, [*keys, "_slice"])
    large_groups = large_groups.withColumns(
        {
            "position": F.col("position") + F.col("_before"),
            "group_size": F.col("_total"),
        }
    )
    return number_rows(small_groups, *keys).unionByName(
        large_groups.drop("_slice", "_before", "_total")
    )


def add_lag_lead(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    slice_rows: int = SLICE_ROWS,
    census: DataFrame | None = None,
) -> DataFrame:
    """Add ``previous`` and ``following``: the nearest non-null ``value_col`` before and after each row in its group.

    ``keys`` must be non-null, and ``order_by`` must be unique among a group's rows that have a value. Besides
    ``lag``, this supports as-of joins: union both sides, with the value set on only one of them.
    """

    def lag_lead_columns(
        partition_by: Sequence[str], sort_by: Sequence[str], lag_col: str, lead_col: str
    ) -> tuple[Column, Column]:
        preceding_window = Window.partitionBy(*partition_by).rowsBetween(
            Window.unboundedPreceding, -1
        )
        return (
            F.last(lag_col, ignorenulls=True).over(preceding_window.orderBy(*sort_by)),
            F.last(lead_col, ignorenulls=True).over(
                preceding_window.orderBy(*map(F.desc, sort_by))
            ),
        )

    def with_lag_lead(input_df: DataFrame, *partition_by: str) -> DataFrame:
        previous, following = lag_lead_columns(
            partition_by, order_by, value_col, value_col
        )
        return input_df.withColumns({"previous": previous, "following": following})

    small_groups, sliced = _slice_large_groups(df, keys, order_by, slice_rows, census)
    if sliced is None:
        return with_lag_lead(small_groups, *keys)

    sort_key = F.when(F.col(value_col).isNotNull(), F.struct(*order_by))
    slice_boundaries = sliced.groupBy(*keys, "_slice").agg(
        F.min_by(value_col, sort_key).alias("_first"),
        F.max_by(value_col, sort_key).alias("_last"),
    )
    slice_lag, slice_lead = lag_lead_columns(keys, ["_slice"], "_last", "_first")
    fill_values = slice_boundaries.select(
        *keys, "_slice", slice_lag.alias("_earlier"), slice_lead.alias("_later")
    )
    large_groups = with_lag_lead(sliced, *keys, "_slice").join(
        fill_values, [*keys, "_slice"]
    )
    large_groups = large_groups.withColumns(
        {
            "previous": F.coalesce("previous", "_earlier"),
            "following": F.coalesce("following", "_later"),
        }
    )
    return with_lag_lead(small_groups, *keys).unionByName(
        large_groups.drop("_slice", "_earlier", "_later")
    )


def _slice_large_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_rows: int,
    census: DataFrame | None,
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of small groups, and the rows of large groups with a ``_slice`` id that increases with ``order_by``.

    Range partition boundaries are sampled and could differ on a retry, so the sliced rows are materialised.
    """
    small_groups, large_groups, n_rows = split_large_groups(
        df, keys, slice_rows, census
    )
    if large_groups is None:
        return small_groups, None
    sliced = large_groups.repartitionByRange(
        min(n_rows // slice_rows + 1, _MAX_SLICES), *keys, *order_by
    )
    return small_groups, materialise(
        sliced.withColumn("_slice", F.spark_partition_id())
    )
