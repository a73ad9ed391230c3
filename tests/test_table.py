"""Tests that table writes are atomic, preserve the partition layout and never delete data files."""

from datetime import date
from itertools import pairwise, permutations
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    at,
    configured,
    day,
    get_physical_plan,
    stopped_while_writing,
    values,
)
from vetlake.operators.conform import split_valid
from vetlake.plans.load import define_views, load_table, load_warehouse
from vetlake.schemas import (
    CORE_TABLES,
    DAILY_LOGS,
    HEALTH_EVENTS,
    MEDIA_ASSETS,
    MEDICATIONS,
    PETS,
    TRIAGE_SESSIONS,
)
from vetlake.sources.folder import SourceFolder
from vetlake.sources.scratch import get_checkpoint_root, materialise, staged
from vetlake.sources.table import Table
from vetlake.sources.warehouse import Warehouse


def list_data_files(table):
    return set(Path(table.path).rglob("*.parquet"))


def test_updates_move_rows_between_partitions_and_preserve_earlier_snapshots(
    table, warehouse
):
    logs = warehouse[DAILY_LOGS]
    logs.append(table("daily_logs", {"log_id": "a"}, {"log_id": "b"}, {"log_id": "c"}))
    snapshot_df = logs.read()
    snapshot_files = list_data_files(logs)

    logs.upsert(table("daily_logs", {"log_id": "a", "log_date": day(40)}))
    logs.update(
        table("daily_logs"),
        instead_of=table("daily_logs", {"log_id": "b"}, {"log_id": "c"})[["log_id"]],
    )
    logs.append_new(
        table("daily_logs", {"log_id": "a"}, {"log_id": "c", "log_date": day(1)})
    )

    assert values(logs.read(), "log_id", "log_date") == [("a", day(40)), ("c", day(1))]
    assert logs.read(within=[day(0)]).isEmpty()
    assert values(snapshot_df, "log_id") == ["a", "b", "c"]
    assert snapshot_files < list_data_files(logs)


def test_interrupted_merge_leaves_table_unchanged(table, warehouse):
    pets = warehouse[PETS]
    updates_df = table("pets", {"name": "new", "updated_at": at(days=1)})
    pets.merge(table("pets", {"name": "old"}), ["updated_at"])
    with stopped_while_writing("pets"):
        pets.merge(updates_df, ["updated_at"])
    assert values(pets.read(), "name") == ["old"]
    pets.merge(updates_df, ["updated_at"])
    assert values(pets.read(), "name") == ["new"]


def test_merge_is_order_independent_and_rerun_writes_no_files(spark, table, tmp_path):
    first = table(
        "pets", {"pet_id": "a", "breed": "old"}, {"pet_id": "b", "breed": "z"}
    )
    second = table(
        "pets",
        {"pet_id": "a", "updated_at": at(days=1)},
        {"pet_id": "b", "breed": "y"},
        {"pet_id": "c"},
    )
    for i, batches in enumerate(permutations([first, second])):
        pets = Table(spark, str(tmp_path / str(i)), PETS)
        for batch in batches:
            pets.merge(batch, ["updated_at"])
        files = list_data_files(pets)
        pets.merge(batches[0], ["updated_at"])
        assert values(pets.read(), "pet_id", "breed") == [
            ("a", None),
            ("b", "z"),
            ("c", None),
        ]
        assert list_data_files(pets) == files


def test_set_columns_preserves_other_columns_and_duplicate_rows(table, warehouse):
    assets = warehouse[MEDIA_ASSETS]
    assets.append(
        table(
            "media_assets",
            *[{"asset_id": "a", "caption": "kept"}] * 2,
            {"asset_id": "b"},
        )
    )
    assets.set_columns(
        table("media_assets", {"asset_id": "a", "location": "set"}).select(
            "asset_id", "location"
        )
    )
    assert values(assets.read(), "asset_id", "caption", "location") == [
        *[("a", "kept", "set")] * 2,
        ("b", None, None),
    ]


def test_plain_parquet_read_of_current_folders_matches_table(spark, table, warehouse):
    logs = warehouse[DAILY_LOGS]
    logs._publish(logs.pointer()._replace(number=97), [])
    logs.append(
        table(
            "daily_logs",
            {"log_id": "a"},
            {"log_id": "b"},
            {"log_id": "c", "log_date": day(1)},
        )
    )
    replaced, untouched = logs.folders()
    logs.append(table("daily_logs", {"log_id": "d"}))
    logs.upsert(table("daily_logs", {"log_id": "a", "unit": "kg"}))

    assert values(spark.read.parquet(*logs.folders())) == values(logs.read())
    assert values(logs.read(), "log_id", "unit") == [
        ("a", "kg"),
        ("b", None),
        ("c", None),
        ("d", None),
    ]
    assert untouched in logs.folders() and logs.superseded_folders() == [replaced]
    assert "Join" not in get_physical_plan(logs.read())

    logs.replace(logs.read())
    assert len(logs.folders()) == 2 and logs.read().count() == 4


def test_create_is_idempotent_and_rejects_schema_mismatch(spark, tmp_path):
    for _ in range(2):
        Table(spark, str(tmp_path), PETS).create()
    with pytest.raises(ValueError, match="another schema"):
        Table(spark, str(tmp_path), DAILY_LOGS).create()


def test_files_are_partitioned_by_utc_date_and_clustered(table, warehouse):
    rows = [
        {"pet_id": f"p{i * 7 % 10}", "created_at": at(hours=i % 2 * 12)}
        for i in range(40)
    ]
    sessions = warehouse[TRIAGE_SESSIONS]
    sessions.append(table("triage_sessions", *rows))
    assert sorted(path.parent.name for path in list_data_files(sessions)) == [
        "day=2026-06-10",
        "day=2026-06-11",
    ]
    for path in list_data_files(sessions):
        pet_ids = pq.ParquetFile(path).read()["pet_id"].to_pylist()
        assert pet_ids == sorted(pet_ids)


def test_skewed_partition_is_split_by_pet_id_range_and_hot_key_spans_multiple_files(
    spark, warehouse
):
    pet_id = (
        F.when(F.col("id") % 2 == 0, "500 hot")
        .otherwise((F.col("id") % 1000).cast("string"))
        .alias("pet_id")
    )
    ids = spark.range(40_000, numPartitions=8).select(
        F.sha2(F.col("id").cast("string"), 256).alias("log_id"), pet_id
    )
    constants = {"log_date": day(0), "log_type": "note", "created_at": at()}
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        warehouse[DAILY_LOGS].append(
            ids.withColumns({name: F.lit(value) for name, value in constants.items()})
        )
    files = sorted(
        pq.ParquetFile(path).read()["pet_id"].to_pylist()
        for path in list_data_files(warehouse[DAILY_LOGS])
    )
    assert sum(map(len, files)) == 40_000 and max(map(len, files)) <= 10_000
    assert all(earlier[-1] <= later[0] for earlier, later in pairwise(files))


def test_boundary_dates_round_trip(table, warehouse):
    logs = warehouse[DAILY_LOGS]
    boundary_dates = [date.min, date(1582, 10, 10), date.max]
    logs.append(
        table("daily_logs", *({"log_date": log_date} for log_date in boundary_dates))
    )
    assert (
        values(logs.read(within=logs.dates_of(logs.read())), "log_date")
        == boundary_dates
    )


def test_date_filters_prune_daily_and_monthly_partitions(spark, table, tmp_path):
    for grain in ("day", "month"):
        logs = Warehouse(spark, str(tmp_path), grain)[DAILY_LOGS]
        logs.append(
            table(
                "daily_logs",
                *({"log_date": day(offset)} for offset in (-40, -1, 0, 30)),
            )
        )
    assert values(logs.read(since=day(0)), "log_date") == [
        day(0),
        day(0),
        day(30),
        day(30),
    ]
    assert len(logs.read(since=day(0)).inputFiles()) == 4
    scanned_partitions = sorted(
        Path(file).parent.name for file in logs.read(within=[day(-1)]).inputFiles()
    )
    assert scanned_partitions == ["day=2026-06-09", "month=2026-06-01"]


def test_null_in_required_column_fails_write(table, warehouse):
    with pytest.raises(Exception, match="health_events.title must not be null"):
        warehouse[HEALTH_EVENTS].append(table("health_events", {"title": None}))
    assert warehouse[HEALTH_EVENTS].is_new()


def test_split_valid_casts_types_applies_defaults_and_rejects_invalid_rows(table):
    input_df = table(
        "media_assets", {"caption": "12"}, {"caption": "many", "filename": None}
    )
    valid_df, rejected_df = split_valid(
        input_df.withColumn("file_size_bytes", F.col("caption")).drop("dlp_scanned"),
        MEDIA_ASSETS,
    )
    assert valid_df.columns == MEDIA_ASSETS.columns
    assert values(valid_df, "file_size_bytes", "dlp_scanned") == [(12, False)]
    assert values(rejected_df, "errors") == [["filename", "file_size_bytes"]]


def test_load_quarantines_rows_missing_required_values(table, warehouse):
    for _ in range(2):
        load_table(
            table("health_events", {}, {"title": None}), HEALTH_EVENTS, warehouse
        )
    assert values(warehouse[HEALTH_EVENTS].read(), "event_id") == ["0"]
    assert values(warehouse.quarantine("health_events").read(), "reason") == ["title"]


def test_rerun_after_interrupted_load_matches_source_row_counts(
    spark, odd_dir, warehouse
):
    source = SourceFolder(spark, odd_dir)
    with stopped_while_writing("daily_logs"):
        load_warehouse(source, warehouse, day(0))
    load_warehouse(source, warehouse, day(0))
    assert [warehouse[spec].read().count() for spec in CORE_TABLES] == [
        source[spec.name].count() for spec in CORE_TABLES
    ]


def test_views_filter_by_active_flag_and_date_window(spark, table, warehouse):
    dates = [date(2023, 2, 27), date(2023, 2, 28), date(2024, 6, 1), date(2023, 9, 1)]
    warehouse[PETS].append(table("pets", {"pet_id": "x"}))
    warehouse[HEALTH_EVENTS].append(
        table("health_events", {"pet_id": "stray"}, *({"event_date": d} for d in dates))
    )
    ended = {"name": "ended", "is_active": True, "end_date": dates[0]}
    unflagged = {"name": "unflagged"}
    warehouse[MEDICATIONS].append(table("medications", ended, unflagged))

    define_views(warehouse, as_of=date(2024, 2, 29))
    assert [
        row.event_date for row in spark.table("v_health_timeline").collect()
    ] == sorted(dates[1:], reverse=True)
    assert values(spark.sql("SELECT * FROM v_active_medications"), "medication") == [
        "ended"
    ]


def test_intermediate_results_use_checkpoint_dir_and_staged_files_are_cleaned_up(spark):
    root = get_checkpoint_root(spark).removeprefix("file:")
    assert all(root in path for path in materialise(spark.range(3)).inputFiles())
    with staged(spark.range(3)) as staged_df:
        paths = [Path(path.removeprefix("file://")) for path in staged_df.inputFiles()]
        assert paths and all(path.exists() for path in paths)
    assert not any(path.exists() for path in paths)


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))
