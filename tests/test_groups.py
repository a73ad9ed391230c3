"""Test that per-key operations return the same results whether or not a hot key is split into slices."""

from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_tables_equal,
    configured,
    get_physical_plan,
    run_sql,
    values,
)
from vetlake.operators import labs, lineage, logs, timeline, triage_audit
from vetlake.operators.components import assign_connected_groups
from vetlake.operators.groups import (
    _slice_large_groups,
    skew_aware_join,
    get_latest_versions,
    add_row_numbers,
    add_lag_lead,
)
from vetlake.operators.identity import resolve_pet_identities
from vetlake.queries import health_sql, quality_sql, triage_sql
from vetlake.sources.folder import SourceFolder


@pytest.fixture(scope="module")
def rows():
    """Return skewed rows: a hot key so sparse that some slices are all null, a mid-sized key, and many small keys."""
    rng = Random(0)
    keys = ["hot"] * 300 + ["warm"] * 40 + [f"cold{i % 30}" for i in range(90)]
    rng.shuffle(keys)
    return [
        (key, index, index if rng.random() < 0.08 else None)
        for index, key in enumerate(keys)
    ]


@pytest.fixture(scope="module")
def frame(spark, rows):
    return spark.createDataFrame(rows[::-1], "key string, place int, value int")


@pytest.mark.parametrize("slice_rows", [10, 1000])
def test_row_numbers_are_assigned_per_group(frame, rows, slice_rows):
    group_sizes = Counter(key for key, _, _ in rows)
    row_numbers = Counter()
    expected = []
    for key, index, _ in rows:
        row_numbers[key] += 1
        expected.append((index, row_numbers[key], group_sizes[key]))
    assert (
        values(
            add_row_numbers(frame, ["key"], ["place"], slice_rows),
            "place",
            "position",
            "group_size",
        )
        == expected
    )


@pytest.mark.parametrize("slice_rows", [10, 1000])
def test_lag_and_lead_skip_nulls_across_slices(frame, rows, slice_rows):
    non_null_values = defaultdict(list)
    for key, _, value in rows:
        non_null_values[key] += [] if value is None else [value]
    expected = [
        (
            index,
            max(
                (value for value in non_null_values[key] if value < index), default=None
            ),
            min(
                (value for value in non_null_values[key] if value > index), default=None
            ),
        )
        for key, index, _ in rows
    ]
    result_df = add_lag_lead(frame, ["key"], ["place"], "value", slice_rows)
    assert values(result_df, "place", "previous", "following") == expected


def test_hot_key_is_split_into_bounded_slices(frame):
    unsliced_df, sliced_df = _slice_large_groups(
        frame, ["key"], ["place"], 50, census=None
    )
    assert unsliced_df.count() == 130
    assert max(values(sliced_df.groupBy("_slice").count(), "count")) <= 75


def test_aqe_splits_skewed_partition_when_joining_to_an_aggregate(spark):
    facts_df = spark.range(30_000, numPartitions=8).select(
        "id", F.expr("if(id % 3 = 0, 0, id)").alias("key")
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.shuffle.partitions": "64",
    }
    with configured(spark, skew_join_conf):
        joined_df = skew_aware_join(facts_df, facts_df.groupBy("key").count(), ["key"])
        assert joined_df.toArrow().num_rows == 30_000
        assert "skew=true" in get_physical_plan(joined_df)


def test_latest_version_breaks_ties_by_greatest_row_with_nulls_lowest(table):
    allergy_lists = [None, [], [None], ["a"], ["a", None]]
    versions = [
        {"pet_id": f"p{i}", "allergies": allergies}
        for i in range(4)
        for allergies in allergy_lists[i : i + 2]
    ]
    latest_rows = values(
        get_latest_versions(table("pets", *versions), "pet_id"), "pet_id", "allergies"
    )
    assert [allergies for _, allergies in latest_rows] == allergy_lists[1:]


@pytest.mark.parametrize(
    ("operator", "tables", "statement"),
    [
        (
            timeline.full_timeline,
            ["health_events", "medications", "daily_logs"],
            health_sql.NUMBERED_HISTORY,
        ),
        (logs.weight_trend, ["daily_logs"], health_sql.WEIGHT_TRENDS),
        (labs.lab_trends, ["health_events"], health_sql.LAB_TRENDS),
        (
            lineage.find_event_sources,
            ["health_events", "media_assets"],
            quality_sql.RELINKED_SOURCES,
        ),
        (
            triage_audit.audit_retrieval,
            ["triage_sessions", "kb_chunks", "vector_updates"],
            triage_sql.RETRIEVAL_AUDIT,
        ),
    ],
    ids=["timeline", "weights", "labs", "sources", "retrieval"],
)
def test_operators_match_reference_sql_when_groups_are_sliced(
    spark, odd_dir, operator, tables, statement
):
    source = SourceFolder(spark, odd_dir)
    result_df = operator(*(source[name] for name in tables), slice_rows=3)
    assert_tables_equal(result_df.toArrow(), run_sql(statement, odd_dir))


def test_sliced_results_are_deterministic_after_shuffle_file_loss(spark, frame):
    result_df = add_row_numbers(frame, ["key"], ["place"], slice_rows=10)
    expected = sorted(result_df.collect(), key=lambda row: row.place)
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(result_df.collect(), key=lambda row: row.place) == expected


def test_finds_connected_components_for_chains_stars_and_cycles(spark):
    chain = [f"c{i:03}" for i in range(120)]
    star = [f"s{i:03}" for i in range(60)]
    cycle = [("x", "é"), ("é", "Z"), ("Z", "x"), ("x", "é")]
    edges = [*zip(chain[1:], chain), *((leaf, star[-1]) for leaf in star), *cycle]
    components = [chain, star, ["x", "é", "Z"], ["alone"]]
    nodes_df = spark.createDataFrame(
        [(node,) for component in components for node in component], "id string"
    )
    result_df = assign_connected_groups(
        nodes_df, "id", spark.createDataFrame(edges, "a string, b string")
    )
    assert values(result_df) == sorted(
        (node, min(component), len(component))
        for component in components
        for node in component
    )


def test_identities_resolve_transitively_by_microchip_and_profile_across_versions(
    table,
):
    profile = {"owner_id": "o", "date_of_birth": None}
    profile_with_dob = {**profile, "date_of_birth": 1}
    pets_df = table(
        "pets",
        {"pet_id": "d", "microchip_id": "999 000-000000001"},
        {"pet_id": "c", "microchip_id": "999000000000001"},
        {"pet_id": "c", "name": " REX", **profile_with_dob},
        {"pet_id": "b", "name": "rex", **profile_with_dob},
        {"pet_id": "y", "name": "rex", "microchip_id": "0" * 15, **profile},
        {"pet_id": "z", "name": "rex", "microchip_id": "0" * 15, **profile},
    )
    assert values(resolve_pet_identities(pets_df)) == [
        ("b", "b", 3),
        ("c", "b", 3),
        ("d", "b", 3),
        ("y", "y", 1),
        ("z", "z", 1),
    ]
