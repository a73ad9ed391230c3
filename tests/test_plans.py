"""Physical plan tests for predicate pushdown, column pruning and shuffles."""

import re

import pytest

from tests.support import get_physical_plan
from vetlake.queries import health, privacy, uploads


@pytest.fixture(autouse=True)
def whole_plans(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")


def test_timeline_is_sorted_and_pushes_down_date_filter(spark, sample_dir):
    timeline = health.health_timeline(spark, sample_dir)
    dates = timeline.toArrow()["event_date"].to_pylist()
    assert dates == sorted(dates, reverse=True)
    assert "GreaterThanOrEqual(event_date,2025-06-30)" in get_physical_plan(timeline)
    assert "description" not in get_physical_plan(timeline)


def test_filters_on_views_are_pushed_down(spark, sample_dir):
    health.health_timeline(spark, sample_dir)
    health.active_medications(spark, sample_dir)
    assert "EqualTo(event_type,lab)" in get_physical_plan(
        spark.sql("SELECT * FROM v_health_timeline WHERE event_type = 'lab'")
    )
    assert "EqualTo(species,cat)" in get_physical_plan(
        spark.sql("SELECT * FROM v_active_medications WHERE species = 'cat'")
    )


def test_validate_uploads_prunes_content_column(spark, sample_dir):
    assert "content" not in get_physical_plan(
        uploads.validate_uploads(spark, sample_dir)
    )


@pytest.mark.parametrize(
    "query",
    [
        uploads.validate_uploads,
        privacy.scan_pii,
    ],
)
def test_row_level_queries_do_not_shuffle(spark, sample_dir, query):
    assert "Exchange" not in get_physical_plan(query(spark, sample_dir))


@pytest.mark.parametrize("query", [health.pet_health_summary])
def test_every_shuffle_follows_a_partial_aggregate(spark, sample_dir, query):
    pre_shuffle_operators = re.findall(
        r"Exchange hashpartitioning.*\n\W*(\w+)",
        get_physical_plan(query(spark, sample_dir)),
    )
    assert pre_shuffle_operators and all(
        operator.endswith("Aggregate") for operator in pre_shuffle_operators
    )
