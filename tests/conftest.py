from __future__ import annotations

import os
from functools import partial

import pytest

from tests import support
from tests.odd_tables import generate_edge_case_tables
from vetlake.session import build_session
from vetlake.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark():
    """Spark session with a time zone far from UTC, to expose time zone dependencies."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables.")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return support.write_source_folder(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return support.write_source_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def table(spark):
    """``table("pets", {"name": "Rex"}, ...)`` builds an input table, filling in the required columns."""
    return lambda name, *rows: spark.createDataFrame(
        support.make_arrow_table(name, rows)
    )


@pytest.fixture
def evaluate(spark):
    """``evaluate(function, values)`` applies a column function to each value."""
    return partial(support.evaluate, spark)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
