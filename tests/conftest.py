"""Shared test fixtures."""

import os
from pathlib import Path

import pytest

from rosterlens.runtime.limits import MAX_GROUP_ROWS, MAX_LOOKUP_ROWS
from rosterlens.runtime.summaries import create_local_table
from rosterlens.session import build_session, configured
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": 8,
        # Avoid splitting tiny tables into one task and one file per core.
        "spark.sql.leafNodeDefaultParallelism": 2,
        "spark.ui.showConsoleProgress": False,
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Denver",
    }
    # Allow one retry per task, since tasks can also be retried on a cluster.
    session = build_session("rosterlens-tests", "local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Return a data directory of small tables containing edge-case values."""
    output_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from a DDL schema and rows."""
    return lambda schema, rows: create_local_table(spark, rows, schema)


@pytest.fixture
def scale_out(spark):
    """Force scale-out plans on small tables by disabling broadcasts and lowering row limits."""
    limits = {
        MAX_GROUP_ROWS: 20,
        MAX_LOOKUP_ROWS: 6,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with configured(spark, limits):
        yield


@pytest.fixture(params=["simple plan", "scale-out plan"])
def either_plan(request):
    """Run a test once with the default limits and once under ``scale_out``."""
    if request.param == "scale-out plan":
        request.getfixturevalue("scale_out")


@pytest.fixture(params=["usual tables", "odd tables"])
def any_dir(request, data_dir, odd_dir) -> str:
    """Run a test on the standard tables, and on the edge-case tables under ``scale_out``."""
    if request.param == "usual tables":
        return data_dir
    request.getfixturevalue("scale_out")
    return odd_dir
