"""Fixtures for the corpus operators."""

import os
from pathlib import Path

import pytest

from rosterlens.llm.common.steps import MAX_BROADCAST_BYTES
from rosterlens.session import configured


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture
def corpus(table):
    """Return a factory that builds a documents DataFrame, using each text's index as its ID."""
    return lambda texts: table("doc_id long, text string", enumerate(texts))


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcasts so that small tables use the same shuffle joins as large ones."""
    with configured(
        spark, {MAX_BROADCAST_BYTES: -1, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        yield
