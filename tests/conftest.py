"""Shared fixtures. ``TEST_DATA_DIR`` names the folder that holds the sample tables."""

import os

import pytest

from sonolake.operators.skew import SLICE_ROWS_SETTING
from sonolake.schemas import INPUT_SCHEMAS
from sonolake.session import create_local_session
from tests.odd_tables import make_edge_case_tables
from tests.support import settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone with DST, which must not shift any wall-clock timestamp."""
    session = create_local_session(
        memory="4g",
        settings={
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def at_scale(spark):
    """Exercise large-table code paths on small data by splitting hot keys and disabling automatic broadcast joins."""
    with settings(
        spark, {SLICE_ROWS_SETTING: "16", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield


def _sample_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale_factor}", pytrace=False
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of the smallest sample tables."""
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def training_dir():
    """Return the directory of sample tables large enough to evaluate a model."""
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write small edge-case tables with nulls, duplicates and extreme values, and return their directory."""
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Write an empty version of every input table and return their directory."""
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(INPUT_SCHEMAS, [])
    )
