"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import pytest

from daychain import build_session
from daychain.operators.skew import MIN_HOT_ROWS_SETTING
from daychain.plans.keyed_table import ROWS_PER_SHARD_SETTING
from tests.support.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            # Allow two attempts per task so that retries can be tested.
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            # The tests run many short jobs, which do not benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return a directory of the standard tables, with about a thousand reports each."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Return a directory of small standard tables populated with edge cases."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def split_hot_keys(spark):
    """Lower the hot-key row threshold so that tiny tables can trigger skew handling."""
    spark.conf.set(MIN_HOT_ROWS_SETTING, "2")
    yield
    spark.conf.unset(MIN_HOT_ROWS_SETTING)


@pytest.fixture
def small_shards(spark):
    """Lower the shard size so that small results are written as multiple shards."""
    spark.conf.set(ROWS_PER_SHARD_SETTING, "50")
    yield
    spark.conf.unset(ROWS_PER_SHARD_SETTING)


@pytest.fixture
def output(tmp_path) -> str:
    """Return an output path that does not exist yet."""
    return str(tmp_path / "out")
