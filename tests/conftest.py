import os
from functools import partial
from pathlib import Path

import pytest

from holdfast.operators import joins
from holdfast.runtime import build_session
from tests import odd_data
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_data.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a dataset with rules and models but no customers, requests or scores."""
    config_tables = ("field_rules", "saved_linear_model", "saved_forest_nodes")
    tables = {
        name: rows if name in config_tables else []
        for name, rows in odd_data.tables().items()
    }
    return write_tables(tmp_path_factory.mktemp("empty"), **tables)


@pytest.fixture
def session_setting(spark, request):
    """Return a function that overrides a Spark session config for the duration of one test."""

    def set_conf(key: str, value: str) -> None:
        request.addfinalizer(partial(spark.conf.set, key, spark.conf.get(key)))
        spark.conf.set(key, value)

    return set_conf


@pytest.fixture
def uncoalesced(session_setting):
    """Disable AQE partition coalescing so that tests can inspect how rows are distributed."""
    session_setting("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def as_if_large(uncoalesced, monkeypatch):
    """Force small tables through the code paths for groups too large for one task and non-broadcast lookups."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
