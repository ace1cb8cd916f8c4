import os
from pathlib import Path

import pytest

from stopwise.operators import sizing
from stopwise.session import build_session
from tests.support import InputTables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a local session whose time zone is neither UTC nor the network's, to expose time zone dependencies."""
    session = build_session(
        "stopwise-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables {name}",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _data_folder("sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _data_folder("sf0.001")


@pytest.fixture
def tables(spark, tmp_path) -> InputTables:
    """Return a directory of empty input tables for a test to populate."""
    return InputTables(tmp_path / "tables")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Disable broadcast joins and AQE partition coalescing so small inputs exercise the large-input code paths."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", -1)
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
