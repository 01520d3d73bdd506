import os
from pathlib import Path
from unittest import mock

import pytest

from oilwake.filesystem import Folder
from oilwake.session import build_session
from oilwake.sinks.store import Store


def pytest_addoption(parser):
    parser.addoption(
        "--sample", default="sf0.01", help="the subfolder of TEST_DATA_DIR to test on"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        # The tests run many small jobs, so large memory pages and verbose plans only add overhead.
        "spark.buffer.pageSize": "1m",
        "spark.sql.ui.explainMode": "simple",
        # Use a non-UTC zone to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    # Retry a failed task once, to mimic task retries on a cluster.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root, pytestconfig) -> str:
    return str(data_root / pytestconfig.getoption("sample"))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def crash_on_write():
    """Return a context manager factory that makes writes to a given table fail at commit time."""
    original_rename = Folder.rename

    def inject_failure(table_name: str):
        def rename_or_crash(folder: Folder, name: str, new_name: str) -> bool:
            if folder.path.endswith(f"/{table_name}") and folder.exists("data"):
                raise OSError(f"Simulated crash while writing {table_name}")
            return original_rename(folder, name, new_name)

        return mock.patch.object(Folder, "rename", rename_or_crash)

    return inject_failure
