"""Shared fixtures, including the local Spark session and the test data directories."""

import os
from pathlib import Path

import pytest

from tests.support.awkward import write_edge_case_tables, write_empty_tables
from tests.support.rows import Stopped
from tillhouse.session import build_session
from tillhouse.sources.tables import AppendTable


@pytest.hookimpl(trylast=True)
def pytest_collection_modifyitems(items):
    """Run one query comparison first. This starts all of them, so they run concurrently with the other tests."""
    first_comparison = next(
        (item for item in items if "outcomes" in item.fixturenames), None
    )
    items.sort(key=lambda item: item is not first_comparison)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={temp_dir / 'derby.log'}",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def typical_tables(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict[str, object]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, str(value))

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Disable automatic broadcast joins and partition coalescing to simulate query plans for large tables."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )


@pytest.fixture
def stop_at(monkeypatch, tmp_path):
    """Simulate a job crash by injecting a one-time failure just before or after the next write to a table."""
    original_append = AppendTable.append

    def inject_failure(table_path: str, after_writing: bool = False) -> None:
        pending_errors = [Stopped(table_path)]

        def failing_append(table, rows, batch_no=None):
            if not (
                str(tmp_path) in table.path
                and table.path.endswith(table_path)
                and pending_errors
            ):
                return original_append(table, rows, batch_no)
            if after_writing:
                original_append(table, rows, batch_no)
            raise pending_errors.pop()

        monkeypatch.setattr(AppendTable, "append", failing_append)

    return inject_failure
