"""Shared pytest fixtures."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from gleanery.session import CHECKPOINT_SETTING, build_session, changed_settings
from gleanery.sources import files
from gleanery.sources.tables import ALL_TABLES, CITY_CONFIG
from tests.support.frames import LARGE_DATA_CONF
from tests.support.odd_tables import write_edge_case_tables
from tests.support.tables import append_to_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local SparkSession set far from UTC, since results must not depend on the session time zone."""
    test_conf = {
        "spark.driver.memory": "6g",
        # Tests run many plans once each, so the optimizing JIT compiler isn't worth its overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session(os.environ.get("TEST_SPARK_MASTER", "local[*]"), test_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the sample dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small synthetic dataset of mostly edge cases and return its directory."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), seed=1)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write empty tables and a config with no cities, and return their directory."""
    directory = tmp_path_factory.mktemp("empty")
    for table in ALL_TABLES:
        append_to_table(directory, table, [])
    return append_to_table(
        directory,
        CITY_CONFIG,
        [{"file_name": "cities.json", "config_json": '{"cities": {}}'}],
    )


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def out_dir(tmp_path: Path) -> str:
    """Return a fresh output directory path."""
    return str(tmp_path / "out")


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Configure Spark to use the query plans it would choose for large inputs."""
    with changed_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture
def stop_at(monkeypatch: pytest.MonkeyPatch) -> Callable[[str], None]:
    """Return a function that fails the next write to a matching path, leaving data files but no ``_SUCCESS`` marker."""

    def inject_failure(pattern: str) -> None:
        original_write = files.write

        def write_then_fail(rows, path, *args):
            original_write(rows, path, *args)
            if re.search(pattern, path):
                monkeypatch.setattr(files, "write", original_write)
                Path(path, "_SUCCESS").unlink()
                raise InterruptedError("stopped by the test")

        monkeypatch.setattr(files, "write", write_then_fail)

    return inject_failure
