"""Shared fixtures for the Spark session and input table directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from ledgerloom.session import build_session
from tests.support.rough import write_corrupted_copy
from tests.support.sources import SourceTables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.driver.memory": "8g",
        # Skip checksum files, which would double the cost of writing thousands of tiny test files.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # This zone has a 30-minute DST shift within the test data, which must not affect results.
        "spark.sql.session.timeZone": "Australia/Lord_Howe",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark session settings until the test ends."""
    original_settings = {}

    def apply_overrides(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_overrides
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def rough_dir(sample_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of sample tables with corrupted payloads and conflicting replays."""
    return write_corrupted_copy(sample_dir, tmp_path_factory.mktemp("rough"))


@pytest.fixture
def sources(tmp_path: Path) -> SourceTables:
    """Return empty input tables for a test to populate."""
    return SourceTables(tmp_path / "sources")


@pytest.fixture
def warehouse_dir(tmp_path: Path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def run(spark: SparkSession, sources: SourceTables) -> Callable[..., DataFrame]:
    """Return a function that adds events to the test's input tables and runs a job on them."""

    def run_job(
        job: Callable[..., DataFrame], *events: dict, **options: object
    ) -> DataFrame:
        sources.add("ledger_events", events)
        return job(spark, sources.dir, **options)

    return run_job
