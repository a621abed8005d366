"""Shared fixtures for the SparkSession and test data directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from promotide.session import build_session
from tests.support.messy import generate_messy_rows
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        # Small inputs must still span multiple partitions, as large ones do.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def calls_of(monkeypatch: pytest.MonkeyPatch) -> Callable[[object, str], list[tuple]]:
    """Spy on a function or method; the returned list records the positional arguments of each call."""

    def spy_on(target: object, name: str) -> list[tuple]:
        calls, original = [], getattr(target, name)

        def wrapper(*args: object, **kwargs: object) -> object:
            calls.append(args)
            return original(*args, **kwargs)

        monkeypatch.setattr(target, name, wrapper)
        return calls

    return spy_on


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Realistic tables with about 2,600 lines."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Realistic tables with about 27,000 lines."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def make_tables(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., str]:
    """Return a factory that writes the given rows to a new data directory; unspecified tables are empty."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), rows_by_table
    )


@pytest.fixture(scope="session")
def messy_dir(make_tables: Callable[..., str]) -> str:
    """Small random tables with many nulls, ties, duplicates and orphaned foreign keys."""
    return make_tables(**generate_messy_rows(seed=1))


@pytest.fixture(scope="session")
def empty_dir(make_tables: Callable[..., str]) -> str:
    return make_tables()
