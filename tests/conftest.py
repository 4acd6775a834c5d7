"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import one_store
from tests.chain import DirtyDataGenerator, parse_csv_rows, write_tables
from tillcast.session import build_session
from tillcast.sources.tables import Tables


def _get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the tables sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Local Spark session in a time zone with DST. Wall-clock results must not depend on the session time zone."""
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.ui.retainedStages": "20000",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of the smallest realistic dataset."""
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def busy_dir() -> str:
    """Directory of a realistic dataset large enough to trigger sketch compression and to train models."""
    return _get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def dirty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of synthetic dirty tables with a high proportion of edge cases."""
    return write_tables(
        tmp_path_factory.mktemp("dirty"), DirtyDataGenerator(seed=1).tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def dirty(spark: SparkSession, dirty_dir: str) -> Tables:
    """`Tables` instance for the synthetic dirty dataset."""
    return Tables(spark, dirty_dir)


@pytest.fixture
def store_dir(tmp_path: Path) -> str:
    """Directory of the handwritten single-store dataset. Tests may modify it."""
    rows = {
        table: parse_csv_rows(table, csv_text)
        for table, csv_text in one_store.TABLES.items()
    }
    rows["refresh_requests"] = [
        {"store_id": 1, "as_of": as_of} for as_of in one_store.INSTANTS
    ]
    return write_tables(tmp_path / "tables", rows)


@pytest.fixture
def store(spark: SparkSession, store_dir: str) -> Tables:
    """`Tables` instance for the handwritten single-store dataset."""
    return Tables(spark, store_dir)


@pytest.fixture
def out(tmp_path: Path) -> str:
    """Path to an output directory that doesn't exist yet."""
    return str(tmp_path / "out")


@pytest.fixture
def configure(
    spark: SparkSession, request: pytest.FixtureRequest
) -> Callable[[str, str], None]:
    """Return a setter for Spark options that are unset on teardown. Use only for options the session leaves unset."""

    def set_option(key: str, value: str) -> None:
        spark.conf.set(key, value)
        request.addfinalizer(lambda: spark.conf.unset(key))

    return set_option
