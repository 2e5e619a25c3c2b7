"""Shared fixtures for the Spark session and the sample data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from stayline.runtime import build_session
from tests import samples
from tests.support import NO_COALESCE_CONF, configured


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def sliced(spark: SparkSession) -> Iterator[SparkSession]:
    """The session with partition coalescing disabled, so tiny tables span multiple partitions as large ones do."""
    with configured(spark, NO_COALESCE_CONF):
        yield spark


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Sample tables with about 700 customers."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Sample tables with about 7,000 customers, enough to evaluate a model."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(small_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """The small sample tables with hot keys, ties and other edge-case rows added."""
    return samples.write_edge_case_tables(small_dir, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(small_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """The deployed model, with all other tables empty."""
    return samples.write_empty_tables(small_dir, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def lone_dir(small_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """The deployed model, with a single row in each remaining table. The uploaded record has no attributes."""
    return samples.write_single_row_tables(small_dir, tmp_path_factory.mktemp("lone"))
