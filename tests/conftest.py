"""Shared pytest fixtures for the Spark session and test datasets."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_tables
from tests.samples import SampleDataset
from tillbook import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a Spark session in a time zone with DST, to expose any dependence on the session time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages -Xms2g",
            "spark.driver.memory": "6g",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the sample data for all scale factors, or skip if ``TEST_DATA_DIR`` is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set.")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return an input directory with ties, nulls, duplicates and malformed payloads. Tests must not write to it."""
    dataset = SampleDataset(spark, tmp_path_factory.mktemp("awkward"))
    for name, rows in generate_edge_case_tables().items():
        dataset.land(name, rows)
    return dataset.path


@pytest.fixture
def sample(spark: SparkSession, tmp_path: Path) -> SampleDataset:
    """Return an input dataset containing only configuration, for the test to populate."""
    return SampleDataset(spark, tmp_path)
