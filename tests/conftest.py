from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lakeferry import Lake, Location, build_session
from tests.rough_tables import EdgeCaseTableGenerator, write_tables
from tests.support import data_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a SparkSession in a time zone with daylight saving, to expose time-zone-dependent results."""
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Duser.timezone=UTC -Dderby.stream.error.file={temp_dir / 'derby.log'}",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def folder(spark: SparkSession, tmp_path: Path) -> Location:
    return Location(spark, str(tmp_path))


@pytest.fixture
def lake(folder: Location) -> Lake:
    return Lake.at(folder)


@pytest.fixture(scope="session")
def sample_data() -> str:
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def rough_data(tmp_path_factory: pytest.TempPathFactory, sample_data: str) -> str:
    return write_tables(
        EdgeCaseTableGenerator(seed=1).tables,
        sample_data,
        tmp_path_factory.mktemp("rough"),
    )


@pytest.fixture(scope="session")
def unstamped_data(tmp_path_factory: pytest.TempPathFactory, sample_data: str) -> str:
    return write_tables(
        EdgeCaseTableGenerator(seed=2, stamps=False).tables,
        sample_data,
        tmp_path_factory.mktemp("unstamped"),
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory, sample_data: str) -> str:
    return write_tables({}, sample_data, tmp_path_factory.mktemp("empty"))
