import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from spreadwatch.session import SETTINGS
from spreadwatch.sources.lake import Lake
from tests.support.awkward import generate_edge_case_tables
from tests.support.rows import write_input_tables


@pytest.fixture(scope="session")
def spark():
    # Use a time zone far from UTC with daylight saving, since no result should depend on it.
    # Failed tasks are retried once, as they would be on a cluster.
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.driver.memory", "4g")
        .config(map=SETTINGS)
        .config("spark.sql.streaming.checkpoint.fileChecksum.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _sample_data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


class _LazyDataDirs(dict):
    """Resolves the sample directory lazily, so other tests can run without the sample data."""

    def __missing__(self, name: str) -> str:
        return {"sample": str(_sample_data_dir() / "sf0.01")}[name]


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the root directory of the sample datasets."""
    return _sample_data_dir()


@pytest.fixture(scope="session")
def folders(tmp_path_factory) -> dict[str, str]:
    """Return data directories: ``sample`` (realistic), ``awkward`` (edge cases) and ``empty``."""
    return _LazyDataDirs(
        awkward=write_input_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
        ),
        empty=write_input_tables(tmp_path_factory.mktemp("empty")),
    )


@pytest.fixture
def lake_of(spark, tmp_path_factory):
    """Return a factory that creates a lake with its tables seeded from the given rows."""

    def make_lake(**tables: list[dict]) -> Lake:
        return Lake(
            spark, write_input_tables(tmp_path_factory.mktemp("lake"), **tables)
        )

    return make_lake
