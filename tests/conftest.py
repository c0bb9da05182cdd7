"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from marketbook.defaults import AS_OF_ENV_VAR
from marketbook.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.folders import AS_OF, write_tables


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    """Create a shared local SparkSession. Its time zone is far from UTC to expose time-zone-dependent results."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session", autouse=True)
def fixed_clock():
    """Pin the as-of time for reports to the end of the sample data."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv(AS_OF_ENV_VAR, AS_OF.isoformat())
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the sample tables at scale factor 0.01."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_rows() -> dict[str, list[dict]]:
    """Return the rows of the edge-case dataset, keyed by table name."""
    return generate_edge_case_tables(seed=3)


@pytest.fixture(scope="session")
def awkward_dir(spark, awkward_rows, tmp_path_factory) -> str:
    """Write the edge-case dataset as Parquet tables and return their directory."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_rows)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    """Return a directory in which every input table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))
