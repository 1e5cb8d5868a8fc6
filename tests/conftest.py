"""Shared fixtures for the Spark session and the test exports."""

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from skyledger.session import build_session
from skyledger.sources.warehouse import Warehouse
from tests.compare import data_folder
from tests.exports import make_edge_case_tables, write_exports
from tests.sessions import SETTINGS_BY_SCALE, new_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-XX:ReservedCodeCacheSize=512m -Dderby.system.home={base_dir}",
        # Tests run the same plans in many sessions; disabling isolation lets them share the codegen cache.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
        # Results must not depend on the session time zone, so use one with DST that isn't UTC or the business zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
    }
    with build_session("tests", "local[*]", settings=settings) as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


@pytest.fixture(params=SETTINGS_BY_SCALE)
def either_plan(request, spark) -> SparkSession:
    """Run a test twice: with the query plans for small data, and with those for large, skewed data."""
    return new_session(spark, SETTINGS_BY_SCALE[request.param])


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def exports(tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes the named tables to a new directory and returns its path."""
    return lambda **tables: write_exports(tmp_path_factory.mktemp("exports"), **tables)


@pytest.fixture(scope="session")
def sample() -> str:
    return str(data_folder("sf0.001"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_exports(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_exports(tmp_path_factory.mktemp("empty"))
