import os
from collections.abc import Iterator
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from blotter.session import get_session
from blotter.storage.scratch import materialize
from blotter.storage.table import Table
from tests.awkward import make_edge_case_tables
from tests.support import LARGE_DATA_CONF, configured, write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local SparkSession that retries failed tasks, as a cluster would.

    The session time zone observes daylight saving time to expose time zone dependencies.
    """
    session = get_session(
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Denver",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "4g",
            # No test runs long enough to benefit from the JVM's optimizing JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator:
    """Yield a function that overrides the Spark configuration for the rest of the test."""
    with ExitStack() as stack:
        yield lambda conf: stack.enter_context(configured(spark, conf))


@pytest.fixture
def as_if_large(configure) -> None:
    configure(LARGE_DATA_CONF)


@pytest.fixture(params=["as_it_is", "as_if_large"])
def any_size(request: pytest.FixtureRequest) -> None:
    """Run the test against both the small-input and large-input code paths."""
    if request.param == "as_if_large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def stored():
    """Return a function that materializes a DataFrame to Parquet and reads it back."""
    return lambda df: materialize(df, "input")


@pytest.fixture
def table(spark: SparkSession, tmp_path: Path) -> Table:
    return Table(spark, str(tmp_path / "table"))


def _get_dataset_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_data() -> str:
    return _get_dataset_path("sf0.001")


@pytest.fixture(scope="session")
def typical_data() -> str:
    return _get_dataset_path("sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return _get_dataset_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), **make_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["typical_data", "awkward_data", "empty_data"])
def any_data(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)
