"""Shared fixtures for Spark sessions, lakes and test data directories."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from tallylake.queries.catalog import QUERIES
from tallylake.session import build_session
from tallylake.storage.lake import Lake
from tests import awkward
from tests.support import LARGE_INPUT_SETTINGS, make_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "2",
        "spark.sql.session.timeZone": "UTC",
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.log.level": "OFF",
        "spark.sql.ui.explainMode": "simple",
        "spark.driver.memory": "4g",
        # Codegen and JIT optimization cost more than they save on tiny inputs.
        "spark.sql.codegen.wholeStage": "false",
        "spark.sql.codegen.factoryMode": "NO_CODEGEN",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large(spark) -> SparkSession:
    """Return a session that uses large-input query plans even for a few rows."""
    return make_session(spark, LARGE_INPUT_SETTINGS)


@pytest.fixture(params=["small", "large"])
def either(request, spark, large) -> SparkSession:
    """Parametrize a test over small-input and large-input query plans."""
    return spark if request.param == "small" else large


@pytest.fixture
def lake(spark) -> Lake:
    return Lake.fresh(spark)


@pytest.fixture
def query(spark, tmp_path) -> Callable[..., DataFrame]:
    """Return a function that runs a named query on the given rows; unspecified tables are empty."""

    def run_query(name: str, **tables: list[tuple]) -> DataFrame:
        return QUERIES[name](
            spark, awkward.write(dict.fromkeys(awkward.SCHEMAS, []) | tables, tmp_path)
        )

    return run_query


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    """Return the path of a dataset large enough to evaluate models and estimates."""
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def full_dir(data_root) -> str:
    """Return the path of a dataset large enough to train on rare labels."""
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return awkward.write(awkward.tables(seed=1), tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return awkward.write(
        dict.fromkeys(awkward.SCHEMAS, []), tmp_path_factory.mktemp("empty")
    )
