import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from fareflow.session import local_session
from fareflow.sources.layers import Lake
from tests import datasets
from tests.rows import ZONE_CSV


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        # This time zone has a DST transition within the test data, exposing any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Denver",
        # Fail on codegen compilation errors, which would otherwise only slow a job down.
        "spark.sql.codegen.fallback": "false",
        # Tests read the metrics of completed stages, so these must not be evicted asynchronously.
        "spark.appStateStore.asyncTracking.enable": "false",
        "spark.driver.memory": "3g",
    }
    session = local_session(4, settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def own_session(spark: SparkSession) -> SparkSession:
    """Simulate a caller-provided session that uses Spark's default settings for partitioned writes."""
    session = spark.newSession()
    session.conf.unset("spark.sql.maxConcurrentOutputFileWriters")
    return session


def get_dataset_path(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_data() -> str:
    return get_dataset_path("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return get_dataset_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return datasets.write_edge_case_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def barren_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return datasets.write_all_invalid_dataset(tmp_path_factory.mktemp("barren"))


@pytest.fixture
def lake(tmp_path) -> Lake:
    zones_path = tmp_path / "zones.csv"
    zones_path.write_text(ZONE_CSV, encoding="utf-8")
    return Lake.under(str(tmp_path), zones=str(zones_path))
