import os

import pytest

from feedgate.session import build_session
from feedgate.storage import SharedPath
from tests.model.checking import ReferenceDataset
from tests.odd_tables import write_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "3g",
        "spark.buffer.pageSize": "2m",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(temp_dir / "work"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        # This zone has a DST gap on 9 March 2025, which exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["odd", "sample", "empty"])
def world(request):
    """Return the brute-force reference model, parametrized over the edge-case, sample and empty datasets."""
    return ReferenceDataset(request.getfixturevalue(f"{request.param}_dir"))


@pytest.fixture(scope="session")
def odd_world(odd_dir):
    return ReferenceDataset(odd_dir)


@pytest.fixture
def folder(spark, tmp_path):
    """Return a fresh output folder for a job."""
    return SharedPath(spark, tmp_path / "job")
