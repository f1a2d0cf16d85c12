"""Shared fixtures: one local Spark session for all tests, and the test data directories."""

import pytest

from marketframe.session import CHECKPOINT_DIR, build_session
from marketframe.sources.store import Store
from tests import awkward_data
from tests.support import get_data_dir, shrunken_limits, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    if not session.conf.get(CHECKPOINT_DIR, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


@pytest.fixture(scope="session")
def awkward_tables():
    return awkward_data.generate_tables(seed=7)


@pytest.fixture(scope="session")
def awkward_dir(awkward_tables, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_tables)


@pytest.fixture
def as_on_a_large_cluster(spark):
    with shrunken_limits(spark):
        yield


@pytest.fixture(params=["sf0.01", "awkward"])
def data_dir(request):
    """Parametrize a test over the regular dataset and the edge-case one, the latter with all size limits lowered."""
    if request.param != "awkward":
        return get_data_dir(request.param)
    request.getfixturevalue("as_on_a_large_cluster")
    return request.getfixturevalue("awkward_dir")
