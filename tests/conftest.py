import os
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from meterworks.plans.joins import BROADCAST_BYTES_SETTING
from meterworks.plans.segments import SEGMENT_ROWS_SETTING
from meterworks.session import local_session
from meterworks.sources.tables import read_table
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a time zone with daylight saving to expose time zone dependencies.

    Failed tasks are retried, as they are on a cluster.
    """
    conf = {
        "spark.master": "local[4,2]",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = local_session(4, "4g", **conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "meter_history")


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Split groups of more than a few rows into segments and treat no table as broadcastable."""
    with settings(spark, {SEGMENT_ROWS_SETTING: 7, BROADCAST_BYTES_SETTING: 0}):
        yield


@pytest.fixture(params=["small", "as_if_huge"])
def any_size(request: pytest.FixtureRequest) -> None:
    """Run a test with both the default query plans and the plans for very large groups."""
    if request.param == "as_if_huge":
        request.getfixturevalue("as_if_huge")
