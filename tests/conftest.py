import os
from pathlib import Path

import pytest

from entloom.runtime import CHECKPOINT_DIR_CONF_KEY, build_session
from tests import odd_tables
from tests.support import LARGE_DATA_CONF, settings, write_input_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        # Allow one retry per task, since tasks can be retried on a cluster.
        "local[*,2]",
        {
            CHECKPOINT_DIR_CONF_KEY: str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=768m -XX:+UseParallelGC",
            # Results must not depend on the session time zone, so use one with a half-hour offset and DST.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_data(spark, tmp_path_factory) -> str:
    return write_input_tables(tmp_path_factory.mktemp("odd"), **odd_tables.TABLES)


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory) -> str:
    return write_input_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd", "empty"])
def any_data(request) -> str:
    """Parametrize a test over the sample tables, handwritten edge cases (with the large-data config) and empty tables."""
    if request.param == "odd":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_data")
