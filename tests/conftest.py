import os

import pytest

from tests.odd_tables import write_empty_tables, write_edge_case_tables
from tripmill.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with DST to expose results that depend on the session time zone.
    spark_conf = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def data_dirs(sample_dir, odd_dir, empty_dir):
    """Return all input directories: generated trips, hand-written edge cases and empty tables."""
    return [sample_dir, odd_dir, empty_dir]


@pytest.fixture(params=range(3), ids=["sample", "odd", "empty"])
def data_dir(request, data_dirs):
    return data_dirs[request.param]
