import os
from pathlib import Path

import pytest

from offerlake.session import build_session
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # A half-hour UTC offset and a March DST transition expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    """Return the dataset directory for end-to-end query tests. Set TEST_DATA_SET to use another dataset."""
    return str(data_root / os.environ.get("TEST_DATA_SET", "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Generate small edge-case tables and return their directory. Set TEST_SEED to vary the data."""
    return write_edge_case_tables(
        tmp_path_factory.mktemp("awkward"), int(os.environ.get("TEST_SEED", "1"))
    )


@pytest.fixture(scope="session", params=["sample", "awkward"])
def tables(request) -> str:
    """Parametrize a test over the sample and edge-case dataset directories."""
    return request.getfixturevalue(
        "data_dir" if request.param == "sample" else "awkward_dir"
    )


@pytest.fixture
def setting(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
