"""Shared fixtures: a local SparkSession and test data directories."""

import os
import uuid

import pytest

from cyclelens.session import build_session
from tests.awkward_tables import write_edge_case_tables, write_tables
from tests.helpers import paths_for_large_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "cyclelens tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -Xms2g -Xmn768m -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # A half-hour offset with daylight saving time exposes results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def data_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the test tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_huge(spark):
    with paths_for_large_data(spark):
        yield


@pytest.fixture
def mount(spark, tmp_path):
    """Mount tmp_path at a ViewFS URI that only this session's Hadoop configuration can resolve."""
    mount_table = uuid.uuid4().hex
    spark.conf.set(
        conf_key := f"fs.viewfs.mounttable.{mount_table}.link./raw", tmp_path.as_uri()
    )
    yield f"viewfs://{mount_table}/raw"
    spark.conf.unset(conf_key)
