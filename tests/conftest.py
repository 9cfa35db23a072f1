"""Spark session and input table fixtures shared by all tests."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from phrasewell import session
from tests import samples


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    spark_session = session.create_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.driver.memory": "4g",
            # The tests run many plans on small inputs, so favor fast JIT compilation.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
        }
    )
    spark_session.sparkContext.setLogLevel("ERROR")
    return spark_session


@pytest.fixture(scope="session")
def session_with(spark):
    """Return a factory for sessions that share the SparkContext but override SQL settings."""

    def make_session(settings: dict[str, str]) -> SparkSession:
        new_session = spark.newSession()
        for name, value in settings.items():
            new_session.conf.set(name, value)
        return new_session

    return make_session


@pytest.fixture(scope="session")
def large_scale(session_with) -> SparkSession:
    """Return a session with broadcast joins disabled and a time zone far from UTC."""
    return session_with(
        {
            session.BROADCAST_SETTING: "0",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.shuffle.partitions": "3",
        }
    )


@pytest.fixture(scope="session", params=["spark", "large_scale"])
def either_scale(request) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("awkward"), samples.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    empty_tables = {table: [] for table in samples.generate_edge_case_tables()}
    return samples.write_tables(tmp_path_factory.mktemp("empty"), empty_tables)
