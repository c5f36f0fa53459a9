from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests import awkward_shop
from tests.samples import write_tables
from tillflow.operators.lookup import BROADCAST_LIMIT_SETTING
from tillflow.session import build_session


@pytest.fixture(scope="session")
def session(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "3",
        # Use a time zone with daylight saving; results must not depend on the session time zone.
        "spark.sql.session.timeZone": "Europe/London",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    # Use four cores and retry failed tasks once.
    spark_session = build_session("tillflow-tests", "local[4, 2]", settings)
    spark_session.sparkContext.setLogLevel("OFF")
    yield spark_session
    spark_session.stop()


@pytest.fixture
def spark(session) -> Iterator[SparkSession]:
    """Yield the shared SparkSession and stop any active streaming queries on teardown."""
    yield session
    for query in session.streams.active:
        query.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def nothing_is_small(configure) -> None:
    """Disable broadcast joins so that every join uses its large-table strategy."""
    configure(BROADCAST_LIMIT_SETTING, -1)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write the `awkward_shop` edge-case tables to a temporary directory and return its path."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **awkward_shop.generate_tables()
    )
