import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from stayward import build_session
from stayward.functions.bounded import BROADCAST_BYTES_CONF
from stayward.functions.running import MIN_RANGE_ROWS_CONF
from tests.support import settings


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a local session that retries failed tasks once, to mimic a cluster, with a JVM tuned for short queries."""
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
            "-Djdk.lang.Process.launchMechanism=vfork"
        ),
    }
    session = build_session("local[*,2]", options)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory of the bank's test tables, which contain about 10,000 labelled customers."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Force large-table code paths on small inputs: many range partitions, no coalescing and no broadcast joins."""
    large_table_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        BROADCAST_BYTES_CONF: "0",
        MIN_RANGE_ROWS_CONF: "1",
    }
    with settings(spark, large_table_conf):
        yield


@pytest.fixture(params=["small", "large"])
def any_size(request) -> None:
    if request.param == "large":
        request.getfixturevalue("as_if_large")
