import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from wickwire.operators.segments import MAX_SERIES_LENGTH_KEY
from wickwire.session import build_session
from wickwire.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Test jobs are too short to amortize the cost of the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # This zone's DST transition on 9 March 2025 falls within the test data, exposing any use of local time.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped_spark(spark):
    """A session that forces large-data code paths: most series are segmented and auto-broadcast joins are off."""
    session = spark.newSession()
    session.conf.set(MAX_SERIES_LENGTH_KEY, "40")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def _test_data_dir(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def tiny():
    return _test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small():
    return _test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def medium():
    return _test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def started_checks(spark):
    pool = ThreadPoolExecutor(5)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def in_parallel(request, started_checks):
    """Run `check` concurrently for all of a test's cases, as small jobs mostly wait, and return this case's result."""
    pool, futures = started_checks

    def run(check):
        for item in request.session.items:
            if item.function is request.function and item.nodeid not in futures:
                futures[item.nodeid] = pool.submit(check, **item.callspec.params)
        return futures[request.node.nodeid].result()

    return run
