import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import chdir

import pytest
from pyspark.sql import SparkSession

from barsift.cli import get_jobs
from barsift.runtime import build_session
from tests.support import Tables

JVM_OPTIONS = (
    "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -XX:+UseTransparentHugePages"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        # Boosting makes hundreds of short round trips to Python workers, so avoid the TCP latency.
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Bar times are wall-clock times, so a time zone with daylight saving must not affect results.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    # Start outside the repository so that, as on a cluster, Python workers cannot import the library.
    with chdir(tmp_path_factory.mktemp("workers")):
        session = build_session("local[*]", spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables() -> Tables:
    """Return the mid-sized sample tables."""
    return Tables(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def small_tables() -> Tables:
    return Tables(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="module")
def results(request, spark, job_input) -> Iterator[dict[str, Future]]:
    """Run the jobs for the module's selected tests concurrently on ``job_input``, and yield futures by job name."""
    tests = [
        test
        for test in request.session.items
        if test.module is request.module and "results" in test.fixturenames
    ]
    job_names = [test.callspec.params["name"] for test in tests]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(
            lambda job: job(spark, job_input.folder).toArrow(), get_jobs()[name]
        )
        for name in job_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def setting(spark) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session config for one test, restoring the original values afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
