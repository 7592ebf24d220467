"""Shared Spark session and dataset fixtures."""

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from propgraph import build_session
from tests import awkward_tables
from tests.support import CollectedResult, write_tables

CONCURRENT_JOBS = 6


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.driver.memory": "4g",
            # Short queries finish before the JVM's optimizing compiler pays off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def _sample_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def small_data():
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_tables.build())


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def job_runs(spark, request):
    """Run the distinct ``(job, data)`` pairs of the module's selected tests concurrently.

    A job uses only one core on small tables, so this saves most of the suite's runtime.
    """

    def run_job(job, data_dir):
        return CollectedResult(job(spark, data_dir))

    futures = {}
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        for test in request.session.items:
            if test.module is request.module and "result" in test.fixturenames:
                job, data = test.callspec.params["job"], test.callspec.params["data"]
                if (job, data) not in futures:
                    futures[job, data] = pool.submit(
                        run_job, job, request.getfixturevalue(data)
                    )
    return futures


@pytest.fixture
def result(job_runs, job, data):
    """Return the collected output of ``job`` for the dataset fixture named by ``data``."""
    return job_runs[job, data].result()


@pytest.fixture
def data_dir(request, data):
    return request.getfixturevalue(data)
