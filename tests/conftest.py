"""Shared fixtures for the Spark session and test data directories."""

import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from functools import cache

import pytest

from cartcast import settings
from cartcast.features.candidates import model_table
from cartcast.session import build_session
from tests.made_up import generate_dirty_dataset, write_tables
from tests.sessions import session_settings

# Low thresholds let a few hundred rows exercise the code paths intended for billions of rows.
TIGHT_LIMITS = {
    settings.HOT_GROUP_ROWS.key: 12,
    settings.FAN_OUT_ROWS.key: 2,
    settings.BROADCAST_ROWS.key: 0,
    settings.BUCKET_ROWS.key: 300,
    settings.BUFFER_ITEMS.key: 100,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 20,
}


@pytest.fixture(scope="session")
def spark():
    local_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    with build_session("cartcast tests", local_conf) as session:
        session.sparkContext.setLogLevel("ERROR")
        yield session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the rest of the test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(session_settings(spark, overrides))


@pytest.fixture
def tight_limits(configure):
    configure(TIGHT_LIMITS)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample data directory (about 1,300 users, enough to train a model)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), **generate_dirty_dataset())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "messy", "empty"])
def data_dir(request) -> str:
    """Parametrize over the data directories, applying ``tight_limits`` for the messy dataset."""
    if request.param == "messy":
        request.getfixturevalue("tight_limits")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def result_of(request, spark):
    """Return a function that gets the result of one of the module's ``JOBS`` for a data directory.

    All jobs run concurrently on first use, because one job leaves most cores idle on small input.
    """

    @cache
    def run_all_jobs(input_dir):
        def run_job(job):
            return job(spark, input_dir).toArrow()

        with ThreadPoolExecutor(os.cpu_count()) as pool:
            return {job: pool.submit(run_job, job) for job in request.module.JOBS}

    return lambda job, input_dir: run_all_jobs(input_dir)[job].result()


@pytest.fixture(scope="session")
def sample_rows(spark, sample_dir):
    """Return the materialized model table for the sample dataset."""
    return model_table(spark, sample_dir)


@pytest.fixture(scope="session")
def sample_frame(sample_rows):
    return sample_rows.toArrow().to_pandas()
