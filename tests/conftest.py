import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from rosterlake.session import build_session
from tests import odd_rows
from tests.support import as_if_large, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Use a time zone far from UTC and tiny shuffle partitions to expose dependence on either. Tasks retry once."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        cores=4,
        settings={
            "spark.master": "local[4,2]",
            "spark.driver.memory": "4g",
            # Test queries are too short-lived to benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.sql.session.timeZone": "Asia/Kathmandu",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "2k",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(base_dir / "shared"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), **odd_rows.generate_tables(seed=1)
    )


@pytest.fixture(scope="module", params=["odd_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def result_of(request, spark, data_dir, odd_dir):
    """Run the module's selected jobs concurrently and return a function that gets a job's result or raises its error.

    The edge-case dataset exercises the large-input code path; the sample dataset exercises the small-input path.
    """
    tests = (test for test in request.session.items if test.module is request.module)
    jobs = dict.fromkeys(test.callspec.params["job"] for test in tests)
    with as_if_large() if data_dir == odd_dir else nullcontext(), ThreadPoolExecutor(
        6
    ) as pool:
        futures = {
            job: pool.submit(lambda job: job(spark, data_dir).toArrow(), job)
            for job in jobs
        }
    return lambda job: futures[job].result()


@pytest.fixture
def tables(tmp_path_factory):
    """Return a factory that writes lists of rows to a new input directory. Unspecified tables are empty."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("tables"), **rows_by_table
    )


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")
