import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from matchlens.session import build_session
from tests.builders import write_tables
from tests.odd_tables import make_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[4]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing, so that even tiny shuffles test correctness across partition boundaries."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)


def _get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir():
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def make_tables(spark, tmp_path_factory):
    """Return a factory that writes rows to a directory of input tables; unspecified data tables are empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("tables"), tables)


@pytest.fixture(scope="session")
def odd_dir(make_tables):
    return make_tables(**make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(make_tables):
    return make_tables()


@pytest.fixture(scope="module")
def job_results(request, spark):
    """Yield a result future per (job, tables) case in the module. Small jobs mostly wait, so they run concurrently."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_job(job, data_dir):
        return job(spark, data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["job"], case["tables"]): pool.submit(
                run_job, case["job"], request.getfixturevalue(case["tables"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)
