from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from ratemill.session import build_session
from ratemill.sources.tables import StagedWrite
from ratemill.sources.warehouse import Warehouse
from tests import awkward, landing
from tests.support import SimulatedCrash, write_sources


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_data_dir(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables in {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("awkward"), **awkward.build_sources())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def landing_dir(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("landing"), **landing.sources())


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), "day")


@pytest.fixture
def stop_at_each_table(monkeypatch):
    """Return a function that enables fault injection: the first publish to each table raises `SimulatedCrash`."""
    original_publish = StagedWrite.publish
    crashed_paths = set()

    def crash_on_first_publish(staged_write):
        table_path = staged_write.table.path
        if table_path not in crashed_paths:
            crashed_paths.add(table_path)
            raise SimulatedCrash(table_path)
        return original_publish(staged_write)

    return lambda: monkeypatch.setattr(StagedWrite, "publish", crash_on_first_publish)


@pytest.fixture(scope="module")
def started_cases(request):
    """Run the module's selected test cases in a thread pool, since query planning dominates on small tables."""
    with ThreadPoolExecutor(4) as pool:

        def submit_cases(test_fn, check_fn):
            cases = [item for item in request.session.items if item.function is test_fn]
            return {
                case.name: pool.submit(check_fn, **case.callspec.params)
                for case in cases
            }

        yield submit_cases
        pool.shutdown(cancel_futures=True)
