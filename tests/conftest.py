"""Shared pytest fixtures for the Spark session and test data."""

from __future__ import annotations

import os
from pathlib import Path
from threading import Event, Thread

import pytest

from obsmart.jobs.setup import initialise, create_scratch_warehouse
from obsmart.session import build_session
from obsmart.sources.snapshots import Snapshot
from tests import awkward
from tests.rows import write_data_folder

MAX_LOSSES = 30


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a small local session with a time zone far from UTC to catch time-zone-dependent results."""
    settings = {
        "spark.master": "local[4]",
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("obsmart-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("awkward"), awkward.tables(seed=1))


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def data_dir(request, tmp_path_factory) -> str:
    """Parametrize a test over the sample, edge-case and empty datasets."""
    if request.param == "sample":
        return str(request.getfixturevalue("data_root") / "sf0.01")
    if request.param == "awkward":
        return request.getfixturevalue("awkward_dir")
    return write_data_folder(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def first_warehouse(spark, tmp_path_factory) -> Snapshot:
    facts = [
        ("A", "2024-11-30", 1, None, "2024-12-31"),
        ("A", "2024-12-31", 2, "2024-12-31", "2024-12-31"),
        ("B", "1999-12-31", 7),
    ]
    tables = {
        "dim_series": [
            ("A", "Rate", "Bank", "percent", "monthly"),
            ("B", "Prices", "Office", "index", "annual"),
        ],
        "dim_date": [(fact[1],) for fact in facts],
        "fact_observation": facts,
    }
    source_dir = write_data_folder(tmp_path_factory.mktemp("stored"), tables)
    return initialise(spark, str(tmp_path_factory.mktemp("warehouse")), source_dir)


@pytest.fixture
def warehouse(spark, first_warehouse) -> Snapshot:
    """Create an isolated warehouse where series A has the values 1 and 2, and series B has the value 7 in 1999."""
    return create_scratch_warehouse(spark, first_warehouse.location)


@pytest.fixture
def losing_executors(spark):
    """Simulate executor loss by unregistering all shuffle output several times per second."""
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    executor_id = spark.conf.get("spark.executor.id")
    stop_event = Event()

    def drop_shuffle_output() -> None:
        for _ in range(MAX_LOSSES):
            if stop_event.wait(0.3):
                return
            tracker.removeOutputsOnExecutor(executor_id)

    fault_injector = Thread(target=drop_shuffle_output)
    fault_injector.start()
    yield
    stop_event.set()
    fault_injector.join()
