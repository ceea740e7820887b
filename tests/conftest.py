import os
from pathlib import Path

import pytest

from indexwake import build_session, limits
from indexwake.study import windows
from tests.awkward_market import write_edge_case_market


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.buffer.pageSize": "1m",
        "spark.default.parallelism": "2",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "3",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def strained(spark):
    """Return a session that forces large-table code paths, in New York time with ANSI mode off."""
    session = spark.newSession()
    spark_conf = {
        limits.BROADCAST_BYTES_KEY: "-1",
        limits.ROWS_PER_TASK_KEY: "100",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.ansi.enabled": "false",
        "spark.sql.session.timeZone": "America/New_York",
    }
    for key, value in spark_conf.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def cramped(spark):
    """Return a session that can broadcast a filter over a few hundred keys, but not the keys."""
    session = spark.newSession()
    session.conf.set(limits.BROADCAST_BYTES_KEY, "8000")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def tiny_market() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def small_market() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_market(tmp_path_factory) -> str:
    return write_edge_case_market(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def bar_scans(monkeypatch) -> list:
    """Capture the filtered bars read by each subsequent pricing call."""
    scans, original_filter = [], windows.in_cells_of

    def filter_and_record(*args):
        scans.append(original_filter(*args))
        return scans[-1]

    monkeypatch.setattr(windows, "in_cells_of", filter_and_record)
    return scans
