"""Shared fixtures for Spark sessions, input tables and job results."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.odd_tables import write_edge_case_tables
from wickline.session import (
    BLOCK_ROWS_KEY,
    BROADCAST_ROWS_KEY,
    PERIOD_HOURS_KEY,
    build_session,
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A session in which no test series is long enough to be split into blocks."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cutting_spark(spark):
    """A session that splits series into blocks shorter than a window frame.

    It also uses a low broadcast threshold, short periods and a time zone with a fractional offset.
    """
    session = spark.newSession()
    session.conf.set(BLOCK_ROWS_KEY, "240")
    session.conf.set(BROADCAST_ROWS_KEY, "20")
    session.conf.set(PERIOD_HOURS_KEY, "96")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    return session


@pytest.fixture(scope="session")
def data_root():
    """The directory containing the supplied tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, data_root):
    """A directory of small tables containing edge-case rows."""
    return write_edge_case_tables(
        tmp_path_factory.mktemp("odd"), models_from=data_root / "sf0.001"
    )


@pytest.fixture(scope="session")
def wanted_jobs(request):
    """The jobs the selected tests need: slow jobs from `jobs` markers, then `job` parameters."""
    items = [item for item in request.session.items if "runs" in item.fixturenames]
    marked_jobs = [
        name
        for item in items
        for mark in item.iter_markers("jobs")
        for name in mark.args
    ]
    return marked_jobs + [
        item.callspec.params["job"] for item in items if "job" in item.callspec.params
    ]


@pytest.fixture(scope="session", params=["supplied", "odd"])
def runs(request, supplied, odd):
    """Job results, parametrized over the supplied and edge-case datasets."""
    return {"supplied": supplied, "odd": odd}[request.param]
