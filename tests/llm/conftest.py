"""Spark session fixtures with few shuffle partitions, since the test tables are tiny."""

import pytest

from wickline.session import BLOCK_ROWS_KEY, BROADCAST_ROWS_KEY


@pytest.fixture(scope="session")
def session(spark):
    test_session = spark.newSession()
    test_session.conf.set("spark.sql.shuffle.partitions", "2")
    return test_session


@pytest.fixture(scope="session")
def cramped(spark):
    """A session with row limits so low that almost nothing is broadcast or run in a single task."""
    test_session = spark.newSession()
    test_session.conf.set("spark.sql.shuffle.partitions", "2")
    for key, value in {BLOCK_ROWS_KEY: 2, BROADCAST_ROWS_KEY: 1}.items():
        test_session.conf.set(key, str(value))
    return test_session
