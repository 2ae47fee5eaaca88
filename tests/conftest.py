from __future__ import annotations

import os
from contextlib import contextmanager

import pytest

from staylake.operators import nearest, skew
from staylake.scratch import scratch_scope
from staylake.session import LOCAL_SETTINGS, build_session

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def session():
    session = build_session(LOCAL_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def spark(session):
    """Yield the shared SparkSession and remove the test's scratch directories on teardown."""
    with scratch_scope(session):
        yield session


@pytest.fixture(scope="session")
def sample_data():
    """Return a function that maps a scale factor such as ``"sf0.01"`` to its data directory."""
    root = os.environ.get("TEST_DATA_DIR") or pytest.skip(
        "TEST_DATA_DIR names no sample data"
    )
    return lambda scale_factor: os.path.join(root, scale_factor)


@contextmanager
def treating_data_as_large(session):
    """Force large-data code paths on small inputs: shuffle joins, skew handling and deep trees."""
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(skew, "MIN_HOT_ROWS", 5)
            patch.setattr(nearest, "FAN_OUT", 6)
            yield
    finally:
        session.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def as_if_large(session):
    with treating_data_as_large(session):
        yield
