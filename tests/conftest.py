"""Shared fixtures: one local session for the whole run and the test-data folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from tremorlake.session import build_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1",
                    returncode=2)
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tremorlake-tests-")
    session = build_session("local[4]", app_name="tremorlake-tests", shuffle_partitions=4,
                            extra={"spark.local.dir": scratch})
    if not session.conf.get("spark.checkpoint.dir", None) \
            and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir():
    return lambda sf: os.path.join(data_root(), sf)
