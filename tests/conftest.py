import os
import tempfile

import pytest

from innsight.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        master="local[*]",
        app_name="innsight-tests",
        shuffle_partitions=8,
        checkpoint_dir=tempfile.mkdtemp(prefix="innsight-test-ckpt-"),
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
