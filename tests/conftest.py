import os
import tempfile

import pytest

from stockflow.session import CHECKPOINT_CONF, build_session


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_dir(), name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app="stockflow-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not (session.conf.get(CHECKPOINT_CONF, None) or session.sparkContext.getCheckpointDir()):
        # spark.checkpoint.dir cannot change on a running session; the
        # context's checkpoint folder serves instead.
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()
