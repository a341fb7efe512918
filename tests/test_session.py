"""The shared folder comes from the session: its setting, else the context's checkpoint folder."""

import pytest

from stockflow.session import new_work_dir, shared_dir


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if self.value is not None else default


class _Context:
    def __init__(self, folder):
        self.folder = folder

    def getCheckpointDir(self):
        return self.folder


class _Session:
    def __init__(self, conf_value, context_folder):
        self.conf = _Conf(conf_value)
        self.sparkContext = _Context(context_folder)


def test_setting_wins_then_context_folder():
    assert shared_dir(_Session("hdfs://shared/ck/", "file:/other")) == "hdfs://shared/ck"
    assert shared_dir(_Session(None, "file:/tmp/ck/1234")) == "file:/tmp/ck/1234"
    with pytest.raises(RuntimeError):
        shared_dir(_Session(None, None))


def test_work_dirs_are_fresh():
    s = _Session("hdfs://shared/ck", None)
    a, b = new_work_dir(s, "job"), new_work_dir(s, "job")
    assert a != b and a.startswith("hdfs://shared/ck/stockflow/job/")
