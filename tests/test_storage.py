"""Where jobs write: the session's checkpoint folder, never a changed static setting."""

import pytest

from quayside.sources import storage


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):  # a running session refuses static settings
        raise AssertionError(f"static setting {key} must not be changed at runtime")


class _Context:
    def __init__(self, folder=None, master="local[2]"):
        self.folder = folder
        self.master = master

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


class _Session:
    def __init__(self, conf, folder=None):
        self.conf = _Conf(conf)
        self.sparkContext = _Context(folder)


def test_refuses_a_local_folder_on_a_cluster():
    session = _Session({})
    session.sparkContext = _Context(master="spark://host:7077")
    with pytest.raises(ValueError, match="share"):
        storage.checkpoint_root(session)


def test_uses_configured_folder():
    s = _Session({"spark.checkpoint.dir": "s3a://shared/ck/"})
    assert storage.checkpoint_root(s) == "s3a://shared/ck"
    assert storage.shared_folder(s, "shipping", "x") == "s3a://shared/ck/quayside/shipping/x"


def test_uses_context_folder_when_setting_is_absent():
    s = _Session({}, "hdfs://nn/ck")
    assert storage.checkpoint_root(s) == "hdfs://nn/ck"


def test_creates_local_folder_only_when_nothing_is_set():
    s = _Session({})
    root = storage.checkpoint_root(s)
    assert root and s.sparkContext.folder == root
