"""Checkpoint folder selection, with a stand-in session object (no Spark needed)."""

import pytest

from gridlens.session import checkpoint_dir


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" else default


class _Context:
    def __init__(self, master, configured):
        self.master = master
        self._conf = _Conf(configured)
        self.dir = None

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, path):
        self.dir = path

    def getConf(self):
        return self._conf


class _Session:
    def __init__(self, master, configured=None):
        self.sparkContext = _Context(master, configured)
        self.conf = _Conf(configured)


def test_configured_folder_is_used():
    s = _Session("spark://cluster:7077", "hdfs:///shared/checkpoints")
    assert checkpoint_dir(s) == "hdfs:///shared/checkpoints"


def test_cluster_without_folder_fails():
    with pytest.raises(RuntimeError):
        checkpoint_dir(_Session("yarn"))


def test_local_session_without_folder_gets_its_own():
    s = _Session("local[2]")
    path = checkpoint_dir(s)
    assert path and "run-checkpoints-" in path
