"""Where the report store stages its work."""

import pytest

from gridlens.sources.store import work_root


class _Context:
    def __init__(self, master, checkpoint_dir=None):
        self.master = master
        self._dir = checkpoint_dir
        self.set_to = None

    def getCheckpointDir(self):
        return self._dir

    def setCheckpointDir(self, path):
        self.set_to = self._dir = path


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Session:
    def __init__(self, master, checkpoint_dir=None, conf=None):
        self.sparkContext = _Context(master, checkpoint_dir)
        self.conf = _Conf(conf or {})


def test_cluster_session_without_shared_folder_is_refused():
    with pytest.raises(ValueError):
        work_root(_Session("spark://cluster:7077"))


def test_configured_checkpoint_folder_is_used():
    s = _Session("yarn", conf={"spark.checkpoint.dir": "hdfs:///shared/checkpoints"})
    assert work_root(s) == "hdfs:///shared/checkpoints"


def test_existing_checkpoint_folder_is_kept():
    s = _Session("yarn", checkpoint_dir="s3a://bucket/checkpoints")
    assert work_root(s) == "s3a://bucket/checkpoints"
    assert s.sparkContext.set_to is None
