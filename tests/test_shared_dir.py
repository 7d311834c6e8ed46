"""Where jobs keep lineage cuts and output: the configured shared folder, and
never a machine-local one on a cluster."""

import pytest

from actaflow.sources.tables import shared_dir


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self.checkpoint = checkpoint

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = path


class _Session:
    def __init__(self, master, conf=None, checkpoint=None):
        self.conf = _Conf(conf or {})
        self.sparkContext = _Context(master, checkpoint)


def test_configured_folder_is_used_and_registered():
    s = _Session("spark://cluster:7077", {"spark.checkpoint.dir": "hdfs://nn/shared/"})
    assert shared_dir(s) == "hdfs://nn/shared"
    assert s.sparkContext.checkpoint == "hdfs://nn/shared/"


def test_checkpoint_dir_parent_is_used():
    s = _Session("spark://cluster:7077", checkpoint="hdfs://nn/shared/app-123")
    assert shared_dir(s) == "hdfs://nn/shared"


def test_cluster_without_shared_folder_is_refused():
    with pytest.raises(ValueError):
        shared_dir(_Session("spark://cluster:7077"))
