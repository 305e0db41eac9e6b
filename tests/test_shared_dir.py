"""The shared folder comes from the session; a local session without one gets a fresh folder of its own."""

import pytest

from order_insights.sources.tables import shared_dir


class _Conf:
    def get(self, key, default=None):
        return default


class _Context:
    def __init__(self, master):
        self.master = master
        self.folder = None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder + "/made-by-context"


class _Session:
    def __init__(self, master):
        self.conf = _Conf()
        self.sparkContext = _Context(master)


def test_local_session_without_setting_gets_one_folder():
    session = _Session("local[2]")
    first = shared_dir(session)
    assert first.endswith("/made-by-context")
    assert shared_dir(session) == first


def test_cluster_session_without_setting_fails():
    with pytest.raises(RuntimeError):
        shared_dir(_Session("spark://cluster:7077"))


def test_session_setting_wins(spark):
    assert shared_dir(spark) == spark.conf.get("spark.checkpoint.dir")
