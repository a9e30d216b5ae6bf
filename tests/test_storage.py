"""Where state is kept, and how stored versions commit."""

import os
import tempfile

import pytest

from canvass.sources import storage


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, values, checkpoint=None, master="local[2]"):
        self.conf, self.checkpoint, self.master = _Conf(values), checkpoint, master

    def getConf(self):
        return self.conf

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = path


class _Session:
    def __init__(self, core, sql, checkpoint=None):
        self.sparkContext = _Context(core, checkpoint)
        self.conf = _Conf(sql)


def test_root_prefers_the_cluster_setting():
    s = _Session({"spark.checkpoint.dir": "hdfs:///shared/ck"}, {"spark.sql.warehouse.dir": "/wh"})
    assert storage.storage_root(s) == "hdfs:///shared/ck"
    assert s.sparkContext.checkpoint == "hdfs:///shared/ck"


def test_root_falls_back_to_the_warehouse_without_changing_settings():
    s = _Session({}, {"spark.sql.warehouse.dir": "file:/wh/"})
    assert storage.storage_root(s) == "file:/wh/_checkpoints"
    assert s.sparkContext.checkpoint == "file:/wh/_checkpoints"


def test_a_cluster_without_a_shared_folder_is_refused():
    s = _Session({}, {"spark.sql.warehouse.dir": "/wh"})
    s.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.storage_root(s)


def test_root_uses_a_context_checkpoint_folder():
    s = _Session({}, {"spark.sql.warehouse.dir": "/wh"}, checkpoint="/ck/app-1")
    assert storage.storage_root(s) == "/ck/app-1"


def test_only_committed_versions_are_read(spark):
    folder = tempfile.mkdtemp(prefix="canvass-versions-")
    first = storage.write_version(spark.range(2), folder)
    second = storage.write_version(spark.range(5), folder)
    assert second > first
    # A version folder without its commit marker (a write stopped part way) is ignored.
    stopped = storage.next_version_path(spark, folder)
    os.makedirs(stopped.replace("file:", ""))
    assert storage.latest_version_path(spark, folder) == second
    assert storage.read_latest(spark, folder, "id bigint").count() == 5

    def number(path):
        return int(path.rsplit("v=", 1)[1])

    assert number(storage.next_version_path(spark, folder)) > number(stopped) > number(second) > number(first)
