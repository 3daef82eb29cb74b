"""Where jobs write: the session's shared checkpoint folder, never a made-up local one."""

from __future__ import annotations

import pytest

from riskscreen.session import checkpoint_root, fresh_folder


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _NoContextSession:
    """Stands in for a session without a SparkContext (as with Spark Connect)."""

    def __init__(self, values):
        self.conf = _Conf(values)

    @property
    def sparkContext(self):
        raise RuntimeError("no context")


def test_setting_is_used_as_named():
    session = _NoContextSession({"spark.checkpoint.dir": "hdfs://cluster/shared/ckpt/"})
    assert checkpoint_root(session) == "hdfs://cluster/shared/ckpt"
    assert fresh_folder(session, "job").startswith("hdfs://cluster/shared/ckpt/riskscreen/job-")


def test_no_folder_is_an_error():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(_NoContextSession({}))


def test_live_session_has_a_folder(spark):
    assert checkpoint_root(spark)
