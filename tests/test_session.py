"""The shared working folder: where it lies and when it is removed."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest

from aerolake import session


class _Conf:
    def get(self, key, default=None):
        return default


class _Context:
    def __init__(self, master):
        self.master, self.folder = master, None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, path):
        self.folder = path


class _Session:
    def __init__(self, master):
        self.conf, self.sparkContext = _Conf(), _Context(master)


def test_cluster_without_shared_folder_is_an_error():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.checkpoint_dir(_Session("spark://host:7077"))


def test_local_session_without_setting_gets_one_folder():
    local = _Session("local[2]")
    assert session.checkpoint_dir(local) == session.checkpoint_dir(local)


def test_only_own_working_folders_are_removed(spark, scratch):
    path = session.work_root(spark, "drop")
    spark.range(3).write.parquet(path)
    session.drop_work(path)
    assert not os.path.exists(session.local_path(path))
    session.drop_work(scratch)
    assert os.path.exists(scratch)


def test_working_folders_go_when_the_process_ends():
    code = (
        "from aerolake.session import build_session, work_root, staged, local_path\n"
        "s = build_session('local[1]'); r = work_root(s, 'end'); staged(s.range(2), 't', r); print('AT', local_path(r))"
    )
    root = os.path.dirname(os.path.dirname(os.path.abspath(session.__file__)))
    out = subprocess.run([sys.executable, "-c", code], cwd=root, capture_output=True, text=True, timeout=300)
    path = next(line.split()[1] for line in out.stdout.splitlines() if line.startswith("AT "))
    assert not os.path.exists(path)
