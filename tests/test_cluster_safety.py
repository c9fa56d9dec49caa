"""Tests for shared storage and fault tolerance on clusters that can lose executors."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import floor, rand

from staylift.operators.ordering import running_totals, with_rank
from staylift.session import new_work_folder, shared_folder
from tests.support import collect_sorted_rows


def mock_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    return SimpleNamespace(
        conf=conf, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )


def test_work_folders_are_unique_paths_under_checkpoint_dir():
    session = mock_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_work_folder(session, "list").startswith("hdfs:///shared/staylift/list-")
    assert new_work_folder(session, "list") != new_work_folder(session, "list")


def test_temp_dir_fallback_requires_local_mode(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert Path(shared_folder(mock_session("local[2]", {}))).parent == tmp_path
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_session("yarn", {}))


def simulate_executor_loss(spark) -> None:
    """Drop all cached blocks and shuffle outputs to simulate losing every executor."""
    jsc = spark.sparkContext._jsc
    for cached_rdd in list(jsc.getPersistentRDDs().values()):
        cached_rdd.unpersist(True)
    jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor(
        jsc.sc().env().executorId()
    )


@pytest.mark.parametrize("by", [[], ["team"]])
def test_ranks_are_stable_after_executor_loss(spark, scattered, by):
    df = spark.range(3000).select(
        "id", floor(rand(1) * 3).alias("team"), floor(rand(2) * 9).alias("score")
    )
    result = running_totals(with_rank(df, ["score", "id"], by), ["rank"], ["score"], by)
    before = collect_sorted_rows(result)
    simulate_executor_loss(spark)
    assert collect_sorted_rows(result) == before
