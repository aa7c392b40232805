"""The shared work folder is stable across calls and each run gets a new sub-folder."""

from __future__ import annotations

from salesledger.session import checkpoint_root, run_dir


def test_checkpoint_root_is_stable_and_runs_are_distinct(spark):
    assert checkpoint_root(spark) == checkpoint_root(spark)
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(checkpoint_root(spark) + "/job-")
