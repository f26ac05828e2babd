"""Session helpers: shared folder and scratch folders."""

from __future__ import annotations

from gaugeline.session import ensure_checkpoint_dir, scratch_dir, shared_root


def test_scratch_folders_are_new_and_under_the_shared_root(spark):
    root = shared_root(spark)
    a, b = scratch_dir(spark, "x"), scratch_dir(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)
    assert ensure_checkpoint_dir(spark)
