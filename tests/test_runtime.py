"""Written tables and stream state go below the session's checkpoint folder."""

from __future__ import annotations

from contactlab.runtime import fresh_path, work_root


def test_fresh_paths_are_new_and_under_the_checkpoint_folder(spark):
    root = work_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = fresh_path(spark, "x"), fresh_path(spark, "x")
    assert a != b and a.startswith(root + "/") and b.startswith(root + "/")
