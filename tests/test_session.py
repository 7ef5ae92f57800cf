"""Shared folders come from the session's checkpoint setting."""

from skylane.session import checkpoint_root, new_work_folder


def test_work_folders_are_new_and_below_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    a, b = new_work_folder(spark, "x"), new_work_folder(spark, "x")
    assert a != b and a.startswith(root + "/") and b.startswith(root + "/")

