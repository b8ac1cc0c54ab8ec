"""The checkpoint folder is set once and stays."""

from lotbook.session import ensure_checkpoint_dir


def test_checkpoint_folder_stays_the_same(spark):
    first = ensure_checkpoint_dir(spark)
    assert first and ensure_checkpoint_dir(spark) == ensure_checkpoint_dir(spark) == first
