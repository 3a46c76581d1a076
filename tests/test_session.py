"""Work folders go when their block ends, and only those made inside it."""

from __future__ import annotations

import os

import pytest

from tidemark.session import new_work_dir, temporary_tables


def test_work_folders_are_removed_with_their_block(spark):
    def make():
        path = new_work_dir(spark, "test")
        spark.range(3).write.parquet(path)
        return path

    before = make()
    with temporary_tables(spark):
        outer = make()
        with pytest.raises(KeyError), temporary_tables(spark):
            inner = make()
            raise KeyError
        assert not os.path.exists(inner) and os.path.exists(outer)
        new_work_dir(spark, "never-written")
    assert not os.path.exists(outer) and os.path.exists(before)
