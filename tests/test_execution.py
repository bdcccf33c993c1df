"""Tests for shared directories and concurrent actions."""

from unittest.mock import Mock

import pytest

from starmart.execution import (
    map_concurrently,
    materialize,
    scratch_space,
    get_shared_dir,
    new_work_dir,
)
from starmart.sources import storage


def make_cluster_session(checkpoint_dir):
    spark = Mock()
    spark.sparkContext.master = "yarn"
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.conf.get.return_value = checkpoint_dir
    return spark


def test_cluster_uses_configured_checkpoint_dir():
    spark = make_cluster_session("/shared")
    get_shared_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with("/shared")


def test_cluster_never_falls_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_cluster_session(None))


def test_work_dirs_are_unique_and_under_shared_dir(spark):
    first = new_work_dir(spark, "job")
    second = new_work_dir(spark, "job")
    assert first != second and first.startswith(get_shared_dir(spark))


def test_size_estimates_do_not_compound_across_iterations(spark):
    df = spark.range(10)
    for _ in range(4):
        df = materialize(df.join(df, "id").join(df, "id"))
    assert df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 1_000_000


def test_scratch_space_deletes_only_tables_written_in_its_scope(spark):
    def files_exist(df):
        return all(storage.exists(spark, file) for file in df.inputFiles())

    existing_df = materialize(spark.range(3))
    with scratch_space(spark):
        outer_dfs = map_concurrently(spark, materialize, [spark.range(3)] * 2)
        with pytest.raises(ZeroDivisionError), scratch_space(spark):
            inner_df = materialize(spark.range(3))
            inner_df.count() / 0
        assert all(map(files_exist, outer_dfs)) and not files_exist(inner_df)
    assert files_exist(existing_df) and not any(map(files_exist, outer_dfs))


def test_map_concurrently_preserves_order_and_inherits_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "nightly")
    results = map_concurrently(
        spark, lambda i: (i, sc.getLocalProperty("owner")), range(20)
    )
    sc.setLocalProperty("owner", None)
    assert results == [(i, "nightly") for i in range(20)]
