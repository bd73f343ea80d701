"""Tests for shared storage and execution patterns."""

import operator
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError

from sparkfit.runtime.folders import OwnedFolder, create_scratch_folder, get_shared_root
from sparkfit.runtime.frames import (
    TooManyRowsError,
    cached,
    collect_bounded,
    ensure_min_partitions,
    task_count,
)
from sparkfit.runtime.patterns import iter_waves, run_concurrently, tree_reduce
from tests.helpers import assert_rows_equal, collect_tuples


def test_shared_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_scratch_folders_are_unique_and_under_shared_root(spark):
    first_path, second_path = (
        create_scratch_folder(spark, "work").path for _ in range(2)
    )
    assert first_path != second_path and first_path.startswith(get_shared_root(spark))


def test_overwrite_fails_and_remove_deletes_only_owned_folder(folder):
    folder.write_json("kept.json", {"a": [1, None]})
    with pytest.raises(Py4JJavaError):
        folder.write_json("kept.json", {})
    owned_folder = OwnedFolder(folder, "draft")
    owned_folder.write_json("inner.json", 1)
    owned_folder.remove()
    assert not owned_folder.has("inner.json") and folder.read_json("kept.json") == {
        "a": [1, None]
    }


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert collect_bounded(spark.range(5), 5, "rows").num_rows == 5
    with pytest.raises(TooManyRowsError):
        collect_bounded(spark.range(6), 5, "rows")


def test_nested_caching_preserves_outer_cache(spark):
    with cached(spark.range(7)) as outer_df:
        with cached(outer_df):
            pass
        assert outer_df.storageLevel.useMemory
    assert not outer_df.storageLevel.useMemory


def test_ensure_min_partitions_repartitions_only_below_default_parallelism(spark):
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.range(0, 100, numPartitions=parallelism)
    assert ensure_min_partitions(df) is df
    assert ensure_min_partitions(df.coalesce(1)).rdd.getNumPartitions() == parallelism


def test_task_count_saturates_cores_then_scales_with_row_count(spark):
    parallelism = spark.sparkContext.defaultParallelism
    counts = [
        task_count(spark, num_rows, min_rows=10)
        for num_rows in (0, 19, 100 * parallelism, 10**12)
    ]
    assert counts == [1, 1, parallelism, 10**6]


def test_tree_reduce_handles_multiple_levels_and_empty_partitions(spark):
    def sum_ids(batch):
        return int(batch["id"].to_numpy().sum())

    df = spark.range(0, 1000, numPartitions=7).filter("id < 500")
    assert tree_reduce(df, sum_ids, operator.add, fan_in=2) == sum(range(500))
    assert tree_reduce(df.filter("id < 0"), sum_ids, operator.add) is None


def test_iter_waves_preserves_order_and_skips_empty_waves(spark):
    df = spark.range(8).filter("id DIV 2 != 1")
    waves = [
        sorted(collect_tuples(wave_df)) for wave_df in iter_waves(df, "id DIV 2", 5)
    ]
    assert waves == [[(0,), (1,)], [(4,), (5,)], [(6,), (7,)]]


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda divisor: 1 / divisor, [1, 0])


def test_partitioned_table_round_trip(folder, table):
    df = table("part string, `a.b` int", [("01", 1), (None, 2)])
    assert_rows_equal(folder.write_table("parts", df, by=["part"]), collect_tuples(df))
    assert folder.write_table("none", df.limit(0), by=["part"]).count() == 0
