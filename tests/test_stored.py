"""Tests that table writes are atomic and that clusters require a shared checkpoint directory."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from tablevet.sources.stored import (
    AppendTable,
    BucketedTable,
    UpsertTable,
    SnapshotTable,
)
from tablevet.sources.workspace import (
    new_scratch_path,
    get_checkpoint_dir,
    materialise_parquet,
)
from tests.support import Stopped, assert_rows, stop_at_commit


def test_readers_see_previous_snapshot_until_write_commits(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(1))
    with pytest.raises(Stopped), stop_at_commit(1):
        table.replace(spark.range(5))
    assert table.read().count() == 1
    table.replace(spark.range(3))
    assert table.read().count() == 3
    assert len(table.superseded()) == 2 and len(list(tmp_path.iterdir())) == 3


def test_partition_column_order_and_type_are_preserved_even_when_empty(
    spark, frame, tmp_path
):
    table = SnapshotTable(spark, str(tmp_path))
    df = frame("day string, x int", [("007", 1)])
    for input_df in (df, df.limit(0)):
        table.replace(input_df, ["day"])
        assert table.read().dtypes == df.dtypes
        assert_rows(table.read(), input_df.collect())


def test_tagged_append_is_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    for tag in ("monday", "tuesday", "monday", None, None):
        table.append(spark.range(1), tag)
    assert table.read().count() == 4


def test_upsert_keeps_latest_value_before_and_after_compaction(spark, frame, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["key"], max_commits=2)
    expected = {}
    for updates in ({1: "a", None: "b"}, {1: None, 2: "c"}, {None: "d"}, {}, {2: "e"}):
        table.put(frame("key int, value string", list(updates.items())))
        expected |= updates
        assert_rows(table.read(), expected.items())
    assert len(table.superseded()) == 4


def test_only_written_buckets_are_replaced(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path))
    for df in (spark.range(4), spark.range(10, 11)):
        table.replace_buckets(df.withColumn(table.BUCKET, col("id") % 2))
    assert_rows(table.read(), [(1,), (3,), (10,)])
    assert_rows(table.read({0, 7}), [(10,)])
    assert table.read(set()).isEmpty()
    assert len(table.superseded()) == 1


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert new_scratch_path(spark, "x") != new_scratch_path(spark, "x")


def test_materialise_parquet_bounds_size_estimates_in_iterative_joins(spark):
    df = spark.range(10)
    for _ in range(3):
        df = materialise_parquet(df.join(df.distinct(), "id"))
    assert df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 100_000


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
