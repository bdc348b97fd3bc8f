"""Tests for atomic table writes and scratch directories under the configured checkpoint location."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, spark_partition_id, when

from sonolake.operators.numbering import with_row_number
from sonolake.schemas import BIGINT, DOUBLE, STRING, schema
from sonolake.sources.tables import Table
from sonolake.workspace import (
    CHECKPOINT_SETTING,
    run_concurrently,
    read_by_file,
    create_scratch_dir,
    scratch_scope,
)
from tests.support import frame, collect_tuples


def rows(spark, *pairs):
    return frame(spark, pairs, "id int, kind string")


@pytest.fixture
def table(spark, tmp_path):
    populated = Table(
        spark, f"{tmp_path}/table", schema(id=BIGINT, kind=STRING), col("kind")
    )
    populated.append(rows(spark, (1, "a"), (2, "b")), last_id=2)
    return populated


def test_rows_are_appended_by_column_name(spark, table):
    table.append(
        frame(spark, [("ignored", "a", 3)], "extra string, kind string, id int")
    )
    assert collect_tuples(table.read(), "id", "kind") == [(1, "a"), (2, "b"), (3, "a")]
    assert table.counter("last_id") == 2


def test_partition_overwrite_preserves_other_partitions_and_reader_snapshots(
    spark, table
):
    snapshot_df = table.read()
    unchanged_files = table.read({"b"}).inputFiles()
    table.replace(rows(spark, (5, "a")), {"a"})
    assert collect_tuples(table.read(), "id") == [(2,), (5,)]
    assert table.read({"b"}).inputFiles() == unchanged_files
    assert collect_tuples(snapshot_df, "id") == [(1,), (2,)]
    assert [Path(folder).name for folder in table.unused_folders()] == ["part=a"]


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = spark.range(8).withColumn(
        "kind", when(col("id") < 7, "a").otherwise(raise_error("stopped"))
    )
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(failing_df, last_id=99)
    assert collect_tuples(table.read(), "id") == [(1,), (2,)]
    assert table.counter("last_id") == 2


def test_concurrent_write_conflict_raises_without_data_loss(spark, table, monkeypatch):
    concurrent_writer = Table(spark, table.path, table.schema, table.partition)
    original_write = table._write

    def write_with_concurrent_commit(df):
        concurrent_writer.append(rows(spark, (3, "a")))
        return original_write(df)

    monkeypatch.setattr(table, "_write", write_with_concurrent_commit)
    with pytest.raises(FileExistsError):
        table.append(rows(spark, (4, "a")))
    assert collect_tuples(table.read(), "id") == [(1,), (2,), (3,)]


def test_reopened_table_keeps_original_column_types(spark, table):
    reopened = Table(spark, table.path, schema(id=DOUBLE, kind=STRING))
    assert reopened.read().dtypes == [("id", "bigint"), ("kind", "string")]


def test_unseen_drops_only_existing_keys(spark, table):
    assert collect_tuples(
        table.unseen(rows(spark, (0, "a"), (2, "a"), (3, "a")), "id"), "id"
    ) == [(0,), (3,)]
    assert collect_tuples(table.unseen(rows(spark, (3, "a")), "id"), "id") == [(3,)]
    assert collect_tuples(table.unseen(rows(spark), "id"), "id") == []


def test_reads_one_file_per_task_when_session_has_application_config(spark, tmp_path):
    spark.range(40, numPartitions=20).write.parquet(f"{tmp_path}/rows")
    spark._jconf.setConfString("spark.task.maxFailures", "7")
    try:
        result_df = read_by_file(spark, [f"{tmp_path}/rows"], schema(id=BIGINT))
    finally:
        spark._jconf.unsetConf("spark.task.maxFailures")
    assert (
        collect_tuples(result_df.groupBy(spark_partition_id()).count(), "count")
        == [(2,)] * 20
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_dir(SimpleNamespace(sparkContext=context, conf={}), "step")


def test_scratch_scope_deletes_only_dirs_created_inside_it(spark):
    unscoped_dir = create_scratch_dir(spark, "lasting")
    with scratch_scope():
        scoped_dirs = run_concurrently(
            spark,
            lambda: create_scratch_dir(spark, "one"),
            lambda: create_scratch_dir(spark, "other"),
        )
        assert all(Path(folder).is_dir() for folder in scoped_dirs)
    assert not any(Path(folder).exists() for folder in scoped_dirs)
    assert Path(unscoped_dir).is_dir()
    assert Path(unscoped_dir).parent == Path(spark.conf.get(CHECKPOINT_SETTING))


def test_row_numbering_leaves_no_scratch_files_after_scope_exit(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    files_before = set(checkpoint_dir.rglob("part-*"))
    with scratch_scope():
        assert with_row_number(spark.range(50), ["id"], "place").count() == 50
    assert set(checkpoint_dir.rglob("part-*")) == files_before
