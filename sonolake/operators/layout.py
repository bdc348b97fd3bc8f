"""Cluster rows for a partitioned write, shuffling only as much as needed to avoid small files and large sorts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    get,
    lit,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import ArrayType

from sonolake.functions.literals import array_literal
from sonolake.operators.skew import (
    SLICES_PER_TASK,
    is_small,
    get_slice_rows,
    estimate_task_count,
)
from sonolake.schemas import INT


def cluster_by_partition(df: DataFrame, partition_col: str, id_col: str) -> DataFrame:
    """Cluster rows by ``partition_col``. ``id_col`` holds row IDs as assigned by ``with_sequential_id``.

    A segment is one task's rows for one partition value. It skips the shuffle if it has at least a slice of rows and
    its task is small enough to sort. For files that arrive in time order, only late-arriving rows are shuffled.
    """
    if is_small(df):
        return df.hint("rebalance", partition_col)
    slice_rows = get_slice_rows(df.sparkSession)
    partition_hash = F.hash(partition_col)
    block = call_function("div", col(id_col), lit(slice_rows))
    segments_df = df.groupBy(
        spark_partition_id().alias("task"), partition_hash.alias("code")
    ).agg(
        count("*").alias("size"), F.min(block).alias("low"), F.max(block).alias("high")
    )
    large_segment = when(
        col("size") >= slice_rows, struct("code", "size", "low", "high")
    )
    tasks = (
        segments_df.groupBy("task")
        .agg(F.sum("size").alias("size"), collect_list(large_segment).alias("large"))
        .collect()
    )
    clustered_segments = [
        seg
        for task in tasks
        if task.size <= slice_rows * SLICES_PER_TASK
        for seg in task.large
    ]
    shuffle_row_count = sum(task.size for task in tasks) - sum(
        seg.size for seg in clustered_segments
    )
    if not clustered_segments:
        return _repartition_rows(df, shuffle_row_count, partition_col, id_col)
    is_clustered = _is_in_segments(clustered_segments, partition_hash, block)
    return df.filter(is_clustered).union(
        _repartition_rows(
            df.filter(~is_clustered), shuffle_row_count, partition_col, id_col
        )
    )


def _repartition_rows(
    df: DataFrame, row_count: int, partition_col: str, id_col: str
) -> DataFrame:
    """Rebalance the rows, or range-partition them if there are too many for one task to sort.

    Rebalancing sizes partitions by compressed bytes, so it does not bound the row count per task.
    """
    if row_count <= get_slice_rows(df.sparkSession) * SLICES_PER_TASK:
        return df.hint("rebalance", partition_col)
    return df.repartitionByRange(
        estimate_task_count(df.sparkSession, row_count), partition_col, id_col
    )


def _is_in_segments(
    segments: Sequence[Row], partition_hash: Column, block: Column
) -> Column:
    """Build a predicate that tests whether a row falls within any of ``segments``.

    It is never null and depends only on row values, so each row matches exactly one of the predicate and its negation.
    """
    min_block = min(seg.low for seg in segments)
    max_block = max(seg.high for seg in segments)
    hashes_by_block = [[] for _ in range(min_block, max_block + 1)]
    for seg in segments:
        for block_id in range(seg.low, seg.high + 1):
            hashes_by_block[block_id - min_block].append(seg.code)
    block_hashes = get(
        array_literal(hashes_by_block, ArrayType(INT)), (block - min_block).cast("int")
    )
    return coalesce(array_contains(block_hashes, partition_hash), lit(False))
