"""Assign consecutive row numbers to a table without the single-task bottleneck of an unpartitioned window.

Each partition numbers its own rows, starting at an offset derived from the per-partition row counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    get,
    monotonically_increasing_id,
    raise_error,
    shiftright,
    when,
)

from sonolake.functions.literals import array_literal
from sonolake.schemas import BIGINT
from sonolake.workspace import DENSE_PARQUET, materialize

# Number of low bits in which monotonically_increasing_id stores the row index within a partition.
_ROW_BITS = 33


def _make_ids_consecutive(
    df: DataFrame, id_column: str, start: int
) -> tuple[DataFrame, int]:
    """Convert ``monotonically_increasing_id`` values to consecutive IDs and return the result with its row count."""
    partition_id = shiftright(id_column, _ROW_BITS).cast("int")
    counts = dict(df.groupBy(partition_id).count().collect())
    partition_sizes = [
        counts.get(index, 0) for index in range(max(counts, default=0) + 1)
    ]
    offsets = array_literal(list(accumulate(partition_sizes, initial=start)), BIGINT)
    row_id = get(offsets, partition_id) + col(id_column).bitwiseAND(
        (1 << _ROW_BITS) - 1
    )
    partition_error = raise_error(
        f"The rows moved between partitions while {id_column} was assigned; store them first"
    )
    checked_id = when(row_id < get(offsets, partition_id + 1), row_id).otherwise(
        partition_error
    )
    return df.withColumn(id_column, checked_id), sum(partition_sizes)


def with_sequential_id(
    df: DataFrame, id_column: str, start: int = 1
) -> tuple[DataFrame, int]:
    """Add consecutive IDs from ``start`` without shuffling the rows, and return the result with its row count.

    The input is scanned twice and must be partitioned deterministically, including on task retries, as filtered or
    projected file scans are. Unstable partitioning raises an error rather than producing duplicate IDs.
    """
    return _make_ids_consecutive(
        df.withColumn(id_column, monotonically_increasing_id()), id_column, start
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], id_column: str, start: int = 1
) -> DataFrame:
    """Add a global row number by ``order_by``. Rows are materialized in scratch space; output order is not guaranteed."""
    indexed_df = materialize(
        df.orderBy(*order_by).withColumn(id_column, monotonically_increasing_id()),
        **DENSE_PARQUET,
    )
    numbered_df, _ = _make_ids_consecutive(indexed_df, id_column, start)
    return numbered_df
