"""Hot key detection and salted joins for skewed data.

These estimates only affect the execution plan, never the results.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from sonolake.functions.names import unique_column_name

SLICE_ROWS_SETTING = "spark.sonolake.skew.sliceRows"
DEFAULT_SLICE_ROWS = 50_000
SAMPLES_PER_SLICE = 16
# Number of slices a task can sort without spilling (one million rows by default).
SLICES_PER_TASK = 20
# Any key outside the top MAX_HOT_KEYS accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1024
MAX_SALTS = 4096

_SMALL_BYTES_PER_SLICE_ROW = 128
# Size estimates are based on compressed files; rows are several times larger in memory.
_MEMORY_EXPANSION_FACTOR = 4
# Below this many stored bytes per core, a scan may have too few row groups to keep every core busy.
_SMALL_BYTES_PER_CORE = 32 << 20


def get_slice_rows(spark: SparkSession) -> int:
    """Return the target number of rows per slice when splitting a hot key."""
    return max(
        int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))),
        SAMPLES_PER_SLICE,
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Catalyst's size estimate for ``df``, based on file sizes. Does not trigger a Spark job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_small(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough that skew detection would cost more than it saves."""
    return (
        estimate_size_bytes(df)
        < get_slice_rows(df.sparkSession) * _SMALL_BYTES_PER_SLICE_ROW
    )


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the number of tasks needed to sort ``row_count`` rows in memory and keep the cores busy.

    AQE coalesces partitions by compressed size instead, which would put several times as many narrow rows in a task.
    """
    num_slices = math.ceil(row_count / get_slice_rows(spark))
    return max(
        math.ceil(num_slices / SLICES_PER_TASK),
        min(num_slices, spark.sparkContext.defaultParallelism),
        1,
    )


def find_hot_keys(df: DataFrame, key: str) -> dict[Any, int]:
    """Return estimated row counts for the ``key`` values that fill at least two slices. Scans only that column."""
    if is_small(df):
        return {}
    fraction = SAMPLES_PER_SLICE / get_slice_rows(df.sparkSession)
    counts_df = df.select(key).sample(fraction, seed=0).groupBy(key).count()
    top_keys_df = (
        counts_df.filter(col("count") >= 2 * SAMPLES_PER_SLICE)
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    return {value: round(count / fraction) for value, count in top_keys_df.collect()}


def null_safe_isin(key: str, values: Collection[Any]) -> Column:
    """Like ``isin``, but a null key matches ``None``."""
    in_values = col(key).isin([value for value in values if value is not None])
    return in_values | col(key).isNull() if None in values else in_values


def _can_broadcast(df: DataFrame) -> bool:
    return (
        estimate_size_bytes(df) * _MEMORY_EXPANSION_FACTOR
        <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
    deal_by: Sequence[str] = (),
) -> DataFrame:
    """Join a fact table to a lookup table with at most one row per key; ``how`` is inner, left, semi or anti.

    The lookup is broadcast if it fits the session's broadcast threshold. Otherwise, fact rows with a hot value in the
    first join key are salted, and only the lookup rows for those values are replicated for each salt.
    AQE does not split skewed keys when the lookup side is itself an aggregate.

    ``like`` is a cheaper DataFrame with similar key counts to sample for hot keys, such as the raw source feed.
    ``deal_by`` names the columns hashed into the salt, which should distinguish rows within a key. It defaults to all
    columns, which prevents column pruning.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if _can_broadcast(lookup_df):
        return fact_df.join(broadcast(lookup_df), join_keys, how)
    hot_keys = find_hot_keys(fact_df if like is None else like, join_keys[0])
    if not hot_keys:
        return fact_df.join(lookup_df, join_keys, how)
    salt_factor = min(
        math.ceil(max(hot_keys.values()) / get_slice_rows(fact_df.sparkSession)),
        MAX_SALTS,
    )
    salt_col = unique_column_name("_salt", fact_df, lookup_df)
    num_salts = when(null_safe_isin(join_keys[0], hot_keys), salt_factor).otherwise(1)
    salted_df = fact_df.withColumn(
        salt_col, pmod(xxhash64(*(deal_by or fact_df.columns)), num_salts)
    )
    replicated_df = lookup_df.withColumn(
        salt_col, explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, salt_col], how).drop(salt_col)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Return large inputs unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if estimate_size_bytes(df) < num_cores * _SMALL_BYTES_PER_CORE
        else df
    )
