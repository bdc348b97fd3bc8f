"""Exact percentiles for tables of any size.

Spark's ``percentile`` collects every distinct value in one task and ``percentile_approx`` does not interpolate.
Percentiles here are interpolated linearly at the zero-based rank ``fraction * (n - 1)``.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Collection, Mapping, Sequence
from itertools import accumulate, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    floor,
    inline,
    lit,
    percentile_approx,
    when,
)

from sonolake.functions.records import record
from sonolake.functions.rules import any_of
from sonolake.operators.reshaping import unpivot_columns
from sonolake.operators.series import Series
from sonolake.operators.skew import lookup_join
from sonolake.schemas import DOUBLE
from sonolake.workspace import materialize, scratch_scope

# Approximate limit on the number of values collected to the driver at a time.
FETCH_LIMIT = 100_000

# Half-width of the bracket around a sampled rank, in standard deviations.
_BRACKET_WIDTH = 4


class _Bucket(NamedTuple):
    """A value range and the exact number of values in it."""

    least: float
    greatest: float
    size: int


def _percentile_bounds(sample: Sequence[float], fraction: float) -> tuple[int, int]:
    """Return the indices in a sorted sample that bracket the population percentile with high probability."""
    position = fraction * len(sample)
    margin = _BRACKET_WIDTH * math.sqrt(position * (1 - fraction)) + 1
    return max(int(position - margin), 0), min(int(position + margin), len(sample) - 1)


def _count_by_bucket(
    df: DataFrame, brackets: Sequence[tuple[float, float]], split_by_value: bool
) -> list[_Bucket]:
    """Count values in buckets split at the bracket boundaries.

    Each boundary gets its own bucket. With ``split_by_value``, so does each distinct value inside a bracket.
    """
    value = col("value")
    bounds = {bound for bracket in brackets for bound in bracket}
    group_keys = [
        sum(
            (value >= bound).cast("int") + (value > bound).cast("int")
            for bound in bounds
        )
    ]
    if split_by_value:
        group_keys.append(
            when(any_of(value.between(*bracket) for bracket in brackets), value)
        )
    aggregates = [
        F.min(value).alias("least"),
        F.max(value).alias("greatest"),
        F.count("*").alias("size"),
    ]
    buckets = (
        df.groupBy(*group_keys).agg(*aggregates).select(*_Bucket._fields).toArrow()
    )
    return sorted(_Bucket(**bucket) for bucket in buckets.to_pylist())


def _select_by_rank(
    df: DataFrame, count: int, ranks: Collection[int], fetch_limit: int
) -> dict[int, float]:
    """Return the values at zero-based ``ranks`` among ``count`` values, based on Floyd-Rivest selection (1975).

    A sample brackets each rank, and one scan counts the values below and inside the brackets. Unresolved ranks are
    searched recursively within their bucket, so an unrepresentative sample costs an extra pass but never affects
    correctness.
    """
    sample = (
        df.sample(min(fetch_limit / count, 1.0), seed=0)
        .toArrow()["value"]
        .sort()
        .to_numpy()
        .tolist()
    )
    if len(sample) == count:
        return {rank: sample[rank] for rank in ranks}
    spans = {_percentile_bounds(sample, rank / count) for rank in ranks}
    estimated_rows = (
        len(set().union(*[range(*span) for span in spans])) / len(sample) * count
    )
    buckets = _count_by_bucket(
        df,
        [(sample[low], sample[high]) for low, high in spans],
        estimated_rows <= fetch_limit,
    )
    start_ranks = list(accumulate((bucket.size for bucket in buckets), initial=0))

    values_by_rank = {}
    for index, bucket_ranks in groupby(
        sorted(ranks), lambda rank: bisect_right(start_ranks, rank) - 1
    ):
        bucket, offsets = buckets[index], [
            rank - start_ranks[index] for rank in bucket_ranks
        ]
        if bucket.least == bucket.greatest:
            values_by_offset = dict.fromkeys(offsets, bucket.least)
        else:
            with scratch_scope():
                bucket_df = materialize(
                    df.filter(col("value").between(bucket.least, bucket.greatest))
                )
                values_by_offset = _select_by_rank(
                    bucket_df, bucket.size, offsets, fetch_limit
                )
        values_by_rank |= {
            start_ranks[index] + offset: value
            for offset, value in values_by_offset.items()
        }
    return values_by_rank


def _select_non_null(df: DataFrame, column: Column | str) -> DataFrame:
    return df.select(column).toDF("value").filter(col("value").isNotNull())


def compute_percentiles(
    df: DataFrame,
    column: Column | str,
    fractions: Sequence[float],
    fetch_limit: int = FETCH_LIMIT,
) -> list[float | None]:
    """Compute exact percentiles of a NaN-free column. Each is ``None`` if the column has no non-null values.

    The column is scanned three times, plus once per fraction for very large tables, and is never shuffled.
    """
    values_df = _select_non_null(df, column)
    count = values_df.count()
    if not count:
        return [None] * len(fractions)
    ranks = [fraction * (count - 1) for fraction in fractions]
    by_rank = _select_by_rank(
        values_df,
        count,
        {fn(rank) for rank in ranks for fn in (math.floor, math.ceil)},
        fetch_limit,
    )
    return [
        by_rank[int(rank)]
        + (by_rank[math.ceil(rank)] - by_rank[int(rank)]) * (rank % 1)
        for rank in ranks
    ]


def kth_smallest(df: DataFrame, column: Column | str, k: int, count: int) -> float:
    """Return the ``k``-th smallest (one-based) of the column's ``count`` non-null values."""
    return _select_by_rank(_select_non_null(df, column), count, [k - 1], FETCH_LIMIT)[
        k - 1
    ]


def compute_percentiles_by_key(
    df: DataFrame, key: str, column: str, fractions: Sequence[float]
) -> DataFrame:
    """Compute exact percentiles per key, returning ``key``, ``fraction``, ``n_values`` and ``percentile_value``.

    Equal values are counted before the shuffle, and running totals over those counts locate the ranks. A key whose
    values are all null is retained with null percentiles.
    """
    counts_df = materialize(df.groupBy(key, column).agg(F.count(column).alias("_ties")))
    ranked_df = Series.of(counts_df, key, [column]).running_totals(
        counts_df, {"_end": col("_ties")}
    )
    totals_df = counts_df.groupBy(key).agg(F.sum("_ties").alias("n_values"))
    candidates_df = lookup_join(ranked_df, totals_df, key, like=counts_df).withColumn(
        "fraction", explode(lit(list(fractions)))
    )

    def contains_rank(rank: Column) -> Column:
        return (rank >= col("_end") - col("_ties")) & (rank < col("_end"))

    target_rank = col("fraction") * (col("n_values") - 1)
    is_lower = contains_rank(floor(target_rank))
    is_upper = contains_rank(ceil(target_rank))
    lower = F.max(when(is_lower, col(column)))
    upper = F.max(when(is_upper, col(column)))
    return (
        candidates_df.filter(is_lower | is_upper | (col("n_values") == 0))
        .groupBy(key, "fraction", "n_values")
        .agg(
            (lower + (upper - lower) * (target_rank - floor(target_rank))).alias(
                "percentile_value"
            )
        )
    )


def compute_column_percentiles(
    numeric_df: DataFrame, fractions: Sequence[float]
) -> DataFrame:
    """Apply ``compute_percentiles_by_key`` to all columns at once, keyed by ``column_name``."""
    return compute_percentiles_by_key(
        unpivot_columns(numeric_df, DOUBLE), "column_name", "value", fractions
    )


def estimate_percentiles_by_key(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    fractions: Mapping[str, float],
    rank_error: float = 0.005,
) -> DataFrame:
    """Return ``n_values`` and the named approximate percentiles per key and column, accurate to ``rank_error``."""

    def build_stats(column: str) -> Column:
        estimates = percentile_approx(
            column, list(fractions.values()), math.ceil(1 / rank_error)
        )
        percentiles = {name: estimates[index] for index, name in enumerate(fractions)}
        return record(column_name=column, n_values=F.count(column), **percentiles)

    return (
        df.groupBy(key)
        .agg(array(*map(build_stats, columns)).alias("lines"))
        .select(key, inline("lines"))
    )
