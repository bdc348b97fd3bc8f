"""Compute sums over time intervals without a range join."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, struct

from sonolake.functions.records import record
from sonolake.operators.series import Series

# Tie-break order for timeline entries with the same timestamp.
_BEFORE_EVENTS, _EVENT, _AFTER_EVENTS = 0, 1, 2


@dataclass(frozen=True)
class Interval:
    """Per-row interval bounds. Both expressions must be non-null, with ``start <= end``."""

    start: Column
    end: Column
    includes_start: bool = True
    includes_end: bool = False


def _boundary_events(interval: Interval, payload: Column) -> Column:
    """Return an interval's start and end timeline entries. Only the end entry carries the row's other columns."""
    start_order = _BEFORE_EVENTS if interval.includes_start else _AFTER_EVENTS
    end_order = _AFTER_EVENTS if interval.includes_end else _BEFORE_EVENTS
    return array(
        record(_time=interval.start, _side=start_order, _sign=-1, _row=None),
        record(_time=interval.end, _side=end_order, _sign=1, _row=payload),
    )


def with_interval_totals(
    df: DataFrame,
    row_id_col: str,
    interval: Interval,
    events_df: DataFrame,
    event_id_col: str,
    event_time_col: str,
    sum_exprs: Mapping[str, Column],
    key: str = "device_id",
) -> DataFrame:
    """Add to each row the sums of ``sum_exprs`` over events with the same ``key`` in its interval, or 0 if none match.

    Events and interval boundaries are unioned into one timeline per key. An interval's sum is the running total at
    its end minus that at its start, so the cost is one sort regardless of how much the intervals overlap. Both inputs
    should be cheap to scan.
    """
    payload_cols = [name for name in df.columns if name not in (key, row_id_col)]
    boundaries_df = df.select(
        key,
        col(row_id_col).alias("_id"),
        inline(_boundary_events(interval, struct(*payload_cols))),
    )
    event_entries_df = events_df.select(
        key,
        col(event_id_col).alias("_id"),
        col(event_time_col).alias("_time"),
        lit(_EVENT).alias("_side"),
        *[expr.alias(name) for name, expr in sum_exprs.items()],
    )
    timeline_df = event_entries_df.unionByName(boundaries_df, allowMissingColumns=True)
    series = Series.of(timeline_df, key, ["_time", "_side", "_id", "_sign"])
    cumulative_df = series.running_totals(
        timeline_df, {name: coalesce(name, lit(0)) for name in sum_exprs}
    )
    return (
        cumulative_df.filter(col("_side") != _EVENT)
        .groupBy(col("_id").alias(row_id_col), key)
        .agg(
            *[F.max(col("_row")[name]).alias(name) for name in payload_cols],
            *[F.sum(col("_sign") * col(name)).alias(name) for name in sum_exprs],
        )
        .select(*df.columns, *sum_exprs)
    )
