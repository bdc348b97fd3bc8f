"""Date and time expressions for wall-clock timestamps.

Spark's built-in formatting and difference functions convert ``TIMESTAMP_NTZ`` values through the session time zone,
which shifts them around daylight saving transitions. These helpers avoid that conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    expr,
    get,
    lit,
    make_dt_interval,
    rpad,
    split,
    trunc,
)

HOUR_MICROS = 3_600_000_000


def hours(count: int) -> Column:
    """Return an interval of ``count`` hours."""
    return make_dt_interval(hours=lit(count))


def micros_between(start: Column, end: Column) -> Column:
    """Return the wall-clock microseconds from ``start`` to ``end``."""
    return call_function("div", end - start, expr("INTERVAL '0.000001' SECOND"))


def epoch_micros(timestamp: Column) -> Column:
    """Return the microseconds since 1970-01-01 00:00."""
    return micros_between(expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), timestamp)


def day_of(column: str) -> Column:
    """Return the calendar date of a timestamp."""
    return col(column).cast("date")


def week_of(column: str) -> Column:
    """Truncate a timestamp or date to the Monday of its week."""
    return trunc(day_of(column), "week")


def month_of(column: str) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return trunc(day_of(column), "month")


def format_timestamp_micros(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSSSSS``."""
    parts = split(timestamp.cast("string"), r"\.")
    return concat(parts[0], lit("."), rpad(coalesce(get(parts, 1), lit("")), 6, "0"))
