"""Numeric expressions with explicit handling of missing values and rounding ties."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    isnan,
    lit,
    rint,
    shiftrightunsigned,
    signum,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, FloatType, StructField


def nan_to_null(value: Column) -> Column:
    """Replace NaN inputs with null, because Spark sorts NaN above all numbers and propagates it through sums."""
    return when(~isnan(value), value)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and positive or negative infinity with null."""
    return when(F.abs(value) < float("inf"), value)


def is_floating(field: StructField) -> bool:
    """Check whether the field has a floating-point type and can therefore hold NaN."""
    return isinstance(field.dataType, (DoubleType, FloatType))


def is_missing(field: StructField) -> Column:
    """Check for null, or NaN in a floating-point column. Empty strings do not count as missing."""
    value = col(field.name)
    return value.isNull() | isnan(value) if is_floating(field) else value.isNull()


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a number to a range. Null and NaN return null, whereas ``least`` and ``greatest`` would return a bound."""
    return (
        when(isnan(value), None)
        .when(value < low, low)
        .when(value > high, high)
        .otherwise(value)
    )


def clamp_min(value: Column, low: int) -> Column:
    """Clamp an integer to a minimum of ``low``, preserving nulls."""
    return when(value < low, low).otherwise(value)


def round_half_up(value: Column, decimals: int) -> Column:
    """Round a double to ``decimals`` places with ties away from zero, avoiding the string conversion in ``round``."""
    scale = 10.0**decimals
    return signum(value) * floor(F.abs(value) * scale + 0.5) / scale + 0.0


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the result is undefined."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def percent_half_even(count: Column, total: Column) -> Column:
    """Return ``count`` as a percentage of ``total``, rounded half to even to 2 decimals (1 of 32 is 3.12).

    Using a single division keeps ties exact.
    """
    return rint(try_divide(count * 10_000, total)) / 100


def seeded_hash(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return a pseudorandom 64-bit hash that is deterministic across retries, reruns and row orderings.

    Different salts produce independent values. Distinct values of a single 64-bit key never collide.
    """
    return xxhash64(lit(f"{salt}:{seed}"), *keys)


def seeded_uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """Map ``seeded_hash`` to a uniform value in [0, 1)."""
    return shiftrightunsigned(seeded_hash(seed, salt, *keys), 11) / float(1 << 53)
