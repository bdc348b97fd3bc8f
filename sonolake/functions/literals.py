"""Helpers for literals that are too large to build element by element."""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, from_json, get, lit, when
from pyspark.sql.types import ArrayType, DataType

# Spark's default JSON timestamp format only preserves millisecond precision.
EXACT_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def array_literal(values: Sequence[Any], element_type: DataType) -> Column:
    """Build an array of JSON-serializable values that Catalyst folds into a single literal.

    ``lit`` would create one expression per element.
    """
    return from_json(
        lit(json.dumps(list(values))), ArrayType(element_type), EXACT_JSON_OPTIONS
    )


def count_below(bounds: Sequence[Any], element_type: DataType, value: Column) -> Column:
    """Count the ascending ``bounds`` that are less than ``value`` using binary search. Return 0 for null."""
    bounds_array = array_literal(bounds, element_type)
    steps = lit([1 << bit for bit in reversed(range(max(len(bounds).bit_length(), 1)))])

    def advance(acc: Column, step: Column) -> Column:
        return when(get(bounds_array, acc + step - 1) < value, acc + step).otherwise(
            acc
        )

    return aggregate(steps, lit(0), advance)
