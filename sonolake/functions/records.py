"""Struct helpers for reports that compute several output rows in one aggregation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, struct


def record(**fields: Column | str | float | None) -> Column:
    """Build a struct from named columns or literals. Use ``inline`` to explode an array of these structs into rows."""
    return struct(*[lit(value).alias(name) for name, value in fields.items()])
