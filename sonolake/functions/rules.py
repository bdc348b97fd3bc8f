"""Helpers for combining row-level predicates."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, col, lit, when


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions, lit(False))


def all_not_null(*columns: str) -> Column:
    """Check whether all the given columns are non-null."""
    return all_of(col(column).isNotNull() for column in columns)


def matching_rule_names(rules: Mapping[str, Column]) -> Column:
    """Return the names of the rules that evaluate to true, in input order."""
    return array_compact(
        array(*[when(condition, name) for name, condition in rules.items()])
    )
