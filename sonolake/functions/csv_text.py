"""Strict parsing of single CSV lines.

``from_csv`` tolerates malformed quoting, pads short lines and trims numbers, so it cannot distinguish a corrupt upload
from a valid one. These expressions accept exactly the lines and values that are well-formed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)
from pyspark.sql.types import DataType

from sonolake.schemas import BIGINT, DOUBLE, INT, STRING, TIMESTAMP_NTZ

# Possessive quantifiers prevent backtracking and stack overflows on very long lines.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_INTEGER_PATTERN = r"[+-]?[0-9]++"
_TYPE_PATTERNS = {
    BIGINT: _INTEGER_PATTERN,
    INT: _INTEGER_PATTERN,
    DOUBLE: r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?",
    TIMESTAMP_NTZ: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def split_fields(line: Column) -> Column:
    """Split a line into unquoted, untrimmed fields. Return null if the quoting is malformed."""
    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z"), transform(fields, _unquote)
    )


def matches_type_format(field: Column, data_type: DataType) -> Column:
    """Check whether a field matches the format of a numeric or timestamp type, without validating its range."""
    return field.rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z")


def parse_field(field: Column, data_type: DataType) -> Column:
    """Parse a field as ``data_type``. Return null if it is empty or invalid for that type."""
    if data_type == STRING:
        return when(field != "", field)
    return when(matches_type_format(field, data_type), field.try_cast(data_type))
