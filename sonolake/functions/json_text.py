"""Strict parsing of JSON objects whose members may be of any type."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    size,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, VariantType

from sonolake.schemas import STRING, schema

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_PLAIN_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z"


def parse_json_object(text: Column, member_names: Sequence[str]) -> Column:
    """Parse the named top-level members into a struct of variants, or null unless ``text`` is exactly one JSON object.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is wrapped in an array and
    followed by a sentinel containing its hash. The sentinel is the second element only if there is no trailing content.
    """
    checksum = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(',{"_seal":"'), checksum, lit('"}]'))
    elements = from_json(
        wrapped,
        ArrayType(schema(**dict.fromkeys(member_names, VariantType()), _seal=STRING)),
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        return when(
            (size(parsed) == 2) & (get(parsed, 1)["_seal"] == checksum), get(parsed, 0)
        )

    # Bind the parsed value to a lambda variable via a single-element array, so the text is parsed only once.
    return transform(array(elements), unwrap_if_valid)[0]


def as_text(member: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return when(schema_of_variant(member) == "STRING", member.try_cast("string"))


def as_number(member: Column) -> Column:
    """Cast a JSON number, plain decimal string or boolean (as 1 or 0) to double. Return null for anything else."""
    text = as_text(member)
    return when(text.isNull() | text.rlike(_PLAIN_DECIMAL), member.try_cast("double"))
