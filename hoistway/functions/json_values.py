"""Strictly typed access to JSON, parsed once into Spark's variant type.

Parsing directly into structs would null out an entire array on one mistyped element, and coerce any value in a
string field to a string. Here a type mismatch nulls only the affected value.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    size,
    split,
    to_json,
    transform,
    try_element_at,
    try_variant_get,
    when,
)

# Custom field type in addition to Spark's: accepts a string, or an integer cast to a string.
IDENTIFIER = "identifier"

VARIANT_ARRAY_TYPE = "array<variant>"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "end of the enclosed text"


class Field(NamedTuple):
    """A field in a payload schema: output column, dot path and data type."""

    column: str
    path: str
    data_type: str


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. Spark only supports this as a session-wide setting."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse(text: Column | str, data_type: str = "variant") -> Column:
    """Parse ``text`` as JSON. Return null if it is truncated, malformed or does not match ``data_type``."""
    allow_duplicate_keys(SparkSession.active())

    def unwrap_value(values: Column) -> Column:
        is_complete = (size(values) == 2) & (
            get(get(values, 1).try_cast("array<string>"), 0) == _END_SENTINEL
        )
        return when(is_complete, get(values, 0))

    # Spark's parser stops after the first value. Wrap the input in an array with a sentinel to detect trailing content.
    wrapped = concat(lit("["), text, lit(f',["{_END_SENTINEL}"]]'))
    return transform(
        array(from_json(wrapped, f"array<{data_type}>", _STRICT_JSON_OPTIONS)),
        unwrap_value,
    )[0]


def member(node: Column | str, path: str) -> Column:
    """Return the value at a fixed dot path, or null if it is missing."""
    return _get_variant(node, path, "variant")


def get_array(node: Column | str, path: str = "") -> Column:
    """Return the JSON array at ``path`` as an array of variants, or null if it is not an array."""
    return _get_variant(node, path, VARIANT_ARRAY_TYPE)


def entries(node: Column | str, path: str = "") -> Column:
    """Return the JSON object at ``path`` as a map of variants ordered by key, or null if it is not an object."""
    return _get_variant(node, path, "map<string, variant>")


def get_by_dynamic_path(node: Column, path: Column) -> Column:
    """Return the value at a per-row dot path. Any string is a valid path."""
    return aggregate(
        split(path, r"\."),
        node,
        lambda parent, key: try_element_at(entries(parent), key),
    )


def cast_variant(node: Column, data_type: str) -> Column:
    """Cast a variant to a string, boolean or number. Return null on a type mismatch or overflow."""
    if data_type == "string":
        return when(schema_of_variant(node) == "STRING", node.try_cast("string"))
    if data_type == IDENTIFIER:
        return when(
            schema_of_variant(node).rlike(r"^(STRING|BIGINT|DECIMAL.*,0\))$"),
            node.try_cast("string"),
        )
    # Serialized JSON strings keep their quotes, which prevents them from being cast to numbers.
    literal = to_json(node)
    if data_type == "boolean":
        return when(literal.isin("true", "false"), literal == "true")
    return literal.try_cast(data_type)


def decode(node: Column | str, schema: Iterable[Field]) -> list[Column]:
    """Extract one typed column per field in ``schema``."""
    return [
        cast_variant(member(node, field.path), field.data_type).alias(field.column)
        for field in schema
    ]


def get_string(json_text: Column | str, path: str) -> Column:
    """Extract the string at ``path``. Return null for a missing or non-string value, or malformed JSON."""
    return cast_variant(member(parse(json_text), path), "string")


def _get_variant(node: Column | str, path: str, data_type: str) -> Column:
    return try_variant_get(node, f"$.{path}" if path else "$", data_type)
