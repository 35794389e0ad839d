"""Strict JSON parsing that rejects malformed input that `from_json` would accept.

Spark stops reading after the first value and returns partial results for a malformed document.
Here the text is parsed as the first of exactly two array elements. The second is a random sentinel
that the input cannot forge, so it only appears in that position if the text is exactly one
complete value.
"""

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    schema_of_variant,
    size,
    when,
)

_SENTINEL = f"seal_{uuid4().hex}"
_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}
# Matches a JSON string. Group 1 captures its content only if it is an object key.
_STRING = r'"(?:((?:[^"\\]++|\\.)*+)(?="\s*+:)|(?:[^"\\]++|\\.)*+)"'


def parse_object(text: Column, fields: str) -> Column:
    """Parse a JSON object with the given fields in one pass, for `valid_object_or_null`."""
    wrapped = concat(
        lit(f'{{"{_SENTINEL}":['), text, lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    schema = (
        f"{_SENTINEL} array<struct<{fields}, {_SENTINEL}: boolean>>, rejected string"
    )
    return from_json(wrapped, schema, _OPTIONS)


def valid_object_or_null(parsed: Column) -> Column:
    """Return the parsed struct, or null if the JSON was malformed or did not match the schema."""
    elements = parsed[_SENTINEL]
    is_valid = (
        parsed["rejected"].isNull()
        & (size(elements) == 2)
        & get(elements, 1)[_SENTINEL]
    )
    return when(is_valid, get(elements, 0).dropFields(_SENTINEL))


def parse_leniently(text: Column, data_type: str) -> Column:
    """Parse JSON as `data_type`, allowing partial results."""
    return from_json(text, data_type, _OPTIONS)


def is_json(text: Column) -> Column:
    """Return whether the text is exactly one complete JSON value of any type."""
    elements = parse_leniently(
        concat(lit("["), text, lit(f',"{_SENTINEL}"]')), "array<string>"
    )
    return array_position(elements, _SENTINEL).eqNullSafe(2)


def parse_strictly(text: Column, data_type: str) -> Column:
    """Parse a small JSON value as `data_type`, returning null on any syntax or type error."""
    wrapped = concat(lit('{"value":'), text, lit("}"))
    parsed = parse_leniently(wrapped, f"value {data_type}, rejected string")
    return when(is_json(text) & parsed["rejected"].isNull(), parsed["value"])


def clear_string_values(text: Column) -> Column:
    """Replace each string value in valid JSON with an empty string, preserving keys and structure.

    When parsed as a string, an object is indistinguishable from a string containing serialized
    JSON. Clearing the string values removes that ambiguity.
    """
    return regexp_replace(text, _STRING, '"$1"')


def json_string(variant: Column) -> Column:
    """Return the variant's value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(variant) == "STRING", variant.cast("string"))
