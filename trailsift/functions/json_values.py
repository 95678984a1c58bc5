"""Strict JSON parsing on top of ``from_json``.

By default, ``from_json`` rounds a number to a double before converting it to a string, and returns
the same string for 7 and "7". Numbers are therefore rewritten as marker-prefixed strings before
parsing. Read each parsed value with ``json_text``, ``json_integer`` or ``json_digits``, which
handle the marker.
"""

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    explode,
    from_json,
    get,
    lit,
    regexp_replace,
    replace,
    schema_of_variant,
    size,
    transform,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Randomized so that input cannot forge the end sentinel or make a string look like a number.
_END_SENTINEL = f"_end_{uuid4().hex}"
_NUMBER_MARKER = f"#{uuid4().hex}:"

# Group 1 captures everything up to the next numeric value outside a string; group 2 the number.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=[ \t\r\n]*+[,\]}])"
)


def once(value: Column) -> Column:
    """Wrap an expensive expression so that later filters and projections do not re-evaluate it.

    The optimizer inlines an ordinary expression into each filter that it pushes down, but a
    generator acts as a pushdown barrier.
    """
    return explode(array(value))


def parse_object(text: Column, fields: str) -> Column:
    """Parse text into a struct of the declared fields, or null unless it is exactly one JSON object.

    A field declared as a struct or an array must have that type, be null or be absent. A field
    declared as a string accepts any value. For duplicate keys, the last value is used.
    """
    marked_text = regexp_replace(text, _NEXT_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2"')
    # ``from_json`` stops reading after the first value. Wrapping the text in an array that ends
    # with a sentinel forces it to continue, so that trailing content is detected.
    wrapped_text = concat(
        lit('{"items":['), marked_text, lit(f',{{"{_END_SENTINEL}":true}}]}}')
    )
    schema = f"items array<struct<{fields}, {_END_SENTINEL}: boolean>>, damage string"
    parsed = from_json(
        wrapped_text,
        schema,
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "damage"},
    )

    def extract_single_item(result: Column) -> Column:
        items = result["items"]
        is_valid = (
            result["damage"].isNull()
            & (size(items) == 2)
            & get(items, 1)[_END_SENTINEL]
        )
        return when(is_valid, get(items, 0))

    return transform(array(parsed), extract_single_item)[0]


def parse_leniently(value: Column, fields: str) -> Column:
    """Convert a parsed value to a struct of the declared fields, with null for type mismatches."""
    return from_json(value, f"struct<{fields}>", _STRICT_JSON_OPTIONS)


def json_text(value: Column) -> Column:
    """Return a parsed string unchanged, or any other value as compact JSON with numbers verbatim."""
    unmarked = regexp_replace(value, f'"?{_NUMBER_MARKER}([^"]*+)"?', "$1")
    return when(value.contains(_NUMBER_MARKER), unmarked).otherwise(value)


def json_integer(value: Column) -> Column:
    """Cast a parsed integer literal to bigint. Return null for other values, such as 7.0 or "7"."""
    is_integer = value.rlike(rf"^{_NUMBER_MARKER}-?[0-9]++\z")
    return when(is_integer, replace(value, lit(_NUMBER_MARKER))).try_cast("bigint")


def json_digits(value: Column) -> Column:
    """Cast a parsed string of ASCII digits to bigint. Return null for other values."""
    return when(value.rlike(r"^[0-9]++\z"), value).try_cast("bigint")


def json_type(value: Column) -> Column:
    """Return the JSON type name of a variant."""
    variant_type = schema_of_variant(value)
    return (
        when(variant_type == "VOID", "null")
        .when(variant_type == "STRING", "string")
        .when(variant_type == "BOOLEAN", "boolean")
        .when(variant_type.startswith("ARRAY"), "array")
        .when(variant_type.startswith("OBJECT"), "object")
        .otherwise("number")
    )
