"""Strict JSON parsing on top of `from_json`.

By default, `from_json` accepts single quotes and trailing text, and returns the same all-null
struct for `{}` as for malformed JSON. This module wraps the input in an array, followed by a
sentinel element. Only a single complete object parses to exactly those two elements. The array and
the sentinel use a random key, so input that closes the wrapper early cannot forge either.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    is_variant_null,
    lit,
    regexp_replace,
    substr,
    to_json,
    when,
)

STRING_MARKER = "s"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}
_SENTINEL_KEY = f"k{secrets.token_hex(6)}"
_STRING_TOKEN = r'"([^"\\]*+(?:\\.[^"\\]*+)*+"?)'


def parse_wrapped_json(text: Column, data_type: str) -> Column:
    """Parse `text` as a struct or map, for use with `unwrap_json_object` and `has_type_mismatch`."""
    wrapped = concat(
        lit(f'{{"{_SENTINEL_KEY}":['), text, lit(f',{{"{_SENTINEL_KEY}":""}}]}}')
    )
    if data_type.startswith("struct<"):
        data_type = f"{data_type.removesuffix('>')},{_SENTINEL_KEY}:string>"
    return from_json(
        wrapped,
        f"{_SENTINEL_KEY} array<{data_type}>, misfit string",
        _STRICT_JSON_OPTIONS,
    )


def unwrap_json_object(parsed: Column) -> Column:
    """Return the parsed value, or null if the input was not exactly one JSON object."""
    items = parsed[_SENTINEL_KEY]
    return when(get(items, 1)[_SENTINEL_KEY].isNotNull(), get(items, 0))


def has_type_mismatch(parsed: Column) -> Column:
    """Check whether any value did not match its declared type and was parsed as null."""
    return parsed["misfit"].isNotNull()


def variant_to_json(variant: Column) -> Column:
    """Serialize a variant to JSON, or return null if it is missing or JSON null."""
    return when(~is_variant_null(variant), to_json(variant))


def quote_json_string(text: Column) -> Column:
    """Quote and escape `text` as a JSON string."""
    return to_json(text.cast("variant"))


def mark_strings(text: Column) -> Column:
    """Prefix every string in a JSON document, including keys, with `STRING_MARKER`.

    Reading a value as text strips its quotes, making `17` and `"17"` indistinguishable. The marker
    preserves the distinction and never changes whether the document is valid.
    """
    return regexp_replace(text, _STRING_TOKEN, f'"{STRING_MARKER}$1')


def strip_string_marker(text: Column) -> Column:
    """Remove the marker prefix from a string read from a marked document."""
    return substr(text, lit(len(STRING_MARKER) + 1))


def unmark_strings(text: Column) -> Column:
    """Remove the markers added by `mark_strings`."""
    return regexp_replace(text, f'"{STRING_MARKER}{_STRING_TOKEN[1:]}', '"$1')


def infer_marked_json_type(text: Column) -> Column:
    """Infer the JSON type of a value read as text from a marked document."""
    return (
        when(text.isNull(), "null")
        .when(text.startswith(STRING_MARKER), "string")
        .when(text.startswith("{"), "object")
        .when(text.startswith("["), "array")
        .when(text.isin("true", "false"), "boolean")
        .otherwise("number")
    )
