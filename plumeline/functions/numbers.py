"""JSON number parsing and measurement validation.

A *token* is the raw text of one JSON value, so `2.5` and `"2.5"` remain distinguishable.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, length, lit, substring, when

# JSON has no non-finite numbers; producers encode them as these strings.
_NON_FINITE = ("NaN", "Infinity", "-Infinity")
_DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
_NUMERIC_STRING_PATTERN = rf"^ *(?:{_DECIMAL}|{'|'.join(_NON_FINITE)}) *\z"

# Relative tolerance for equality, since means of equal values can differ by floating-point error.
_ROUNDING_TOLERANCE = 1e-12


def spelled_number(text: Column) -> Column:
    """Parse numeric text as a double. Return null for text such as `n/a`, `<2.0` or `12,5`."""
    return when(text.rlike(_NUMERIC_STRING_PATTERN), text.try_cast("double"))


def is_unquoted_number(token: Column) -> Column:
    """Check whether a token starts with a minus sign or digit. Much cheaper than parsing it."""
    return token.between("-", ":")


def parse_unquoted_number(token: Column) -> Column:
    """Parse an unquoted JSON number. Return null for any other token."""
    return token.try_cast("double")


def strict_number(token: Column) -> Column:
    """Parse an unquoted number or a quoted non-finite value. Return null for any other token."""
    is_non_finite = token.isin(*(f'"{literal}"' for literal in _NON_FINITE))
    return when(is_non_finite, _strip_quotes(token)).otherwise(token).try_cast("double")


def parse_quoted_number(token: Column) -> Column:
    """Parse a numeric JSON string. Return null for any other token."""
    return when(token.startswith('"'), spelled_number(_strip_quotes(token)))


def lenient_number(token: Column) -> Column:
    """Parse a quoted or unquoted number. Return null for any other token."""
    return when(is_unquoted_number(token), parse_unquoted_number(token)).otherwise(
        parse_quoted_number(token)
    )


def is_finite(value: Column) -> Column:
    """Check that `value` is not infinite or NaN (above infinity in Spark). Propagates nulls."""
    return F.abs(value) < math.inf


def is_usable(value: Column) -> Column:
    """Check that `value` is finite and >= 0, excluding error codes like -999. Propagates nulls."""
    return (value >= 0) & (value < math.inf)


def clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp `value` to the range [`lower_bound`, `upper_bound`]."""
    return least(greatest(value, lit(lower_bound)), lit(upper_bound))


def has_variation(value: Column | str) -> Column:
    """Return an aggregate that checks whether a group's values vary beyond rounding error."""
    return F.max(value) - F.min(value) > _ROUNDING_TOLERANCE * F.abs(F.max(value))


def _strip_quotes(token: Column) -> Column:
    return substring(token, 2, length(token) - 2)
