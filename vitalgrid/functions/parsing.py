"""Strict string parsers. Malformed input returns null instead of raising an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

_INFINITY = float("inf")
_DECIMAL = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_DIGITS = r"[0-9]{1,18}"
_TIME = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_CSV_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")


def is_finite(number: Column) -> Column:
    """Check that a number is neither NaN nor infinite. Null input returns null."""
    return F.abs(number) < _INFINITY


def to_number(text: Column, outer_spaces: bool = True) -> Column:
    """Parse a finite ASCII decimal with an optional sign, decimal point and exponent.

    This is stricter than a plain cast, which also accepts ``NaN`` or ``1f``.
    """
    pattern = f" *+{_DECIMAL} *+" if outer_spaces else _DECIMAL
    number = when(_full_match(text, pattern), text.cast("double"))
    return nullif(nullif(number, lit(_INFINITY)), lit(-_INFINITY))


def is_integer(text: Column) -> Column:
    """Check whether the text is an optional sign followed by 1 to 18 ASCII digits."""
    return _full_match(text, f"[+-]?{_DIGITS}")


def to_id(text: Column) -> Column:
    """Parse an id of 1 to 18 ASCII digits as a bigint."""
    return when(_full_match(text, _DIGITS), text.cast("bigint"))


def to_time(text: Column) -> Column:
    """Parse a valid timestamp in the exact format ``yyyy-MM-dd HH:mm:ss``."""
    return when(_full_match(text, _TIME), text.try_cast("timestamp_ntz"))


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. Return null if any field has a stray or unclosed quote."""
    terminated = concat(line, lit(","))
    return when(~line.contains('"'), split(line, ",")).when(
        _full_match(terminated, f"(?:(?:{_CSV_FIELD}),)++"),
        regexp_extract_all(terminated, lit(f"({_CSV_FIELD}),"), 1),
    )


def unquote(field: Column) -> Column:
    """Unquote a field from ``split_csv_line``. Empty fields, quoted or not, become null."""
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )
