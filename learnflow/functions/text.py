"""Parsers for numbers, delimited fields and JSON objects in log text."""

from __future__ import annotations

import secrets
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    lit,
    ltrim,
    regexp_replace,
    replace,
    rtrim,
    size,
    split,
    when,
)

# Randomized per process to avoid collisions with input data.
_END_SENTINEL = f"end_{secrets.token_hex(8)}"

# The JSON parser normalizes negative zero and numbers with a fraction or an exponent.
_LOSSY_NUMBER_PATTERN = (
    r"(?:-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?|-0)(?=\s*[,}])"
)
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_MAX_NESTING = 8
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def parse_strict_integer(text: Column, int_type: str = "int") -> Column:
    """Parse optionally signed ASCII digits as a bigint; null if invalid or overflowing ``int_type``.

    A plain cast is not enough: it also accepts padded text such as ``' 7'``.
    """
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast(int_type).cast("bigint"))


def split_tab_fields(line: Column) -> Column:
    """Split a line into tab-separated fields, ignoring trailing tabs."""
    # Trim conditionally: it scans the whole line, and few lines need it.
    trimmed = when(line.endswith("\t"), rtrim(line, lit("\t"))).otherwise(line)
    return split(trimmed, "\t")


def is_blank(line: Column) -> Column:
    """Check whether a line is null, empty, or contains only spaces and tabs."""
    return line.isNull() | line.rlike(r"\A[ \t]*\z")


def parse_json_line(line: Column, keys: Iterable[str]) -> Column:
    """Parse a line for ``extract_json_object``, keeping only ``keys``.

    ``from_json`` stops after the first value and would accept two concatenated lines. To detect
    this, the line is wrapped in an array whose only other element must be an end sentinel.
    """
    fields_ddl = ", ".join(f"`{key}`: string" for key in [*keys, _END_SENTINEL])
    suffix = f',{{"{_END_SENTINEL}":""}}]}}'
    wrapped = concat(lit('{"items":['), _quote_lossy_numbers(line), lit(suffix))
    return from_json(
        wrapped,
        f"items array<struct<{fields_ddl}>>, broken string",
        _STRICT_JSON_OPTIONS,
    )


def extract_json_object(parsed: Column) -> Column:
    """Return a parsed line's top-level fields, or null unless it is exactly one JSON object.

    All fields are strings: JSON strings are unquoted and other values are kept as JSON text.
    Missing fields and JSON nulls become null.
    """
    items = parsed["items"]
    is_single_object = (size(items) == 2) & get(items, 1)[_END_SENTINEL].isNotNull()
    return when(parsed["broken"].isNull() & is_single_object, get(items, 0))


def _quote_lossy_numbers(line: Column) -> Column:
    """Quote top-level numbers that the JSON parser would reformat. Few lines contain any."""
    flat_pattern = rf'[^"\[\]{{}}]++|{_JSON_STRING_PATTERN}'
    nested_pattern = rf"[\[{{](?:{flat_pattern})*+[\]}}]"
    for _ in range(_MAX_NESTING - 1):
        nested_pattern = rf"[\[{{](?:{flat_pattern}|{nested_pattern})*+[\]}}]"
    skip_pattern = rf'(?:[^"\[\]{{}}:]++|{_JSON_STRING_PATTERN}|{nested_pattern}|:(?!\s*{_LOSSY_NUMBER_PATTERN}))*+'
    next_number_pattern = (
        rf"\G((?:\A\s*\{{)?+{skip_pattern}:\s*)({_LOSSY_NUMBER_PATTERN})"
    )
    quoted = regexp_replace(line, next_number_pattern, '$1"$2"')
    return when(line.rlike(r":\s*+(?:-?\d++[.eE]|-0)"), quoted).otherwise(line)


def strip_numbering(text: Column) -> Column:
    """Remove leading digits and all periods, except a period at the start of the input."""
    leading_period = when(text.startswith("."), ".").otherwise("")
    return concat(leading_period, replace(ltrim(text, lit("0123456789")), lit(".")))
