"""Strict parsers for annotation file fields. Each returns null for invalid input."""

from boxwright.functions.sql import finite, literal

_INTEGER = r"\A\s*[+-]?[0-9]+\s*\z"
_NUMBER = r"\A\s*[+-]?([0-9]++\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
_QUOTED = r'"((?:[^"]++|"")*+)"?'


def parse_integer(text: str) -> str:
    """Parse a 64-bit integer from an optional sign and ASCII digits, allowing surrounding whitespace."""
    return f"IF({text} RLIKE {literal(_INTEGER)}, try_cast({text} AS BIGINT), NULL)"


def parse_number(text: str) -> str:
    """Parse a finite decimal number. A plain cast would also accept ``NaN``, ``1f`` and hexadecimal."""
    value = f"try_cast({text} AS DOUBLE)"
    return f"IF({text} RLIKE {literal(_NUMBER)} AND {finite(value)}, {value}, NULL)"


def is_blank(text: str) -> str:
    """Check whether a string is empty or contains only whitespace."""
    return f"({text} NOT RLIKE r'\\S')"


def extract(text: str, pattern: str) -> str:
    """Extract the first capture group, or return null if it is empty or the pattern does not match."""
    return f"nullif(regexp_extract({text}, {literal(pattern)}, 1), '')"


def parse_csv_fields(line: str) -> str:
    """Split a CSV record into an array of unquoted fields.

    ``from_csv`` cannot distinguish missing fields from empty ones, which have different meanings in annotation files.
    """
    raw_fields = f"regexp_extract_all(concat(',', {line}), {literal(f',((?:{_QUOTED})?[^,]*)')}, 1)"
    unquoted_field = (
        f"""replace(regexp_replace(field, {literal("^" + _QUOTED)}, '$1'), '""', '"')"""
    )
    parsed_fields = f"""transform({raw_fields}, field -> IF(startswith(field, '"'), {unquoted_field}, field))"""
    return f"""IF(contains({line}, '"'), {parsed_fields}, split({line}, ','))"""
