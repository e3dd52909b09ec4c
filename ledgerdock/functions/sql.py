"""Helpers to safely embed identifiers and strings from source files in Spark SQL."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, datetime

from ledgerdock.errors import SchemaError

# Spark expands `${...}` to a config or environment variable anywhere in SQL, even in quotes.
VARIABLE_PREFIX = "${"


def quote(name: str) -> str:
    """Quote a SQL identifier so that dots, spaces and other characters are taken literally."""
    quoted = "`" + name.replace("`", "``") + "`"
    # The variable substitution prefix can only be escaped inside a string literal.
    return f"IDENTIFIER({literal(quoted)})" if VARIABLE_PREFIX in name else quoted


def field_of(struct: str | None, name: str) -> str:
    """Reference the field `name` of a struct column, or the column `name` if `struct` is None."""
    return f"{quote(struct)}[{literal(name)}]" if struct else quote(name)


def literal(text: str) -> str:
    """Build an escaped SQL string literal that evaluates to exactly `text`."""
    escaped = (
        text.replace("\\", "\\\\")
        .replace("'", "\\'")
        .replace(VARIABLE_PREFIX, "\\u0024{")
    )
    return f"'{escaped}'"


def typed_literal(value: str | int | date | None) -> str:
    """Build a SQL literal for a string, integer, date or null."""
    match value:
        case None:
            return "NULL"
        case str():
            return literal(value)
        case int():
            return str(value)
        case date() if not isinstance(value, datetime):
            return f"DATE '{value.isoformat()}'"
    raise SchemaError(f"expected a text, an integer or a date, not {value!r}")


def text_array(values: Iterable[str]) -> str:
    """Build an ARRAY<STRING> literal."""
    return f"CAST(array({', '.join(map(literal, values))}) AS ARRAY<STRING>)"


def named_struct(fields: Mapping[str, str]) -> str:
    """Build a struct from a mapping of field names to SQL expressions."""
    return f"named_struct({', '.join(f'{literal(name)}, {sql}' for name, sql in fields.items())})"


def names_where(conditions: Mapping[str, str]) -> str:
    """Build an array of the names whose condition is true, in mapping order."""
    parts = [
        f"if({cond}, array({literal(name)}), array())"
        for name, cond in conditions.items()
    ]
    return f"concat({', '.join(parts)})" if parts else text_array([])


def matches_whole(text: str, pattern: str) -> str:
    """Check whether `text` fully matches `pattern`; unlike `$`, disallow a trailing newline."""
    return f"({text} RLIKE {literal(rf'\A(?:{pattern})\z')})"
