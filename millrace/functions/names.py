"""Quote and escape SQL identifiers and literals where Spark cannot bind parameters."""

from __future__ import annotations

from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote a single identifier, which may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Quote column names so that ``select`` and ``groupBy`` interpret them literally."""
    return [quoted(name) for name in names]


def quote_qualified_name(name: str) -> str:
    """Quote each part of a qualified name such as ``database.table``."""
    return ".".join(quote_identifiers(name.split(".")))


def all_not_null_sql(columns: Iterable[str]) -> str:
    """Build a SQL predicate that is true when all the columns are non-null."""
    return " AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns) or "true"


def sql_text(value: str) -> str:
    """Build an escaped SQL string literal. ``$`` is also escaped to prevent ``${...}`` variable substitution."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def string_array_sql(values: Iterable[str]) -> str:
    """Build a SQL ``array<string>`` literal, which may be empty."""
    return f"CAST(array({', '.join(map(sql_text, values))}) AS array<string>)"
