"""Fast path that validates and splits simple JSON lines with a single regular expression.

A line is "plain" if it is a flat object without escapes whose known fields come first, each appearing at most once
with a value guaranteed to fit its column type. All other lines fall back to the JSON parser.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
)

from millrace.functions.names import sql_text

_OPTIONAL_SPACES = " *+"
_NAME = "[a-z0-9_]++"
_SCALAR = r'(?:-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?|"[^"\\\x00-\x1f]*+"|true|false)'
PLAIN_TYPES = {
    StringType(): _SCALAR,
    IntegerType(): "0|-?[1-9][0-9]{0,8}+",
    LongType(): "0|-?[1-9][0-9]{0,17}+",
    DoubleType(): r"(?:0|-?[1-9][0-9]{0,99}+)(?:\.[0-9]{1,99}+)?",
    BooleanType(): "true|false",
}
# The JSON parser rejects numbers longer than this, so longer lines must be validated by the parser.
_MAX_LENGTH = 1000


def plain_values_sql(line: str, fields: Mapping[str, DataType]) -> str:
    """Build SQL that returns each field's raw value (if any) followed by the extra members, newline-delimited.

    For a line that is not plain, the expression returns the unchanged line or null.
    """
    # An empty capture group marks a field as seen: its backreference only matches once the group has been captured.
    known_member = "|".join(
        (
            rf'"{name}"(?!\{2 * i + 1})(){_OPTIONAL_SPACES}:{_OPTIONAL_SPACES}(?:({PLAIN_TYPES.get(data_type, "(?!)")})|null)'
            if re.fullmatch(_NAME, name)
            else "(?!)()()"
        )
        for i, (name, data_type) in enumerate(fields.items())
    )
    known_names = "|".join(name for name in fields if re.fullmatch(_NAME, name))
    separator = rf'{_OPTIONAL_SPACES}(?:,{_OPTIONAL_SPACES}(?=")|(?=\}}))'
    extras = rf'(?:"(?!(?:{known_names})"){_NAME}"{_OPTIONAL_SPACES}:{_OPTIONAL_SPACES}{_SCALAR}{separator})*+'
    pattern = rf"\A\{{{_OPTIONAL_SPACES}(?:(?:{known_member or '(?!)'}){separator})*+({extras})\}}\z"
    replacement = (
        "".join(f"${2 * i + 2}\n" for i in range(len(fields)))
        + f"${2 * len(fields) + 1}"
    )
    extract_sql = (
        f"regexp_replace({line}, {sql_text(pattern)}, {sql_text(replacement)})"
    )
    return f"IF(octet_length({line}) > {_MAX_LENGTH}, NULL, {extract_sql})"


def extra_members_sql(extras: str, *, names_only: bool = False) -> str:
    """Build SQL that extracts the extra members, or just their names, from the last part of :func:`plain_values_sql`."""
    return f"""regexp_extract_all({extras}, {sql_text(f'"({_NAME})"{_OPTIONAL_SPACES}:{_OPTIONAL_SPACES}{_SCALAR}')}, {int(names_only)})"""
