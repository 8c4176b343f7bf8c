"""Parse raw strings into typed values. Invalid input returns null instead of raising an error."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    MapType,
    StringType,
    StructType,
)

from millrace.functions.names import sql_text

DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
ISO_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"


def matches(text: Column | str, pattern: str) -> Column:
    """Check whether the pattern matches the entire string, not just a substring or a single line."""
    return F.rlike(text, F.lit(rf"\A(?:{pattern})\z"))


def has_content(text: Column | str) -> Column:
    """Check whether the string contains a non-whitespace character."""
    return F.rlike(text, F.lit(r"\S"))


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(number) < math.inf, number)


def to_number(text: Column) -> Column:
    """Parse a decimal string as a finite double. A plain cast would also accept ``NaN``, ``12d`` and ``0x1p3``."""
    return F.when(
        matches(text, rf"\s*{DECIMAL}\s*"), finite_or_null(text.try_cast("double"))
    )


def number_sql(text: str) -> str:
    """Build the SQL equivalent of :func:`to_number`, for use in views."""
    pattern = sql_text(rf"\A\s*{DECIMAL}\s*\z")
    cast_sql = f"try_cast({text} AS double)"
    return f"IF({text} RLIKE {pattern} AND abs({cast_sql}) < double('Infinity'), {cast_sql}, NULL)"


def convert(text: Column, data_type: DataType) -> Column:
    """Cast a string to the given type; nested types are parsed as JSON."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, DoubleType):
        return to_number(text)
    if isinstance(data_type, (StructType, ArrayType, MapType)):
        return F.from_json(text, data_type)
    return text.try_cast(data_type.simpleString())


def utf8_text(data: Column) -> Column:
    """Decode bytes as UTF-8, or return null if they are invalid."""
    return F.try_validate_utf8(data.cast("string"))


def utf8_lossy(data: Column) -> Column:
    """Decode bytes as UTF-8, substituting the replacement character for invalid sequences."""
    return F.make_valid_utf8(data.cast("string"))


def email_domain(email: Column | str) -> Column:
    """Extract the rest of the line after the first ``@``, or an empty string if there is no ``@``."""
    return F.regexp_extract(email, "@(.*)", 1)
