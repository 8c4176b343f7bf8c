"""Schema comparison and validation. Comparisons always ignore nullability."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from millrace.errors import SchemaMismatch
from millrace.functions.names import quoted
from millrace.sources.datasets import create_inline_table


def as_struct(schema: StructType | str) -> StructType:
    """Return the schema as a ``StructType``, parsing it if it is a DDL string. The string may be empty."""
    if isinstance(schema, StructType):
        return schema
    return StructType.fromDDL(schema) if schema else StructType()


def text_schema(names: Iterable[str]) -> StructType:
    """Build a schema of string columns with the given names."""
    return StructType([StructField(name, StringType()) for name in names])


def type_sql(data_type: DataType) -> str:
    """Render a data type as SQL, without nullability or comments."""
    if isinstance(data_type, StructType):
        return (
            "struct<"
            + ",".join(
                f"{quoted(field.name)}:{type_sql(field.dataType)}"
                for field in data_type
            )
            + ">"
        )
    if isinstance(data_type, ArrayType):
        return f"array<{type_sql(data_type.elementType)}>"
    if isinstance(data_type, MapType):
        return f"map<{type_sql(data_type.keyType)},{type_sql(data_type.valueType)}>"
    return data_type.simpleString()


def require_schema(
    actual: StructType, expected: StructType | str, *, ordered: bool = True
) -> None:
    """Raise ``SchemaMismatch`` unless column names and types match. If ``ordered``, column order must match too."""
    actual_columns = _columns(actual)
    expected_columns = _columns(as_struct(expected))
    if actual_columns == expected_columns or (
        not ordered and sorted(actual_columns) == sorted(expected_columns)
    ):
        return
    missing = [
        f"{name} {dtype}"
        for name, dtype in expected_columns
        if (name, dtype) not in actual_columns
    ]
    unexpected = [
        f"{name} {dtype}"
        for name, dtype in actual_columns
        if (name, dtype) not in expected_columns
    ]
    if missing or unexpected:
        raise SchemaMismatch(
            f"missing columns: {missing}; unexpected columns: {unexpected}"
        )
    raise SchemaMismatch(f"columns are repeated or out of order: {actual.names}")


def merge_schemas(schema: StructType, other: StructType) -> StructType:
    """Return ``schema`` extended with the columns found only in ``other``, matching names case-insensitively."""
    existing = {name.lower() for name in schema.names}
    return StructType(
        [
            *schema,
            *(
                StructField(f.name, f.dataType)
                for f in other
                if f.name.lower() not in existing
            ),
        ]
    )


def schema_report(df: DataFrame, expected: StructType | str) -> DataFrame:
    """Compare actual and expected schemas by position, returning one row per column with the table's row count."""
    column_pairs = zip_longest(
        _columns(as_struct(expected)), _columns(df.schema), fillvalue=(None, None)
    )
    rows = [
        (
            position,
            expected_name,
            actual_name,
            expected_name == actual_name,
            expected_type == actual_type,
        )
        for position, (
            (expected_name, expected_type),
            (actual_name, actual_type),
        ) in enumerate(column_pairs, start=1)
    ]
    schema = "column_no int, expected_name string, actual_name string, name_ok boolean, type_ok boolean"
    return create_inline_table(df.sparkSession, rows, schema).withColumn(
        "row_count", df.agg(F.count("*")).scalar()
    )


def _columns(schema: StructType) -> list[tuple[str, str]]:
    return [(field.name, type_sql(field.dataType)) for field in schema]
