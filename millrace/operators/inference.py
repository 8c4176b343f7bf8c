"""Type inference over all source values rather than a sample, so a single outlier can widen a column's type.

Each value is mapped to a bitmask of its compatible types. A column's masks are intersected, and
the narrowest remaining type is chosen.
"""

from __future__ import annotations

import re
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BooleanType,
    DataType,
    DoubleType,
    FractionalType,
    IntegralType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from millrace.functions.json import (
    object_fields,
    parse_nested,
    unquoted_value,
    written_members,
)
from millrace.functions.names import quote_identifiers, string_array_sql
from millrace.functions.text import DECIMAL, ISO_DATE, finite_or_null, matches

_NARROWEST_FIRST = (
    "int",
    "bigint",
    "double",
    "boolean",
    "date",
    "array",
    "struct",
    "string",
)
_TYPE_PATTERNS = {
    LongType(): "[+-]?[0-9]++",
    DoubleType(): DECIMAL,
    BooleanType(): "true|false",
}


def infer_json_field_types(df: DataFrame, line: str, arrival_column: str) -> DataFrame:
    """Return first_arrival, filled_lines and inferred_type for each top-level field_name in complete JSON objects.

    Only unquoted values can be numbers or booleans; any quoted or nested value makes the field a string.
    If an object has duplicate keys, the last value is used.
    """
    mask = _numeric_type_mask(_type_mask("bigint", "double")).when(
        F.expr("value IN ('true', 'false')"), _type_mask("boolean")
    )
    by_field = _members(df, line, arrival_column).groupBy("field_name")
    return by_field.agg(
        F.min(arrival_column).alias("first_arrival"),
        F.count_if("filled").alias("filled_lines"),
        _narrowest_type(F.when(F.col("filled"), mask.otherwise(_type_mask()))).alias(
            "inferred_type"
        ),
    )


def infer_new_json_types(
    df: DataFrame, line: str, known_fields: Collection[str]
) -> dict[str, DataType]:
    """Infer a type for each new top-level field that has a non-null value.

    :func:`convert_strictly` can convert all of the field's values to that type. Types nested in arrays
    and objects are inferred too, falling back to string where the values conflict.
    """
    has_new_fields = (
        F.array_size(
            F.array_except(
                F.json_object_keys(line), F.expr(string_array_sql(known_fields))
            )
        )
        > 0
    )
    values = _members(df.where(has_new_fields), line).where(
        F.col("filled") & ~F.col("field_name").isin(*known_fields)
    )
    first_char = F.left("value", F.lit(1))
    nested_mask = F.when(first_char == "[", _type_mask("array")).when(
        first_char == "{", _type_mask("struct")
    )
    variant_schema = F.schema_of_variant_agg(
        F.when(nested_mask.isNotNull(), F.try_parse_json("value"))
    )
    inferred = (
        values.groupBy("field_name")
        .agg(
            _narrowest_type(nested_mask.otherwise(_strict_type_mask())), variant_schema
        )
        .collect()
    )
    return {
        name: _type_of(type_name, variant_ddl)
        for name, type_name, variant_ddl in inferred
    }


def infer_new_text_types(
    df: DataFrame, known_fields: Collection[str]
) -> dict[str, DataType]:
    """Infer a type for each new string column that has a non-null value. Whitespace-padded values are strings."""
    names = [name for name in df.columns if name not in known_fields]
    if not names:
        return {}
    values = df.unpivot([], quote_identifiers(names), "field_name", "value").where(
        "value IS NOT NULL"
    )
    inferred = (
        values.groupBy("field_name").agg(_narrowest_type(_strict_type_mask())).collect()
    )
    return {name: _type_of(type_name) for name, type_name in inferred}


def convert_strictly(text: Column, data_type: DataType) -> Column:
    """Convert a string to an inferred type, returning null unless it exactly matches that type's format."""
    if data_type == StringType():
        return text
    if not isinstance(data_type, AtomicType):
        return parse_nested(text, data_type)
    value = text.try_cast(data_type)
    pattern = _TYPE_PATTERNS[
        LongType() if isinstance(data_type, IntegralType) else data_type
    ]
    return F.when(
        matches(text, pattern),
        finite_or_null(value) if data_type == DoubleType() else value,
    )


def infer_text_column_types(df: DataFrame, fields: Column) -> DataFrame:
    """Return one-based column_no and inferred data_type for each position in ``fields`` that has a non-empty value."""
    values = df.select(F.posexplode(fields).alias("position", "value")).where(
        "value != ''"
    )
    is_date = matches("value", ISO_DATE) & F.expr("try_cast(value AS date) IS NOT NULL")
    mask = (
        _numeric_type_mask(_type_mask("int", "bigint", "double"))
        .when(is_date, _type_mask("date"))
        .otherwise(_type_mask())
    )
    return values.groupBy(F.expr("position + 1 AS column_no")).agg(
        _narrowest_type(mask).alias("data_type")
    )


def _members(df: DataFrame, line: str, *passthrough_columns: str) -> DataFrame:
    """Explode complete JSON objects into one row per member, with field_name, filled and the unquoted value.

    ``filled`` is true if the member is non-null and is the last occurrence of its key.
    """
    parsed = df.select(
        *passthrough_columns, line, object_fields(line).alias("fields")
    ).select(
        *passthrough_columns,
        F.map_keys("fields").alias("field_name"),
        F.map_values("fields").alias("text"),
        written_members(line, F.size("fields")).alias("member"),
    )
    return parsed.selectExpr(
        *passthrough_columns,
        "reverse(field_name) AS last_first",
        "posexplode(arrays_zip(field_name, text, member))",
    ).selectExpr(
        *passthrough_columns,
        "col.field_name",
        "col.text IS NOT NULL AND array_position(last_first, col.field_name) = size(last_first) - pos AS filled",
        f"{unquoted_value('col.member')} AS value",
    )


def _strict_type_mask() -> Column:
    def can_convert(data_type: DataType) -> Column:
        return convert_strictly(F.col("value"), data_type).isNotNull()

    numeric_mask = F.when(can_convert(LongType()), _type_mask("bigint", "double")).when(
        can_convert(DoubleType()), _type_mask("double")
    )
    return numeric_mask.when(
        can_convert(BooleanType()), _type_mask("boolean")
    ).otherwise(_type_mask())


def _type_of(type_name: str, variant_ddl: str = "") -> DataType:
    if type_name not in ("array", "struct"):
        return DataType.fromDDL(type_name)
    if not variant_ddl.startswith(("ARRAY", "OBJECT")):
        variant_ddl = "ARRAY<STRING>" if type_name == "array" else "OBJECT<>"
    return _to_parquet_compatible(
        DataType.fromDDL(
            re.sub(
                "(`[^`]*`)|OBJECT<", lambda match: match[1] or "STRUCT<", variant_ddl
            )
        )
    )


def _to_parquet_compatible(data_type: DataType) -> DataType:
    """Normalize a type for Parquet. Structs it cannot store (no fields, names differing only in case) become maps."""
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_parquet_compatible(data_type.elementType))
    if isinstance(data_type, StructType):
        if len({name.lower() for name in data_type.names if name}) < max(
            len(data_type), 1
        ):
            return MapType(StringType(), StringType())
        return StructType(
            [
                StructField(field.name, _to_parquet_compatible(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, FractionalType):
        return DoubleType()
    return data_type if data_type in _TYPE_PATTERNS else StringType()


def _type_mask(*types: str) -> int:
    return sum(1 << _NARROWEST_FIRST.index(name) for name in (*types, "string"))


def _numeric_type_mask(int32_mask: int) -> Column:
    """Start a ``when`` chain that returns the type mask of the ``value`` column if it holds a decimal number."""
    mask_sql = f"""CASE WHEN contains(value, '.') OR try_cast(value AS bigint) IS NULL THEN {_type_mask("double")}
                       WHEN try_cast(value AS bigint) BETWEEN -2147483648 AND 2147483647 THEN {int32_mask}
                       ELSE {_type_mask("bigint", "double")} END"""
    return F.when(matches("value", DECIMAL), F.expr(mask_sql))


def _narrowest_type(mask: Column) -> Column:
    common_mask = F.bit_and(mask)
    candidates = [
        F.when(F.getbit(common_mask, F.lit(bit)) == 1, name)
        for bit, name in enumerate(_NARROWEST_FIRST)
    ]
    return F.coalesce(*candidates, F.lit("string"))
