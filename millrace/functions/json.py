"""Parse JSON objects from string columns without returning partial results for malformed input.

``from_json`` alone is too permissive for raw feeds: it ignores trailing content, accepts single
quotes, and reports a type mismatch the same way as a truncated line. These functions distinguish
the two, so a type mismatch nulls only that field while a malformed line nulls the whole record.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Mapping

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from millrace.functions.names import sql_text
from millrace.functions.text import convert

_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_UNQUOTED_VALUE = r"[-+.\w]++"
_FLAT_CONTAINER = rf'[\[{{](?:[^"\[\]{{}}]++|{_STRING})*+[\]}}]'
_SHALLOW_MEMBER = rf"\G\s*+[{{,]\s*+({_STRING}\s*+:\s*+(?:{_UNQUOTED_VALUE}|{_STRING}|{_FLAT_CONTAINER}))"
_UP_TO_DELIMITER = rf'\G(?:[^"\[\]{{}},]++|{_STRING}|{_FLAT_CONTAINER})*+[\[\]{{}},]'
_SENTINEL = f"m{secrets.token_hex(8)}"


def is_json_object(text: Column | str) -> Column:
    """Check whether the text is exactly one well-formed JSON object. Never returns null."""
    return F.isnotnull(_parse_strictly(text, StructType()))


def parse_object(text: Column | str, schema: StructType) -> Column:
    """Parse a JSON object into a struct, or return null if the text is not a complete JSON object.

    Unknown fields are ignored, quoted numbers are accepted, and values that cannot be cast become
    null. Objects that match the schema are parsed once; the rest use a slower string-based fallback.
    """
    return F.coalesce(
        _parse_strictly(text, schema),
        F.when(is_json_object(text), _parse_leniently(text, schema)),
    )


def infer_schema_from_example(spark: SparkSession, example: str) -> StructType:
    """Infer a schema from a fully populated example JSON object. Fields are sorted by name."""
    return (
        spark.range(0)
        .select(F.from_json(F.lit(example), F.schema_of_json(example)))
        .schema[0]
        .dataType
    )


def extract_paths(text: Column | str, paths: Mapping[str, str]) -> Column:
    """Extract each ``name: "dotted.path"`` into a struct of strings, in one pass and without requiring a schema."""
    segments = {name: path.split(".") for name, path in paths.items()}

    def get_nested_field(value: Column, path: list[str]) -> Column:
        return get_nested_field(value[path[0]], path[1:]) if path else value

    return _let(
        parse_object(text, _schema_of_paths(list(segments.values()))),
        lambda value: F.struct(
            *[
                get_nested_field(value, path).alias(name)
                for name, path in segments.items()
            ]
        ),
    )


def object_fields(text: Column | str) -> Column:
    """Return the top-level fields as a string map in source order, or null if the text is not a complete object."""
    return _parse_strictly(text, MapType(StringType(), StringType()))


def written_members(text: Column | str, count: Column | None = None) -> Column:
    """Return the raw text of each top-level member of a well-formed object, such as ``"name": 1.50``.

    The JSON parser normalizes numbers and loses whether they were quoted. The result aligns with
    :func:`object_fields` at any nesting depth. Pass the member ``count``, if known, to avoid an extra parse.
    """
    count = F.array_size(F.json_object_keys(text)) if count is None else count
    shallow = F.regexp_extract_all(text, F.lit(_SHALLOW_MEMBER), 1)
    return _let(
        shallow,
        lambda arr: F.when(
            F.array_size(arr) < count, _split_top_level_members(text)
        ).otherwise(arr),
    )


def parse_nested(text: Column, data_type: StructType | ArrayType | MapType) -> Column:
    """Parse well-formed JSON as ``data_type``; null if the container type differs. Uncastable values become null."""
    parsed = (
        convert(text, data_type)
        if isinstance(data_type, MapType)
        else _parse_leniently(text, data_type)
    )
    return F.when(
        text.startswith("[" if isinstance(data_type, ArrayType) else "{"), parsed
    )


def leaf_count(text: Column) -> Column:
    """Count the string, number and boolean values in well-formed JSON, excluding keys."""
    values = F.regexp_extract_all(
        text, F.lit(rf"{_STRING}\s*+:|null|({_STRING}|{_UNQUOTED_VALUE})"), 1
    )
    return F.array_size(F.array_remove(values, ""))


def unquoted_value(member: str) -> str:
    """Build SQL that extracts the raw value of a :func:`written_members` entry, or null if it is a string."""
    key_re = sql_text(rf"\A{_STRING}\s*:\s*")
    return f"""CASE WHEN endswith({member}, '"') THEN NULL
                    WHEN endswith({member}, ']') OR endswith({member}, '}}') THEN regexp_replace({member}, {key_re}, '')
                    ELSE btrim(substring_index({member}, ':', -1), ' \\t\\r\\n') END"""


def _split_top_level_members(text: Column | str) -> Column:
    """Split a JSON object into members at its outer braces and top-level commas."""

    def consume_token(state: Column, token: Column) -> Column:
        delimiter = F.right(token, F.lit(1))
        end = state["end"] + F.octet_length(token)
        depth = state["depth"] + F.when(delimiter.isin("[", "{"), 1).when(
            delimiter == ",", 0
        ).otherwise(-1)
        offsets = F.when(
            F.greatest(depth, state["depth"]) == 1, F.array_append(state["cuts"], end)
        )
        return F.struct(
            depth.alias("depth"),
            end.alias("end"),
            offsets.otherwise(state["cuts"]).alias("cuts"),
        )

    def split_at(data: Column, offsets: Column) -> Column:
        def extract_member(start: Column, i: Column) -> Column:
            return F.btrim(
                F.substring(data, start + 1, offsets[i + 1] - start - 1).cast("string"),
                F.lit(" \t\r\n"),
            )

        return F.transform(
            F.slice(offsets, 1, F.array_size(offsets) - 1), extract_member
        )

    initial = F.expr(
        "named_struct('depth', 0, 'end', 0, 'cuts', CAST(array() AS array<int>))"
    )
    tokens = F.regexp_extract_all(text, F.lit(_UP_TO_DELIMITER), 0)
    data = F.to_binary(text, F.lit("utf-8"))
    return F.aggregate(
        tokens,
        initial,
        consume_token,
        lambda state: _let(data, lambda x: split_at(x, state["cuts"])),
    )


def _parse_strictly(text: Column | str, data_type: StructType | MapType) -> Column:
    """Parse the text if it is exactly one object whose fields all match their types, otherwise return null.

    The text is wrapped in an array followed by a sentinel, which is the second element only if the object has no
    trailing content. The key name is random, so input cannot forge the sentinel or reopen the wrapper array.
    """
    is_struct = isinstance(data_type, StructType)
    element_type = (
        StructType([*data_type, StructField(_SENTINEL, StringType())])
        if is_struct
        else data_type
    )
    wrapper_schema = (
        StructType().add(_SENTINEL, ArrayType(element_type)).add("fault", StringType())
    )
    wrapped = F.concat(
        F.lit(f'{{"{_SENTINEL}":['), text, F.lit(f',{{"{_SENTINEL}":""}}]}}')
    )

    def unwrap(parsed: Column) -> Column:
        values = parsed[_SENTINEL]
        value = (
            values[0].dropFields(_SENTINEL)
            if is_struct and data_type.names
            else values[0]
        )
        is_complete = (F.array_size(values) == 2) & F.get(values, 1)[
            _SENTINEL
        ].isNotNull()
        return F.when(is_complete & F.isnull(parsed["fault"]), value)

    options = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "fault"}
    return _let(F.from_json(wrapped, wrapper_schema, options), unwrap)


def _parse_leniently(text: Column | str, data_type: StructType | ArrayType) -> Column:
    """Parse well-formed JSON as strings, then cast each field and array element independently."""
    return _let(
        F.from_json(text, _with_text_leaves(data_type)),
        lambda value: _convert_leaves(value, data_type),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return F.get(F.transform(F.array(value), body), 0)


def _with_text_leaves(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _with_text_leaves(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(StringType())
    return StringType()


def _convert_leaves(value: Column, data_type: DataType) -> Column:
    if data_type == _with_text_leaves(data_type):
        return value
    if isinstance(data_type, StructType):
        fields = [
            _convert_leaves(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        ]
        return F.when(F.isnotnull(value), F.struct(*fields))
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: _convert_element(element, data_type.elementType)
        )
    return convert(value, data_type)


def _convert_element(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return F.when(F.startswith(text, F.lit("{")), _parse_leniently(text, data_type))
    return (
        _parse_leniently(text, data_type)
        if isinstance(data_type, ArrayType)
        else convert(text, data_type)
    )


def _schema_of_paths(paths: list[list[str]]) -> DataType:
    if not any(paths):
        return StringType()
    if not all(paths):
        raise ValueError("one path may not lie inside another")
    roots = dict.fromkeys(path[0] for path in paths)
    return StructType(
        [
            StructField(root, _schema_of_paths([p[1:] for p in paths if p[0] == root]))
            for root in roots
        ]
    )
