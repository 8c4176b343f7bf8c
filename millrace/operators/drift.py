"""Schema drift handling: conform records to a schema and rescue any data that does not match it."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, DataType, StringType, StructField, StructType

from millrace.functions.json import (
    is_json_object,
    leaf_count,
    object_fields,
    unquoted_value,
    written_members,
)
from millrace.functions.names import (
    quote_identifiers,
    quoted,
    sql_text,
    string_array_sql,
)
from millrace.functions.plain_json import (
    PLAIN_TYPES,
    extra_members_sql,
    plain_values_sql,
)
from millrace.functions.text import convert
from millrace.operators.inference import convert_strictly

RESCUED_DATA = "_rescued_data"
RESCUED_FIELDS = "_rescued_fields"
UNPARSABLE = "_unparsable"


def field_names(
    df: DataFrame, line: str, known_fields: Collection[str], *, fold_case: bool = False
) -> set[str]:
    """Return the distinct top-level field names in the JSON lines. Unknown fields count only in complete objects."""
    with_names = df.select(line, F.json_object_keys(line).alias("_names"))
    is_known = F.expr(
        f"array_size(array_except(_names, {string_array_sql(known_fields)})) = 0"
    )
    name_arrays = with_names.select(
        F.when(is_known | is_json_object(line), F.col("_names")).alias("names")
    ).distinct()
    names = name_arrays.select(F.explode("names").alias("name"))
    return {
        name
        for (name,) in names.select(F.lower("name") if fold_case else "name")
        .distinct()
        .collect()
    }


def new_column_names(
    fields: Collection[str], existing_columns: Collection[str]
) -> list[str]:
    """Return the sorted names of the fields that need a new column.

    Spark column names are case-insensitive. Among names that differ only in case, an existing column
    takes precedence; otherwise the name closest to lowercase is used.
    """
    reserved = {
        name.lower()
        for name in (*existing_columns, RESCUED_DATA, RESCUED_FIELDS, UNPARSABLE, "")
    }
    names_by_lowercase = {name.lower(): name for name in sorted(fields)}
    return sorted(
        name
        for lowercase, name in names_by_lowercase.items()
        if lowercase not in reserved
    )


def columns_for_fields(
    fields: Mapping[str, DataType], reserved: Collection[str]
) -> list[StructField]:
    """Build a column for each field, appending the hex-encoded name to resolve case-insensitive name collisions."""
    used_names = {"", *(name.lower() for name in reserved)}
    columns = []
    for name in sorted(fields, key=str.swapcase):
        is_available = (
            name.lower() not in used_names and source_field_name(name) == name
        )
        columns.append(
            StructField(
                name if is_available else f"{name}__{name.encode().hex()}", fields[name]
            )
        )
        used_names.add(name.lower())
    return columns


def source_field_name(column: str) -> str:
    """Return the original field name of a column created by :func:`columns_for_fields`."""
    name = column.rpartition("__")[0]
    return name if column == f"{name}__{name.encode().hex()}" else column


def conform_json_to_schema(
    df: DataFrame,
    line: str,
    schema: StructType,
    *,
    fold_case: bool = False,
    exact: bool = False,
) -> DataFrame:
    """Replace a column of JSON lines with the schema's columns and three columns describing nonconforming data.

    A string column holds the content of a JSON string, or the raw text of any other value. ``RESCUED_DATA``
    is a JSON object of the fields that have no column or cannot be converted to their column's type. It is
    the whole line if that is ``UNPARSABLE``, and null if everything conforms. ``RESCUED_FIELDS`` lists the
    rescued names. With ``fold_case``, fields match lowercase columns case-insensitively. If multiple
    fields map to one column, the last is used and the others are rescued.

    Use ``exact`` with a schema from :func:`columns_for_fields`: quoted values then match only string columns,
    nulls are never rescued, and an array or object that loses any nested value is both stored and rescued.
    """
    fields = {
        source_field_name(column.name) if exact else column.name: column.dataType
        for column in schema
    }
    passthrough_columns = quote_identifiers(name for name in df.columns if name != line)

    # Each step is a separate projection, so that Spark computes its results once per row. String columns
    # share one expression to keep the plan small even with thousands of them.
    parsed = df.selectExpr("*", f"{plain_values_sql(quoted(line), fields)} AS _cut")
    parsed = parsed.selectExpr(
        "*", f"IF(_cut != {quoted(line)}, split(_cut, '\\n'), NULL) AS _plain"
    )
    parsed = parsed.selectExpr(
        *passthrough_columns,
        "_plain",
        f"IF(_plain IS NULL, {quoted(line)}, NULL) AS _line",
    )
    unquoted = (
        """transform(_plain, _value -> IF(_value = '', NULL, replace(_value, '"')))"""
    )
    parsed = _parse_lines(parsed, fields, fold_case, exact).selectExpr(
        "*",
        f"coalesce({unquoted}, _as_written) AS _cells",
        "element_at(_plain, -1) AS _further",
    )

    def build_value_sql(index: int, data_type: DataType) -> str:
        if data_type == StringType():
            return f"_cells[{index}]"
        plain_sql = (
            f"CAST(nullif(_plain[{index}], '') AS {data_type.simpleString()})"
            if data_type in PLAIN_TYPES
            else "NULL"
        )
        return f"coalesce({plain_sql}, _value_{index})"

    rescued_members = f"coalesce({extra_members_sql('_further')}, transform(_misfits, _at -> get(_members, _at)))"
    rescued_names = f"coalesce({extra_members_sql('_further', names_only=True)}, transform(_misfits, _at -> _names[_at]))"
    return parsed.selectExpr(
        *passthrough_columns,
        *(
            f"{build_value_sql(index, column.dataType)} AS {quoted(column.name)}"
            for index, column in enumerate(schema)
        ),
        f"""CASE WHEN _further != '' OR array_size(_misfits) > 0 THEN '{{' || array_join({rescued_members}, ',') || '}}'
                 WHEN _names IS NULL THEN _line END AS {RESCUED_DATA}""",
        f"coalesce(sort_array(array_distinct({rescued_names})), array()) AS {RESCUED_FIELDS}",
        f"_names IS NULL AND _plain IS NULL AS {UNPARSABLE}",
    )


def conform_text_to_schema(df: DataFrame, record: str, schema: StructType) -> DataFrame:
    """Replace a struct of string fields, such as a CSV record, with the schema's columns and the two rescue columns."""
    raw_values = {
        name: F.col(record)[name] for name in df.schema[record].dataType.names
    }
    null_string = F.lit(None).cast("string")
    typed_values = {
        source_field_name(c.name): convert_strictly(
            raw_values.get(source_field_name(c.name), null_string), c.dataType
        )
        for c in schema
    }
    rescued_values = {
        name: F.when(typed_values.get(name, null_string).isNull(), text)
        for name, text in raw_values.items()
    }
    rescued_map = F.map_from_arrays(
        F.expr(string_array_sql(rescued_values)), F.array(*rescued_values.values())
    )
    rescued_map = F.map_filter(rescued_map, lambda _, text: text.isNotNull())
    return df.select(
        *quote_identifiers(name for name in df.columns if name != record),
        *(typed_values[source_field_name(name)].alias(name) for name in schema.names),
        F.when(F.size(rescued_map) > 0, F.to_json(rescued_map)).alias(RESCUED_DATA),
        F.sort_array(F.map_keys(rescued_map)).alias(RESCUED_FIELDS),
    )


def _parse_lines(
    df: DataFrame, fields: Mapping[str, DataType], fold_case: bool, exact: bool
) -> DataFrame:
    """Parse ``_line`` once and add its field values, names, raw members and the positions of the fields to rescue.

    A position is a field's index within its line, or one past the end if the field is missing.
    """
    non_string_types = {
        index: data_type
        for index, data_type in enumerate(fields.values())
        if data_type != StringType()
    }
    lowercase_names = "zip_with(_names, _texts, (_name, _text) -> IF(_text IS NULL, NULL, lower(_name)))"
    position_sql = "int(array_size(_last_first) - array_position(_last_first, _name))"
    df = df.select("*", object_fields("_line").alias("_fields"))
    df = df.selectExpr(
        "* EXCEPT (_fields)",
        "map_keys(_fields) AS _names",
        "map_values(_fields) AS _texts",
    )
    df = df.selectExpr(
        "*", f"reverse({lowercase_names if fold_case else '_names'}) AS _last_first"
    )
    positions = F.expr(
        f"IF(_names IS NULL, NULL, transform({string_array_sql(fields)}, _name -> {position_sql})) AS _places"
    )
    members = F.when(
        F.isnotnull("_names"), written_members("_line", F.array_size("_names"))
    )
    df = df.select("*", positions, members.alias("_members"))

    raw_value_sql = f"IF(get(_texts, _at) IS NULL, NULL, coalesce({unquoted_value('get(_members, _at)')}, get(_texts, _at)))"
    is_string = f"_column NOT IN ({', '.join(map(str, [-1, *non_string_types]))})"
    raw_values = F.expr(
        f"transform(_places, (_at, _column) -> IF({is_string}, {raw_value_sql}, NULL)) AS _as_written"
    )
    typed_values = [
        _typed_value(index, data_type, exact).alias(f"_value_{index}")
        for index, data_type in non_string_types.items()
    ]
    string_positions = F.expr(
        f"filter(_places, (_at, _column) -> {is_string} AND get(_texts, _at) IS NOT NULL)"
    )
    typed_positions = [
        F.when(_is_fully_parsed(index, data_type, exact), F.expr(f"_places[{index}]"))
        for index, data_type in non_string_types.items()
    ]
    matched_positions = F.when(
        F.isnotnull("_names"),
        F.concat(string_positions, F.array_compact(F.array(*typed_positions))),
    )
    df = df.select("*", raw_values, *typed_values).select(
        "*", matched_positions.alias("_taken")
    )
    return df.selectExpr(
        "*", f"{_rescued_positions_sql(fields, fold_case, exact)} AS _misfits"
    )


def _typed_value(column_index: int, data_type: DataType, exact: bool) -> Column:
    if exact:
        return convert_strictly(
            F.expr(unquoted_value(f"get(_members, _places[{column_index}])")), data_type
        )
    return convert(F.expr(f"get(_texts, _places[{column_index}])"), data_type)


def _is_fully_parsed(column_index: int, data_type: DataType, exact: bool) -> Column:
    value = F.col(f"_value_{column_index}")
    if exact and not isinstance(data_type, AtomicType):
        return leaf_count(F.to_json(value)) == leaf_count(
            F.expr(f"get(_texts, _places[{column_index}])")
        )
    return value.isNotNull()


def _rescued_positions_sql(names: Collection[str], fold_case: bool, exact: bool) -> str:
    """Build SQL for the positions of the fields to rescue, skipping the search in the common case that all matched."""
    name = "lower(_names[_at])" if fold_case else "_names[_at]"
    is_known = "true" if exact else f"array_contains({string_array_sql(names)}, {name})"
    unmatched_positions = "array_except(sequence(0, array_size(_names) - 1), _taken)"
    return f"""IF(array_size(_names) = array_size(_taken), array(),
                  filter({unmatched_positions}, _at -> _texts[_at] IS NOT NULL OR NOT {is_known}))"""
