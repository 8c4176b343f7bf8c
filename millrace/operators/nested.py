"""Flatten nested structs and arrays into columns and rows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from millrace.errors import SchemaMismatch
from millrace.functions.names import quoted


def expand_struct(
    df: DataFrame, struct: Column, *passthrough_columns: Column | str
) -> DataFrame:
    """Select ``passthrough_columns`` and the fields of an expensive struct expression. A null struct yields nulls.

    With a plain ``select``, the optimizer would re-evaluate the struct in every filter on one of
    its fields. A generator evaluates it once per row.
    """
    return df.select(*passthrough_columns, F.inline(F.array(struct)))


def select_element_fields(array_column: str, *fields: str) -> Column:
    """Project an array of structs to the given fields. A null element becomes a struct of nulls.

    This form enables nested column pruning; Spark reads every field if the whole array is exploded or filtered.
    """
    return F.arrays_zip(
        *[F.col(quoted(array_column))[field].alias(field) for field in fields]
    )


def flatten(
    df: DataFrame, separator: str = "_", keep_lists: Collection[str] = ()
) -> DataFrame:
    """Recursively flatten struct fields into ``parent_child`` columns and explode arrays into rows.

    An empty or null array is treated as one null element, so no row is lost. Sibling arrays produce a
    Cartesian product; name those that should not be exploded in ``keep_lists``. Maps are left unchanged.
    """
    df = _flatten_structs(df, separator)
    explode_count = 0
    while array_columns := [
        f.name
        for f in df.schema
        if isinstance(f.dataType, ArrayType) and f.name not in keep_lists
    ]:
        if explode_count == 1:
            # One record may hold most of the elements. Rebalance before further explodes amplify the skew.
            df = df.hint("rebalance")
        df = _flatten_structs(
            df.withColumn(array_columns[0], F.explode_outer(quoted(array_columns[0]))),
            separator,
        )
        explode_count += 1
    return df


def _flatten_structs(df: DataFrame, separator: str) -> DataFrame:
    paths = [
        path
        for field in df.schema
        for path in _leaf_paths((field.name,), field.dataType)
    ]
    names = [separator.join(path) for path in paths]
    if duplicates := [
        name
        for name, count in Counter(name.lower() for name in names).items()
        if count > 1
    ]:
        raise SchemaMismatch(
            f"flattening gives several columns the same name: {', '.join(duplicates)}"
        )
    return df.select([".".join(map(quoted, path)) for path in paths]).toDF(*names)


def _leaf_paths(path: tuple[str, ...], data_type: DataType) -> list[tuple[str, ...]]:
    if not isinstance(data_type, StructType):
        return [path]
    return [
        leaf
        for field in data_type
        for leaf in _leaf_paths((*path, field.name), field.dataType)
    ]
