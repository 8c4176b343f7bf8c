"""Expose a versioned table to SQL users through catalog views."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from millrace.functions.names import quote_qualified_name, quoted, sql_text
from millrace.operators.schemas import type_sql
from millrace.sources.catalog import create_view
from millrace.tables import parts
from millrace.tables.history import Version


def point_views_to_version(
    spark: SparkSession, view_names: Iterable[str], version: Version
) -> None:
    """Point persistent views at a version and set the table's comment on them. Skip views in missing databases."""
    valid_names = [
        name
        for name in view_names
        if spark.catalog.databaseExists(quote_qualified_name(name.rpartition(".")[0]))
    ]
    if not valid_names:
        return
    schema = version.definition.schema
    selects = [
        _build_file_scan_sql(spark, schema, *group)
        for group in parts.group_by_owner(version.paths).items()
    ]
    query = " UNION ALL ".join(selects) or _build_select_sql(schema, "range(0)", [])
    for name in valid_names:
        create_view(spark, name, query, comment=version.definition.comment)


def _build_file_scan_sql(
    spark: SparkSession, schema: StructType, location: str, paths: Sequence[str]
) -> str:
    """Build a query over ``paths``. ``mergeSchema`` opens every file, so use it only if older files lack a column."""
    base_path = f"{location}/data"
    path_glob = (
        base_path
        + "/{"
        + ",".join(path.removeprefix(f"{base_path}/") for path in paths)
        + "}"
    )
    for merge_schema in ("false", "true"):
        source = f"parquet.{quoted(path_glob)} WITH ('basePath' = {sql_text(base_path)}, 'mergeSchema' = '{merge_schema}')"
        source_columns = spark.sql(f"SELECT * FROM {source}").columns
        if set(schema.names) <= set(source_columns):
            break
    return _build_select_sql(schema, source, source_columns)


def _build_select_sql(
    schema: StructType, source: str, source_columns: Sequence[str]
) -> str:
    select_exprs = [
        f"CAST({quoted(f.name) if f.name in source_columns else 'NULL'} AS {type_sql(f.dataType)}) AS {quoted(f.name)}"
        for f in schema
    ]
    return f"SELECT {', '.join(select_exprs)} FROM {source}"
