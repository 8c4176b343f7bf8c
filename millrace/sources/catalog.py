"""Utilities for managing databases, tables and views in the Spark catalog."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from enum import Enum
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.names import quote_identifiers, quote_qualified_name, sql_text
from millrace.operators.schemas import as_struct, text_schema, merge_schemas
from millrace.session import get_scratch_root, make_unique_name
from millrace.sources.folder import Folder, plain_path


class ViewScope(Enum):
    """The visibility and lifetime of a view."""

    LASTING = "VIEW"
    SESSION = "TEMPORARY VIEW"
    APPLICATION = "GLOBAL TEMPORARY VIEW"


@dataclass(frozen=True)
class TableDescription:
    """Catalog metadata for a table or permanent view."""

    kind: str
    columns: dict[str, str]
    location: str | None
    comment: str | None
    is_partitioned: bool


@dataclass(frozen=True)
class CatalogEntry:
    """A table or view visible to a session. ``database`` is None only for session-scoped temporary views."""

    name: str
    database: str | None
    is_temporary: bool

    @property
    def full_name(self) -> str:
        """The quoted, qualified name to use in queries."""
        return ".".join(quote_identifiers(filter(None, (self.database, self.name))))


def create_database(spark: SparkSession, name: str, location: str | None = None) -> str:
    """Create a database if it does not exist, and return its name."""
    location_clause = f" LOCATION {sql_text(location)}" if location else ""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_qualified_name(name)}{location_clause}"
    )
    return name


def create_scratch_database(spark: SparkSession, prefix: str) -> str:
    """Create a uniquely named database under the shared scratch root, and return its name."""
    name = make_unique_name(prefix)
    return create_database(spark, name, f"{get_scratch_root(spark)}/{name}")


def register_external_table(
    spark: SparkSession,
    name: str,
    folder: str,
    file_format: str,
    schema: str,
    options: Mapping[str, str] | None = None,
    *,
    recursive: bool = False,
) -> DataFrame:
    """Register a folder as an external table with the given read options, and return its current rows.

    Subfolders named ``column=value`` become partitions. ``recursive`` disables partition discovery and reads
    files at any depth. If the table is already registered, it is refreshed to pick up new files.
    """
    root = Folder(spark, folder)
    if not spark.catalog.tableExists(quote_qualified_name(name)):
        read_options = {
            "recursiveFileLookup": str(recursive).lower(),
            **(options or {}),
        }
        options_sql = ", ".join(
            f"{sql_text(key)} = {sql_text(value)}"
            for key, value in read_options.items()
        )
        partition_columns = [] if recursive else _discover_partition_columns(root)
        columns_ddl = merge_schemas(
            as_struct(schema), text_schema(partition_columns)
        ).toDDL()
        partition_clause = (
            f"PARTITIONED BY ({', '.join(quote_identifiers(partition_columns))})"
            if partition_columns
            else ""
        )
        source_clause = f"USING {quote_qualified_name(file_format)} OPTIONS ({options_sql}) {partition_clause} LOCATION {sql_text(root.path)}"
        spark.sql(
            f"CREATE TABLE {quote_qualified_name(name)} ({columns_ddl}) {source_clause}"
        )
    elif describe_table(spark, name).location != root.path:
        raise ValueError(f"{name} already stands for another folder")
    return refresh_and_read(spark, name)


def refresh_and_read(spark: SparkSession, name: str) -> DataFrame:
    """Read a table after syncing its partitions and invalidating its cached data and file metadata."""
    if describe_table(spark, name).is_partitioned:
        spark.sql(f"REPAIR TABLE {quote_qualified_name(name)} SYNC PARTITIONS")
    spark.catalog.refreshTable(quote_qualified_name(name))
    return spark.table(quote_qualified_name(name))


def create_view(
    spark: SparkSession,
    name: str,
    query: str,
    scope: ViewScope = ViewScope.LASTING,
    comment: str | None = None,
) -> str:
    """Create or replace a non-materialized view, and return the name to use in queries."""
    comment_clause = f" COMMENT {sql_text(comment)}" if comment else ""
    spark.sql(
        f"CREATE OR REPLACE {scope.value} {quote_qualified_name(name)}{comment_clause} AS {query}"
    )
    if scope is ViewScope.APPLICATION:
        return f"{spark.conf.get('spark.sql.globalTempDatabase')}.{name}"
    return name


def publish(df: DataFrame, name: str) -> DataFrame:
    """Register a DataFrame as a session-scoped temporary view, and return that view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def ensure_table(
    spark: SparkSession, name: str, seed: Callable[[], DataFrame]
) -> DataFrame:
    """Read a table, first creating it from ``seed()`` if it is missing."""
    if not spark.catalog.tableExists(quote_qualified_name(name)):
        seed().write.saveAsTable(
            quote_qualified_name(name), format="parquet", mode="ignore"
        )
    return spark.table(quote_qualified_name(name))


def list_databases(spark: SparkSession, pattern: str = "*") -> list[str]:
    """Return the sorted database names that match a pattern, where ``*`` is a wildcard."""
    return sorted(
        row.namespace
        for row in spark.sql(f"SHOW DATABASES LIKE {sql_text(pattern)}").collect()
    )


def list_tables(spark: SparkSession, database: str) -> list[str]:
    """Return the sorted names of the tables and permanent views in a database."""
    rows = spark.sql(f"SHOW TABLES IN {quote_qualified_name(database)}").collect()
    return sorted(row.tableName for row in rows if not row.isTemporary)


def list_visible_objects(spark: SparkSession) -> list[CatalogEntry]:
    """List the tables and views in the current database, plus session-scoped and global temporary views."""
    databases = (
        spark.catalog.currentDatabase(),
        spark.conf.get("spark.sql.globalTempDatabase"),
    )
    rows = {
        row
        for database in databases
        for row in spark.sql(
            f"SHOW TABLES IN {quote_qualified_name(database)}"
        ).collect()
    }
    return [
        CatalogEntry(row.tableName, row.namespace or None, row.isTemporary)
        for row in sorted(rows)
    ]


def describe_table(spark: SparkSession, name: str) -> TableDescription:
    """Return a table's catalog metadata. Its ``kind`` is MANAGED, EXTERNAL or VIEW."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_qualified_name(name)}").collect()
    details_start = [row.col_name for row in rows].index("# Detailed Table Information")
    details = {row.col_name: row.data_type for row in rows[details_start:]}
    columns = dict(spark.table(quote_qualified_name(name)).dtypes)
    location = plain_path(details["Location"]) if "Location" in details else None
    is_partitioned = any(row.col_name == "# Partition Information" for row in rows)
    return TableDescription(
        details["Type"], columns, location, details.get("Comment"), is_partitioned
    )


def _discover_partition_columns(root: Folder) -> list[str]:
    """Infer partition column names from nested Hive-style ``column=value`` folders."""
    columns = []
    while partition_paths := root.find(
        "/".join(["[^._]*=*"] * (len(columns) + 1)), folders_only=True
    ):
        columns.append(unquote(partition_paths[0].rpartition("/")[2].partition("=")[0]))
    return columns
