"""Helpers for a table's Parquet directories: ``<location>/data/table_write=<id>[/<partition>=<value>]``."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.names import quote_identifiers, quoted
from millrace.session import limit_listing_parallelism
from millrace.sources.folder import plain_path
from millrace.tables.history import Definition, Version

WRITE_PREFIX = "data/table_write="
FILE_COLUMN = "_file"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def get_owner_location(path: str) -> str:
    """Return the location of the table that wrote a path. For a shallow clone, this may be another table."""
    return path.rpartition(f"/{WRITE_PREFIX}")[0]


def group_by_owner(paths: Iterable[str]) -> dict[str, list[str]]:
    """Group paths by :func:`get_owner_location`."""
    groups = defaultdict(list)
    for path in paths:
        groups[get_owner_location(path)].append(path)
    return groups


def get_partition_folder(path: str) -> str:
    """Return a path's trailing ``column=value`` directory, or an empty string for an unpartitioned table."""
    return path.rpartition(f"/{WRITE_PREFIX}")[2].partition("/")[2]


def group_by_partition(paths: Iterable[str]) -> dict[str, set[str]]:
    """Group paths by :func:`get_partition_folder`."""
    groups = defaultdict(set)
    for path in paths:
        groups[get_partition_folder(path)].add(path)
    return groups


def read_paths(
    spark: SparkSession,
    definition: Definition,
    paths: Sequence[str],
    *extra_cols: Column,
) -> DataFrame:
    """Read the rows under ``paths``, appending ``extra_cols`` such as file metadata columns."""
    # Partition discovery moves the partition column to the end and adds table_write, so only then reselect by name.
    discover_partitions = definition.partition_by and not definition.hidden
    columns = (
        quote_identifiers(definition.schema.names) if discover_partitions else ["*"]
    )

    def read_group(location: str | None, group_paths: Sequence[str]) -> DataFrame:
        reader = spark.read.schema(definition.schema)
        if discover_partitions and location:
            reader = reader.option("basePath", f"{location}/data")
        return reader.parquet(*group_paths).select(*columns, *extra_cols)

    with limit_listing_parallelism(spark):
        return reduce(
            DataFrame.union,
            [read_group(*group) for group in group_by_owner(paths).items()]
            or [read_group(None, [])],
        )


def parent_directory(path_col: str) -> Column:
    """Return a file URI's parent directory.

    Use :func:`~millrace.sources.folder.plain_path` to convert it to the format of ``Version.paths``.
    """
    return F.regexp_replace(path_col, "/[^/]*$", "")


def with_partition_column(df: DataFrame, definition: Definition) -> DataFrame:
    """Add the hidden partition column, if the table has one."""
    return df.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in definition.hidden.items())
    )


def find_matching_directories(
    spark: SparkSession, version: Version, condition: str
) -> list[str]:
    """Return the directories that may contain rows matching ``condition``, reading only the columns it references."""
    if len(version.paths) < 2:
        return list(version.paths)
    df = read_paths(
        spark,
        version.definition,
        version.paths,
        F.col("_metadata.file_path").alias(FILE_COLUMN),
    )
    paths_df = (
        df.where(condition)
        .select(FILE_COLUMN)
        .distinct()
        .select(parent_directory(FILE_COLUMN))
        .distinct()
    )
    return sorted(plain_path(path) for (path,) in paths_df.collect())


def find_target_directories(version: Version, df: DataFrame) -> list[str]:
    """Return the directories for the partition values in ``df``, without scanning the table.

    If ``df`` lacks the partition column, no pruning is possible and all directories are returned.
    """
    definition = version.definition
    if not version.paths or definition.partition_by not in df.columns:
        return list(version.paths)
    field = definition.schema[definition.partition_by]
    values_df = with_partition_column(
        df.select(F.col(quoted(field.name)).try_cast(field.dataType)), definition
    )
    (partition_col,) = definition.partitions
    distinct_rows = (
        values_df.select(F.col(quoted(partition_col)).cast("string"))
        .distinct()
        .collect()
    )
    target_partitions = {
        f"{partition_col}={_NULL_PARTITION if value is None else value}"
        for (value,) in distinct_rows
    }
    return [
        path
        for path in version.paths
        if get_partition_folder(path) in target_partitions
    ]


def rebalance_by_layout(df: DataFrame, definition: Definition) -> DataFrame:
    """Rebalance and sort by the partition and clustering columns, splitting skewed partitions and merging small ones."""
    layout_cols = [
        quoted(name) for name in (*definition.partitions, definition.cluster_by) if name
    ]
    return (
        df.hint("rebalance", *map(F.col, layout_cols)).sortWithinPartitions(
            *layout_cols
        )
        if layout_cols
        else df
    )
