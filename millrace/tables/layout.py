"""File statistics, compaction and clustering. These operations never change a table's rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.names import quote_identifiers, quoted
from millrace.operators.changes import ACTION, KEPT
from millrace.operators.clustering import partition_by_z_order
from millrace.operators.sizing import estimate_size_bytes
from millrace.session import session_settings
from millrace.tables import parts
from millrace.tables.audit import write_audited
from millrace.tables.history import Version
from millrace.tables.table import Table

TARGET_FILE_BYTES = 128 * 1024 * 1024
MIN_FILE_BYTES = 1024 * 1024


def suggest_target_file_bytes(table: Table) -> int:
    """Return the default target file size, reduced if the table is too small to give each core one file."""
    bytes_per_core = math.ceil(
        estimate_size_bytes(table.read()) / table.spark.sparkContext.defaultParallelism
    )
    return min(TARGET_FILE_BYTES, max(MIN_FILE_BYTES, bytes_per_core))


def get_file_sizes(table: Table, version_no: int | None = None) -> DataFrame:
    """Return the path and length of each data file in a version, without opening the files."""
    paths = table.version(version_no).paths
    return (
        table.spark.read.format("binaryFile").load(list(paths)).select("path", "length")
    )


def compute_file_ranges(table: Table, columns: Sequence[str] = ()) -> DataFrame:
    """Return the partition, file, file_bytes, row_count and column min/max values of each non-empty current file."""
    head = table.version()
    file_cols = (
        F.col("_metadata.file_path").alias(parts.FILE_COLUMN),
        F.col("_metadata.file_size").alias("_bytes"),
    )
    partition_cols = quote_identifiers(head.definition.partitions)
    range_exprs = [
        F.expr(f"{agg}({quoted(name)})").alias(f"{agg}_{name}")
        for name in columns
        for agg in ("min", "max")
    ]
    return (
        parts.with_partition_column(
            parts.read_paths(table.spark, head.definition, head.paths, *file_cols),
            head.definition,
        )
        .groupBy(
            *partition_cols,
            F.col(parts.FILE_COLUMN).alias("file"),
            F.col("_bytes").alias("file_bytes"),
        )
        .agg(F.count("*").alias("row_count"), *range_exprs)
    )


def compute_file_stats(table: Table) -> DataFrame:
    """Return row_count, file_count and total_bytes per partition, or for the whole table if unpartitioned."""
    return (
        compute_file_ranges(table)
        .groupBy(quote_identifiers(table.version().definition.partitions))
        .agg(
            F.expr("coalesce(sum(row_count), 0) AS row_count"),
            F.expr("count(*) AS file_count"),
            F.expr("coalesce(sum(file_bytes), 0) AS total_bytes"),
        )
    )


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> Version:
    """Within each partition, compact the directories whose average file size is at most half the target.

    Other directories are left untouched, as are partitions with only one small file.
    """
    base = table.version()
    files_by_dir = get_file_sizes(table, base.version_no).groupBy(
        parts.parent_directory("path")
    )
    sizes_df = files_by_dir.agg(
        F.count("*").alias("files"), F.sum("length").alias("bytes")
    )
    candidates = {
        path: (count, size)
        for path, count, size in sizes_df.where(
            f"bytes / files <= {target_bytes / 2}"
        ).collect()
    }
    compaction_groups = [
        paths
        for paths in parts.group_by_partition(candidates).values()
        if sum(candidates[path][0] for path in paths) > 1
    ]
    bytes_by_path = {
        path: candidates[path][1] for paths in compaction_groups for path in paths
    }
    if not bytes_by_path:
        return base

    df = parts.read_paths(
        table.spark, base.definition, sorted(bytes_by_path)
    ).withColumn(ACTION, F.lit(KEPT))
    if not (base.definition.partition_by or base.definition.cluster_by):
        # With no partitioning or clustering to preserve, coalesce the files to avoid a shuffle.
        df = df.coalesce(math.ceil(sum(bytes_by_path.values()) / target_bytes))
    with session_settings(
        table.spark,
        {"spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_bytes)},
    ):
        result = table.stage(base.definition, df)
    retained_paths = [path for path in base.paths if path not in bytes_by_path]
    return table.publish(
        base,
        "COMPACT",
        result,
        keep=retained_paths,
        parameters={"target_bytes": str(target_bytes)},
    )


def cluster(
    table: Table,
    columns: Sequence[str],
    target_bytes: int = TARGET_FILE_BYTES,
    min_files: int = 1,
) -> Version:
    """Rewrite the table in Z-order, so that a filter on any of the columns can skip most files."""
    base = table.version()
    df = table.read(base.version_no)
    num_files = max(min_files, math.ceil(estimate_size_bytes(df) / target_bytes))
    df = parts.with_partition_column(df, base.definition)
    clustered_df = partition_by_z_order(
        df, columns, num_files, base.row_count, within=base.definition.partitions
    )
    clustered_df = clustered_df.drop(*base.definition.hidden)
    result = write_audited(
        table.folder,
        base.definition,
        clustered_df.withColumn(ACTION, F.lit(KEPT)),
        arranged=True,
    )
    return table.publish(
        base, "CLUSTER", result, keep=(), parameters={"columns": ", ".join(columns)}
    )
