"""Clickstream table maintenance: merges, deletes, compaction and clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import utc_day
from millrace.operators.changes import Insert
from millrace.plans.shop.messages import new_events
from millrace.sources.datasets import load
from millrace.tables import Table, Version
from millrace.tables.history import DAY_OF_MICROS
from millrace.tables.layout import (
    TARGET_FILE_BYTES,
    cluster,
    compact,
    compute_file_ranges,
    get_file_sizes,
)

CLUSTER_COLUMNS = ("user_id", "event_timestamp")
MIN_CLUSTERED_FILES = 32


def overwrite_events(source: DataFrame, target: Table) -> Version:
    """Overwrite the target table with the source events, partitioned by day."""
    return target.replace(
        source, partition_by="event_timestamp", partition_transform=DAY_OF_MICROS
    )


def create_events_table(spark: SparkSession, data_dir: str) -> Table:
    """Create a scratch table populated from web_events."""
    table = Table.scratch(spark, "events")
    overwrite_events(load(spark, data_dir, "web_events"), table)
    return table


def merge_email_events(source: DataFrame, target: Table) -> Version:
    """Insert email-sourced events that have no match in the target on user_id and event_timestamp."""
    return target.merge(
        source, ["user_id", "event_timestamp"], [Insert("s.traffic_source = 'email'")]
    )


def merge_insert_only_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new email events from broker messages and return all events, flagging the inserted rows."""
    table = create_events_table(spark, data_dir)
    merge_version = merge_email_events(new_events(spark, data_dir), table).version_no
    output_columns = ("user_id", "event_timestamp", "event_name", "traffic_source")
    existing_events = table.read(merge_version - 1).selectExpr(
        *output_columns, "false AS inserted"
    )
    return existing_events.union(
        table.read_added(merge_version - 1, merge_version).selectExpr(
            *output_columns, "true AS inserted"
        )
    )


def delete_rows_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete kiosk events from a new events table and return the remaining rows."""
    table = create_events_table(spark, data_dir)
    table.delete("device = 'kiosk'")
    return table.read().select("user_id", "event_timestamp", "event_name", "device")


def compact_and_count(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Compact an events table and return daily row and distinct user counts, with file counts before and after."""
    files_before = get_file_sizes(table).count()
    compact(table, target_bytes)
    file_counts = {
        "files_before": files_before,
        "files_after": get_file_sizes(table).count(),
    }
    events_by_day = table.read().groupBy(utc_day("event_timestamp").alias("event_date"))
    daily_counts = events_by_day.agg(
        F.count("*").alias("row_count"), F.count_distinct("user_id").alias("user_count")
    )
    return daily_counts.withColumns(
        {name: F.lit(count).cast("bigint") for name, count in file_counts.items()}
    )


def cluster_files_two_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster events by user_id and event_timestamp for data skipping, and return each file's min/max ranges."""
    table = Table.scratch(spark, "events")
    table.replace(load(spark, data_dir, "web_events"))
    cluster(table, CLUSTER_COLUMNS, min_files=MIN_CLUSTERED_FILES)
    file_ranges = compute_file_ranges(table, CLUSTER_COLUMNS)
    return file_ranges.selectExpr(
        "xxhash64(file) AS file_no", "* EXCEPT (file, file_bytes)"
    )
