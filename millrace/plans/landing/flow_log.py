"""Data flow monitoring: output row counts and timestamps for each flow."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.json import extract_paths
from millrace.functions.times import iso_instant
from millrace.operators.nested import expand_struct
from millrace.sources.catalog import publish, register_external_table
from millrace.sources.files import JSON_LINE_OPTIONS
from millrace.tables import Table

EVENT_PATHS = {
    "flow_name": "origin.flow_name",
    "timestamp": "timestamp",
    "details": "details",
}


def extract_metric_events(log_lines: DataFrame) -> DataFrame:
    """Extract flow_name, logged_at and metrics (a JSON string) from log lines whose details contain metrics."""
    events = expand_struct(log_lines, extract_paths("line", EVENT_PATHS))
    event_metrics = expand_struct(
        events,
        extract_paths("details", {"metrics": "flow_progress.metrics"}),
        "flow_name",
        "timestamp",
    )
    return event_metrics.where("metrics IS NOT NULL").select(
        "flow_name", iso_instant(F.col("timestamp")).alias("logged_at"), "metrics"
    )


def report_logged_output_rows(
    spark: SparkSession, folder: str, database: str
) -> DataFrame:
    """Register a log folder as a table, publish the flow_metrics view, and return num_output_rows per event."""
    log_lines = register_external_table(
        spark,
        f"{database}.flow_log",
        folder,
        "text",
        "line string",
        JSON_LINE_OPTIONS,
        recursive=True,
    )
    return publish(extract_metric_events(log_lines), "flow_metrics").selectExpr(
        "flow_name",
        "logged_at",
        "try_cast(get_json_object(metrics, '$.num_output_rows') AS bigint) AS num_output_rows",
    )


def publish_write_metrics(tables: Mapping[str, Table]) -> DataFrame:
    """Publish the table_flow_metrics view, with one row per write in the given tables' version histories.

    Columns are run, table_name, num_output_rows and written_at. num_output_rows is the inserted row count for
    an append, and the table's total row count after any other write. No table data is scanned.
    """
    written_at = iso_instant(F.col("committed_at").cast("string")).alias("written_at")
    num_output_rows = F.expr(
        "IF(operation = 'APPEND', rows_inserted, row_count) AS num_output_rows"
    )
    histories = (
        table.versions.rows().withColumn("table_name", F.lit(name))
        for name, table in tables.items()
    )
    writes = reduce(DataFrame.union, histories).where("operation != 'CREATE TABLE'")
    return publish(
        writes.select("run", "table_name", num_output_rows, written_at),
        "table_flow_metrics",
    )
