"""Schema drift handling for trackers whose firmware adds fields and changes types."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DataType, StructField, StructType

from millrace.functions.names import quoted
from millrace.functions.text import has_content
from millrace.operators.drift import (
    RESCUED_DATA,
    RESCUED_FIELDS,
    UNPARSABLE,
    conform_json_to_schema,
)
from millrace.operators.inference import infer_json_field_types
from millrace.operators.sizing import ensure_min_parallelism
from millrace.plans.trackers.readings import READING_SCHEMA, load_tracker_lines
from millrace.sources.datasets import load_stream
from millrace.streaming.ingest import get_source_schema
from millrace.streaming.sinks import append_to_table
from millrace.tables import Table


def save_field_stats(lines: DataFrame, stats_table: Table) -> None:
    """Save the first batch, non-null count and inferred type of each top-level JSON field."""
    stats_table.replace(
        infer_json_field_types(lines, "line", "batch_no").withColumnRenamed(
            "first_arrival", "first_batch"
        )
    )


def load_saved_schema(stats_table: Table) -> StructType:
    """Build a schema from the output of :func:`save_field_stats`, for use as schema hints in later ingestion runs."""
    rows = sorted(
        stats_table.read()
        .select("first_batch", "field_name", "inferred_type")
        .collect()
    )
    return StructType(
        [
            StructField(row.field_name, DataType.fromDDL(row.inferred_type))
            for row in rows
        ]
    )


def infer_ingest_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of the tracker files, then save and return the field statistics."""
    stats_table = Table.scratch(spark, "reading_fields")
    save_field_stats(load_tracker_lines(spark, data_dir), stats_table)
    return stats_table.read()


def rescued_readings(lines: DataFrame) -> DataFrame:
    """Parse each non-blank line with the fixed reading schema, keeping nonconforming data in rescue columns."""
    readings = ensure_min_parallelism(
        lines.where(has_content("line")).select("file_name", "line_no", "line")
    )
    return conform_json_to_schema(
        readings, "line", StructType.fromDDL(READING_SCHEMA)
    ).selectExpr(
        "file_name",
        "line_no",
        "device_id",
        "mrn",
        "time AS time_seconds",
        "heartrate",
        f"{UNPARSABLE} AS unparsable",
        f"{RESCUED_FIELDS} AS rescued_fields",
        f"{RESCUED_DATA} AS rescued_data",
    )


def ingest_with_rescue(
    lines: DataFrame, table: Table, checkpoint: str
) -> StreamingQuery:
    """Append a stream of numbered lines parsed by :func:`rescued_readings`. Malformed lines never fail the load."""
    return append_to_table(lines, table, checkpoint, prepare=rescued_readings)


def rescue_malformed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all readings with a fixed schema, keeping unknown fields, type mismatches and corrupt lines as rescued data."""
    table = Table.scratch(spark, "rescued_readings")
    ingest_with_rescue(
        load_stream(spark, data_dir, "recording_lines"),
        table,
        f"{table.location}/progress",
    )
    return table.read()


def compute_column_completeness(bronze: Table, batch_col: Column | str) -> DataFrame:
    """Count total (batch_rows) and non-null (filled_rows) values per ``batch_col`` value and bronze source column."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("batch_rows"),
            F.count(quoted(name)),
        )
        for name in get_source_schema(bronze).names
    ]
    stats_type = (
        "array<struct<column_name:string,batch_rows:bigint,filled_rows:bigint>>"
    )
    stats_df = (
        bronze.read()
        .groupBy(batch_col)
        .agg(F.array(*column_stats).cast(stats_type).alias("_cells"))
    )
    return stats_df.select("*", F.inline("_cells")).drop("_cells")
