"""Helpers for building test inputs and comparing results with each other or with DuckDB, ignoring row order."""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millrace.session import session_settings


def rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, converting timestamps to naive UTC, structs to tuples and NaN to 'NaN'."""
    return _arrow_to_rows(df.toArrow())


def to_sorted_rows(records) -> list[tuple]:
    """Normalize and sort expected rows to match the output of :func:`rows`."""
    return sorted((_plain(row) for row in records), key=_row_sort_key)


def run_duckdb_query(sql: str, data_dir: str | Path) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet datasets in a directory and return the column names and sorted rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        table = connection.sql(sql).to_arrow_table()
    return table.column_names, _arrow_to_rows(table)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that a DataFrame has the same columns and rows as a DuckDB query result."""
    columns, expected = run_duckdb_query(sql, data_dir)
    assert df.columns == columns
    assert_close(rows(df), expected)


def assert_close(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that sorted rows are equal within a tolerance, since floating-point sums depend on summation order."""
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(expected)


def create_df(spark: SparkSession, data, schema: str) -> DataFrame:
    """Create a DataFrame backed by a local relation, which spans multiple partitions and has a known size."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in data]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def write_landing_file(landing_dir: Path, filename: str, *lines: str) -> str:
    """Write lines to a text file and return the landing directory."""
    (landing_dir / filename).parent.mkdir(parents=True, exist_ok=True)
    (landing_dir / filename).write_text(
        "".join(f"{line}\n" for line in lines), encoding="utf-8"
    )
    return str(landing_dir)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def logged_events(spark: SparkSession, log_folder: Path) -> Iterator[list[dict]]:
    """Capture the Spark event log for all jobs run in the block. The yielded list is populated on exit."""
    context = spark._jsc.sc()
    jvm = spark._jvm
    events = []
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_folder.mkdir()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_folder.as_uri()), conf
    )
    listener.start()
    context.addSparkListener(listener)
    try:
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            yield events
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    events += [
        json.loads(line) for line in (log_folder / "events").read_text().splitlines()
    ]


def read_task_metrics(events: list[dict]) -> list[dict]:
    """Return the metrics for each task in an event log."""
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]


@contextmanager
def counted_scans(spark: SparkSession, log_folder: Path) -> Iterator[Counter]:
    """Count scans per location from the event log of all jobs run in the block. The counter is populated on exit."""
    scan_counts = Counter()
    with logged_events(spark, log_folder) as events:
        yield scan_counts
    updated_metric_ids = {
        metric["ID"]
        for event in events
        for metric in event.get("Task Info", {}).get("Accumulables", ())
    }
    nodes = [event["sparkPlanInfo"] for event in events if "sparkPlanInfo" in event]
    for node in nodes:
        nodes += node["children"]
    location_by_metric_id = {
        metric["accumulatorId"]: node["metadata"]["Location"]
        for node in nodes
        for metric in node["metrics"]
        if "Location" in node["metadata"] and metric["name"] == "number of output rows"
    }
    scan_counts.update(
        location
        for metric_id, location in location_by_metric_id.items()
        if metric_id in updated_metric_ids
    )


def _arrow_to_rows(table) -> list[tuple]:
    return to_sorted_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def _plain(value):
    if isinstance(value, dict):
        return tuple(map(_plain, value.values()))
    if isinstance(value, (list, tuple)):
        return (list if isinstance(value, list) else tuple)(map(_plain, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def _row_sort_key(row: tuple):
    float_values = [value for value in row if isinstance(value, float)]
    return [
        repr(None if isinstance(value, float) else value) for value in row
    ], float_values


def _is_close(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(one, (list, tuple)) and isinstance(other, (list, tuple)):
        return len(one) == len(other) and all(map(_is_close, one, other))
    return one == other
