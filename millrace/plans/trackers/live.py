"""Streaming aggregations and joins over tracker readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.times import whole_second
from millrace.operators.quality import enforce_rules
from millrace.plans.trackers.readings import (
    POSITIVE_HEARTRATE,
    READING_SCHEMA,
    parse_readings,
    select_patient_names,
)
from millrace.session import make_scratch_path
from millrace.sources.datasets import load, load_stream
from millrace.streaming.ingest import stream_lines
from millrace.streaming.joins import join_streams
from millrace.streaming.sinks import append_to_folder, overwrite_totals
from millrace.streaming.windows import append_closed_windows, aggregate_tumbling_windows
from millrace.tables import Table

REFRESH_INTERVAL = "4 seconds"
WINDOW_SECONDS = 180
ALLOWED_LATENESS = "24 hours"
WINDOW_AVERAGES_SCHEMA = (
    "device_id int, end_time timestamp, reading_count bigint, avg_heartrate double"
)


def stream_readings(spark: SparkSession, source: str) -> DataFrame:
    """Stream readings from the JSON files under ``source``."""
    return parse_readings(stream_lines(spark, source))


class DeviceCounts:
    """Running count of recordings per device, streamed from an append-only readings table."""

    def __init__(self, spark: SparkSession, storage: str):
        self.spark = spark
        self.storage = storage
        self.counts = Table(spark, f"{storage}/counts")

    def append_readings(
        self, source: str, interval: str | None = None
    ) -> StreamingQuery:
        """Append readings from new files to the readings table."""
        readings = stream_readings(self.spark, source)
        checkpoint = f"{self.storage}/progress/readings"
        return append_to_folder(
            readings, f"{self.storage}/readings", checkpoint, interval=interval
        )

    def count(self, interval: str | None = None) -> StreamingQuery:
        """Overwrite the counts after each micro-batch. Resumes from the checkpoint with or without a trigger interval."""
        readings = self.spark.readStream.schema(READING_SCHEMA).parquet(
            f"{self.storage}/readings"
        )
        counts_df = readings.groupBy("device_id").agg(
            F.count("device_id").alias("total_recordings")
        )
        return overwrite_totals(
            counts_df, self.counts, f"{self.storage}/progress/counts", interval=interval
        )


class WindowedAverages:
    """Average heart rate per device over three-minute tumbling windows, with a 24-hour event-time watermark."""

    def __init__(self, spark: SparkSession, storage: str):
        self.spark = spark
        self.storage = storage

    def refresh(
        self, source: str, interval: str | None = None, *, more_to_come: bool = False
    ) -> StreamingQuery:
        """Process the available files as one micro-batch and append the windows it closes."""
        readings = enforce_rules(
            stream_readings(self.spark, source), [POSITIVE_HEARTRATE]
        )
        events_df = readings.withColumn("time", whole_second("time")).where(
            "device_id IS NOT NULL AND time IS NOT NULL"
        )
        agg_exprs = [
            F.count("*").alias("reading_count"),
            F.avg("heartrate").alias("avg_heartrate"),
        ]
        windowed_df = aggregate_tumbling_windows(
            events_df,
            "time",
            ["device_id"],
            agg_exprs,
            seconds=WINDOW_SECONDS,
            lateness=ALLOWED_LATENESS,
        )
        output_path = f"{self.storage}/periods"
        checkpoint = f"{self.storage}/progress"
        return append_closed_windows(
            windowed_df,
            output_path,
            checkpoint,
            interval=interval,
            more_to_come=more_to_come,
        )

    def closed_periods(self) -> DataFrame:
        """Read the aggregates of all windows closed so far."""
        return self.spark.read.schema(WINDOW_AVERAGES_SCHEMA).parquet(
            f"{self.storage}/periods"
        )


def readings_live_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich valid readings with patient names using a stream-stream join, without intermediate tables."""
    lines = load_stream(spark, data_dir, "recording_lines")
    storage = make_scratch_path(spark, "live_pairs")
    readings = enforce_rules(parse_readings(lines, "line_no"), [POSITIVE_HEARTRATE])
    patients = select_patient_names(load_stream(spark, data_dir, "patients"))
    # Skew detection parses the join key only for the lines it samples.
    mrn_expr = "try_cast(get_json_object(line, '$.mrn') AS bigint) AS mrn"
    join_keys_df = load(spark, data_dir, "recording_lines").selectExpr(mrn_expr)
    enriched_df = join_streams(
        readings, patients, ["mrn"], join_keys_df, f"{storage}/progress"
    ).select(
        "device_id",
        "mrn",
        "heartrate",
        whole_second("time").alias("reading_time"),
        "name",
    )
    append_to_folder(enriched_df, f"{storage}/pairs", f"{storage}/progress")
    return spark.read.schema(enriched_df.schema).parquet(f"{storage}/pairs")
