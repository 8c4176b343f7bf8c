"""User activity reports from ping events, each with a user_id, a timestamp ts and a measured value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.sequences import collapse_streaks, with_row_number
from millrace.sources.datasets import load


def ping_counts_alert(
    spark: SparkSession, data_dir: str, threshold: int = 15
) -> DataFrame:
    """Rank users by ping count and set an alert flag for those above the threshold."""
    counts = (
        load(spark, data_dir, "events")
        .groupBy("user_id")
        .agg(F.count("*").alias("total_records"))
    )
    ranked = with_row_number(
        counts, [F.desc("total_records"), "user_id"], "list_position"
    )
    return ranked.withColumn("alert", F.col("total_records") > threshold)


def ping_window_average(
    spark: SparkSession, data_dir: str, period: str = "3 minutes"
) -> DataFrame:
    """Return each user's average ping per tumbling window, keyed by window end. Null timestamps are excluded."""
    windowed = load(spark, data_dir, "events").groupBy(
        "user_id", F.window("ts", period)
    )
    return windowed.agg(F.avg("value").alias("avg_ping")).selectExpr(
        "user_id", "window.end AS end_time", "avg_ping"
    )


def ping_user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first and last timestamps, ping count and average ping."""
    return (
        load(spark, data_dir, "events")
        .groupBy("user_id")
        .agg(
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
            F.count("*").alias("total_records"),
            F.avg("value").alias("total_avg_ping"),
        )
    )


def status_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse consecutive events of the same type into numbered streaks, in timestamp order across all users."""
    events = (
        load(spark, data_dir, "events")
        .where("ts IS NOT NULL")
        .select("ts", "event_id", "event_type")
    )
    return collapse_streaks(events, "event_type", "ts", events.columns)
