"""Daily active users, computed incrementally from historical clickstream events and incoming broker messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import utc_day
from millrace.plans.shop.messages import MESSAGE_SCHEMA, parse_events
from millrace.streaming.ingest import stream_files
from millrace.streaming.layers import (
    aggregate_incremental,
    register_layers,
    append_incremental,
    append_distinct_incremental,
)
from millrace.streaming.sinks import append_to_table
from millrace.tables import Table

HISTORY_SOURCE = "click history"
LAYERS = ("messages", "events", "user_days", "active_users")


class ActivityPipeline:
    """Medallion pipeline: raw messages in bronze, all events in silver, active user counts per UTC day in gold.

    Distinct counts are not additive, so user_days stores deduplicated (date, user) pairs and gold counts its new rows.
    Late-arriving events are always counted, and each run reads only the date partitions it has new events for.
    """

    def __init__(self, spark: SparkSession, storage: str, database: str | None = None):
        self.storage = storage
        tables = {name: Table(spark, f"{storage}/{name}") for name in LAYERS}
        self.bronze, self.silver, self.user_days, self.gold = tables.values()
        register_layers(tables, database, storage)

    def refresh(self, messages_dir: str, historical_events: DataFrame) -> None:
        """Process the available JSON message files, then stop. Only the first run backfills ``historical_events``."""
        messages = stream_files(
            self.bronze.spark,
            messages_dir,
            "json",
            MESSAGE_SCHEMA,
            {"mode": "FAILFAST"},
        )
        append_to_table(messages, self.bronze, f"{self.storage}/progress")

        if not self.silver.create(
            historical_events.schema, if_not_exists=True
        ).has_applied(HISTORY_SOURCE, 0):
            self.silver.append(historical_events, progress={HISTORY_SOURCE: 0})
        append_incremental(self.bronze, self.silver, parse_events)

        self.user_days.create(
            "activity_date date, user_id string",
            if_not_exists=True,
            partition_by="activity_date",
        )
        append_distinct_incremental(self.silver, self.user_days, _select_user_days)
        self.gold.create("activity_date date, active_users bigint", if_not_exists=True)
        aggregate_incremental(
            self.user_days, self.gold, ["activity_date"], _count_daily_active_users
        )


def _select_user_days(events: DataFrame) -> DataFrame:
    return events.select(utc_day("event_timestamp").alias("activity_date"), "user_id")


def _count_daily_active_users(user_days: DataFrame) -> DataFrame:
    return user_days.groupBy("activity_date").agg(
        F.count("user_id").alias("active_users")
    )
