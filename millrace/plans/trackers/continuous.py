"""Streaming tracker pipeline over catalog tables, with each downstream layer defined in SQL over the previous one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.names import quote_qualified_name
from millrace.functions.times import utc_day_sql, whole_second
from millrace.plans.trackers.live import stream_readings
from millrace.plans.trackers.readings import DAILY_KEYS, POSITIVE_HEARTRATE
from millrace.sources.catalog import create_database
from millrace.streaming.sinks import append_to_catalog_table, upsert_totals
from millrace.tables import Table
from millrace.tables.history import MONTH

SILVER_SQL = f"""
SELECT device_id, reading.mrn, name, reading_time, heartrate
FROM {{readings}} AS reading JOIN {{patients}} AS patient ON reading.mrn = try_cast(patient.mrn AS bigint)
WHERE {POSITIVE_HEARTRATE.condition}
"""
GOLD_SQL = f"""
SELECT mrn, name, {utc_day_sql("unix_micros(reading_time)")} AS reading_date, avg(heartrate) AS avg_heartrate
FROM {{pairs}}
GROUP BY ALL
"""


class ContinuousPipeline:
    """Three streaming queries that populate a database's bronze, silver and gold tables.

    Bronze and silver use Spark's file sink, so other streams can read them by name. Each micro-batch upserts
    the changed averages into gold. There is no watermark, so the state store keeps one sum per gold row.
    """

    def __init__(self, spark: SparkSession, storage: str, database: str):
        self.spark = spark
        self.storage = storage
        create_database(spark, database, f"{storage}/database")
        self.bronze, self.silver, self.gold = (
            f"{database}.{layer}" for layer in ("bronze", "silver", "gold")
        )
        self._streams: list[StreamingQuery] = []

    def start(
        self, source: str, patients: DataFrame, interval: str | None = None
    ) -> None:
        """Run all layers on a trigger interval until :meth:`stop`, or without one until available data is processed.

        Both modes resume from existing checkpoints.
        """
        try:
            readings = stream_readings(self.spark, source)
            self._append(
                readings.withColumn("reading_time", whole_second("time")).drop("time"),
                self.bronze,
                interval,
            )
            enriched_df = self.spark.sql(
                SILVER_SQL, readings=self._follow(self.bronze), patients=patients
            )
            self._append(enriched_df, self.silver, interval)
            self._merge(
                self.spark.sql(GOLD_SQL, pairs=self._follow(self.silver)), interval
            )
        except BaseException:
            self.stop()
            raise

    def catch_up(self) -> None:
        """Block until all available input has been processed through to gold."""
        for query in self._streams:
            query.processAllAvailable()

    def stop(self) -> None:
        """Stop the pipeline's streaming queries."""
        while self._streams:
            self._streams.pop(0).stop()

    def all_rows(self) -> DataFrame:
        """Union the three catalog tables under a common schema. Gold rows use the start of their day as reading_time."""
        bronze, silver, gold = (
            self.spark.table(quote_qualified_name(name))
            for name in (self.bronze, self.silver, self.gold)
        )
        day_start = "timestamp_seconds(unix_date(reading_date) * 86400L)"
        return (
            silver.selectExpr(
                "'silver' AS table_name",
                "device_id",
                "mrn",
                "name",
                "reading_time",
                "heartrate",
            )
            .union(
                bronze.selectExpr(
                    "'bronze'", "device_id", "mrn", "NULL", "reading_time", "heartrate"
                )
            )
            .union(
                gold.selectExpr(
                    "'gold'", "NULL", "mrn", "name", day_start, "avg_heartrate"
                )
            )
        )

    def _follow(self, table_name: str) -> DataFrame:
        return self.spark.readStream.table(quote_qualified_name(table_name))

    def _append(self, df: DataFrame, table_name: str, interval: str | None) -> None:
        layer = table_name.rpartition(".")[2]
        output_path = f"{self.storage}/{layer}"
        checkpoint = f"{self.storage}/progress/{layer}"
        self._streams.append(
            append_to_catalog_table(
                df, table_name, output_path, checkpoint, interval=interval
            )
        )

    def _merge(self, averages_df: DataFrame, interval: str | None) -> None:
        gold = Table(self.spark, f"{self.storage}/gold")
        gold.create(
            averages_df.schema,
            if_not_exists=True,
            partition_by="reading_date",
            partition_transform=MONTH,
        )
        gold.register(self.gold)
        self._streams.append(
            upsert_totals(
                averages_df,
                gold,
                DAILY_KEYS,
                f"{self.storage}/progress/gold",
                interval=interval,
            )
        )
