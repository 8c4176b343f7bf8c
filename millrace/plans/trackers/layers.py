"""Incremental pipeline that loads tracker files into bronze, silver and gold tables."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.changes import Insert
from millrace.plans.trackers.readings import (
    DAILY_KEYS,
    PATIENT_SCHEMA,
    POSITIVE_HEARTRATE,
    daily_totals,
    cast_readings,
    join_patients,
)
from millrace.sources.delimited import CsvFormat
from millrace.sources.folder import Folder
from millrace.sources.ledger import Ledger
from millrace.streaming.ingest import EXPORT_CSV, ingest_files
from millrace.streaming.layers import (
    aggregate_incremental,
    register_layers,
    append_incremental,
    join_incremental,
)
from millrace.tables import Table, Version
from millrace.tables.history import MONTH

log = logging.getLogger(__name__)

BRONZE_SCHEMA_HINTS = "device_id string, mrn string, heartrate string, time double"
SILVER_SCHEMA = "device_id int, mrn bigint, heartrate double, reading_time timestamp, name string, repaired boolean"
GOLD_SCHEMA = "mrn bigint, name string, reading_date date, heartrate_sum double, reading_count bigint, avg_heartrate double"
CATALOG_NAMES = {
    "bronze": "recordings_bronze",
    "patients": "patients",
    "silver": "recordings_enriched",
    "gold": "daily_patient_avg",
}
RUN_LOG_SCHEMA = (
    "label string, new_bronze_rows bigint, new_silver_rows bigint, new_gold_rows bigint, "
    "bronze_rows bigint, silver_rows bigint, gold_rows bigint"
)


class TrackerLayers:
    """Pipeline whose tables and checkpoints share one storage location. Safe to stop and rerun at any point.

    Bronze holds the raw readings. Silver joins readings that have a positive heart rate to
    their patients. Gold holds the average per patient and day. If ``database`` is given, all
    tables are also registered there under their ``CATALOG_NAMES``.
    """

    def __init__(
        self,
        spark: SparkSession,
        storage: str,
        database: str | None = None,
        csv: CsvFormat = EXPORT_CSV,
    ):
        self.spark = spark
        self.csv = csv
        self.location = f"{Folder(spark, storage).path}/generation_{len(_get_reset_ledger(spark, storage))}"
        self.tables = {
            layer: Table(spark, f"{self.location}/{layer}") for layer in CATALOG_NAMES
        }
        self.bronze, self.patients, self.silver, self.gold = self.tables.values()
        self._runs = Ledger(spark, f"{self.location}/runs", RUN_LOG_SCHEMA)
        register_layers(
            {CATALOG_NAMES[layer]: table for layer, table in self.tables.items()},
            database,
            self.location,
        )

    @classmethod
    def reset(cls, spark: SparkSession, storage: str) -> TrackerLayers:
        """Start over with fresh tables and checkpoints in a new directory, leaving the previous ones untouched."""
        _get_reset_ledger(spark, storage).add(retired=cls(spark, storage).location)
        return cls(spark, storage)

    def store_patients(self, patients_path: str, label: str | None = None) -> Version:
        """Overwrite the patients table, which is used by runs that omit ``patients_path``."""
        self.patients.run = label
        return self.patients.replace(
            self.csv.read(self.spark, patients_path, PATIENT_SCHEMA)
        )

    def refresh(
        self, source: str, patients_path: str | None = None, label: str | None = None
    ) -> None:
        """Process new reading files in ``source`` through all layers, log the run, and stop.

        Patient data, from CSV files or the patients table, must be complete by the time a reading arrives.
        """
        patients = self._patient_list(patients_path)
        self._ingest_readings(source, label)
        append_incremental(
            self.bronze,
            self.silver,
            lambda batch_df: _build_silver_rows(batch_df, patients),
            [POSITIVE_HEARTRATE],
        )
        self._finish(label)

    def refresh_from_two_feeds(self, source: str, label: str | None = None) -> None:
        """Like :meth:`refresh`, but ingest both ``source/readings`` and ``source/patients`` incrementally.

        Readings are joined to patients regardless of arrival order. Do not mix the two refresh methods
        on one storage location without resetting it first.
        """
        self._ingest_readings(f"{source}/readings", label)
        ingest_files(
            f"{source}/patients",
            "csv",
            self.patients,
            f"{self.location}/progress/patients",
            csv=self.csv,
        )
        if self.patients.exists():
            join_incremental(
                self.bronze,
                self.patients,
                self.silver,
                _build_silver_rows,
                [POSITIVE_HEARTRATE],
            )
        self._finish(label)

    def repair_signs(self, patients_path: str | None = None) -> Version:
        """Backfill silver with readings rejected for a non-positive heart rate, using the absolute value.

        A reading is skipped if silver already has one for the same patient and second. The next
        refresh propagates the new rows to gold.
        """
        patients = self._patient_list(patients_path)
        rejected_df = cast_readings(self.bronze.read()).where("heartrate <= 0")
        corrected_df = rejected_df.withColumns(
            {"heartrate": F.abs("heartrate"), "repaired": F.lit(True)}
        )
        enriched_df = join_patients(corrected_df, patients)
        version = self.silver.merge(enriched_df, ["mrn", "reading_time"], [Insert()])
        log.info(
            "repaired %d rows; bronze and silver counts agree: %s",
            version.rows_inserted,
            self.counts_agree(),
        )
        return version

    def counts_agree(self) -> bool:
        """Return whether the bronze and silver row counts match."""
        return self.bronze.version().row_count == self.silver.version().row_count

    def daily_averages(
        self, start_date: date | None = None, end_date: date | None = None
    ) -> DataFrame:
        """Read gold within an optional inclusive date range. Monthly partitions are pruned if both bounds are given."""
        if start_date and end_date:
            offsets = self.spark.range(
                (end_date - start_date).days + 1, numPartitions=1
            )
            dates_df = offsets.select(
                F.date_add(F.lit(start_date), F.col("id").cast("int")).alias(
                    "reading_date"
                )
            )
            daily_df = self.gold.read_partitions_of(dates_df)
        else:
            daily_df = self.gold.read()
        if start_date:
            daily_df = daily_df.where(F.col("reading_date") >= start_date)
        if end_date:
            daily_df = daily_df.where(F.col("reading_date") <= end_date)
        return daily_df.select(*DAILY_KEYS, "avg_heartrate")

    def run_log(self) -> DataFrame:
        """Return one row per completed run, with the added and total row counts of each layer."""
        return self._runs.rows().selectExpr(
            "entry_no + 1 AS run_no", "* EXCEPT (entry_no)"
        )

    def _patient_list(self, patients_path: str | None) -> DataFrame:
        return (
            self.csv.read(self.spark, patients_path, PATIENT_SCHEMA)
            if patients_path
            else self.patients.read()
        )

    def _ingest_readings(self, source: str, label: str | None) -> None:
        for table in self.tables.values():
            table.run = label
        self.silver.create(SILVER_SCHEMA, if_not_exists=True)
        self.gold.create(
            GOLD_SCHEMA,
            if_not_exists=True,
            partition_by="reading_date",
            partition_transform=MONTH,
            cluster_by="reading_date",
            generated={"avg_heartrate": "heartrate_sum / reading_count"},
            comment="Mean heart rate per patient and UTC day",
        )
        checkpoint = f"{self.location}/progress/readings"
        ingest_files(
            source,
            "json",
            self.bronze,
            checkpoint,
            hints=BRONZE_SCHEMA_HINTS,
            evolve=False,
        )

    def _finish(self, label: str | None) -> None:
        aggregate_incremental(self.silver, self.gold, DAILY_KEYS, daily_totals)
        previous_run = self._runs.last() or {}
        run = {"label": label}
        for metric, table in (
            ("bronze_rows", self.bronze),
            ("silver_rows", self.silver),
            ("gold_rows", self.gold),
        ):
            run[metric] = table.version().row_count
            run[f"new_{metric}"] = run[metric] - previous_run.get(metric, 0)
        self._runs.add(**run)


def _get_reset_ledger(spark: SparkSession, storage: str) -> Ledger:
    return Ledger(spark, f"{storage}/resets", "retired string")


def _build_silver_rows(bronze: DataFrame, patients: DataFrame) -> DataFrame:
    return join_patients(cast_readings(bronze), patients).withColumn(
        "repaired", F.lit(False)
    )
