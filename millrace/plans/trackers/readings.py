"""Reading schemas and transformations shared by the batch and incremental jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions.json import parse_object
from millrace.functions.text import finite_or_null, has_content, to_number
from millrace.functions.times import utc_day_of, whole_second
from millrace.operators.joins import balanced_join
from millrace.operators.nested import expand_struct
from millrace.operators.quality import OnViolation, Rule, enforce_rules
from millrace.operators.sizing import ensure_min_parallelism
from millrace.sources.datasets import load

READING_SCHEMA = "device_id int, mrn bigint, time double, heartrate double"
PATIENT_SCHEMA = "mrn string, name string"
POSITIVE_HEARTRATE = Rule("positive_heartrate", "heartrate > 0", OnViolation.DROP)
DAILY_KEYS = ("mrn", "name", "reading_date")


def load_tracker_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw lines of all tracker files for parsing, as file_name, line_no, batch_no and line."""
    return ensure_min_parallelism(load(spark, data_dir, "recording_lines"))


def parse_readings(lines: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse each non-blank ``line`` into a reading. Missing, malformed and non-finite values become null."""
    parsed_df = expand_struct(
        lines.where(has_content("line")),
        parse_object("line", StructType.fromDDL(READING_SCHEMA)),
        *passthrough_cols,
    )
    return parsed_df.withColumns(
        {name: finite_or_null(F.col(name)) for name in ("time", "heartrate")}
    )


def cast_readings(bronze: DataFrame) -> DataFrame:
    """Cast the bronze columns (all strings except time) to typed device_id, mrn, heartrate and reading_time."""
    return bronze.select(
        F.expr("try_cast(device_id AS int) AS device_id"),
        F.expr("try_cast(mrn AS bigint) AS mrn"),
        to_number(F.col("heartrate")).alias("heartrate"),
        whole_second("time").alias("reading_time"),
    )


def select_patient_names(patients: DataFrame) -> DataFrame:
    """Select mrn and name for patients whose medical record number (MRN) is a valid integer."""
    return patients.selectExpr("try_cast(mrn AS bigint) AS mrn", "name").where(
        "mrn IS NOT NULL"
    )


def join_patients(readings: DataFrame, patients: DataFrame) -> DataFrame:
    """Join readings to patients on MRN to add the name, producing one row per match."""
    return balanced_join(readings, select_patient_names(patients), ["mrn"])


def daily_totals(pairs: DataFrame) -> DataFrame:
    """Sum and count heart rates per patient and UTC day. Unlike averages, these aggregates are additive."""
    return pairs.groupBy(
        "mrn", "name", utc_day_of("reading_time").alias("reading_date")
    ).agg(
        F.expr("sum(heartrate) AS heartrate_sum"), F.expr("count(*) AS reading_count")
    )


def daily_patient_avg_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each patient's daily average heart rate without intermediate tables, for rebuilds or audits.

    Readings are aggregated by day before the join to patient names, so individual readings are never shuffled.
    """
    readings = enforce_rules(
        parse_readings(load_tracker_lines(spark, data_dir)), [POSITIVE_HEARTRATE]
    )
    daily_df = readings.groupBy(
        "mrn", utc_day_of(whole_second("time")).alias("reading_date")
    ).agg(F.avg("heartrate").alias("avg_heartrate"))
    patient_names = select_patient_names(load(spark, data_dir, "patients")).distinct()
    return daily_df.join(patient_names, "mrn").select(*DAILY_KEYS, "avg_heartrate")
