"""Time travel, restore and version retention for the students table."""

from __future__ import annotations

import logging
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.plans.students.feed import create_students_table
from millrace.tables import Table
from millrace.tables.retention import expire_versions

log = logging.getLogger(__name__)

MID_TERM = datetime(2020, 3, 15)


def table_at_version(
    spark: SparkSession, data_dir: str, version_no: int = 3
) -> DataFrame:
    """Read the students table as of ``version_no``, capped at the latest version."""
    students = create_students_table(spark, data_dir)
    return students.read(min(version_no, students.version().version_no))


def table_at_time(
    spark: SparkSession, data_dir: str, moment: datetime = MID_TERM
) -> DataFrame:
    """Read the students table as of a timestamp, adding the version number that was current at that time."""
    students = create_students_table(spark, data_dir)
    return _read_with_version_no(students, students.version_at(moment) or 0)


def table_history_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version's operation and its inserted, updated, deleted and total row counts."""
    history = create_students_table(spark, data_dir).history()
    return history.select(
        "version_no",
        "operation",
        "read_version",
        "rows_inserted",
        "rows_updated",
        "rows_deleted",
        "row_count",
    )


def restore_and_read(table: Table, version_no: int) -> DataFrame:
    """Restore the table to an earlier version and return its rows with the new version_no."""
    return _read_with_version_no(table, table.restore(version_no).version_no)


def build_retention_report(table: Table) -> DataFrame:
    """Report when each version was superseded, whether it has expired, and its row count if still readable."""
    latest_version = table.version().version_no
    oldest_version = table.oldest_readable()
    readable_df = reduce(
        DataFrame.union,
        (
            _read_with_version_no(table, n).select("version_no")
            for n in range(oldest_version, latest_version + 1)
        ),
    )
    superseded_df = table.history().selectExpr(
        "read_version AS version_no", "committed_at AS superseded_at"
    )
    combined_df = (
        table.history()
        .select("version_no")
        .unionByName(
            superseded_df.where("version_no IS NOT NULL"), allowMissingColumns=True
        )
        .unionByName(
            readable_df.withColumn("was_read", F.lit(True)), allowMissingColumns=True
        )
    )
    agg_exprs = F.max("superseded_at").alias("superseded_at"), F.count(
        "was_read"
    ).alias("rows_read")
    versions_df = combined_df.groupBy("version_no").agg(*agg_exprs)
    return versions_df.selectExpr(
        "version_no",
        "superseded_at",
        f"version_no < {oldest_version} AS expired",
        f"IF(version_no < {oldest_version}, NULL, rows_read) AS readable_rows",
    )


def expire_old_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """After a dry run, expire versions superseded over a week before the latest commit and return a retention report."""
    students = create_students_table(spark, data_dir)
    now = students.version().committed_at
    expiry_plan = expire_versions(students, now=now)
    log.info(
        "versions %s will expire, which frees %d folders",
        list(expiry_plan.versions),
        len(expiry_plan.folders),
    )
    expire_versions(students, now=now, dry_run=False)
    return build_retention_report(students)


def _read_with_version_no(table: Table, version_no: int) -> DataFrame:
    return table.read(version_no).withColumn(
        "version_no", F.lit(version_no).cast("bigint")
    )
