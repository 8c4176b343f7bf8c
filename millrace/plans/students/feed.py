"""Apply a change data capture (CDC) feed to the student table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.changes import Delete, Insert, Update
from millrace.sources.datasets import load
from millrace.tables import Table
from millrace.tables.history import ID_BUCKET

STUDENT_SCHEMA = "student_id bigint, name string, score double"
PARTITION_OPTIONS = {"partition_by": "student_id", "partition_transform": ID_BUCKET}
FEED_SOURCE = "student changes"
FEED_MERGE_CLAUSES = (
    Update("s.change_type = 'update'"),
    Delete("s.change_type = 'delete'"),
    Insert("s.change_type = 'insert'"),
)


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each student, by change_no."""
    latest_change = F.expr(
        "max_by(struct(name, score, change_type), change_no) AS change"
    )
    return (
        changes.where("student_id IS NOT NULL")
        .groupBy("student_id")
        .agg(latest_change)
        .select("student_id", "change.*")
    )


def apply_change_feed(changes: DataFrame, students_table: Table) -> None:
    """Merge each unapplied batch in order, committing one table version per batch.

    A version's timestamp is the latest change time in its batch or any earlier one, so that
    replaying the feed later still produces a history in source event time.
    """
    max_changed_at = F.expr("CAST(max(changed_at) AS timestamp_ntz)")
    batches = sorted(changes.groupBy("batch_no").agg(max_changed_at).collect())
    students_table.create(
        STUDENT_SCHEMA,
        if_not_exists=True,
        at=batches[0][1] if batches else None,
        **PARTITION_OPTIONS,
    )
    for batch_no, changed_at in batches:
        if not students_table.latest().has_applied(FEED_SOURCE, batch_no):
            batch_changes = get_latest_changes(changes.where(f"batch_no = {batch_no}"))
            students_table.merge(
                batch_changes,
                ["student_id"],
                FEED_MERGE_CLAUSES,
                progress={FEED_SOURCE: batch_no},
                at=changed_at,
            )


def create_students_table(spark: SparkSession, data_dir: str) -> Table:
    """Create a scratch student table and apply the full change feed to it."""
    students_table = Table.scratch(spark, "students")
    apply_change_feed(load(spark, data_dir, "student_changes"), students_table)
    return students_table


def merge_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the students after applying every batch of inserts, updates and deletes."""
    return create_students_table(spark, data_dir).read()


def run_lifecycle(changes: DataFrame, students_table: Table) -> None:
    """Create the table, append the first batch, update scores, delete rows by score, and merge the rest (versions 0-4)."""
    students_table.create(STUDENT_SCHEMA, **PARTITION_OPTIONS)
    students_table.append(
        changes.where("batch_no = 1").select("student_id", "name", "score")
    )
    students_table.update("name LIKE 'T%'", {"score": "score + 1"})
    students_table.delete("score > 6 OR isnan(score)")
    students_table.merge(
        get_latest_changes(changes.where("batch_no != 1")),
        ["student_id"],
        FEED_MERGE_CLAUSES,
    )


def student_table_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the students after an insert, an update, a delete and a merge."""
    students_table = Table.scratch(spark, "students")
    run_lifecycle(load(spark, data_dir, "student_changes"), students_table)
    return students_table.read()
