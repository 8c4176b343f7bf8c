"""Data quality checks for readings: validation, quarantine and row count reconciliation."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.errors import RuleViolation
from millrace.functions.json import is_json_object
from millrace.functions.text import has_content
from millrace.operators.quality import OnViolation, Rule, with_failed_rules
from millrace.operators.sizing import ensure_min_parallelism
from millrace.plans.trackers.readings import (
    POSITIVE_HEARTRATE,
    READING_SCHEMA,
    parse_readings,
    select_patient_names,
    load_tracker_lines,
)
from millrace.sources.datasets import create_inline_table, load
from millrace.tables import Definition, Table, Version, parts
from millrace.tables.audit import WriteResult, write_audited

log = logging.getLogger(__name__)

MRN_REQUIRED = Rule("mrn_present", "mrn IS NOT NULL", OnViolation.FAIL)
CLEAN_READING_RULES = (
    Rule("mrn_present", "mrn IS NOT NULL", OnViolation.DROP),
    POSITIVE_HEARTRATE,
    Rule("time_present", "time IS NOT NULL", OnViolation.DROP),
)
DELIVERIES_SOURCE = "deliveries"
_ANY_RULE = "any_rule"


def list_batch_numbers(lines: DataFrame) -> list[int]:
    """Collect the distinct batch numbers in order. The list grows with time, not with data volume."""
    return sorted(row.batch_no for row in lines.select("batch_no").distinct().collect())


def load_validated_batches(lines: DataFrame, batches: list[int], target: Table) -> None:
    """Append batches in order, each atomically, raising ``RuleViolation`` on the first that contains a null MRN.

    No rows from the failed batch are committed. A rerun skips committed batches and retries the failed one.
    """
    target.create(f"batch_no int, {READING_SCHEMA}", if_not_exists=True)
    for batch_no in batches:
        if not target.latest().has_applied(DELIVERIES_SOURCE, batch_no):
            batch_df = ensure_min_parallelism(
                lines.where(f"batch_no = {batch_no}"), selectivity=1 / len(batches)
            )
            target.append(
                parse_readings(batch_df, "batch_no"),
                rules=[MRN_REQUIRED],
                progress={DELIVERIES_SOURCE: batch_no},
            )


def expect_or_fail_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the validated load and report each batch's status (committed, failed or not_run) and stored row count."""
    lines = load(spark, data_dir, "recording_lines")
    batches = list_batch_numbers(lines)
    target = Table.scratch(spark, "gated_readings")
    try:
        load_validated_batches(lines, batches, target)
    except RuleViolation as violation:
        log.warning("the load stopped: %s", violation)

    latest_version = target.version()
    num_committed = sum(
        latest_version.has_applied(DELIVERIES_SOURCE, batch_no) for batch_no in batches
    )
    statuses = [
        (
            batch_no,
            (
                "committed"
                if index < num_committed
                else "failed" if index == num_committed else "not_run"
            ),
        )
        for index, batch_no in enumerate(batches)
    ]
    row_counts = target.read().groupBy("batch_no").count()
    return (
        create_inline_table(spark, statuses, "batch_no int, status string")
        .join(row_counts, "batch_no", "left")
        .selectExpr("batch_no", "status", "coalesce(count, 0) AS rows_in_table")
    )


def quarantine_invalid_readings(
    lines: DataFrame, clean_table: Table, quarantine_table: Table
) -> Version:
    """Split readings between the clean and quarantine tables, overwriting both.

    Lines are parsed and written once, partitioned by validation result, and each table commits one
    partition. Returns the clean table's version, which records the failure count per rule.
    """
    readings = with_failed_rules(
        parse_readings(lines, "file_name", "line_no", "line"), CLEAN_READING_RULES
    )
    is_rejected = F.array_size("failed_rules") > 0
    flagged_df = readings.withColumns(
        {"line": F.when(is_rejected, F.col("line")), "refused": is_rejected.cast("int")}
    )
    audit_rules = [Rule(rule.name, rule.condition) for rule in CLEAN_READING_RULES] + [
        Rule(_ANY_RULE, "refused = 0")
    ]
    write_result = write_audited(
        clean_table.folder,
        Definition(flagged_df.schema, "refused"),
        flagged_df,
        audit_rules,
        arranged=True,
    )
    failure_counts = dict(write_result.rule_failures)
    rejected_count = failure_counts.pop(_ANY_RULE)

    def commit_partition(
        table: Table, partition_value: int, schema_df: DataFrame, row_count: int
    ) -> Version:
        base_version = table.latest()
        paths = tuple(
            parts.group_by_partition(write_result.paths)[f"refused={partition_value}"]
        )
        partition_result = WriteResult(
            paths,
            row_count,
            0,
            base_version.row_count,
            write_result.rows_inserted - row_count,
            failure_counts,
        )
        return table.publish(
            base_version,
            "OVERWRITE",
            partition_result,
            keep=(),
            definition=Definition(schema_df.schema),
        )

    commit_partition(
        quarantine_table,
        1,
        readings.select("file_name", "line_no", "line", "failed_rules"),
        rejected_count,
    )
    return commit_partition(
        clean_table,
        0,
        readings.drop("line", "failed_rules"),
        write_result.rows_inserted - rejected_count,
    )


def quarantine_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines whose reading lacks an MRN, a time or a positive heart rate, with the rules they failed."""
    quarantine_table = Table.scratch(spark, "quarantine")
    quarantine_invalid_readings(
        load_tracker_lines(spark, data_dir),
        Table.scratch(spark, "clean_readings"),
        quarantine_table,
    )
    return quarantine_table.read()


def reconcile_row_counts(lines: DataFrame, patients: DataFrame) -> DataFrame:
    """Reconcile the bronze and silver row counts of each batch.

    Both sides are pre-aggregated by MRN to avoid a row-level join.
    """
    grouped_readings = parse_readings(lines, "batch_no").groupBy("batch_no", "mrn")
    reading_counts = grouped_readings.agg(
        F.expr("count(*) AS readings"),
        F.expr(f"count_if({POSITIVE_HEARTRATE.condition}) AS passed"),
    )
    patient_counts = (
        select_patient_names(patients)
        .groupBy("mrn")
        .agg(F.expr("count(*) AS partners"))
    )
    agg_exprs = [
        "sum(readings) AS bronze_rows",
        "sum(readings - passed) AS refused_rows",
        "sum(IF(partners IS NULL, passed, 0)) AS unmatched_rows",
        "sum(passed * coalesce(partners - 1, 0)) AS extra_rows",
        "sum(passed * coalesce(partners, 0)) AS silver_rows",
    ]
    batch_counts = (
        reading_counts.join(patient_counts, "mrn", "left")
        .groupBy("batch_no")
        .agg(*map(F.expr, agg_exprs))
    )
    return batch_counts.withColumn("counts_agree", F.expr("bronze_rows = silver_rows"))


def reconcile_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each batch's rejected readings, unmatched readings and join fan-out from duplicate patient rows."""
    return reconcile_row_counts(
        load_tracker_lines(spark, data_dir), load(spark, data_dir, "patients")
    )


def find_corrupt_lines(lines: DataFrame) -> DataFrame:
    """Return lines that are not valid JSON objects, classified as blank, broken_object or not_an_object."""
    line = F.col("line")
    error_type = (
        F.when(~has_content(line), "blank")
        .when(line.rlike(r"\A\s*\{"), "broken_object")
        .otherwise("not_an_object")
    )
    return lines.where(~is_json_object(line)).select(
        "file_name", "line_no", "line", error_type.alias("problem")
    )


def text_corrupt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location and error type of each unparsable line in the tracker files."""
    return find_corrupt_lines(load_tracker_lines(spark, data_dir))
