"""Schema inference and strict, atomic loading for folders of unvalidated CSV files."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.errors import RuleViolation
from millrace.functions.text import has_content
from millrace.operators.inference import infer_text_column_types
from millrace.operators.quality import OnViolation, Rule
from millrace.operators.schemas import text_schema
from millrace.plans.landing.zone import CSV_FOLDERS, load_folder_lines
from millrace.sources.datasets import create_inline_table
from millrace.sources.delimited import CsvFormat
from millrace.sources.lines import drop_headers, headers
from millrace.tables import Table, Version
from millrace.tables.audit import EVIDENCE

log = logging.getLogger(__name__)

FIELD_COUNT_RULE = Rule("as_many_fields_as_the_header", EVIDENCE, OnViolation.FAIL)


def infer_column_types(lines: DataFrame, csv: CsvFormat) -> DataFrame:
    """Return column_no, column_name and data_type for each column in the first file's header.

    Types are inferred from all of a column's values.
    """
    file_headers = headers(lines)
    first_header = file_headers.agg(F.min_by("header", "file_name").alias("header"))
    header_fields = first_header.select(F.posexplode(csv.split("header")))
    columns = header_fields.selectExpr("pos + 1 AS column_no", "col AS column_name")
    inferred_types = infer_text_column_types(
        drop_headers(lines, file_headers), csv.split("line")
    )
    return columns.join(inferred_types, "column_no", "left").fillna(
        {"data_type": "string"}
    )


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column names and types of each CSV folder in the landing zone."""
    folder_dfs = [
        infer_column_types(load_folder_lines(spark, data_dir, folder), csv).select(
            F.lit(folder).alias("folder"), "*"
        )
        for folder, csv in CSV_FOLDERS.items()
    ]
    return reduce(DataFrame.union, folder_dfs)


def load_csv_strict(lines: DataFrame, csv: CsvFormat, table: Table) -> Version:
    """Atomically append all data lines as string columns, named after the header with the most fields.

    Raises ``RuleViolation`` and appends nothing if any line's field count differs from its file's header.
    """
    file_headers = (
        headers(lines)
        .withColumn("names", csv.split("header"))
        .withColumn("width", F.array_size("names"))
    )
    widest_header = (
        file_headers.orderBy(F.desc("width"), "file_name").select("names").first()
    )
    column_names = _make_unique_column_names(
        widest_header.names if widest_header else [""]
    )

    data_lines = drop_headers(lines, file_headers.drop("names")).where(
        has_content("line")
    )
    parsed_df = data_lines.select(
        csv.split("line").alias("fields"), "width"
    ).selectExpr(
        *[f"nullif(get(fields, {index}), '')" for index in range(len(column_names))],
        "array_size(fields) = width",
    )
    table.create(text_schema(column_names), if_not_exists=True)
    return table.append(
        parsed_df.toDF(*column_names, EVIDENCE), rules=[FIELD_COUNT_RULE]
    )


def csv_strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each CSV folder strictly and report its total and malformed line counts, load status and rows loaded."""
    report_rows = []
    for folder, csv in CSV_FOLDERS.items():
        table = Table.scratch(spark, folder)
        try:
            line_count, malformed_count = (
                load_csv_strict(
                    load_folder_lines(spark, data_dir, folder), csv, table
                ).rows_inserted,
                0,
            )
        except RuleViolation as exc:
            log.warning("folder %s was not loaded: %s", folder, exc)
            line_count, malformed_count = (
                exc.rows_checked,
                exc.failures[FIELD_COUNT_RULE.name],
            )
        report_rows.append(
            (
                folder,
                line_count,
                malformed_count,
                not malformed_count,
                table.version().row_count,
            )
        )
    schema = "folder string, data_lines bigint, malformed_lines bigint, loaded boolean, rows_loaded bigint"
    return create_inline_table(spark, report_rows, schema)


def _make_unique_column_names(header: list[str]) -> list[str]:
    """Suffix empty or duplicate (case-insensitive) header names with their 1-based position."""
    lowercase_names = [name.lower() for name in header]
    return [
        (
            name
            if name and lowercase_names.count(name.lower()) == 1
            else f"{name}_{position}"
        )
        for position, name in enumerate(header, start=1)
    ]
