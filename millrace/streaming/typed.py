"""JSON and CSV ingestion into typed tables, with schema inference.

A field's type is inferred from all its values in the first batch that populates it, then persisted in the
table schema. Later values with a type mismatch are stored as null and kept in the rescued data column.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DataType, MapType, NumericType, StructField, StructType

from millrace.functions.names import quoted
from millrace.functions.text import has_content
from millrace.operators import drift
from millrace.operators.drift import (
    RESCUED_DATA,
    RESCUED_FIELDS,
    UNPARSABLE,
    source_field_name,
)
from millrace.operators.inference import infer_new_json_types, infer_new_text_types
from millrace.sources.delimited import CsvFormat
from millrace.sources.files import LINEAGE_SCHEMA, LINEAGE_COLUMNS, with_lineage
from millrace.sources.folder import plain_path
from millrace.streaming.ingest import (
    METADATA_COLUMNS,
    get_source_schema,
    stream_files,
    stream_lines,
)
from millrace.streaming.sinks import write_each_batch_once
from millrace.tables import Table
from millrace.tables.audit import RESERVED_NAMES
from millrace.tables.table import Progress


def ingest_typed(
    source: str,
    file_format: str,
    table: Table,
    checkpoint: str,
    *,
    csv: CsvFormat = CsvFormat(),
    max_files: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Append all records from new files, inferring column types. Each CSV file's header defines its field names."""
    if file_format == "json":
        stream_df = with_lineage(stream_lines(table.spark, source, max_files)).where(
            has_content("line")
        )
    elif file_format == "csv":
        stream_df = stream_files(
            table.spark, source, "text", "line string", max_files=max_files
        )
        stream_df = stream_df.select(
            "line", "_metadata.file_path", "_metadata.file_block_start"
        )
    else:
        raise ValueError(
            f"cannot ingest {file_format!r} files; choose from ['csv', 'json']"
        )
    table.create(
        f"{LINEAGE_SCHEMA}, {RESCUED_DATA} string, {RESCUED_FIELDS} array<string>",
        if_not_exists=True,
    )

    def write_batch(batch_df: DataFrame, progress: Progress) -> None:
        schema = get_source_schema(table)
        known_fields = [source_field_name(name) for name in schema.names]
        if file_format == "json":
            schema = _evolve_schema(
                schema, infer_new_json_types(batch_df, "line", known_fields)
            )
            conformed_df = drift.conform_json_to_schema(
                batch_df, "line", schema, exact=True
            ).drop(UNPARSABLE)
        elif records_df := _read_csv_records(batch_df, csv):
            schema = _evolve_schema(
                schema,
                infer_new_text_types(records_df.select("record.*"), known_fields),
            )
            conformed_df = drift.conform_text_to_schema(records_df, "record", schema)
        else:
            return
        table.append(conformed_df, evolve=True, progress=progress)

    return write_each_batch_once(stream_df, table, write_batch, checkpoint, interval)


def profile_columns(table: Table) -> DataFrame:
    """Profile a typed table's source columns in one scan: data type, non-null and rescued counts, and numeric range."""

    def build_column_stats(field: StructField) -> Column:
        name = source_field_name(field.name)
        value = F.col(quoted(field.name))
        type_name = (
            "struct"
            if isinstance(field.dataType, MapType)
            else field.dataType.simpleString().partition("<")[0]
        )
        numeric_value = (
            value if isinstance(field.dataType, NumericType) else F.lit(None)
        )
        rescued_count = F.count_if(
            value.isNull() & F.array_contains(RESCUED_FIELDS, name)
        )
        min_max = F.min(numeric_value).cast("double"), F.max(numeric_value).cast(
            "double"
        )
        return F.struct(
            F.lit(name), F.lit(type_name), F.count(value), rescued_count, *min_max
        ).cast(stats_schema)

    stats_schema = (
        "struct<column_name:string,data_type:string,filled_rows:bigint,rescued_rows:bigint,"
        "min_number:double,max_number:double>"
    )
    column_stats = F.array(*map(build_column_stats, get_source_schema(table))).cast(
        f"array<{stats_schema}>"
    )
    return table.read().agg(column_stats.alias("columns")).select(F.inline("columns"))


def _evolve_schema(
    schema: StructType, new_fields: Mapping[str, DataType]
) -> StructType:
    return StructType(
        [
            *schema,
            *drift.columns_for_fields(
                new_fields,
                [*schema.names, *METADATA_COLUMNS, *RESERVED_NAMES, UNPARSABLE],
            ),
        ]
    )


def _read_csv_records(lines_df: DataFrame, csv: CsvFormat) -> DataFrame | None:
    """Read a batch's CSV files, grouped by header, into a ``record`` struct of strings plus lineage columns."""
    first_block_df = lines_df.where("file_block_start = 0").where(has_content("line"))
    first_block_df = first_block_df.withColumn("at", F.monotonically_increasing_id())
    headers_df = first_block_df.groupBy("file_path").agg(
        F.min_by("line", "at").alias("header")
    )

    def read_file_group(paths: list[str]) -> DataFrame:
        df = with_lineage(
            lines_df.sparkSession.read.options(**csv.read_options).csv(
                list(map(plain_path, paths))
            )
        )
        column_names = df.columns[: -len(LINEAGE_COLUMNS)]
        fields = (
            F.nullif(f"_{i}", F.lit("")).alias(name)
            for i, name in enumerate(column_names)
        )
        positional_df = df.toDF(
            *(f"_{i}" for i in range(len(column_names))), *LINEAGE_COLUMNS
        )
        return positional_df.select(F.struct(*fields).alias("record"), *LINEAGE_COLUMNS)

    group_dfs = [
        read_file_group(paths)
        for _, paths in sorted(
            headers_df.groupBy("header").agg(F.collect_list("file_path")).collect()
        )
    ]
    return (
        reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), group_dfs)
        if group_dfs
        else None
    )
