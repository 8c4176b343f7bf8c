"""Exactly-once file ingestion into bronze tables, with lineage and a rescued data column for schema mismatches."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from millrace.functions.text import has_content
from millrace.operators import drift
from millrace.operators.drift import RESCUED_DATA, RESCUED_FIELDS, UNPARSABLE
from millrace.operators.schemas import as_struct, text_schema, merge_schemas
from millrace.sources.delimited import CsvFormat
from millrace.sources.files import (
    JSON_LINE_OPTIONS,
    LINEAGE_SCHEMA,
    LINEAGE_COLUMNS,
    with_lineage,
)
from millrace.sources.folder import Folder
from millrace.streaming.sinks import append_to_table, write_each_batch_once
from millrace.tables import Table
from millrace.tables.audit import RESERVED_NAMES
from millrace.tables.table import Progress

METADATA_COLUMNS = (*LINEAGE_COLUMNS, RESCUED_DATA, RESCUED_FIELDS)
# CSV dialects for database exports, which must be read losslessly. Only the first can be split across tasks.
SPLITTABLE_CSV = CsvFormat(keep_empty=True)
EXPORT_CSV = CsvFormat(keep_empty=True, multiline=True)


def stream_files(
    spark: SparkSession,
    folder: str,
    file_format: str,
    schema: StructType | str,
    options: Mapping[str, str] | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Read the files under a folder as a stream, with at most ``max_files`` files per micro-batch.

    Files are tracked by path and read regardless of modification time. By default, Spark would
    silently skip a late-arriving file that is over a week older than the newest one.
    """
    read_options = {
        "recursiveFileLookup": "true",
        "maxFileAge": "36500d",
        **(options or {}),
    }
    if max_files:
        read_options["maxFilesPerTrigger"] = str(max_files)
    return spark.readStream.load(
        Folder(spark, folder).make().path, file_format, schema, **read_options
    )


def stream_lines(
    spark: SparkSession, folder: str, max_files: int | None = None
) -> DataFrame:
    """Stream the JSON Lines files under a folder as unparsed text in a ``line`` column."""
    return stream_files(
        spark, folder, "text", "line string", JSON_LINE_OPTIONS, max_files
    )


def ingest_files(
    source: str, file_format: str, table: Table, checkpoint: str, **options: object
) -> StreamingQuery | None:
    """Ingest new files from ``source``, passing ``options`` to :func:`ingest_json` or :func:`ingest_csv`."""
    loaders = {"json": ingest_json, "csv": ingest_csv}
    if file_format not in loaders:
        raise ValueError(
            f"cannot ingest {file_format!r} files; choose from {sorted(loaders)}"
        )
    return loaders[file_format](source, table, checkpoint, **options)


def ingest_json(
    source: str,
    table: Table,
    checkpoint: str,
    *,
    hints: StructType | str = "",
    evolve: bool = True,
    fold_case: bool = False,
    max_files: int | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Append one row per non-blank JSON line. ``hints`` declares the initial columns of a new table.

    With ``evolve``, each batch is first scanned for new fields, which are added as string columns in that
    same batch and persisted in the table schema. Columns absent from a batch add no parsing cost.
    Unknown fields and values with a type mismatch are kept in the rescued data column.
    """
    table.create(
        StructType(
            [*as_struct(hints), *as_struct(f"{LINEAGE_SCHEMA}, {RESCUED_DATA} string")]
        ),
        if_not_exists=True,
    )
    lines_df = with_lineage(stream_lines(table.spark, source, max_files)).where(
        has_content("line")
    )

    def write_batch(batch_df: DataFrame, progress: Progress) -> None:
        schema = get_source_schema(table)
        if evolve:
            batch_fields = drift.field_names(
                batch_df, "line", schema.names, fold_case=fold_case
            )
            new_columns = drift.new_column_names(
                batch_fields, [*schema.names, *METADATA_COLUMNS, *RESERVED_NAMES]
            )
            schema = StructType(
                [
                    *(field for field in schema if field.name in batch_fields),
                    *text_schema(new_columns),
                ]
            )
        conformed_df = drift.conform_json_to_schema(
            batch_df, "line", schema, fold_case=fold_case
        ).drop(RESCUED_FIELDS, UNPARSABLE)
        table.append(conformed_df, evolve=evolve, progress=progress)

    return write_each_batch_once(lines_df, table, write_batch, checkpoint, interval)


def ingest_csv(
    source: str,
    table: Table,
    checkpoint: str,
    *,
    hints: StructType | str = "",
    csv: CsvFormat = SPLITTABLE_CSV,
    max_files: int | None = None,
    interval: str | None = None,
) -> StreamingQuery | None:
    """Append CSV rows, reading columns as strings unless typed in ``hints``. Does nothing until a file arrives.

    The first header defines the column names. A later file with a different header fails the load to avoid
    misaligned columns. Malformed records are also kept in full in the rescued data column.
    """
    if table.exists():
        schema = get_source_schema(table)
    else:
        hint_schema = as_struct(hints)
        header_schema = text_schema(csv.header(table.spark, source))
        schema = StructType(
            [
                hint_schema[field.name] if field.name in hint_schema.names else field
                for field in header_schema
            ]
        )
    if not schema.names:
        return None
    options = {
        **csv.read_options,
        "enforceSchema": "false",
        "columnNameOfCorruptRecord": RESCUED_DATA,
    }
    stream_df = stream_files(
        table.spark,
        source,
        "csv",
        merge_schemas(schema, text_schema([RESCUED_DATA])),
        options,
        max_files,
    )
    return append_to_table(
        with_lineage(stream_df), table, checkpoint, interval=interval
    )


def get_source_schema(table: Table) -> StructType:
    """Return a bronze table's schema without the ingestion metadata columns."""
    return StructType(
        [
            field
            for field in table.version().definition.schema
            if field.name not in METADATA_COLUMNS
        ]
    )
