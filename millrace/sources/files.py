"""Raw file I/O for binary files, JSON documents and JSON Lines, plus source file lineage."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions.json import parse_object
from millrace.session import limit_listing_parallelism

LINEAGE_SCHEMA = "receipt_time timestamp, source_file string, source_path string"
LINEAGE_COLUMNS = ("receipt_time", "source_file", "source_path")

# Builds the expression that derives a row's file name from a scan's ``_metadata`` column.
FileNameFn = Callable[[], Column]

# A carriage return is valid whitespace in JSON, so split records on line feeds only.
JSON_LINE_OPTIONS = {"lineSep": "\n"}


def source_file() -> Column:
    """Return the base name of each row's source file."""
    return decode_uri(F.col("_metadata.file_name"))


def decode_uri(uri: Column) -> Column:
    """Percent-decode a file URI or URI component without converting ``+`` to a space."""
    decoded = F.try_url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    return F.when(uri.contains("%"), decoded).otherwise(uri)


def with_lineage(df: DataFrame) -> DataFrame:
    """Add the load time and the source file's name and path to a batch or streaming file scan."""
    values = (F.current_timestamp(), source_file(), F.col("_metadata.file_path"))
    return df.select(
        "*",
        *[
            value.alias(name)
            for name, value in zip(LINEAGE_COLUMNS, values, strict=True)
        ],
    )


def read_files(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType | str | None = None,
    **options: str,
) -> DataFrame:
    """Recursively read the files under a folder or glob pattern."""
    with limit_listing_parallelism(spark):
        return spark.read.load(
            path, file_format, schema, recursiveFileLookup=True, **options
        )


def read_binary(
    spark: SparkSession, folder: str, file_name_fn: FileNameFn = source_file
) -> DataFrame:
    """Read each file under a folder as one row: file_name, path, modificationTime, length and content."""
    return read_files(spark, folder, "binaryFile").select(
        file_name_fn().alias("file_name"), "*"
    )


def read_documents(
    spark: SparkSession,
    pattern: str,
    schema: StructType,
    file_name_fn: FileNameFn = source_file,
) -> DataFrame:
    """Return one row, with its file_name, per file containing a complete (possibly multiline) JSON object."""
    raw_df = read_files(spark, pattern, "text", wholetext="true")
    parsed = F.array_compact(F.array(parse_object("value", schema)))
    return raw_df.select(file_name_fn().alias("file_name"), F.inline(parsed))


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read JSON Lines files. If no schema is given, Spark infers one at the cost of an extra pass."""
    return read_files(spark, path, "json", schema)


def write_json_lines(df: DataFrame, folder: str) -> None:
    """Write a DataFrame to a new folder as evenly sized JSON Lines files."""
    df.hint("rebalance").write.json(folder, ignoreNullFields=False)
