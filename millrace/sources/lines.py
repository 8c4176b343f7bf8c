"""Utilities for processing text files as a DataFrame of numbered lines: file_name, line_no and line.

Spark's readers do not expose line numbers, so jobs that need them use this representation.
"""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.text import has_content
from millrace.operators.joins import balanced_join
from millrace.operators.nested import expand_struct
from millrace.operators.sequences import with_row_number
from millrace.operators.sizing import KeyDistribution, measured, ensure_min_parallelism
from millrace.session import stored
from millrace.sources.delimited import CsvFormat
from millrace.sources.files import FileNameFn, read_files, decode_uri
from millrace.sources.folder import Folder


def read_lines(
    spark: SparkSession, folder: str, file_name_fn: FileNameFn | None = None
) -> DataFrame:
    """Read text files and number each file's lines from 1, even when a file is split across tasks.

    By default, file_name is the path relative to the folder. Files that ``file_name_fn`` maps to the same
    name are treated as parts of one file, ordered by path length and then by path.
    """
    path = F.col("_metadata.file_path")
    depth = len(urlsplit(Folder(spark, folder).path).path.strip("/").split("/"))
    relative_path = decode_uri(
        F.regexp_replace(path, f"^[^/]*(?://[^/]*)?(?:/[^/]+){{0,{depth}}}/", "")
    )
    lines_df = read_files(spark, folder, "text").select(
        (file_name_fn() if file_name_fn else relative_path).alias("file_name"),
        path.alias("part"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("arrival"),
        F.col("value").alias("line"),
    )
    numbered_df = with_row_number(
        lines_df,
        [F.length("part"), "part", "block", "arrival"],
        "line_no",
        groups=["file_name"],
    )
    return numbered_df.select("file_name", "line_no", "line")


def headers(lines_df: DataFrame) -> DataFrame:
    """Materialize one row per file in one pass: file_name, line_count, and the first line as header_no and header."""
    return stored(
        _aggregate_by_file(lines_df, F.min_by("line", "line_no").alias("header"))
    )


def drop_headers(lines_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Drop each file's first line, and join in any ``files_df`` columns beyond those returned by :func:`headers`."""
    key_distribution = KeyDistribution(files_df, "line_count")
    headers_df = files_df.drop("line_count", "header")
    joined_df = balanced_join(
        ensure_min_parallelism(lines_df),
        headers_df,
        ["file_name"],
        right_unique=True,
        left_keys=key_distribution,
    )
    return joined_df.where("line_no > header_no").drop("header_no")


def data_lines(lines_df: DataFrame) -> DataFrame:
    """Filter out headers and blank lines."""
    return drop_headers(lines_df, measured(_aggregate_by_file(lines_df))).where(
        has_content("line")
    )


def skip_rows(lines_df: DataFrame, num_rows: int) -> DataFrame:
    """Number each file's data lines as row_no and skip the first ``num_rows`` of each file."""
    files_df = measured(_aggregate_by_file(lines_df))
    data_df = drop_headers(lines_df, files_df).where(has_content("line"))
    numbered_df = with_row_number(
        data_df,
        ["line_no"],
        "row_no",
        ["file_name"],
        KeyDistribution(files_df, "line_count"),
    )
    return numbered_df.where(F.col("row_no") > num_rows)


def drop_row_range(lines_df: DataFrame, first_row: int, last_row: int) -> DataFrame:
    """Number data lines as row_no across all files in file name order, and drop the given inclusive range."""
    numbered_df = with_row_number(
        data_lines(lines_df), ["file_name", "line_no"], "row_no"
    )
    return numbered_df.where(~F.col("row_no").between(first_row, last_row))


def parse_lines(
    lines_df: DataFrame, csv: CsvFormat, schema: str, *keep_columns: str
) -> DataFrame:
    """Parse each line as CSV and return ``keep_columns`` followed by the typed fields."""
    return expand_struct(lines_df, csv.parse("line", schema), *keep_columns)


def _aggregate_by_file(lines_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    return lines_df.groupBy("file_name").agg(
        F.count("*").alias("line_count"),
        F.min("line_no").alias("header_no"),
        *extra_aggs,
    )
