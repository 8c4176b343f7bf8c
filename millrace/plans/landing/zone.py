"""Read raw lines and build file inventories from the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.sources.datasets import load
from millrace.sources.delimited import CsvFormat
from millrace.sources.files import FileNameFn, read_binary, source_file

CSV_FOLDERS = {"flights": CsvFormat(","), "sales_csv": CsvFormat("|")}


def load_folder_lines(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Load file_name, line_no and line for all files in a landing zone folder."""
    return (
        load(spark, data_dir, "landing_lines")
        .where(F.col("folder") == folder)
        .drop("folder")
    )


def build_file_inventory(
    spark: SparkSession, folder: str, file_name_fn: FileNameFn = source_file
) -> DataFrame:
    """List each file under a folder with its size in bytes and SHA-256 checksum."""
    return read_binary(spark, folder, file_name_fn).selectExpr(
        "file_name", "length AS length_bytes", "sha2(content, 256) AS content_sha256"
    )
