"""Ingestion of product catalogs, stored as one multiline JSON document per file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from millrace.operators.nested import flatten
from millrace.operators.schemas import text_schema
from millrace.sources.files import (
    FileNameFn,
    read_documents,
    read_json_lines,
    source_file,
    write_json_lines,
)

CATALOG_SCHEMA = (
    "feed struct<source:string,page:bigint>, "
    "products array<struct<id:bigint,title:string,brand:string,price:double,description:string,"
    "size:struct<width:bigint,height:bigint>,tags:array<string>,images:array<string>>>"
)


def read_catalogs(
    spark: SparkSession, pattern: str, file_name_fn: FileNameFn = source_file
) -> DataFrame:
    """Read the files matching ``pattern`` into one row per parsable document: file_name, feed and products."""
    return read_documents(
        spark, pattern, StructType.fromDDL(CATALOG_SCHEMA), file_name_fn
    )


def split_into_json_lines(
    spark: SparkSession,
    pattern: str,
    output_dir: str,
    file_name_fn: FileNameFn = source_file,
) -> DataFrame:
    """Write one JSON Lines record per product to a new folder, then read the records back.

    Unlike multiline JSON, JSON Lines files are splittable. A document without products yields one record
    with null product fields.
    """
    products = read_catalogs(spark, pattern, file_name_fn).select(
        "file_name", F.inline_outer("products")
    )
    write_json_lines(products, output_dir)
    return read_json_lines(spark, output_dir, products.schema)


def extract_product_fields(
    spark: SparkSession, pattern: str, keys: Sequence[str]
) -> DataFrame:
    """Extract the given top-level fields of each product as strings. All other fields are skipped during parsing."""
    schema = StructType().add("products", ArrayType(text_schema(keys)))
    return read_documents(spark, pattern, schema).select(F.inline("products"))


def flatten_catalogs(spark: SparkSession, pattern: str) -> DataFrame:
    """Flatten catalogs to one row per document, product, tag and image, with a top-level column per nested field."""
    return flatten(read_catalogs(spark, pattern).drop("file_name"))
