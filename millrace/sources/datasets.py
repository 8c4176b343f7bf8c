"""Utilities for reading named Parquet datasets and creating small inline tables."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def get_dataset_path(data_dir: str, name: str) -> str:
    """Return the path of a dataset, which may be a file or a folder."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet dataset as a batch DataFrame."""
    return spark.read.parquet(get_dataset_path(data_dir, name))


def load_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet dataset as a streaming DataFrame."""
    # The streaming file source rejects a single-file path, but accepts a glob that matches only that file.
    return spark.readStream.schema(load(spark, data_dir, name).schema).parquet(
        get_dataset_path(data_dir, f"{{{name}}}")
    )


def create_inline_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a job report, from a query plan literal so no Python worker is needed."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows], default=str
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(
            F.from_json(F.lit(rows_json), ArrayType(struct_type), {"mode": "FAILFAST"})
        )
    )
