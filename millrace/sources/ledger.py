"""Small append-only audit tables."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.session import limit_listing_parallelism
from millrace.sources.datasets import create_inline_table
from millrace.sources.folder import Folder


class Ledger:
    """A Parquet table partitioned by each row's zero-based sequence number. Concurrent writers are not supported."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        columns: str,
        sequence_column: str = "entry_no",
    ):
        self._spark = spark
        self._folder = Folder(spark, location)
        self._number = sequence_column
        self._schema = f"{sequence_column} bigint, {columns}"
        self._last: dict[str, Any] | None = None

    def __len__(self) -> int:
        last_row = self.last()
        return last_row[self._number] + 1 if last_row else 0

    def rows(self) -> DataFrame:
        """Return all rows, with the sequence number as the first column."""
        with limit_listing_parallelism(self._spark):
            df = self._spark.read.schema(self._schema).parquet(
                *([self._folder.path] if self._has(0) else [])
            )
        return df.selectExpr(self._number, f"* EXCEPT ({self._number})")

    def last(self) -> dict[str, Any] | None:
        """Return the latest row, or None if the table is empty. The result is cached until a newer row exists."""
        if self._has(self._last[self._number] + 1 if self._last else 0):
            self._last = self.rows().orderBy(F.desc(self._number)).first().asDict()
        return self._last

    def add(self, **values: Any) -> None:
        """Append a row with the next sequence number."""
        row = {**values, self._number: len(self)}
        ordered_values = [row[name] for name in StructType.fromDDL(self._schema).names]
        create_inline_table(self._spark, [ordered_values], self._schema).write.parquet(
            self._folder.path, "append", self._number
        )
        self._last = row

    def _has(self, sequence_number: int) -> bool:
        return self._folder.has(f"{self._number}={sequence_number}")
