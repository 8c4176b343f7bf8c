"""Temporary storage for a job's intermediate tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from millrace.session import make_scratch_path, get_scratch_root, session_defaults
from millrace.sources.folder import Folder

# Materializing a table truncates the lineage, so its shuffle files can be deleted without waiting for garbage collection.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class ScratchSpace:
    """Context manager for temporary tables in shared scratch storage. They survive executor loss and are deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = Folder(spark, get_scratch_root(spark))
        self._paths: list[str] = []

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        for path in self._paths:
            self._folder.discard(path)

    def path(self, prefix: str = "stage") -> str:
        """Reserve a unique directory that is deleted on exit."""
        self._paths.append(self._folder.reserve(prefix))
        return self._paths[-1]

    def store(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Materialize ``df`` for reuse within the ``with`` block."""
        return self._written(df, self.path(), partition_by)

    def result(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` to a table that is kept after the ``with`` block exits."""
        return self._written(df, make_scratch_path(self._spark, "result"), ())

    def _written(
        self, df: DataFrame, path: str, partition_by: Sequence[str]
    ) -> DataFrame:
        with session_defaults(self._spark, _SHUFFLE_CLEANUP_SETTINGS):
            df.write.parquet(path, partitionBy=list(partition_by))
        return self._spark.read.schema(df.schema).parquet(path)
