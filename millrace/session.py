"""Helpers for Spark sessions, their configuration, and scratch space on the cluster's shared storage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Keep streaming state on executor disks so it is not limited by heap size.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    app_name: str = "millrace", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Results do not depend on these settings."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Like :func:`session_settings`, but apply only the settings that are not already set on the session."""
    return session_settings(
        spark,
        {
            key: value
            for key, value in settings.items()
            if spark.conf.get(key, None) is None
        },
    )


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit parallel file listing to one task per core instead of one per directory."""
    cores = str(spark.sparkContext.defaultParallelism)
    return session_defaults(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": cores}
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def make_unique_name(prefix: str) -> str:
    """Generate a name that is unique across runs and valid for a directory or catalog object."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def get_scratch_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave that unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = _get_local_scratch_root()
    return root.rstrip("/")


@cache
def _get_local_scratch_root() -> str:
    return f"file:{tempfile.mkdtemp(prefix='millrace-')}"


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared scratch directory."""
    return f"{get_scratch_root(spark)}/{make_unique_name(prefix)}"


def stored(df: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``df`` to shared storage and read it back.

    The result survives executor loss, has a known size, and returns the same rows on every read.
    """
    path = path or make_scratch_path(df.sparkSession, "stage")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
