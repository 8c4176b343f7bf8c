"""Streaming sinks with exactly-once guarantees across restarts.

By default, each function processes all available data and blocks until done. Given a trigger ``interval``
such as ``"4 seconds"``, it returns a running query immediately. The same checkpoint works for both modes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from millrace.functions.names import quote_qualified_name
from millrace.operators.changes import Insert, Update
from millrace.operators.quality import Rule
from millrace.session import limit_listing_parallelism, session_defaults
from millrace.tables import Table
from millrace.tables.table import Progress


def write_each_batch_once(
    stream_df: DataFrame,
    table: Table,
    write_batch: Callable[[DataFrame, Progress], object],
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``write_batch(batch_df, progress)`` for each micro-batch not yet committed to the table.

    ``write_batch`` must make a single commit to the table and include ``progress`` in it. Spark replays
    an interrupted batch on restart, and the recorded progress distinguishes replays from new batches.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stable for the lifetime of the checkpoint, so batch IDs are monotonic per query ID.
        progress_key = "stream " + batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if not table.latest().has_applied(progress_key, batch_id):
            write_batch(batch_df, {progress_key: batch_id})

    return _run(
        stream_df.sparkSession,
        stream_df.writeStream.foreachBatch(process_batch),
        checkpoint,
        interval,
    )


def append_to_table(
    stream_df: DataFrame,
    table: Table,
    checkpoint: str,
    *,
    prepare: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
    rules: Sequence[Rule] = (),
    interval: str | None = None,
) -> StreamingQuery:
    """Apply ``prepare`` to each batch of a stateless stream and append it to a table, creating the table if needed."""
    if not table.exists():
        table.create(prepare(stream_df).schema)

    def write_batch(batch_df: DataFrame, progress: Progress) -> None:
        table.append(prepare(batch_df), rules=rules, progress=progress)

    return write_each_batch_once(stream_df, table, write_batch, checkpoint, interval)


def append_to_folder(
    stream_df: DataFrame, folder: str, checkpoint: str, *, interval: str | None = None
) -> StreamingQuery:
    """Append any stream to a plain Parquet folder that downstream streams can read."""
    return _run(
        stream_df.sparkSession,
        stream_df.writeStream.format("parquet").option("path", folder),
        checkpoint,
        interval,
    )


def append_to_catalog_table(
    stream_df: DataFrame,
    table_name: str,
    folder: str,
    checkpoint: str,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Append any stream to a catalog table stored in ``folder``, which SQL queries and streams can read by name."""
    return _run(
        stream_df.sparkSession,
        stream_df.writeStream.option("path", folder),
        checkpoint,
        interval,
        table_name,
    )


def upsert_totals(
    totals_df: DataFrame,
    table: Table,
    keys: Sequence[str],
    checkpoint: str,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the groups updated by each batch of a streaming aggregation into a table. Replays are idempotent."""

    def process_batch(batch_df: DataFrame, _: int) -> None:
        table.merge(batch_df, keys, [Update(), Insert()], null_safe=True)

    return _run(
        totals_df.sparkSession,
        totals_df.writeStream.outputMode("update").foreachBatch(process_batch),
        checkpoint,
        interval,
    )


def overwrite_totals(
    totals_df: DataFrame, table: Table, checkpoint: str, *, interval: str | None = None
) -> StreamingQuery:
    """Overwrite a table with the complete result of a streaming aggregation after each batch.

    Use this for low-cardinality keys. Otherwise, see :func:`millrace.streaming.layers.aggregate_incremental`.
    """
    table.create(totals_df.schema, if_not_exists=True)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        table.overwrite(batch_df.hint("rebalance"))

    writer = totals_df.writeStream.outputMode("complete").foreachBatch(process_batch)
    return _run(totals_df.sparkSession, writer, checkpoint, interval)


def _run(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    interval: str | None,
    table_name: str | None = None,
) -> StreamingQuery:
    defaults = {
        # State partitions cannot be coalesced later, so match the cluster's parallelism from the start.
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        # Parsing costs far more than opening. At the 4 MB default, many small files push large ones into one task.
        "spark.sql.files.openCostInBytes": "256KB",
        # The JVM does not JIT-compile methods above this size, which parsing a line into a dozen columns exceeds.
        "spark.sql.codegen.hugeMethodLimit": "8000",
    }
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with session_defaults(spark, defaults), limit_listing_parallelism(spark):
        writer = writer.option("checkpointLocation", checkpoint).trigger(**trigger)
        query = (
            writer.toTable(quote_qualified_name(table_name), "parquet")
            if table_name
            else writer.start()
        )
        if not interval:
            # Wait inside the context: the file source reads this session's config on every batch, not the query's copy.
            query.awaitTermination()
    return query
