"""Tumbling-window stream aggregations, finalized once the watermark passes the end of each window."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.functions.names import quote_identifiers, quoted
from millrace.session import session_settings
from millrace.streaming.sinks import append_to_folder

# Spark's watermark starts in 1970 and would silently drop earlier rows, so event times are shifted forward.
_EPOCH_OFFSET_SECONDS = 1e11


def aggregate_tumbling_windows(
    stream_df: DataFrame,
    time_col: str,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
    *,
    seconds: int,
    lateness: str,
) -> DataFrame:
    """Aggregate by key over epoch-aligned tumbling windows of ``seconds``, each identified by ``end_time``."""
    offset_micros = seconds * math.ceil(_EPOCH_OFFSET_SECONDS / seconds) * 1_000_000
    return (
        stream_df.withColumn(
            "_time", F.timestamp_micros(F.unix_micros(quoted(time_col)) + offset_micros)
        )
        .withWatermark("_time", lateness)
        .groupBy(
            *quote_identifiers(keys),
            F.window("_time", f"{seconds} seconds").alias("end_time"),
        )
        .agg(*agg_exprs)
        .withColumn(
            "end_time",
            F.timestamp_micros(F.unix_micros("end_time.end") - offset_micros),
        )
    )


def append_closed_windows(
    windowed_df: DataFrame,
    output_path: str,
    checkpoint: str,
    *,
    interval: str | None = None,
    more_to_come: bool = False,
) -> StreamingQuery:
    """Append each window from :func:`aggregate_tumbling_windows` once, when it closes, and evict its state.

    Late rows are identified using the watermark from the previous micro-batch. By default Spark would use an
    older watermark for back-to-back batches, which makes results timing-dependent. When processing a backlog,
    set ``more_to_come`` to skip the no-data micro-batch and let the next batch close the windows instead.
    """
    settings = {
        "spark.sql.streaming.statefulOperator.allowMultiple": "false",
        "spark.sql.streaming.noDataMicroBatches.enabled": str(not more_to_come).lower(),
    }
    with session_settings(windowed_df.sparkSession, settings):
        return append_to_folder(windowed_df, output_path, checkpoint, interval=interval)
