"""DataFrame size estimation and key skew detection."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from millrace.scratch import ScratchSpace
from millrace.session import (
    make_scratch_path,
    session_settings,
    get_shuffle_partitions,
    stored,
)

SKEWED_KEY_MIN_ROWS_CONF = "spark.millrace.heavyKey.minRows"
_DEFAULT_MIN_ROWS = "10000"
_MIN_SAMPLE_OCCURRENCES = 100
_MIN_SPLIT_BYTES = 4 * 1024 * 1024
_SMALL_BROADCAST_BYTES = 256 * 1024


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, derived from file sizes. Does not trigger a Spark job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the input is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def limit_broadcast_threshold(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily restrict automatic broadcast joins to tiny inputs. A lower session threshold still applies.

    Every broadcast passes through the driver, which becomes expensive in a step that runs repeatedly.
    """
    threshold = min(spark._jconf.autoBroadcastJoinThreshold(), _SMALL_BROADCAST_BYTES)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": str(threshold),
        # AQE may have its own threshold, below which it would switch to a broadcast join after the shuffle.
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    return session_settings(spark, settings)


def measured(summary: DataFrame) -> DataFrame:
    """Materialize an aggregate for an accurate size estimate, unless it already fits the broadcast threshold.

    The optimizer assumes an aggregate is as large as its input. Knowing the actual size lets a join broadcast
    it and avoid shuffling the other side. Scratch space is required regardless of size, so that a job
    without it also fails on small test data.
    """
    path = make_scratch_path(summary.sparkSession, "stage")
    return summary if fits_broadcast(summary) else stored(summary, path)


def ensure_min_parallelism(df: DataFrame, selectivity: float = 1.0) -> DataFrame:
    """Repartition an input with too few splits to use every core, ahead of expensive per-row work.

    Large inputs already have enough splits and are returned unchanged, as are tiny inputs and streams.
    ``selectivity`` is the fraction of rows that pass the input's filters, which the optimizer does not know.
    """
    if df.isStreaming:
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df) * selectivity
    if not _SMALL_BROADCAST_BYTES < size_bytes < num_cores * _MIN_SPLIT_BYTES / 2:
        return df
    return df.repartition(
        min(num_cores, math.ceil(size_bytes / _SMALL_BROADCAST_BYTES))
    )


@contextmanager
def computed_once(df: DataFrame) -> Iterator[DataFrame]:
    """Yield a DataFrame that is cheap to read repeatedly and returns the same rows each time.

    A large or nondeterministic input is materialized until the context exits, which also gives its actual size.
    """
    with ScratchSpace(df.sparkSession) as scratch:
        can_recompute = (
            fits_broadcast(df)
            and df._jdf.queryExecution().optimizedPlan().deterministic()
        )
        yield df if can_recompute else scratch.store(df)


@dataclass(frozen=True)
class SkewedKeys:
    """Keys with too many rows for one task, and the number of buckets to split each into.

    Keys are identified by their 64-bit hash.
    """

    key_hash: Column
    hashes: tuple[int, ...]
    pieces: int

    @property
    def is_heavy(self) -> Column:
        """A predicate that is true for rows with a skewed key. Never evaluates to null."""
        return self.key_hash.isin(*self.hashes)


@dataclass(frozen=True)
class KeyDistribution:
    """A cheap proxy for an expensive input's key distribution, such as its base table or a materialized aggregate.

    Rows are weighted by the ``count`` column if one is given, and otherwise count once each.
    """

    rows: DataFrame
    count: str | None = None

    def heavy(self, keys: Sequence[Column | str]) -> SkewedKeys | None:
        """Detect skewed keys in this distribution. See :func:`heavy_keys`."""
        return heavy_keys(self.rows, keys, self.count)


def heavy_keys(
    df: DataFrame, keys: Sequence[Column | str], count_column: str | None = None
) -> SkewedKeys | None:
    """Return the skewed keys, which exceed half the rows of an average shuffle partition, or None if there are none.

    The number of skewed keys is always less than twice the shuffle partition count, regardless of input size.
    Key frequencies are summed from ``count_column`` if given, or else estimated from a sample. They affect
    only how rows are partitioned, so results do not depend on the estimate.
    """
    spark = df.sparkSession
    max_skewed_keys = 2 * get_shuffle_partitions(spark)
    key_hash = F.xxhash64(*keys)
    min_rows = int(spark.conf.get(SKEWED_KEY_MIN_ROWS_CONF, _DEFAULT_MIN_ROWS))
    fraction = 1.0 if count_column else min(1.0, _MIN_SAMPLE_OCCURRENCES / min_rows)
    observation = Observation()
    sampled_df = df.select(
        key_hash.alias("key"), F.expr(count_column or "1").alias("rows")
    ).sample(fraction, seed=0)
    key_counts = sampled_df.groupBy("key").agg(F.sum("rows").alias("rows"))
    # Each task returns its own top keys, so filter out infrequent keys on the executors after observing the total.
    candidates = key_counts.observe(observation, F.sum("rows").alias("rows")).where(
        F.col("rows") > min_rows * fraction
    )
    top_keys = candidates.orderBy(F.desc("rows")).limit(max_skewed_keys).collect()
    if not top_keys:
        return None
    skew_threshold = observation.get["rows"] / max_skewed_keys
    hashes = tuple(row.key for row in top_keys if row.rows > skew_threshold)
    return (
        SkewedKeys(key_hash, hashes, 2 * math.ceil(top_keys[0].rows / skew_threshold))
        if hashes
        else None
    )
