"""Stateful stream-stream joins that emit matches as soon as both sides have arrived."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import comparable_keys, salted_join
from millrace.operators.sizing import SkewedKeys, heavy_keys
from millrace.sources.ledger import Ledger


def join_streams(
    large_df: DataFrame,
    small_df: DataFrame,
    keys: Sequence[str],
    sample_df: DataFrame,
    checkpoint: str,
) -> DataFrame:
    """Inner join two streams without a watermark, retaining both in the state store indefinitely.

    Join keys that are skewed in ``sample_df``, a batch representative of ``large_df``, are salted across
    state partitions. State cannot be repartitioned, so the salting configuration is computed once and stored
    with the checkpoint. For long histories, prefer :func:`millrace.streaming.layers.join_incremental`.
    """
    key_columns = comparable_keys(large_df, small_df, keys)
    skew_ledger = Ledger(
        large_df.sparkSession,
        f"{checkpoint}/heavy_keys",
        "hashes array<bigint>, pieces int",
    )
    if not skew_ledger.last():
        detected_skew = heavy_keys(sample_df, key_columns)
        skew_ledger.add(
            hashes=detected_skew.hashes if detected_skew else [],
            pieces=detected_skew.pieces if detected_skew else 1,
        )
    salt_config = skew_ledger.last()
    skewed_keys = (
        SkewedKeys(
            F.xxhash64(*key_columns),
            tuple(salt_config["hashes"]),
            salt_config["pieces"],
        )
        if salt_config["hashes"]
        else None
    )
    return salted_join(large_df, small_df, keys, "inner", heavy_left=skewed_keys)
