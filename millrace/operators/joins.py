"""Equi-joins that handle key skew on either side.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, and never
splits a full outer join. It does not help with a join against an aggregate, the usual case here. These
joins broadcast a side that is small enough and otherwise salt only the skewed keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, VariantType

from millrace.functions.names import all_not_null_sql, quote_identifiers, quoted
from millrace.operators.sizing import (
    SkewedKeys,
    KeyDistribution,
    fits_broadcast,
    heavy_keys,
)


def balanced_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    right_unique: bool = False,
    left_keys: KeyDistribution | None = None,
    right_keys: KeyDistribution | None = None,
) -> DataFrame:
    """Perform a skew-aware inner, left, right or full join on shared key columns. Put the smaller side on the right.

    Each key column appears once in the result. ``null_safe`` lets null keys match each other. ``right_unique``
    declares that the right side has no duplicate keys, which skips skew detection there. Skew detection
    evaluates a side's keys, so pass ``left_keys`` or ``right_keys`` for a side that is more than a simple scan.
    """
    if how == "right":
        return balanced_join(
            right,
            left,
            keys,
            "left",
            null_safe=null_safe,
            left_keys=right_keys,
            right_keys=left_keys,
        )
    if how == "full":
        skew_hints = {
            "right_unique": right_unique,
            "left_keys": left_keys,
            "right_keys": right_keys,
        }
        left_joined = balanced_join(
            left, right, keys, "left", null_safe=null_safe, **skew_hints
        )
        return left_joined.unionByName(
            anti_join(right, left, keys, null_safe=null_safe), allowMissingColumns=True
        )
    if how not in ("inner", "left"):
        raise ValueError(f"unknown join type: {how}")
    if fits_broadcast(right):
        return plain_join(left, F.broadcast(right), keys, how, null_safe)
    if not null_safe:
        right = right.where(all_not_null_sql(keys))

    hash_columns = comparable_keys(left, right, keys)
    heavy_left = (left_keys or KeyDistribution(left)).heavy(hash_columns)
    heavy_right = (
        None
        if right_unique
        else (right_keys or KeyDistribution(right)).heavy(hash_columns)
    )
    if how == "left" and heavy_right:
        # Each replica of a left row sees only one salt bucket, so finding unmatched rows needs a separate anti join.
        matched = salted_join(
            left, right, keys, "inner", null_safe, heavy_left, heavy_right
        )
        return matched.unionByName(
            anti_join(left, right, keys, null_safe=null_safe), allowMissingColumns=True
        )
    return salted_join(left, right, keys, how, null_safe, heavy_left, heavy_right)


def semi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], *, null_safe: bool = False
) -> DataFrame:
    """Return the rows of ``left`` whose key exists in ``right``, preserving duplicates."""
    return _filter_by_keys(left, right, keys, "left_semi", null_safe)


def anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], *, null_safe: bool = False
) -> DataFrame:
    """Return the rows of ``left`` whose key does not exist in ``right``, preserving duplicates."""
    return _filter_by_keys(left, right, keys, "left_anti", null_safe)


def cross_join_axis(df: DataFrame, axis: DataFrame) -> DataFrame:
    """Cross join with a report axis to produce every cell, including empty ones. A small enough axis is broadcast."""
    return df.crossJoin(
        F.broadcast(axis) if fits_broadcast(axis) else axis.hint("shuffle_replicate_nl")
    )


def plain_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    """Join without skew handling, for inputs known to be evenly distributed. Only the left key columns are kept."""
    right_aliases = {key: f"_partner_{index}" for index, key in enumerate(keys)}
    equality_op = "<=>" if null_safe else "="
    condition = " AND ".join(
        f"{quoted(key)} {equality_op} {alias}" for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), F.expr(condition), how
    ).drop(*right_aliases.values())


def comparable_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> list[Column]:
    """Cast the join keys to the common types of both sides, so that equal keys have equal hashes."""
    common_schema = (
        left.select(quote_identifiers(keys))
        .union(right.select(quote_identifiers(keys)))
        .schema
    )
    return [F.col(quoted(field.name)).cast(field.dataType) for field in common_schema]


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: bool = False,
    heavy_left: SkewedKeys | None = None,
    heavy_right: SkewedKeys | None = None,
) -> DataFrame:
    """Join after salting each side's skewed keys and replicating the other side's matching rows for every salt."""
    salt_columns = []
    if heavy_left:
        salt_columns.append("_left_piece")
        left = _add_salt(left, heavy_left, salt_columns[-1])
        right = _replicate_for_salts(right, heavy_left, salt_columns[-1])
    if heavy_right:
        salt_columns.append("_right_piece")
        left = _replicate_for_salts(left, heavy_right, salt_columns[-1])
        right = _add_salt(right, heavy_right, salt_columns[-1])
    return plain_join(left, right, [*keys, *salt_columns], how, null_safe).drop(
        *salt_columns
    )


def _filter_by_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    right_keys_df = right.select(quote_identifiers(keys))
    if fits_broadcast(right_keys_df):
        return plain_join(left, F.broadcast(right_keys_df), keys, how, null_safe)
    left_keys_df = left.select(quote_identifiers(keys))
    if fits_broadcast(left_keys_df):
        # Scan the large side without shuffling it. The matches are a subset of the left keys, so they fit a broadcast.
        matched_keys_df = plain_join(
            right_keys_df, F.broadcast(left_keys_df), keys, "left_semi", null_safe
        ).distinct()
        return plain_join(left, F.broadcast(matched_keys_df), keys, how, null_safe)
    skewed_keys = heavy_keys(left, comparable_keys(left, right, keys))
    return salted_join(
        left, right_keys_df.distinct(), keys, how, null_safe, skewed_keys
    )


def _add_salt(df: DataFrame, skewed_keys: SkewedKeys, salt_column: str) -> DataFrame:
    # Salts must be deterministic across task retries, so they cannot depend on randomness or row order.
    # Including the partition ID spreads exact duplicate rows across salts.
    hashable_columns = [
        f.name
        for f in df.schema
        if isinstance(f.dataType, AtomicType) and f.dataType != VariantType()
    ]
    salt = F.pmod(
        F.hash(F.spark_partition_id(), *quote_identifiers(hashable_columns)),
        skewed_keys.pieces,
    )
    return df.withColumn(salt_column, F.when(skewed_keys.is_heavy, salt).otherwise(0))


def _replicate_for_salts(
    df: DataFrame, skewed_keys: SkewedKeys, salt_column: str
) -> DataFrame:
    max_salt = F.when(skewed_keys.is_heavy, skewed_keys.pieces - 1).otherwise(0)
    return df.withColumn(salt_column, F.explode(F.sequence(F.lit(0), max_salt)))
