"""Null-safe INTERSECT and EXCEPT over whole rows, including nested values.

Spark plans both as joins, which send every duplicate of a row to the same task. These operators deduplicate
before the shuffle. ``left.union(right).distinct()`` already does so, so UNION needs no replacement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.names import quote_identifiers
from millrace.operators.joins import semi_join
from millrace.operators.sizing import fits_broadcast


def intersect_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows of ``left`` that are also in ``right``. Pass the smaller input as ``left``."""
    return _flag_membership(left, right).where("_in_right").drop("_in_right")


def except_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows of ``left`` that are not in ``right``."""
    return _flag_membership(left, right).where("NOT _in_right").drop("_in_right")


def _flag_membership(left: DataFrame, right: DataFrame) -> DataFrame:
    columns = quote_identifiers(left.columns)
    right = right.select(columns)
    row_hash = F.xxhash64(*columns).alias("_fingerprint")
    left_hashes = left.select(row_hash)
    if (
        left.dtypes == right.dtypes
        and not fits_broadcast(right)
        and fits_broadcast(left_hashes)
    ):
        # Prefilter by row hash to shuffle only candidate matches; the final comparison is still exact.
        right = semi_join(
            right.select("*", row_hash), left_hashes, ["_fingerprint"]
        ).select(columns)
    union_df = left.selectExpr("*", "true AS _is_left").union(
        right.selectExpr("*", "false AS _is_left")
    )
    membership_df = union_df.groupBy(columns).agg(
        F.expr("any(_is_left) AS _in_left"), F.expr("any(NOT _is_left) AS _in_right")
    )
    return membership_df.where("_in_left").drop("_in_left")
