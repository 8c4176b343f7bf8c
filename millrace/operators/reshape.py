"""Group, pivot and unpivot operators. All aggregate before the shuffle, so skewed keys add no extra cost."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from millrace.functions.names import (
    all_not_null_sql,
    quote_identifiers,
    quoted,
    sql_text,
)


def max_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key with each other column's greatest non-null value, which may come from different rows."""
    value_columns = quote_identifiers(name for name in df.columns if name not in keys)
    if not value_columns:
        return df.distinct()
    return df.groupBy(quote_identifiers(keys)).agg(
        *[F.expr(f"max({column}) AS {column}") for column in value_columns]
    )


def pivot_sum(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    pivot_values: Mapping[str, str],
    amount: str,
) -> DataFrame:
    """Pivot on ``column`` and sum ``amount`` per key. ``pivot_values`` maps output column names to string values.

    Cells with no matching rows are null. This needs one shuffle, whereas ``GroupedData.pivot`` needs two.
    """
    sums = [
        F.expr(
            f"sum({amount}) FILTER (WHERE {quoted(column)} = {sql_text(value)}) AS {quoted(name)}"
        )
        for name, value in pivot_values.items()
    ]
    return df.groupBy(quote_identifiers(keys)).agg(*sums)


def pivot_count(
    df: DataFrame, keys: Sequence[str], column: str, pivot_values: Sequence[str]
) -> DataFrame:
    """Pivot on ``column`` and count rows per key for each pivot value. Cells with no matching rows are null."""
    return pivot_sum(df, keys, column, {value: value for value in pivot_values}, "1")


def count_values_across_columns(
    df: DataFrame, columns: Sequence[str], value_name: str, count_name: str
) -> DataFrame:
    """Unpivot the columns in a single scan and count the occurrences of each non-null value."""
    unpivoted = df.unpivot([], quote_identifiers(columns), "_column", value_name).where(
        all_not_null_sql([value_name])
    )
    return unpivoted.groupBy(quoted(value_name)).agg(F.count("*").alias(count_name))


def group_by_unordered_pair(
    df: DataFrame, column_a: str, column_b: str, aliases: tuple[str, str]
) -> GroupedData:
    """Group by the least and greatest of two columns. If one is null, both grouping keys take the other's value."""
    pair_columns = quote_identifiers([column_a, column_b])
    return df.groupBy(
        F.least(*pair_columns).alias(aliases[0]),
        F.greatest(*pair_columns).alias(aliases[1]),
    )
