"""Data profiling: null counts, distinct counts and row previews."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from millrace.functions.names import (
    all_not_null_sql,
    quote_identifiers,
    quoted,
    sql_text,
)

# 2^14 retained hashes per column give a standard error of 0.8 percent, and exact counts below that many values.
SKETCH_BITS = 14


def null_profile(df: DataFrame) -> DataFrame:
    """Return total_rows, non_null_rows and null_rows for each column, plus the table-wide all_null_rows count."""
    all_null = " AND ".join(
        f"{column} IS NULL" for column in quote_identifiers(df.columns)
    )
    metrics = {
        name: {
            "total_rows": "count(*)",
            "non_null_rows": f"count({quoted(name)})",
            "null_rows": f"count(*) - count({quoted(name)})",
            "all_null_rows": f"count_if({all_null})",
        }
        for name in df.columns
    }
    return _build_profile(df, "column_name", metrics)


def distinct_profile(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Return the exact total_count and distinct_count of non-null values for each named SQL expression.

    The table is scanned once, and partial aggregation deduplicates values before the shuffle.
    """
    values_df = df.selectExpr(
        [
            f"{expr} AS _subject_{index}"
            for index, expr in enumerate(expressions.values())
        ]
    )
    metrics = {
        name: {
            "total_count": f"count(_subject_{index})",
            "distinct_count": f"count(DISTINCT _subject_{index})",
        }
        for index, name in enumerate(expressions)
    }
    return _build_profile(values_df, "subject", metrics)


def composite_key_sql(columns: Sequence[str], required: Sequence[str] = ()) -> str:
    """Build SQL for a composite key that is null if any ``required`` column is null. Null fields compare equal."""
    return f"IF({all_not_null_sql(required)}, struct({', '.join(quote_identifiers(columns))}), NULL)"


def estimated_distinct_profile(df: DataFrame) -> DataFrame:
    """Return the exact non_null_rows and a distinct_estimate for each atomic column, shuffling only sketches.

    A theta sketch depends only on the set of values, so row order and duplicates do not affect it.
    """

    def build_metrics(column: str) -> dict[str, str]:
        # Hash the values first, because sketches support only a few types and ignore empty strings.
        sketch = f"theta_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), {SKETCH_BITS})"
        return {
            "non_null_rows": f"count({column})",
            "distinct_estimate": f"theta_sketch_estimate({sketch})",
        }

    atomic_columns = [
        field.name for field in df.schema if isinstance(field.dataType, AtomicType)
    ]
    return _build_profile(
        df,
        "column_name",
        {name: build_metrics(quoted(name)) for name in atomic_columns},
    )


def preview(df: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows, with the table's exact row count in total_rows."""
    return df.limit(num_rows).withColumn("total_rows", df.agg(F.count("*")).scalar())


def _build_profile(
    df: DataFrame, label_column: str, metrics: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Compute all aggregates in a single pass and return one row per profiled column or expression."""
    row_structs = [
        f"struct({sql_text(label)} AS {label_column}, "
        + ", ".join(f"{sql} AS {name}" for name, sql in aggs.items())
        + ")"
        for label, aggs in metrics.items()
    ]
    return df.selectExpr(f"array({', '.join(row_structs)}) AS report").select(
        F.inline("report")
    )
