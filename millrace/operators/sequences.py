"""Window operations that avoid moving a whole table, or a whole skewed group, into one partition.

An unpartitioned window runs in a single task. These operators instead range-partition the rows into
evenly sized slices, process each slice independently, and use one summary row per slice to compute
offsets from the preceding slices. Range boundaries are sampled, so the slices are materialized once
to keep them consistent across later steps. Groups that fit in one task use a regular window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, LongType

from millrace.functions.names import quote_identifiers, quoted
from millrace.operators.joins import balanced_join
from millrace.operators.sizing import KeyDistribution, measured
from millrace.session import get_shuffle_partitions, stored

Order = Sequence[Column | str]

BLOCK_ROWS = 512
_SLICE = "_slice"
_ROW = "_row"
_POSITION = "_position"
# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_MASK = (1 << 33) - 1


@dataclass(frozen=True)
class Neighbour:
    """A lead of ``column`` by ``offset`` rows, or a lag if ``offset`` is negative.

    ``default`` applies only when there is no row at that offset; it does not replace null values.
    """

    column: str
    offset: int
    default: Any = None

    def over(self, window: WindowSpec) -> Column:
        """Return the lead or lag expression over ``window``."""
        window_fn = F.lead if self.offset > 0 else F.lag
        return window_fn(quoted(self.column), abs(self.offset), self.default).over(
            window
        )


def with_row_number(
    df: DataFrame,
    order_by: Order,
    name: str,
    groups: Sequence[str] = (),
    distribution: KeyDistribution | None = None,
) -> DataFrame:
    """Add consecutive row numbers starting at 1, globally or within each group. Ties get distinct numbers.

    If the group sizes are already known, supply ``distribution`` to avoid an extra scan.
    """

    def apply_window(input_df: DataFrame, window: WindowSpec) -> DataFrame:
        return input_df.withColumn(name, F.row_number().over(window).cast("bigint"))

    def apply_by_position(indexed_df: DataFrame) -> DataFrame:
        if not groups:
            return indexed_df.withColumnRenamed(_POSITION, name)
        group_starts = indexed_df.groupBy(quote_identifiers(groups)).agg(
            F.min(_POSITION).alias("_start")
        )
        joined_df = balanced_join(
            indexed_df,
            measured(group_starts),
            groups,
            null_safe=True,
            right_unique=True,
        )
        return joined_df.withColumn(name, F.expr(f"{_POSITION} - _start + 1")).drop(
            _POSITION, "_start"
        )

    return _apply_by_group_size(
        df, order_by, groups, apply_window, apply_by_position, distribution
    )


def with_neighbours(
    df: DataFrame,
    order_by: Order,
    neighbours: Mapping[str, Neighbour],
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add a lead or lag column for each entry in ``neighbours``, globally or within each group."""
    offsets = [0, *(neighbour.offset for neighbour in neighbours.values())]

    def apply_window(input_df: DataFrame, window: WindowSpec) -> DataFrame:
        return input_df.withColumns(
            {name: neighbour.over(window) for name, neighbour in neighbours.items()}
        )

    def apply_by_position(indexed_df: DataFrame) -> DataFrame:
        # Replicate rows near a block boundary into the blocks whose lead or lag needs them, then drop the copies.
        first_block, own_block, last_block = (
            f"({_POSITION} - ({offset})) DIV {BLOCK_ROWS}"
            for offset in (max(offsets), 0, min(offsets))
        )
        replicated_df = indexed_df.selectExpr(
            "*", f"explode(sequence({first_block}, {last_block})) AS _block"
        )
        window = Window.partitionBy("_block", *quote_identifiers(groups)).orderBy(
            _POSITION
        )
        return (
            apply_window(replicated_df, window)
            .where(f"_block = {own_block}")
            .drop("_block", _POSITION)
        )

    return _apply_by_group_size(df, order_by, groups, apply_window, apply_by_position)


def with_running_total(
    df: DataFrame, value_column: str, order_by: Sequence[str], name: str
) -> DataFrame:
    """Add the cumulative sum of ``value_column`` in ascending ``order_by`` order, nulls first.

    Tied rows share the same total, so only the distinct sort keys are sorted rather than every row.
    """
    subtotals = df.groupBy(quote_identifiers(order_by)).agg(
        F.sum(quoted(value_column)).alias("_step")
    )
    slices = stored(
        _repartition_by_slice(
            _sort_into_slices(subtotals, quote_identifiers(order_by))
        ).withColumn(name, F.sum("_step").over(_cumulative_window()))
    )
    total_type = slices.schema[name].dataType
    slice_offsets, running_total = {}, None
    for summary in _collect_slice_aggregates(slices, F.sum("_step").alias("total")):
        slice_offsets[summary[_SLICE]] = running_total
        if summary.total is not None:
            running_total = (
                summary.total
                if running_total is None
                else running_total + summary.total
            )
    offset = _lookup_by_slice(slice_offsets, total_type)
    local_total = F.col(quoted(name))
    totals = slices.select(
        *quote_identifiers(order_by),
        F.coalesce(offset + local_total, offset, local_total)
        .cast(total_type)
        .alias(name),
    )
    return balanced_join(df, totals, order_by, null_safe=True, right_unique=True)


def collapse_streaks(
    df: DataFrame, status: str, time: str, order_by: Order
) -> DataFrame:
    """Collapse consecutive rows with the same status into one row, using null-safe equality.

    Returns streak_no, the status column, start_time, end_time and streak_rows.
    """
    status_sql = quoted(status)
    is_run_start = F.expr(
        f"{_ROW} = 0 OR NOT {status_sql} <=> lag({status_sql}) OVER (PARTITION BY {_SLICE} ORDER BY {_ROW})"
    )
    runs = stored(
        _repartition_by_slice(_sort_into_slices(df, order_by))
        .withColumn("_opens", is_run_start)
        .withColumn("_run", F.count_if("_opens").over(_cumulative_window()))
        .groupBy(_SLICE, "_run", status_sql)
        .agg(
            F.min(quoted(time)).alias("_from"),
            F.max(quoted(time)).alias("_to"),
            F.count("*").alias("_rows"),
        )
    )
    boundary_statuses = (
        F.min_by(status_sql, "_run").alias("opening"),
        F.max_by(status_sql, "_run").alias("closing"),
    )
    slice_offsets = {}
    streak_count = 0
    previous = None
    for summary in _collect_slice_aggregates(
        runs, F.count("*").alias("runs"), *boundary_statuses
    ):
        if previous is not None and repr(previous.closing) == repr(summary.opening):
            streak_count -= 1
        slice_offsets[summary[_SLICE]] = streak_count
        streak_count = streak_count + summary.runs
        previous = summary
    streak_no = (_lookup_by_slice(slice_offsets, LongType()) + F.col("_run")).alias(
        "streak_no"
    )
    return runs.groupBy(streak_no, status_sql).agg(
        F.min("_from").alias("start_time"),
        F.max("_to").alias("end_time"),
        F.sum("_rows").alias("streak_rows"),
    )


def swap_by_parity(
    df: DataFrame, key: str, value_column: str, distance: int, name: str
) -> DataFrame:
    """Add the value from ``distance`` rows ahead for positive odd keys, or ``distance`` rows behind for even keys.

    Falls back to the row's own value if the result is null.
    """
    neighbours = {
        "_ahead": Neighbour(value_column, distance),
        "_behind": Neighbour(value_column, -distance),
    }
    swapped = F.expr(
        f"coalesce(CASE {quoted(key)} % 2 WHEN 1 THEN _ahead WHEN 0 THEN _behind END, {quoted(value_column)})"
    )
    return (
        with_neighbours(df, [quoted(key)], neighbours)
        .withColumn(name, swapped)
        .drop(*neighbours)
    )


def zip_rows(
    left: DataFrame, left_order: Order, right: DataFrame, right_order: Order, name: str
) -> DataFrame:
    """Join two DataFrames on row number, returned as column ``name``. Extra rows on the longer side are dropped."""
    return with_row_number(left, left_order, name).join(
        with_row_number(right, right_order, name), name
    )


def _apply_by_group_size(
    df: DataFrame,
    order_by: Order,
    groups: Sequence[str],
    apply_window: Callable[[DataFrame, WindowSpec], DataFrame],
    apply_by_position: Callable[[DataFrame], DataFrame],
    distribution: KeyDistribution | None = None,
) -> DataFrame:
    """Process regular groups with a window, and skewed groups by global position after sorting by group key."""
    if not groups:
        return apply_by_position(_with_global_position(df, order_by))
    keys = quote_identifiers(groups)
    window = Window.partitionBy(*keys).orderBy(*order_by)
    skewed_keys = (distribution or KeyDistribution(df)).heavy(keys)
    if skewed_keys is None:
        return apply_window(df, window)
    skewed_df = apply_by_position(
        _with_global_position(df.where(skewed_keys.is_heavy), [*keys, *order_by])
    )
    return apply_window(df.where(~skewed_keys.is_heavy), window).unionByName(skewed_df)


def _with_global_position(df: DataFrame, order_by: Order) -> DataFrame:
    slices = stored(_sort_into_slices(df, order_by))
    start_positions, position = {}, 1
    for summary in _collect_slice_aggregates(slices, F.count("*").alias("rows")):
        start_positions[summary[_SLICE]] = position
        position += summary.rows
    return slices.withColumn(
        _POSITION, _lookup_by_slice(start_positions, LongType()) + F.col(_ROW)
    ).drop(_SLICE, _ROW)


def _sort_into_slices(df: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition the rows into sorted slices and number each slice's rows from 0.

    The source partition ID breaks ties, so that a frequent sort key can span several slices.
    """
    partitioned_df = (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .drop("_origin")
    )
    return partitioned_df.sortWithinPartitions(*order_by).selectExpr(
        "*",
        f"spark_partition_id() AS {_SLICE}",
        f"monotonically_increasing_id() & {_ROW_MASK} AS {_ROW}",
    )


def _repartition_by_slice(slices: DataFrame) -> DataFrame:
    """Give each slice its own partition. A window's hash partitioning would distribute the slices unevenly."""
    return slices.repartitionById(get_shuffle_partitions(slices.sparkSession), _SLICE)


def _cumulative_window() -> WindowSpec:
    return (
        Window.partitionBy(_SLICE)
        .orderBy(_ROW)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _collect_slice_aggregates(slices: DataFrame, *aggregates: Column) -> list[Row]:
    """Collect one aggregate row per slice, in order. The row count is bounded by the number of shuffle partitions."""
    return sorted(
        slices.groupBy(_SLICE).agg(*aggregates).collect(), key=lambda row: row[_SLICE]
    )


def _lookup_by_slice(values: Mapping[int, Any], data_type: DataType) -> Column:
    slice_values = [
        values.get(slice_id) for slice_id in range(max(values, default=0) + 1)
    ]
    return F.get(F.lit(slice_values).cast(ArrayType(data_type)), _SLICE)
